"""The shared dynamic program matches running Viterbi on each word separately."""

import random

from tokenizers.models import Unigram

from roadwatch.llm.corpus import read_corpus_table, get_tokenizer_path
from roadwatch.llm.token_counts import (
    WORD_BOUNDARY_MARKER,
    count_tokens,
    load_sentencepiece_log_probs,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, documents


def viterbi(word, log_probs):
    """Return the cost and token count of the optimal segmentation of a word's bytes."""
    pieces = {bytes([code]): min(log_probs.values()) - 10 for code in range(256)}
    pieces |= {piece.encode(): value for piece, value in log_probs.items()}
    best = [(0, 0)]
    for end in range(1, len(word) + 1):
        starts = [
            start for start in range(max(0, end - 20), end) if word[start:end] in pieces
        ]
        best.append(
            min((best[i][0] - pieces[word[i:end]], best[i][1] + 1) for i in starts)
        )
    return best[-1]


def test_token_counts_match_per_word_viterbi(spark):
    rng = random.Random(3)

    def random_word(max_length):
        return "".join(rng.choices("abé", k=rng.randint(1, max_length)))

    # Integer log probabilities produce many ties between segmentations.
    log_probs = {
        rng.choice(["", WORD_BOUNDARY_MARKER]) + random_word(4): -rng.randint(1, 4)
        for _ in range(60)
    }
    texts = [
        " ".join(random_word(12) for _ in range(rng.randint(0, 30))) for _ in range(50)
    ]
    texts += EDGE_CASE_TEXTS
    for text, row in zip(
        texts, collect_sorted_by_id(count_tokens(documents(spark, texts), log_probs))
    ):
        words = (text or "").encode().split()
        word_results = [
            viterbi(WORD_BOUNDARY_MARKER.encode() + word, log_probs) for word in words
        ]
        assert row.n_words == len(words)
        assert (-row.log_prob, row.n_tokens) == tuple(
            map(sum, zip((0, 0), *word_results))
        )


def test_token_counts_match_tokenizers_library(spark, small_data):
    log_probs = load_sentencepiece_log_probs(get_tokenizer_path("piece_bpe_32k.model"))
    rounded_vocab = [(piece, round(value, 4)) for piece, value in log_probs.items()]
    model = Unigram([("<unk>", -99.0), *rounded_vocab], 0)
    for row in count_tokens(read_corpus_table(spark, small_data), log_probs).collect():
        assert row.n_tokens == sum(
            len(model.tokenize(WORD_BOUNDARY_MARKER + w)) for w in row.text.split()
        )
