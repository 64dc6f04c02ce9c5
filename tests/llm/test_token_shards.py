"""Wavelet matrix files round-trip token ids losslessly and return correct query results."""

import io

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadwatch.llm.corpus import get_tokenizer_path
from roadwatch.llm.encoding import Encoder
from roadwatch.llm.token_shards import TokenShards
from roadwatch.llm.wavelet import WaveletMatrix, write_matrix
from tests.llm.support import EDGE_CASE_TEXTS, documents, make_random_text

WORD_BPE_FILE = "word_bpe_49k.json"
TEXT_FRAGMENTS = [
    "it",
    "'s",
    "'",
    "A",
    "Σ",
    "e",
    "\u0301",
    "7",
    ".",
    ",",
    "%",
    "*",
    "<|endoftext|>",
    "東",
]
TEXT_FRAGMENTS += ["É", "ß", "İ", "ǅ", "µ", "ñ"]
SEPARATORS = [" ", "\n", "\v", "\u00a0", "\x1c", "\x00"]


def serialize_tokens(tokens, **options):
    sink = io.BytesIO()
    write_matrix(sink, np.array(tokens, np.uint32), b"attached", **options)
    return sink.getvalue()


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([0, 1, 2, 5, 9, 300, 70_000]) | st.integers(0, 40), max_size=90
    )
)
def test_access_rank_and_select_match_list_operations(tokens):
    matrix = WaveletMatrix(pa.BufferReader(serialize_tokens(tokens, block_bits=16)))
    assert matrix.attachment() == b"attached"
    assert list(matrix.tokens()) == tokens
    assert list(matrix.access(np.arange(len(tokens))[::-1])) == tokens[::-1]
    for token in (0, 2, 300, 70_000, 12_345):
        positions = [pos for pos, token_id in enumerate(tokens) if token_id == token]
        assert list(matrix.select(token)) == positions
        assert (
            list(matrix.select(token, np.arange(0, len(positions), 2)))
            == positions[::2]
        )
        for end in (0, len(tokens) // 2, len(tokens)):
            assert matrix.rank(token, end) == tokens[:end].count(token)


def test_skewed_tokens_compress_below_raw_bit_plane_size():
    tokens = np.random.default_rng(0).zipf(1.3, 300_000) % 50_000
    data = serialize_tokens(tokens)
    assert 8 * len(data) < 10 * len(tokens)
    assert (WaveletMatrix(pa.BufferReader(data)).tokens() == tokens).all()


@pytest.mark.parametrize(
    "name, is_by_word", [(WORD_BPE_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_word_cache_preserves_token_ids(name, is_by_word, monkeypatch):
    monkeypatch.setattr("roadwatch.llm.encoding._MAX_KNOWN_WORDS", 500)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = Encoder(tokenizer.to_str())
    rng = np.random.default_rng(1)
    assert encoder.is_by_word == is_by_word
    for _ in range(5):
        fragments = np.array(TEXT_FRAGMENTS + SEPARATORS, object)
        texts = ["".join(rng.choice(fragments, rng.integers(30))) for _ in range(400)]
        ids, counts = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            list(part) for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected


def test_round_trip_and_queries_over_many_shards(spark, tmp_path):
    texts = (
        [make_random_text(n, 3 * n, 30) for n in range(40)]
        + EDGE_CASE_TEXTS
        + ["twice", "twice", "no id"]
    )
    doc_ids = [*range(46, 0, -1), 50, 50, None]
    shard_dir = str(tmp_path / "my tokens")
    tokenizer_path = get_tokenizer_path(WORD_BPE_FILE)
    TokenShards.write(
        documents(spark, texts, doc_ids),
        shard_dir,
        tokenizer_path,
        end_id=2,
        shard_tokens=300,
    )
    # Orphan files from failed tasks are not in the manifest, so they are never read.
    (tmp_path / "my tokens" / "unfinished.wm").write_bytes(b"WAVE")
    shards = TokenShards(spark, shard_dir)
    assert shards.manifest().count() > 10

    tokenizer, stream, expected, doc_offsets = (
        Tokenizer.from_file(tokenizer_path),
        [],
        [],
        [],
    )
    for doc_id, text in sorted(zip(doc_ids, texts), key=lambda row: row[0] or 0):
        doc_tokens = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, len(stream), len(doc_tokens), doc_tokens))
        stream += doc_tokens
        doc_offsets += [(doc_id, offset) for offset in range(len(doc_tokens))]
    assert list(map(tuple, shards.documents().orderBy("start").collect())) == expected
    packed = shards.documents(packed=True).orderBy("start").collect()
    assert b"".join(row.ids for row in packed) == np.array(stream, "<u4").tobytes()

    token = stream[-500]
    counts = {token_id: stream.count(token_id) for token_id in (2, token, 7)}
    assert dict(shards.counts(list(counts)).collect()) == counts
    occurrences = [
        (pos, *doc_offsets[pos])
        for pos, token_id in enumerate(stream)
        if token_id == token
    ]
    assert sorted(map(tuple, shards.occurrences(token).collect())) == occurrences
    positions = range(0, len(stream) + 100, 37)
    assert dict(shards.tokens_at(positions).collect()) == dict(
        zip(positions, stream[::37])
    )
    with pytest.raises(FileExistsError):
        TokenShards.write(documents(spark, texts), shard_dir, tokenizer_path, end_id=2)
