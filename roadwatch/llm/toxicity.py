"""Score toxicity from the k nearest labelled examples by TF-IDF cosine similarity.

With a full vocabulary, neighbours would match on language and topic rather than on the few words
that make a text toxic. The vectors therefore include only terms associated with toxic labels, plus
one dimension for the total word count, so that similarity reflects the density of those terms.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.arrays import (
    to_list_array,
    to_struct_array,
    mix64,
    is_run_start,
    list_parent_indices,
    find_sorted_indices,
)
from roadwatch.llm.block_max import BlockMaxIndex
from roadwatch.llm.columns import iter_text_chunks, apply_text_udf, with_struct_fields
from roadwatch.llm.words import NON_ALPHANUMERIC, Words
from roadwatch.sources.workspace import checkpoint_to_table, short_lived_checkpoints

TOXICITY_THRESHOLD = 0.7

# A word also counts as its byte prefixes of these lengths, which act as language-agnostic stems.
_STEM_BYTES = (5, 6, 7)
_MIN_LIFT = 8
_DISTANCE_FLOOR = 0.05
_N_EVIDENCE = 3
_COUNTS_SCHEMA = "terms ARRAY<INT>, counts ARRAY<INT>"
_SCORES_SCHEMA = "score DOUBLE, evidence ARRAY<STRUCT<doc_id: BIGINT, cosine: DOUBLE, toxic: DOUBLE>>"


class Vocabulary:
    """A vocabulary of hashed terms. Term ids start at 1, and term 0 matches every word."""

    def __init__(self, hashes: np.ndarray):
        self._hashes = np.sort(hashes)
        self._may_be_known = np.zeros(1 << 18, bool)
        self._may_be_known[hashes & (len(self._may_be_known) - 1)] = True

    def __len__(self) -> int:
        return len(self._hashes) + 1

    def count(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``terms`` in ascending order, with their ``counts``."""
        words = Words(texts, NON_ALPHANUMERIC, lower=True)
        text_indices = list_parent_indices(words.counts)
        keys = [text_indices * len(self)]
        for word_indices, hashes in _terms(words):
            candidates = np.flatnonzero(
                self._may_be_known[hashes & (len(self._may_be_known) - 1)]
            )
            term_ids = find_sorted_indices(self._hashes, hashes[candidates]) + 1
            keys.append(
                (text_indices[word_indices[candidates]] * len(self) + term_ids)[
                    term_ids > 0
                ]
            )
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        text_indices, term_ids = np.divmod(keys, len(self))
        terms, counts = (
            to_list_array(values, text_indices, len(texts))
            for values in (term_ids, counts)
        )
        return to_struct_array(terms=terms, counts=counts)


class ToxicityModel:
    """A k-NN classifier with a calibration curve that maps neighbour votes to probabilities.

    ``examples`` has one row per distinct vector of ``terms`` and ``counts``, with its number of
    texts (``n_texts``), number of toxic texts (``n_toxic``) and minimum ``doc_id``.
    """

    def __init__(
        self, vocabulary: Vocabulary, idf: np.ndarray, examples: pa.Table, k: int
    ):
        self.vocabulary = vocabulary
        self._idf = idf
        self._k = k
        vectors = list(self.vectors(examples))
        order = sorted(
            range(len(vectors)), key=lambda i: _sort_terms_by_weight(*vectors[i])
        )
        examples, vectors = examples.take(np.array(order, int)), [
            vectors[i] for i in order
        ]
        self._doc_ids, self._n_texts, self._n_toxic = (
            examples[name].to_numpy() for name in ("doc_id", "n_texts", "n_toxic")
        )
        lengths = np.array([len(terms) for terms, _ in vectors], int)
        empty = np.zeros(0, int), np.zeros(0)
        self._index = BlockMaxIndex(*map(np.concatenate, zip(empty, *vectors)), lengths)
        self._curve = self._calibrate(vectors)

    def vectors(self, term_counts: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's terms and L2-normalized TF-IDF weights, with sublinear TF scaling."""
        for terms, counts in zip(
            *(term_counts[name].to_numpy() for name in ("terms", "counts"))
        ):
            weights = (1 + np.log(counts)) * self._idf[terms]
            yield terms, weights / (np.linalg.norm(weights) or 1)

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's toxicity score and nearest examples."""
        cache, results = {}, []
        term_counts = pa.Table.from_struct_array(self.vocabulary.count(texts))
        for terms, weights in self.vectors(term_counts):
            if (key := terms.tobytes() + weights.tobytes()) not in cache:
                neighbours, cosines = self._index.nearest(terms, weights, self._k)
                votes = self._votes(
                    cosines, self._n_texts[neighbours], self._n_toxic[neighbours]
                )
                cache[key] = (
                    votes @ self._curve,
                    neighbours[:_N_EVIDENCE],
                    cosines[:_N_EVIDENCE],
                )
            results.append(cache[key])
        logits, neighbours_per_text, cosines = zip(*results)
        neighbours = np.concatenate(neighbours_per_text)
        evidence = to_struct_array(
            doc_id=self._doc_ids[neighbours],
            cosine=np.concatenate(cosines),
            toxic=self._n_toxic[neighbours] / self._n_texts[neighbours],
        )
        evidence = to_list_array(
            evidence,
            list_parent_indices(list(map(len, neighbours_per_text))),
            len(texts),
        )
        return to_struct_array(score=_sigmoid(np.array(logits)), evidence=evidence)

    def _votes(
        self, cosines: np.ndarray, n_texts: np.ndarray, n_toxic: np.ndarray
    ) -> np.ndarray:
        """Return an intercept term and the inverse-distance-weighted toxic share of the top ``k``."""
        n_votes = np.diff(np.minimum(np.cumsum(n_texts), self._k), prepend=0)
        weights = n_votes / (1 - cosines + _DISTANCE_FLOOR) ** 2
        toxic_weight = weights @ (n_toxic / np.maximum(n_texts, 1))
        return np.array([1.0, toxic_weight / (weights.sum() or 1)])

    def _calibrate(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Fit the calibration curve to leave-one-out votes using Platt scaling (Platt, 1999)."""
        votes, labels, weights = [], [], []
        for i, vector in enumerate(vectors):
            neighbours, cosines = self._index.nearest(*vector, self._k + 1)
            is_self = neighbours == i
            n_toxic = self._n_toxic[i]
            for label, weight in enumerate((self._n_texts[i] - n_toxic, n_toxic)):
                leave_one_out_counts = (
                    self._n_texts[neighbours] - is_self,
                    self._n_toxic[neighbours] - label * is_self,
                )
                votes.append(self._votes(cosines, *leave_one_out_counts))
                labels.append(label)
                weights.append(weight)
        return _fit_logistic(
            np.reshape(votes, (-1, 2)), np.array(labels), np.array(weights)
        )


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 30_000,
    k: int = 15,
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels_df`` (``doc_id``, ``toxic``).

    The model is sent to every task, so it holds at most ``max_examples`` texts, sampled by id hash.
    Its vocabulary includes every term associated with toxicity in that sample. Document frequencies
    are computed over all of ``docs_df``.

    Null labels, ids and texts are skipped. Identical texts are deduplicated into one example, which
    is toxic if any of its labels is. With no examples, every score is 0.5.
    """
    sample_order = F.xxhash64("doc_id"), "doc_id"
    any_toxic = F.max((F.col("toxic").cast("int") > 0).cast("int")).alias("toxic")
    doc_labels_df = (
        labels_df.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(any_toxic)
    )
    sampled_labels_df = F.broadcast(
        doc_labels_df.orderBy(*sample_order).limit(max_examples)
    )
    by_text = (
        docs_df.select("doc_id", "text")
        .dropna()
        .join(sampled_labels_df, "doc_id")
        .groupBy("text")
    )
    with short_lived_checkpoints(docs_df.sparkSession):
        examples_df = checkpoint_to_table(
            by_text.agg(F.min("doc_id").alias("doc_id"), any_toxic)
        )
        vocabulary = Vocabulary(_select_toxic_terms(examples_df))
        term_counts = apply_text_udf(vocabulary.count, _COUNTS_SCHEMA)
        by_vector = with_struct_fields(examples_df, term_counts).groupBy(
            "terms", "counts"
        )
        aggregates = {
            "doc_id": F.min("doc_id"),
            "n_texts": F.count("*"),
            "n_toxic": F.sum("toxic"),
        }
        vectors_df = by_vector.agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        table = (
            vectors_df.orderBy(*sample_order, "terms", "counts")
            .limit(max_examples)
            .toArrow()
        )

    # Term 0 occurs in every text that has a word, so its document frequency is the corpus size.
    doc_terms_df = docs_df.select(term_counts["terms"].alias("terms")).select(
        F.explode("terms").alias("term")
    )
    doc_freqs = np.zeros(len(vocabulary))
    for term, n_texts in doc_terms_df.groupBy("term").count().collect():
        doc_freqs[term] = n_texts
    return ToxicityModel(
        vocabulary, 1 + np.log((1 + doc_freqs[0]) / (1 + doc_freqs)), table, k
    )


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that each full text is toxic, and its supporting ``evidence``.

    The evidence lists each nearest example's ``doc_id``, ``cosine`` similarity and the ``toxic``
    share of examples with the same vector. Scores depend only on the text, so duplicate rows score
    the same. A null or empty text has no neighbours and scores as if all its neighbours were clean.
    """
    return with_struct_fields(docs_df, apply_text_udf(model.score, _SCORES_SCHEMA))


def _terms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and term hashes for whole words, then for each stem length."""
    yield np.arange(len(words)), words.hashes().view(np.int64)
    lengths = words.ends - words.starts
    prefixes = words.leading_bytes()
    for n_bytes in _STEM_BYTES:
        word_indices = np.flatnonzero(lengths >= n_bytes)
        yield word_indices, mix64(
            prefixes[word_indices] & np.uint64((1 << 8 * n_bytes) - 1)
        ).view(np.int64)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each term's total and toxic document frequency, partially aggregated per text chunk."""
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"], 4 << 20):
            words = Words(batch["text"][chunk], NON_ALPHANUMERIC, lower=True)
            labels = batch["toxic"][chunk].to_numpy()
            text_indices = list_parent_indices(words.counts)
            for word_indices, hashes in _terms(words):
                encoded = pa.array(hashes).dictionary_encode()
                pairs = np.sort(
                    encoded.indices.to_numpy().astype(np.int64) << 32
                    | text_indices[word_indices]
                )
                pairs = pairs[is_run_start(pairs)]
                count_by_term = partial(np.bincount, minlength=len(encoded.dictionary))
                toxic_pairs = pairs[labels[pairs & 0xFFFFFFFF] > 0]
                columns = (
                    encoded.dictionary,
                    count_by_term(pairs >> 32),
                    count_by_term(toxic_pairs >> 32),
                )
                yield pa.record_batch(list(columns), ["term", "n_texts", "n_toxic"])


def _select_toxic_terms(examples_df: DataFrame) -> np.ndarray:
    """Return the hashes of all terms significantly associated with toxic examples.

    A term must be several times as frequent in toxic examples as in clean ones, and pass a G-test.
    The threshold grows with the number of examples, since more terms would otherwise pass by chance.
    """
    n_texts, n_toxic = examples_df.agg(
        F.count("*"), F.zeroifnull(F.sum("toxic"))
    ).first()
    partial_counts_df = examples_df.mapInArrow(
        _count_document_frequencies, "term BIGINT, n_texts BIGINT, n_toxic BIGINT"
    )
    terms_df = (
        partial_counts_df.groupBy("term")
        .sum("n_texts", "n_toxic")
        .toDF("term", "n", "toxic")
    )

    def log_likelihood(successes: Column, trials: Column) -> Column:
        outcome_counts = successes, trials - successes
        return sum(
            F.when(count > 0, count * F.log(count / trials)).otherwise(0)
            for count in outcome_counts
        )

    doc_freq, toxic_freq = F.col("n"), F.col("toxic")
    alt_log_likelihood = log_likelihood(toxic_freq, doc_freq) + log_likelihood(
        n_toxic - toxic_freq, n_texts - doc_freq
    )
    g_statistic = 2 * (
        alt_log_likelihood - log_likelihood(F.lit(n_toxic), F.lit(n_texts))
    )
    has_high_lift = (
        toxic_freq * (n_texts - n_toxic) > _MIN_LIFT * (doc_freq - toxic_freq) * n_toxic
    )
    selected_df = terms_df.filter(
        has_high_lift & (g_statistic >= 2 * math.log1p(n_texts))
    )
    return selected_df.select("term").toArrow()["term"].to_numpy()


def _sort_terms_by_weight(terms: np.ndarray, weights: np.ndarray) -> list[int]:
    return terms[np.argsort(-weights, kind="stable")].tolist()


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit by Newton's method. A small ridge penalty keeps coefficients finite on separable data."""
    coefficients = np.zeros(features.shape[1])
    ridge = 0.05 * np.eye(features.shape[1])
    for _ in range(30):
        predicted = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (predicted - labels)) + ridge @ coefficients
        hessian = (
            features.T * (weights * predicted * (1 - predicted))
        ) @ features + ridge
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients
