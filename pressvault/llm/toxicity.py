"""Severity of toxic language by cumulative-link ordinal regression.

Grades 0 (clean) to K are ordered.  One set of word weights gives each text a
position, and K ordered thresholds cut it into grades:
P(grade >= k) = sigmoid(position - threshold_k).  Weights and thresholds are
fitted together, by the likelihood of the interval in which each text's grade
lies, on a bounded sample of labelled texts.  All texts are scored where they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressvault.llm.words import U64, Words, pieces, split_words

# Labelled texts to learn from, at most.
SAMPLE_TEXTS = 8_000
SPLIT_TEXTS = 100
# Everything in ASCII but letters and digits, so that marks don't hide a word.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
# A word becomes a feature if this many sampled texts hold it, and if its share of
# toxic texts is this many standard errors off the sample's.
LEAST_TEXTS = 5
LEAST_DEVIATION = 4.0
PENALTY = 1e-4
STEPS = 300
# Between neighbouring thresholds at the start.
LEAST_GAP = 0.01
# Inflected forms of a word share the feature of its first bytes.
STEM_BYTES = 4


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass
class SeverityModel:
    """Weights of words, sorted by hash, and ascending thresholds."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, texts: Words) -> np.ndarray:
        """P(grade >= k) for each text and k from 1."""
        position = np.zeros(len(texts.first) - 1)
        if len(self.words) and len(texts.hashes):
            text, word = _features(texts, self.words)
            position += np.bincount(text, self.weights[word], len(position))
        return _sigmoid(position[:, None] - self.thresholds)


def _terms(texts: pa.Array) -> Words:
    """The words of each text, each followed by its stem."""
    words = split_words(texts, SEPARATORS, fold_case=True)
    stems = split_words(texts, SEPARATORS, fold_case=True, stem_bytes=STEM_BYTES)
    return Words(np.stack([words.hashes, stems.hashes], axis=1).ravel(), 2 * words.first)


def _features(texts: Words, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(text, word)`` numbers, once for each word that a text holds."""
    at = np.minimum(np.searchsorted(vocabulary, texts.hashes), len(vocabulary) - 1)
    known = vocabulary[at] == texts.hashes
    pairs = np.unique(texts.texts()[known] * len(vocabulary) + at[known])
    return pairs // len(vocabulary), pairs % len(vocabulary)


def _distinct_terms(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct terms of each text, split some texts at a time to save memory."""
    for at in range(0, len(texts), SPLIT_TEXTS):
        words = _terms(texts[at:at + SPLIT_TEXTS])
        for start, end in zip(words.first, words.first[1:]):
            yield np.unique(words.hashes[start:end])


def _text_counts(terms: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All terms in order, and how many texts hold each."""
    return np.unique(np.concatenate([np.empty(0, U64), *terms]), return_counts=True)


def _interval_slopes(position: np.ndarray, thresholds: np.ndarray, grades: np.ndarray
                     ) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the mean negative log-likelihood of ``grades``: by each text's
    position (times the number of texts), and by each threshold."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    low, high = position - edges[grades], position - edges[grades + 1]
    reach, passed = _sigmoid(low), _sigmoid(high)
    width = -np.expm1(edges[grades] - edges[grades + 1])
    # Ratios of tails, taken from logarithms as both can be tiny.
    above = np.where(grades < len(thresholds), np.exp(np.logaddexp(0, -low) - np.logaddexp(0, -high)), 0) / width
    below = np.where(grades > 0, np.exp(np.logaddexp(0, high) - np.logaddexp(0, low)), 0) / width
    by_edge = np.bincount(grades, below, len(edges)) - np.bincount(grades + 1, above, len(edges))
    return reach + passed - 1, by_edge[1:-1] / len(grades)


def fit_severity(texts: pa.Array, grades: np.ndarray) -> SeverityModel:
    """Fit the model to texts with grades from 0; null texts have no words."""
    levels = np.arange(1, max(1, int(grades.max(initial=0))) + 1)
    reached = grades[:, None] >= levels
    # Smoothed shares keep thresholds finite if a grade is missing.
    share = (reached.sum(axis=0) + 0.5) / (len(grades) + 1)
    thresholds = np.log((1 - share) / share)
    terms = list(_distinct_terms(texts))
    vocabulary, held = _text_counts(terms)
    rude, times = _text_counts([t for t, r in zip(terms, reached[:, 0]) if r])
    toxic = np.zeros(len(vocabulary))
    toxic[np.searchsorted(vocabulary, rude)] = times
    deviation = (toxic - held * share[0]) / np.sqrt(held * share[0] * (1 - share[0]))
    vocabulary = vocabulary[(held >= LEAST_TEXTS) & (np.abs(deviation) >= LEAST_DEVIATION)]
    weights = np.zeros(len(vocabulary))
    if len(vocabulary):
        terms = [np.intersect1d(t, vocabulary, assume_unique=True) for t in terms]
        text = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
        word = np.searchsorted(vocabulary, np.concatenate(terms))
        # Thresholds are the first one and the logarithms of the gaps between them, so they stay in order.
        at = np.concatenate([weights, thresholds[:1], np.log(np.maximum(np.diff(thresholds), LEAST_GAP))])
        seen, own = np.full(len(at), 1e-12), len(weights)
        for _ in range(STEPS):
            gaps = np.exp(at[own + 1:])
            thresholds = np.cumsum(np.append(at[own], gaps))
            by_text, by_edge = _interval_slopes(np.bincount(text, at[word], len(grades)), thresholds, grades)
            # A gap moves all thresholds after it.
            later = np.cumsum(by_edge[::-1])[::-1]
            slope = np.concatenate([np.bincount(word, by_text[text], own) / len(grades) + PENALTY * at[:own],
                                    later[:1], later[1:] * gaps])
            # Steps shrink with what a parameter has moved already, so rare words keep up.
            seen += slope ** 2
            at = at - 0.5 * slope / np.sqrt(seen)
        weights, thresholds = at[:own], np.cumsum(np.append(at[own], np.exp(at[own + 1:])))
    return SeverityModel(vocabulary, weights, thresholds)


def learn_severity(documents: DataFrame, labels: DataFrame) -> SeverityModel:
    """Fit to a sample of ``labels (doc_id, grade)``, chosen by a hash of the id.

    At most ``SAMPLE_TEXTS`` labelled documents are read to the driver; labels
    without a grade are left out.
    """
    chosen = (labels.select(F.col("doc_id").cast("long"), F.col("grade").cast("int")).dropna()
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_TEXTS))
    sample = documents.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id").toArrow()
    return fit_severity(sample["text"].combine_chunks(), np.asarray(sample["grade"]))


def score_severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """``(doc_id, severity, grade, toxic)``: expected grade, highest grade that is
    likelier reached than not, and whether that is above 0.  Null and empty texts get the sample's prior."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 2 << 20):
            chance = shared.value.at_least(_terms(batch["text"]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(chance.sum(axis=1)), pa.array((chance > 0.5).sum(axis=1), pa.int32()),
                 pa.array(chance[:, 0] > 0.5)], names=["doc_id", "severity", "grade", "toxic"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, severity double, grade int, toxic boolean")


def drop_toxic(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """The documents whose text is more likely clean than toxic, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 2 << 20):
            yield batch.filter(pa.array(shared.value.at_least(_terms(batch["text"]))[:, 0] <= 0.5))

    return documents.mapInArrow(run, documents.schema)


def severity_labels(labels: DataFrame) -> DataFrame:
    """Grades from the label table: 0 clean, 1 toxic, 2 toxic and of poor quality; null if ``toxic`` is."""
    return labels.select("doc_id", F.when(F.col("toxic") == 0, 0).when(
        F.col("toxic") == 1, F.when(F.col("quality") == 0, 2).otherwise(1)).alias("grade"))


def document_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected toxicity of every document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = severity_labels(spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_severity(documents, learn_severity(documents, labels))
