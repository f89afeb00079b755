"""Severity of toxic language by cumulative-link ordinal regression over sparse text features."""

from __future__ import annotations

import string
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import send_package, widened, without

#: Prefixes of a word that are features besides the word; they find stems that take many endings.
PREFIXES = (4, 5, 6)
ADDED = ["severity", "grade", "rejected"]


class SeverityModel(NamedTuple):
    """P(grade > k) = sigmoid(score - thresholds[k]); the score sums the weights of all features."""

    weights: dict[int, float]
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """A row for each score with P(grade > 0), P(grade > 1) and so on."""
        return _sigmoid(np.subtract.outer(scores, self.thresholds))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def word_features(word: str) -> list[int]:
    """Hashes of the bare lower-case word and of its prefixes."""
    word = word.strip(string.punctuation)
    if not word:
        return []
    parts = [f"{word}$", *(word[:n] for n in PREFIXES if len(word) >= n)]
    return [zlib.crc32(p.encode()) for p in parts]


def labelled_features(docs: DataFrame, labels: DataFrame, per_class: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """(toxic, features, their counts) of a bounded sample of labelled documents.

    The sample takes up to `per_class` documents of each label, by a hash of `doc_id`.
    """
    send_package(docs.sparkSession)
    rated = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    chosen = [rated.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id")).limit(per_class) for t in (0, 1)]
    sample = chosen[0].union(chosen[1]).select(F.col("doc_id").alias("_id"), F.col("toxic").cast("long").alias("_toxic"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, counts = [], []
            for text in batch.column(1).to_pylist():
                found: Counter[int] = Counter()
                for word in (text or "").lower().split():
                    found.update(word_features(word))
                features.append(np.fromiter(found, "<u4", len(found)).tobytes())
                counts.append(np.fromiter(found.values(), "<u4", len(found)).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(features, pa.binary()), pa.array(counts, pa.binary())],
                ["toxic", "features", "counts"],
            )

    texts = docs.join(F.broadcast(sample), docs["doc_id"] == sample["_id"]).select("_toxic", "text")
    rows = texts.mapInArrow(count, "toxic long, features binary, counts binary").toLocalIterator()
    return [
        (r["toxic"], np.frombuffer(r["features"], "<u4"), np.frombuffer(r["counts"], "<u4")) for r in rows
    ]


def fit_severity(sample: list, n_grades: int = 4, min_share: float = 0.01, penalty: float = 0.05) -> SeverityModel | None:
    """Fit the ordinal regression to binary labels graded by the number of marked features.

    Features are kept that at least `min_share` of the toxic documents have (and four of them), and
    far more often than clean ones.  Clean documents
    have grade 0.  Toxic ones are cut into equal parts by how many marked features they hold, fewest
    first.  All thresholds share the features' weights.  None if a label is missing in the sample.
    """
    toxic = np.array([t for t, *_ in sample])
    if len(set(toxic.tolist())) < 2:
        return None
    rows = np.repeat(np.arange(len(sample)), [len(f) for _, f, _ in sample])
    names, columns = np.unique(np.concatenate([f for _, f, _ in sample]), return_inverse=True)
    counts = np.concatenate([c for *_, c in sample]).astype(float)
    in_toxic = np.bincount(columns, toxic[rows], len(names))
    in_clean = np.bincount(columns, 1 - toxic[rows], len(names))
    odds = np.log((in_toxic + 0.5) / (toxic.sum() + 1)) - np.log((in_clean + 0.5) / ((1 - toxic).sum() + 1))
    marked = (in_toxic >= max(4, min_share * toxic.sum())) & (odds > 4)
    kept = marked[columns]
    rows, counts, columns = rows[kept], np.minimum(counts[kept], 4), (np.cumsum(marked) - 1)[columns[kept]]
    names = names[marked]

    amount = np.bincount(rows, counts, len(sample))
    cuts = np.quantile(amount[toxic == 1], np.arange(1, n_grades - 1) / (n_grades - 1))
    grades = np.where(toxic == 1, 1 + np.searchsorted(cuts, amount), 0)

    # Gradient descent on the cumulative log-likelihood, each step scaled by the slopes so far (Adagrad).
    # Weights stay non-negative, so a long clean text cannot hide a toxic passage.
    weights, thresholds = np.zeros(len(names)), np.arange(n_grades - 1, dtype=float)
    above = (grades[:, None] > np.arange(n_grades - 1)).astype(float)
    steep, steep_thresholds = np.full(len(names), 1e-9), np.full(n_grades - 1, 1e-9)
    for _ in range(500):
        scores = np.bincount(rows, counts * weights[columns], len(sample))
        error = (_sigmoid(np.subtract.outer(scores, thresholds)) - above) / len(sample)
        slope = np.bincount(columns, counts * error.sum(1)[rows], len(names)) + penalty * weights / len(sample)
        steep, steep_thresholds = steep + slope**2, steep_thresholds + error.sum(0) ** 2
        weights = np.maximum(0, weights - 2 * slope / np.sqrt(steep))
        thresholds = np.sort(thresholds + 2 * error.sum(0) / np.sqrt(steep_thresholds))
    return SeverityModel(dict(zip(names.tolist(), weights.tolist(), strict=True)), thresholds)


class _WordWeights(dict):
    """The summed feature weights of words, remembered while a task runs."""

    def __init__(self, weights: dict[int, float], limit: int = 500_000):
        super().__init__()
        self.weights, self.limit = weights, limit

    def __missing__(self, word: str) -> float:
        weight = sum(self.weights.get(f, 0.0) for f in word_features(word))
        if len(self) >= self.limit:
            self.clear()
        self[word] = weight
        return weight


def score_severity(docs: DataFrame, model: SeverityModel | None, reject_from: float = 0.5) -> DataFrame:
    """The documents with severity (expected grade), grade (most likely) and rejected.

    A document is rejected when the probability of any grade above 0 is at least `reject_from`.
    Null and empty texts have no features and are scored as such.  Without a model nothing is
    known: severity is null, grade 0 and nothing is rejected.  Repeated rows get equal results.
    Columns of the same names are replaced.
    """
    docs = without(docs, *ADDED)
    if model is None:
        return docs.select(
            "*",
            F.lit(None).cast("double").alias("severity"),
            F.lit(0).cast("long").alias("grade"),
            F.lit(False).alias("rejected"),
        )
    send_package(docs.sparkSession)
    weights = {f: w for f, w in model.weights.items() if w > 0}
    at, names = docs.columns.index("text"), [*docs.columns, *ADDED]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordWeights(weights)
        for batch in batches:
            sums = [sum(map(known.__getitem__, (t.as_py() or "").lower().split())) for t in batch.column(at)]
            above = model.above(np.array(sums, float))
            edges = np.hstack([np.ones((len(sums), 1)), above, np.zeros((len(sums), 1))])
            found = [above.sum(1), np.argmax(edges[:, :-1] - edges[:, 1:], axis=1), above[:, 0] >= reject_from]
            kinds = (pa.float64(), pa.int64(), pa.bool_())
            added = [pa.array(c, k) for c, k in zip(found, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names)

    return docs.mapInArrow(score, widened(docs, severity="double", grade="long", rejected="boolean"))


def rate_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 3_000, reject_from: float = 0.5) -> DataFrame:
    """Fit on up to `per_class` labelled documents of each label and score all documents.

    `labels` has doc_id and toxic (0 or 1; other values are not used).
    """
    return score_severity(docs, fit_severity(labelled_features(docs, labels, per_class)), reject_from)
