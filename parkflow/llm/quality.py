"""Text quality by a regularised quadratic discriminant over document statistics.

Each text is described by a few transformed statistics. Both classes are
modelled as Gaussians whose covariances are shrunk towards the pooled one and
towards its diagonal; a score is the logistic of the difference of their log
densities, computed from Cholesky factors that are made once.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkflow.llm.corpus import map_texts, stored, texts_of

STATISTICS = (
    "words", "word_length", "variety", "upper", "signs", "digits", "bars", "repeats", "stops", "lines", "other",
)
_UPPER, _DIGIT, _STOP, _SPACE, _BAR, _NEWLINE, _WORDY = (np.zeros(256) for _ in range(7))
_UPPER[65:91], _DIGIT[48:58], _BAR[ord("|")], _NEWLINE[10] = 1, 1, 1, 1
_STOP[[ord(c) for c in ".,;:?"]] = 1
_SPACE[[9, 10, 11, 12, 13, 32]] = 1
_WORDY[65:91], _WORDY[97:123], _WORDY[128:] = 1, 1, 1
_SIGN = 1 - np.clip(_WORDY + _DIGIT + _STOP + _SPACE + _BAR, 0, 1)
_KINDS = np.stack([_UPPER, _SIGN, _DIGIT, _BAR, _STOP, _NEWLINE, _SPACE], axis=1)


def statistics(text: str) -> list[float]:
    """The statistics of one whole text; an empty text has zeros throughout."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    codes = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    upper, sign, digit, bar, stop, line, space = np.bincount(codes, minlength=256) @ _KINDS
    n, size = len(words), max(len(codes) - space, 1)
    return [
        np.log1p(n),
        np.log1p(size / n),
        np.log1p(len(set(words))) / np.log1p(n),
        np.sqrt(upper / size),
        np.sqrt(sign / size),
        np.sqrt(digit / size),
        np.sqrt(bar / size),
        np.sqrt(sum(map(eq, words, words[1:])) / n),
        np.sqrt(stop / n),
        np.sqrt(line / n),
        np.log1p(len(codes) / len(text)),
    ]


def document_statistics(docs: DataFrame, carry: list[str]) -> DataFrame:
    """``carry`` and the array ``stats`` for every text."""

    def make():
        return lambda batch: [pa.array([statistics(t) for t in texts_of(batch)], pa.list_(pa.float64()))]

    return map_texts(docs.select(*dict.fromkeys([*carry, "text"])), make, [("stats", T.ArrayType(T.DoubleType()))], carry)


class QuadraticDiscriminant:
    """Two Gaussians given by class sizes, sums and sums of products."""

    def __init__(self, sizes: np.ndarray, sums: np.ndarray, products: np.ndarray, to_pooled: float = 0.1, to_diagonal: float = 0.05):
        means = sums / sizes[:, None]
        scatter = products - np.einsum("ki,kj,k->kij", means, means, sizes)
        pooled = scatter.sum(axis=0) / sizes.sum()
        scale = np.sqrt(np.diag(pooled) + 1e-6)
        self.means, self.scale = means, scale
        self.prior = np.log(sizes / sizes.sum())
        self.factors, self.volumes = [], []
        for k in range(2):
            own = (1 - to_pooled) * scatter[k] / sizes[k] + to_pooled * pooled
            own = own / np.outer(scale, scale)
            own = (1 - to_diagonal) * own + to_diagonal * np.eye(len(scale))
            factor = np.linalg.cholesky(own)
            self.factors.append(np.linalg.inv(factor))
            self.volumes.append(float(np.log(np.diag(factor)).sum()))

    def scores(self, stats: np.ndarray) -> np.ndarray:
        """Probability of the second class for each row."""
        density = [
            self.prior[k] - self.volumes[k] - 0.5 * np.square(((stats - self.means[k]) / self.scale) @ self.factors[k].T).sum(axis=1)
            for k in range(2)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit_quality_model(examples: DataFrame) -> QuadraticDiscriminant | None:
    """Fit on every row of ``stats, quality``; None unless both labels have two rows.

    The class moments are plain sums, so all labelled rows take part and only
    two rows of sums reach the driver.
    """
    d = len(STATISTICS)
    x = [F.get("stats", i) for i in range(d)]
    upper = [(i, j) for i in range(d) for j in range(i, d)]
    rows = (
        examples.where(F.col("quality").isin(0, 1))
        .groupBy(F.col("quality").cast("int").alias("quality"))
        .agg(F.count(F.lit(1)).alias("n"), F.array(*[F.sum(v) for v in x]).alias("sums"), F.array(*[F.sum(x[i] * x[j]) for i, j in upper]).alias("products"))
        .collect()
    )
    by_label = {r["quality"]: r for r in rows}
    if len(by_label) < 2 or min(r["n"] for r in rows) < 2:
        return None
    products = np.zeros((2, d, d))
    for k in (0, 1):
        for (i, j), v in zip(upper, by_label[k]["products"]):
            products[k, i, j] = products[k, j, i] = v
    return QuadraticDiscriminant(np.array([float(by_label[k]["n"]) for k in (0, 1)]), np.array([by_label[k]["sums"] for k in (0, 1)]), products)


def score_quality(with_stats: DataFrame, model: QuadraticDiscriminant | None, threshold: float = 0.3) -> DataFrame:
    """Replace ``stats`` by ``score`` (0 to 1) and ``predicted``; 0.5 without a model."""
    carry = [c for c in with_stats.columns if c not in ("stats", "score", "predicted")]

    def make():
        def compute(batch: pa.RecordBatch) -> list:
            stats = batch.column(batch.schema.get_field_index("stats"))
            x = np.asarray(stats.flatten()).reshape(len(stats), -1)
            scores = np.full(len(x), 0.5) if model is None else model.scores(x)
            return [pa.array(scores), pa.array((scores >= threshold).astype(np.int32))]

        return compute

    return map_texts(with_stats, make, [("score", T.DoubleType()), ("predicted", T.IntegerType())], carry)


def classify_quality(docs: DataFrame, labels: DataFrame, carry: list[str], threshold: float = 0.3) -> DataFrame:
    """Score every text of ``docs`` with a model fitted on ``labels`` (``doc_id, quality``)."""
    stats = stored(document_statistics(docs, list(dict.fromkeys([*carry, "doc_id"]))), "text-statistics")
    examples = stats.select("doc_id", "stats").join(labels.select("doc_id", "quality"), "doc_id")
    return score_quality(stats, fit_quality_model(examples), threshold).select(*carry, "score", "predicted")
