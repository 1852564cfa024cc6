"""Quality classifier: a factorisation machine over hashed words, structure statistics and metadata."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import fresh_name, utf8

#: Hash buckets of words, and the number of structure statistics that follow them in the feature space.
WORD_BUCKETS = 2048
STATISTICS = 10
RANK = 8
#: At most so many labelled rows are used for fitting: those whose ids have the smallest hashes.
MAX_LABELLED_ROWS = 8192
KEEP_SCORE = 0.3

_CLASS_OF_BYTE = np.full(256, 5)
_CLASS_OF_BYTE[[32, 9, 11, 12, 13]] = 0
_CLASS_OF_BYTE[10] = 1
_CLASS_OF_BYTE[48:58] = 2
_CLASS_OF_BYTE[65:91] = 3
_CLASS_OF_BYTE[97:123] = 4
_CLASS_OF_BYTE[128:] = 4


def features(text: bytes, metadata: Sequence[float | None]) -> tuple[np.ndarray, np.ndarray]:
    """Feature positions and values of a document; both are filled for empty texts and missing metadata too.

    Words count with the square root of their frequency, scaled to length 1. Statistics are shares between 0 and 1:
    line ends, digits, capitals, letters, other signs, repeats of the word before, different words, different lines,
    word length and text length. Metadata enters as log(1 + value) / 10, or 0 when missing.
    """
    hashes = np.fromiter(map(crc32, words := text.split()), np.uint32, len(words))
    counts = np.bincount(hashes % WORD_BUCKETS, minlength=1)
    buckets = np.flatnonzero(counts)
    frequency = np.sqrt(counts[buckets])
    size, number = max(1, len(text)), max(1, len(words))
    classes = np.bincount(_CLASS_OF_BYTE, np.bincount(np.frombuffer(text, np.uint8), minlength=256), 6)
    lines = text.split(b"\n")
    statistics = [
        *classes[1:] / size,
        np.count_nonzero(hashes[1:] == hashes[:-1]) / number,
        len(set(words)) / number,
        len(set(lines)) / len(lines),
        min(1.0, classes[2:].sum() / number / 20),
        np.log1p(len(text)) / 20,
    ]
    extra = [*statistics, *(0.0 if m is None or m != m or m < 0 else np.log1p(m) / 10 for m in metadata)]
    positions = np.concatenate([buckets, WORD_BUCKETS + np.arange(len(extra))])
    return positions, np.concatenate([frequency / max(1.0, np.sqrt(frequency @ frequency)), extra])


@dataclass
class FactorisationMachine:
    """score = sigmoid(bias + sum w_i x_i + sum over pairs <v_i, v_j> x_i x_j)."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, positions: np.ndarray, values: np.ndarray) -> float:
        """Linear in the number of features: the pairs' sum is half of (sum v x)^2 - sum (v x)^2."""
        scaled = self.factors[positions] * values[:, None]
        pairs = 0.5 * ((scaled.sum(axis=0) ** 2).sum() - (scaled ** 2).sum())
        margin = self.bias + self.weights[positions] @ values + pairs
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))

    @classmethod
    def fit(cls, inputs: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 128, rate: float = 0.1,
            penalty: float = 1e-4, seed: int = 7) -> FactorisationMachine:
        """AdaGrad on the logistic loss; without labelled rows the machine scores everything 0.5."""
        rng = np.random.default_rng(seed)
        width = inputs.shape[1]
        bias, weights, factors = np.zeros(1), np.zeros(width), rng.normal(0, 0.05, (width, RANK))
        squares = [np.full_like(p, 1e-6) for p in (bias, weights, factors)]
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for start in range(0, len(order), batch):
                x, y = inputs[order[start:start + batch]].astype(float), labels[order[start:start + batch]]
                summed = x @ factors
                margin = bias + x @ weights + 0.5 * ((summed ** 2).sum(1) - (x ** 2) @ (factors ** 2).sum(1))
                error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y) / len(y)
                by_factor = x.T @ (error[:, None] * summed) - factors * ((x ** 2).T @ error)[:, None]
                gradients = (error.sum(keepdims=True), x.T @ error + penalty * weights, by_factor + penalty * factors)
                for parameter, square, gradient in zip((bias, weights, factors), squares, gradients):
                    square += gradient ** 2
                    parameter -= rate * gradient / np.sqrt(square)
        return cls(float(bias[0]), weights, factors)


def _metadata(columns: Sequence[str]) -> Column:
    return F.array(*(F.col(c).cast("double") for c in columns)).cast("array<double>")


def fit_quality_model(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      label_column: str = "quality", metadata_columns: Sequence[str] = ("n_chars",),
                      max_rows: int = MAX_LABELLED_ROWS) -> FactorisationMachine:
    """Fit the machine on the labelled documents, at most ``max_rows`` of them (a bound on the driver's memory).

    ``labels`` has the id and a label of 0 or 1; rows with a NULL label are left out. Features are computed in tasks.
    """
    known = labels.filter(F.col(label_column).isin(0, 1)).select(F.col(id_column).alias("id"), F.col(label_column).alias("label"))
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(max_rows)

    @F.arrow_udf("struct<positions:array<int>,values:array<float>>")
    def extract(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts, metadata in batches:
            rows = [features(t.as_py(), m.as_py()) for t, m in zip(texts, metadata)]
            yield pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.list_(pa.int32())),
                                              pa.array([r[1].astype(np.float32) for r in rows], pa.list_(pa.float32()))],
                                             ["positions", "values"])

    texts = documents.select(F.col(id_column).alias("id"), utf8(text_column).alias("text"), _metadata(metadata_columns).alias("metadata"))
    rows = texts.join(F.broadcast(chosen), "id").select("label", extract("text", "metadata").alias("f")).toArrow()
    inputs = np.zeros((len(rows), WORD_BUCKETS + STATISTICS + len(metadata_columns)), np.float32)
    for line, found in zip(inputs, rows["f"]):
        line[found["positions"].values.to_numpy()] = found["values"].values.to_numpy()
    return FactorisationMachine.fit(inputs, rows["label"].to_numpy().astype(float))


def quality_score(model: FactorisationMachine, text_column: str = "text",
                  metadata_columns: Sequence[str] = ("n_chars",)) -> Column:
    """Probability that a document has label 1, from its whole text; NULL counts as an empty text."""

    @F.arrow_udf("double")
    def score(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts, metadata in batches:
            yield pa.array([model.score(*features(t.as_py(), m.as_py())) for t, m in zip(texts, metadata)], pa.float64())

    return score.asNondeterministic()(utf8(text_column), _metadata(metadata_columns))


def keep_good_documents(documents: DataFrame, model: FactorisationMachine, keep_score: float = KEEP_SCORE,
                        text_column: str = "text", metadata_columns: Sequence[str] = ("n_chars",)) -> DataFrame:
    """The rows of ``documents``, all columns kept, that score at least ``keep_score``."""
    score = fresh_name(documents, "quality_score")
    scored = documents.withColumn(score, quality_score(model, text_column, metadata_columns))
    return scored.filter(F.col(score) >= keep_score).drop(score)
