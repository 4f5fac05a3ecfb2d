"""Whiten embeddings: uncorrelated components of unit variance, the strongest first.

The components come from a QR factorisation of the centred rows, found by repeated
Cholesky passes.  In each pass the tasks solve their rows against the factors so far and
add up products of columns; the factor of the sum makes the rows more orthogonal.  The
first pass shifts the sum's diagonal, so that strongly correlated dimensions don't
break it.  The singular vectors of the composed factor are the components.  Rows never
leave their tasks; the driver gets one matrix of dimensions by dimensions per pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indexlab.llm.rows import add_arrays, read_rows, saved

PASSES = 3
#: Components with a smaller share of the variance count as constant.
LEAST_SHARE = 1e-15
#: Steps per unit that the job rounds embeddings down to.
STEPS = 256


def _matrix(vectors: pa.Array) -> np.ndarray:
    """The vectors of a batch, which are equally long, as rows."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def total(vectors: DataFrame, per_batch: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum, over all batches of the only column, of the array that ``per_batch`` makes of it.

    Each task adds up its batches and hands on one row per entry, so what is shuffled
    doesn't grow with the vectors.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = None
        for batch in batches:
            if len(batch):
                part = per_batch(_matrix(batch.column(0))).ravel()
                parts = part if parts is None else parts + part
        if parts is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts)],
                                             names=["entry", "part"])

    sums = (vectors.mapInArrow(add_up, f"entry int, part {kind}")
            .groupBy("entry").agg(F.sum("part").alias("part")).toPandas().sort_values("entry"))
    return sums["part"].to_numpy()


def solve(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular matrix, column by column."""
    out = np.empty_like(rows)
    for j in range(len(factor)):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


@dataclass
class Whitening:
    """Sums of the fitted vectors, and components with their variances, the largest first."""

    count: int
    sums: np.ndarray
    axes: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    variances: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def apply(self, rows: np.ndarray, keep: int) -> np.ndarray:
        """The first components of each row; NaN for those that are constant."""
        varies = self.variances[:keep] > LEAST_SHARE * self.variances.sum()
        scale = np.sqrt(np.where(varies, self.variances[:keep], np.nan))
        return (rows - self.sums / self.count) @ self.axes[:keep].T / scale


def fit_whitening(vectors: DataFrame) -> Whitening | None:
    """Fit on every row of a table whose only column holds finite vectors of one length.

    Repeated rows count as often as they occur.  With fewer varying dimensions than
    there are, the last variances are zero.  None if there are no rows.
    """
    whole = vectors.schema[0].dataType.elementType.simpleString() == "bigint"
    sums = total(vectors, lambda x: np.append(x.sum(axis=0), x.dtype.type(len(x))), "bigint" if whole else "double")
    if len(sums) == 0:
        return None
    count, sums = int(sums[-1]), sums[:-1]
    mean, dims, factors = sums / count, len(sums), []

    def products(rows: np.ndarray) -> np.ndarray:
        rows = rows - mean
        for factor in factors:
            rows = solve(rows, factor)
        return rows.T @ rows

    composed = np.eye(dims)
    for step in range(PASSES):
        gram = total(vectors, products).reshape(dims, dims)
        shift = 0 if step else 11 * (count * dims + dims * (dims + 1)) * np.finfo(float).eps / 2 * np.trace(gram)
        try:
            factors.append(np.linalg.cholesky(gram + shift * np.eye(dims)).T)
        except np.linalg.LinAlgError:  # some dimensions follow from others, so no inverse exists
            values, axes = np.linalg.eigh(gram)
            values[values < dims * np.finfo(float).eps * values[-1]] = 0
            composed = np.sqrt(np.maximum(values, 0))[:, None] * axes.T @ composed
            break
        composed = factors[-1] @ composed
    _, lengths, axes = np.linalg.svd(composed)
    return Whitening(count, sums, axes, lengths ** 2 / count)


def identity_error(vectors: DataFrame, model: Whitening, keep: int) -> float:
    """Largest entry of the whitened vectors' covariance minus the identity; constant components are left out."""
    def moments(rows: np.ndarray) -> np.ndarray:
        white = model.apply(rows, keep)
        return np.vstack([white.T @ white, white.sum(axis=0)])

    sums = total(vectors, moments).reshape(-1, min(keep, len(model.axes))) / model.count
    if not len(sums):
        return 0.0
    error = np.abs(sums[:-1] - np.outer(sums[-1], sums[-1]) - np.eye(len(sums) - 1))
    return float(np.nanmax(error, initial=0))


def whiten(rows: DataFrame, model: Whitening, vector_col: str, keep: int) -> DataFrame:
    """Append ``whitened``, the first ``keep`` components of each vector.

    Vectors are finite and as long as the fitted ones.  Constant components are null.
    """
    def compute(vectors: pa.Array) -> list[pa.Array]:
        white = model.apply(_matrix(vectors), keep) if len(vectors) else np.zeros((0, 1))
        ends = np.arange(len(white) + 1, dtype="i4") * white.shape[1]
        return [pa.ListArray.from_arrays(ends, pa.array(white.ravel(), from_pandas=True))]

    return add_arrays(rows, vector_col, T.StructType([T.StructField("whitened", T.ArrayType(T.DoubleType()))]), compute)


def usable(vector: Column) -> Column:
    """Whether a vector has entries, and only finite ones."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))


def squared_deviation(vector: Column, model: Whitening) -> Column:
    """Exact sum over dimensions of (count * entry - sum) squared, for whole-number vectors; null beyond a long."""
    wide = "decimal(38,0)"
    sums = F.array(*[F.lit(int(s)) for s in model.sums])
    gaps = F.zip_with(vector, sums, lambda x, s: x.cast("decimal(19,0)") * F.lit(model.count).cast("decimal(18,0)") - s)
    return F.aggregate(gaps, F.lit(0).cast(wide), lambda a, g: (a + (g.cast("decimal(19,0)") * g.cast("decimal(19,0)"))
                                                                .cast(wide)).cast(wide)).try_cast("long")


def whitened_embeddings(spark: SparkSession, tables_dir: str, keep: int = 4) -> DataFrame:
    """The first components of every usable row of ``embeddings``, fitted on its distinct vectors.

    Entries are rounded down to whole steps first, so that equal vectors are equal
    exactly.  Vectors that are null, empty, or hold null or non-finite entries are left
    out, and so are those that don't have the most frequent length.
    """
    step = F.transform(F.col("embedding").cast("array<double>"), lambda c: F.floor(c * STEPS))
    rows = (read_rows(spark, tables_dir, "embeddings").where(usable(F.col("embedding")))
            .select("vec_id", step.alias("steps")))
    distinct = saved(rows.select("steps").distinct())
    lengths = distinct.groupBy(F.size("steps").alias("length")).count().sort(F.desc("count"), "length").first()
    usual = F.size("steps") == (lengths.length if lengths else 0)
    rows, distinct = rows.where(usual), distinct.where(usual)
    model = fit_whitening(distinct)
    if model is None:
        model = Whitening(1, np.zeros(1), np.zeros((1, 1)), np.zeros(1))
    everything = float(model.variances.sum())
    shares = F.array(*[F.lit(float(v) / everything if everything else None).cast("double") for v in model.variances[:keep]])
    error = identity_error(distinct, model, keep)
    return (whiten(rows, model, "steps", keep)
            .select("vec_id", squared_deviation(F.col("steps"), model).alias("deviation"),
                    F.posexplode("whitened").alias("nth", "whitened"))
            .select("vec_id", (F.col("nth") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"),
                    "deviation", "whitened", F.element_at(shares, F.col("nth") + 1).alias("explained"),
                    F.lit(error).alias("identity_error")))
