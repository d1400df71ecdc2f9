"""Whitening of embeddings: their main directions, each scaled to variance one.

The covariance matrix is never formed. Blocks of centred rows are reduced to triangular
factors, these to one, and its singular values and vectors come from its bidiagonal form. So
small variances keep their accuracy, and all that tasks send are squares of the vectors' length.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.llm.bidiagonal import bidiagonal, right_vectors, squared_singular_values
from clickguard.llm.scratch import Scratch
from clickguard.sources.tables import read_table

FAN_IN = 32  # triangular factors that are reduced to one at a time


class Whitening(NamedTuple):
    """What distinct vectors tell: their number, sums by dimension, unit directions (columns), and by direction the
    variance and its share of the total; last the greatest difference of the whitened vectors' covariance from the identity."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def steps_of(vector: str | Column, steps: int = 256) -> Column:
    """A vector in whole steps of 1/``steps``, rounded down; null if it is null, empty or has an entry that is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(steps * c.cast("double")).cast("bigint")))


def _rows(batch: pa.RecordBatch, column: str = "x") -> np.ndarray:
    return batch.column(column).flatten().to_numpy().reshape(batch.num_rows, -1)


def _sums(batches):
    total = 0
    for batch in batches:
        if batch.num_rows:
            total = total + np.append(_rows(batch).sum(0), batch.num_rows)
    if isinstance(total, np.ndarray):
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "total"])


def _factors(centre: np.ndarray):
    """The triangular factor of all rows of a task, less ``centre``."""

    def found(batches):
        factor = np.zeros((0, len(centre)))
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                factor = np.linalg.qr(np.vstack([factor, _rows(batch.slice(at, 4096)) - centre]), mode="r")
        if len(factor):
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([factor.tobytes()], pa.binary())], ["id", "factor"])

    return found


def _triangle(found: list[bytes], width: int) -> np.ndarray:
    return np.linalg.qr(np.vstack([np.frombuffer(x).reshape(-1, width) for x in found] + [np.zeros((width, width))]), mode="r")


def _reduced(factors: DataFrame, width: int, scratch: Scratch) -> np.ndarray:
    """One factor for all, reduced in groups so that no task or driver holds more than a few."""

    def one(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"id": group["id"].iloc[:1] // FAN_IN, "factor": [_triangle(list(group["factor"]), width).tobytes()]})

    factors = scratch.keep(factors)
    while factors.count() > FAN_IN:
        factors = scratch.keep(factors.groupBy(F.floor(F.col("id") / FAN_IN)).applyInPandas(one, "id bigint, factor binary"))
    return _triangle([r["factor"] for r in factors.collect()], width)


def _projected(x: np.ndarray, model: Whitening) -> np.ndarray:
    return (x - model.sums / model.n) @ model.directions / np.sqrt(model.variances)


def _products(model: Whitening):
    """Sums of the products of whitened entries, by pair of components."""

    def found(batches):
        total = np.zeros((len(model.variances),) * 2)
        for batch in batches:
            y = _projected(_rows(batch), model)
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    return found


def fit(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Learn from ``x`` (array<bigint>), each distinct vector counting once; None if there is none.

    Components without variance are left out, so there may be fewer than ``components``. All
    vectors must be equally long. Copies meet in partial sums before they are shuffled.
    """
    scratch = Scratch(vectors.sparkSession, "whitening")
    distinct = scratch.keep(vectors.select("x").where("x is not null").distinct())
    totals = dict(distinct.mapInArrow(_sums, "place bigint, total bigint").groupBy("place").agg(F.sum("total")).collect())
    if len(totals) < 2:
        return None
    *sums, n = (totals[i] for i in range(len(totals)))
    sums = np.array(sums, np.int64)
    triangle = _reduced(distinct.mapInArrow(_factors(sums / n), "id bigint, factor binary"), len(sums), scratch)
    diagonal, above, right = bidiagonal(triangle)
    squares = squared_singular_values(diagonal, above)
    kept = squares[:components][squares[:components] > 1e-20 * max(squares[0], 1.0)]
    model = Whitening(n, sums, right @ right_vectors(diagonal, above, kept), kept / n, kept / max(squares.sum(), 1e-300), 0.0)
    if len(kept):
        products = distinct.mapInArrow(_products(model), "place bigint, total double").groupBy("place").agg(F.sum("total")).collect()
        model = model._replace(identity_error=max(abs(total / n - (place % (len(kept) + 1) == 0)) for place, total in products))
    scratch.clear()
    return model


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Replace ``x`` by ``whitened`` (array<double>) and ``deviation``, the exact sum of (n*x - sum)^2 over the dimensions."""
    rest = vectors.drop("whitened", "deviation", "x")
    schema = rest.withColumns({"whitened": F.array().cast("array<double>"), "deviation": F.lit(None).cast("bigint")}).schema

    def found(batches):
        for batch in batches:
            x = _rows(batch)
            y = _projected(x, model)
            ends = pa.array(np.arange(len(y) + 1) * y.shape[1], pa.int32())
            more = [pa.ListArray.from_arrays(ends, pa.array(y.ravel())), pa.array(((model.n * x - model.sums) ** 2).sum(1))]
            yield pa.RecordBatch.from_arrays([*batch.drop_columns(["x"]).columns, *more], schema.names)

    return vectors.select(*rest.columns, "x").mapInArrow(found, schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened components of every embedding, one row each, in steps of 1/256; unusable vectors are left out."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", steps_of("embedding").alias("x")).where("x is not null")
    model = fit(vectors)
    columns = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if model is None or not len(model.variances):
        return spark.createDataFrame([], columns)
    found = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.element_at(F.array(*(F.lit(float(x)) for x in model.explained)), F.col("place") + 1)
    return found.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
        explained.alias("explained"), F.lit(float(model.identity_error)).alias("identity_error"),
    )
