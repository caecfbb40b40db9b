"""Whitening of embeddings: coordinates without correlation, each of variance 1.

Spark sums up the vectors and the products of their centred entries, task by
task. Only the covariance, a matrix as wide as one vector, comes to the driver,
which takes its leading eigenvectors. The vectors are then projected where they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placeloom.llm.eigen_interval import largest
from placeloom.session import stored


@dataclass
class Moments:
    """n vectors, their sums in every dimension, and their covariance (divisor n)."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors less their mean. Whole numbers lose no digit to the size of the mean."""
        if self.sums.dtype.kind == "i":
            whole, rest = np.divmod(self.sums, self.n)
            return (vectors - whole) - rest / self.n
        return vectors - self.sums / self.n


@dataclass
class Whitening:
    """Moments of the vectors learnt from, and the leading eigenvalues and vectors of their covariance."""

    moments: Moments
    values: np.ndarray
    vectors: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The part of the whole variance that lies along each component."""
        return self.values / np.trace(self.moments.covariance)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lists(matrix: np.ndarray) -> pa.Array:
    ends = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(matrix.ravel()))


def _summed(vectors: DataFrame, kind: str, part) -> np.ndarray:
    """The sum of the matrices that `part` makes of the vectors' batches.

    Every task adds up its own; the rows of these sums are then added by Spark,
    so that no task and not the driver holds more than one matrix and one row of all tasks.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = part(_matrix(batch["vector"]))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), _lists(total)], ["row", "vector"])

    def merge(table: pa.Table) -> pa.Table:
        total = _matrix(table["vector"].combine_chunks()).sum(0, keepdims=True)
        return pa.table({"row": table["row"][:1], "vector": _lists(total)})

    schema = f"row int, vector array<{kind}>"
    rows = vectors.select("vector").mapInArrow(add, schema).groupBy("row").applyInArrow(merge, schema).toArrow().sort_by("row")
    return _matrix(rows["vector"].combine_chunks()) if len(rows) else np.empty((0, 0))


def moments(vectors: DataFrame) -> Moments:
    """The moments of `vector`, an array of numbers of the same length in all rows."""
    kind = vectors.schema["vector"].dataType.elementType.simpleString()
    ones = _summed(vectors, kind, lambda m: np.append(m.sum(0), len(m)).astype(m.dtype)[None])
    if not len(ones):
        return Moments(0, np.empty(0), np.empty((0, 0)))
    found = Moments(int(ones[0, -1]), ones[0, :-1], np.empty((0, 0)))

    def products(matrix: np.ndarray) -> np.ndarray:
        centred = found.centred(matrix)
        return centred.T @ centred

    found.covariance = _summed(vectors, "double", products) / found.n
    return found


def different(vectors: DataFrame, vector: str = "vector") -> DataFrame:
    """Each vector of the table once, stored: one column `vector`.

    Null and empty vectors, and those shorter or longer than most (of equally
    frequent lengths, the greatest counts), are left out.
    """
    size = F.size(vector)
    common = vectors.where(size > 0).groupBy(size.alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    usual = vectors.where(size == (common["size"] if common else 1))
    return stored(usual.select(F.col(vector).alias("vector")).distinct(), "different-vectors")


def fit(vectors: DataFrame, components: int = 16) -> Whitening:
    """Learn a whitening from `vector`, an array<bigint> or array<double> of one length.

    Without nulls, NaN or infinity. There are fewer components if the vectors
    span fewer dimensions, and none for an empty table or equal vectors.
    """
    found = moments(vectors)
    return Whitening(found, *largest(found.covariance, components))


def whiten(vectors: DataFrame, whitening: Whitening, vector: str = "vector") -> DataFrame:
    """The same rows with `vector` as its coordinates along the components, over their deviations.

    Vectors of another length than the whitening's become null; other columns stay.
    """
    size = len(whitening.moments.sums)
    shared = vectors.sparkSession.sparkContext.broadcast(whitening)
    schema = T.StructType([T.StructField(f.name, T.ArrayType(T.DoubleType())) if f.name == vector else f for f in vectors.schema])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        axes = model.vectors / np.sqrt(model.values)
        for batch in batches:
            column = batch[vector]
            known = column.is_valid().to_numpy(zero_copy_only=False)
            own = _lists(model.moments.centred(_matrix(column.drop_null())) @ axes) if known.any() else pa.array([], pa.list_(pa.float64()))
            own = own.take(pa.array(np.cumsum(known) - 1, mask=~known))
            yield batch.set_column(batch.schema.names.index(vector), vector, own)

    return vectors.withColumn(vector, F.when(F.size(vector) == size, F.col(vector)) if size else F.lit(None).cast(
        vectors.schema[vector].dataType)).mapInArrow(project, schema)
