"""Embedding columns as whole-number vectors, and sums of small matrices.

Whole numbers make inner products and sums exact, so results do not depend on
how Spark splits the rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEW = 64


def usable(vector: str) -> Column:
    """True for vectors that are not null and hold only finite numbers."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.col(vector).isNotNull() & F.coalesce(finite, F.lit(False))


def whole(vector: str, scale: int, limit: int = 2**31 - 1) -> Column:
    """``floor(scale * v)`` of every component ``v``, taken as a double; results
    beyond ``limit`` on either side become ``limit``."""
    return F.transform(vector, lambda v: F.greatest(F.lit(-limit), F.least(
        F.lit(limit), F.floor(v.cast("double") * scale))).cast("int"))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """One row per vector.  Vectors shorter than ``width`` (by default the
    longest one's length) are filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    width = int(sizes.max(initial=0)) if width is None else width
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), dtype=values.dtype)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def summed(rows: DataFrame, part: Callable[[Iterator[pa.RecordBatch]], np.ndarray], dtype: type = np.float64) -> np.ndarray:
    """Add up the matrices that ``part`` returns for every partition; smaller
    ones are filled up with zeros.

    The driver adds up to ``FEW`` matrices.  Of more partitions, tasks add up
    groups first, so that with ``p`` partitions neither a task nor the driver gets
    more than about the square root of ``p`` matrices.
    """
    partitions = rows.rdd.getNumPartitions()
    groups = math.isqrt(partitions) + 1

    def packed(group: int, total: np.ndarray, kind: type) -> kind:
        return kind.from_pydict({"group": pa.array([group], pa.int32()), "width": pa.array([total.shape[1]], pa.int32()),
                                 "cells": [total.astype(dtype).tobytes()]})

    def total(table: pa.Table) -> np.ndarray:
        out = np.zeros((0, 0), dtype=dtype)
        for width, cells in zip(table.column("width").to_pylist(), table.column("cells").to_pylist()):
            one = np.frombuffer(cells, dtype=dtype).reshape(-1, width) if width else np.zeros((0, 0), dtype=dtype)
            shape = np.maximum(out.shape, one.shape)
            out, one = (np.pad(m, [(0, size - had) for size, had in zip(shape, m.shape)]) for m in (out, one))
            out += one
        return out

    def first(batches):
        yield packed(TaskContext.get().partitionId() % groups, part(batches), pa.RecordBatch)

    def second(table):
        return packed(0, total(table), pa.Table)

    schema = "group int, width int, cells binary"
    parts = rows.mapInArrow(first, schema)
    if partitions > FEW:
        parts = parts.groupBy("group").applyInArrow(second, schema)
    return total(parts.toArrow())
