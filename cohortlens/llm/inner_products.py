"""Exact search for the largest inner products.

Rows are dealt to stripes.  Each task goes through one stripe from the longest
vector to the shortest and keeps every query's best rows so far.  By
Cauchy-Schwarz an inner product is at most the product of both lengths, so a
query is done once that falls below its worst kept score.  Before that, vectors
are rotated onto their principal directions: the sum over the leading
directions, plus the product of the lengths of what remains, bounds the score
from above, and only pairs whose bound reaches the worst kept score are
multiplied in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.vectors import as_matrix, summed, usable, whole

# Components stop here, so that scores of vectors with up to 4,096 components fit in 64 bits.
LIMIT = 2**25
# Rows and queries that one task holds at most, on average.
STRIPE_ROWS = 1 << 18
GROUP_QUERIES = 1 << 17
# Fewer rows than this are not worth a task.
LEAST_ROWS = 1 << 12
# Share of the summed squares that the leading directions cover.
LEADING_SHARE = 0.75

LOWEST = -(2**63) + 1
FOUND = "query_id long, vec_id long, score long"


def top_products(rows: DataFrame, is_query: Column, k: int, scale: int = 64, key: str = "vec_id",
                 vector: str = "embedding") -> DataFrame:
    """For every row of ``rows`` that ``is_query`` marks, the ``k`` other rows
    with the highest inner product: ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``; equal scores rank by smaller ``vec_id``.

    Components become ``floor(scale * v)``, at most 2**25 in size, and scores are
    exact.  Rows without a key, and vectors that are null or hold null or
    non-finite components, take no part.  Missing components of shorter vectors
    count as zero.  A key that repeats counts once, with the smallest of its
    vectors.  A query without other rows, and an empty table, give no rows.
    """
    vectors = rows.filter(usable(vector) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), whole(vector, scale, LIMIT).alias("x"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    products = summed(vectors, _products_of_columns)
    n, asking = (int(products[0, i]) if products.size else 0 for i in (0, 1))
    rotation, leading = _principal_directions(products[2:, 2:])
    groups = max(1, -(-asking // GROUP_QUERIES))
    parallel = 2 * rows.sparkSession.sparkContext.defaultParallelism
    stripes = max(1, -(-n // STRIPE_ROWS), min(-(-parallel // groups), n // LEAST_ROWS))

    # Rows with the same key meet in one task, which tells repeated keys.
    group = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(groups)).alias("group")
    stripe = F.pmod(F.xxhash64("id"), F.lit(stripes)).alias("stripe")
    everywhere = [F.explode(F.sequence(F.lit(0).cast("long"), F.lit(size - 1).cast("long"))).alias(name)
                  for name, size in (("group", groups), ("stripe", stripes))]
    tasks = 4 * groups * stripes
    asked = vectors.filter("asks").select("id", "x", group, everywhere[1]).repartition(tasks, "group", "stripe")
    searched = vectors.select("id", "x", everywhere[0], stripe).repartition(tasks, "group", "stripe")
    found = asked.groupBy("group", "stripe").cogroup(searched.groupBy("group", "stripe")).applyInArrow(
        _searcher(k, rotation, leading), FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _products_of_columns(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Sums of products of every two columns: a constant 1, the query mark, and
    the vectors' components.  The first row so counts rows and queries."""
    total = np.zeros((2, 2))
    for batch in batches:
        x = as_matrix(batch.column("x")).astype(np.float64)
        x = np.column_stack([np.ones(len(x)), batch.column("asks").to_numpy(zero_copy_only=False), x]).astype(np.float64)
        total = np.pad(total, (0, max(0, x.shape[1] - len(total))))
        total[:x.shape[1], :x.shape[1]] += x.T @ x
    return total


def _principal_directions(square: np.ndarray) -> tuple[np.ndarray, int]:
    """The right singular vectors of the rows whose ``XᵀX`` is given, as columns,
    strongest first, and how many of them lead."""
    if not square.any():
        return np.eye(len(square)), len(square)
    strength, directions = np.linalg.eigh(square)
    covered = np.cumsum(strength[::-1]) / strength.sum()
    return directions[:, ::-1], min(len(square), 1 + int(np.searchsorted(covered, LEADING_SHARE)))


def _one_per_id(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    ids, x = table.column("id").to_numpy(), as_matrix(table.column("x"), width)
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*x.T[::-1], ids))
        ids, x = ids[order], x[order]
        first = np.r_[True, ids[1:] != ids[:-1]]
        ids, x = ids[first], x[first]
    return ids, x.astype(np.float64)


def _searcher(k: int, rotation: np.ndarray, leading: int):
    """The task that finds each query's ``k`` best rows in one stripe."""

    def search(queries: pa.Table, stripe: pa.Table) -> pa.Table:
        q_ids, q = _one_per_id(queries, len(rotation))
        x_ids, x = _one_per_id(stripe, len(rotation))
        lengths = np.sqrt((x * x).sum(1))
        order = np.lexsort((x_ids, -lengths))
        x_ids, x, lengths = x_ids[order], x[order], lengths[order]
        q_lengths = np.sqrt((q * q).sum(1))
        q_lead, q_rest = _split(q, rotation, leading)
        x_lead, x_rest = _split(x, rotation, leading)
        # Rounding of 32-bit sums, relative to the product of both lengths.
        slack = 4e-7 * (len(rotation) + 8)
        best = np.full((len(q), k), LOWEST), np.full((len(q), k), 2**63 - 1)
        start, size = 0, 64
        while start < len(x) and len(q):
            reach = lengths[start] * (1 + slack)
            live = np.flatnonzero(q_lengths * reach >= best[0][:, -1])
            if not len(live):
                break
            block = slice(start, start + size)
            for at in range(0, len(live), 1024):
                some = live[at:at + 1024]
                bound = q_lead[some] @ x_lead[block].T
                bound += q_rest[some, None] * x_rest[block]
                needed = best[0][some, -1] - slack * q_lengths[some] * lengths[start]
                row, col = np.nonzero(bound >= needed[:, None])
                row, col = some[row], col + start
                score = _products(q, x, row, col, lengths[start] * q_lengths[some].max())
                worst = best[0][row, -1]
                better = (score > worst) | ((score == worst) & (x_ids[col] < best[1][row, -1]))
                better &= x_ids[col] != q_ids[row]
                _keep_best(best, row[better], score[better], x_ids[col[better]])
            start, size = start + size, min(2 * size, 4096)
        row, place = np.nonzero(best[0] > LOWEST)
        return pa.table({"query_id": q_ids[row], "vec_id": best[1][row, place], "score": best[0][row, place]})

    return search


def _split(x: np.ndarray, rotation: np.ndarray, leading: int) -> tuple[np.ndarray, np.ndarray]:
    """The leading directions' components, and the length of the remaining part."""
    turned = x @ rotation
    return turned[:, :leading].astype(np.float32), np.sqrt((turned[:, leading:] ** 2).sum(1)).astype(np.float32)


def _products(q: np.ndarray, x: np.ndarray, row: np.ndarray, col: np.ndarray, most: float) -> np.ndarray:
    """Exact inner products of the pairs ``row``, ``col``."""
    out = np.empty(len(row), dtype=np.int64)
    exact = np.float64 if most < 2**52 else np.int64
    for at in range(0, len(row), 1 << 16):
        some = slice(at, at + (1 << 16))
        out[some] = np.einsum("ij,ij->i", q[row[some]].astype(exact, copy=False), x[col[some]].astype(exact, copy=False))
    return out


def _keep_best(best: tuple[np.ndarray, np.ndarray], row: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
    """Merge new scores into the rows of ``best``, highest first."""
    if not len(row):
        return
    k, rows = best[0].shape[1], np.unique(row)
    row = np.r_[np.repeat(rows, k), row]
    score, ids = np.r_[best[0][rows].ravel(), score], np.r_[best[1][rows].ravel(), ids]
    order = np.lexsort((ids, -score, row))
    row, score, ids = row[order], score[order], ids[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    kept = place < k
    best[0][row[kept], place[kept]], best[1][row[kept], place[kept]] = score[kept], ids[kept]
