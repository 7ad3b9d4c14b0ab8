"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import ensure_checkpoint_dir

#: Links that a task contracts at a time.
SLAB = 1 << 20


def _ranks(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The rank of each id among the different ones, and where each of those stands."""
    columns = ids.flatten() if pa.types.is_struct(ids.type) else [ids]
    table = pa.table(columns, names=[str(i) for i in range(len(columns))])
    order = pc.sort_indices(table, sort_keys=[(name, "ascending") for name in table.column_names]).to_numpy()
    new = np.ones(len(order), dtype=bool)
    new[1:] = False
    for column in table.take(pa.array(order)).columns:
        one, other = column[:-1], column[1:]
        differs = pc.fill_null(pc.not_equal(one, other), False), pc.xor(pc.is_null(one), pc.is_null(other))
        new[1:] |= pc.or_(*differs).to_numpy()
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.cumsum(new) - 1
    return rank, order[new]


def _stars(links: pa.Table) -> pa.Table:
    """Every node of ``links`` (``high``, ``low``) with the smallest one that they connect it to."""
    ids = pa.chunked_array([*links["high"].chunks, *links["low"].chunks]).combine_chunks()
    rank, first = _ranks(ids)
    a, b = rank[:len(links)], rank[len(links):]
    label, before = np.arange(len(first)), None
    while before is None or (label != before).any():
        before = label
        least = np.minimum(label[a], label[b])
        label = label.copy()
        np.minimum.at(label, before[a], least)
        np.minimum.at(label, before[b], least)
        label = label[label]
    return pa.table([ids.take(pa.array(first)), ids.take(pa.array(first[label]))], names=["high", "low"])


def _contracted(links: DataFrame) -> DataFrame:
    """Links that connect the same nodes, at most one a node from each part of a
    partition; a smallest node is linked with itself."""
    def contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += len(batch)
            if n >= SLAB:
                yield from _stars(pa.Table.from_batches(held)).to_batches()
                held, n = [], 0
        if n:
            yield from _stars(pa.Table.from_batches(held)).to_batches()

    return links.mapInArrow(contract, links.schema)


def _all_stars(links: DataFrame) -> bool:
    """Whether every node has one smaller neighbour and no larger one, or only larger ones."""
    ends = links.select(F.inline(F.array(
        F.struct(F.col("high").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("low").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down")))))
    nodes = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.agg(F.count_if(F.expr("up > 1 or up = 1 and down = 1"))).first()[0] == 0


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node in
    ``edges``.  Repeated edges and loops are harmless; a node whose only edge is
    a loop is its own component.

    Alternates two steps until each component is a star around its smallest
    node: every node passes its smallest neighbour to its larger ones, then to its
    smaller ones (Kiveris et al., 2014).  Both are a minimum per node and a join,
    so a node with very many neighbours needs no task of its own, and the edges
    never grow in number.  Tasks first contract the links they hold, which leaves
    few to exchange and few rounds.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    # Kept, as the edges may be costly and both the nodes and the links come from them.
    edges = _contracted(_contracted(
        edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))).distinct()).checkpoint()
    nodes = edges.select(F.col("high").alias("id")).distinct()
    links = edges.filter("high != low")
    while not _all_stars(links):
        both = links.union(links.select("low", "high")).toDF("id", "next")
        least = both.groupBy("id").agg(F.min("next").alias("least")).select("id", F.least("id", "least").alias("least"))
        large = both.filter(F.col("next") > F.col("id")).join(least, "id").select(
            F.col("next").alias("high"), F.col("least").alias("low"))
        smallest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(smallest, "high").select(F.col("low").alias("high"), F.col("least").alias("low")) \
            .filter(F.col("high") != F.col("low")).union(smallest)
        links = _contracted(small.distinct()).filter("high != low").checkpoint()
    return nodes.join(links.toDF("id", "component"), "id", "left").select(
        "id", F.coalesce("component", "id").alias("component"))
