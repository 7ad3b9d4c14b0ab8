"""Shards along a Hilbert curve over several metadata columns.

Each column is quantised into cells that hold similar shares of the rows, the
cells become a position on a Hilbert curve, and runs of that order become
shards.  Neighbours on the curve are neighbours in every dimension, so each
shard covers a narrow range of all columns and filters on any of them skip
most shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.ordering import running_totals


def _cuts(df: DataFrame, column: str, bits: int) -> list:
    """Up to ``2**bits - 1`` values that part the column into cells with similar
    shares of the rows; a value belongs to the cell of the last cut it reaches.

    Text is cut by the rank of whole values.  A value with a large share gets a
    cell to itself, however much it looks like its neighbours.
    """
    cells = 1 << bits
    if not isinstance(df.schema[column].dataType, (T.StringType, T.BinaryType)):
        steps = [i / cells for i in range(1, cells)]
        return df.agg(F.percentile_approx(F.col(column).cast("double"), steps, 10_000)).first()[0] or []
    counts = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranked = running_totals(counts, ["value"], {"below": "n"})
    total = ranked.agg(F.sum("n")).first()[0] or 1
    middle = F.floor((2 * F.col("below") + F.col("n")) * cells / (2 * total))
    return [r.cut for r in ranked.groupBy(middle.alias("cell")).agg(F.min("value").alias("cut")).sort("cell").collect()[1:]]


def curve_position(df: DataFrame, cells: list[str], bits: int, out: str = "curve") -> DataFrame:
    """``df`` with ``out``, the Hilbert index of the integer columns ``cells``
    (each below ``2**bits``), by Skilling's bitwise method."""
    x = [f"_x{i}" for i in range(len(cells))]
    df = df.withColumns({a: F.col(c).cast("long") for a, c in zip(x, cells)})
    for level in range(bits - 1, 0, -1):
        low = F.lit((1 << level) - 1)
        for a in x:
            flip = F.col(a).bitwiseAND(F.lit(1 << level)) != 0
            if a == x[0]:
                df = df.withColumn(a, F.when(flip, F.col(a).bitwiseXOR(low)).otherwise(F.col(a)))
                continue
            swap = F.col(x[0]).bitwiseXOR(F.col(a)).bitwiseAND(low)
            df = df.withColumns({
                x[0]: F.when(flip, F.col(x[0]).bitwiseXOR(low)).otherwise(F.col(x[0]).bitwiseXOR(swap)),
                a: F.when(flip, F.col(a)).otherwise(F.col(a).bitwiseXOR(swap)),
            })
    for before, a in zip(x, x[1:]):
        df = df.withColumn(a, F.col(a).bitwiseXOR(F.col(before)))
    turn = F.lit(0).cast("long")
    for level in range(bits - 1, 0, -1):
        turn = turn.bitwiseXOR(F.when(F.col(x[-1]).bitwiseAND(F.lit(1 << level)) != 0, F.lit((1 << level) - 1))
                               .otherwise(F.lit(0)).cast("long"))
    df = df.withColumn("_turn", turn)
    position = F.lit(0).cast("long")
    for level in range(bits - 1, -1, -1):
        for a in x:
            bit = F.shiftright(F.col(a).bitwiseXOR(F.col("_turn")), level).bitwiseAND(F.lit(1))
            position = position * 2 + bit
    return df.withColumn(out, position).drop(*x, "_turn")


def quantise(df: DataFrame, columns: list[str], bits: int) -> DataFrame:
    """``df`` with ``_cell_<column>`` from 0 to ``2**bits - 1``, so that similar
    shares of the rows lie in every cell (null: 0)."""
    return df.withColumns({
        f"_cell_{c}": sum((F.when(F.col(c) >= F.lit(cut), 1).otherwise(0) for cut in sorted(set(_cuts(df, c, bits)))), F.lit(0))
        for c in columns})


def hilbert_shards(df: DataFrame, columns: list[str], key: str, shards: int, bits: int = 5) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (place in the
    shard, gapless from 0), and ``curve``, the position on the curve.

    Shards are consecutive runs of the curve order (ties by ``key``) whose row
    counts differ by at most one.  Null values take the lowest cell; rows that
    repeat are placed separately; an empty table stays empty.  Keep ``df``
    narrow and join the result to wide rows by ``key`` when writing them.
    """
    placed = curve_position(quantise(df, columns, bits), [f"_cell_{c}" for c in columns], bits) \
        .drop(*[f"_cell_{c}" for c in columns]).withColumn("_one", F.lit(1).cast("long"))
    ranked = running_totals(placed, ["curve", key], {"_rank": "_one"})
    total = max(ranked.count(), 1)
    return ranked.withColumn("shard", F.expr(f"int(_rank * {shards} div {total})")).withColumn(
        "slot", F.expr(f"_rank - (shard * {total}L + {shards - 1}) div {shards}")).drop("_rank", "_one", "row_key")
