"""Near-duplicate documents by HyperMinHash.

A document is the set of its word shingles.  The smallest hash in each of
:data:`BUCKETS` buckets is kept as a 16-bit register: its count of leading
zeros and the first bits after them.  Documents that agree on all registers of
a band are candidates; the share of equal registers, corrected for chance
agreement, estimates their Jaccard similarity; and pairs whose estimate is near
enough are confirmed on the full sets.

Links are found without comparing all pairs.  Candidates form groups (connected
by bands).  In a group, a search from document to document compares each one
only with those not reached yet.  Large groups are searched in chunks that share
some documents, which joins the chunks' components; documents left outside the
group's main component are then compared with those they have a band in common
with, as a group grows with the corpus and most of it is far from any one document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.textblocks import STEP, Slab, mix, passages, slabs, words
from cohortlens.session import work_dir

#: 32 bands of 5 registers: a pair with similarity 0.8 has a band in common
#: with probability 0.999997, and one with 0.9 with probability 1 - 4e-13.
BANDS, ROWS = 32, 5
BUCKETS = BANDS * ROWS
MANTISSA_BITS = 10
#: Documents of a group that are searched together, and how many of a large
#: group (on average) take part in the search of every chunk.
CHUNK, SHARED = 256, 16
#: Sketches (about) that one task compares at a time, and pairs of them.
TASK_SKETCHES, PAIRS = 1 << 14, 1 << 14
#: Registers (of 8 bits) of the finer sketch that documents of large groups get.
FINE = 640


def shingle_sets(slab: Slab, length: int) -> Iterator[np.ndarray]:
    """The set of hashed ``length``-word shingles of each text, sorted.  A text
    with fewer words is one shingle; one without words has none."""
    found = words(slab)
    grams = passages(found.hash, length)
    for first, end in zip(found.firsts[:-1], found.firsts[1:]):
        if end - first >= length:
            yield np.unique(grams[first:end - length + 1])
        elif end > first:
            yield passages(found.hash[first:end], int(end - first))
        else:
            yield grams[:0]


def registers(shingles: np.ndarray, buckets: int = BUCKETS) -> np.ndarray:
    """The HyperMinHash registers of a non-empty set.

    A bucket that no shingle falls into takes the smallest of fresh hashes of
    all shingles, marked by the top bit, so small sets fill every register and
    two sets agree on each with the probability of their similarity.
    """
    spread = mix(shingles)
    bucket = ((spread >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    value = mix(spread + STEP)
    order = np.argsort(value)[::-1]
    least = np.zeros(buckets, dtype=np.uint64)
    filled = np.zeros(buckets, dtype=bool)
    least[bucket[order]] = value[order]  # the last one written is the smallest
    filled[bucket] = True
    empty = np.flatnonzero(~filled)
    for some in np.array_split(empty, max(1, len(empty) * len(shingles) >> 18)):
        salt = mix(some.astype(np.uint64) + np.uint64(1))
        least[some] = mix(spread[:, None] ^ salt).min(axis=0)
    part, power = np.frexp(np.maximum(least, 1).astype(np.float64))
    zeros = np.minimum(64 - power, 31)
    head = np.minimum(((part * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.int64), (1 << MANTISSA_BITS) - 1)
    return ((~filled).astype(np.int64) << 15 | zeros << MANTISSA_BITS | head).astype(np.uint16)


def fine_sketch(shingles: np.ndarray) -> bytes:
    """The last bits of more registers, with other hashes: they tell more exactly how near two sets are."""
    return registers(mix(shingles + STEP), FINE).astype(np.uint8).tobytes()


def chance_agreement(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Probability that registers of unrelated sets of ``n`` and ``m`` shingles
    agree: both minima have the same leading zeros and the same next bits."""
    a, b = (np.maximum(np.asarray(x, dtype=float) / BUCKETS, 1)[..., None] for x in (n, m))
    width = 0.5 ** np.arange(1, 32)
    return ((a + b > 0) * a * b * width ** 2 * np.exp(-(a + b) * 1.5 * width)).sum(axis=-1) / (1 << MANTISSA_BITS)


def least_estimate(similarity: int, registers: int = BUCKETS) -> float:
    """The estimate from which pairs are confirmed: six standard errors below
    the threshold."""
    share = similarity / 100
    return share - 6 * (share * (1 - share) / registers) ** 0.5


class Group:
    """Documents held together for comparison."""

    def __init__(self, texts: pa.Array, sketches: pa.Array, length: int, similarity: int):
        sets = [s for slab in slabs(texts) for s in shingle_sets(slab, length)]
        self.size = np.array([len(s) for s in sets])
        self.first = np.concatenate(([0], np.cumsum(self.size)))
        names, code = np.unique(np.concatenate(sets), return_inverse=True)
        self.code, self.mark = code, np.zeros(len(names), dtype=bool)
        self.sketch = np.frombuffer(b"".join(sketches.to_pylist()), dtype=np.uint16).reshape(-1, BUCKETS)
        self.percent = similarity
        self.floor = least_estimate(similarity)

    def linked(self, one: int, others: np.ndarray) -> np.ndarray:
        """Those of ``others`` that are similar enough to document ``one``."""
        size = self.size[others]
        others = others[100 * np.minimum(size, self.size[one]) >= self.percent * np.maximum(size, self.size[one])]
        chance = chance_agreement(self.size[one], self.size[others])
        equal = (self.sketch[others] == self.sketch[one]).mean(axis=1)
        others = others[(equal - chance) / (1 - chance) >= self.floor]
        mine = self.code[self.first[one]:self.first[one + 1]]
        self.mark[mine] = True
        both = np.array([self.mark[self.code[self.first[i]:self.first[i + 1]]].sum() for i in others], dtype=np.int64)
        self.mark[mine] = False
        return others[100 * both >= self.percent * (self.size[one] + self.size[others] - both)]

    def links(self) -> list[tuple[int, int]]:
        """Links that connect every component, found by searching from each
        document among those not reached yet."""
        out, left = [], np.arange(len(self.size))
        while len(left):
            waiting, left = [left[0]], left[1:]
            while waiting and len(left):
                one = waiting.pop()
                near = self.linked(one, left)
                out += [(one, i) for i in near]
                waiting += list(near)
                left = np.setdiff1d(left, near, assume_unique=True)
        return out


def _stored(df: DataFrame, folder: str) -> DataFrame:
    df.write.mode("errorifexists").option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def row_key() -> Column:
    """Tells documents apart by ``doc_id`` and text, as ids may be missing or
    repeated.  Keys are in ``doc_id`` order, missing ones last."""
    return F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id"), F.xxhash64("text").alias("text"))


def _bands() -> Column:
    """A hash of each band of ``registers``."""
    return F.array(*[F.xxhash64(F.lit(band), F.substring("registers", 2 * ROWS * band + 1, 2 * ROWS))
                     for band in range(BANDS)])


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: int = 80) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) whose shingle sets have a Jaccard
    similarity of at least ``similarity`` percent, directly or through others.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` of the group) and ``kept`` (whether the row is the
    document with that id).  Words are runs of anything but ASCII white space, with A-Z in lower
    case.  Null, empty and blank texts have no shingles and no links.  Copies
    are reduced to one before the search; rows that repeat a ``doc_id`` with
    another text, or have none, each get their own group's id.
    """
    return _grouped(docs, shingle_words, similarity).select(
        "doc.doc_id", "n_shingles", F.col("component.doc_id").alias("component_id"),
        (F.col("doc") == F.col("component")).alias("kept"))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: int = 80) -> DataFrame:
    """``docs`` with one document of each group of :func:`near_duplicates`.
    Rows with the same ``doc_id`` and text count as one document."""
    kept = _grouped(docs, shingle_words, similarity).filter("doc = component").select(F.col("doc").alias("_row")).distinct()
    return docs.withColumn("_row", row_key()).join(kept, "_row").dropDuplicates(["_row"]).select(docs.columns)


def _grouped(docs: DataFrame, shingle_words: int, similarity: int) -> DataFrame:
    """The key of each row (``doc``), its ``n_shingles``, and the smallest key
    of its group (``component``)."""
    spark = docs.sparkSession
    folder = work_dir(spark, "near-duplicates")
    keyed = docs.select(row_key().alias("doc"), "text")
    key = keyed.schema["doc"].dataType.simpleString()

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slab in slabs(batch.column("text")):
                sizes, prints, kept = [], [], []
                for s in shingle_sets(slab, shingle_words):
                    sizes.append(len(s))
                    # Two sums over the set: equal for equal sets only.
                    prints.append(np.array([s.sum(), mix(s ^ STEP).sum()], dtype=np.uint64).tobytes())
                    kept.append(registers(s).tobytes() if len(s) else None)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc").slice(slab.first, len(slab)), pa.array(sizes, pa.int64()),
                    pa.array(prints, pa.binary()), pa.array(kept, pa.binary())],
                    ["doc", "n_shingles", "print", "registers"])

    sketched = _stored(keyed.mapInArrow(
        sketch, f"doc {key}, n_shingles long, print binary, registers binary"), f"{folder}/sketches")
    distinct = _stored(sketched.filter("n_shingles > 0").groupBy("n_shingles", "print").agg(
        F.min("doc").alias("doc"), F.min_by("registers", "doc").alias("registers")), f"{folder}/distinct")

    bands = distinct.select("doc", F.explode(_bands()).alias("band"))
    firsts = bands.groupBy("band").agg(F.min("doc").alias("first"), F.count("*").alias("n")).filter("n > 1")
    candidates = connected_components(bands.join(firsts, "band").select("doc", "first").distinct(), "doc", "first")

    # Members of a group with their chunk; some of a large group join every chunk.
    sizes = candidates.groupBy("component").agg(F.ceil(F.count("*") / CHUNK).alias("chunks"), F.count("*").alias("members"))
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 40))
    placed = candidates.join(sizes, "component").filter("members > 1").select(
        F.col("id").alias("doc"), F.col("component").alias("group"), "chunks",
        F.pmod(draw, F.col("chunks")).alias("home"),
        ((F.col("chunks") > 1) & (F.pmod(F.xxhash64("id", F.lit(1)), F.col("members")) < SHARED)).alias("shared"))
    members = _stored(
        placed.join(distinct.select("doc", "registers", "n_shingles", "print"), "doc")
        .join(keyed.filter("text is not null"), "doc")
        .dropDuplicates(["doc"]), f"{folder}/members")

    def search(table: pa.Table) -> pa.Table:
        ids = table.column("doc").combine_chunks()
        found = Group(table.column("text"), table.column("registers"), shingle_words, similarity).links()
        a, b = (pa.array([pair[k] for pair in found], pa.int64()) for k in (0, 1))
        return pa.table([ids.take(a), ids.take(b)], names=["a", "b"])

    chunks = members.withColumn("chunk", F.explode(F.when(
        F.col("shared"), F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).otherwise(F.array("home"))))
    links = _stored(chunks.groupBy("group", "chunk").applyInArrow(search, f"a {key}, b {key}"), f"{folder}/links")

    labels = connected_components(links)
    large = members.filter("chunks > 1")
    if not large.isEmpty():
        # Each document's link to its component stands for all links found so far.
        more = _outside_links(large, labels, shingle_words, similarity)
        labels = connected_components(labels.toDF("a", "b").union(more))
    groups = distinct.join(labels, distinct["doc"] == labels["id"], "left").select(
        "n_shingles", "print", F.coalesce("component", "doc").alias("component"))
    return sketched.select("doc", "n_shingles", "print").join(groups, ["n_shingles", "print"], "left").select(
        "doc", "n_shingles", F.coalesce("component", "doc").alias("component"))


def _outside_links(large: DataFrame, labels: DataFrame, shingle_words: int, similarity: int) -> DataFrame:
    """Links of the documents outside the largest component (by ``labels``) of each
    large group with the documents of other components."""
    key = large.schema["doc"].dataType.simpleString()

    def refine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fine = [fine_sketch(s) for slab in slabs(batch.column("text")) for s in shingle_sets(slab, shingle_words)]
            yield batch.drop_columns(["text"]).append_column("fine", pa.array(fine, pa.binary()))

    sketches = large.select(
        F.xxhash64("doc").alias("draw"), F.xxhash64("group", "home").alias("home"), "n_shingles", "registers", "text").mapInArrow(
        refine, "draw long, home long, n_shingles long, registers binary, fine binary")
    labelled = large.select("doc", "group", "registers").join(
        labels, F.col("doc") == F.col("id"), "left").withColumn("component", F.coalesce("component", "doc"))
    main = labelled.groupBy("group", "component").agg(F.count("*").alias("n")).groupBy("group").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"))
    banded = labelled.join(main, "group").select(
        (F.col("component") != F.col("main")).alias("outside"), F.xxhash64("component").alias("part"),
        F.xxhash64("doc").alias("draw"), F.posexplode(_bands()).alias("at", "band"))
    # Documents with equal bands meet; many of them meet block by block.
    met = banded.groupBy("band").agg(
        F.ceil(F.count_if("outside") / CHUNK).alias("blocks"), F.ceil(F.count("*") / CHUNK).alias("chunks"),
        (F.min("part") != F.max("part")).alias("apart")).filter("apart and blocks > 0").drop("apart")
    rows = banded.join(met, "band")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    own = ["band", "at", "outside", "part", "draw"]
    asking = rows.filter("outside").select(
        *own, F.lit(True).alias("asks"), F.pmod("draw", "blocks").alias("block"), every("chunks").alias("chunk"))
    asked = rows.select(
        *own, F.lit(False).alias("asks"), every("blocks").alias("block"), F.pmod("draw", "chunks").alias("chunk"))
    tasks = 1 + large.count() * BANDS // TASK_SKETCHES
    place = F.xxhash64("band", "block", "chunk")
    # The sketches are far larger than these rows, so they join only those that meet.
    meeting = asking.union(asked).withColumn("place", place).drop("band", "block", "chunk").join(sketches, "draw")
    near = meeting.groupBy(F.pmod("place", F.lit(tasks))).applyInArrow(
        near_sketches(similarity), "a long, b long, home_a long, home_b long").select(
        "a", "b", F.xxhash64("home_a", "home_b").alias("tile")).checkpoint()
    # Pairs between the same two chunks are confirmed together, so each text is read once for them.
    texts = near.select(F.col("tile").alias("place"), F.explode(F.array("a", "b")).alias("draw")).distinct().join(
        large.select(F.xxhash64("doc").alias("draw"), "doc", "registers", "text"), "draw")
    return near.groupBy("tile").cogroup(texts.groupBy("place")).applyInArrow(
        confirm(shingle_words, similarity), f"a {key}, b {key}")


def near_sketches(similarity: int):
    """Pairs of an asking and an asked row at the same place whose sketches are
    near enough to compare the texts, each pair of documents once."""
    floor, fine_floor = least_estimate(similarity), least_estimate(similarity, FINE)

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by([("place", "ascending"), ("asks", "ascending")]).combine_chunks()
        place, asks, outside, part, draw, at, size = (
            table.column(c).to_numpy() for c in ("place", "asks", "outside", "part", "draw", "at", "n_shingles"))
        sketch = np.frombuffer(b"".join(table.column("registers").to_pylist()), dtype=np.uint16).reshape(-1, BUCKETS)
        fine = np.frombuffer(b"".join(table.column("fine").to_pylist()), dtype=np.uint8).reshape(-1, FINE)
        one = np.flatnonzero(asks)
        first = np.searchsorted(place, place[one])
        count = np.searchsorted(place[~asks], place[one], "right") - np.searchsorted(place[~asks], place[one])
        found = [np.zeros((2, 0), dtype=np.int64)]
        ends = np.cumsum(count)
        for some in np.split(np.arange(len(one)), np.flatnonzero(np.diff(ends // PAIRS)) + 1):
            a = np.repeat(one[some], count[some])
            b = np.arange(len(a)) + np.repeat(first[some] - (np.cumsum(count[some]) - count[some]), count[some])
            # Of two outside documents, both ask.
            use = (part[a] != part[b]) & (~outside[b] | (draw[a] <= draw[b])) & (
                100 * np.minimum(size[a], size[b]) >= similarity * np.maximum(size[a], size[b]))
            a, b = a[use], b[use]
            equal = sketch[a] == sketch[b]
            # A pair with several bands in common counts in the first.
            use = equal.reshape(-1, BANDS, ROWS).all(axis=2).argmax(axis=1) == at[a]
            a, b, equal = a[use], b[use], equal[use].mean(axis=1)
            chance = chance_agreement(size[a], size[b])
            use = (equal - chance) / (1 - chance) >= floor
            a, b = a[use], b[use]
            # Unequal registers agree by chance at least once in 256 times.
            use = (fine[a] == fine[b]).mean(axis=1) >= fine_floor
            found.append(np.stack([a[use], b[use]]))
        a, b = np.concatenate(found, axis=1)
        home = table.column("home").to_numpy()
        return pa.table([draw[a], draw[b], home[a], home[b]], names=["a", "b", "home_a", "home_b"])

    return search


def confirm(shingle_words: int, similarity: int):
    """Those pairs whose full sets are similar enough."""
    def check(pairs: pa.Table, texts: pa.Table) -> pa.Table:
        group = Group(texts.column("text"), texts.column("registers"), shingle_words, similarity)
        draw = texts.column("draw").to_numpy()
        order = np.argsort(draw)
        a, b = (order[np.searchsorted(draw[order], pairs.column(c).to_numpy())] for c in ("a", "b"))
        by = np.argsort(a, kind="stable")
        ones, first = np.unique(a[by], return_index=True)
        found = [(one, i) for one, others in zip(ones, np.split(b[by], first[1:])) for i in group.linked(one, others)]
        docs = texts.column("doc").combine_chunks()
        return pa.table([docs.take(pa.array([pair[k] for pair in found], pa.int64())) for k in (0, 1)], names=["a", "b"])

    return check
