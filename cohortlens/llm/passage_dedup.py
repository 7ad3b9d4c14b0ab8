"""Remove passages that already occur in an earlier document.

Every byte covered by a :data:`LENGTH`-byte string that also starts in a
document with a smaller id goes.  Equal strings are found by sorting suffixes,
but only those that can have a partner, and each in one place:

1. Of the shorter byte runs inside a string, the one with the smallest hash is
   its anchor.  Equal strings have equal anchors, so neighbouring strings with
   one anchor travel together, to the task that its hash names.
2. A first exchange of anchor hashes alone tells each part of the corpus which
   of its anchors occur in more than one document.  Only strings at those are
   sent on, each distinct stretch once per part, with its places.
3. Each task sorts its suffixes deep-shallow: by a multikey sort to a shallow
   depth, then, for the groups that still share a prefix, by blind tries.  Equal
   strings end up together; all but those of the smallest id are repeats.

No string, however common, is sent more than once per part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.textblocks import Slab, slabs

LENGTH, ANCHOR = 50, 20
WINDOWS = LENGTH - ANCHOR + 1
#: Strings with one anchor span at most so many bytes.
STRETCH = LENGTH + WINDOWS - 1
#: Text bytes in one part of the corpus.
PART_BYTES = 16 << 20

SHALLOW = (0, 8)
DEEP = (16, 24, 32, 40, LENGTH - 8)


def _eights(data: np.ndarray, order: str) -> np.ndarray:
    """The eight bytes from every place of ``data`` as one number."""
    return np.ndarray((max(len(data) - 7, 0),), dtype=f"{order}u8", buffer=data, strides=(1,))


def stretches(slab: Slab) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with one anchor: where the first starts,
    how many there are, and the anchor's hash."""
    n = len(slab.data)
    if n < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    eight = _eights(slab.data, "<")
    m = n - ANCHOR + 1
    h = eight[:m] * np.uint64(0x9E3779B97F4A7C15)
    h += eight[8:m + 8] * np.uint64(0xC2B2AE3D27D4EB4F)
    h += eight[ANCHOR - 8:m + ANCHOR - 8] * np.uint64(0x165667B19E3779F9)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    # Hash above, place below: the minimum is the leftmost smallest hash.
    low = np.uint64((1 << 32) - 1)
    least = (h & ~low) | np.arange(m, dtype=np.uint64)
    width = 1
    while 2 * width <= WINDOWS:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - (WINDOWS - width)], least[WINDOWS - width:])
    anchor = (least & low).astype(np.int64)
    # Strings that would run over the end of their text are none.
    over = np.zeros(n + 1, dtype=np.int32)
    np.add.at(over, np.maximum(slab.bounds[1:] - LENGTH + 1, 0), 1)
    np.add.at(over, slab.bounds[1:], -1)
    valid = np.cumsum(over)[:len(anchor)] == 0
    change = np.ones(len(anchor) + 1, dtype=bool)
    change[1:-1] = (anchor[1:] != anchor[:-1]) | ~valid[:-1] | ~valid[1:]
    edge = np.flatnonzero(change)
    start, count = edge[:-1], np.diff(edge)
    start, count = start[valid[start]], count[valid[start]]
    return start, count, h[anchor[start]]


def _in_order(part: pa.Table) -> pa.Table:
    return part.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _heads(*keys: np.ndarray) -> np.ndarray:
    """Where any of the sorted ``keys`` changes."""
    head = np.ones(len(keys[0]), dtype=bool)
    head[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return head


def equal_strings(data: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups of equal :data:`LENGTH`-byte strings among those at ``start``.

    Returns rows of ``start`` and the number of each row's group; strings
    without an equal are left out.
    """
    eight = _eights(data, ">")
    rows, group = np.arange(len(start)), np.zeros(len(start), dtype=np.int64)

    def split(key: np.ndarray) -> np.ndarray:
        """Split every group by ``key``; says which rows are not alone."""
        nonlocal rows, group
        order = np.argsort(key) if not group.any() else np.lexsort([key, group])
        rows, key, old = rows[order], key[order], group[order]
        head = _heads(old, key)
        group = np.cumsum(head) - 1
        return ~(head & np.append(head[1:], True))

    # Multikey sort: compare eight bytes, go deeper only among equals.
    for depth in SHALLOW:
        shared = split(eight[start[rows] + depth])
        rows, group = rows[shared], group[shared]
    # Blind tries: each group is a node that skips the bytes all its strings
    # share and branches at the first eight that differ.
    done_rows, done_groups, named = [], [], 0
    level = np.zeros(len(rows), dtype=np.int64)
    while len(rows):
        head = np.flatnonzero(_heads(group))
        size = np.diff(np.append(head, len(rows)))
        first = np.repeat(start[rows[head]], size)
        branch = np.full(len(head), len(DEEP))
        for k in range(len(DEEP) - 1, -1, -1):
            differs = eight[start[rows] + DEEP[k]] != eight[first + DEEP[k]]
            branch[np.logical_or.reduceat(differs, head)] = k
        level = np.repeat(branch, size)
        leaf = level == len(DEEP)
        done_rows.append(rows[leaf])
        done_groups.append(named + np.repeat(np.arange(len(head)), size)[leaf])
        named += len(head)
        rows, group, level = rows[~leaf], group[~leaf], level[~leaf]
        if len(rows):
            shared = split(eight[start[rows] + np.array(DEEP)[level]])
            rows, group = rows[shared], group[shared]
    return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (done_rows, done_groups))


def _packed(*arrays: np.ndarray) -> list[pa.Array]:
    return [pa.array([a.tobytes()], pa.large_binary()) for a in arrays]


def _joined(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove repeated passages from ``docs`` (``doc_id``, ``text``).

    Texts are treated as UTF-8 bytes; null counts as empty.  Returns one row per
    input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs), ``kept`` (what is left, as bytes: a run may end inside a character)
    and ``kept_sha256``.  Passages never cross documents, and are judged on the
    input.  Of equal documents the one with the smallest id stays whole; rows
    that share an id do not remove each other's text.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // PART_BYTES))
    tasks = 3 * parts  # sorting needs several times the memory of the text
    kind = docs.schema["doc_id"].dataType.simpleString()
    corpus = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int").alias("part"))

    def keys(h: np.ndarray) -> np.ndarray:
        """Anchor hash as the number of its task, then 32 bits."""
        return ((h >> np.uint64(32)) % np.uint64(tasks) << np.uint64(32)) | (h & np.uint64((1 << 32) - 1))

    def by_task(part: int, key: np.ndarray, *more: np.ndarray) -> Iterator[tuple]:
        """Split arrays, sorted by ``key``, by task."""
        task = (key >> np.uint64(32)).astype(np.int64)
        cuts = np.searchsorted(task, np.arange(tasks + 1))
        for t in np.flatnonzero(np.diff(cuts)):
            yield (int(t), part, *[a[cuts[t]:cuts[t + 1]] for a in (key, *more)])

    def list_anchors(table: pa.Table) -> pa.Table:
        """Anchors of one part, and whether several of its documents have it."""
        part, seen, several = table.column("part")[0].as_py(), [], []
        for slab in slabs(table.column("text"), 1 << 20):
            start, _, h = stretches(slab)
            key, doc = keys(h), np.searchsorted(slab.bounds, start, side="right")
            order = np.lexsort([doc, key])
            key, doc = key[order], doc[order]
            head = _heads(key)
            seen.append(key[head])
            several.append(np.unique(key[1:][(key[1:] == key[:-1]) & (doc[1:] != doc[:-1])]))
        key, count = np.unique(np.concatenate(seen), return_counts=True)
        many = (count > 1) | np.isin(key, np.concatenate(several))
        rows = [(t, p, k.astype(np.uint32).tobytes(), np.packbits(m).tobytes()) for t, p, k, m in by_task(part, key, many)]
        return pa.table(list(map(list, zip(*rows))) or [[]] * 4, schema=pa.schema([
            ("task", pa.int32()), ("part", pa.int32()), ("anchors", pa.binary()), ("several", pa.binary())]))

    def find_shared(table: pa.Table) -> pa.Table:
        """For each part, its anchors that more than one document has."""
        lists = [np.frombuffer(x, np.uint32) for x in table.column("anchors").to_pylist()]
        several = np.concatenate([np.unpackbits(np.frombuffer(x, np.uint8), count=len(a)).astype(bool)
                                  for x, a in zip(table.column("several").to_pylist(), lists)])
        every = np.concatenate(lists)
        key, count = np.unique(every, return_counts=True)
        shared = (count > 1) | np.isin(key, every[several])
        key = key[shared]
        return pa.table([table.column("part"), table.column("task"), pa.array([
            a[np.isin(a, key)].tobytes() for a in lists], pa.binary())], names=["part", "task", "anchors"])

    def send_stretches(table: pa.Table, shared: pa.Table) -> pa.Table:
        """The distinct stretches of a part at shared anchors, with the smallest
        id that has each, and all their places."""
        schema = pa.schema([("task", pa.int32()), ("part", pa.int32()), *[(c, pa.binary()) for c in (
            "bytes", "sizes", "ids", "counts", "own", "docs", "starts")]])
        if not table.num_rows or not shared.num_rows:
            return schema.empty_table()
        table = _in_order(table)
        wanted = np.sort(np.concatenate([
            np.frombuffer(a, np.uint32).astype(np.uint64) | np.uint64(t << 32)
            for t, a in zip(shared.column("task").to_pylist(), shared.column("anchors").to_pylist())]))
        found = []
        for slab in slabs(table.column("text"), 1 << 20):
            start, count, h = stretches(slab)
            key = keys(h)
            at = np.minimum(np.searchsorted(wanted, key), len(wanted) - 1)
            hit = np.flatnonzero(wanted[at] == key) if len(wanted) else np.zeros(0, np.int64)
            start, count, key = start[hit], count[hit], key[hit]
            doc = np.searchsorted(slab.bounds, start, side="right") - 1
            # The key leads, so that equal stretches and tasks stand together.
            cell = np.zeros((len(hit), 8 + STRETCH + 1), dtype=np.uint8)
            cell[:, :8] = key.astype(">u8").view(np.uint8).reshape(-1, 8)
            length = count + LENGTH - 1
            place = np.arange(STRETCH)
            padded = np.append(slab.data, np.zeros(STRETCH, np.uint8))
            cell[:, 8:-1] = np.where(place < length[:, None], padded[start[:, None] + place], 0)
            cell[:, -1] = length
            found.append((cell, (doc + slab.first).astype(np.uint32), (start - slab.bounds[doc]).astype(np.uint32)))
        cell, doc, start = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(cell.view(f"V{cell.shape[1]}").ravel(), kind="stable")
        cell, doc, start = cell[order], doc[order], start[order]
        head = np.ones(len(cell), dtype=bool)
        head[1:] = (cell[1:] != cell[:-1]).any(axis=1)
        first = np.flatnonzero(head)
        place_ids = table.column("doc_id").to_numpy()[doc]
        ids = place_ids[first]
        key = cell[first, :8].copy().view(">u8").ravel().astype(np.uint64)
        places = np.append(first, len(cell))
        # Places of a stretch ascend by id; so many have its smallest one.
        own_places = np.add.reduceat(place_ids == np.repeat(ids, np.diff(places)), first, dtype=np.uint32) \
            if len(first) else first.astype(np.uint32)
        rows = []
        for t, p, _, at in by_task(table.column("part")[0].as_py(), key, np.arange(len(first))):
            some = cell[first[at]]
            size, span = some[:, -1], slice(places[at[0]], places[at[-1] + 1])
            inside = np.arange(STRETCH) < size[:, None]
            rows.append((
                t, p, some[:, 8:-1][inside].tobytes(), size.tobytes(), ids[at].astype(np.int64).tobytes(),
                np.diff(places[at[0]:at[-1] + 2]).astype(np.uint32).tobytes(), own_places[at].tobytes(),
                doc[span].tobytes(), start[span].tobytes()))
        return pa.table(list(map(list, zip(*rows))) or [[]] * 9, schema=schema)

    def find_repeats(table: pa.Table) -> pa.Table:
        """Sort the strings of one task and mark those that a smaller id has."""
        size = _joined(table.column("sizes"), "u1").astype(np.int64)
        data = np.append(_joined(table.column("bytes"), "u1"), np.zeros(8, np.uint8))
        ids, count, own = (_joined(table.column(c), k) for c, k in (("ids", "i8"), ("counts", "u4"), ("own", "u4")))
        count = count.astype(np.int64)
        begin = np.cumsum(size) - size
        strings = size - LENGTH + 1
        owner = np.repeat(np.arange(len(size)), strings)
        start = np.arange(len(owner)) + np.repeat(begin - np.cumsum(strings) + strings, strings)
        rows, group = equal_strings(data, start)
        order = np.argsort(group, kind="stable")
        rows, group = rows[order], group[order]
        repeated = np.zeros(len(start), dtype=bool)
        if len(rows):
            head = np.flatnonzero(_heads(group))
            least = np.repeat(np.minimum.reduceat(ids[owner[rows]], head), np.diff(np.append(head, len(rows))))
            repeated[rows] = least < ids[owner[rows]]
        # All strings of a stretch overlap, so the repeated ones cover one run.
        offset, at = start - begin[owner], np.flatnonzero(repeated)
        low, high = np.full(len(size), STRETCH), np.zeros(len(size), dtype=np.int64)
        np.minimum.at(low, owner[at], offset[at])
        np.maximum.at(high, owner[at], offset[at] + LENGTH)
        # At places with a larger id than the stretch's smallest, all is repeated.
        out, stretch, place = [], 0, 0
        doc, where = _joined(table.column("docs"), "u4"), _joined(table.column("starts"), "u4")
        sizes = [len(x) for x in table.column("sizes").to_pylist()]
        for part, n in zip(table.column("part").to_pylist(), sizes):
            places = count[stretch:stretch + n]
            total = int(places.sum())
            span = slice(place, place + total)
            which = np.repeat(np.arange(stretch, stretch + n), places)
            later = np.arange(total) - np.repeat(np.cumsum(places) - places, places) >= own[which]
            a = where[span] + np.where(later, 0, low[which])
            b = where[span] + np.where(later, size[which], high[which])
            good = b > a
            out.append((part, doc[span][good].tobytes(), a[good].astype(np.uint32).tobytes(),
                        (b - a)[good].astype(np.uint8).tobytes()))
            stretch, place = stretch + n, place + total
        return pa.table(list(map(list, zip(*out))), schema=pa.schema([
            ("part", pa.int32()), *[(c, pa.binary()) for c in ("docs", "starts", "sizes")]]))

    def cut(table: pa.Table, spans: pa.Table) -> pa.Table:
        """Take the marked runs out of the texts of one part."""
        table = _in_order(table)
        doc, start, size = (_joined(spans.column(c), k) for c, k in (("docs", "u4"), ("starts", "u4"), ("sizes", "u1")))
        order = np.lexsort([start, doc])
        doc, start = doc[order].astype(np.int64), start[order].astype(np.int64)
        end = start + size[order]
        firsts = np.searchsorted(doc, np.arange(table.num_rows + 1))
        rows = []
        for slab in slabs(table.column("text"), 1 << 20):
            for i in range(len(slab)):
                text = slab.data[slab.bounds[i]:slab.bounds[i + 1]]
                own = slice(firsts[slab.first + i], firsts[slab.first + i + 1])
                depth = np.bincount(start[own], minlength=len(text) + 1) - np.bincount(end[own], minlength=len(text) + 1) \
                    if own.stop > own.start else np.zeros(len(text) + 1, dtype=np.int64)
                gone = np.cumsum(depth)[:-1] > 0
                kept = text[~gone].tobytes()
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((len(text), int(gone.sum()), runs, kept, hashlib.sha256(kept).hexdigest()))
        return pa.table([table.column("doc_id"), *map(list, zip(*rows))] if rows else [[]] * 6, names=[
            "doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    by_part = corpus.groupBy("part")
    anchors = by_part.applyInArrow(list_anchors, "task int, part int, anchors binary, several binary")
    shared = anchors.groupBy("task").applyInArrow(find_shared, "part int, task int, anchors binary")
    sent = by_part.cogroup(shared.groupBy("part")).applyInArrow(
        send_stretches, "task int, part int, bytes binary, sizes binary, ids binary, counts binary, own binary, docs binary, starts binary")
    spans = sent.groupBy("task").applyInArrow(find_repeats, "part int, docs binary, starts binary, sizes binary")
    return by_part.cogroup(spans.groupBy("part")).applyInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
