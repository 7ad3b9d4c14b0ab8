"""Find passages of benchmark items in training documents.

Items are cut into short word passages, which all serve as seeds: where a
document has a seed of an item, the item is aligned with the words around it by
the Smith-Waterman method.  Inserted, dropped and replaced words cost a little
each, so edited copies still score high.  Places that hold too few words of the
item for the least score, as around a common phrase, are not aligned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.textblocks import Slab, Words, passages, plain_words, slabs

SEED_WORDS = 2
MATCH, MISMATCH, GAP = 2, -1, -1
#: So many bytes of item texts are compared in one pass over the documents.
BLOCK_BYTES = 4 << 20
#: Seeds found in a text that are held at a time.
MOST_HITS = 1 << 20
#: Words are looked up in a window by so many bits of their hash.
MARK_BITS = 12


class Seeds:
    """The passages of a block of items, for look-up by hash."""

    def __init__(self, found: Words, length: int):
        self.words = found.hash
        self.firsts = found.firsts
        item = np.repeat(np.arange(len(found.firsts) - 1), np.diff(found.firsts))
        grams = passages(found.hash, length)
        inside = item[:len(grams)] == item[length - 1:] if len(grams) else np.zeros(0, dtype=bool)
        place = np.flatnonzero(inside)
        order = np.argsort(grams[place], kind="stable")
        self.length = length
        self.hash, self.place = grams[place][order], place[order]
        self.item = item[self.place]

    def hits(self, text: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (word of the text, row of the seed table) with equal passages,
        in blocks of about :data:`MOST_HITS`.  They may run over the end of a
        document: alignment does not."""
        if not len(self.hash):
            return
        top = np.uint64(44)
        near = np.zeros(1 << 20, dtype=bool)
        near[self.hash >> top] = True
        grams = passages(text.hash, self.length)
        at = np.flatnonzero(near[grams >> top])
        low = np.searchsorted(self.hash, grams[at])
        count = np.searchsorted(self.hash, grams[at], side="right") - low
        found = np.flatnonzero(count)
        at, low, count = at[found], low[found], count[found]
        block = np.cumsum(count) // MOST_HITS
        for some in np.split(np.arange(len(at)), np.flatnonzero(np.diff(block)) + 1):
            n = count[some]
            rows = np.arange(n.sum()) + np.repeat(low[some] - np.cumsum(n) + n, n)
            yield np.repeat(at[some], n), rows


def align(item: np.ndarray, lengths: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of each row of ``item`` (padded with 0 beyond
    ``lengths``) with the same row of ``text`` (padded with 1): its score, and
    the column of ``text`` where it ends."""
    slope = GAP * np.arange(text.shape[1] + 1)
    above = np.zeros((len(text), text.shape[1] + 1), dtype=np.int64)
    best, end = np.zeros(len(text), dtype=np.int64), np.zeros(len(text), dtype=np.int64)
    for i in range(item.shape[1]):
        here = np.maximum(above + GAP, 0)
        here[:, 1:] = np.maximum(here[:, 1:], above[:, :-1] + np.where(text == item[:, i, None], MATCH, MISMATCH))
        # A gap in the item extends any earlier cell of the row.
        here = np.maximum.accumulate(here - slope, axis=1) + slope
        here[i >= lengths] = 0
        top = here.argmax(axis=1)
        score = here[np.arange(len(here)), top]
        better = score > best
        best[better], end[better] = score[better], top[better]
        above = here
    return best, end


def _may_match(item: np.ndarray, lengths: np.ndarray, text: np.ndarray, least: float) -> np.ndarray:
    """Whether enough words of each row of ``item`` occur in the same row of
    ``text`` for a score of ``least``.  Words that share their low hash bits are
    taken for equal, so no row that reaches the score is ruled out."""
    low = np.uint64((1 << MARK_BITS) - 1)
    row = np.arange(len(item))[:, None]
    marks = np.zeros((len(item), 1 << MARK_BITS), dtype=bool)
    marks[row, (text & low).astype(np.int64)] = True
    there = marks[row, (item & low).astype(np.int64)] & (np.arange(item.shape[1]) < lengths[:, None])
    return MATCH * there.sum(axis=1) / (MATCH * lengths) >= least


def _compare(text: Words, seeds: Seeds, least: float, most_cells: int = 4_000_000) -> tuple[np.ndarray, ...]:
    """Documents, items and similarity (best score over that of an exact copy),
    once per document and item with a similarity of at least ``least``."""
    found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0))]
    for at, rows in seeds.hits(text):
        doc = np.searchsorted(text.firsts, at, side="right") - 1
        item = seeds.item[rows]
        length = np.diff(seeds.firsts)[item]
        slack = length // 4 + 4
        # Where the item would begin; seeds of one copy agree up to its edits.
        begin = at - (seeds.place[rows] - seeds.firsts[item])
        _, one = np.unique(np.stack([doc, item, begin // slack]), axis=1, return_index=True)
        one = one[np.argsort(length[one], kind="stable")]
        doc, item, length, begin, slack = doc[one], item[one], length[one], begin[one], slack[one]
        done = 0
        while done < len(one):  # items of similar length together
            width = int((length + 4 * slack)[done:done + 1000].max())
            batch = slice(done, done + max(1, min(1000, most_cells // width)))
            n = length[batch]
            i = np.arange(n.max())
            words = np.where(i < n[:, None], seeds.words[np.minimum(
                seeds.firsts[item[batch], None] + i, len(seeds.words) - 1)], np.uint64(0))
            j = begin[batch, None] - 2 * slack[batch, None] + np.arange(width)
            inside = (j >= text.firsts[doc[batch], None]) & (j < text.firsts[doc[batch] + 1, None])
            window = np.where(inside, text.hash[np.clip(j, 0, len(text.hash) - 1)], np.uint64(1))
            some = np.flatnonzero(_may_match(words, n, window, least))
            scores = align(words[some], n[some], window[some])[0] / (MATCH * n[some])
            close = scores >= least
            found.append((doc[batch][some][close], item[batch][some][close], scores[close]))
            done = batch.stop
    doc, item, scores = map(np.concatenate, zip(*found))
    pairs, back = np.unique(np.stack([doc, item]), axis=1, return_inverse=True)
    best = np.zeros(pairs.shape[1])
    np.maximum.at(best, back.ravel(), scores)
    return pairs[0], pairs[1], best


def _blocks(items: DataFrame, most_bytes: int) -> Iterator[pa.Table]:
    """The items, in tables of about ``most_bytes`` of text each."""
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-total // most_bytes)
    for block in range(n):
        yield items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == block).select("item_id", "text").toArrow()


def find_leaks(docs: DataFrame, items: DataFrame, least: float = 0.5, seed_words: int = SEED_WORDS,
               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Pairs of ``docs`` (``doc_id``, ``text``) and ``items`` (``item_id``,
    ``text``) in which the document holds a copy of the item, edited or not.

    Returns ``doc_id``, ``item_id`` and ``similarity`` (alignment score over that
    of an exact copy, at least ``least``).  Words are compared without case and
    punctuation.  Null and empty texts match nothing, nor do items of fewer than
    ``seed_words`` words or copies in which no ``seed_words`` words in a row are
    left as they were.  Repeated items count once; repeated documents are
    reported each.  The documents are read once per block of items.
    """
    key, item_key = (df.schema[c].dataType.simpleString() for df, c in ((docs, "doc_id"), (items, "item_id")))
    texts = docs.select("doc_id", "text")

    def compare(block: pa.Table) -> DataFrame:
        whole = next(iter(slabs(block.column("text"), 1 << 62)))
        seeds = Seeds(plain_words(Slab(0, whole.data, whole.bounds)), seed_words)
        ids = block.column("item_id").combine_chunks()

        def look(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for slab in slabs(batch.column("text")):
                    doc, item, similarity = _compare(plain_words(slab), seeds, least)
                    yield pa.RecordBatch.from_arrays([
                        batch.column("doc_id").slice(slab.first, len(slab)).take(pa.array(doc)),
                        ids.take(pa.array(item)), pa.array(similarity)],
                        ["doc_id", "item_id", "similarity"])

        return texts.mapInArrow(look, f"doc_id {key}, item_id {item_key}, similarity double")

    found = [compare(block) for block in _blocks(items.dropDuplicates(["item_id", "text"]), block_bytes) if len(block)]
    return reduce(DataFrame.unionByName, found, docs.sparkSession.createDataFrame(
        [], f"doc_id {key}, item_id {item_key}, similarity double"))
