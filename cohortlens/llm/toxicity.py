"""Toxic spans by a linear-chain conditional random field.

Words are tagged *toxic* or *other*.  The field sees each word and its first
few bytes (so inflected forms share evidence) and how tags follow each other.
Forward-backward gives every word's probability of being toxic; a document's
score and its offending places come from those.

Only documents are labelled, so word labels are derived first: in a toxic
document, the words whose features occur in toxic documents far more often
than in clean ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.textblocks import Slab, Words, passages, plain_words, slabs

#: Runs of so many words advance together; a document's runs form one chain.
RUN = 64
PREFIXES = (4, 5, 6)
BITS = 20
#: The bounded training sample: so many clean and toxic documents, none longer than so many characters.
SAMPLE_DOCS, SAMPLE_CHARS = (3000, 1000), 20_000


@dataclass
class Tagger:
    """Weights of the field, and of the document score over its marginals."""

    weights: np.ndarray
    steps: np.ndarray
    document: np.ndarray


def _features(slab: Slab):
    """Words of the slab and the feature numbers of each (one row per kind)."""
    found = plain_words(slab, PREFIXES)
    return found, (np.vstack([found.hash[None], found.heads]) >> np.uint64(64 - BITS)).astype(np.int64)


def _runs(odds: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words' odds in a (run, place) grid, where each word is in it, which
    places hold words, and each run's number within its document."""
    counts = np.diff(firsts)
    runs = -(-counts // RUN)
    head = np.concatenate(([0], np.cumsum(runs)))
    place = np.arange(firsts[-1]) + np.repeat(head[:-1] * RUN - firsts[:-1], counts)
    grid, mask = np.ones(head[-1] * RUN), np.zeros(head[-1] * RUN, dtype=bool)
    grid[place], mask[place] = odds, True
    return grid.reshape(-1, RUN), place, mask.reshape(-1, RUN), np.arange(head[-1]) - np.repeat(head[:-1], runs)


def _between_runs(grid: np.ndarray, mask: np.ndarray, number: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What reaches each run from the document's earlier words and from its later
    ones, as ratios toxic : other.

    A run changes a message by a 2 x 2 matrix, the product of its words' steps.
    These products carry messages over whole runs, so long documents cost one
    short step a run.
    """
    into, back = np.ones((len(grid), 2)), np.ones((len(grid), 2))
    if number.max(initial=0):
        product = np.tile(np.eye(2), (len(grid), 1, 1))
        for t in range(RUN):
            step = np.where((number == 0)[:, None, None] & (t == 0), np.eye(2), steps) * np.stack(
                [np.ones(len(grid)), grid[:, t]], axis=1)[:, None, :]
            product = np.where(mask[:, t, None, None], product @ step, product)
            product /= product.max(axis=(1, 2), keepdims=True)
        order = np.argsort(number, kind="stable")
        levels = np.split(order, np.flatnonzero(np.diff(number[order])) + 1)[1:]
        for run in levels:
            message = np.einsum("ni,nij->nj", into[run - 1], product[run - 1])
            into[run] = message / message.max(axis=1, keepdims=True)
        for run in reversed(levels):
            message = np.einsum("nij,nj->ni", product[run], back[run])
            back[run - 1] = message / message.max(axis=1, keepdims=True)
    return into[:, 1] / into[:, 0], back[:, 1] / back[:, 0]


def _messages(odds: np.ndarray, firsts: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages as ratios toxic : other, for every word;
    each document is one chain.

    ``odds`` are the words' own odds; ``steps[a, b]`` weighs tag b after tag a.
    """
    grid, place, mask, number = _runs(odds, firsts)
    into, later = _between_runs(grid, mask, number, steps)

    def onward(r: np.ndarray) -> np.ndarray:
        return (steps[0, 1] + r * steps[1, 1]) / (steps[0, 0] + r * steps[1, 0])

    ahead, back = np.empty_like(grid), np.empty_like(grid)
    ahead[:, 0] = grid[:, 0] * np.where(number == 0, 1.0, onward(into))
    for t in range(1, RUN):
        ahead[:, t] = grid[:, t] * onward(ahead[:, t - 1])
    back[:, -1] = later
    for t in range(RUN - 2, -1, -1):
        r = grid[:, t + 1] * back[:, t + 1]
        back[:, t] = np.where(mask[:, t + 1], (steps[1, 0] + r * steps[1, 1]) / (steps[0, 0] + r * steps[0, 1]), 1.0)
    return ahead.ravel()[place], back.ravel()[place]


def _odds(tagger: Tagger, numbers: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(tagger.weights[numbers].sum(axis=0) + tagger.steps[2, 0], -30, 30)).astype(np.float64)


def marginals(tagger: Tagger, numbers: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The probability that each word is toxic."""
    ahead, back = _messages(_odds(tagger, numbers), firsts, np.exp(tagger.steps[:2]))
    both = ahead * back
    return both / (1 + both)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _summary(chance: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Per document: 1, log of the expected toxic words, and log odds of the
    most toxic one."""
    some = np.flatnonzero(np.diff(firsts))
    out = np.tile([1.0, 0.0, -9.0], (len(firsts) - 1, 1))
    if len(some):
        out[some, 1] = np.log1p(np.add.reduceat(chance, firsts[some]))
        top = np.clip(np.maximum.reduceat(chance, firsts[some]), 1e-4, 1 - 1e-4)
        out[some, 2] = np.log(top / (1 - top))
    return out


def _originals(numbers: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """False for most copies and near copies of an earlier document: those whose
    four-word passages have the same smallest hash."""
    word = numbers[0].astype(np.uint64)
    passage = np.append(passages(word, 4), word[-3:])
    some = np.flatnonzero(np.diff(firsts))
    least = np.arange(len(firsts) - 1, dtype=np.uint64)
    least[some] = np.minimum.reduceat(passage, firsts[some])
    out = np.zeros(len(least), dtype=bool)
    out[np.unique(least, return_index=True)[1]] = True
    return out


def _word_labels(numbers: np.ndarray, firsts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Words of toxic documents with a feature that marks toxic documents: nine
    in ten documents that have it are toxic, and more than chance explains,
    given how many features are looked at.  Copies of a document count once."""
    original = _originals(numbers, firsts)
    doc = np.repeat(np.arange(len(toxic)), np.diff(firsts))
    marked = np.zeros(numbers.shape[1], dtype=bool)
    usual = np.clip(toxic[original].mean(), 1e-6, 1 - 1e-6)
    for row in numbers:
        seen = np.unique((doc * (1 << BITS) + row)[original[doc]])
        feature, where = seen % (1 << BITS), toxic[seen // (1 << BITS)]
        held = np.bincount(feature, minlength=1 << BITS)
        bad = np.bincount(feature[where], minlength=1 << BITS)
        share = np.clip(bad / np.maximum(held, 1), 1e-9, 1 - 1e-9)
        # Chernoff bound on the chance of so many toxic ones among those that have it.
        surprise = held * (share * np.log(share / usual) + (1 - share) * np.log((1 - share) / (1 - usual)))
        marked |= ((share >= 0.9) & (surprise > np.log(20 * max((held > 0).sum(), 1))))[row]
    return marked & toxic[doc]


def fit(docs: DataFrame, labels: DataFrame, sample: tuple[int, int] = SAMPLE_DOCS, rounds: int = 30) -> Tagger:
    """Train on the texts of ``docs`` (``doc_id``, ``text``) that ``labels``
    (``doc_id``, ``toxic`` 0 or 1) covers.

    The sample is bounded: the ``sample`` (clean, toxic) labels whose ids have
    the smallest hashes, less those whose text is null or longer than
    :data:`SAMPLE_CHARS`.  Null labels are left out.  Without toxic examples the
    model scores everything low.  One task trains on the sample; only the
    weights reach the driver.
    """
    chosen = reduce(DataFrame.union, [
        labels.filter(F.col("toxic") == value).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        for value, most in enumerate(sample)])
    # Bounded by ``sample``, so the texts stay where they are.
    rows = docs.join(F.broadcast(chosen), "doc_id").filter(F.length("text") <= SAMPLE_CHARS) \
        .select("doc_id", "text", "toxic")

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            tagger = _train(pa.Table.from_batches(held).sort_by("doc_id"), rounds)
            yield pa.RecordBatch.from_arrays([
                pa.array([x.astype(np.float64).tobytes()], pa.binary())
                for x in (tagger.weights, tagger.steps, tagger.document)], ["weights", "steps", "document"])

    learnt = rows.repartition(1).mapInArrow(learn, "weights binary, steps binary, document binary").first()
    if learnt is None:
        return _untrained()
    weights, steps, document = (np.frombuffer(x, dtype=np.float64) for x in learnt)
    return Tagger(weights.astype(np.float32), steps.reshape(3, 2), document)


def _untrained() -> Tagger:
    # Row 2 of ``steps`` holds the bias of the toxic tag.
    return Tagger(np.zeros(1 << BITS), np.zeros((3, 2)), np.array([-3.0, 0.0, 0.0]))


def _train(rows: pa.Table, rounds: int) -> Tagger:
    toxic = rows.column("toxic").to_numpy().astype(bool)
    numbers, firsts = np.zeros((len(PREFIXES) + 1, 0), dtype=np.int64), np.zeros(1, dtype=np.int64)
    for slab in slabs(rows.column("text")):
        found, more = _features(slab)
        numbers = np.concatenate([numbers, more], axis=1)
        firsts = np.concatenate([firsts, firsts[-1] + found.firsts[1:]])
    tagger = _untrained()
    if not toxic.any() or not len(numbers[0]):
        return tagger

    truth = _word_labels(numbers, firsts, toxic)
    # Neighbouring words of one document.
    doc = np.repeat(np.arange(len(toxic)), np.diff(firsts))
    left = np.flatnonzero(doc[1:] == doc[:-1])
    counted = np.bincount(2 * truth[left] + truth[left + 1], minlength=4).reshape(2, 2)
    tagger.steps[2, 0] = np.log((truth.sum() + 1) / (len(truth) + 1))
    squares, step_squares = np.full(1 << BITS, 1e-6), np.full((3, 2), 1e-6)
    for _ in range(rounds):  # gradient ascent on the likelihood, with adaptive rates
        odds, steps = _odds(tagger, numbers), np.exp(tagger.steps[:2])
        ahead, back = _messages(odds, firsts, steps)
        both = ahead * back
        miss = truth - both / (1 + both)
        slope = sum(np.bincount(row, miss, 1 << BITS) for row in numbers) - 1e-2 * tagger.weights
        later, before = (odds * back)[left + 1], ahead[left]
        each = 1 / (steps[0, 0] + steps[0, 1] * later + steps[1, 0] * before + steps[1, 1] * before * later)
        expected = steps * [[each.sum(), (each * later).sum()], [(each * before).sum(), (each * before * later).sum()]]
        step_slope = np.vstack([counted - expected, [miss.sum(), 0]]) - 1e-2 * tagger.steps
        squares += slope ** 2
        step_squares += step_slope ** 2
        tagger.weights += 0.5 * slope / np.sqrt(squares)
        tagger.steps += 0.1 * step_slope / np.sqrt(step_squares)

    seen = _summary(marginals(tagger, numbers, firsts), firsts)
    tagger.document = np.zeros(3)
    for _ in range(25):  # Newton steps of a ridge logistic regression
        p = _logistic(seen @ tagger.document)
        curve = (seen * (p * (1 - p))[:, None]).T @ seen + np.eye(3)
        tagger.document += np.linalg.solve(curve, seen.T @ (toxic - p) - tagger.document)
    return tagger


def _tagged(slab: Slab, tagger: Tagger) -> tuple[Words, np.ndarray, np.ndarray]:
    """The slab's words, their probabilities and the documents' scores."""
    found, numbers = _features(slab)
    chance = marginals(tagger, numbers, found.firsts)
    return found, chance, _logistic(_summary(chance, found.firsts) @ tagger.document)


def without_toxic(docs: DataFrame, tagger: Tagger, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` (``text`` and any other columns) that score below
    ``limit``, decided where they are read, without a join."""
    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slab in slabs(batch.column("text")):
                yield batch.slice(slab.first, len(slab)).filter(pa.array(_tagged(slab, tagger)[2] < limit))

    return docs.mapInArrow(clean, docs.schema)


def tag(docs: DataFrame, tagger: Tagger, least: float = 0.5) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``score`` (0 to 1) and ``spans``: the runs of words
    whose probability is at least ``least``, as UTF-8 byte offsets ``start``
    (inclusive) and ``end`` (exclusive).  Null, empty and wordless texts get
    the lowest score and no spans.
    """
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slab in slabs(batch.column("text")):
                found, chance, scores = _tagged(slab, tagger)
                hit = np.flatnonzero(chance >= least)
                doc = np.searchsorted(found.firsts, hit, side="right") - 1
                head = np.ones(len(hit), dtype=bool)
                head[1:] = (np.diff(hit) > 1) | (np.diff(doc) > 0)
                last = np.roll(head, -1)
                spans = pa.StructArray.from_arrays([
                    pa.array(found.start[hit[head]] - slab.bounds[doc[head]], pa.int64()),
                    pa.array(found.end[hit[last]] - slab.bounds[doc[head]], pa.int64())], ["start", "end"])
                cuts = np.searchsorted(doc[head], np.arange(len(slab) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(slab.first, len(slab)), pa.array(scores),
                    pa.ListArray.from_arrays(pa.array(cuts), spans)], ["doc_id", "score", "spans"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {key}, score double, spans array<struct<start: long, end: long>>")
