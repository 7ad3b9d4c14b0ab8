"""Language identification by compression.

A text compresses best with a dictionary of its own language.  For every
language a raw-content dictionary is cut from labelled texts; each text is
compressed with all of them and the smallest result names the language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: The dictionary of a language: so many excerpts of so many characters.
EXCERPTS, EXCERPT_CHARS = 400, 400


def plain(text: Column) -> Column:
    """The lower-case words of ``text``, without digits, marks and symbols."""
    return F.lower(F.regexp_replace(text, r"[^\p{L}]+", " "))


def fit_dictionaries(labelled: DataFrame, excerpts: int = EXCERPTS, chars: int = EXCERPT_CHARS) -> dict[str, bytes]:
    """One dictionary per non-null ``lang`` of ``labelled`` (``text``, ``lang``).

    The excerpts are the bounded training sample: the hash of a text gives it
    one of ``excerpts`` places, the text with the smallest hash takes the place,
    and the hash picks where it is cut.  Copies share a hash, so they take one
    place together.  Null and blank texts are left out.  No labelled text gives
    no dictionary.
    """
    draw = F.xxhash64("text")
    drawn = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        "lang", F.pmod(draw, F.lit(excerpts)).alias("place"), draw.alias("draw"), F.substring("text", F.pmod(
            draw, F.greatest(F.length("text") - chars, F.lit(1))).cast("int") + 1, chars).alias("excerpt"))
    rows = drawn.groupBy("lang", "place").agg(F.min(F.struct("draw", "excerpt")).alias("first")) \
        .select("lang", "place", plain(F.col("first.excerpt")).alias("excerpt")).collect()
    texts: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["place"])):
        texts.setdefault(row["lang"], []).append(row["excerpt"])
    return {lang: "\n".join(parts).encode() for lang, parts in texts.items()}


def identify(docs: DataFrame, dictionaries: dict[str, bytes], least_margin: float = 0.01, level: int = 6) -> DataFrame:
    """The language of every whole text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``lang_pred``, ``score`` (0 to 1, from the bytes saved
    over the runner-up), and ``accepted``: false where the runner-up is less than
    ``least_margin`` larger, so that callers can reject close calls.  Null texts
    and texts without a letter are ``und`` with score 0.  Ties go to the language
    that comes first by name.  Without dictionaries every text is ``und``.
    """
    names = sorted(dictionaries)
    held = [dictionaries[name] for name in names]

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        coders = []
        for content in held:
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=level)
            coders.append(zstandard.ZstdCompressor(level=level, dict_data=words, write_content_size=False))
        for batch in batches:
            sizes = np.full((batch.num_rows, max(len(names), 2)), np.inf)
            texts = batch.column("text").cast(pa.large_binary())
            for i, written in enumerate(batch.column("written").to_pylist()):
                if written:
                    text = texts[i].as_buffer()
                    sizes[i, :len(names)] = [len(coder.compress(text)) for coder in coders]
            best = sizes.argmin(axis=1)
            two = np.sort(sizes, axis=1)[:, :2]
            known = np.isfinite(two[:, 0])
            saved = np.where(known, two[:, 1] - np.where(known, two[:, 0], 0), 0)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([names[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string()),
                pa.array(np.where(known, 1 / (1 + np.exp(-np.minimum(saved, 1e3) / 4)), 0.0)),
                pa.array(known & (saved >= least_margin * np.where(known, two[:, 0], 0)))],
                ["doc_id", "lang_pred", "score", "accepted"])

    key = docs.schema["doc_id"].dataType.simpleString()
    written = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("written")
    return docs.select("doc_id", plain(F.col("text")).alias("text"), written).mapInArrow(
        compare, f"doc_id {key}, lang_pred string, score double, accepted boolean")
