"""Read only those files of a growing table that a job has not read yet."""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cohortlens.session import ensure_checkpoint_dir

_KEYS = ["path", "length", "modificationTime"]


@dataclass(frozen=True)
class Unread:
    """``rows`` of the files not read before, and whether that is the whole table
    (``anew``): at the first call, and after a known file has gone or changed.
    ``files`` names the lists of files that count as read once ``rows`` are safe."""

    rows: DataFrame
    anew: bool
    files: list[str]


def unread(spark: SparkSession, table: str, lists: list[str], store: str) -> Unread | None:
    """What the Parquet table at ``table`` has beyond the files on ``lists``, as
    an earlier call returned them; None if nothing.

    Spark compares the files by path, size and time, so a load counts as new
    whatever dates its rows carry.  The new list goes to a folder under ``store``.
    A job that keeps the lists together with its results reads each file once; if it
    stops in between, it gets the same files again.
    """
    ensure_checkpoint_dir(spark)
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table).select(_KEYS).checkpoint()
    known = spark.read.schema(found.schema).parquet(*lists) if lists else None
    anew = known is None or not known.join(found, _KEYS, "left_anti").isEmpty()
    new = found if anew else found.join(known, _KEYS, "left_anti")
    if anew:
        rows = spark.read.parquet(table)
    else:
        # As many names as files came in since the last call.
        names = [r.path for r in new.select("path").collect()]
        if not names:
            return None
        rows = spark.read.option("basePath", table).schema(spark.read.parquet(table).schema).parquet(*names)
    entry = os.path.join(store, "files", uuid.uuid4().hex)
    new.write.parquet(entry)
    return Unread(rows, anew, [entry] if anew else [*lists, entry])
