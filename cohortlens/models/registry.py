"""Stored models that can be found only once they are complete.

A model is saved as many files, one after another.  Each entry therefore has a
folder of its own, and its one-row table of facts is written last: an entry
without finished facts does not exist for readers.  A save that stops half-way
leaves the earlier entries in force, and the next save starts a new one.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession


def publish(spark: SparkSession, store: str, name: str, model: PipelineModel, **facts: float | None) -> None:
    """Add an entry for ``name`` with ``facts`` about the model; readers then
    get it instead of earlier ones."""
    entry = os.path.join(store, name, uuid.uuid4().hex)
    model.save(os.path.join(entry, "model"))
    spark.createDataFrame([(json.dumps(facts),)], "facts string").coalesce(1).write.parquet(os.path.join(entry, "facts"))


def _newest(spark: SparkSession, store: str, name: str) -> str | None:
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(store, name), "*/facts/_SUCCESS")
    entries = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done) or []
    times = [(e.getModificationTime(), e.getPath().getParent().getParent().toString()) for e in entries]
    return max(times)[1] if times else None


def load(spark: SparkSession, store: str, name: str) -> tuple[PipelineModel, dict[str, float | None]]:
    """The newest complete model called ``name``, and its facts; never trains one."""
    entry = _newest(spark, store, name)
    if entry is None:
        raise FileNotFoundError(f"no complete model {name} in {store}; publish_models stores the models")
    facts = spark.read.parquet(os.path.join(entry, "facts")).first().facts
    return PipelineModel.load(os.path.join(entry, "model")), json.loads(facts)


def stored(spark: SparkSession, store: str, name: str, train: Callable[[], PipelineModel]) -> PipelineModel:
    """The newest complete model called ``name``; trained and stored first if there is none."""
    if _newest(spark, store, name) is None:
        publish(spark, store, name, train())
    return load(spark, store, name)[0]
