"""Stored models and exports after interrupted, repeated and empty runs."""

from __future__ import annotations

import csv
import glob

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer

from cohortlens.models import registry
from cohortlens.operators.summaries import sort_report
from cohortlens.sources import snapshots


def _model(spark, *codes):
    rows = spark.createDataFrame([(c,) for c in codes], "code string")
    return PipelineModel(stages=[StringIndexer(inputCol="code", outputCol="i").fit(rows)])


def test_half_written_model_is_never_loaded(spark, tmp_path):
    store = str(tmp_path)
    with pytest.raises(FileNotFoundError, match="publish_models"):
        registry.load(spark, store, "m")
    # A save that stopped before its facts, and one within the model's files.
    _model(spark, "half").save(f"{store}/m/0/model")
    (tmp_path / "m" / "1" / "model" / "metadata").mkdir(parents=True)
    model = registry.stored(spark, store, "m", lambda: _model(spark, "first"))
    assert model.stages[0].labels == ["first"]
    assert registry.stored(spark, store, "m", lambda: pytest.fail("trained again")).stages[0].labels == ["first"]
    registry.publish(spark, store, "m", _model(spark, "second"), share=0.5, other=None)
    model, facts = registry.load(spark, store, "m")
    assert model.stages[0].labels == ["second"] and facts == {"share": 0.5, "other": None}


def test_snapshot_shows_finished_commits_only(spark, tmp_path):
    root = str(tmp_path)
    assert snapshots.latest(spark, root) is None
    snapshots.commit(spark, root, {"a": ["x"]})
    (tmp_path / "commits" / "1").mkdir()  # a commit that stopped
    assert snapshots.latest(spark, root) == {"a": ["x"]}
    snapshots.commit(spark, root, {"a": ["x", "y"]})
    assert snapshots.latest(spark, root) == {"a": ["x", "y"]}
