"""Archive, shards, mix and graph helpers on small made-up rows."""

from __future__ import annotations

import base64
import hashlib

from pyspark.sql import functions as F

from cohortlens.llm import fair_mix, hilbert_shards, web_archive
from cohortlens.llm.components import connected_components


def test_archive_gives_back_every_record(spark, tmp_path):
    html = ["<p>é</p>", None, "", "<p>é</p>", "one", "<p>é</p>"]
    pages = spark.createDataFrame([(i, None if i == 4 else f"http://x/{i} a", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    web_archive.write_archive(pages, str(tmp_path / "a"))
    assert spark.read.parquet(str(tmp_path / "a" / "payloads")).count() == 3
    for r in web_archive.read_archive(spark, str(tmp_path / "a")).collect():
        data = (html[r.record_id] or "").encode()
        last = max(i for i, h in enumerate(html) if (h or "") == (html[r.record_id] or ""))
        assert bytes(r.payload) == data
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if r.record_id == last else ("revisit", last))
        head, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        assert int(head.decode().split("Content-Length: ")[1].split("\r\n")[0]) == len(rest) - 4
        assert rest.endswith((data if r.record_type == "response" else b"\r\n\r\n") + b"\r\n\r\n") and b"x/0 a" not in head


def test_curve_visits_neighbours(spark):
    """Consecutive places on the curve differ by one step in one dimension."""
    cells = spark.range(4096).selectExpr("id % 16 as x", "int(id / 16) % 16 as y", "int(id / 256) as z")
    places = {r.curve: (r.x, r.y, r.z) for r in hilbert_shards.curve_position(cells, ["x", "y", "z"], 4).collect()}
    assert sorted(places) == list(range(4096))
    assert all(sum(abs(a - b) for a, b in zip(places[i], places[i + 1])) == 1 for i in range(4095))


def test_shards_are_even_runs(corpus, nothing):
    narrow = corpus.select("doc_id", "lang", "source", F.length("text").alias("size"))
    rows = hilbert_shards.hilbert_shards(narrow, ["size", "lang", "source"], "doc_id", 7).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(7)) and sum(map(len, slots.values())) == corpus.count()
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert hilbert_shards.hilbert_shards(nothing.select("doc_id", "lang"), ["lang"], "doc_id", 7).count() == 0


def test_filters_on_look_alike_names_skip_shards(spark):
    """Four sources whose names share a long beginning, and twenty sizes."""
    rows = spark.range(4000).selectExpr("id as doc_id", "concat('common_name_', id % 4) as source", "id % 20 as size")
    placed = hilbert_shards.hilbert_shards(rows, ["size", "source"], "doc_id", 40)
    shards = [r.n for r in placed.groupBy("source").agg(F.countDistinct("shard").alias("n")).collect()]
    sizes = [r.n for r in placed.groupBy("size").agg(F.countDistinct("shard").alias("n")).collect()]
    assert max(shards) <= 14 and max(sizes) <= 14


def test_mix_meets_targets(spark, nothing):
    # Sources of 40, 400, 400 and (null) 10 documents of 10 words.
    rows = [(i, "w " * 10, s) for i, s in enumerate(["a"] * 40 + ["b"] * 400 + ["c"] * 400 + [None] * 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = fair_mix.mix(docs)
    got = {r.source: r for r in mixed.groupBy("source").agg(
        F.first("target").alias("target"), F.sum("taken").alias("taken"), F.max("copies").alias("most")).collect()}
    # Weights 1, 2, 3, 1: the null source stops at 3 times its size, and so does a.
    assert got[None].target == 300 and got["a"].target == 1200 and abs(got["b"].target - 2800) < 1e-6
    assert all(abs(r.taken - r.target) <= 10 and r.most <= 3 for r in got.values())
    assert sorted(map(str, mixed.collect())) == sorted(map(str, fair_mix.mix(docs.repartition(5)).collect()))
    assert fair_mix.mix(nothing).count() == 0


def test_components(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    edges = spark.createDataFrame([*chain, *star, (1, 1), (7, 200)], "a long, b long")
    got = {r.id: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in (7, *range(200, 260))}, 1: 1}
    assert connected_components(edges.limit(0)).count() == 0


def test_components_read_costly_edges_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    edges = spark.range(100, 160).selectExpr("id as a", "id + 1 as b").mapInArrow(count, "a long, b long")
    assert connected_components(edges).filter("component = 100").count() == 61
    assert seen.value == 60


def test_components_of_few_links_take_few_jobs(spark):
    edges = spark.range(100, 160).selectExpr("id as a", "id + 1 as b")
    spark.sparkContext.setJobGroup("few-links", "components of a chain")
    got = connected_components(edges).filter("component = 100").count()
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("few-links"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert got == 61 and jobs <= 15
