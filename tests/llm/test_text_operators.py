"""Operators that read whole texts, against plain versions of what they do."""

from __future__ import annotations

import hashlib
import itertools
import os
import re
import subprocess
import sys
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

import corpus_pipeline
from cohortlens.llm import decontaminate, language_id, near_dedup, passage_dedup, quality_rules, token_codes, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _texts(df):
    return {r.doc_id: r.text or "" for r in df.collect()}


def test_repeated_passages(corpus, nothing):
    seen, expected = set(), {}
    for doc_id, text in sorted(_texts(corpus).items()):
        data = text.encode()
        strings = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = np.zeros(len(data) + 1, dtype=bool)
        for i, s in enumerate(strings):
            gone[i:i + 50] |= s in seen
        seen.update(strings)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(data)))
        expected[doc_id] = (len(data), int(gone.sum()), runs, kept, hashlib.sha256(kept).hexdigest())
    rows = passage_dedup.remove_repeats(corpus).collect()
    assert len(rows) == corpus.count()
    for r in rows:
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept), r.kept_sha256) == expected[r.doc_id], r.doc_id
    assert passage_dedup.remove_repeats(nothing).count() == 0


def _exact_groups(texts, length):
    sets = {}
    for doc_id, text in texts.items():
        words = [w.lower() if w.isascii() else w for w in WORD.findall(text)]
        grams = {tuple(words[i:i + length]) for i in range(len(words) - length + 1)}
        sets[doc_id] = grams or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_duplicates(corpus, nothing, monkeypatch):
    for length in (2, 5):
        expected = _exact_groups(_texts(corpus), length)
        rows = near_dedup.near_duplicates(corpus, length).collect()
        assert len(rows) == corpus.count()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == expected
    assert near_dedup.near_duplicates(nothing).count() == 0
    # Groups split into chunks give the same links.
    monkeypatch.setattr(near_dedup, "CHUNK", 3)
    monkeypatch.setattr(near_dedup, "SHARED", 1)
    rows = near_dedup.near_duplicates(corpus, 2).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: g for i, (_, g, _) in _exact_groups(_texts(corpus), 2).items()}


def test_documents_left_apart_meet_only_where_a_band_is_equal():
    rng = np.random.default_rng(7)
    one, far = (rng.integers(1, 1 << 63, size=300, dtype=np.uint64) for _ in range(2))
    near = np.concatenate([one[:285], far[:15]])
    rows = []
    for doc, (part, shingles) in enumerate([(1, one), (2, near), (3, far), (1, one[:290])]):
        prints = near_dedup.registers(shingles).reshape(near_dedup.BANDS, -1)
        rows += [{"place": hash((at, band.tobytes())), "at": at, "home": 0, "asks": asks, "outside": doc != 1, "part": part,
                  "draw": doc, "n_shingles": len(shingles), "registers": prints.tobytes(), "fine": near_dedup.fine_sketch(shingles)}
                 for at, band in enumerate(prints) for asks in ([False, True] if doc != 1 else [False])]
    found = near_dedup.near_sketches(80)(pa.Table.from_pylist(rows))
    # Documents 0 and 3 are linked already; each pair comes once, from however many bands.
    assert sorted(zip(found["a"].to_pylist(), found["b"].to_pylist())) == [(0, 1), (3, 1)]


def test_near_duplicates_with_missing_and_repeated_ids(spark):
    # Texts are made up for this test.
    a, b, c, d = (" ".join(f"{x}{chr(97 + i)}" for i in range(26)) for x in "abcd")
    rows = [(1, a), (1, b), (2, b + " more"), (None, c), (None, c + " more"), (None, d), (3, a), (1, a), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    assert found == {(1, 1, True), (2, 1, False), (None, None, True), (None, None, False), (3, 1, False), (4, 4, True)}
    left = near_dedup.without_near_duplicates(docs).collect()
    assert sorted((r.text or "")[:2] for r in left) == ["", "aa", "ba", "ca", "da"]


def test_pipeline_keeps_documents_with_missing_and_repeated_ids(spark, tmp_path):
    # Texts are made up for this test.
    a, b, c, item = (" ".join(f"{x}{chr(97 + i)}" for i in range(26)) for x in "abcd")
    docs = spark.createDataFrame([(1, a, "s"), (1, b, "s"), (None, c, "s"), (None, item, "s"), (1, item + " more", "s")],
                                 "doc_id long, text string, source string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_leaked, corpus_pipeline.mix_sources):
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == [(0, c), (1, a), (1, b)]


def test_register_agreement_estimates_similarity():
    rng = np.random.default_rng(5)
    for size in (30, 400):
        pool = rng.integers(1, 1 << 63, size=(200, size + size // 4), dtype=np.uint64)
        a_b = [(p[:size], p[size // 4:]) for p in pool]  # three fifths in common
        equal = np.mean([np.mean(near_dedup.registers(a) == near_dedup.registers(b)) for a, b in a_b])
        chance = near_dedup.chance_agreement(size, size)
        assert abs((equal - chance) / (1 - chance) - (size - size // 4) / (size + size // 4)) < 0.02


def test_token_files_round_trip(corpus, nothing, spark, tmp_path):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(TOKENIZER)
    # Made-up texts that hold the tokenizer's end mark, whole, repeated and cut off.
    marked = ["one<|endoftext|>two, three", "<|endoftext|>", "a <|endoftext|> b\n<|endoftext|><|endoftext|>", "no <|endof", "text|> here"]
    corpus = corpus.select("doc_id", "text").union(
        spark.createDataFrame([(900 + i, t) for i, t in enumerate(marked)], "doc_id long, text string"))
    token_codes.write_tokens(corpus, str(tmp_path / "t"), TOKENIZER, 2)
    stored = token_codes.read_tokens(spark, str(tmp_path / "t"))
    sums = {r.start: r for r in token_codes.checksums(stored).collect()}
    texts, at = _texts(corpus), 0
    for row in stored.orderBy("start").collect():
        ids = plain.encode(texts[row.doc_id], add_special_tokens=False).ids + [2]
        assert row.start == at and row.n_tokens == len(ids)
        assert token_codes.unpack(row.levels).tolist() == ids
        assert (50256 in ids) == (row.doc_id in (900, 901, 902))
        assert [token_codes.token_at(row.levels, i) for i in range(0, len(ids), 5)] == ids[::5]
        assert sums[at].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)
    token_codes.write_tokens(nothing, str(tmp_path / "n"), TOKENIZER, 2)
    assert token_codes.read_tokens(spark, str(tmp_path / "n")).count() == 0


def test_codes_of_large_ids():
    ids = np.array([0, 255, 256, 70_000, 2 ** 31, 2 ** 32 - 1] * 400, dtype=np.uint32)
    levels = token_codes.pack(ids)
    assert (token_codes.unpack(levels) == ids).all()
    assert [token_codes.token_at(levels, i) for i in range(len(ids))] == ids.tolist()


def test_quality_measures(corpus, nothing):
    rows = quality_rules.verdict(quality_rules.measures(corpus)).collect()
    for r in rows:
        text = r.text or ""
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        count = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(8)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert quality_rules.measures(nothing).count() == 0


def test_edited_benchmark_items_are_found(corpus, nothing, spark):
    texts = _texts(corpus)
    item = " ".join(texts[7].split()[:30])
    edited = item.split()
    edited[4:6], edited[15] = [], "other"
    docs = corpus.select("doc_id", "text").union(spark.createDataFrame(
        [(900, f"start of it {' '.join(edited).upper()}, end")], "doc_id long, text string"))
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "no such words here at all")], "item_id int, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in decontaminate.find_leaks(docs, items).collect()}
    assert found[7, 1] == 1.0 and 0.7 < found[900, 1] < 1.0
    assert {item_id for _, item_id in found} == {1}
    assert not {d for d, _ in found} & set(range(7))
    assert decontaminate.find_leaks(nothing, items).count() == decontaminate.find_leaks(docs, items.limit(0)).count() == 0


def test_edited_copies_are_found_alone_and_beside_exact_ones(spark):
    # Item and documents are made up for this test.
    words = [f"w{chr(97 + i)}{chr(97 + i * 7 % 26)}" for i in range(26)] + ["one", "of", "the", "last"]
    sixth = " ".join("changed" if i % 6 == 3 else w for i, w in enumerate(words))
    fourth = " ".join("changed" if i % 4 == 3 else w for i, w in enumerate(words))
    items = spark.createDataFrame([(1, " ".join(words))], "item_id int, text string")
    edited = [(1, f"before {sixth} after"), (2, fourth), (3, "this is one of the last days")]
    exact = [(i, " ".join(words)) for i in range(10, 15)]
    for docs in (edited[:1], edited, edited + exact):
        found = {r.doc_id: r.similarity for r in decontaminate.find_leaks(
            spark.createDataFrame(docs, "doc_id long, text string"), items).collect()}
        assert set(found) == {i for i, _ in docs} - {3}
        assert found[1] == 0.75


def test_toxic_words_are_learnt_and_placed(corpus, nothing, spark):
    # "grunk" stands for an insult; the texts are made up for this test.
    rows = [(i, f"{t} {'grunk' + 'abcde'[i % 5] if i % 4 == 0 else 'fine'} {t[:40]}")
            for i, t in enumerate(list(_texts(corpus).values())[:40] * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 4 = 0) as toxic")
    model = toxicity.fit(docs, labels)
    new = spark.createDataFrame([(1, "such a Grunkb, they said"), (2, "such a nice day")], "doc_id long, text string")
    bad, good = sorted(toxicity.tag(new, model).collect())
    assert bad.score > 0.5 > good.score
    assert [tuple(s) for s in bad.spans] == [(7, 13)] and good.spans == []
    assert [r.doc_id for r in toxicity.without_toxic(new, model).collect()] == [2]
    assert toxicity.tag(corpus, model).count() == corpus.count() and toxicity.tag(nothing, model).count() == 0
    assert toxicity.tag(corpus, toxicity.fit(nothing, labels)).filter("score > 0.5").count() == 0


def test_languages_on_held_out_texts(spark, sf001, corpus, nothing):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    dictionaries = language_id.fit_dictionaries(docs.filter("doc_id % 3 = 0"))
    right = language_id.identify(docs.filter("doc_id % 3 > 0"), dictionaries).join(docs, "doc_id") \
        .selectExpr("avg(int(lang = lang_pred))").first()[0]
    assert right > 0.95
    unknown = {r.doc_id for r in language_id.identify(corpus, dictionaries).filter("lang_pred = 'und'").collect()}
    assert unknown == {i for i, t in _texts(corpus).items() if not any(c.isalpha() for c in t)}
    assert language_id.identify(nothing, {}).count() == 0


def test_tag_probabilities_sum_over_all_tag_sequences(monkeypatch):
    """Documents of none to twelve words, with runs of four words."""
    rng, lengths = np.random.default_rng(1), [0, 12, 4, 1, 9, 0]
    tagger = toxicity.Tagger(rng.normal(size=40), rng.normal(size=(3, 2)), np.zeros(3))
    firsts, numbers = np.concatenate(([0], np.cumsum(lengths))), rng.integers(0, 40, (2, sum(lengths)))
    monkeypatch.setattr(toxicity, "RUN", 4)
    got = toxicity.marginals(tagger, numbers, firsts)
    for first, last in zip(firsts, firsts[1:]):
        own, total, toxic = tagger.weights[numbers[:, first:last]].sum(0) + tagger.steps[2, 0], 0.0, np.zeros(last - first)
        for tags in itertools.product((0, 1), repeat=int(last - first)):
            weight = np.exp(own @ np.array(tags, dtype=float) + sum(tagger.steps[a, b] for a, b in zip(tags, tags[1:])))
            total, toxic = total + weight, toxic + weight * np.array(tags)
        assert np.allclose(got[first:last], toxic / total)


def test_toxic_words_reach_over_runs():
    """The word after two toxic ones gets the same probability wherever they stand."""
    tagger = toxicity.Tagger(np.array([-4.0, 6.0, 0.0]), np.array([[1.0, -1.0], [-1.0, 3.0], [0.0, 0.0]]), np.zeros(3))
    chances = []
    for at in (10, 62, 126):
        words = np.zeros(300, dtype=np.int64)
        words[at:at + 3] = 1, 1, 2
        chances.append(toxicity.marginals(tagger, words[None], np.array([0, 300]))[at + 2])
    assert np.allclose(chances, chances[0], rtol=1e-9) and chances[0] > 0.8


def test_edited_copies_at_every_rate_that_reaches_the_score(spark):
    """Every eighth to every third word of made-up items is replaced, dropped or
    followed by another one; the documents hold other words around the copy."""
    rng = np.random.default_rng(4)
    pool = ["".join(rng.choice(list("abcdefghij"), 7)) for _ in range(4000)]
    items = [list(rng.choice(pool, 30)) for _ in range(40)]
    docs, expected = [], set()
    for i, item in enumerate(items):
        for every in (8, 6, 5, 4, 3):
            for edit in ("replace", "drop", "insert"):
                copy = []
                for at, word in enumerate(item, int(rng.integers(every))):
                    hit = at % every == 0
                    copy += [] if hit and edit == "drop" else ["other"] if hit and edit == "replace" else [word]
                    copy += ["other"] if hit and edit == "insert" else []
                around = list(rng.choice(pool, 20))
                score = _alignment(item, copy) / 60
                if score >= 0.5:
                    expected.add((len(docs), i))
                docs.append((len(docs), " ".join(around[:10] + copy + around[10:])))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    table = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, table).collect()}
    assert len(expected) > 550 and len(found & expected) >= 0.99 * len(expected)
    assert all(doc_id // 15 == item_id for doc_id, item_id in found)


def _alignment(item, text):
    """Smith-Waterman score with 2 for a match and -1 for all else."""
    row, best = [0] * (len(text) + 1), 0
    for word in item:
        now = [0]
        for j, other in enumerate(text):
            now.append(max(0, row[j] + (2 if word == other else -1), row[j + 1] - 1, now[-1] - 1))
        row, best = now, max(best, *now)
    return best


def test_encoder_travels_to_workers_without_the_package(tmp_path):
    """Two tasks of one worker bring the code twice and share one encoder."""
    (tmp_path / "task").write_bytes(cloudpickle.dumps(token_codes._encoder))
    work = ("import pickle, sys; sys.path = [p for p in sys.path if p]; load = lambda: pickle.load(open('task', 'rb'))\n"
            f"first, second = (load()({TOKENIZER!r}, 1) for _ in range(2))\n"
            "assert first is second and 'cohortlens' not in sys.modules")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    subprocess.run([sys.executable, "-c", work], cwd=tmp_path, env=env, check=True)
