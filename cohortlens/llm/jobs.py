"""Ready-made corpus jobs over a folder of Parquet tables.

Each function takes ``(spark, folder)`` and runs one operator over a whole
table.  Files that a job writes go to a fresh folder under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import (
    decontaminate, fair_mix, filter_audit, hilbert_shards, inner_products, language_id, near_dedup, passage_dedup,
    quality_rules, token_codes, toxicity, web_archive, whitening)
from cohortlens.session import work_dir
from cohortlens.sources.tables import read_table, table_path

END_ID = 2


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all ``pages`` and list the records read back: ``page_id``,
    payload size and digest, and which page a revisit refers to."""
    archive = work_dir(spark, "web-archive")
    web_archive.write_archive(read_table(spark, folder, "pages"), archive)
    return web_archive.read_archive(spark, archive).select(
        F.col("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        "payload_digest", "record_type", "refers_to", F.octet_length("record").cast("long").alias("record_bytes"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place all ``documents`` in 40 shards of equal row counts, clustered by
    size, source and language."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    sized = read_table(spark, folder, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    placed = hilbert_shards.hilbert_shards(sized, ["size", "source", "lang"], "doc_id", 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure all ``documents`` and judge them by the quality rules."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality_rules.verdict(quality_rules.measures(docs)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "failed_rules")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all ``documents`` so that sources, in name order, weigh 1, 2, 3 in
    turn, with no document taken more than three times."""
    return fair_mix.mix(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize all ``documents``, write the token files and list what they
    hold: where each document starts, its length and a checksum of its ids."""
    out = work_dir(spark, "tokens")
    token_codes.write_tokens(read_table(spark, folder, "documents"), out, tokenizer_file(), END_ID)
    return token_codes.checksums(token_codes.read_tokens(spark, out))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Name the language of all ``documents``, with dictionaries cut from two
    thirds of the labelled ones; the rest is marked ``held_out``."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 3 == 1
    dictionaries = language_id.fit_dictionaries(docs.filter(~held_out).select("text", "lang"))
    return language_id.identify(docs, dictionaries).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Tagger:
    """The toxicity model, trained on four fifths of the labelled documents."""
    return toxicity.fit(docs, labels.filter(~held_out_fifth()))


def held_out_fifth() -> Column:
    """Marks the documents that no toxicity model learns from."""
    return F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 5 == 0


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all ``documents`` for toxicity and point out the toxic places."""
    docs = read_table(spark, folder, "documents")
    scored = toxicity.tag(docs, toxicity_model(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out_fifth().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find all ``documents`` that hold a copy of a ``benchmark`` item."""
    return decontaminate.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all ``documents`` that share four fifths of their word pairs."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"), shingle_words=2)


def unrepeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from all ``documents`` the passages that an earlier one has, and
    report how much went and a digest of what is left."""
    return passage_dedup.remove_repeats(read_table(spark, folder, "documents")).drop("kept")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth of all ``embeddings``, the 20 others with the highest
    inner product."""
    return inner_products.top_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All ``embeddings`` on their four strongest components, scaled to unit
    variance: one row per vector and component."""
    vectors = read_table(spark, folder, "embeddings")
    fitted = whitening.fit_components(vectors, 4)
    explained = [float(v / fitted.total_variance) for v in fitted.variances]
    return whitening.whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*map(F.lit, explained)).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"))


def filter_interactions(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """How five text filters interact on all ``documents``, per source and order
    of the filters.  The files are taken in as about ``batches`` micro-batches."""
    path, store = table_path(folder, "documents"), work_dir(spark, "filter-audit")
    table = spark.read.parquet(path)
    # A pattern, since a stream takes a plain path for a folder, and the table may be one file.
    stream = spark.readStream.schema(table.schema).option(
        "maxFilesPerTrigger", -(-len(table.inputFiles()) // batches) or 1).parquet(path[:-1] + f"[{path[-1]}]")
    filters = filter_audit.text_filters()
    filter_audit.count_stream(stream, read_table(spark, folder, "labels"), filters, store)
    return filter_audit.interactions(spark, store, filters)
