"""From raw documents to training tokens, in five stages.

``run(spark, folder)`` applies :data:`STAGES` to the ``documents`` of a folder.
Each stage is written to the shared checkpoint folder and read back, so a lost
executor never repeats earlier stages.  All stages but the last return the
columns of ``documents``.  They tell rows apart by ``doc_id`` and text, so
documents whose id is missing or repeated pass through like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import decontaminate, fair_mix, near_dedup, toxicity, token_codes
from cohortlens.llm.jobs import END_ID, tokenizer_file, toxicity_model
from cohortlens.session import work_dir
from cohortlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score 0.5 or more for toxicity."""
    model = toxicity_model(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its
    five-word passages."""
    return near_dedup.without_near_duplicates(docs)


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    rows = docs.select(near_dedup.row_key().alias("doc_id"), "text")
    leaks = decontaminate.find_leaks(rows, read_table(spark, folder, "benchmark"))
    return docs.withColumn("_row", near_dedup.row_key()).join(
        leaks.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources to their weights; a document stands in the result as
    often as the mix takes it."""
    rows = docs.select(near_dedup.row_key().alias("doc_id"), "text", "source")
    mixed = fair_mix.mix(rows).filter("copies > 0").groupBy(F.col("doc_id").alias("_row")).agg(
        F.max("copies").alias("_times"))
    return docs.withColumn("_row", near_dedup.row_key()).join(mixed, "_row").withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times").cast("int")))) \
        .select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files and list the documents in them."""
    out = work_dir(spark, "training-tokens")
    token_codes.write_tokens(docs, out, tokenizer_file(), END_ID)
    return token_codes.checksums(token_codes.read_tokens(spark, out))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaked),
    ("source_mix", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    out = work_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.mode("errorifexists").parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
