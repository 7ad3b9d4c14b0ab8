"""Content-addressed web archive in WARC terms.

An archive is a folder of two Parquet tables:

* ``payloads``: each distinct payload once, under its SHA-256 digest;
* ``records``: the exact header bytes of every record (WARC header and HTTP
  header) with the digest of its payload.

Joining the two gives back every original record byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD_URI = "urn:record:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 digest of binary ``data`` in upper-case base32.

    Five hexadecimal digits are twenty bits, which are four base32 digits;
    ``conv`` writes them as 0-9A-V.
    """
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines; a field whose value is null is left out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)), F.lit("")) for name, value in fields])


def write_archive(pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``).

    The payload is the html in UTF-8; null counts as empty.  Among records with
    equal payloads the one with the largest ``page_id`` is the response and the
    others are revisits that refer to it; repeated rows of that page are all
    responses.  Control characters and spaces in a url are percent-encoded and
    a null url is left out.  An empty table gives an empty archive.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    records = pages.select("page_id", "url", payload.alias("payload")).withColumn("payload_key", F.sha2("payload", 256))
    # Partial aggregation keeps one copy per task before the shuffle.
    records.groupBy("payload_key").agg(F.first("payload").alias("payload")) \
        .write.mode("errorifexists").option("compression", "zstd").parquet(f"{folder}/payloads")

    light = records.select(
        "page_id", "payload_key", F.octet_length("payload").alias("length"), base32_sha1(F.col("payload")).alias("sha1"),
        F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20").alias("url"))
    newest = light.groupBy("payload_key").agg(F.max("page_id").alias("response_id"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}"), _lines(
        ("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.col("length").cast("string"))), F.lit(CRLF))
    uri = lambda c: F.concat(F.lit(f"<{RECORD_URI}"), F.col(c).cast("string"), F.lit(">"))
    revisit = F.col("page_id") < F.col("response_id")
    warc = F.concat(F.lit(f"WARC/1.1{CRLF}"), _lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", uri("page_id")),
        ("WARC-Date", F.lit(captured_at)),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        ("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        ("WARC-Refers-To", F.when(revisit, uri("response_id"))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", (F.octet_length("http") + F.when(revisit, 0).otherwise(F.col("length"))).cast("string")),
    ), F.lit(CRLF))
    light.join(newest, "payload_key").withColumn("http", http).select(
        "payload_key", F.encode(warc, "UTF-8").alias("warc_header"), F.encode("http", "UTF-8").alias("http_header"),
    ).write.mode("errorifexists").option("compression", "zstd").parquet(f"{folder}/records")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive: ``warc_header``, ``http_header``,
    ``payload`` (revisits show the payload they refer to), ``record`` (the
    original bytes), and the fields ``record_id``, ``record_type``,
    ``payload_digest`` and ``refers_to`` read from the header.

    Fails if a stored payload no longer has its digest.
    """
    payloads = spark.read.parquet(f"{folder}/payloads").withColumn("payload", F.when(
        F.sha2("payload", 256) == F.col("payload_key"), F.col("payload"),
    ).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("payload_key"))).cast("binary")))
    records = spark.read.parquet(f"{folder}/records").withColumn("header", F.decode("warc_header", "UTF-8"))
    field = lambda name, value: F.nullif(F.regexp_extract("header", rf"\r\n{name}: {value}\r\n", 1), F.lit(""))
    fields = records.withColumns({
        "record_id": field("WARC-Record-ID", f"<{RECORD_URI}(-?[0-9]+)>").cast("long"),
        "record_type": field("WARC-Type", "([a-z]+)"),
        "payload_digest": field("WARC-Payload-Digest", "sha1:([A-Z2-7]+)"),
        "refers_to": field("WARC-Refers-To", f"<{RECORD_URI}(-?[0-9]+)>").cast("long"),
    }).drop("header")
    end = F.encode(F.lit(CRLF * 2), "UTF-8")
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.encode(F.lit(""), "UTF-8"))
    return fields.join(payloads, "payload_key").withColumn(
        "record", F.concat("warc_header", "http_header", body, end)).drop("payload_key")
