"""Web archive that stores each payload once, under its digest.

An archive is two Parquet tables: ``payloads`` holds the bytes of every distinct payload, and
``records`` the exact header block of every record with the digest of its payload. A record is put
together again by joining the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE32_DIGITS = "0123456789abcdefghijklmnopqrstuv"
BASE32_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

# The standard's name for a revisit whose payload equals that of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 of bytes as upper-case base32: each five hexadecimal digits make four letters."""
    groups = F.transform(
        F.sequence(F.lit(1), F.lit(36), F.lit(5)),
        lambda i: F.lpad(F.lower(F.conv(F.substring(F.sha1(payload), i, F.lit(5)), 16, 32)), 4, "0"),
    )
    return F.translate(F.array_join(groups, ""), BASE32_DIGITS, BASE32_LETTERS)


def _urn(record: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), record.cast("string"), F.lit(">"))


def write_archive(
    pages: DataFrame, path: str, key: str = "page_id", url: str = "url", body: str = "html",
    least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write a record for every row of ``pages`` into a new archive at ``path``.

    Of records with equal payloads of at least ``least_bytes`` bytes the one with the smallest key
    is a response and the others are revisits of it; smaller payloads always make responses. A null
    body is an empty payload, a null URL leaves its header out, and a null key is written as an
    empty record name. Two payloads that differ under one digest stop the write.
    """
    payload = F.encode(F.coalesce(F.col(body), F.lit("")), "UTF-8")
    rows = pages.select(
        F.col(key).alias("record"), F.col(url).alias("url"), payload.alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    other = F.xxhash64("payload")
    one = F.assert_true(F.min(other) == F.max(other), "payloads differ under one digest")
    (
        rows.groupBy("digest")
        .agg(F.min("record").alias("first"), F.any_value("payload").alias("payload"), one.alias("same"))
        .select("digest", "first", "payload", sha1_base32(F.col("payload")).alias("sha1"),
                F.octet_length("payload").cast("long").alias("bytes"), "same")
        .write.parquet(f"{path}/payloads")
    )
    stored = pages.sparkSession.read.parquet(f"{path}/payloads").select("digest", "first", "sha1", "bytes")
    revisit = (F.col("bytes") >= least_bytes) & ~F.col("record").eqNullSafe(F.col("first"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    target = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", _urn(F.coalesce(F.col("record").cast("string"), F.lit("")))),
        line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", target), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.coalesce(F.when(revisit, line("WARC-Refers-To", _urn(F.col("first")))), F.lit("")),
        F.when(revisit, line("WARC-Profile", F.lit(SAME_PAYLOAD))).otherwise(""),
        line("Content-Length", F.when(revisit, F.lit("0")).otherwise(F.col("bytes").cast("string"))),
        F.lit("\r\n"),
    )
    rows.select("record", "url", "digest").join(stored, "digest").select(
        header.alias("header"), "digest"
    ).write.parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archive at ``path``: the fields of its header (``record``,
    ``record_type``, ``url``, ``refers_to``, ``payload_digest``), the ``header`` block itself,
    ``payload_bytes`` and ``payload`` as stored, also for revisits, and ``content``: the whole record
    as it stands in a WARC file, so that the contents of all records joined together make one.

    The digest is worked out from the stored payload; one that differs from the header's stops the
    read. Fields that a header lacks are null.
    """
    field = lambda name: F.nullif(F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)", 1), F.lit(""))
    name = lambda value: F.nullif(F.regexp_extract(value, "^<urn:record:(.*)>$", 1), F.lit(""))
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "digest", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("found"),
    )
    written = F.substring(field("WARC-Payload-Digest"), 6, 32)
    checked = F.when(written == F.col("found"), written).otherwise(
        F.raise_error(F.lit("a payload does not match its record"))
    )
    body = F.when(field("WARC-Type") == "response", F.col("payload")).otherwise(F.lit(b""))
    content = F.concat(F.encode("header", "UTF-8"), body, F.lit(b"\r\n\r\n"))
    return spark.read.parquet(f"{path}/records").join(payloads, "digest").select(
        name(field("WARC-Record-ID")).alias("record"), field("WARC-Type").alias("record_type"),
        field("WARC-Target-URI").alias("url"), name(field("WARC-Refers-To")).alias("refers_to"),
        checked.alias("payload_digest"), "payload_bytes", "header", "payload",
        content.alias("content"),
    )
