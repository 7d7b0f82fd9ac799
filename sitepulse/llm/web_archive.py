"""Content-addressed web archive: payloads stored once, record headers apart.

An archive is a folder of two Parquet tables.  ``payloads`` holds the bytes of
every distinct payload under their SHA-256 digest; ``records`` holds the exact
WARC header of every record with the digest of its payload.  Reading joins the
two, checks the bytes against their address and gives back whole WARC records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Payloads smaller than this are never replaced by a revisit record.
LEAST_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null; line breaks in a value become blanks."""
    clean = F.regexp_replace(value.cast("string"), r"[\r\n]+", " ")
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def _record_uri(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, path: str, date: str, id_col: str = "page_id",
                  url_col: str = "url", payload_col: str = "html") -> None:
    """Write one WARC record per row under ``path``; ``date`` is the records' WARC-Date.

    The payload is the column's UTF-8 text, empty for null.  Of rows with equal
    payloads of at least 1000 bytes, the one with the largest id is a response
    and the others revisit it; smaller payloads are always responses.  A null
    URL leaves its header line out; other columns are ignored.
    """
    payload = F.encode(F.coalesce(F.col(payload_col).cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    # Copies meet within tasks first, so a payload crosses the network once per task.
    (rows.groupBy("digest").agg(F.first("payload").alias("payload"))
     .write.parquet(f"{path}/payloads"))

    facts = rows.select("page", "url", "digest", F.octet_length("payload").alias("size"),
                        F.sha1("payload").alias("sha1"))
    keepers = facts.groupBy("digest").agg(F.max("page").alias("keeper"))
    revisit = (F.col("size") >= LEAST_REVISIT_BYTES) & ~F.col("page").eqNullSafe(F.col("keeper"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"), _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _record_uri(F.col("page"))), _line("WARC-Date", F.lit(date)),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _line("WARC-Refers-To", F.when(revisit, _record_uri(F.col("keeper")))),
        _line("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        _line("Content-Type", F.lit("text/html; charset=utf-8")),
        _line("Content-Length", F.when(revisit, 0).otherwise(F.col("size"))), F.lit("\r\n"))
    (facts.join(keepers, "digest").select("page", header.alias("header"), "digest")
     .write.parquet(f"{path}/records"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive with its payload, also where it revisits another.

    Columns: ``page`` (the id given when writing), ``record_type``,
    ``refers_to`` (a page id as text), ``payload``, ``payload_bytes``,
    ``payload_sha1`` and ``record``, the bytes of the WARC record.  Fails when
    stored bytes don't match their digest.
    """
    stored = spark.read.parquet(f"{path}/payloads")
    whole = F.sha2("payload", 256) == F.col("digest")
    # Computed per stored payload, before the join repeats it for its revisits.
    payloads = stored.select(
        F.when(whole, F.col("digest")).otherwise(F.raise_error(F.lit("a stored payload is damaged"))).alias("digest"),
        "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_sha1"))
    records = spark.read.parquet(f"{path}/records")
    kind = F.regexp_extract("header", r"\r\nWARC-Type: (\w+)\r\n", 1)
    other = F.regexp_extract("header", r"\r\nWARC-Refers-To: <urn:page:([^>]*)>\r\n", 1)
    body = F.when(kind == "response", F.col("payload")).otherwise(F.lit(b""))
    record = F.concat(F.encode("header", "UTF-8"), body, F.lit(b"\r\n\r\n"))
    return records.join(payloads, "digest").select(
        "page", kind.alias("record_type"), F.when(other != "", other).alias("refers_to"),
        "payload", "payload_bytes", "payload_sha1", record.alias("record"))
