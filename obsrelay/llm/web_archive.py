"""Web pages as WARC records, each payload stored once.

An archive is a folder of two tables.  ``payloads`` holds the bytes of every
distinct payload under their SHA-256 digest.  ``records`` holds, per page, the
exact WARC and HTTP headers and the digest of the payload.  The first page
with a payload gives a ``response`` record, later ones ``revisit`` records that
name it.  Joining the two tables gives back the records byte by byte; stored
bytes are checked against their digest whenever they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsrelay.llm.rows import join_lookup

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_END = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC headers give it."""
    digest = F.sha1(payload)
    # 40 bits are ten hexadecimal digits or eight of base 32.
    groups = (F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31))
    return F.translate(F.concat(*groups), _HEX_DIGITS, _BASE32_DIGITS)


def _record_id(page_id: Column, address: Column) -> Column:
    """The same URN whenever a page's record is written or referred to."""
    digest = F.md5(F.concat_ws("/", page_id.cast("string"), F.hex(address)))
    parts = (F.substring(digest, at, length) for at, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12)))
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _headers(date: Column) -> Column:
    """WARC and HTTP headers of a record: all that stands before its payload."""
    revisit = F.col("record_type") == "revisit"
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit(_END * 2),
    )
    block = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    # Blanks and control characters would break the header line.
    uri = F.regexp_replace("url", r"[\x00-\x20\x7F]", "")
    named = {
        "WARC-Type": F.col("record_type"),
        "WARC-Record-ID": _record_id(F.col("page_id"), F.col("address")),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Profile": F.when(revisit, F.lit(_REVISIT_PROFILE)),
        "WARC-Refers-To": F.when(revisit, _record_id(F.col("refers_to"), F.col("address"))),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("payload_digest")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": block.cast("string"),
    }
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in named.items())
    return F.concat(F.concat_ws(_END, F.lit("WARC/1.1"), *lines), F.lit(_END * 2), http)


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0, date: Column | None = None) -> None:
    """Archive pages (page_id, url, html) in a new folder.

    A null html is an empty payload.  Payloads of fewer than ``least_bytes``
    are repeated as responses.  Of pages with one payload the smallest page_id
    gives the response; rows that repeat it are responses too, and rows without
    a page_id only where no row has one.  A record without a url has no
    WARC-Target-URI.  ``date`` is when the pages were fetched, by default now.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit("")).cast("binary")
    held = pages.select("page_id", "url", payload.alias("payload")).withColumn("address", F.unhex(F.sha2("payload", 256)))
    # Copies are merged before the shuffle, so a payload that many pages share travels once per task.
    held.groupBy("address").agg(
        F.any_value("payload").alias("payload"), F.min("page_id").alias("first_id"), F.count("*").alias("uses")
    ).write.option("compression", "zstd").parquet(f"{path}/payloads")

    firsts = spark.read.parquet(f"{path}/payloads").select("address", "first_id", "uses")
    facts = held.select(
        "page_id",
        "url",
        "address",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
    )
    response = (F.col("payload_bytes") < least_bytes) | F.col("page_id").eqNullSafe(F.col("first_id"))
    records = (
        join_lookup(facts, firsts, "address", "uses")
        .withColumn("record_type", F.when(response, "response").otherwise("revisit"))
        .withColumn("refers_to", F.when(~response, F.col("first_id")))
    )
    date = F.date_format(F.current_timestamp() if date is None else date, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    records.select("page_id", "record_type", "refers_to", "address", _headers(date).alias("headers")).write.option(
        "compression", "zstd"
    ).parquet(f"{path}/records")


def _checked_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Stored payloads; a payload that its digest does not fit ends the job."""
    fits = F.unhex(F.sha2("payload", 256)) == F.col("address")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.hex("address"))).cast("binary")
    return spark.read.parquet(f"{path}/payloads").withColumn("payload", F.when(fits, F.col("payload")).otherwise(damaged))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record's type and headers with size and digest of its full payload, taken from the stored bytes."""
    stored = _checked_payloads(spark, path).select(
        "address",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        "uses",
    )
    records = spark.read.parquet(f"{path}/records")
    return join_lookup(records, stored, "address", "uses").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "headers"
    )


def restore_records(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, record): the bytes of every WARC record, which make a WARC file when written one after another."""
    records = spark.read.parquet(f"{path}/records")
    headers = F.col("headers").cast("binary")
    end = F.lit(_END * 2).cast("binary")
    # A payload has one response, unless it is below the size from which copies are revisits.
    responses = records.where("record_type = 'response'").join(_checked_payloads(spark, path), "address")
    revisits = records.where("record_type = 'revisit'")
    return responses.select("page_id", F.concat(headers, "payload", end).alias("record")).unionByName(
        revisits.select("page_id", F.concat(headers, end).alias("record"))
    )
