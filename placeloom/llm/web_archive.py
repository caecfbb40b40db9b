"""A content-addressed archive of web pages as WARC records.

An archive folder holds two tables. `payloads` stores the bytes of every
distinct payload once, under their SHA-256 digest. `records` stores the exact
headers of every record and names its payload by digest. Joining the two gives
the records back byte for byte, also those that only refer to another record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Smaller payloads are repeated in full: a reference would be no shorter.
LEAST_REVISIT = 100
#: Records that read one copy of a payload when an archive is joined again.
READERS = 2000
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(name: str, value: Column) -> Column:
    """One header line, or nothing when the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def _uri(key: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(">"))


def write_archive(pages: DataFrame, folder: str, date: str, key: str = "page_id", url: str = "url",
                  html: str = "html") -> None:
    """Write a WARC record for every page into a new archive folder.

    Of records with equal payloads of LEAST_REVISIT bytes or more, those with
    the smallest key are responses and the others revisit them. All smaller
    ones are responses. A null html is an empty payload, a null url gives a
    record without a target, and a record with a null key revisits or is
    revisited only among its like. Line breaks in a url are percent-encoded.
    date: when the pages were fetched, as WARC writes it. Other columns are
    not read.
    """
    spark = pages.sparkSession
    captures = pages.select(F.col(key).alias("key"), F.col(url).alias("url"),
                            F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8").alias("payload"))
    captures = captures.withColumn("digest", F.sha2("payload", 256))
    # Grouping by digest and bytes proves that a digest stands for one payload.
    captures.groupBy("digest", "payload").agg(
        F.min("key").alias("first"), F.ceil(F.count(F.lit(1)) / READERS).cast("int").alias("copies"),
    ).write.option("compression", "zstd").parquet(f"{folder}/payloads")
    known = spark.read.parquet(f"{folder}/payloads").groupBy("digest").agg(
        F.min("first").alias("first"), F.max("copies").alias("copies"), F.count(F.lit(1)).alias("payloads"))
    known = known.withColumn("first", F.when(F.col("payloads") == 1, F.col("first")).otherwise(
        F.raise_error(F.concat(F.lit("different payloads share the digest "), "digest")).cast(pages.schema[key].dataType)))

    size = F.octet_length("payload")
    records = captures.select("key", "url", "digest", size.alias("size")).join(known, "digest")
    revisit = (F.col("size") >= LEAST_REVISIT) & ~F.col("key").eqNullSafe(F.col("first"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"),
                    _header("Content-Length", F.col("size")), F.lit("\r\n"))
    target = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    headers = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", _uri(F.col("key"))),
        _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", target),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _header("WARC-Profile", F.when(revisit, REVISIT)),
        _header("WARC-Refers-To", F.when(revisit, _uri(F.col("first")))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _header("Content-Length", F.length("http") + F.when(revisit, 0).otherwise(F.col("size"))),
        F.lit("\r\n"))
    records.withColumn("http", http).select(
        headers.alias("headers"), "http", "digest",
        F.pmod(F.xxhash64("key", "url"), F.col("copies")).cast("int").alias("copy"),
    ).write.option("compression", "zstd").parquet(f"{folder}/records")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive: what their headers say, and their bytes.

    record_id and refers_to (without the urn), record_type, url, digest,
    payload (full, also of revisits) and record (the WARC record as it stands
    in a WARC file; a revisit's has no payload). A payload whose bytes do not
    give its digest fails the query. A payload with many records is read in
    several copies, each by a part of its records.
    """
    payloads = spark.read.parquet(f"{folder}/payloads").select(
        "digest", "payload", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    records = spark.read.parquet(f"{folder}/records").join(payloads, ["digest", "copy"])

    def field(name: str) -> Column:
        found = F.regexp_extract("headers", rf"\r\n{name}: ([^\r]*)\r\n", 1)
        return F.when(found != "", found)

    kind = field("WARC-Type")
    actual = F.sha2("payload", 256)
    return records.select(
        F.regexp_extract(field("WARC-Record-ID"), "<urn:page:(.*)>", 1).alias("record_id"),
        F.regexp_extract(field("WARC-Refers-To"), "<urn:page:(.*)>", 1).alias("refers_to"),
        kind.alias("record_type"), field("WARC-Target-URI").alias("url"),
        F.when(F.concat(F.lit("sha256:"), actual) == field("WARC-Payload-Digest"), actual).otherwise(
            F.raise_error(F.concat(F.lit("damaged payload "), "digest"))).alias("digest"),
        "payload",
        F.concat(F.encode("headers", "UTF-8"), F.encode("http", "UTF-8"),
                 F.when(kind == "revisit", F.lit(b"")).otherwise(F.col("payload")), F.lit(b"\r\n\r\n")).alias("record"))
