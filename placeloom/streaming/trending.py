"""What people type these days: a count of every typed text that fades with time.

A request loses half its weight with every day and is forgotten after a week. So
a request that arrives more than a week behind the newest one can't count any more.
That bounds the stream's state: it knows the requests of one week, to count each
once, and its watermark drops older ones. The requests are stored by day, and
a report opens the days of the last week only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from placeloom.operators.typing_sessions import typed_text
from placeloom.streaming.jobs import _run, read_landing

#: Days after which a request is forgotten.
KEPT_DAYS = 7

_DAY = 86_400_000_000  # microseconds


def typed_texts_stream(
    spark: SparkSession, landing: str, request_schema: StructType, sink: str, checkpoint: str, once: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Store the text and time of every arriving request once, by day of request time.

    Requests without a word are stored without a text, as they too tell how late it is.
    Those without a time are left out. A sink belongs to one checkpoint.
    """
    requests = read_landing(spark, landing, request_schema, files_per_batch).where("requested_at is not null")
    typed = requests.select("request_id", "requested_at", typed_text("query_text").alias("text"))
    distinct = typed.withWatermark("requested_at", f"{KEPT_DAYS} days").dropDuplicates(["request_id", "requested_at"])
    day = F.floor(F.unix_micros("requested_at") / _DAY).alias("day")
    writer = distinct.select("text", "requested_at", day).writeStream.format("parquet").partitionBy("day")
    return _run(writer.option("path", sink).option("checkpointLocation", checkpoint).outputMode("append"), once)


def trending_texts(spark: SparkSession, sink: str) -> DataFrame:
    """(text, score, requests, last_requested_at) of every text typed in the week before the newest request.

    score: the sum over these requests of one half to the power of their age in days.
    """
    typed = spark.read.schema("text string, requested_at timestamp, day long").parquet(sink)
    newest_day = typed.agg(F.max("day")).first()[0] or 0
    newest = typed.where(F.col("day") == newest_day).agg(F.max(F.unix_micros("requested_at"))).first()[0] or 0
    age = F.lit(newest) - F.unix_micros("requested_at")
    recent = typed.where((F.col("day") >= newest_day - KEPT_DAYS) & (age < KEPT_DAYS * _DAY) & F.col("text").isNotNull())
    return recent.groupBy("text").agg(
        F.sum(F.pow(F.lit(0.5), age / _DAY)).alias("score"), F.count(F.lit(1)).alias("requests"),
        F.max("requested_at").alias("last_requested_at"))
