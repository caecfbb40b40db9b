"""Filtering captured pages by URL lists as they stood when each page was fetched.

Lists change: entries are dated, and say that a pattern was put on a list or
taken off it. Each entry holds until the next one for its list and pattern.
Every capture is joined with the entries that held at its fetch time.

A pattern is a domain, which stands for all hosts below it too
(`example.com`), or a host with the first segments of a path
(`example.com/shop`). So a URL is looked up by a few keys, made of its own
host and path, and no pattern is tested against all URLs. One host may have a
large part of all captures; its rows meet a handful of intervals, and Spark
splits them among tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"


def intervals(entries: DataFrame) -> DataFrame:
    """list, pattern, since and until (excluded, null while it still holds) of all listings.

    entries: (list, pattern, since, listed). Of entries for one list and
    pattern with the same date, a listing wins. Entries with a null in any
    column are ignored. Patterns are compared in lower case but for the path,
    without a slash at the end.
    """
    host, path = F.substring_index("pattern", "/", 1), F.regexp_extract("pattern", "(/.*?)/*$", 1)
    dated = entries.select("list", F.concat(F.lower(host), path).alias("pattern"), "since", "listed").dropna()
    dated = dated.groupBy("list", "pattern", "since").agg(F.max("listed").alias("listed"))
    until = F.lead("since").over(Window.partitionBy("list", "pattern").orderBy("since"))
    return dated.withColumn("until", until).where("listed").drop("listed")


def lookup_keys(url: Column, depth: int) -> Column:
    """The patterns that would match a URL: its domains, and its host with up to `depth` path segments."""
    host = F.rtrim(F.lower(F.regexp_extract(url, AUTHORITY, 1)), F.lit("."))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.regexp_extract(url, AUTHORITY + r"[^/?#]*([^?#]*)", 2)
    segments = F.slice(F.split(F.rtrim(path, F.lit("/")), "/"), 2, depth) if depth else F.array()
    paths = F.transform(F.sequence(F.lit(1), F.size(segments)),
                        lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(segments, 1, i), "/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, F.when(F.size(segments) > 0, paths).otherwise(F.array().cast("array<string>")))))


def evaluate(captures: DataFrame, entries: DataFrame, key: str = "page_id", url: str = "url",
             fetched: str = "fetched_at") -> DataFrame:
    """One row per capture: key, url, fetched, listed, entries.

    `entries` (list, pattern, since) are those that held when the page was
    fetched, and `listed` says whether there are any. A capture without a
    host or a fetch time matches nothing. Rows that repeat key, url and fetch
    time are one capture. Other columns are not read.
    """
    held = intervals(entries)
    depth = held.agg(F.max(F.length("pattern") - F.length(F.replace("pattern", F.lit("/"))))).first()[0] or 0
    rows = captures.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(fetched).alias("at"))
    looked_up = rows.withColumn("pattern", F.explode_outer(lookup_keys(F.col("url"), depth)))
    active = (F.col("at") >= F.col("since")) & (F.col("until").isNull() | (F.col("at") < F.col("until")))
    found = looked_up.join(held.withColumnRenamed("pattern", "entry"), (F.col("pattern") == F.col("entry")) & active, "left")
    matches = F.array_sort(F.collect_set(F.when(F.col("entry").isNotNull(), F.struct("list", F.col("entry").alias("pattern"), "since"))))
    return found.groupBy("key", "url", "at").agg(matches.alias("entries")).select(
        F.col("key").alias(key), F.col("url").alias(url), F.col("at").alias(fetched),
        (F.size("entries") > 0).alias("listed"), "entries")
