"""Exact duplicates: texts that are identical once A-Z is lower-cased.

Copies are combined in three steps, each comparing whole texts and not only
their digests:

1. Spark's partial aggregation combines copies within each input partition.
2. Rows meet by (digest, salt), so that a text with very many copies is
   merged by several tasks.
3. The winners of all salts meet by digest.

Documents then look their group up by (digest, salt), which spreads the
copies of a frequent text in the same way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeloom.session import stored

SALTS = 16
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalized(text: Column) -> Column:
    """The text as compared: A-Z lower-cased, null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: key, keep_id, group_size, kept, digest.

    keep_id is the largest key among documents of equal text. A null text
    equals an empty one. A null key counts in group_size but is kept only if
    the whole group has none (keep_id is then null). Rows that repeat a key
    with the same text are one document given twice: they count twice and
    carry the same flags. Other columns of `docs` are not read.
    """
    rows = docs.select(F.col(key).alias("key"), normalized(F.col(text)).alias("content"))
    rows = rows.select("key", "content", digest(F.col("content")).alias("digest"),
                       F.pmod(F.xxhash64("key"), F.lit(SALTS)).cast("int").alias("salt"))
    salted = rows.groupBy("digest", "salt", "content").agg(
        F.max("key").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = (
        salted.repartition("digest").groupBy("digest", "content").agg(
            F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"),
            F.bit_or(F.expr("shiftleft(1, salt)")).alias("salts"))
        .withColumn("clash", F.count(F.lit(1)).over(Window.partitionBy("digest")) > 1)
        .withColumn("content", F.when(F.col("clash"), F.col("content")))
    )
    groups = stored(groups, "copy-groups")

    # Different texts of one digest are told apart by content. No such pair
    # is known for SHA-256, so Spark finds this table empty and broadcasts it.
    clashes = stored(groups.where("clash").select(
        F.col("digest").alias("clash_digest"), F.col("content").alias("clash_content"),
        F.struct("keep_id", "group_size").alias("by_content")), "digest-clashes")
    documents = rows.join(
        clashes,
        (F.col("digest") == F.col("clash_digest")) & (F.col("content") == F.col("clash_content")),
        "left",
    ).select("key", "digest", "salt", "by_content")
    by_digest = groups.where("not clash").select(
        "digest", F.explode(F.filter(F.sequence(F.lit(0), F.lit(SALTS - 1)),
                                     lambda s: F.getbit("salts", s) == 1)).alias("salt"),
        F.struct("keep_id", "group_size").alias("by_digest"))
    group = F.coalesce("by_content", "by_digest")
    return documents.join(by_digest, ["digest", "salt"], "left").select(
        F.col("key").alias(key), group["keep_id"].alias("keep_id"),
        group["group_size"].alias("group_size"),
        F.col("key").eqNullSafe(group["keep_id"]).alias("kept"), "digest")
