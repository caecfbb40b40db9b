"""How people refine their searches: texts that are often typed one after another.

Texts are grouped into sessions by the pauses between them. A sequence can only be
frequent if both sequences it is made of, without its last and without its first
text, are frequent. So sequences grow by one text a round, from the places where
the frequent ones of the round before overlap, until none is frequent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeloom.functions.text import words
from placeloom.session import stored


def typed_text(column: str) -> Column:
    """A typed text as compared: its lowercase words, null if it has none."""
    return F.nullif(F.array_join(words(F.col(column)), " "), F.lit(""))


def sessions(log: DataFrame, pause: str = "6 hours") -> DataFrame:
    """(session, at, text): what each user typed, numbered in order within their sessions.

    log: user_id, typed_at, event_id and text. Rows without a text don't count, a pause of more than
    `pause` between two texts starts a new session, and equal texts in a row are one.
    """
    order = Window.partitionBy("user_id").orderBy("typed_at", "event_id")
    before = F.lag("typed_at").over(order)
    new = F.coalesce((F.col("typed_at") > before + F.expr(f"interval {pause}")).cast("int"), F.lit(0))
    rows = log.where("text is not null").withColumn("new", new).withColumn("part", F.sum("new").over(order))
    session = Window.partitionBy("user_id", "part").orderBy("typed_at", "event_id")
    rows = rows.withColumn("last", F.lag("text").over(session)).where("last is null or last <> text")
    return rows.select(F.struct("user_id", "part").alias("session"), F.row_number().over(session).alias("at"), "text")


def frequent_sequences(typed: DataFrame, least: int = 3) -> DataFrame:
    """(sequence, length, sessions) of all runs of two or more texts that occur in `least` sessions.

    typed: (session, at, text), as `sessions` gives them. A session counts once for each sequence.
    """
    common = typed.groupBy("text").agg(F.count_distinct("session").alias("n")).where(F.col("n") >= least).select("text")
    ends = stored(typed.join(common, "text").select("session", "at", F.array("text").alias("texts")), "typed-texts")
    found = None
    while True:
        after = ends.select("session", (F.col("at") - 1).alias("at"), F.element_at("texts", -1).alias("next"))
        longer = ends.join(after, ["session", "at"]).select("session", "at", F.concat("texts", F.array("next")).alias("texts"))
        longer = stored(longer, "typed-sequences")
        counted = stored(longer.groupBy("texts").agg(F.count_distinct("session").alias("sessions")).where(F.col("sessions") >= least), "frequent-sequences")
        part = counted.select(F.array_join("texts", " > ").alias("sequence"), F.size("texts").alias("length"), "sessions")
        found = part if found is None else found.unionByName(part)
        if counted.isEmpty():
            return found
        ends = longer.join(counted.select("texts"), "texts")
