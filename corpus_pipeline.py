"""From raw documents to packed training sequences, in five stages.

Toxic documents go first, then those in no known language, exact copies and
near copies; what is left is packed. Every stage reads what the one before it
wrote. All but the last return the columns of their input.

Every row is judged by itself, whether its doc_id is repeated, missing or
unique. Of equal texts the one with the largest doc_id stays, of near copies the
one with the smallest; rows without a doc_id stay only if none of them has one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placeloom.llm import exact_dedup, language_crf, packing, simhash, toxicity
from placeloom.llm.queries import TOXIC, held_out, tokenizer
from placeloom.session import stored
from placeloom.sources.tables import read_table


ROW = "row_key"


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a key of its own in every row.

    The key is the row's place in the files that hold it. It stays the same
    however often they are read, without another copy of the texts.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:  # not read from files
        docs = stored(docs, "documents")
    file = F.col("_metadata.file_path")
    files = docs.select(file.alias("row_file")).distinct().withColumn("n", F.row_number().over(Window.orderBy("row_file")))
    rows = docs.select("*", file.alias("row_file"), F.col("_metadata.row_index").alias("row_index"))
    return rows.join(stored(files, "document-files"), "row_file").withColumn(
        ROW, F.shiftleft(F.col("n").cast("long"), 36) + F.col("row_index")).select(*docs.columns, ROW)


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The numbered documents whose rows are not in `rejected`, without their numbers."""
    return docs.join(stored(rejected.select(ROW), "rejected-documents"), ROW, "left_anti").drop(ROW)


def all_but_one(docs: DataFrame, groups: DataFrame, group: str, first: Column) -> DataFrame:
    """The rows of `groups` apart from the one of each group that the aggregate `first` names."""
    members = groups.select(ROW, group).join(docs.select(ROW, "doc_id"), ROW)
    stay = members.groupBy(group).agg(first.alias("first")).select(f"first.{ROW}")
    return groups.select(ROW).join(stay, ROW, "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that their nearest labelled examples call toxic."""
    docs = numbered(docs)
    labels = read_table(spark, folder, "labels").where(~held_out()).join(docs.select(ROW, "doc_id"), "doc_id")
    scores = toxicity.score(docs, labels, key=ROW)
    return without(docs, scores.where(F.col("score") >= TOXIC))


def drop_without_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents without a word of any language."""
    docs = numbered(docs)
    found = language_crf.identify(docs, ~held_out(), key=ROW)
    return without(docs, found.where(F.col("language") == language_crf.UNKNOWN))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave one document of each group with equal texts."""
    docs = numbered(docs)
    groups = stored(exact_dedup.copy_groups(docs, key=ROW).where("group_size > 1").select(ROW, "keep_id"), "copies")
    return without(docs, all_but_one(docs, groups, "keep_id", F.max(F.struct("doc_id", ROW))))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave one document of each group whose fingerprints differ in few bits."""
    docs = numbered(docs)
    groups = stored(simhash.near_copies(docs, key=ROW, shingle=4, max_distance=4).select(ROW, "component_id"), "near-copies")
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW))
    return without(docs, all_but_one(docs, groups, "component_id", smallest))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of all documents, packed into sequences of 2,048."""
    return packing.pack(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_without_language),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the documents of a folder of tables that pass all stages."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
