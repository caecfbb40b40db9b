"""The corpus jobs over a folder of tables, each a function of (spark, folder)."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeloom.llm import benchmark_overlap, exact_dedup, exact_topk, language_crf, licence_scan, packing, piece_tokens, simhash, toxicity, web_archive, whitening
from placeloom.session import work_dir
from placeloom.sources.tables import read_table

#: Documents of this score or more count as toxic.
TOXIC = 0.3


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies of one another, and which of them stays."""
    groups = exact_dedup.copy_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept",
                         F.lower(F.hex("digest")).alias("text_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records, then report what the archive gives back.

    The pages table has no fetch times, so the records carry the epoch.
    """
    archive = work_dir(spark, "web-archive")
    web_archive.write_archive(read_table(spark, folder, "pages"), archive, "1970-01-01T00:00:00Z")
    return web_archive.read_archive(spark, archive).select(
        F.col("record_id").try_cast("long").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with the part of its template that it covers."""
    return licence_scan.scan(read_table(spark, folder, "documents"))


def vectors_in_64ths(spark: SparkSession, folder: str, shift: int = 0) -> DataFrame:
    """The vectors without null, NaN or infinite components, as whole 64ths plus `shift`."""
    vectors = read_table(spark, folder, "embeddings").where(
        ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    return vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + shift).alias("vector"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector, over components in 64ths."""
    vectors = vectors_in_64ths(spark, folder)
    best = exact_topk.top_k(vectors, vectors.where("vec_id % 20 = 0").select("vec_id"), 20)
    return best.withColumnRenamed("id", "vec_id")


def held_out(key: str = "doc_id") -> Column:
    """The quarter of the documents that classifiers never learn from."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % 4 == 2


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labels of those not held out."""
    labels = read_table(spark, folder, "labels").where(~held_out())
    scores = toxicity.score(read_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"), "evidence")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from those not held out."""
    found = language_crf.identify(read_table(spark, folder, "documents"), ~held_out())
    return found.select("doc_id", held_out().alias("held_out"), F.col("language").alias("lang_pred"), "score")


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    decoded = piece_tokens.encode(read_table(spark, folder, "documents"), tokenizer("piece_bpe_32k.model"), back=True)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in four bits or fewer."""
    groups = simhash.near_copies(read_table(spark, folder, "documents"), shingle=4, max_distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens, mixed by source."""
    pieces = packing.pack(read_table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which of its items."""
    found = benchmark_overlap.overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["words"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the 16 main components of all different ones.

    The vectors are shifted far from the origin, where a covariance that is not
    centred first would lose its digits; identity_error tells how far the
    covariance of the result is from the identity.
    """
    vectors = vectors_in_64ths(spark, folder, 1_000_000)
    different = whitening.different(vectors)
    model = whitening.fit(different)
    n, sums, size = model.moments.n, model.moments.sums, len(model.values)
    covariance = whitening.moments(whitening.whiten(different, model)).covariance if size else np.empty((0, 0))
    error = float(np.abs(covariance - np.eye(size)).max(initial=0))
    apart = F.zip_with("vector", F.lit(sums.astype("int64")), lambda x, s: (x * n - s) * (x * n - s))
    vectors = vectors.withColumn("deviation", F.aggregate(apart, F.lit(0).cast("long"), lambda a, b: a + b))
    rows = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("vector").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                       F.element_at(F.lit(model.explained), F.col("at") + 1).alias("explained"), F.lit(error).alias("identity_error"))


def tokenizer(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)
