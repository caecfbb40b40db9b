"""Packing documents into fixed-length training sequences with a source mixture.

Every source is a queue of documents, served by deficit round-robin: in each
window a source earns its share of the window's tokens, sends the documents
it can pay for, and carries the rest of its credit (its deficit) on. A
document therefore leaves in the first window by which its source has earned
all tokens up to the document's end:

    window = ceil(tokens of the queue up to and including the document / share)

That needs only running totals, so nothing is served one by one: totals are
taken within chunks of a queue, and the totals of earlier chunks carry over.
The windows in order form one stream of tokens, cut every `length` tokens.
What is left at the end is cut at powers of two, so no sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeloom.llm.byte_tokens import ByteTokens
from placeloom.llm.parts import in_parts
from placeloom.session import stored

#: Running totals are taken in this many chunks, whose own totals are few.
CHUNKS = 4096


def tokenized(docs: DataFrame, tokenizer: str, end_id: int, key: str, text: str, source: str) -> DataFrame:
    """doc, source, ids (two bytes an id where the vocabulary allows it) and doc_tokens of each row."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = ByteTokens(definition.value)
        width = id_type(tokens.size)
        for batch in in_parts(batches):
            ids = [np.append(tokens.encode(t or ""), end_id).astype(width) for t in batch.text]
            yield batch[["doc", "source"]].assign(ids=[i.tobytes() for i in ids], width=np.dtype(width).itemsize,
                               doc_tokens=[len(i) for i in ids])

    rows = docs.select(F.col(key).alias("doc"), F.col(source).alias("source"), F.col(text).alias("text"))
    types = rows.schema
    return rows.mapInPandas(encode, f"doc {types['doc'].dataType.simpleString()}, source "
                            f"{types['source'].dataType.simpleString()}, ids binary, width int, doc_tokens long")


def id_type(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def running_total(rows: DataFrame, amount: str, chunk: str, order: list, queue: str | None = None) -> DataFrame:
    """Add `before`: the sum of `amount` over all earlier rows of the queue.

    Rows are ordered by chunk, then by `order`. Only the totals of chunks are
    summed in one place.
    """
    queues = [queue] if queue else []
    totals = rows.groupBy(*queues, chunk).agg(F.sum(amount).alias("total"))
    earlier = Window.partitionBy(*queues).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*(F.col(q).alias("its_queue") for q in queues), F.col(chunk).alias("its_chunk"),
                           F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("carried"))
    same = F.col(chunk) == F.col("its_chunk")
    if queue:
        same &= F.col(queue).eqNullSafe(F.col("its_queue"))
    within = Window.partitionBy(*queues, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("within", F.coalesce(F.sum(amount).over(within), F.lit(0)))
            .join(totals, same).withColumn("before", F.col("carried") + F.col("within"))
            .drop("within", "carried", "its_chunk", "its_queue"))


def positions(docs: DataFrame, window_tokens: int, shares: dict[str, float] | None) -> DataFrame:
    """row and stream_start of each document of (row, source, doc_tokens)."""
    by_source = docs.groupBy("source").agg(F.sum("doc_tokens").alias("source_tokens"))
    if shares is None:  # as in the corpus
        whole = docs.agg(F.sum("doc_tokens").alias("all_tokens"))
        share = F.col("source_tokens") / F.col("all_tokens")
        by_source = by_source.join(F.broadcast(whole))  # one row
    else:
        given = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))
        share = F.coalesce(F.try_element_at(given, F.col("source").cast("string")), F.lit(min(shares.values())))
    by_source = by_source.select(F.col("source").alias("of_source"), (share * window_tokens).alias("earned"))
    shuffled = docs.withColumn("chunk", F.pmod(F.xxhash64("row"), F.lit(CHUNKS)))
    queued = running_total(shuffled, "doc_tokens", "chunk", ["row"], "source")
    served = queued.join(by_source, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "row", "source", "doc_tokens", "before",
        F.ceil((F.col("before") + F.col("doc_tokens")) / F.col("earned")).alias("window"))
    served = stored(served, "packing-windows")
    last = served.agg(F.max("window")).first()[0] or 1
    served = served.withColumn("part", F.floor(F.col("window") * CHUNKS / (last + 1)))
    return running_total(served.withColumnRenamed("before", "queue_start"), "doc_tokens", "part",
                         ["window", "source", "queue_start", "row"]).select(
        F.col("row").alias("at_row"), F.col("before").alias("stream_start"))


def cuts(total: int, length: int) -> np.ndarray:
    """Where the sequences after the last full one start, and the end of the stream."""
    rest = total % length
    sizes = [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
    return total - rest + np.cumsum([0, *sizes])


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, window: int = 64,
         shares: dict[str, float] | None = None, key: str = "doc_id", text: str = "text",
         source: str = "source") -> DataFrame:
    """Pack every document, with `end_id` after each, into sequences.

    Returns the pieces of all documents: key, source, start (the document's
    tokens before the piece), length, ids (binary, four little-endian bytes
    an id), doc_tokens, sequence_id and offset in the sequence. All sequences
    hold `length` tokens but for the last few, whose sizes are different
    powers of two.

    tokenizer: path of a byte-level BPE file in JSON. window: sequences in a
    window of the mixture. shares: part of each window that a source gets;
    sources not named get the smallest of these; when None, each source gets
    its part of the corpus, so that all run out together. A null text is
    empty and gives the end id alone. Null sources form one queue. Rows that
    repeat a key are packed each. Other columns are not read.
    """
    tokens = stored(tokenized(docs, tokenizer, end_id, key, text, source)
                    .withColumn("row", F.monotonically_increasing_id()), "packing-tokens")
    total = tokens.agg(F.sum("doc_tokens")).first()[0] or 0
    ends = cuts(total, length)
    placed = tokens.join(positions(tokens.select("row", "source", "doc_tokens"), window * length, shares),
                         F.col("row") == F.col("at_row"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches):
            pieces = []
            for doc, src, ids, width, begin in zip(batch.doc, batch.source, batch.ids, batch.width,
                                                   batch.stream_start, strict=True):
                ids = np.frombuffer(ids, f"<u{width}").astype("<u4")
                at, end = begin, begin + len(ids)
                while at < end:
                    if at < ends[0]:
                        sequence, first = divmod(at, length)
                        first, stop = at - first, at - first + length
                    else:
                        k = int(np.searchsorted(ends, at, "right"))
                        sequence, first, stop = ends[0] // length + k - 1, ends[k - 1], ends[k]
                    stop = min(stop, end)
                    pieces.append((doc, src, at - begin, stop - at, ids[at - begin:stop - begin].tobytes(),
                                   len(ids), sequence, at - first))
                    at = stop
            yield pd.DataFrame(pieces, columns=["doc", "source", "start", "length", "ids", "doc_tokens",
                                                "sequence_id", "offset"])

    types = tokens.schema
    return placed.select("doc", "source", "ids", "width", "stream_start").mapInPandas(
        cut, f"doc {types['doc'].dataType.simpleString()}, source {types['source'].dataType.simpleString()}, "
        "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    ).withColumnsRenamed({"doc": key, "source": source})
