import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from placeloom.llm import packing, queries
from placeloom.llm.byte_tokens import ByteTokens

TOKENIZER = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def assert_packed(pieces, texts, length):
    """All ids of all documents, each once and in order, in gapless sequences."""
    plain = Tokenizer.from_file(TOKENIZER)
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        docs[p.doc_id].append(p)
        sequences[p.sequence_id].append((p.offset, p.length))
    assert docs.keys() == texts.keys()
    for doc, text in texts.items():
        want = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for p in sorted(docs[doc], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(want))
            assert p.ids == want[at:at + p.length].tobytes()
            at += p.length
        assert at == len(want)
    sizes = []
    for _, parts in sorted(sequences.items()):
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        sizes.append(at)
    assert sorted(sequences) == list(range(len(sizes)))
    short = [s for s in sizes if s != length]
    assert all(s.bit_count() == 1 and s < length for s in short) and len(set(short)) == len(short)
    assert sizes == sorted(sizes, reverse=True)


def test_packs_every_token_once(rows):
    pick = random.Random(3)
    texts = {i: " ".join(pick.choices(["river", "of", "stone", "é", "  ", "\n"], k=pick.choice([0, 3, 40, 900])))
             for i in range(150)}
    texts[150] = None
    texts[151] = "long " * 20_000
    docs = rows([(i, t, None if i % 7 == 0 else "ab"[i % 3 == 0], "x") for i, t in texts.items()],
                "doc_id long, text string, source string, row string")
    assert_packed(packing.pack(docs, TOKENIZER, length=256, window=4).collect(), texts, 256)


def test_windows_keep_the_given_shares(rows):
    texts = {i: "stone river " * (5 + i % 9) for i in range(900)}
    docs = rows([(i, t, "a" if i % 2 else "b") for i, t in texts.items()], "doc_id long, text string, source string")
    pieces = packing.pack(docs, TOKENIZER, length=128, window=8, shares={"a": 0.75, "b": 0.25}).collect()
    assert_packed(pieces, texts, 128)
    total = sum(p.length for p in pieces if p.source == "a")
    seen = defaultdict(int)
    for p in pieces:
        seen[p.sequence_id // 8, p.source] += p.length
    full = [w for w in range(total // (8 * 96) - 1)]  # windows before source a runs out
    assert len(full) > 5
    for w in full:
        assert abs(seen[w, "a"] / (8 * 128) - 0.75) < 0.08


def test_empty_table_and_repeated_rows(rows):
    schema = "doc_id long, text string, source string"
    assert packing.pack(rows([], schema), TOKENIZER).collect() == []
    twice = packing.pack(rows([(1, "same row", "a")] * 2 + [(None, None, None)], schema), TOKENIZER).collect()
    assert sum(p.length for p in twice if p.doc_id == 1) == 2 * 3
    assert sum(p.length for p in twice if p.doc_id is None) == 1


def test_query_digests(spark, sf001):
    plain = Tokenizer.from_file(TOKENIZER)
    got = queries.packed_sequences(spark, sf001).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for p in got:
        ids = np.array([*plain.encode(texts[p.doc_id], add_special_tokens=False).ids, 1], "<u4")
        assert p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes())
    assert sum(p.length for p in got) == sum({p.doc_id: p.doc_tokens for p in got}.values())


@pytest.mark.parametrize("text", ["", "  a", "a  b ", "a \n b", " " * 1_000_000, "it's <|endoftext|> x", "é 日本 12", "a" * 50_000])
def test_same_ids_as_the_tokenizer(text):
    with open(TOKENIZER, encoding="utf-8") as f:
        definition = f.read()
    want = Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    assert ByteTokens(definition).encode(text).tolist() == want
