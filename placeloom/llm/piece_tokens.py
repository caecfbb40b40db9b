"""Encoding and decoding with a SentencePiece BPE model, in merge rounds over numpy arrays.

No piece of the model continues past a word's end (a blank after a non-blank),
so words are encoded alone, each distinct one once, and many at a time. Their
symbols lie in one flat array. Each round finds the best-ranked pair of every
word, merges its leftmost occurrences in all words at once and closes the gaps,
until no word has a pair left.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_file

from placeloom.llm.parts import in_parts
from placeloom.llm.word_cache import WordCache

BLANK = "▁"
WORD = re.compile(" *[^ ]+| +")
NEVER = np.iinfo(np.int32).max
#: SentencePiece decodes every single byte that is not UTF-8 as U+FFFD.
codecs.register_error("each byte", lambda e: ("�", e.start + 1))


class PieceModel:
    """The vocabulary of a BPE model file, as arrays.

    Takes models with identity normalization, a dummy prefix, kept white
    space and byte fallback; others raise ValueError.
    """

    def __init__(self, serialized: bytes):
        model = model_file.ModelProto.FromString(serialized)
        rules, trained, kinds = model.normalizer_spec, model.trainer_spec, model_file.ModelProto.SentencePiece
        self.begin, self.end, self.size = trained.bos_id, trained.eos_id, len(model.pieces)
        normal = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        if (trained.model_type != trained.BPE or not trained.byte_fallback or rules.precompiled_charsmap
                or not rules.add_dummy_prefix or rules.remove_extra_whitespaces
                or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces)
                or any(a != BLANK == b for piece in normal for a, b in pairwise(piece))):
            raise ValueError("the model's normalization or pieces are of a kind that is not supported")
        # Characters that no piece has stay negative, and are never merged.
        self.characters = -1 - np.arange(0x110000, dtype=np.int32)
        for piece, i in normal.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        self.bytes = np.array([i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE], np.int32)

        order = np.unique([-p.score for p in model.pieces], return_inverse=True)[1].astype(np.int32)
        shared = np.bincount(order[list(normal.values())], minlength=len(order)) > 1
        pairs, alone = {}, {order[i] for i in normal.values() if shared[order[i]]}
        for piece, i in normal.items():
            for at in range(1, len(piece)):
                left, right = normal.get(piece[:at]), normal.get(piece[at:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = i
                # A part that ranks no better than the whole: the whole can come before the part's next occurrence.
                alone.update(order[part] for part in (left, right) if part is not None and order[part] >= order[i])
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int32)
        self.ranks = order[self.merged]
        self.one_at_a_time = np.zeros(len(order) + 1, bool)
        self.one_at_a_time[list(alone)] = True

        surfaces = [p.piece.replace(BLANK, " ").encode() if p.type == kinds.NORMAL else
                    bytes([int(p.piece[3:5], 16)]) if p.type == kinds.BYTE else
                    trained.unk_surface.encode() if p.type == kinds.UNKNOWN else b"" for p in model.pieces]
        self.blank_first = np.array([p.type == kinds.NORMAL and p.piece[0] == BLANK for p in model.pieces])
        self.surface_ends = np.cumsum([0, *map(len, surfaces)])
        self.surfaces = np.frombuffer(b"".join(surfaces), np.uint8)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, each preceded by one blank, and how many each has."""
        texts = [BLANK + w.replace(" ", BLANK) for w in words]
        symbols = self.characters[np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(words)), list(map(len, texts)))
        ended = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            merged, rank = self._pairs(symbols, word)
            best = np.minimum.reduceat(rank, starts)
            ordinal = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(word)))
            chosen = self._leftmost(rank == best[ordinal], self.one_at_a_time[np.minimum(best, self.size)], ordinal)
            chosen = chosen[rank[chosen] != NEVER]
            symbols[chosen] = merged[chosen]
            done = (best == NEVER)[ordinal]
            ended.append((word[done], symbols[done]))
            keep = ~done
            keep[chosen + 1] = False
            symbols, word = symbols[keep], word[keep]
        word, symbols = map(np.concatenate, zip(*ended, strict=True)) if ended else (word, symbols)
        order = np.argsort(word, kind="stable")
        return self._with_bytes(symbols[order], word[order], len(words))

    def _pairs(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each symbol and its successor merge to, and the rank of that."""
        pair = symbols[:-1].astype(np.int64) * self.size + symbols[1:]
        pair[(symbols[:-1] < 0) | (symbols[1:] < 0) | (word[:-1] != word[1:])] = -1
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        rank = np.append(np.where(self.pairs[at] == pair, self.ranks[at], NEVER), NEVER).astype(np.int32)
        return np.append(self.merged[at], -1), rank

    @staticmethod
    def _leftmost(best: np.ndarray, alone: np.ndarray, ordinal: np.ndarray) -> np.ndarray:
        """Positions to merge: of overlapping pairs every other one, or only the word's first."""
        at = np.flatnonzero(best)
        run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        within = np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))
        first = np.diff(ordinal[at], prepend=-1) != 0
        return at[np.where(alone[ordinal[at]], first, within % 2 == 0)]

    def _with_bytes(self, ids: np.ndarray, word: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Put the pieces of their bytes for characters that no piece has."""
        unknown = ids < 0
        if unknown.any():
            points, which = np.unique(-1 - ids[unknown], return_inverse=True)
            pieces = [self.bytes[list(chr(p).encode())] for p in points]
            sizes = np.ones(len(ids), np.int64)
            sizes[unknown] = np.array(list(map(len, pieces)))[which]
            ids, word, unknown = (np.repeat(x, sizes) for x in (ids, word, unknown))
            ids[unknown] = np.concatenate([pieces[i] for i in which])
        return ids, np.bincount(word, minlength=words)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the blank that encoding puts first."""
        starts = self.surface_ends[ids]
        lengths = self.surface_ends[ids + 1] - starts
        ends = np.cumsum(lengths)
        at = np.repeat(starts - ends + lengths, lengths) + np.arange(lengths.sum())
        surface = self.surfaces[at].tobytes()
        # Bytes on both sides of a control id make no character together.
        cuts = [0, *ends[lengths == 0].tolist(), len(surface)]
        text = "".join(surface[a:b].decode("utf-8", "each byte") for a, b in pairwise(cuts))
        first = ids[lengths > 0][:1]
        return text[1:] if len(first) and self.blank_first[first[0]] else text


def words_of(text: str) -> list[str]:
    """The words of a text without the blank before each; further blanks stay."""
    text = text.replace(BLANK, " ")  # SentencePiece takes them for the same
    words = text.split(" ")
    return [w[1:] for w in WORD.findall(" " + text)] if "" in words else words


def encode(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text", back: bool = False) -> DataFrame:
    """key and ids (binary, four little-endian bytes an id) of every whole text.

    With `back`, the column `decoded` has the text that the ids decode to.

    The ids are those of the SentencePiece library with begin and end ids,
    without sampling. model: path of the model file. A null text is empty and
    has only these two ids. Other columns are not read.
    """
    pieces = _shared(docs, model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = pieces.value
        cache = WordCache(m.encode_words, np.int32, limit=200_000)
        for part in in_parts(batches):
            words = [words_of(t) if t else [] for t in part.text]
            flat, lengths = cache.lookup([w for doc in words for w in doc])
            ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([0, *map(len, words)])]
            ids = [np.concatenate([[m.begin], flat[a:b], [m.end]]) for a, b in pairwise(ends)]
            encoded = pd.DataFrame({"key": part.key, "ids": [i.astype("<u4").tobytes() for i in ids]})
            yield encoded.assign(decoded=list(map(m.decode, ids))) if back else encoded

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    columns = f"key {rows.schema['key'].dataType.simpleString()}, ids binary" + ", decoded string" * back
    return rows.mapInPandas(run, columns).withColumnRenamed("key", key)


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """Add `decoded`, the text of the column `ids`, as the library decodes it."""
    pieces = _shared(encoded, model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches):
            yield batch.assign(decoded=[pieces.value.decode(np.frombuffer(i, "<u4").astype(np.int64)) for i in batch.ids])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInPandas(run, f"{columns}, decoded string")


def _shared(df: DataFrame, model: str):
    with open(model, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(PieceModel(file.read()))
