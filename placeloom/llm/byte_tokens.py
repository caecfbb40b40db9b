"""Token ids of whole texts under a byte-level BPE tokenizer file."""

from __future__ import annotations

import json

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that tokenizer files write for each byte: visible Latin-1
    characters stand for themselves, the others follow from code point 256."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokens:
    """Encodes texts as the tokenizer in a JSON file does, without special tokens added.

    `definition` is the content of the file. Its vocabulary runs in the
    faster of two libraries; texts that this one refuses (a million blanks in
    a row) go to the other, which gives the same ids.
    """

    def __init__(self, definition: str):
        file = json.loads(definition)
        special = {t["content"]: t["id"] for t in file["added_tokens"]}
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i
                 for token, i in file["model"]["vocab"].items() if token not in special}
        self._fast = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._definition = definition
        self.size = 1 + max(*ranks.values(), *special.values())

    def encode(self, text: str) -> np.ndarray:
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            plain = Tokenizer.from_str(self._definition)
            return np.array(plain.encode(text, add_special_tokens=False).ids, np.uint32)
