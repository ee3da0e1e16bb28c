"""Token ids of whole texts by a byte-level BPE vocabulary file."""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

# The split pattern that byte-level BPE vocabularies of this kind are trained with.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
END_ID = 0


def default_vocabulary() -> str:
    """Path of the 50k byte-level vocabulary in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_of_char() -> dict[str, int]:
    """Vocabulary files write each byte as one printable character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@functools.lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary of a ``tokenizers`` JSON file, once per Python process.

    The ids equal those of the ``tokenizers`` library, at several times its
    speed, also where a text holds the string of a special token.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    if spec["model"]["type"] != "BPE" or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
        raise ValueError(f"{path} is not a byte-level BPE vocabulary")
    byte, special = _byte_of_char(), {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(byte[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def text_ids(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """A document's ids, closed by ``END_ID``; a null text counts as empty."""
    return np.array([*encoding.encode(text or "", allowed_special="all"), END_ID], dtype="<u4")


def cut_points(n: int, capacity: int) -> list[int]:
    """Where the pieces of ``n`` ids begin, and ``n``: only the first piece may be shorter than ``capacity``."""
    head = n % capacity or min(n, capacity)
    return [0, *range(head, n + 1, capacity)]


def token_pieces(text: Column, vocabulary: str, capacity: int) -> Column:
    """Array of a document's pieces ``(start, length, ids)``, ids as little-endian unsigned 32-bit binary."""
    kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])

    @F.arrow_udf("array<struct<start:bigint,length:bigint,ids:binary>>")
    def cut(texts: pa.Array) -> pa.Array:
        encoding = load_encoding(vocabulary)
        ends, starts, lengths, ids = [0], [], [], []
        for text in texts:
            own = text_ids(encoding, text.as_py())
            at = cut_points(len(own), capacity)
            for a, b in zip(at, at[1:]):
                starts.append(a)
                lengths.append(b - a)
                ids.append(own[a:b].tobytes())
            ends.append(len(starts))
        pieces = pa.StructArray.from_arrays([pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())], fields=list(kind))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces)

    return cut(text)
