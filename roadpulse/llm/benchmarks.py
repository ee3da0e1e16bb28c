"""Passages of test questions and answers inside training documents.

One Aho-Corasick automaton holds word runs of all test items and reads each
text once.  To keep it as small as the items themselves, it holds only every
item's aligned runs of half a window: any window contains one of them whole.
From each find, item and document are compared word by word in both
directions, which gives the whole shared passage.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.storage import saved

# Words are runs of digits, letters and anything outside ASCII; A-Z count as a-z.
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
FOLD = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()
# Item bytes in one automaton, which takes some 50 bytes of memory for each.
BLOCK_BYTES = 4_000_000

KIND = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("item_ids", pa.list_(pa.string())),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ]
)
SQL_KIND = "struct<n_words:bigint,n_hit:bigint,item_ids:array<string>,spans:array<struct<start:bigint,end:bigint>>>"


def words_of(text: str | None) -> list[str]:
    """A text's words, each as its UTF-8 bytes read as Latin-1: one character a byte."""
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD).decode("latin-1").split(" ")


class PassageIndex:
    """Finds runs of at least ``window`` item words; an item of fewer words must occur whole."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int):
        self.window, self.ids, self.words = window, [], []
        places = defaultdict(list)
        step = max(1, window // 2)
        for item_id, text in items:
            words = [w for w in words_of(text) if w]
            if not words:
                continue
            size = step if len(words) >= window else len(words)
            for at in range(0, len(words) - size + 1, size):
                places[f" {' '.join(words[at : at + size])} "].append((len(self.ids), at))
            self.ids.append(item_id)
            self.words.append(words)
        self.automaton = ahocorasick.Automaton()
        for run, found in places.items():
            self.automaton.add_word(run, (len(run), found))
        if places:
            self.automaton.make_automaton()

    def _run(self, words: list[str], item: list[str], at: int, item_at: int) -> tuple[int, int]:
        """Bounds in ``words`` of the longest shared run through the two places."""
        start, end, shift = at, at, item_at - at
        while start and start + shift and words[start - 1] == item[start + shift - 1]:
            start -= 1
        while end < len(words) and end + shift < len(item) and words[end] == item[end + shift]:
            end += 1
        return start, end

    def search(self, text: str | None) -> dict:
        words = [w for w in words_of(text) if w]
        none = {"n_words": len(words), "n_hit": 0, "item_ids": [], "spans": []}
        if not words or not self.ids:
            return none
        line = f" {' '.join(words)} "
        gaps, done, runs, items = None, {}, [], set()
        for last, (size, places) in self.automaton.iter(line):
            if gaps is None:
                gaps = np.flatnonzero(np.frombuffer(line.encode("latin-1"), dtype=np.uint8) == 32)
            at = int(np.searchsorted(gaps, last - size + 1))
            for item, item_at in places:
                if done.get((item, item_at - at), 0) > at:
                    continue  # inside a run that is known
                start, end = self._run(words, self.words[item], at, item_at)
                done[item, item_at - at] = end
                if end - start >= min(self.window, len(self.words[item])):
                    runs.append((start, end))
                    items.add(self.ids[item])
        if not runs:
            return none
        merged: list[list[int]] = []
        for start, end in sorted(runs):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(end, merged[-1][1])
            else:
                merged.append([start, end])
        at = [m.span() for m in WORD.finditer(text)]
        return {
            "n_words": len(words),
            "n_hit": sum(end - start for start, end in merged),
            "item_ids": sorted(i for i in items if i is not None),
            "spans": [{"start": at[start][0], "end": at[end - 1][1]} for start, end in merged],
        }


_loaded: dict[str, PassageIndex] = {}


def _search(text: Column, items, name: str, window: int) -> Column:
    @F.arrow_udf(SQL_KIND)
    def search(texts: pa.Array) -> pa.Array:
        if name not in _loaded:
            _loaded.clear()
            _loaded[name] = PassageIndex(items.value, window)
        index = _loaded[name]
        return pa.array([index.search(t.as_py()) for t in texts], KIND)

    return search(text)


def _blocks(items: DataFrame) -> Iterator[list[tuple[str | None, str | None]]]:
    block, size = [], 0
    for item_id, text in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        block.append((item_id, text))
        size += len((text or "").encode("utf-8", "surrogatepass"))
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, into: str = "found") -> DataFrame:
    """``docs`` with a struct column ``into``: n_words, n_hit, item_ids, spans.

    ``n_hit`` counts the document's words inside shared passages, ``item_ids``
    are the items they come from, sorted as strings, and ``spans`` the
    passages' character ranges in the original text.  Null texts have no
    words; an item without id is searched for but not listed.  Items beyond
    ``BLOCK_BYTES`` are searched in several passes, with one automaton in
    memory at a time.
    """
    found, passes = docs, 0
    for block in _blocks(items):
        now = _search(F.col("text"), docs.sparkSession.sparkContext.broadcast(block), uuid.uuid4().hex, window)
        if passes:
            found = saved(found, "passages").withColumn("_now", now)
            found = found.withColumn(into, _merged(F.col(into), F.col("_now"), F.col("text"))).drop("_now")
        else:
            found = found.withColumn(into, now)
        passes += 1
    return found


def without_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` that share no passage with any item; all columns stay."""
    kept, passes = docs, 0
    for block in _blocks(items):
        kept = saved(kept, "passages") if passes else kept
        shared = docs.sparkSession.sparkContext.broadcast(block)
        kept = kept.where(_search(F.col("text"), shared, uuid.uuid4().hex, window)["n_hit"] == 0)
        passes += 1
    return kept


def _merged(one: Column, other: Column, text: Column) -> Column:
    """Both finds of one document as one; words in both count once."""

    @F.arrow_udf(SQL_KIND)
    def merge(ones: pa.Array, others: pa.Array, texts: pa.Array) -> pa.Array:
        out = []
        for a, b, text in zip(ones.to_pylist(), others.to_pylist(), texts):
            spans: list[dict] = []
            for s in sorted(a["spans"] + b["spans"], key=lambda s: s["start"]):
                if spans and s["start"] <= spans[-1]["end"]:
                    spans[-1]["end"] = max(s["end"], spans[-1]["end"])
                else:
                    spans.append(dict(s))
            n_hit = sum(len(WORD.findall(text.as_py(), s["start"], s["end"])) for s in spans)
            out.append({"n_words": a["n_words"], "n_hit": n_hit, "item_ids": sorted({*a["item_ids"], *b["item_ids"]}), "spans": spans})
        return pa.array(out, KIND)

    return merge(one, other, text)
