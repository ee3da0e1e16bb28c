"""Spelling variants: frequent words that differ by one letter.

A word is described by how often it has each letter.  One edit changes these
counts by two at most, so the words near another lie in a small box around its
counts.  K-d trees cut the words of one length into such boxes, first over the
cluster and then within each task; a search leaves out all boxes that are too
far away and checks the order of letters in the rest.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.storage import saved

# Words are runs of these letters, all of which have one byte in Latin-1; A-Z count as a-z.
LETTERS = re.compile(r"[A-Za-zÀ-ÿ]+")
# Letter counts have a place for each value of a letter's low five bits: one for each of a-z, shared by accented ones.
PLACES = 32
# Distinct words that a task counts before it hands its counts on.
WORDS_AT_ONCE = 150_000
# Words of one length in a box, about, and words from which the boxes are planned; neither changes what is found.
BOX_WORDS, PLAN_WORDS = 40_000, 50_000
# Words in a leaf of a task's own tree, and words compared with them in one step.
LEAF_WORDS, QUERIES_AT_ONCE = 256, 4096


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in column ``text``: (word, n); null texts have no words."""

    def out(seen: Counter) -> pa.RecordBatch:
        # Letters outside A-Z keep their case.
        words = [w.encode("latin-1").lower().decode("latin-1") for w in seen]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([*seen.values()], pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(LETTERS.findall(text.as_py() or ""))
                if len(seen) >= WORDS_AT_ONCE:
                    yield out(seen)
                    seen = Counter()
        yield out(seen)

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def letter_rows(words: list[str]) -> np.ndarray:
    """Words of one length as rows of bytes."""
    return np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8).reshape(len(words), -1)


def letter_counts(rows: np.ndarray) -> np.ndarray:
    places = np.arange(len(rows))[:, None] * PLACES + (rows & (PLACES - 1))
    counts = np.bincount(places.ravel(), minlength=len(rows) * PLACES).reshape(len(rows), PLACES)
    return np.minimum(counts, 127).astype(np.int8)


def count_bits(counts: np.ndarray) -> np.ndarray:
    """64 bits for each row of counts, of which at most as many differ between two rows as their counts do."""
    bits = np.zeros((len(counts), 2), dtype=np.uint32)
    for n in range(int(counts.max(initial=0))):
        bits[:, n % 2] ^= np.packbits(counts > n, axis=1).view(np.uint32)[:, 0]
    return bits.view(np.uint64)[:, 0]


def within(counts: np.ndarray, low: np.ndarray, high: np.ndarray, most: int) -> np.ndarray:
    """Which rows have counts that differ by at most ``most`` from the nearest ones in a box."""
    return np.abs(counts - np.clip(counts, low, high)).sum(axis=1, dtype=np.int16) <= most


def cut(counts: np.ndarray) -> tuple[int, int] | None:
    """Letter and count by which rows fall in two about equal parts: those up to the count and those over it."""
    low, high = counts.min(axis=0), counts.max(axis=0)
    if not (low < high).any():
        return None
    letter = int(np.argmax(counts.var(axis=0)))
    return letter, int(np.clip(np.median(counts[:, letter]), low[letter], high[letter] - 1))


def close_counts(counts: np.ndarray, others: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places in both arrays, with all whose counts differ by at most ``most`` among them."""
    bits, other_bits = count_bits(counts), count_bits(others)
    open_boxes = [(np.arange(len(counts)), np.arange(len(others)))]
    while open_boxes:
        own, asking = open_boxes.pop()
        box = counts[own]
        asking = asking[within(others[asking], box.min(axis=0), box.max(axis=0), most)]
        plane = cut(box) if len(own) > LEAF_WORDS else None
        if plane and len(asking):
            over = box[:, plane[0]] > plane[1]
            open_boxes += [(own[over], asking), (own[~over], asking)]
            continue
        for start in range(0, len(asking), QUERIES_AT_ONCE):
            some = asking[start : start + QUERIES_AT_ONCE]
            for first in range(0, len(own), LEAF_WORDS):  # words of equal counts can't be cut
                part = own[first : first + LEAF_WORDS]
                j, i = np.nonzero(np.bitwise_count(other_bits[some][:, None] ^ bits[part]) <= most)
                yield part[i], some[j]


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of letters differ by exactly one edit; those of ``b`` are as long or one longer."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    stop = np.zeros((len(a), 1), dtype=bool)
    same = lambda equal: np.argmin(np.concatenate([equal, stop], axis=1), axis=1)
    return same(a == b[:, :-1]) + same((a == b[:, 1:])[:, ::-1]) >= a.shape[1]


def plan_boxes(counts: np.ndarray, words: float) -> tuple | None:
    """A tree of cuts (letter, count, up to it, over it) for about ``words`` words, planned on a few of them."""
    plane = cut(counts) if words > BOX_WORDS and len(counts) > 1 else None
    if not plane:
        return None
    over = counts[:, plane[0]] > plane[1]
    return *plane, plan_boxes(counts[~over], words * (1 - over.mean())), plan_boxes(counts[over], words * over.mean())


def boxes_near(counts: np.ndarray, boxes: tuple | None, most: int) -> Iterator[tuple[int, np.ndarray]]:
    """Number of each box and the rows that lie in it or at most ``most`` away."""
    low, high = np.zeros(PLACES, dtype=np.int8), np.full(PLACES, 127, dtype=np.int8)
    open_boxes = [(1, boxes, low, high, np.arange(len(counts)))]
    while open_boxes:
        number, node, low, high, rows = open_boxes.pop()
        rows = rows[within(counts[rows], low, high, most)]
        if node is None:
            yield number, rows
            continue
        letter, count, up_to, over = node
        below, above = high.copy(), low.copy()
        below[letter], above[letter] = count, count + 1
        open_boxes += [(2 * number, up_to, low, below, rows), (2 * number + 1, over, above, high, rows)]


def words_by_box(words: DataFrame) -> DataFrame:
    """Each word in its own box and in all that may hold near ones: (size, box, own, word, n).

    ``size`` is the length of the words that a box is for; words of that
    length and one longer come to it.
    """
    sizes = {r["size"]: r["words"] for r in words.groupBy(F.length("word").alias("size")).agg(F.count("*").alias("words")).collect()}
    total, plans = sum(sizes.values()), {}
    if max(sizes.values(), default=0) > BOX_WORDS:
        part = F.pmod(F.xxhash64("word"), F.lit(max(1, total // PLAN_WORDS))) == 0
        known: dict[int, list[str]] = {}
        for r in words.where(part).select("word").limit(2 * PLAN_WORDS).collect():
            known.setdefault(len(r["word"]), []).append(r["word"])
        plans = {size: plan_boxes(letter_counts(letter_rows(some)), sizes[size]) for size, some in known.items()}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n = batch.column(0), batch.column(1)
            lengths = np.array([len(w) for w in texts.to_pylist()], dtype=np.int64)
            for size in np.unique(lengths):
                at = np.flatnonzero(lengths == size)
                counts = letter_counts(letter_rows(texts.take(pa.array(at)).to_pylist()))
                home = np.zeros(len(at), dtype=np.int64)
                for box, rows in boxes_near(counts, plans.get(size), 0):
                    home[rows] = box
                for of, most in ((size, 2), (size - 1, 1)):
                    if of not in sizes:
                        continue
                    for box, rows in boxes_near(counts, plans.get(of), most):
                        places = pa.array(at[rows])
                        own = pa.array((home[rows] == box) & (of == size))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(rows), of)), pa.array(np.full(len(rows), box)), own, texts.take(places), n.take(places)],
                            ["size", "box", "own", "word", "n"],
                        )

    return words.select("word", "n").mapInArrow(deal, "size bigint, box bigint, own boolean, word string, n bigint")


def near_words(words: DataFrame) -> DataFrame:
    """For each word that has near ones their number and the most frequent: (word, n_near, near, near_n).

    ``words``: (word, n), each word once.  Of equally frequent near words the
    first in code-point order counts.
    """

    def best(word: np.ndarray, near: np.ndarray, n: np.ndarray, texts: list[str]) -> pa.RecordBatch:
        order = np.lexsort((near, -n[near], word))
        found, first, times = np.unique(word[order], return_index=True, return_counts=True)
        near = near[order][first]
        columns = [pa.array([texts[i] for i in found], pa.string()), pa.array(times), pa.array([texts[i] for i in near], pa.string()), pa.array(n[near])]
        return pa.RecordBatch.from_arrays(columns, ["word", "n_near", "near", "near_n"])

    def search(group: pa.Table) -> pa.Table:
        group = group.sort_by("word")  # places then follow code-point order
        texts, n, own = group["word"].to_pylist(), group["n"].to_numpy(), group["own"].to_numpy()
        size = group["size"][0].as_py()
        lengths = np.array([*map(len, texts)])
        inside, pairs = np.flatnonzero(own), [np.zeros((2, 0), dtype=np.int64)]
        rows = letter_rows([texts[i] for i in inside]) if len(inside) else None
        for length, most in ((size, 2), (size + 1, 1)):
            asking = np.flatnonzero(lengths == length)
            if rows is None or not len(asking):
                continue
            others = letter_rows([texts[i] for i in asking])
            for i, j in close_counts(letter_counts(rows), letter_counts(others), most):
                true = one_edit(rows[i], others[j])
                i, j = inside[i[true]], asking[j[true]]
                pairs.append(np.stack([j, i]))
                if length > size:  # words of one length ask for each other, these don't
                    pairs.append(np.stack([i, j]))
        word, near = np.concatenate(pairs, axis=1)
        return pa.Table.from_batches([best(word, near, n, texts)])

    found = words_by_box(words).groupBy("size", "box").applyInArrow(search, "word string, n_near bigint, near string, near_n bigint")
    first = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("first")
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first)
    return found.select("word", "n_near", "first.near", (-F.col("first.less")).alias("near_n"))


def variant_roots(forms: DataFrame) -> DataFrame:
    """The last word that is reached from each over its form: (word, root); ``forms``: (word, form), without rings.

    Every round doubles the steps that are done, so a few rounds do.
    """
    reached = saved(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        on = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = saved(reached.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if step.where("moved").isEmpty():
            return step.select("word", "root")
        reached = step.select("word", "root")


def spelling_variants(docs: DataFrame, least_chars: int = 6, least_times: int = 5, times_more: int = 5) -> DataFrame:
    """Frequent words of ``docs`` and the form that each is probably a variant of: (word, form, root, n, n_near, form_n).

    Words of ``least_chars`` letters that occur ``least_times`` times are
    compared with each other.  A word's form is its most frequent near word if
    that is at least ``times_more`` times as frequent, else null; its root is
    the last word reached over forms, the word itself if it has none.
    """
    if times_more < 2:
        raise ValueError("a form must be more frequent than its variants")
    counts = word_counts(docs).where((F.col("n") >= least_times) & (F.length("word") >= least_chars))
    words = saved(counts, "frequent-words")
    is_form = F.col("near_n") >= times_more * F.col("n")
    found = words.join(near_words(words), "word", "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near_n")).alias("form_n")
    )
    found = saved(found, "near-words")
    roots = variant_roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
