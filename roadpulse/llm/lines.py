"""Removal of lines that repeat across documents, also if slightly changed.

Lines are compared after normalisation.  Equal ones are grouped by hash, so
each distinct line is looked at once.  Similar ones are found without loss: an
edit of one word touches at most two pairs of neighbouring words, so of the
pairs of two similar lines, put in one order for all lines, each has a common
one among its first few, and about as far from either end.  The order starts
with rare pairs, so few lines meet.  Those that meet are verified by their edit
similarity, linked ones form groups, and the first occurrence of each group stays.
Many lines under one key are first compared with a few of them only, and then
across the groups found so far, so many copies of a long line cost little.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate
from operator import ne

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.links import group_bounds, whole_groups
from roadpulse.llm.storage import saved, small
from roadpulse.operators.graph import connected_components

# Small letters, zeros for digits, line breaks, and spaces for the rest of ASCII.
FOLD = bytes(b if b in b"\n" or b > 127 or chr(b).isalpha() else 48 if 48 <= b < 58 else 32 for b in range(256))
LEAST_CHARS = 20
LEAST_SIMILARITY = 0.8
# A line of fewer words has no other that is similar and yet different, so it needs no keys.
LEAST_WORDS = 4
# Lines are ordered by keys of this many bits: how common a word pair is (five bits) and a part of its hash.
HASH_BITS, KEY_BITS = 46, 51
COUNTERS = 1 << 20
COUNTERS_A_ROW = 1 << 14
# A word pair that is counted more often has its lines dealt to blocks, and each two blocks meet.
LINES_TOGETHER = 100_000
# Up to so many lines that share a key meet two by two.
FEW_LINES = 256
# Of more lines, so many are first compared with all others.
FIRST_LINES = 3
# Larger sets of lines are compared in parts of up to so many words.
WORDS_TOGETHER = 200_000
WORDS_AT_ONCE, CHARS_AT_ONCE = 20_000, 120_000
# Long lines show one more key for so many words, and must share as many more.
WORDS_A_SHARED_PAIR = 16
KEYS_AT_ONCE = 500_000
# With 1,024 bits, different lines of a thousand words still seldom look alike.
LANES = 16
# What is stored of a line for each of its keys; lines of more words than fit have ``MOST_WORDS``.
KEYED_LINE = np.dtype([("key", "<u4"), ("line", "<i8"), ("place", "<u2"), ("words", "<u2")])
MOST_WORDS = 65_535
# Odd numbers whose products spread the bits of a word over its hash.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)


def folded_text(text: str | None) -> bytes:
    """A text with its words normalised and any number of spaces between them."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(FOLD)


def normal_lines(text: str | None) -> list[bytes]:
    """Each line of a text with its normalised words one space apart."""
    folded = folded_text(text)
    while b"  " in folded:
        folded = folded.replace(b"  ", b" ")
    return [x.strip() for x in folded.split(b"\n")]


def word_hashes(words: bytes) -> np.ndarray:
    """A hash of each word's length and its first and last eight bytes.

    Every word in ``words`` ends with one space.
    """
    ends = np.flatnonzero(np.frombuffer(words, dtype=np.uint8) == 32)
    sizes = np.diff(ends, prepend=-1) - 1
    eight = np.ndarray(len(words) + 9, "<u8", b" " * 8 + words + b" " * 8, strides=(1,))  # the eight bytes before each place
    beyond = (8 * np.maximum(8 - sizes, 0)).astype(np.uint64)
    first, last = eight[ends - sizes + 8] << beyond, eight[ends] >> beyond
    mixed = first * MIX[0] ^ (last + sizes.astype(np.uint64)) * MIX[1]
    for odd in MIX:
        mixed = (mixed ^ mixed >> np.uint64(32)) * odd
    return mixed ^ mixed >> np.uint64(32)


def neighbours(words: np.ndarray) -> np.ndarray:
    """A hash of each two neighbouring words, given by their hashes."""
    pairs = (words[:-1] * MIX[0] ^ words[1:] >> np.uint64(1)) * MIX[1]
    return pairs ^ pairs >> np.uint64(32)


def pair_hashes(lines: list[bytes], sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and of the pairs of neighbouring words within each line."""
    words = word_hashes(b" ".join([*lines, b""]))
    return words, np.delete(neighbours(words), np.cumsum(sizes)[:-1] - 1)


def text_pairs(texts: bytes) -> np.ndarray:
    """The pair hashes of all lines of folded texts, each of which ends with a line break."""
    chars = np.frombuffer(texts, dtype=np.uint8)
    ends = np.flatnonzero((chars == 32) | (chars == 10))
    breaks = chars[ends] == 10
    word = np.diff(ends, prepend=-1) > 1  # else there is nothing between two spaces
    line = (np.cumsum(breaks) - breaks)[word]
    return neighbours(word_hashes(texts.replace(b"\n", b" "))[word])[line[1:] == line[:-1]]


def pairs_needed(sizes: np.ndarray) -> np.ndarray:
    """How many of its first word pairs a line of so many words must show to have one in common with each similar line.

    That is one more than the edits can touch.  A longer partner allows more
    edits, but the words that it has more touch one pair each instead of two.
    """
    longer = sizes[:, None] + np.arange(5)
    touched = np.where(longer - longer // 5 <= sizes[:, None], 2 * (longer // 5) - np.arange(5), 0)
    return touched.max(axis=1) + 1


def pairs_shared(words: np.ndarray) -> np.ndarray:
    """How many word pairs a line of so many words has in common with each similar line, if it shows that many more.

    Lines that are not similar seldom share so many.
    """
    return 1 + words // WORDS_A_SHARED_PAIR


def line_keys(lines: list[bytes], sizes: list[int], marks: list[int], levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys (64 bits) of some lines, and for each the line as a ``KEYED_LINE``."""
    pairs = pair_hashes(lines, sizes)[1]
    words = np.array(sizes)
    line = np.repeat(np.arange(len(words)), words - 1)
    starts = np.cumsum(words - 1) - words + 1
    level = levels[pairs >> np.uint64(44)].astype(np.uint64)
    rank = line.astype(np.uint64) << np.uint64(KEY_BITS) | level << np.uint64(HASH_BITS) | pairs & np.uint64((1 << HASH_BITS) - 1)
    # Equal pairs of a line keep their order, so that the first ones left by all edits are the same in both lines.
    first = np.argsort(rank, kind="stable")[np.arange(len(line)) - starts[line] < (pairs_needed(words) + pairs_shared(words) - 1)[line]]
    keys, line = pairs[first], line[first]
    rows = np.empty(len(first), KEYED_LINE)
    rows["line"] = np.array(marks, dtype=np.uint64).view(np.int64)[line]
    rows["words"] = np.minimum(words[line], MOST_WORDS)
    rows["place"] = np.minimum(first - starts[line], MOST_WORDS)
    blocks = -(-(1 << level[first].astype(np.int64)) // LINES_TOGETHER)
    if blocks.max(initial=1) > 1:
        at = np.repeat(np.arange(len(first)), blocks)
        other = np.arange(len(at)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        own, blocks, rows = rows["line"][at] % blocks[at], blocks[at], rows[at]
        keys = keys[at] + (np.minimum(own, other) * blocks + np.maximum(own, other)).astype(np.uint64) * MIX[0]
    rows["key"] = keys & np.uint64(0xFFFFFFFF)
    return keys, rows


def common_pairs(docs: DataFrame) -> np.ndarray:
    """For each counter that word pairs of all documents fall to, the number of binary digits of its count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        held, waiting = [], 0

        def flush() -> None:
            if held:
                np.add.at(total, text_pairs(b"\n".join([*held, b""])) >> np.uint64(44), 1)
                held.clear()

        for batch in batches:
            for text in batch.column(0):
                held.append(folded_text(text.as_py()))
                waiting += len(held[-1])
                if waiting >= CHARS_AT_ONCE:
                    flush()
                    waiting = 0
        flush()
        rows = total.reshape(-1, COUNTERS_A_ROW)
        at = np.flatnonzero(rows.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array([rows[i].tobytes() for i in at], pa.binary())], ["at", "n"])

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(n.as_buffer(), np.int64) for n in rows.column("n"))
        return pa.table({"at": rows.column("at")[:1], "n": pa.array([total.tobytes()], pa.binary())})

    kind = "at bigint, n binary"
    levels = np.zeros((COUNTERS // COUNTERS_A_ROW, COUNTERS_A_ROW), dtype=np.uint8)
    for at, n in docs.select("text").mapInArrow(count, kind).groupBy("at").applyInArrow(add, kind).collect():
        levels[at] = np.minimum(np.frexp(np.frombuffer(n, np.int64))[1], 31)
    return levels.ravel()


def _marks(text: Column) -> Column:
    """Number and hash of every line of at least ``LEAST_CHARS`` normalised characters."""
    kinds = [pa.field("at", pa.int32()), pa.field("line", pa.int64())]

    @F.arrow_udf("array<struct<at:int,line:bigint>>")
    def mark(texts: pa.Array) -> pa.Array:
        marks = [[(i, xxhash.xxh3_64_intdigest(x)) for i, x in enumerate(normal_lines(text.as_py())) if len(x) >= LEAST_CHARS] for text in texts]
        at, line = zip(*(m for own in marks for m in own)) if any(marks) else ((), ())
        columns = [pa.array(at, pa.int32()), pa.array(np.array(line, dtype=np.uint64).view(np.int64))]
        return pa.ListArray.from_arrays(pa.array([0, *accumulate(map(len, marks))], pa.int32()), pa.StructArray.from_arrays(columns, fields=kinds))

    return mark(text)


def within_edits(a: list, b: list, most: int) -> bool:
    """Whether ``b`` is at most ``most`` edits from ``a``.

    Keeps a row of the table of edits as two whole numbers, whose bits say where
    it rises and falls, so a step over one item of ``b`` is a few operations on
    long numbers.
    """
    if not a:
        return len(b) <= most
    places: dict = {}
    for i, item in enumerate(a):
        places.setdefault(item, []).append(i)
    places = {item: sum(1 << i for i in at) for item, at in places.items()}
    every, last = (1 << len(a)) - 1, 1 << len(a) - 1
    rises, falls, edits = every, 0, len(a)
    for done, item in enumerate(b, 1):
        same = places.get(item, 0)
        level = same | falls
        cheaper = ((same & rises) + rises ^ rises) | same
        up, down = falls | every & ~(cheaper | rises), rises & cheaper
        edits += bool(up & last) - bool(down & last)
        if edits - (len(b) - done) > most:
            return False  # too many even if all that follows agrees
        up, down = (up << 1 | 1) & every, down << 1 & every
        rises, falls = down | every & ~(level | up), up & level
    return edits <= most


def aligned(a: list, b: list, most: int) -> bool:
    """True only if ``b`` is at most ``most`` edits from ``a``, as seen by going through both once.

    After a difference it goes on where two items in a row agree again.
    """
    i = j = edits = 0
    while i < len(a) and j < len(b):
        if a[i] == b[j]:
            i, j = i + 1, j + 1
            continue
        for gap in range(1, most - edits + 1):
            ahead, other = a[i + gap : i + gap + 2], b[j + gap : j + gap + 2]
            if ahead == other:
                i, j = i + gap, j + gap
                break
            if (less := next((x for x in range(gap) if b[j + x : j + x + 2] == ahead), None)) is not None:
                i, j = i + gap, j + less
                break
            if (less := next((x for x in range(gap) if a[i + x : i + x + 2] == other), None)) is not None:
                i, j = i + less, j + gap
                break
        else:
            return False
        edits += gap
    return edits + max(len(a) - i, len(b) - j) <= most


def similar(a: list, b: list, least: float = LEAST_SIMILARITY) -> bool:
    """Whether at most ``1 - least`` of the longer sequence's items are edits between the two."""
    size = max(len(a), len(b))
    most = int(size * (1 - least) + 1e-9)
    if abs(len(a) - len(b)) > most:
        return False
    if abs(len(a) - len(b)) + sum(map(ne, a, b)) <= most:
        return True  # by changes in place alone
    if size - (Counter(a) & Counter(b)).total() > most:
        return False  # too many items that the other does not have, in any order
    return aligned(a, b, most) or within_edits(a, b, most)


def may_be_similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """False only for lines that cannot be similar if the word pair that they share is the same part of both.

    The words before it, and those after it, differ in number by no more than the edits there.
    """
    words, others = a["words"].astype(np.int64), b["words"].astype(np.int64)
    moved, most = a["place"].astype(np.int64) - b["place"], np.maximum(words, others)
    return (np.abs(moved) + np.abs(words - others - moved) <= most // 5) | (most == MOST_WORDS)


def _large_sets(rows: np.ndarray) -> Iterator[np.ndarray]:
    """Sets of the lines of one key, each line once and with all that may be similar to one of its set."""
    # Lines of one length that hold the key at one place go together.
    _, first, kind = np.unique(rows["place"].astype(np.int64) << 16 | rows["words"], return_index=True, return_inverse=True)
    kinds, part = rows[first], np.zeros(len(first), dtype=np.int64)
    while len(pool := np.flatnonzero(part == 0)):
        reached, name = [pool[0]], part.max() + 1
        part[pool[0]], pool = name, pool[1:]
        while reached and len(pool):
            near = may_be_similar(kinds[reached.pop()], kinds[pool])
            part[pool[near]] = name
            reached += pool[near].tolist()
            pool = pool[~near]
    order = np.argsort(part[kind], kind="stable")
    for start, size in zip(*group_bounds(part[kind][order])):
        found = rows[order[start : start + size]]
        found = found[np.unique(found["line"], return_index=True)[1]]
        if len(found) > 1:
            yield found


def _meetings(rows: np.ndarray) -> Iterator[tuple]:
    """Of keyed lines, pairs (a, b, False, keys, least keys) and sets (name, line, True, 1, words) that may be similar.

    Sets with the same least line have one name and so become one: most lines
    that share a passage share many keys.  The first few lines of a set are
    also paired with all others.
    """
    order = rows["key"].astype(np.uint64) << np.uint64(32) | rows["line"].astype(np.uint64) & np.uint64(0xFFFFFFFF)
    rows = rows[np.argsort(order)]
    rows = rows[np.concatenate([[True], rows[1:] != rows[:-1]])]  # equal lines of several tasks
    starts, sizes = group_bounds(rows["key"])
    for start, size in zip(starts[sizes > FEW_LINES], sizes[sizes > FEW_LINES]):
        for found in _large_sets(rows[start : start + size]):
            yield np.full(len(found), found["line"][0]), found["line"], True, 1, found["words"].astype(np.int64)
            for i in range(min(FIRST_LINES, len(found) - 1)):
                near = found[i + 1 :][may_be_similar(found[i], found[i + 1 :])]
                yield np.full(len(near), found["line"][i]), near["line"], False, np.ones(len(near), np.int64), 1
    left = np.repeat(np.where(sizes > FEW_LINES, 0, sizes), sizes) - np.arange(len(rows)) + np.repeat(starts, sizes)  # of the group, from each row on
    pairs, at, lag = [np.zeros((3, 0), np.int64)], np.arange(len(rows)), 1
    while len(at := at[left[at] > lag]):
        a, b = rows[at], rows[at + lag]
        near = may_be_similar(a, b) & (a["line"] != b["line"])
        a, b = a[near], b[near]
        pairs.append(np.stack([np.minimum(a["line"], b["line"]), np.maximum(a["line"], b["line"]), np.minimum(a["words"], b["words"])]))
        lag += 1
    a, b, words = np.concatenate(pairs, axis=1)
    _, once, times = np.unique(a.view(np.uint64) * MIX[0] ^ b.view(np.uint64), return_index=True, return_counts=True)
    yield a[once], b[once], False, times, pairs_shared(words[once])


def meeting_lines(docs: DataFrame, levels: np.ndarray) -> DataFrame:
    """Lines to compare (key, line, many, words), so that each two similar lines of ``docs`` meet.

    Either ``key`` is a line, to compare with each line under it, or it
    names a set of ``many`` lines to compare with each other, which have ``words``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(levels)
    parts = 1 + int((1 << levels.astype(np.int64)).sum() // (3 * KEYS_AT_ONCE))  # a line has fewer keys than half its pairs

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines, sizes, marks, seen, held = [], [], [], set(), []
        waiting = ready = 0

        def flush() -> int:
            if not lines:
                return 0
            keys, rows = line_keys(lines, sizes, marks, shared.value)
            held.append(((keys >> np.uint64(32)) % np.uint64(parts), rows))
            for x in (lines, sizes, marks):
                x.clear()
            return len(rows)

        def dealt() -> pa.RecordBatch:
            part, rows = (np.concatenate(x) for x in zip(*held))
            held.clear()
            order = np.argsort(part)
            part, rows = part[order], rows[order]
            starts, sizes = group_bounds(part)
            return pa.RecordBatch.from_arrays([pa.array(part[starts].astype(np.int32)), pa.array([rows[a : a + n].tobytes() for a, n in zip(starts, sizes)], pa.binary())], ["part", "rows"])

        for batch in batches:
            for text in batch.column(0):
                for line in normal_lines(text.as_py()):
                    words = line.count(b" ") + 1
                    if len(line) >= LEAST_CHARS and words >= LEAST_WORDS and (mark := xxhash.xxh3_64_intdigest(line)) not in seen:
                        seen.add(mark)
                        lines.append(line)
                        sizes.append(words)
                        marks.append(mark)
                        waiting += words
                        if waiting >= WORDS_AT_ONCE:
                            ready, waiting = ready + flush(), 0
                            if ready >= KEYS_AT_ONCE:
                                yield dealt()
                                ready = 0
        flush()
        if held:
            yield dealt()

    def meet(group: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(group.column("rows").to_pylist()), KEYED_LINE)
        found = [np.broadcast_arrays(*x) for x in _meetings(rows)]
        kinds = pa.schema([("key", pa.int64()), ("line", pa.int64()), ("many", pa.bool_()), ("times", pa.int64()), ("least", pa.int64())])
        return pa.table([*map(np.concatenate, zip(*found))], names=kinds.names).cast(kinds)

    keyed = docs.select("text").mapInArrow(key, "part int, rows binary")
    met = keyed.groupBy("part").applyInArrow(meet, "key bigint, line bigint, many boolean, times bigint, least bigint")
    return met.groupBy("key", "line", "many").agg(F.sum("times").alias("times"), F.max("least").alias("least")).where("many OR times >= least").select("key", "line", "many", F.col("least").alias("words"))


def _parities(lines: list[bytes], sizes: np.ndarray) -> np.ndarray:
    """For each line, which of ``64 * LANES`` numbers an odd count of its words has; an edit changes at most two."""
    found = [np.zeros((0, LANES), np.uint64)]
    cuts = [*np.flatnonzero(np.diff(np.cumsum(sizes) // WORDS_AT_ONCE, prepend=0)), len(lines)]
    for start, end in zip([0, *cuts], cuts):
        if start < end:
            words = word_hashes(b" ".join([*lines[start:end], b""]))
            bit, lane = np.uint64(1) << (words & np.uint64(63)), words >> np.uint64(6) & np.uint64(LANES - 1)
            first = np.cumsum(sizes[start:end]) - sizes[start:end]
            found.append(np.stack([np.bitwise_xor.reduceat(np.where(lane == i, bit, np.uint64(0)), first) for i in range(LANES)], axis=1))
    return np.concatenate(found)


def similar_links(texts: DataFrame) -> DataFrame:
    """Links (a, b) that connect the similar lines among those that meet.

    ``texts``: (key, line, many, component, text).  Lines of one component are
    connected already.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches):
            keys, lines, many, component = (group.column(i).to_numpy() for i in range(4))
            folded = [normal_lines(t)[0] for t in group.column(4).to_pylist()]
            sizes = np.array([x.count(b" ") + 1 for x in folded])
            odd = _parities(folded, sizes)
            links = []
            starts, counts = group_bounds(keys)
            # Where the key is a line, the others are compared with it.  Most differ in too many words, which is seen for all at once.
            own = np.repeat(np.maximum.reduceat(np.where(lines == keys, np.arange(len(keys)), 0), starts), counts)
            most = np.maximum(sizes, sizes[own]) // 5
            near = np.flatnonzero(~many & (np.arange(len(keys)) != own) & (np.abs(sizes - sizes[own]) <= most))
            near = near[np.bitwise_count(odd[near] ^ odd[own[near]]).sum(axis=1) <= 2 * most[near]]
            found, last = [], -1
            for i, j in zip(own[near].tolist(), near.tolist()):
                if i != last:
                    first, last = folded[i].split(), i
                if similar(first, folded[j].split()):
                    found.append(j)
            links.append(np.stack([keys[found], lines[found]]) if found else np.zeros((2, 0), np.int64))
            for start, size in zip(starts[many[starts]], counts[many[starts]]):
                words: dict[int, list[bytes]] = {}

                def agree(i: int, others: np.ndarray) -> np.ndarray:
                    """Those of ``others`` that are similar to ``i``."""
                    most = np.maximum(sizes[i], sizes[others]) // 5
                    others = others[np.abs(sizes[i] - sizes[others]) <= most]
                    most = np.maximum(sizes[i], sizes[others]) // 5
                    others = others[np.bitwise_count(odd[i] ^ odd[others]).sum(axis=1) <= 2 * most]
                    if not len(others):
                        return others
                    for j in (i, *others):
                        if j not in words:
                            words[j] = folded[j].split()
                    found = others[[similar(words[i], words[j]) for j in others]]
                    links.append(np.stack([np.full(len(found), lines[i]), lines[found]]))
                    return found

                at = np.arange(start, start + size)
                # Every line is compared with those not connected to it, but for the lines of the largest component.
                parts = np.unique(component[at], return_inverse=True)[1]
                largest = int(np.flatnonzero(parts == np.bincount(parts).argmax())[0])
                for i in range(size):
                    if parts[i] != parts[largest] or i == largest:
                        found = agree(start + i, at[parts != parts[i]]) - start
                        if len(found):
                            parts[np.isin(parts, parts[found])] = parts[i]
            a, b = np.concatenate(links, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    rows = texts.select("key", "line", "many", "component", "text").repartition("key").sortWithinPartitions("key")
    return rows.mapInArrow(link, "a bigint, b bigint").distinct()


def _with_texts(docs: DataFrame, lines: DataFrame, met: DataFrame) -> DataFrame:
    """``met`` with the text of each line; only documents in which one of these lines is first are taken apart."""
    wanted = lines.join(met.select("line").distinct(), "line")
    wanted = wanted.groupBy("first.row").agg(F.collect_list(F.struct("first.at", "line")).alias("wanted"))
    texts = docs.select("text", F.xxhash64("doc_id", "text").alias("row")).join(small(saved(wanted, "compared-lines"), F.size("wanted")), "row")
    texts = texts.select(F.split("text", "\n").alias("all"), F.explode("wanted").alias("w"))
    return texts.select("w.line", F.col("all")[F.col("w.at")].alias("text")).dropDuplicates(["line"]).join(met, "line")


def similar_groups(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """The ``component`` of every line that has a similar one; ``lines``: (line, first), where each occurs first."""
    groups = lambda links: connected_components(links.select(F.col("a").alias("node")).union(links.select("b")), links).withColumnRenamed("node", "line")
    met = saved(meeting_lines(docs, common_pairs(docs)), "meeting-lines")
    pairs = met.where("NOT many").drop("words")
    pairs = pairs.union(pairs.select("key", F.col("key").alias("line"), "many").distinct()).withColumn("component", F.col("line"))
    found = groups(saved(similar_links(_with_texts(docs, lines, pairs)), "similar-lines"))
    sets = met.where("many")
    if sets.isEmpty():
        return found
    found = saved(found, "similar-groups")
    sets = sets.join(found, "line", "left").withColumn("component", F.coalesce("component", "line"))
    open_sets = sets.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b"), F.sum("words").alias("words")).where("a != b")
    open_sets = open_sets.select("key", F.floor(1 + F.col("words") * 2 / WORDS_TOGETHER).cast("int").alias("parts"))
    # Each two parts of a large set meet.
    sets = sets.join(open_sets, "key").withColumn("part", F.pmod(F.xxhash64("line"), "parts").cast("int"))
    sets = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where("parts = 1 OR part != other")
    sets = sets.withColumn("key", F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")))
    sets = saved(sets.select("key", "line", "many", "component"), "large-sets")
    links = similar_links(_with_texts(docs, lines, sets)).union(found.select(F.col("line").alias("a"), F.col("component").alias("b")))
    return groups(saved(links, "similar-lines"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines to take out: ``row`` (hash of id and text) and ``lines``, their numbers from 0.

    Of each group of equal or similar lines the occurrence in the document
    with the smallest id stays, and in it the first.  Rows that repeat both id
    and text count as one document; documents without an id come first.
    """
    row = F.xxhash64("doc_id", "text").alias("row")
    marks = saved(docs.select("doc_id", row, F.explode(_marks(F.col("text"))).alias("m")).select("doc_id", "row", "m.*"), "line-marks")
    place = F.struct("doc_id", "row", "at")
    lines = saved(marks.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("times")), "distinct-lines")
    groups = saved(similar_groups(docs, lines), "line-groups")
    linked = groups.join(lines, "line")
    kept = linked.groupBy("component").agg(F.min("first").alias("kept")).join(groups, "component").select("line", "kept")
    keep = lines.join(kept, "line", "left").where(F.col("kept").isNotNull() | (F.col("times") > 1))
    keep = keep.select("line", F.coalesce("kept", "first").alias("kept"))
    out = marks.join(keep, "line").where(place != F.col("kept"))
    return out.groupBy("row").agg(F.collect_set("at").alias("lines"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with every repeated line taken out of ``text``; all rows and other columns stay.

    Lines under ``LEAST_CHARS`` normalised characters are left alone.  A null
    text stays null; a text that loses all of its lines becomes empty.
    """

    @F.arrow_udf("string")
    def without(texts: pa.Array, lines: pa.Array) -> pa.Array:
        out = []
        for text, gone in zip(texts, lines):
            gone = {*(gone.as_py() or ())}
            out.append("\n".join(x for i, x in enumerate(text.as_py().split("\n")) if i not in gone) if gone else None)
        return pa.array(out, pa.string())

    gone = small(saved(repeated_lines(docs), "repeated-lines"), F.size("lines"))
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("row"))
    # Only texts that lose lines go through Python.
    changed = without(F.when(F.col("lines").isNotNull(), F.col("doc.text")), F.col("lines"))
    text = F.coalesce(changed, "doc.text").alias("text")
    return rows.join(gone, "row", "left").select(*(text if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns))
