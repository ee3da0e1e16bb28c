"""Repetition rules, resampling and spelling variants against plain versions of each.

All texts are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.llm import repetition, resampling, spelling
from roadpulse.llm.storage import saved

ODD = [None, "", " \n\t ", "one", "Été x \U0001f600 A-B a_b", "long " * 30_000, "x" * 100_000]


def table(spark, texts, name):
    """Documents with a repeated row and a column whose name the operators use themselves."""
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id at all")] if texts else []
    return saved(spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n string"), name)


def looping_texts(rng):
    words = [a + b for a in "abcde" for b in "xyz"]
    for _ in range(150):
        text = [rng.choice(words) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(text) + 1)
            text[at:at] = text[: rng.randrange(1, 20)]
        yield "".join(w + rng.choice(" \n") for w in text)


def test_repeated_runs_match_a_count_of_all_runs(spark):
    texts = [*ODD, *looping_texts(random.Random(1)), "A line.\nA line.\n\n\n#1"]
    rows = table(spark, texts, "looping").select("doc_id", repetition.measure_repetition(F.col("text")).alias("m")).select("doc_id", "m.*").collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        if r["doc_id"] is None:
            continue
        text = texts[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        chars, covered = sum(map(len, words)), {}
        for size in repetition.MOST_REPEATED:
            runs = Counter(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
            covered[size] = {j for i in range(len(words) - size + 1) if runs[tuple(words[i : i + size])] > 1 for j in range(i, i + size)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), chars, len(covered[8]))
        assert np.allclose(r["run_shares"], [sum(len(words[j]) for j in c) / max(chars, 1) for c in covered.values()])
        lines = [x for x in text.split("\n") if x.strip()]
        assert r["n_dup_lines"] == len(lines) - len({*lines})
        assert not r["kept"] or not r["base_failed"]


def test_short_loops_fail_and_a_sentence_said_twice_does_not():
    own = " ".join(f"word{i}" for i in range(60))
    verdict = lambda text: repetition.repetition(text)[repetition.FIELDS.index("kept")]
    assert verdict(own) and verdict(f"{own}\n{' '.join(own.split()[:9])}")
    assert not verdict(f"{own} {' '.join(f'buy it now {i}' for i in range(60))}")


@pytest.mark.parametrize("longest", [1, 3])
def test_drawn_documents_match_plain_counting(spark, longest):
    rng = random.Random(2)
    texts = [*ODD, *(" ".join(rng.choice(["Red", "green", "blue", "über", "x1"]) for _ in range(rng.randrange(50))) for _ in range(200))]
    docs, target = table(spark, texts, "drawn"), table(spark, ["blue blue red", None, "über"], "wanted")

    def runs(text):
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return words, [crc32(" ".join(words[i : i + n]).encode()) % 97 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    s, t = (Counter(b for r in df.collect() for b in runs(r["text"])[1]) for df in (docs, target))
    total, wanted = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total + 97) / ((s[b] + 1) * (wanted + 97))))
    want = []
    for r in docs.collect():
        words, found = runs(r["text"])
        weight = sum(map(gain, found)) // len(found) if found else 0
        part = int(hashlib.sha256(f"s:{'' if r['doc_id'] is None else r['doc_id']}".encode()).hexdigest()[:8], 16)
        want.append((r["doc_id"], len(words), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((part + 0.5) / 2**32)))))
    able = sorted((x for x in want if x[1] >= 20), key=lambda x: (-x[4], x[0]))
    drawn = {x[0]: n + 1 for n, x in enumerate(able[: 25 * len(able) // 100])}
    got = resampling.resample(docs, target, 25, "s", longest, 97).collect()
    assert Counter(tuple(r) for r in got) == Counter((*x, drawn.get(x[0]) if x[1] >= 20 else None) for x in want)


@pytest.mark.parametrize("box", [spelling.BOX_WORDS, 40])
def test_near_words_match_comparing_all(spark, monkeypatch, box):
    monkeypatch.setattr(spelling, "BOX_WORDS", box)
    monkeypatch.setattr(spelling, "LEAF_WORDS", 8)
    rng = random.Random(3)
    words = {"".join(rng.choice("aabcdéÉ") for _ in range(rng.randrange(5, 9))) for _ in range(700)}
    texts = [*ODD, *(" ".join([w] * int(5 ** (rng.random() * 3.5))).title() if rng.random() < 0.1 else "-".join([w] * int(5 ** (rng.random() * 3.5))) for w in sorted(words))]
    found = spelling.spelling_variants(table(spark, texts, "spelt"), 6, 2, 3).collect()
    lower = lambda w: "".join(c.lower() if c < "\x80" else c for c in w)
    n = Counter(lower(w) for t in [*texts, texts[0], "no id at all"] for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if k >= 2 and len(w) >= 6}

    def edits_one(a, b):
        a, b = sorted((a, b), key=len)
        return sum(x != y for x, y in zip(a, b)) == 1 if len(a) == len(b) else len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    near = {w: [x for x in n if edits_one(w, x)] for w in n}
    best = {w: min(xs, key=lambda x: (-n[x], x)) for w, xs in near.items() if xs}
    form = {w: x for w, x in best.items() if n[x] >= 3 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    assert form and {tuple(r) for r in found} == {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def test_empty_tables_give_empty_results(spark):
    none = table(spark, [], "no-rows")
    assert none.select(repetition.measure_repetition(F.col("text"))).isEmpty()
    assert resampling.resample(none, none, 10, "s").isEmpty()
    assert spelling.spelling_variants(none).isEmpty()
