"""Exact top-k search by BM25 over a stored inverted index.

Documents are indexed once, in shards: a shard has its own vocabulary and
lists, for each word, the documents that hold it.  Queries run in blocks, each
against every shard, without reading any text again.
The few terms that many documents hold make up most of the postings.  Their
scores are kept as a table of terms by documents, and one matrix product adds
them up for many queries at once; only the other terms' postings are read query
by query.  The product is in single precision, so the documents that may be
among a query's best are then scored in double precision.
Document frequencies and lengths are counted over all documents first; scores
of different shards can therefore be compared, and merging their hits gives
the exact result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.storage import saved

K1, B = 1.2, 0.75
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
QUERIES_AT_ONCE = 10_000
# A shard's documents are numbered in 16 bits.
SHARD_DOCUMENTS, SHARD_WORDS = 8_192, 8_000_000
# The table takes terms that over one in so many documents hold, and at most so many of them.
COMMON, MOST_COMMON = 16, 512
PRODUCT_QUERIES = 256
BLOCK = 64
# Far more than rounding can take from a sum in single precision.
ROUGH = 1e-4


def terms(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters in lower case."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(FOLD).split()


@dataclass
class Queries:
    """A block of queries: their ids, the numbers of their terms, and each term's weight.

    ``common`` holds the numbers of the terms that shards keep in their table.
    """

    ids: list[int]
    terms: list[np.ndarray]
    number: dict[bytes, int]
    weight: np.ndarray | None = None
    mean_length: float = 1.0
    common: np.ndarray | None = None


def _inverted(docs: DataFrame) -> DataFrame:
    """The inverted index, one row per shard.

    ``words`` is the shard's vocabulary, ``holding`` the number of documents
    that hold each word; ``docs`` and ``counts`` are the postings, word by word.
    Documents without id get an infinite length, with which they score 0.
    """
    kinds = {"n_docs": "bigint", "n_words": "bigint"} | dict.fromkeys(("ids", "lengths", "words", "holding", "docs", "counts"), "binary")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, number = [], [], defaultdict()
        number.default_factory = number.__len__

        def shard() -> pa.RecordBatch:
            sizes = np.array([len(f) for f in found])
            posting, counts = np.unique(np.concatenate(found) << 16 | np.repeat(np.arange(len(ids)), sizes), return_counts=True)
            lengths = np.where([i is None for i in ids], np.inf, sizes)
            arrays = (
                np.array([i or 0 for i in ids], dtype="<i8"),
                lengths.astype("<f8"),
                b" ".join(number),
                np.bincount(posting >> 16, minlength=len(number)).astype("<i4"),
                (posting & 0xFFFF).astype("<u2"),
                counts.astype("<i4"),
            )
            row = [len(ids), int(sizes.sum()), *(bytes(a) for a in arrays)]
            ids.clear(), found.clear(), number.clear()
            return pa.RecordBatch.from_arrays([pa.array([x]) for x in row], [*kinds])

        words = 0
        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                ids.append(doc_id.as_py())
                found.append(np.array([number[w] for w in terms(text.as_py())], dtype=np.int64))
                words += len(found[-1])
                if len(ids) >= SHARD_DOCUMENTS or words >= SHARD_WORDS:
                    yield shard()
                    words = 0
        if ids:
            yield shard()

    return docs.select("doc_id", "text").mapInArrow(index, ", ".join(f"{k} {v}" for k, v in kinds.items()))


def _array(value: pa.BinaryScalar, kind: str) -> np.ndarray:
    return np.frombuffer(value.as_py(), kind)


def _numbers(words: pa.BinaryScalar, number: dict[bytes, int]) -> np.ndarray:
    """The query terms' numbers of a shard's words; -1 where no query has the word."""
    return np.array([number.get(w, -1) for w in words.as_py().split()], dtype=np.int64)


class Shard:
    """Inverted index of some documents, with the scores that query terms give them."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, number: np.ndarray, holding: np.ndarray, docs: np.ndarray, counts: np.ndarray, queries: Queries):
        self.ids, self.size = ids, -(-len(ids) // BLOCK) * BLOCK
        asked = number >= 0
        self.first, self.holding = np.zeros((2, len(queries.weight)), dtype=np.int64)
        self.first[number[asked]] = (np.cumsum(holding) - holding)[asked]
        self.holding[number[asked]] = holding[asked]
        norm = K1 * (1 - B + B * lengths / queries.mean_length)
        weight = np.zeros(len(number))
        weight[asked] = queries.weight[number[asked]]
        self.docs = docs.astype(np.int64)
        self.scores = np.repeat(weight, holding) * counts * (K1 + 1) / (counts + norm[self.docs])
        self.table = np.zeros((len(queries.common), self.size))
        for row, a, n in zip(self.table, self.first[queries.common], self.holding[queries.common]):
            row[self.docs[a : a + n]] = self.scores[a : a + n]
        self.rough = self.table.astype(np.float32)

    def _sums(self, terms: np.ndarray) -> np.ndarray:
        """Every document's score by some terms' postings, added up in order of the terms."""
        sizes = self.holding[terms]
        ends = np.cumsum(sizes)
        at = np.arange(sizes.sum()) + np.repeat(self.first[terms] - ends + sizes, sizes)
        return np.bincount(self.docs[at], self.scores[at], self.size)

    def search(self, rows: list[np.ndarray], rare: list[np.ndarray], k: int, least: list[float]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, ids and scores of the documents that may be among its best ``k``.

        A query is given by its ``rows`` of the table and its other terms.
        Those documents score at least ``least`` and hold one of its terms.
        All scores are summed in the same order, so equal texts get equal scores.
        """
        asked = np.zeros((len(rows), len(self.table)), dtype=np.float32)
        for own, row in zip(asked, rows):
            own[row] = 1
        for row, others, bar, common in zip(rows, rare, least, asked @ self.rough):
            sums = self._sums(others)
            rough = sums + common
            # The k-th best of the blocks' best documents is no better than the k-th best document.
            best = rough.reshape(-1, BLOCK).max(axis=1)
            if k <= len(best):
                bar = max(bar, np.partition(best, -k)[-k])
            at = np.flatnonzero((rough >= bar * (1 - ROUGH)) & (rough > 0))
            yield self.ids[at], np.cumsum(np.vstack([sums[at], self.table[np.ix_(row, at)]]), axis=0)[-1]


def _query_block(rows: DataFrame) -> Queries:
    """Read one block of queries; rows that share an id make one query."""
    number: dict[bytes, int] = {}
    own: dict[int, set[int]] = {}
    for query_id, text in rows.select("doc_id", "text").toLocalIterator():
        own.setdefault(query_id, set()).update(number.setdefault(w, len(number)) for w in {*terms(text)})
    return Queries([*own], [np.array(sorted(t), dtype=np.int64) for t in own.values()], number)


def _weigh(index: DataFrame, queries: Queries) -> None:
    """Set term weights, common terms and mean length from all documents."""
    number = index.sparkSession.sparkContext.broadcast(queries.number)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, documents, length = np.zeros(len(number.value), dtype=np.int64), 0, 0
        for batch in batches:
            for n_docs, n_words, words, holding in zip(*batch.columns):
                own = _numbers(words, number.value)
                seen[own[own >= 0]] += _array(holding, "<i4")[own >= 0]
                documents, length = documents + n_docs.as_py(), length + n_words.as_py()
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *at], pa.int64()), pa.array([length, documents, *seen[at]], pa.int64())], ["term", "n"])

    rows = index.select("n_docs", "n_words", "words", "holding").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    n = dict(zip(*(c.to_pylist() for c in rows.columns)))
    total = n.get(-1, 0)
    holding = np.array([n.get(t, 0) for t in range(len(queries.number))], dtype=float)
    queries.weight = np.log(1 + (total - holding + 0.5) / (holding + 0.5))
    queries.mean_length = max(1.0, n.get(-2, 0) / max(total, 1))
    most = np.argsort(-holding, kind="stable")[:MOST_COMMON]
    queries.common = most[holding[most] > total / COMMON]


def _search_block(index: DataFrame, queries: Queries, k: int) -> DataFrame:
    shared = index.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        hits = [(np.zeros(0, np.int64), np.zeros(0))] * len(queries.ids)
        row = np.full(len(queries.weight), -1)
        row[queries.common] = np.arange(len(queries.common))
        rows, rare = [row[t][row[t] >= 0] for t in queries.terms], [t[row[t] < 0] for t in queries.terms]
        for batch in batches:
            for ids, lengths, words, *postings in zip(*batch.columns):
                arrays = (_array(x, kind) for x, kind in zip(postings, ("<i4", "<u2", "<i4")))
                shard = Shard(_array(ids, "<i8"), _array(lengths, "<f8"), _numbers(words, queries.number), *arrays, queries)
                for start in range(0, len(hits), PRODUCT_QUERIES):
                    some = slice(start, start + PRODUCT_QUERIES)
                    least = [scores[-1] if len(scores) == k else 0.0 for _, scores in hits[some]]
                    for i, (more, theirs) in enumerate(shard.search(rows[some], rare[some], k, least), start):
                        if len(more):
                            ids, scores = np.concatenate([hits[i][0], more]), np.concatenate([hits[i][1], theirs])
                            best = np.lexsort((ids, -scores))[:k]
                            hits[i] = ids[best], scores[best]
        found = [(q, [{"score": s, "doc_id": d} for d, s in zip(*h)]) for q, h in zip(queries.ids, hits) if len(h[0])]
        kinds = (pa.int64(), pa.list_(pa.struct([("score", pa.float64()), ("doc_id", pa.int64())])))
        yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)], ["query_id", "hits"])

    return index.select("ids", "lengths", "words", "holding", "docs", "counts").mapInArrow(search, "query_id bigint, hits array<struct<score:double,doc_id:bigint>>")


def top_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each query: query_id, rank (from 1), doc_id, score.

    ``queries``: (doc_id, text), each text taken whole; a term counts once.
    Equal scores rank by doc_id; documents that share no term with the query
    are no hits.  Rows without id can neither ask nor be found, but count in
    the statistics.  Queries are run in blocks, each against all documents.
    """
    index = saved(_inverted(docs), "inverted-index")
    queries = queries.where("doc_id IS NOT NULL")
    blocks = 1 + queries.count() // QUERIES_AT_ONCE
    found = None
    for i in range(blocks):
        block = _query_block(queries.where(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)) == i))
        _weigh(index, block)
        hits = _search_block(index, block, k)
        found = hits if found is None else found.union(hits)
    # Lists of hits are merged in two steps, so that no group grows with the number of tasks alone.
    merge = lambda: F.slice(F.array_sort(F.flatten(F.collect_list("hits")), lambda a, b: F.when(a["score"] > b["score"], -1).when(a["score"] < b["score"], 1).when(a["doc_id"] < b["doc_id"], -1).when(a["doc_id"] > b["doc_id"], 1).otherwise(0)), 1, k)
    some = found.withColumn("part", F.spark_partition_id() % 64).groupBy("query_id", "part").agg(merge().alias("hits"))
    best = some.groupBy("query_id").agg(merge().alias("hits"))
    return best.select("query_id", F.posexplode("hits").alias("rank", "hit")).select("query_id", (F.col("rank") + 1).alias("rank"), "hit.doc_id", "hit.score")
