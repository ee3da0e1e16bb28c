"""Links between fingerprints that meet under a common key.

Links are made so that they connect all that is reachable within a group of
equal keys, without listing the group's pairs: a dense group of many close
fingerprints gives about one link for each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Groups up to this size are compared neighbour by neighbour, larger ones by search.
SMALL_GROUP = 16


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by their first column, in tables that never part equal keys."""
    held: list[pa.RecordBatch] = []  # of the group that may go on in the next batch
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1]))
        if last or held and held[-1].column(0)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def group_bounds(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of each run of equal keys."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return starts, np.diff(np.append(starts, len(keys)))


def spanning_links(prints: np.ndarray, bits: int, agree: Callable[[int, np.ndarray], np.ndarray] | None = None) -> list[np.ndarray]:
    """Links, as pairs of positions, that join what is reachable over close fingerprints.

    ``agree`` may look closer at a position and those near it.  A member
    leaves the pool when something reaches it, so a dense group costs about
    one comparison a member.
    """
    links, pool = [], np.arange(len(prints))
    while len(pool):
        reached, pool = [int(pool[0])], pool[1:]
        while reached and len(pool):
            member = reached.pop()
            near = np.bitwise_count(prints[pool] ^ prints[member]) <= bits
            if agree and near.any():
                near[near] = agree(member, pool[near])
            if near.any():
                links.append(np.stack([np.full(near.sum(), member), pool[near]]))
                reached += pool[near].tolist()
                pool = pool[~near]
    return links


def group_links(keys: np.ndarray, prints: np.ndarray, bits: int, counts: Callable[..., np.ndarray] | None = None) -> list[np.ndarray]:
    """Links (key, a, b) between the fingerprints of each group of equal, sorted keys.

    ``counts(key, a, b)`` may say which pairs count under a key at all.
    """
    starts, sizes = group_bounds(keys)
    links = []
    for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
        key, members = keys[start], np.unique(prints[start : start + size])
        agree = counts and (lambda i, others: counts(key, members[i], members[others]))
        for pair in spanning_links(members, bits, agree):
            links.append(np.stack([np.full(pair.shape[1], key).view(np.uint64), *members[pair]]))
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    keys, prints = keys[small], prints[small]
    for lag in range(1, min(SMALL_GROUP, len(keys))):
        same = np.flatnonzero(keys[lag:] == keys[:-lag])
        if not len(same):
            break
        key, a, b = keys[same], prints[same], prints[same + lag]
        near = (np.bitwise_count(a ^ b) <= bits) & (a != b)
        if counts:
            near[near] = counts(key[near], a[near], b[near])
        links.append(np.stack([key.view(np.uint64), a, b])[:, near])
    return links


def close_links(keyed: DataFrame, bits: int, counts: Callable[..., np.ndarray] | None = None) -> DataFrame:
    """Links (key, a, b) that connect all fingerprints within ``bits`` of each other under a common key.

    ``keyed``: (key, fp), a row for each key of each distinct fingerprint.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches):
            keys, prints = (c.to_numpy() for c in group.columns)
            links = group_links(keys, prints.view(np.uint64), bits, counts)
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(links, axis=1).view(np.int64)], ["key", "a", "b"])

    rows = keyed.select("key", "fp").repartition("key").sortWithinPartitions("key")
    return rows.mapInArrow(link, "key bigint, a bigint, b bigint")
