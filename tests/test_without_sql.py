"""Jobs without a fixed SQL answer, checked against brute-force versions
computed with pandas and numpy from the same tables."""

import math

import duckdb
import numpy as np
import pandas as pd
import pytest

from roadpulse.operators.graph import connected_components
from roadpulse.plans import batch, streams, tables

RANK_COLS = ["row_key", "time", "area_id", "road_id", "flow_count"]


def _flow(data_root, folder):
    return duckdb.sql(f"SELECT * FROM '{data_root}/{folder}/car_flow.parquet'").df()


def _transitions(flow):
    con = duckdb.connect()
    con.register("car_flow", flow)
    from roadpulse.plans.batch import _SEQ_SQL

    return con.execute(
        f"WITH {_SEQ_SQL} SELECT car, pcam AS from_camera, camera_id AS to_camera, epoch(et) - epoch(pet) AS gap "
        "FROM p WHERE pet IS NOT NULL AND pcam IS NOT NULL AND camera_id IS NOT NULL AND epoch(et) - epoch(pet) <= 1800"
    ).df()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, data_root, folder):
    got = batch.approx_distinct_vehicles_per_road(spark, f"{data_root}/{folder}").toPandas().set_index("road_id")
    f = _flow(data_root, folder)
    f = f[f.road_id.notna()]
    exact = f[f.car.notna() & (f.car != "")].groupby("road_id").car.nunique()
    for road, n in exact.items():
        assert abs(got.loc[road, "approx_cars"] - n) <= 0.05 * n
    assert (got.passages == f.groupby("road_id").size().reindex(got.index)).all()


def test_speed_quantiles_rank_bounds(spark, data_root):
    got = batch.approx_speed_quantiles_per_road(spark, f"{data_root}/sf0.01").toPandas()
    f = _flow(data_root, "sf0.01")
    f = f[f.speed.notna() & f.road_id.notna()]
    for _, r in got.iterrows():
        s = np.sort(f[f.road_id == r.road_id].speed.to_numpy())
        n = len(s)
        assert n == r.n
        for q, col in ((0.5, "p50"), (0.85, "p85"), (0.95, "p95")):
            lo, hi = np.searchsorted(s, r[col], "left") + 1, np.searchsorted(s, r[col], "right")
            assert lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n - 1


def test_frequent_plates_bounds(spark, data_root):
    got = batch.frequent_plates_approx(spark, f"{data_root}/sf0.01").toPandas().set_index("car")
    f = _flow(data_root, "sf0.01")
    counts = f[f.car.notna() & (f.car != "")].car.value_counts()
    n = counts.sum()
    assert set(counts[counts >= 0.001 * n].index) <= set(got.index)
    assert not (set(counts[counts < 0.0005 * n].index) & set(got.index))
    for car, c in got.approx_count.items():
        assert counts[car] - 0.0005 * n <= c <= counts[car]


def test_sample_is_reproducible_and_proportional(spark, data_root):
    a = batch.sample_passages_per_road(spark, f"{data_root}/sf0.1", 0.01, 3)
    b = batch.sample_passages_per_road(spark, f"{data_root}/sf0.1", 0.01, 3)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    got = a.groupBy("road_id").count().toPandas().set_index("road_id")["count"]
    f = _flow(data_root, "sf0.1").groupby("road_id", dropna=False).size()
    for road, n in f.items():
        if pd.isna(road):
            continue
        k = got.get(road, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_trajectories_match_sorted_sightings(spark, data_root):
    got = {r["car"]: r for r in batch.vehicle_trajectories(spark, f"{data_root}/odd").collect()}
    con = duckdb.connect()
    want = con.execute(
        f"""WITH s AS (SELECT car, camera_id, area_id, road_id, speed, {batch._ET} AS et FROM '{data_root}/odd/car_flow.parquet' WHERE car <> '')
        SELECT car, count(*) AS n, count(DISTINCT road_id) AS roads,
               list(camera_id ORDER BY et, camera_id NULLS FIRST, area_id NULLS FIRST, road_id NULLS FIRST, speed NULLS FIRST) AS cams
        FROM s WHERE et IS NOT NULL GROUP BY car"""
    ).fetchall()
    assert len(got) == len(want)
    for car, n, roads, cams in want:
        r = got[car]
        assert r["n_sightings"] == n and r["n_roads"] == roads
        assert [x["camera_id"] for x in r["sightings"]] == list(cams)


def test_travel_time_quantiles(spark, data_root):
    got = batch.travel_time_quantiles(spark, f"{data_root}/sf0.1").toPandas()
    tr = _transitions(_flow(data_root, "sf0.1"))
    sizes = tr.groupby(["from_camera", "to_camera"]).size()
    assert len(got) == int((sizes >= 10).sum())
    for _, r in got.iterrows():
        g = np.sort(tr[(tr.from_camera == r.from_camera) & (tr.to_camera == r.to_camera)].gap.to_numpy())
        n = len(g)
        for q, col in ((0.5, "p50_s"), (0.9, "p90_s")):
            lo, hi = np.searchsorted(g, r[col], "left") + 1, np.searchsorted(g, r[col], "right")
            assert lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n - 1


def test_camera_rank_power_iteration(spark, data_root):
    got = batch.camera_rank(spark, f"{data_root}/sf0.01").toPandas().set_index("camera_id")["rank"]
    tr = _transitions(_flow(data_root, "sf0.01"))
    e = tr[tr.from_camera != tr.to_camera].groupby(["from_camera", "to_camera"]).size().reset_index(name="w")
    nodes = sorted(set(e.from_camera) | set(e.to_camera))
    idx = {c: i for i, c in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for _, r in e.iterrows():
        m[idx[r.to_camera], idx[r.from_camera]] += r.w
    out = m.sum(axis=0)
    p = np.where(out > 0, m / np.where(out > 0, out, 1), 0)
    x = np.full(n, 1.0 / n)
    for _ in range(500):
        x = 0.15 / n + 0.85 * (p @ x + x[out == 0].sum() / n)
    assert len(got) == n
    for c, i in idx.items():
        assert abs(got[c] - x[i]) <= 1e-3 * x[i]


def test_components_union_find(spark, data_root):
    got = batch.camera_network_components(spark, f"{data_root}/sf0.01").toPandas().set_index("camera_id")
    tr = _transitions(_flow(data_root, "sf0.01"))
    pairs = tr.groupby(["from_camera", "to_camera"]).size()
    nodes = set(tr.from_camera) | set(tr.to_camera)
    parent = {c: c for c in nodes}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    und = {}
    for (a, b), k in pairs.items():
        if a != b:
            und[(min(a, b), max(a, b))] = und.get((min(a, b), max(a, b)), 0) + k
    for (a, b), k in und.items():
        if k >= 5:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    comp = {c: find(c) for c in nodes}
    members = pd.Series(comp)
    least = members.groupby(members).transform(lambda s: min(s.index))
    sizes = members.groupby(members).transform("size")
    assert set(got.index) == nodes
    for c in nodes:
        assert got.loc[c, "component"] == least[c] and got.loc[c, "size"] == sizes[c]


def _expected_top(data_root, folder, minute=None):
    where = f"AND time = '{minute}'" if minute else ""
    return duckdb.sql(
        f"""SELECT area_id || '_' || time || road_id AS row_key, time, area_id, road_id, count(*) AS flow_count
        FROM '{data_root}/{folder}/car_flow.parquet' WHERE area_id IS NOT NULL AND road_id IS NOT NULL {where}
        GROUP BY time, area_id, road_id
        QUALIFY row_number() OVER (PARTITION BY time, area_id ORDER BY count(*) DESC, road_id) <= 3"""
    ).df()


def _store(data_root, folder):
    return duckdb.sql(f"SELECT * FROM '{data_root}/{folder}/road_rank_store.parquet'").df()


def _keyed(df):
    return sorted(map(tuple, df[RANK_COLS].astype(object).itertuples(index=False)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_area_top_roads_job_replaces_the_minute(spark, data_root, folder):
    got = tables.area_top_roads_job(spark, f"{data_root}/{folder}").toPandas()
    store = _store(data_root, folder)
    want = pd.concat([store[store.time != batch.DEFAULT_MINUTE], _expected_top(data_root, folder, batch.DEFAULT_MINUTE)])
    assert _keyed(got) == _keyed(want)
    assert got.row_key.is_unique


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upsert_keeps_other_keys(spark, data_root, folder):
    got = tables.upsert_rank_rows(spark, f"{data_root}/{folder}").toPandas()
    store = _store(data_root, folder)
    new = _expected_top(data_root, folder, batch.DEFAULT_MINUTE)
    want = pd.concat([store[~store.row_key.isin(new.row_key)], new])
    assert _keyed(got) == _keyed(want)


def test_backfill_replaces_every_flow_minute(spark, data_root):
    got = tables.rank_store_backfill(spark, f"{data_root}/sf0.01").toPandas()
    store = _store(data_root, "sf0.01")
    minutes = set(_flow(data_root, "sf0.01").time)
    want = pd.concat([store[~store.time.isin(minutes)], _expected_top(data_root, "sf0.01")])
    assert _keyed(got) == _keyed(want)


def test_road_state_store_after_stream(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = streams.road_state_store_after_stream(spark, folder).toPandas()
    windows = streams.road_state_stream(spark, folder).toPandas()
    stored = duckdb.sql(f"SELECT * FROM '{folder}/road_state_store.parquet'").df()
    want = []
    for road in set(stored.road_id) | set(windows.road_id):
        new = windows[windows.road_id == road].sort_values("window_end")
        old = stored[stored.road_id == road].sort_values("written_at")
        keys = [tuple(r) for r in old[["road_id", "window_end"]].itertuples(index=False)]
        keys += [tuple(r) for r in new[["road_id", "window_end"]].itertuples(index=False)]
        want += keys[-60:]
    norm = lambda ks: sorted((r, pd.Timestamp(t).tz_localize(None) if pd.Timestamp(t).tzinfo is None else pd.Timestamp(t).tz_convert(None)) for r, t in ks)
    assert norm(map(tuple, got[["road_id", "window_end"]].itertuples(index=False))) == norm(want)


def test_landing_restart_loses_and_repeats_nothing(spark, data_root, tmp_path):
    from roadpulse.sources.feed import read_feed_stream
    from roadpulse.sources.staging import read_staging
    from roadpulse.streaming.landing import land_stream
    from roadpulse.streaming.runner import drain

    src = tmp_path / "feed"
    feed = spark.read.parquet(f"{data_root}/sf0.001/camera_feed.parquet")
    # Stop, let later arrivals land, restart from the checkpoint.
    mid = feed.selectExpr("percentile_approx(unix_micros(ingest_ts), 0.5)").first()[0]
    halves = [feed.where(f"unix_micros(ingest_ts) <= {mid}"), feed.where(f"unix_micros(ingest_ts) > {mid}")]
    halves[0].write.parquet(str(src / "part=a"))
    stream = lambda: read_feed_stream(spark, str(src))
    drain(land_stream(stream(), str(tmp_path / "staging"), str(tmp_path / "cp")))
    halves[1].write.parquet(str(src / "part=b"))
    drain(land_stream(stream(), str(tmp_path / "staging"), str(tmp_path / "cp")))
    got = sorted(map(tuple, read_staging(spark, str(tmp_path / "staging")).select("time", "line").collect()))
    want = duckdb.sql(
        f"SELECT strftime(timezone('UTC', ingest_ts), '%Y%m%d%H%M%S'), value FROM "
        f"(SELECT DISTINCT topic, topic_partition, msg_offset, value, ingest_ts FROM '{data_root}/sf0.001/camera_feed.parquet')"
    ).fetchall()
    assert got == sorted(want)


def test_components_of_paths_stars_and_single_nodes(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(300, 340)] + [(7, 7), (8, 9), (9, 8)]
    nodes = spark.createDataFrame([(x,) for pair in links for x in pair] + [(1,), (None,)], "node long")
    got = {r["node"]: r["component"] for r in connected_components(nodes, spark.createDataFrame(links, "a long, b long")).collect()}
    path, star = dict.fromkeys(range(100, 161), 100), dict.fromkeys([*range(300, 340), 500], 300)
    assert got == path | star | {7: 7, 8: 8, 9: 8, 1: 1, None: None}
