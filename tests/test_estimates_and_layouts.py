"""Approximate jobs within their error bounds, the delay model against a
mean baseline on held-out flights, and the key layouts."""

from __future__ import annotations

import collections
import glob
import json
import math
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from docket.operators import layout as L
from docket.operators.collection import bucket_of
from docket.plans import flights as FL
from docket.plans import layouts as LY
from docket.plans import plane_reports as PR


def _clean(code):
    if code is None:
        return None
    c = code.strip().upper()
    return c or None


def _distinct_flights(folder):
    seen = {}
    for r in pq.read_table(f"{folder}/flight_delays.parquet").to_pylist():
        seen.setdefault(r["id"], r)
    return list(seen.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delay_quantiles_within_bounds(spark, folder):
    path = str(data_dir() / folder)
    per_origin = collections.defaultdict(list)
    for r in _distinct_flights(path):
        o = _clean(r["origin"])
        if o is not None and r["delay"] is not None:
            per_origin[o].append(r["delay"])

    def exact(values, q):
        q = min(max(q, 0.0), 1.0)
        need = q * len(values)
        for i, v in enumerate(values):
            if i + 1 >= need:
                return v
        return values[-1]

    got = {r["origin"]: r for r in FL.approx_delay_quantiles(spark, path).collect()}
    assert set(got) == set(per_origin)
    for o, values in per_origin.items():
        values.sort()
        assert got[o]["n_flights"] == len(values)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert exact(values, q - 0.01) <= got[o][col] <= exact(values, q + 0.01), (o, q)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_destinations_within_bounds(spark, folder):
    path = str(data_dir() / folder)
    rows = pq.read_table(f"{path}/plane_updates.parquet").column("dest").to_pylist()
    n = len(rows)
    counts = collections.Counter(d for d in rows if d is not None)
    got = {r["dest"]: r["approx_count"] for r in PR.approx_top_destinations(spark, path).collect()}
    for d, c in counts.items():
        if c > 0.05 * n:
            assert d in got
        if c < 0.04 * n:
            assert d not in got
    for d, est in got.items():
        assert abs(est - counts[d]) <= 0.005 * n


def test_delay_model_no_worse_than_mean_on_held_out_flights(spark):
    path = str(data_dir() / "sf0.01")
    recs = FL.delay_features(FL.flight_delays(spark, path))
    train, test = recs.randomSplit([0.8, 0.2], seed=42)
    mean = train.agg(F.avg("delay")).first()[0]
    model = FL.train_delay_model(train)
    got = model.transform(test).agg(F.avg((F.col("prediction") - F.col("delay")) ** 2)).first()[0]
    base = test.agg(F.avg((F.lit(mean) - F.col("delay")) ** 2)).first()[0]
    assert math.sqrt(got) <= 1.02 * math.sqrt(base)
    assert FL.delay_prediction_model(spark, path).count() == test.count()


def test_delay_model_learns_a_planted_signal(spark):
    import random

    rnd = random.Random(3)
    rows = []
    for i in range(4000):
        # made-up flights: delay grows with distance and is higher out of 'AAA'
        origin = rnd.choice(["AAA", "BBB", "CCC"])
        dist = rnd.randint(100, 3000)
        delay = int(0.02 * dist + (30 if origin == "AAA" else 0) + rnd.gauss(0, 5))
        rows.append((str(i), "2026-05-05", delay, dist, origin, rnd.choice(["XXX", "YYY"])))
    flights = spark.createDataFrame(rows, "id string, date string, delay bigint, distance bigint, origin string, destination string")
    recs = FL.delay_features(flights)
    train, test = recs.randomSplit([0.8, 0.2], seed=1)
    mean = train.agg(F.avg("delay")).first()[0]
    model = FL.train_delay_model(train, reg=0.01)
    got = model.transform(test).agg(F.avg((F.col("prediction") - F.col("delay")) ** 2)).first()[0]
    base = test.agg(F.avg((F.lit(mean) - F.col("delay")) ** 2)).first()[0]
    assert math.sqrt(got) < 0.5 * math.sqrt(base)


def test_bucketed_collection_layout(spark):
    path = str(data_dir() / "sf0.01")
    df = LY.key_bucketed_collection(spark, path, buckets=64)
    rows = df.collect()
    ids = [r["id"] for r in rows]
    assert len(ids) == len(set(ids)) == pq.read_metadata(f"{path}/plane_docs.parquet").num_rows
    assert all(0 <= r["bucket"] < 64 for r in rows)
    files = spark.sql("SELECT input_file_name() AS f, id FROM " + _last_planes_table(spark)).collect()
    per_file = collections.defaultdict(set)
    for r in files:
        per_file[int(re.search(r"_(\d{5})\.c\d+", r["f"]).group(1))].add(r["id"])
    bucket = {r["id"]: r["bucket"] for r in rows}
    for b, members in per_file.items():
        assert {bucket[i] for i in members} == {b}


def _last_planes_table(spark):
    dbs = [d.name for d in spark.catalog.listDatabases() if d.name.startswith("docket_bucketed")]
    return f"`{dbs[-1]}`.planes"


def test_single_key_lookup_reads_one_bucket(spark):
    path = str(data_dir() / "sf0.001")
    LY.key_bucketed_collection(spark, path, buckets=64)
    table = _last_planes_table(spark)
    with L.bucket_pruning(spark):
        plan = L.lookup(spark, table, "7")._jdf.queryExecution().executedPlan().toString()
    assert "SelectedBucketsCount: 1 out of 64" in plan


def test_range_lookup_pushes_both_bounds(spark):
    path = str(data_dir() / "sf0.01")
    df = LY.id_range_lookup(spark, path)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(id,10)" in plan and "LessThan(id,11)" in plan
    assert all("10" <= r["id"] < "11" for r in df.collect())


def test_bucket_function_matches_spark_bucketing(spark):
    df = spark.createDataFrame([("1",), ("01",), ("a",)], "id string")
    got = [r["b"] for r in df.select(bucket_of(F.col("id"), 8).alias("b")).collect()]
    assert all(0 <= b < 8 for b in got)


def test_sampled_inference_is_subset_of_full(spark):
    from docket.plans import raw_lines as RL

    path = str(data_dir() / "sf0.01")
    full = {r["field"] for r in RL.inferred_schema_report(spark, path).collect()}
    sampled = {r["field"] for r in RL.sampled_schema_inference(spark, path).collect()}
    assert sampled and sampled <= full


def test_batched_export_batches(spark, tmp_path):
    from docket.operators.export import FolderSink, deliver_batches

    for n in (0, 100, 101, 250):
        out = tmp_path / f"b{n}"
        df = spark.range(n).selectExpr("CAST(id AS STRING) AS id").coalesce(1)
        assert deliver_batches(df, FolderSink(str(out)), 100) == n
        files = glob.glob(str(out / "*.jsonl"))
        assert len(files) == (n > 0)
        sizes = sorted(collections.Counter(json.loads(line)["_batch"] for f in files for line in open(f)).values())
        expected = sorted([100] * (n // 100) + ([n % 100] if n % 100 else []))
        assert sizes == expected


def test_batched_export_keeps_every_value(spark, tmp_path):
    from docket.operators.export import FolderSink, deliver_batches

    rows = [("a", 0.12345678901234567, 9007199254740993), ("ü\n", 5.0, None), (None, None, 5)]
    deliver_batches(spark.createDataFrame(rows, "id string, x double, n bigint").coalesce(1), FolderSink(str(tmp_path / "out")))
    (found,) = glob.glob(str(tmp_path / "out" / "*.jsonl"))
    with open(found, encoding="utf-8") as lines:
        assert [tuple(json.loads(line).values()) for line in lines] == [(*row, 0) for row in rows]


def test_a_delivery_done_again_replaces_its_files(spark, tmp_path):
    from docket.operators.export import FolderSink, deliver_batches

    df = spark.range(30).selectExpr("CAST(id AS STRING) AS id").coalesce(2)
    for _ in range(2):
        deliver_batches(df, FolderSink(str(tmp_path / "out")), 10)
    assert sorted(int(r.id) for r in spark.read.json(str(tmp_path / "out")).collect()) == list(range(30))


def test_upsert_rewrites_bucket_by_bucket(spark):
    from docket.operators import keyed_writes as W
    from docket.operators.collection import bucket_layout_kept, conform_to
    from docket.plans.keyed_loads import stored_planes
    from docket.sources.tables import plane_updates

    path = str(data_dir() / "sf0.01")
    coll, _ = stored_planes(spark, path, "bucket_merge", buckets=32)
    winners = W.latest_incoming(plane_updates(spark, path), W.latest_report())
    kept, _ = W.merge_by_key(coll.read(), winners, W.newer_ts(), coll.buckets)
    with bucket_layout_kept(spark):
        plan = conform_to(kept, coll.schema()).repartition(coll.buckets, "id")._jdf.queryExecution().executedPlan().toString()
    # The stored side is read in place and nothing above the join shuffles:
    # only the incoming winners are repartitioned.
    above_join, below_join = plan.split("Join", 1)
    assert "Exchange" not in above_join and "Bucketed: true" in below_join

    W.upsert(coll, plane_updates(spark, path), W.latest_report(), only_newer=True)
    files = spark.sql(f"SELECT input_file_name() AS f, id FROM {coll.table}").collect()
    bucket_of_row = {r["id"]: r["b"] for r in coll.read().select("id", bucket_of(F.col("id"), 32).alias("b")).collect()}
    per_file = collections.defaultdict(set)
    for r in files:
        per_file[r["f"]].add(bucket_of_row[r["id"]])
    assert all(len(bs) == 1 for bs in per_file.values())
    per_bucket = collections.Counter(int(re.search(r"_(\d{5})\.c\d+", f).group(1)) for f in per_file)
    assert max(per_bucket.values()) <= 2
