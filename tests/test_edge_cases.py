"""Hand-written edge cases and properties of the library operators."""

from __future__ import annotations

import re
import uuid

import pytest
from pyspark.sql import functions as F

from docket.operators import keyed_writes as W
from docket.operators import reload as R
from docket.operators.collection import append, create_collection
from docket.plans import plane_reports as PR
from docket.schema import declared_schema, document_schema
from docket.session import new_database, numbered
from docket.sources.lines import loadable_documents, parse_lines, with_typed_fields

LINE_DDL = "line_id bigint, file_name string, line_no int, arrived_at timestamp, value string"


def lines_df(spark, texts, file_name="f.json"):
    rows = [(i, file_name, i + 1, None, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, LINE_DDL).withColumn("arrived_at", F.lit("2026-05-05 00:00:00").cast("timestamp"))


def collection(spark, schema=None, data=None, label="edge"):
    db, work = new_database(spark, label)
    return create_collection(spark, f"`{db}`.c", f"{work}/c", schema or declared_schema(), data, 4)


def test_line_statuses_and_key_kinds(spark):
    texts = ['{"id": "1"}', '{"id": 2}', '{"id": 2.5}', '{"id": true}', '{"id": null}', '{"x": 1}', "{bad", "   ", "", '[1]']
    got = [(r["status"], r["id"]) for r in parse_lines(lines_df(spark, texts)).orderBy("line_id").collect()]
    assert got == [
        ("document", "1"), ("document", "2"), ("missing_id", None), ("missing_id", None), ("missing_id", None),
        ("missing_id", None), ("malformed", None), ("blank", None), ("blank", None), ("malformed", None),
    ]


def test_escaped_and_raw_names_are_equal(spark):
    texts = ['{"id": "1", "dest": "Z\\u00fcrich"}', '{"id": "2", "dest": "Zürich"}']
    assert {r["dest"] for r in loadable_documents(lines_df(spark, texts)).collect()} == {"Zürich"}


def test_first_line_per_key_wins_and_raw_text_is_exact(spark):
    texts = ['{"id": 7, "ts": 1}', '{"id": "7", "ts": 2}', '{ "ts": 3 ,"id":"07"}']
    docs = {r["id"]: r["ts"] for r in loadable_documents(lines_df(spark, texts)).collect()}
    assert docs == {"7": 1, "07": 3}
    raw = {r["id"]: r["doc"] for r in R.raw_documents(lines_df(spark, texts)).collect()}
    assert raw == {"7": '{"id": 7, "ts": 1}', "07": '{ "ts": 3 ,"id":"07"}'}


def test_reload_of_empty_input_fails_and_keeps_target(spark):
    data = spark.createDataFrame([("k", 1.0)], "id string, bearing double")
    coll = collection(spark, data=data, label="empty_reload")
    for texts in ([], ["", "{bad", '{"x": 1}']):
        with pytest.raises(R.NoDocumentError):
            R.reload(coll, lines_df(spark, texts))
        assert [(r["id"], r["bearing"]) for r in coll.read().collect()] == [("k", 1.0)]


def test_resumed_reload_after_write_before_record(spark):
    # Made-up lines over three files, one file per batch; key "b" occurs in
    # two files and "c" only in the last.
    rows = [
        (1, "f1.json", 1, "2026-05-05 00:00:00", '{"id": "a", "ts": 1}'),
        (2, "f1.json", 2, "2026-05-05 00:00:00", '{"id": "b", "ts": 2}'),
        (3, "f2.json", 1, "2026-05-05 00:10:00", '{"id": "b", "ts": 3}'),
        (4, "f2.json", 2, "2026-05-05 00:10:00", "{bad"),
        (5, "f2.json", 3, "2026-05-05 00:10:00", '{"id": "d", "ts": 5}'),
        (6, "f3.json", 1, "2026-05-05 00:20:00", '{"id": "c", "ts": 4}'),
    ]
    lines = spark.createDataFrame(rows, LINE_DDL.replace("arrived_at timestamp", "arrived_at string")).withColumn(
        "arrived_at", F.col("arrived_at").cast("timestamp")
    )
    target = collection(spark, data=spark.createDataFrame([("old", 9.0)], "id string, bearing double"), label="resume_gap")
    assert not R.resumable_reload(target, lines, "t1", batches=9, stop_after_batches=1)
    # The next batch is written to the staged version but not recorded, as a
    # stop between the two steps leaves it.
    stage = R._empty_stage(target, "t1")
    pending = spark.table(f"{target.table}__prepared_t1").where(F.col("batch") == 1).drop("batch")
    append(stage, pending)
    assert R.resumable_reload(target, lines, "t1", batches=9)
    got = sorted((r["id"], r["ts"]) for r in target.read().collect())
    assert got == [("a", 1), ("b", 2), ("c", 4), ("d", 5)]


def test_conform_overflow_and_seconds(spark):
    df = spark.createDataFrame(
        [("a", 1700000000123, 1506957079, -1)], "id string, rtid bigint, ts bigint, secsToDep bigint"
    )
    ms = PR.conform(df, "ms").first()
    assert (ms["rtid"], ms["invalid_fields"], ms["ts"]) == (None, ["rtid"], 1506957079)
    s = PR.conform(df, "s").first()
    assert s["ts"] == 1506957079000


@pytest.mark.parametrize("n", [0, 1, 7, 1001])
def test_template_expansion_bounds(spark, n):
    templates = spark.createDataFrame(
        [(1, 1.0, 2.0, "D", 3.0, 4, 5, -1, 6.0, 7.0, "0", "O")],
        "template_id bigint, bearing double, dist double, dest string, lon double, rtid int, ts bigint, "
        "secsToDep int, lat double, speed double, id string, orig string",
    )
    got = PR.expand_template(spark, templates, 1, 1000001, n).collect()
    assert sorted(int(r["id"]) for r in got) == list(range(1000001, 1000001 + n))
    assert all(r["dest"] == "D" and r["rtid"] == 4 for r in got)


def test_compaction_keeps_documents_in_one_file_per_bucket(spark):
    from docket.operators.collection import compact

    coll = collection(spark, data=spark.createDataFrame([(str(i), float(i)) for i in range(40)], "id string, bearing double"), label="compact")
    for start in (100, 200, 300):
        append(coll, spark.createDataFrame([(str(i), float(i)) for i in range(start, start + 40)], "id string, bearing double"))
    before = sorted((r["id"], r["bearing"]) for r in coll.read().collect())
    compact(coll)
    assert sorted((r["id"], r["bearing"]) for r in coll.read().collect()) == before
    files = {r["f"] for r in spark.sql(f"SELECT input_file_name() AS f FROM {coll.table}").collect()}
    assert len(files) <= coll.buckets


def test_lookalike_normal_form(spark):
    df = spark.createDataFrame([(" 0146 ",), ("ABC\t",), ("000",), ("a1",)], "id string")
    got = [r["n"] for r in df.select(PR.normal_key(F.col("id")).alias("n")).collect()]
    assert got == ["146", "abc", "0", "a1"]


def test_append_matches_columns_by_name_and_adds_new_ones(spark):
    coll = collection(spark, schema=spark.createDataFrame([], "id string, a bigint").schema, label="evolve")
    append(coll, spark.createDataFrame([("1", 10)], "id string, a bigint"))
    append(coll, spark.createDataFrame([(20, "x", "2")], "a bigint, b string, id string"))
    got = sorted((r["id"], r["a"], r["b"]) for r in coll.read().collect())
    assert got == [("1", 10, None), ("2", 20, "x")]


def _incoming(spark):
    # made-up reports: repeats, a null key, a stored key and ties on ts
    rows = [("s", 5), ("n", 1), ("n", 1), ("n", 2), (None, 3), ("m", None), ("m", 4), ("01", 1), ("1", 1)]
    return spark.createDataFrame(rows, "id string, ts bigint").withColumn("bearing", F.lit(1.0))


def _stored(spark):
    return spark.createDataFrame([("s", 9, 0.0), ("1", 0, 0.0)], "id string, ts bigint, bearing double")


def _order():
    return F.struct(F.col("ts").isNull(), F.col("ts"), F.col("bearing"))


def test_insert_if_absent_is_idempotent_and_counts_add_up(spark):
    coll = collection(spark, schema=_stored(spark).schema, data=_stored(spark), label="iia")
    first = W.insert_if_absent(coll, _incoming(spark), _order())
    after_one = sorted(tuple(r) for r in coll.read().collect())
    second = W.insert_if_absent(coll, _incoming(spark), _order())
    assert sorted(tuple(r) for r in coll.read().collect()) == after_one
    assert (first.added, first.skipped_stored, first.skipped_null, first.skipped_repeat) == (3, 2, 1, 3)
    assert second.added == 0
    assert {r["id"]: r["ts"] for r in coll.read().collect()} == {"s": 9, "1": 0, "n": 1, "m": 4, "01": 1}


@pytest.mark.parametrize("parts", [1, 7])
def test_tolerant_outcomes_independent_of_partitioning(spark, parts, tmp_path):
    coll = collection(spark, schema=_stored(spark).schema, data=_stored(spark), label="tol")
    out = W.tolerant_insert(coll, _incoming(spark).repartition(parts), _order(), str(tmp_path / uuid.uuid4().hex))
    got = sorted((r["id"] or "", r["ts"] or -1, r["outcome"]) for r in out.collect())
    assert got == sorted([
        ("s", 5, "conflict"), ("n", 1, "inserted"), ("n", 1, "duplicate"), ("n", 2, "duplicate"), ("", 3, "missing_id"),
        ("m", -1, "duplicate"), ("m", 4, "inserted"), ("01", 1, "inserted"), ("1", 1, "conflict"),
    ])


def test_upsert_twice_equals_once(spark):
    coll = collection(spark, schema=_stored(spark).schema, data=_stored(spark), label="ups")
    last = F.struct(F.col("ts"), F.col("bearing"))
    W.upsert(coll, _incoming(spark), last)
    once = sorted(tuple(r) for r in coll.read().collect())
    W.upsert(coll, _incoming(spark), last)
    assert sorted(tuple(r) for r in coll.read().collect()) == once
    assert {r["id"]: r["ts"] for r in coll.read().collect()} == {"s": 5, "1": 1, "n": 2, "m": 4, "01": 1}


def test_strict_insert_refuses_and_writes_nothing(spark, tmp_path):
    coll = collection(spark, schema=_stored(spark).schema, data=_stored(spark), label="strict")
    with pytest.raises(W.KeyRuleViolation) as refused:
        W.strict_insert(coll, _incoming(spark), str(tmp_path / "v"))
    got = sorted((r["reason"], r["id"] or "", r["n_rows"]) for r in refused.value.violations.collect())
    assert got == [("conflict", "1", 1), ("conflict", "s", 1), ("duplicate", "m", 2), ("duplicate", "n", 3), ("missing_id", "", 1)]
    assert coll.count() == 2
    clean = spark.createDataFrame([("x", 1, 1.0), ("y", 2, 1.0)], "id string, ts bigint, bearing double")
    W.strict_insert(coll, clean, str(tmp_path / "v2"))
    assert coll.count() == 4


def test_row_numbers_never_replace_a_column(spark):
    df = spark.range(5).selectExpr("id AS docket_row_number", "'x' AS Docket_Row_Number_")
    rows = numbered(df, "numbers")
    assert rows.columns[:-1] == df.columns
    assert sorted(r[0] for r in rows.collect()) == list(range(5))
    assert len({r[2] for r in rows.collect()}) == 5


def test_typing_lines_is_compiled_code(spark, capsys):
    """The JVM interprets methods of more than 8,000 bytes, however often they run."""
    lines = spark.createDataFrame([(1, '{"id": "a"}')], "line_id bigint, value string")
    with_typed_fields(parse_lines(lines), document_schema()).drop("json").explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
