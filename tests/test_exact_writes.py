"""Nothing is lost or changed on the way into a collection."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docket.functions.json_values import millis_to_time
from docket.operators.caller_queries import count_queries
from docket.operators.collection import conform_to, create_collection
from docket.operators.keyed_writes import insert_if_absent, tolerant_insert
from docket.operators.reload import NoDocumentError, reload, resumable_reload
from docket.session import new_database
from docket.sources.lines import documents, parse_lines


def lines(spark, values):
    rows = spark.createDataFrame([(i, f"f{i % 3}", i, v) for i, v in enumerate(values)], "line_id bigint, file_name string, line_no int, value string")
    return rows.select("line_id", "file_name", "line_no", F.timestamp_seconds("line_id").alias("arrived_at"), "value")


def test_a_line_is_one_object_and_nothing_else(spark):
    # Deliberately broken lines, made up for the test.
    bad = ['{"id":"a"}{"id":"b"}', '{"id":"a"} xx}', '{"id":"a"},{"id":"b"}', '{"id":"a"}]', "[1]", '"a"']
    good = ['{"id":"a"}', ' \t{"id":"a","x":[1,{"y":2}]} ']
    found = {r.value: r.status for r in parse_lines(lines(spark, bad + good)).collect()}
    assert found == {**dict.fromkeys(bad, "malformed"), **dict.fromkeys(good, "document")}


def test_the_last_value_of_a_repeated_field_counts(spark):
    (found,) = documents(lines(spark, ['{"id":"a","dest":"x","id":"b","dest":"y"}'])).collect()
    assert (found.id, found.dest) == ("b", "y")


def test_a_value_that_does_not_fit_is_refused(spark):
    target = T.StructType([T.StructField("x", T.LongType())])
    assert conform_to(spark.createDataFrame([(2.0,), (None,)], "x double"), target).collect() == [(2,), (None,)]
    with pytest.raises(Exception, match="can't hold 1.9"):
        conform_to(spark.createDataFrame([(1.9,)], "x double"), target).collect()


def test_insert_keeps_columns_that_start_with_an_underscore(spark):
    db, folder = new_database(spark, "underscore")
    stored = spark.createDataFrame([("a", "1")], "id string, _etag string")
    coll = create_collection(spark, f"{db}.docs", folder, stored.schema, stored, 2)
    insert_if_absent(coll, spark.createDataFrame([("b", "2")], "id string, _etag string"), F.struct("id"))
    assert {tuple(r) for r in coll.read().select("id", "_etag").collect()} == {("a", "1"), ("b", "2")}


@pytest.mark.parametrize("stops", [0, 1, 2])
def test_a_reload_stopped_and_run_again_loads_each_key_once(spark, stops):
    db, folder = new_database(spark, "stopped")
    old = spark.createDataFrame([("old",)], "id string")
    coll = create_collection(spark, f"{db}.docs", folder, old.schema, old, 2)
    source = lines(spark, ['{"id":"%s"}' % k for k in "abcabd"])
    assert not resumable_reload(coll, source, "t", batches=9, stop_after_batches=stops)
    if stops == 1:  # as if the run had stopped before it recorded its batch
        spark.sql(f"INSERT OVERWRITE {coll.table}__progress_t SELECT '', 0 WHERE false")
    for _ in range(2):  # the second run finds the load finished
        assert resumable_reload(coll, source, "t", batches=9)
        assert sorted(r.id for r in coll.read().select("id").collect()) == ["a", "b", "c", "d"]


def test_a_reload_without_documents_changes_nothing(spark):
    db, folder = new_database(spark, "nothing")
    old = spark.createDataFrame([("old",)], "id string")
    coll = create_collection(spark, f"{db}.docs", folder, old.schema, old, 2)
    with pytest.raises(NoDocumentError):
        reload(coll, lines(spark, ["", "{"]), "t")
    assert coll.read().collect() == old.collect()
    assert [t.name for t in spark.catalog.listTables(db)] == ["docs"]


def test_times_out_of_range_are_null(spark):
    got = spark.createDataFrame([(0,), (2**63 - 1,), (-(2**63),)], "ms bigint").select(millis_to_time(F.col("ms")).isNull()).collect()
    assert [r[0] for r in got] == [False, True, True]


def test_keys_that_hold_most_rows_are_labelled_row_by_row(spark, tmp_path):
    db, folder = new_database(spark, "hot_key")
    stored = spark.createDataFrame([("s", 0)], "id string, ts bigint")
    coll = create_collection(spark, f"{db}.docs", folder, stored.schema, stored, 2)
    key = "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 3 = 1 THEN 'hot' WHEN id = 2 THEN 's' ELSE CAST(id AS STRING) END AS id"
    incoming = spark.range(30_000).selectExpr(key, "id % 2 AS ts")
    found = tolerant_insert(coll, incoming, F.struct("ts"), str(tmp_path / "outcomes"))
    counts = {r.outcome: r["count"] for r in found.groupBy("outcome").count().collect()}
    assert counts == {"missing_id": 10_000, "duplicate": 9_999, "conflict": 1, "inserted": 10_000}
    assert coll.count() == 10_001


@pytest.mark.parametrize("value, old, new", [
    ("timestamp'2026-05-04 01:02:03'", "timestamp", T.DateType()),
    ("1.239D", "double", T.DecimalType(10, 2)),
    ("9007199254740993", "bigint", T.DoubleType()),
    ("3000000000", "bigint", T.IntegerType()),
    ("'x1'", "string", T.LongType()),
    ("named_struct('a', 1.5D)", "struct<a: double>", T.StructType([T.StructField("a", T.LongType())])),
])
def test_a_value_that_a_cast_would_change_is_refused(spark, value, old, new):
    with pytest.raises(Exception, match="column x can't hold"):
        conform_to(spark.sql(f"SELECT {value} AS x"), T.StructType([T.StructField("x", new)])).collect()


def test_values_that_survive_a_cast_are_kept(spark):
    given = spark.sql("SELECT date'2026-05-04' AS d, 1.25D AS n, 7 AS i, map('a', 1) AS m, CAST('NaN' AS DOUBLE) AS f, 'é' AS s")
    kinds = T.StructType([T.StructField("d", T.TimestampType()), T.StructField("n", T.DecimalType(10, 2)), T.StructField("i", T.DoubleType()),
                          T.StructField("m", T.MapType(T.StringType(), T.IntegerType())), T.StructField("f", T.FloatType()), T.StructField("s", T.StringType())])
    (row,) = conform_to(given, kinds).collect()
    assert (str(row.d), str(row.n), row.i, row.m, row.f != row.f, row.s) == ("2026-05-04 00:00:00", "1.25", 7.0, {"a": 1}, True, "é")


def test_a_refused_reload_is_refused_again(spark):
    db, folder = new_database(spark, "refused")
    old = spark.createDataFrame([("old",)], "id string")
    coll = create_collection(spark, f"{db}.docs", folder, old.schema, old, 2)
    for _ in range(2):
        with pytest.raises(NoDocumentError):  # lines without a document, made up for the test
            resumable_reload(coll, lines(spark, ["", "{"]), "t")
    assert [r.id for r in coll.read().collect()] == ["old"]


def test_a_query_that_fails_on_a_value_is_reported(spark):
    db, folder = new_database(spark, "caller")
    docs = spark.createDataFrame([("a", "Oslo"), ("b", "7")], "id string, dest string")
    coll = create_collection(spark, f"{db}.docs", folder, docs.schema, docs, 2)
    broken, sound = count_queries(coll, [("n", "SELECT * FROM c", "SELECT CAST(c.dest AS INT) FROM c"), ("all", "SELECT * FROM c", "SELECT c.id, c.id FROM c")])
    assert broken.n_rows is None and "CAST_INVALID_INPUT" in broken.error
    assert (sound.n_rows, sound.error) == (2, None)
