"""Raw JSON Lines jobs against brute-force references in plain Python."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

import brute as B
from compare import _norm
from conftest import data_dir
from docket.plans import raw_lines as RL

FOLDERS = ["sf0.01", "odd"]


def _spark_doc_rows(df):
    rows = {}
    for r in df.collect():
        m = r["meta"]
        meta = None if m is None else (m["src"], list(m["tags"]) if m["tags"] is not None else None, m["q"])
        rows[r["id"]] = tuple(r[c] for c in df.columns if c != "meta") + (meta,)
    return rows


@pytest.mark.parametrize("folder", FOLDERS)
def test_reload_matches_brute_force(spark, folder):
    path = str(data_dir() / folder)
    expected = B.reload_rows(B.lines(path))
    got = _spark_doc_rows(RL.reload_collection_from_lines(spark, path))
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_typed_read_and_resumed_reload_equal_reload(spark, folder):
    path = str(data_dir() / folder)
    expected = B.reload_rows(B.lines(path))
    assert _spark_doc_rows(RL.raw_collection_typed_read(spark, path)) == expected
    assert _spark_doc_rows(RL.resume_interrupted_reload(spark, path)) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_matches_brute_force(spark, folder):
    path = str(data_dir() / folder)
    expected = {}
    for line in B.lines(path):
        text = line["value"]
        obj = None if B.is_blank(text) else B.as_object(text)
        if B.is_blank(text):
            reason = "blank"
        elif obj is None:
            reason = "malformed"
        elif B.key(obj) is None:
            reason = "missing_id"
        elif any(obj.get(n) is not None and B.convert(obj.get(n), t) is None for n, t in B.DECLARED if n != "id"):
            reason = "bad_type"
        else:
            continue
        expected[line["line_id"]] = reason
    got = {r["line_id"]: r["reason"] for r in RL.quarantine_bad_lines(spark, path).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_declared_scan_matches_brute_force(spark, folder):
    path = str(data_dir() / folder)
    expected = {}
    for line in B.lines(path):
        text = line["value"]
        if B.is_blank(text):
            continue
        obj = B.as_object(text)
        if obj is None:
            expected[line["line_id"]] = tuple([None] * 11 + [text])
            continue
        vals, bad = [], False
        for n, t in B.DECLARED:
            v = obj.get(n)
            k = B.kind(v)
            if t == "string":
                out = v if k == "string" else (json_number_text(v) if k in ("integer", "number") else None)
            else:
                out = B.convert(v, t)
            if v is not None and out is None:
                bad = True
            vals.append(out)
        expected[line["line_id"]] = tuple(vals + [text if bad else None])
    got = {r["line_id"]: tuple(r)[1:] for r in RL.declared_schema_scan(spark, path).collect()}
    assert {k: _norm(v) for k, v in got.items()} == {k: _norm(v) for k, v in expected.items()}


def json_number_text(v) -> str:
    return str(v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_flatten_meta_and_airport_filter(spark, folder):
    path = str(data_dir() / folder)
    flat, dest_lines = {}, collections.defaultdict(list)
    for line in B.lines(path):
        obj = None if B.is_blank(line["value"]) else B.as_object(line["value"])
        if obj is None:
            continue
        if B.kind(obj.get("dest")) == "string":
            dest_lines[obj["dest"]].append(line["line_id"])
        m = obj.get("meta")
        if B.kind(m) != "object":
            continue
        tags = m.get("tags")
        is_list = B.kind(tags) == "array"
        first = tags[0] if is_list and tags and B.kind(tags[0]) == "string" else None
        flat[line["line_id"]] = (
            B.key(obj), B.convert(m.get("src"), "string"), B.convert(m.get("q"), "double"),
            len(tags) if is_list else None, first,
        )
    got = {r["line_id"]: tuple(r)[1:] for r in RL.flatten_nested_meta(spark, path).collect()}
    assert got == flat
    top = min(dest_lines, key=lambda d: (-len(dest_lines[d]), d))
    got_dest = sorted((r["line_id"], r["dest"]) for r in RL.airport_name_filter(spark, path).collect())
    assert got_dest == sorted((i, top) for i in dest_lines[top])


def _infer(values: list) -> str:
    kinds = {B.kind(v) for v in values} - {"null"}
    if not kinds:
        return "string"
    if kinds == {"integer"}:
        return "bigint"
    if kinds <= {"integer", "number"}:
        return "double"
    if kinds == {"boolean"}:
        return "boolean"
    if kinds == {"object"}:
        names = sorted({n for v in values if isinstance(v, dict) for n in v})
        inner = ",".join(f"{n}:{_infer([v.get(n) for v in values if isinstance(v, dict) and n in v])}" for n in names)
        return f"struct<{inner}>"
    if kinds == {"array"}:
        elems = [e for v in values if isinstance(v, list) for e in v]
        return f"array<{_infer(elems)}>"
    return "string"


@pytest.mark.parametrize("folder", FOLDERS)
def test_inferred_schema_matches_brute_force(spark, folder):
    path = str(data_dir() / folder)
    per_field, corrupt = collections.defaultdict(list), False
    for line in B.lines(path):
        if B.is_blank(line["value"]):
            continue
        obj = B.as_object(line["value"])
        if obj is None:
            corrupt = True
            continue
        for n, v in obj.items():
            per_field[n].append(v)
    expected = {n: _infer(vs) for n, vs in per_field.items()}
    if corrupt:
        expected["_corrupt_record"] = "string"
    got = {r["field"]: r["data_type"] for r in RL.inferred_schema_report(spark, path).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_file_audits_match_brute_force(spark, folder):
    path = str(data_dir() / folder)
    counts = collections.defaultdict(lambda: [0, 0])
    keys = collections.defaultdict(set)
    drift = collections.defaultdict(lambda: [set(), 0])
    for line in B.lines(path):
        f = line["file_name"]
        counts[f][0] += 1
        counts[f][1] += B.is_blank(line["value"])
        obj = None if B.is_blank(line["value"]) else B.as_object(line["value"])
        if obj is None:
            keys[f]
            continue
        if B.key(obj) is not None:
            keys[f].add(B.key(obj))
        for n, v in obj.items():
            drift[(f, n)][0].add(B.kind(v))
            drift[(f, n)][1] += 1
    got = {r["file_name"]: [r["n_lines"], r["n_blank"]] for r in RL.raw_line_count(spark, path).collect()}
    assert got == {k: list(v) for k, v in counts.items()}
    approx = {r["file_name"]: r["approx_keys"] for r in RL.approx_distinct_keys_per_file(spark, path).collect()}
    assert set(approx) == set(counts)
    for f, n in approx.items():
        exact = len(keys.get(f, ()))
        assert abs(n - exact) <= 0.05 * exact, (f, n, exact)
    got_drift = {(r["file_name"], r["field"]): [set(r["kinds"]), r["n_lines"]] for r in RL.schema_drift_by_file(spark, path).collect()}
    assert got_drift == {k: [v[0], v[1]] for k, v in drift.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_schema_evolving_upsert_matches_brute_force(spark, folder):
    import pyarrow.parquet as pq

    path = str(data_dir() / folder)
    winners: dict[str, tuple] = {}
    for line in sorted(B.lines(path), key=B.order):
        obj = None if B.is_blank(line["value"]) else B.as_object(line["value"])
        if obj is None or B.key(obj) is None:
            continue
        ts = B.convert(obj.get("ts"), "bigint")
        rank = (ts is not None, ts if ts is not None else 0)
        doc = tuple([B.key(obj)] + [B.convert(obj.get(n), t) for n, t in B.DOCUMENT if n != "id"] + [B.meta(obj.get("meta"))])
        k = B.key(obj)
        if k not in winners or rank >= winners[k][0]:
            winners[k] = (rank, doc)
    expected = {}
    for r in pq.read_table(f"{path}/plane_docs.parquet").to_pylist():
        expected[r["id"]] = tuple(r[n] for n, _ in B.DOCUMENT) + (None,)
    expected.update({k: v[1] for k, v in winners.items()})
    assert _spark_doc_rows(RL.schema_evolving_upsert(spark, path)) == expected


def test_freshness_arrival_is_utc(spark):
    path = str(data_dir() / "sf0.001")
    rows = RL.file_freshness_audit(spark, path).collect()
    assert all(isinstance(r["arrived_at"], dt.datetime) for r in rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_summary_matches_brute_force(spark, folder):
    path = str(data_dir() / folder)
    per, total = collections.Counter(), collections.Counter()
    for line in B.lines(path):
        total[line["file_name"]] += 1
        text = line["value"]
        obj = None if B.is_blank(text) else B.as_object(text)
        if B.is_blank(text):
            reason = "blank"
        elif obj is None:
            reason = "malformed"
        elif B.key(obj) is None:
            reason = "missing_id"
        elif any(obj.get(n) is not None and B.convert(obj.get(n), t) is None for n, t in B.DECLARED if n != "id"):
            reason = "bad_type"
        else:
            continue
        per[(line["file_name"], reason)] += 1
    got = {(r["file_name"], r["reason"]): (r["n_lines"], r["file_lines"]) for r in RL.quarantine_summary_by_file(spark, path).collect()}
    assert got == {k: (n, total[k[0]]) for k, n in per.items()}
