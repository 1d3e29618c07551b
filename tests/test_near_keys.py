"""Keys one error apart are all found."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from docket.operators.near_keys import _near_by_end, _shared_ends, one_error_apart


def errors(key: str, letters: str) -> set[str]:
    """Every text one typing error away from ``key``."""
    out = {key[:i] + key[i + 1 :] for i in range(len(key))}
    out |= {key[:i] + c + key[i:] for i in range(len(key) + 1) for c in letters}
    out |= {key[:i] + c + key[i + 1 :] for i in range(len(key)) for c in letters}
    out |= {key[:i] + key[i + 1] + key[i] + key[i + 2 :] for i in range(len(key) - 1)}
    return out - {key}


def test_all_pairs_one_error_apart_are_found(spark):
    rng, letters = random.Random(8), "abé😀 "
    keys, others = ({"".join(rng.choices(letters, k=rng.randint(0, 5))) for _ in range(250)} for _ in range(2))
    found = one_error_apart(*(spark.createDataFrame([(k,) for k in x], "id string") for x in (keys, others))).collect()
    want = {(a, b) for a in keys for b in errors(a, letters) & others}
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_long_keys_are_not_sent_once_per_character(spark):
    """Keys go through shuffles as a whole, not with each of their shortened forms."""
    keys, others = (spark.range(300).select(F.concat(F.repeat(F.lit("long"), 50), F.lit(end), F.col("id").cast("string")).alias("id")) for end in "ab")
    found = one_error_apart(keys, others)
    assert found.count() == 300
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    met = next(line for line in plan.splitlines() if "Join Inner" in line and "rest" in line)
    sides = plan[plan.index(met):].splitlines()[1:]
    assert "_key" not in sides[0] and "_hash" in sides[0]


def test_errors_anywhere_in_long_keys_are_found(spark):
    rng, letters = random.Random(9), "ab"
    others = {"".join(rng.choices(letters, k=n)) for n in range(14, 22) for _ in range(6)}
    keys = {e for other in others for e in errors(other, letters)} | {"".join(rng.choices(letters, k=30)) for _ in range(9)}
    found = one_error_apart(*(spark.createDataFrame([(k,) for k in x], "id string") for x in (keys, others))).collect()
    want = {(a, b) for a in keys for b in errors(a, letters) & others}
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_keys_that_no_other_key_can_be_near_are_left_out_first(spark):
    """Short keys go by their length, long ones by their first and last characters."""
    long = "0123456789abcdefghij"
    near = ["12345", "1234567", long + "x", "x" + long]
    far = ["1234", "12345678", "1000000001", long[::-1]]
    keys, others = (spark.createDataFrame([(k,) for k in x], "key string") for x in (near + far, ["654321", long]))
    assert sorted(r.key for r in _near_by_end(keys, others, _shared_ends(keys, others)).collect()) == sorted(near)


def test_no_keys_are_near_none(spark):
    some, none = (spark.createDataFrame([(k,) for k in x], "key string") for x in (["", "a", "b" * 30], []))
    assert one_error_apart(some, none).count() == one_error_apart(none, some).count() == 0
