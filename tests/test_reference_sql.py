"""Every job that has reference SQL returns the same rows as that SQL, on the
sf0.01 tables and on the small table copy with odd rows."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from conftest import data_dir
from docket.plans import flights, histories, keyed_loads, layouts, plane_reports, positions, raw_lines
from docket.plans.reference_sql import reference_sql

MODULES = [flights, histories, keyed_loads, layouts, plane_reports, positions, raw_lines]


def job(name: str):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    return None


NAMES = sorted(n for n in reference_sql() if job(n) is not None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder):
    path = str(data_dir() / folder)
    df = job(name)(spark, path)
    assert_same(df, duck(path), reference_sql()[name])
