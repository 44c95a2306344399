"""Every query with an exact answer equals its reference SQL, on the dirty and the sf0.01 tables."""

import pytest

from clickpulse.plans import archive, clicks, consumers, ingest, lookups, streams, words
from clickpulse.plans.sql import reference_names, reference_sql
from tests import compare
from tests.conftest import data_root

PLAN_MODULES = (archive, ingest, clicks, lookups, consumers, words, streams)
REFERENCE_NAMES = reference_names()


def plan(name):
    for module in PLAN_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.fixture(scope="module")
def connections():
    return {}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", REFERENCE_NAMES)
def test_matches_reference(spark, connections, name, folder):
    path = f"{data_root()}/{folder}"
    con = connections.setdefault(folder, compare.duck_connection(path))
    columns, expected = compare.duck_rows(con, reference_sql(name))
    result = plan(name)(spark, path)
    assert list(result.columns) == columns
    assert compare.diff(expected, compare.spark_rows(result)) == ""
