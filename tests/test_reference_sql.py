"""Each query with reference SQL returns the same rows as that SQL, on two sizes and the odd tables."""

from __future__ import annotations

import os

import pytest

from scanlake.operators import sql
from scanlake.plans import queries
from tests.compare import assert_same, duck, spark_rows
from tests.conftest import data_root

SIZES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("size", SIZES)
@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(spark, name, size):
    tables = os.path.join(data_root(), size)
    result = spark_rows(getattr(queries, name)(spark, tables))
    expected = duck(tables, sql.load(name))
    assert_same(result, expected, name)
