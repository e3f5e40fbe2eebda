"""Each query with a SQL statement of its result returns the same rows as DuckDB running it."""

import pytest

from fleetlens.plans import batch, partial_sql_names, partial_sql_text, sql_names, sql_text
from tests.compare import assert_same_rows
from tests.duck import connect


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(sf):
    return connect(sf)


@pytest.mark.parametrize("name", sql_names())
def test_query_matches_sql(spark, sf, duck, name):
    actual = getattr(batch, name)(spark, sf)
    expected = duck.execute(sql_text(name)).fetchall()
    assert_same_rows(actual.collect(), expected)


@pytest.mark.parametrize("name", partial_sql_names())
def test_alert_query_matches_sql_but_for_its_id(spark, sf, duck, name):
    actual = getattr(batch, name)(spark, sf)
    ids = actual.select("alert_id").collect()
    assert all(r[0] is not None and len(r[0]) == 36 for r in ids)
    expected = duck.execute(partial_sql_text(name)).fetchall()
    assert_same_rows(actual.drop("alert_id").collect(), expected)
