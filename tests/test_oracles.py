"""Every catalog job that has expected-result SQL returns the same rows as DuckDB does."""

import pytest

from eventloom.plans import catalog
from eventloom.plans.oracles import expected_sql

from tests.compare import assert_same_rows, duck_connect, duck_rows, spark_rows

SQL = expected_sql()


@pytest.fixture(scope="module")
def duck_sf(sf_dir):
    return duck_connect(sf_dir)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck_connect(odd_dir)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_expected_sql(spark, sf_dir, duck_sf, name):
    df = getattr(catalog, name)(spark, sf_dir)
    assert_same_rows(spark_rows(df), duck_rows(duck_sf, SQL[name], df.columns), label=name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_expected_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    df = getattr(catalog, name)(spark, odd_dir)
    assert_same_rows(spark_rows(df), duck_rows(duck_odd, SQL[name], df.columns), label=name)
