"""Every catalog job with reference SQL returns the same multiset as DuckDB."""

from __future__ import annotations

import pytest

from tests.compare import diff, duck_rows
from tickwise.plans import catalog, reference_sql, reference_sql_names


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, medium_folder, name):
    job = getattr(catalog, name)
    df = job(spark, medium_folder)
    got = [tuple(r) for r in df.collect()]
    want, columns = duck_rows(medium_folder, reference_sql(name))
    assert df.columns == columns
    only_spark, only_duck = diff(got, want)
    assert not only_spark and not only_duck, (
        f"{name}: {sum(only_spark.values())} rows only in Spark, {sum(only_duck.values())} only in DuckDB; "
        f"e.g. {list(only_spark)[:3]} vs {list(only_duck)[:3]}"
    )


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql_on_odd_rows(spark, odd_folder, name):
    job = getattr(catalog, name)
    df = job(spark, odd_folder)
    got = [tuple(r) for r in df.collect()]
    want, _ = duck_rows(odd_folder, reference_sql(name))
    only_spark, only_duck = diff(got, want)
    assert not only_spark and not only_duck, (
        f"{name}: {sum(only_spark.values())} rows only in Spark, {sum(only_duck.values())} only in DuckDB; "
        f"e.g. {list(only_spark)[:3]} vs {list(only_duck)[:3]}"
    )
