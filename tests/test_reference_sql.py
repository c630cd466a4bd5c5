"""Every job with reference SQL returns the same multiset of rows as DuckDB."""

import pytest

from tablemirror.plans import jobs
from tablemirror.plans.reference_sql import reference_sql

from .compare import assert_same_rows, duck
from .conftest import data

SQL = reference_sql()
# Jobs whose function name differs from the job name.
RENAMED = {
    "collated_join": jobs.collated_join_job,
    "collation_candidates": jobs.collation_candidates_job,
}


def job(name):
    return RENAMED.get(name) or getattr(jobs, name, None)


BATCH = sorted(n for n in SQL if job(n) is not None)


@pytest.fixture(scope="module")
def con():
    return duck(data("sf0.01"))


@pytest.mark.parametrize("name", BATCH)
def test_job_matches_reference_sql(spark, con, name):
    result = job(name)(spark, data("sf0.01"))
    expected = con.execute(SQL[name])
    assert [c[0] for c in expected.description] == result.columns
    assert_same_rows(result.collect(), expected.fetchall(), name)


# Reference SQL that states dictionary-dependent column lists or counts holds for the regular
# extracts only; the rest also runs on the small extract with extra nulls, repeats and keys.
DICTIONARY_SPECIFIC = {
    "full_replication", "daily_replication", "schema_only_replication", "top10_replication", "hourly_replication",
    "hourly_stream_replication", "list_replication", "group_replication", "select_active_fields", "rename_columns",
}
ODD = sorted(n for n in BATCH if n not in DICTIONARY_SPECIFIC)


@pytest.fixture(scope="module")
def odd_con():
    return duck(data("odd"))


@pytest.mark.parametrize("name", ODD)
def test_job_matches_reference_sql_on_odd_rows(spark, odd_con, name):
    result = job(name)(spark, data("odd"))
    assert_same_rows(result.collect(), odd_con.execute(SQL[name]).fetchall(), name)
