"""Column usage equals counts made value by value."""

import pytest

from tablemirror.operators.reports import column_usage
from tablemirror.plans import jobs
from tablemirror.sources.catalog import SourceCatalog

from .conftest import data


def test_filled_values(spark):
    long = "x" * 70
    df = spark.createDataFrame([("a", 0, False), (" a", None, True), ("  ", 0, None), ("", 1, None), (None, 1, None), (long, 1, None), (long, 1, None)], "t string, n int, b boolean")
    empty = spark.createDataFrame([], "t string")
    found = {tuple(r) for r in column_usage({"one": df, "two": empty}).collect()}
    assert found == {("one", "t", 4, 3), ("one", "n", 6, 2), ("one", "b", 2, 2)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_covers_every_column(spark, scale):
    cat = SourceCatalog(spark, data(scale))
    kept = {(r.table_name, r.column_name): r.kept for r in jobs.dictionary_name_map(spark, data(scale)).collect()}
    expected = set()
    for name in cat.names:
        rows = cat.read(name).collect()
        for column in cat.read(name).columns:
            filled = [r[column] for r in rows if r[column] is not None and (not isinstance(r[column], str) or r[column].strip(" "))]
            keep = kept[name, column]
            finding = "kept but empty" if keep and not filled else "dropped but filled" if filled and not keep else None
            expected.add((name, column, keep, len(rows), len(filled), len(set(filled)), finding))
    found = jobs.dictionary_field_usage(spark, data(scale)).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
