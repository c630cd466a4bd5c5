"""Source reads enforce the declared schema and never alter values."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import types as T

from tablemirror.sources.catalog import SchemaMismatch, SourceCatalog
from tablemirror.sources.ledger import CheckedFiles

SCHEMA = T.StructType([T.StructField("A_OID", T.StringType()), T.StructField("n", T.IntegerType())])


def catalog(spark, folder):
    return SourceCatalog(spark, folder, {"t": SCHEMA})


def test_reads_declared_columns_unchanged(spark, scratch):
    spark.createDataFrame([("x ", 1), ("x ", 1)], "A_OID string, n int").write.parquet(f"{scratch}/t")
    df = catalog(spark, scratch).read("t")
    assert [tuple(r) for r in df.collect()] == [("x ", 1), ("x ", 1)]


@pytest.mark.parametrize(
    "ddl,message",
    [
        ("A_OID string", "n is missing"),
        ("A_OID string, n int, extra string", "extra is not declared"),
        ("A_OID string, n bigint", "n holds bigint"),
    ],
)
def test_mismatched_files_fail_naming_the_column(spark, scratch, ddl, message):
    values = {"A_OID string": ("a",), "A_OID string, n int, extra string": ("a", 1, "e"), "A_OID string, n bigint": ("a", 1)}[ddl]
    spark.createDataFrame([values], ddl).write.parquet(f"{scratch}/t")
    with pytest.raises(SchemaMismatch, match=message):
        catalog(spark, scratch).read("t")


@pytest.mark.parametrize("odd_first", [True, False])
@pytest.mark.parametrize(
    "columns,message",
    [(["A_OID"], "t: declared column n is missing"), (["A_OID", "n", "n AS extra"], "t: column extra is not declared"), (["A_OID", "CAST(n AS bigint) AS n"], "t: column n holds bigint")],
)
def test_every_part_file_is_checked(spark, scratch, columns, message, odd_first):
    good = spark.createDataFrame([("a", 1)], "A_OID string, n int").coalesce(1)
    odd = good.selectExpr(*columns)
    for i, part in enumerate([odd, good] if odd_first else [good, odd]):
        part.write.parquet(f"{scratch}/written{i}")
        (file,) = Path(scratch, f"written{i}").glob("*.parquet")
        Path(scratch, "t").mkdir(exist_ok=True)
        shutil.copy(file, Path(scratch, "t", f"part-{i}.parquet"))
    for read in (catalog(spark, scratch).read, catalog(spark, scratch).read_stream):
        with pytest.raises(SchemaMismatch, match=message):
            read("t")


def test_names_resolve_ignoring_case_and_trailing_spaces(spark, scratch):
    cat = SourceCatalog(spark, scratch)
    assert cat.resolve("STUDENT_school ") == "student_school"
    assert cat.resolve(" student") is None
    with pytest.raises(KeyError):
        cat.require(["student", "course"])
    assert cat.require(["School", "school ", "PERSON"]) == ["school", "person"]


def test_checked_files_are_not_opened_again(spark, scratch, monkeypatch):
    opened = []
    known = CheckedFiles(spark, f"{scratch}/ledger")
    unchecked = known.unchecked
    monkeypatch.setattr(known, "unchecked", lambda *a: opened.append(unchecked(*a)) or opened[-1])

    def scan(stream=False):
        cat = SourceCatalog(spark, scratch, {"t": SCHEMA}, known)
        (cat.read_stream if stream else cat.read)("t")
        return len(opened[-1])

    good = spark.createDataFrame([("a", 1), ("b", 2)], "A_OID string, n int").repartition(2)
    good.write.parquet(f"{scratch}/t")
    assert [scan(), scan(), scan(stream=True)] == [2, 0, 0]
    good.coalesce(1).write.mode("append").parquet(f"{scratch}/t")
    assert [scan(stream=True), scan()] == [1, 0]
    # a file rewritten with another schema is checked again, and fails each time
    file = next(Path(scratch, "t").glob("part-*.parquet"))
    good.selectExpr("A_OID", "n AS other").coalesce(1).write.parquet(f"{scratch}/changed")
    shutil.copy(next(Path(scratch, "changed").glob("part-*.parquet")), file)
    Path(file.parent, f".{file.name}.crc").unlink()
    for _ in range(2):
        with pytest.raises(SchemaMismatch):
            scan()
