"""Sources: text and gzip lines, delimited files, the table writer."""

import gzip

from pyspark.sql import types as T

from tablecraft.sources import read_delimited, read_lines
from tablecraft.sources.store import overwrite_table


def test_text_and_gzip_round_trip(spark, tmp_path):
    # made-up lines for the test, including an empty one and non-ASCII text
    lines = ["first line", "", "  spaced  ", "ünïcode 😀", "last"]
    plain = tmp_path / "lines.txt"
    plain.write_text("\n".join(lines) + "\n", encoding="utf-8")
    packed = tmp_path / "lines.txt.gz"
    with gzip.open(packed, "wt", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    assert [r["line"] for r in read_lines(spark, str(plain)).collect()] == lines
    spread = read_lines(spark, str(packed), parts=3)
    assert spread.rdd.getNumPartitions() == 3
    assert sorted(r["line"] for r in spread.collect()) == sorted(lines)


def test_delimited_round_trip(spark, tmp_path):
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("x", T.DoubleType()),
                           T.StructField("name", T.StringType())])
    rows = [("1001", 12.5, "a"), ("1002", -3.0, 'quo"te'), ("1003", None, "")]
    path = tmp_path / "points.psv"
    path.write_text("\n".join(f"{i}|{'' if x is None else x}|{n}" for i, x, n in rows) + "\n", encoding="utf-8")
    got = [tuple(r) for r in read_delimited(spark, str(path), schema, "|").collect()]
    assert got == [("1001", 12.5, "a"), ("1002", -3.0, 'quo"te'), ("1003", None, None)]


def test_overwrite_table_replaces_content(spark, tmp_path):
    path = str(tmp_path / "t")
    overwrite_table(spark.range(5), path)
    assert overwrite_table(spark.range(3), path).count() == 3


def test_read_raw_spreads_only_narrow_scans(spark, tmp_path):
    from tablecraft.sources.tables import read_raw

    slots = spark.sparkContext.defaultParallelism
    narrow = tmp_path / "narrow"
    narrow.mkdir()
    spark.range(100).selectExpr("id AS line_id", "CAST(id AS STRING) AS line").coalesce(1).write.parquet(
        str(narrow / "corpus_lines.parquet")
    )
    assert read_raw(spark, str(narrow), "corpus_lines").rdd.getNumPartitions() == slots
    assert read_raw(spark, str(narrow), "corpus_lines", spread=False).rdd.getNumPartitions() == 1
    wide = tmp_path / "wide"
    wide.mkdir()
    spark.range(0, 100000, numPartitions=slots).selectExpr("id AS line_id", "CAST(id AS STRING) AS line").write.option(
        "maxRecordsPerFile", 100000 // slots
    ).parquet(str(wide / "corpus_lines.parquet"))
    files = read_raw(spark, str(wide), "corpus_lines", spread=False).rdd.getNumPartitions()
    if files * 4 > slots:
        assert read_raw(spark, str(wide), "corpus_lines").rdd.getNumPartitions() == files
