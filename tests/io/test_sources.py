from __future__ import annotations

from datetime import datetime

from pyspark.sql.functions import spark_partition_id

from covermill.operators.validation import data_lines
from covermill.sources.lines import read_csv_cells, read_lines, read_stop_words
from covermill.sources.tables import read_if_exists, read_partitions
from tests.helpers import assert_rows, write_text_file, session_settings


def test_read_lines_preserves_order_across_file_splits(spark, tmp_path):
    lines = ["head", *(f"line {index}" for index in range(2_000)), "", "head"]
    path = write_text_file(tmp_path / "big.txt", lines)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = read_lines(spark, path)
        assert lines_df.select(spark_partition_id()).distinct().count() > 5
        assert_rows(lines_df.select("line_id", "raw_line"), enumerate(lines, start=1))
        assert data_lines(lines_df, "another head").count() == 2_000


def test_read_lines_includes_source_file_and_utc_arrival_time(spark, tmp_path):
    arrival_time = datetime(2019, 10, 3, 23, 30)
    write_text_file(tmp_path / "a.txt", ["x"], arrival_time)
    write_text_file(tmp_path / "b.log", ["y"])
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        lines_df = read_lines(spark, f"{tmp_path}/*.txt").drop("line_id")
        assert_rows(lines_df, [(f"file:{tmp_path}/a.txt", arrival_time, "x")])


def test_csv_cells_match_between_text_and_parquet_archive(spark, tmp_path):
    write_text_file(
        tmp_path / "text" / "a.csv",
        ["a,b", '1,"x,y", z ,extra', "", "  ", "a,b", ',"",3', "#4"],
    )
    write_text_file(tmp_path / "text" / "b.csv", ["a,b,c", "5" + "," * 50_000])
    read_lines(spark, f"{tmp_path}/text").write.parquet(f"{tmp_path}/archive.parquet")
    expected = [
        ("1", "x,y", " z "),
        ("a", "b", None),
        (None, None, "3"),
        ("#4", None, None),
        ("5", None, None),
    ]
    for location in ("text", "archive.parquet"):
        assert_rows(
            read_csv_cells(spark, f"{tmp_path}/{location}", "abc", header=True).drop(
                "line_id"
            ),
            expected,
        )


def test_blank_first_line_and_unclosed_quote_parse_identically_from_text_and_archive(
    spark, tmp_path
):
    write_text_file(tmp_path / "text" / "a.csv", ["", "1,first,x", '2,"open,8'])
    write_text_file(tmp_path / "text" / "b.csv", ["head", "3,other,y"])
    read_lines(spark, f"{tmp_path}/text").write.parquet(f"{tmp_path}/archive.parquet")
    expected = [(2, "1", "first", "x"), (3, "2", '"open', "8"), (2, "3", "other", "y")]
    for location in ("text", "archive.parquet"):
        assert_rows(
            read_csv_cells(spark, f"{tmp_path}/{location}", "abc", header=True),
            expected,
        )


def test_stop_words_are_read_verbatim(spark, tmp_path):
    assert_rows(
        read_stop_words(spark, write_text_file(tmp_path / "stop", ["The", "a ", ""])),
        [("The",), ("a ",), ("",)],
    )


def test_missing_directories_and_partitions_return_no_rows(spark, tmp_path):
    path = f"{tmp_path}/table"
    schema = "id bigint, part bigint"
    assert_rows(read_if_exists(spark, path, schema), [])
    assert_rows(read_partitions(spark, path, schema, "part", [1]), [])
    spark.range(3).selectExpr("id", "id AS part").write.parquet(
        path, partitionBy="part"
    )
    assert_rows(read_partitions(spark, path, schema, "part", [1, 1, 7]), [(1, 1)])
