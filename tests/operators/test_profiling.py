from __future__ import annotations

from pyspark.sql.functions import spark_partition_id

from covermill.operators import dedup, profiling
from tests.helpers import assert_rows, frame, lines_frame, rows

PAIRS = [("x", "1"), ("x", "1"), ("x", None), ("x", None), (" x", ""), (None, None)]


def test_null_profile_distinguishes_single_column_from_multi_column_nulls(spark):
    profile = profiling.null_profile(
        frame(spark, "a string, b string", PAIRS), ["a", "b"]
    )
    assert_rows(profile, [("a", 1, 0, 6, 3), ("b", 3, 2, 6, 3)])


def test_text_profile_excludes_nulls_from_most_frequent_value(spark):
    profile = profiling.text_profile(
        frame(spark, "a string, b string", PAIRS), ["a", "b"]
    )
    assert_rows(profile, [("a", 1, 0, 1, 2, 2, "x", 4), ("b", 3, 1, 0, 2, 1, "1", 2)])


def test_count_duplicates_counts_extra_copies_and_treats_nulls_as_equal(spark):
    assert_rows(
        dedup.count_duplicates(frame(spark, "a string, b string", PAIRS), ["a", "b"]),
        [(6, 4, 2, 2)],
    )


def test_partition_profile_matches_actual_repartition(spark):
    df = spark.range(3_000).selectExpr(
        "id", "if(id % 3 = 0, NULL, string(id)) AS skewed"
    )
    expected = [
        (key, partition, count, count / 600)
        for key in df.columns
        for partition, count in rows(
            df.repartition(5, key).groupBy(spark_partition_id()).count()
        )
    ]
    assert_rows(profiling.partition_profile(df, df.columns, 5), expected)


def test_histogram_percentiles_use_nearest_rank(spark):
    histogram = frame(
        spark,
        "key int, value int, n int",
        [(1, 10, 50), (1, 20, 49), (1, 30, 1), (1, None, 900)],
    )
    percentiles = {"p50": 50, "p51": 51, "p99": 99, "p100": 100}
    assert_rows(
        profiling.histogram_percentiles(histogram, ["key"], "value", "n", percentiles),
        [(1, 10, 20, 20, 30)],
    )


def test_file_digests_match_only_for_same_lines_in_same_order(spark, any_size):
    files = {
        "a": ["x", "y"],
        "copy": ["x", "y"],
        "swapped": ["y", "x"],
        "longer": ["x", "y", ""],
        "glued": ["xy"],
    }
    digests = dict(
        rows(profiling.file_digests(lines_frame(spark, files), ["file_name"]))
    )
    assert digests["a"] == digests["copy"] and len(set(digests.values())) == 4
