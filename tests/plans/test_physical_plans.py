"""Test the physical plan and file layout properties that keep jobs fast on large tables."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from covermill.named_queries import named_queries
from tests.helpers import data_files, physical_plan, sample_tables, session_settings


def _get_query_plan(spark, name):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        return physical_plan(named_queries()[name](spark, sample_tables("sf0.001")))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("chat_token_arrays", 0),
        ("mixed_route_comparison", 0),
        ("enrich_keep_unmatched", 0),
        ("latest_records_preview", 0),
        ("null_drop_audit", 1),
        ("record_dedup", 1),
        ("slice_day_changes", 1),
        ("approx_customers_per_issuer", 1),
        ("duplicate_audit", 2),
    ],
)
def test_plan_has_expected_shuffle_count(spark, name, shuffles):
    assert len(re.findall(r"\bExchange ", _get_query_plan(spark, name))) == shuffles


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("age_report_subtotals", {"statecode", "networkurl", "custnum"}),
        ("late_record_audit", {"businessdate", "sourcename", "loaded_at"}),
        ("approx_customers_per_issuer", {"issuerid", "custnum"}),
        ("conflicting_customers", {"custnum"}),
        ("sql_network_name_variants", {"networkname"}),
    ],
)
def test_records_are_scanned_once_with_column_pruning(spark, name, columns):
    (read_schema,) = re.findall(
        r"insurance_records.*ReadSchema: struct<(.*)>", _get_query_plan(spark, name)
    )
    assert set(re.findall(r"(\w+):", read_schema)) == columns


def test_date_filter_is_pushed_down(spark):
    assert re.search(
        r"PushedFilters: \[[^]]*In\(businessdate",
        _get_query_plan(spark, "slice_day_changes"),
    )


def test_large_table_preview_pushes_down_min_date_filter(spark, nothing_is_small):
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThanOrEqual\(businessdate",
        _get_query_plan(spark, "latest_records_preview"),
    )


def test_ordered_tokens_are_globally_sorted_across_files(
    spark, fixed_partitions, output
):
    count = named_queries()["chat_tokens_ordered"](
        spark, sample_tables("sf0.001"), output
    ).count()
    seq_nums_by_file = [
        pq.read_table(file)["seq_num"].to_pylist() for file in data_files(output)
    ]
    assert len(seq_nums_by_file) > 1 and sum(seq_nums_by_file, []) == list(
        range(1, count + 1)
    )
