"""End-to-end tests of the cleaning, publishing, enrichment and report jobs on text file input."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from covermill.formats import JSON_LINES, delimited_format
from covermill.plans.enrichment.age_reports import (
    build_report_from_enriched,
    build_report_from_files,
)
from covermill.plans.enrichment.enrich import enrich_and_store
from covermill.plans.extracts import recovery
from covermill.plans.extracts.cleaning import (
    RECORD_TEXT_FORMAT,
    UnloadableFileError,
    clean_and_merge,
    read_merged,
)
from covermill.plans.extracts.publishing import PublishingSummary, curate_and_publish
from covermill.schemas import EXTRACT_HEADER, EXTRACT_RECORD
from covermill.sources.tables import read_folder
from tests.deliveries import (
    ASH_RECORD,
    BIRCH_RECORD,
    EXTRACT1,
    EXTRACT2,
    FIRST,
    OAK_RECORD,
    EXPECTED_REPORT,
    RUN_TIME,
    SECOND,
)
from tests.helpers import assert_rows, data_files, write_text_file


def test_cleaning_accounts_for_every_line(spark, any_size, delivery, output):
    summary = clean_and_merge(spark, delivery.extracts, output, [FIRST, SECOND])

    assert summary.stage_counts == [
        {
            "feed": 1,
            "total_lines": 8,
            "after_header": 6,
            "non_empty": 5,
            "accepted": 3,
            "rejected": 2,
        },
        {
            "feed": 2,
            "total_lines": 4,
            "after_header": 3,
            "non_empty": 3,
            "accepted": 2,
            "rejected": 1,
        },
    ]
    assert (
        summary.merged_records,
        summary.distinct_records,
        summary.duplicate_records,
    ) == (5, 3, 2)
    assert (
        summary.written_records,
        summary.quarantined_lines,
        summary.slice_records,
    ) == (5, 3, {FIRST: 2, SECOND: 3})
    assert_rows(
        read_merged(spark, output),
        [BIRCH_RECORD, BIRCH_RECORD, OAK_RECORD, OAK_RECORD, ASH_RECORD],
    )
    assert_rows(
        read_folder(
            spark, f"{output}/slices/slice={SECOND}", EXTRACT_RECORD, RECORD_TEXT_FORMAT
        ),
        [OAK_RECORD, OAK_RECORD, ASH_RECORD],
    )
    assert_rows(
        recovery.read_quarantine(spark, f"{output}/quarantine").select(
            "feed", "raw_line", "reason"
        ),
        [
            (1, EXTRACT1[4], "bad_arity"),
            (1, EXTRACT1[7], "bad_arity"),
            (2, EXTRACT2[2], "missing_key"),
        ],
    )


def test_cleaning_deduplicates_and_strict_failure_preserves_output(
    spark, delivery, output
):
    summary = clean_and_merge(
        spark, delivery.extracts, output, drop_duplicates=True, strict=True
    )
    assert (summary.merged_records, summary.written_records) == (5, 3)

    write_text_file(
        Path(delivery.extracts[2], "second.txt"), [EXTRACT_HEADER, "7,7,too short"]
    )
    with pytest.raises(UnloadableFileError, match="second.txt"):
        clean_and_merge(spark, delivery.extracts, output, strict=True)
    assert_rows(read_merged(spark, output), [BIRCH_RECORD, OAK_RECORD, ASH_RECORD])


def test_quarantined_lines_are_recovered_or_exported_as_rejects(
    spark, delivery, output
):
    clean_and_merge(spark, delivery.extracts, output)
    summary = recovery.replay_quarantine(
        recovery.read_quarantine(spark, f"{output}/quarantine"), f"{output}/retried"
    )
    assert summary == recovery.RecoverySummary(
        recovered_records=1, still_rejected_lines=2
    )
    assert_rows(
        recovery.read_recovered(spark, f"{output}/retried").select(
            "issuerid", "networkname"
        ),
        [(13, "Elm_3")],
    )

    recovery.export_rejected_lines(
        recovery.read_quarantine(spark, f"{output}/retried/quarantine"),
        f"{output}/back",
    )
    (exported_file,) = data_files(f"{output}/back/feed=2/reason=missing_key")
    assert exported_file.read_text() == f"{EXTRACT2[2]}\n"


def test_publishing_overwrites_all_three_outputs_with_identical_rows(
    spark, delivery, output
):
    with_feed_dates = curate_and_publish(
        spark, delivery.extracts, output, "curated", RUN_TIME, feed_dates=True
    )
    assert with_feed_dates == PublishingSummary(rows_read=9, rows_published=4)
    summary = curate_and_publish(
        spark, delivery.extracts, output, "curated", RUN_TIME, single_file=True
    )
    assert summary == PublishingSummary(rows_read=9, rows_published=2)

    audit_values = RUN_TIME.date(), RUN_TIME
    expected = [
        (
            12,
            12,
            "12 12",
            SECOND,
            "BB",
            "DIRECT",
            "OakNet 1",
            "https://b.example",
            "702",
            "Individual",
            *audit_values,
        ),
        (
            13,
            13,
            "13 13",
            FIRST,
            "AA",
            "DIRECT",
            "Elm3",
            "ftp://c.example",
            "703",
            "Small Group",
            *audit_values,
        ),
    ]
    curated_df = spark.table("curated")
    assert_rows(curated_df, expected)
    assert_rows(
        read_folder(spark, f"{output}/json", curated_df.schema, JSON_LINES), expected
    )
    assert_rows(
        read_folder(
            spark, f"{output}/delimited", curated_df.schema, delimited_format("~")
        ),
        expected,
    )
    assert len(data_files(f"{output}/delimited")) == 1


def test_enrichment_keeps_incomplete_rows_and_registers_input_views(
    spark, delivery, output
):
    assert (
        enrich_and_store(
            spark, delivery.extracts, delivery.mixed, output, RUN_TIME, compress=False
        )
        == 4
    )

    birch_row = ("11 11", 10, "Birch Dental", "http", "Aland", "55")
    other_rows = [
        ("13 13", 10, "Elm3", "noprotocal", "Aland", "34"),
        ("5 50", None, "Ash A", "http", "Bland", "55"),
    ]
    columns = [
        "issueridcomposite",
        "mth",
        "cleannetworkname",
        "protocal",
        "statedesc",
        "age",
    ]
    assert_rows(
        spark.read.parquet(output).select(*columns), [birch_row, birch_row, *other_rows]
    )
    assert (
        pq.read_metadata(data_files(output)[-1]).row_group(0).column(0).compression
        == "UNCOMPRESSED"
    )

    sql = """
        SELECT clean_name(networkname), statedesc, lastname
        FROM extract_records JOIN delivered_states ON stcd = statecode JOIN delivered_customers USING (custnum)
        WHERE profession = 'Baker'
    """
    assert_rows(spark.sql(sql), [("Elm3", "Aland", "Oz")])


def test_report_from_files_matches_report_from_enriched_rows(spark, delivery, output):
    assert_rows(
        build_report_from_files(spark, delivery.extracts, delivery.mixed),
        EXPECTED_REPORT,
    )
    enrich_and_store(spark, delivery.extracts, delivery.mixed, output, RUN_TIME)
    assert_rows(build_report_from_enriched(spark.read.parquet(output)), EXPECTED_REPORT)
