"""Test that jobs produce the same results from raw text files as from the line archive tables."""

from __future__ import annotations

import pytest

from covermill.plans import defaults
from covermill.plans.customers.equivalent_sql import CUSTOMER_HISTORY
from covermill.plans.customers.maintenance import customer_versions
from covermill.plans.customers.mixed_files import select_customers, read_mixed_files
from covermill.plans.enrichment.age_reports import build_report_from_files
from covermill.plans.enrichment.enrich import enrich_and_store
from covermill.plans.enrichment.equivalent_sql import (
    AGE_PROFESSION_REPORT,
    INSURANCE_ENRICH_STORE,
)
from covermill.plans.extracts.cleaning import clean_and_merge, read_merged
from covermill.plans.extracts.equivalent_sql import (
    EXTRACT_CLEAN_MERGE,
    INSURANCE_CURATE_PUBLISH,
)
from covermill.plans.extracts.publishing import curate_and_publish
from covermill.sources.lines import stream_lines
from covermill.streaming.chat_batches import KeywordsPerBatch
from covermill.streaming.equivalent_sql import CHAT_KEYWORDS_PER_BATCH
from tests.deliveries import Delivery
from tests.helpers import (
    assert_matches_sql,
    write_text_file,
    sample_tables,
    session_settings,
    sql_rows,
)


@pytest.fixture(scope="module")
def tables():
    return sample_tables("sf0.01")


@pytest.fixture(scope="module")
def files(spark, tables, tmp_path_factory):
    """Write the sample archives as text files and configure Spark to read each in multiple splits."""
    folder = tmp_path_factory.mktemp("files")
    for table in ("extract1_lines", "extract2_lines", "cust_state_lines", "chat_lines"):
        sql = f"SELECT file_name, list(raw_line ORDER BY line_id), min(arrived_at) FROM {table} GROUP BY 1"
        for file_name, lines, arrived_at in sql_rows(sql, tables):
            write_text_file(folder / table / file_name, lines, arrived_at)
    stop_words_path = write_text_file(
        folder / "stop_words", [word for (word,) in sql_rows("FROM stop_words", tables)]
    )
    extract_paths = {feed: f"{folder}/extract{feed}_lines" for feed in (1, 2)}
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
        yield Delivery(
            extract_paths,
            f"{folder}/cust_state_lines",
            f"{folder}/chat_lines",
            stop_words_path,
        )


def test_cleaning(spark, tables, files, output):
    clean_and_merge(spark, files.extracts, output)
    assert_matches_sql(read_merged(spark, output), EXTRACT_CLEAN_MERGE, tables)


def test_publishing(spark, tables, files, output):
    curate_and_publish(spark, files.extracts, output, "from_text", defaults.RUN_TIME)
    assert_matches_sql(spark.table("from_text"), INSURANCE_CURATE_PUBLISH, tables)


def test_enrichment_and_report(spark, tables, files, output):
    enrich_and_store(spark, files.extracts, files.mixed, output, defaults.RUN_TIME)
    assert_matches_sql(spark.read.parquet(output), INSURANCE_ENRICH_STORE, tables)
    assert_matches_sql(
        build_report_from_files(spark, files.extracts, files.mixed),
        AGE_PROFESSION_REPORT,
        tables,
    )


def test_customer_history(spark, tables, files):
    assert_matches_sql(
        customer_versions(select_customers(read_mixed_files(spark, files.mixed))),
        CUSTOMER_HISTORY,
        tables,
    )


def test_chat_batches(spark, tables, files, output):
    keywords_df = KeywordsPerBatch(spark, output, files.stop_words).catch_up(
        stream_lines(spark, files.chats)
    )
    assert_matches_sql(keywords_df, CHAT_KEYWORDS_PER_BATCH, tables)
