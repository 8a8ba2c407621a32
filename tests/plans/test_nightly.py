from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from covermill.plans.nightly import NightlyRun, run_nightly
from tests.deliveries import FIRST, EXPECTED_REPORT, RUN_TIME
from tests.helpers import (
    ARRIVAL_TIME,
    assert_rows,
    data_files,
    write_text_file,
    embedded_database,
    rows,
)

EXPECTED_ROW_COUNTS = {
    "cleaned/merged": 5,
    "cleaned/quarantine": 3,
    f"cleaned/slices/slice={FIRST}": 2,
    "curated/table": 2,
    "curated/json": 2,
    "curated/delimited": 2,
    "enriched": 4,
    "age_report": 3,
    "database:nightly": 3,
    "chat/keywords": 1,
    "chat/tokens": 6,
    "chat/quarantine": 2,
    "chat_batches/results": 1,
}


def _run_and_get_row_counts(spark, run):
    return dict(rows(run_nightly(spark, run).select("output", "row_count")))


def test_failed_run_resumes_and_next_run_recomputes_outputs(spark, delivery, output):
    sources = delivery.extracts, delivery.mixed, delivery.chats, delivery.stop_words
    run = NightlyRun(
        *sources,
        output,
        RUN_TIME,
        [FIRST],
        report_table="nightly",
        database=embedded_database(),
    )

    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_nightly(spark, replace(run, mixed_files=f"{delivery.mixed}/missing"))
    cleaned_files = data_files(f"{output}/cleaned")
    assert cleaned_files and not data_files(f"{output}/age_report")

    assert _run_and_get_row_counts(spark, run) == EXPECTED_ROW_COUNTS
    assert data_files(f"{output}/cleaned") == cleaned_files
    assert_rows(run.database.read_table(spark, "nightly"), EXPECTED_REPORT)

    # The chat line is synthetic.
    write_text_file(
        Path(delivery.chats, "second.txt"),
        ["3~late payment~c"],
        ARRIVAL_TIME + timedelta(days=1),
    )
    next_run = replace(run, run_time=RUN_TIME + timedelta(days=1))
    assert _run_and_get_row_counts(spark, next_run) == EXPECTED_ROW_COUNTS | {
        "chat/keywords": 0,
        "chat/tokens": 2,
    }
    assert data_files(f"{output}/cleaned") != cleaned_files
