"""Nightly pipeline that runs all five jobs from one entry point and can resume after a failure."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from covermill import filesystem
from covermill.formats import JSON_LINES
from covermill.plans import defaults
from covermill.plans.enrichment.age_reports import build_report_from_enriched
from covermill.plans.enrichment.enrich import enrich_and_store
from covermill.plans.extracts.cleaning import clean_and_merge
from covermill.plans.extracts.feeds import FeedLocations, get_archive_locations
from covermill.plans.extracts.publishing import curate_and_publish
from covermill.session import run_concurrently
from covermill.sinks.database import Database
from covermill.sinks.files import replace_folder
from covermill.sources.lines import stream_lines
from covermill.sources.tables import read_folder, table_path
from covermill.streaming.chat_batches import KeywordsPerBatch, LatestBatchKeywords
from covermill.workspace import new_output_folder, scratch_scope

log = logging.getLogger(__name__)

# Row counts keyed by output: a path relative to the run's output directory, or "database:<table>".
Outputs = dict[str, int]


@dataclass(frozen=True)
class NightlyRun:
    """Input and output settings for a nightly run. ``run_time`` identifies the run; reuse it to resume."""

    extracts: FeedLocations
    mixed_files: str
    chats: str
    stop_words: str
    output: str
    run_time: datetime
    slice_dates: Sequence[date] = ()
    curated_table: str = "curated_records"
    token_table: str = "chat_tokens"
    report_table: str = "age_report"
    database: Database | None = None


def _run_clean_stage(spark: SparkSession, run: NightlyRun) -> Outputs:
    summary = clean_and_merge(
        spark, run.extracts, f"{run.output}/cleaned", run.slice_dates
    )
    slices = {
        f"cleaned/slices/slice={day}": count
        for day, count in summary.slice_records.items()
    }
    return {
        "cleaned/merged": summary.written_records,
        "cleaned/quarantine": summary.quarantined_lines,
        **slices,
    }


def _run_publish_stage(spark: SparkSession, run: NightlyRun) -> Outputs:
    summary = curate_and_publish(
        spark, run.extracts, f"{run.output}/curated", run.curated_table, run.run_time
    )
    return dict.fromkeys(
        ["curated/table", "curated/json", "curated/delimited"], summary.rows_published
    )


def _run_enrich_stage(spark: SparkSession, run: NightlyRun) -> Outputs:
    return {
        "enriched": enrich_and_store(
            spark, run.extracts, run.mixed_files, f"{run.output}/enriched", run.run_time
        )
    }


def _run_report_stage(spark: SparkSession, run: NightlyRun) -> Outputs:
    report_df = build_report_from_enriched(spark.read.parquet(f"{run.output}/enriched"))
    outputs = {"age_report": replace_folder(report_df, f"{run.output}/age_report")}
    if run.database:
        outputs[f"database:{run.report_table}"] = run.database.replace_table(
            report_df, run.report_table
        )
    return outputs


def _run_chat_stage(spark: SparkSession, run: NightlyRun) -> Outputs:
    """Publish the latest batch as the streaming job does, and store keywords for every batch in the backlog."""
    latest_job = LatestBatchKeywords(
        spark, f"{run.output}/chat", run.stop_words, run.token_table, every_batch=False
    )
    per_batch_job = KeywordsPerBatch(
        spark, f"{run.output}/chat_batches", run.stop_words
    )
    latest_keywords_df, all_keywords_df = run_concurrently(
        spark,
        *(
            partial(job.catch_up, stream_lines(spark, run.chats))
            for job in (latest_job, per_batch_job)
        ),
    )
    outputs = {
        "chat/keywords": latest_keywords_df,
        "chat/tokens": latest_job.tokens(),
        "chat/quarantine": latest_job.quarantine.read(),
        "chat_batches/results": all_keywords_df,
    }
    return dict(
        zip(outputs, run_concurrently(spark, *(df.count for df in outputs.values())))
    )


STAGES: dict[str, Callable[[SparkSession, NightlyRun], Outputs]] = {
    "clean": _run_clean_stage,
    "publish": _run_publish_stage,
    "enrich": _run_enrich_stage,
    "report": _run_report_stage,
    "chat": _run_chat_stage,
}

# Stages within a chain run sequentially; the chains run concurrently.
_STAGE_CHAINS = [["clean"], ["publish"], ["enrich", "report"], ["chat"]]


def _run_chain(
    spark: SparkSession, run: NightlyRun, stages: Sequence[str], manifest: str
) -> None:
    for stage in stages:
        marker_path = f"{manifest}/{stage}.json"
        if filesystem.read_metadata_file(spark, marker_path):
            log.info("stage %s is done already", stage)
            continue
        with scratch_scope():
            outputs = STAGES[stage](spark, run)
        entries = (
            {"stage": stage, "output": output, "row_count": count}
            for output, count in outputs.items()
        )
        filesystem.write_metadata_file(
            spark, marker_path, "\n".join(map(json.dumps, entries))
        )
        log.info("stage %s wrote %s", stage, outputs)


def run_nightly(spark: SparkSession, run: NightlyRun) -> DataFrame:
    """Run all incomplete stages and return every ``output`` with its ``row_count``.

    Only the report depends on another stage, so a failure does not block the rest. Each completed stage
    writes a completion marker under ``manifest`` and is skipped when the run is restarted.
    """
    manifest = f"{run.output}/manifest/{run.run_time:%Y%m%dT%H%M%S}"
    log.info("nightly run of %s", run.run_time.isoformat())
    run_concurrently(
        spark,
        *(partial(_run_chain, spark, run, chain, manifest) for chain in _STAGE_CHAINS),
    )
    return read_folder(
        spark, manifest, "stage string, output string, row_count bigint", JSON_LINES
    )


def nightly_full_run(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    run_time: datetime = defaults.RUN_TIME,
) -> DataFrame:
    """Run all five jobs on the archived deliveries and return the run manifest.

    Returns one row per output. Pass the ``output`` and ``run_time`` of a failed run to resume it.
    """
    run = NightlyRun(
        extracts=get_archive_locations(tables_dir),
        mixed_files=table_path(tables_dir, "cust_state_lines"),
        chats=table_path(tables_dir, "chat_lines"),
        stop_words=table_path(tables_dir, "stop_words"),
        output=output or new_output_folder(spark, "nightly"),
        run_time=run_time,
        slice_dates=defaults.BUSINESS_DATES,
        curated_table="nightly_curated_records",
        token_table="nightly_chat_tokens",
        report_table="nightly_age_report",
        database=Database.from_session(spark),
    )
    return run_nightly(spark, run)
