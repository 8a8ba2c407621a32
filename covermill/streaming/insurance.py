"""Streaming jobs for insurance extracts and records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.operators.joins import lookup_join
from covermill.plans.enrichment.age_reports import (
    AGE_TOTALS,
    REPORT_KEY,
    REPORT_SCHEMA,
    compute_age_totals,
    build_numbered_report,
)
from covermill.plans.extracts.feeds import (
    select_accepted_records,
    validate_feeds,
    rejected_lines,
)
from covermill.plans.extracts.recovery import QUARANTINE_SCHEMA
from covermill.schemas import EXTRACT_RECORD
from covermill.session import run_concurrently
from covermill.sinks.files import replace_folder
from covermill.sizing import is_small
from covermill.sources.lines import with_line_ids
from covermill.sources.tables import read_folder, read_if_exists
from covermill.streaming.job import StreamJob
from covermill.streaming.logs import BatchLog
from covermill.workspace import materialize


@dataclass(frozen=True)
class ExtractLoad(StreamJob):
    """Incrementally load one feed's files, each exactly once, into ``records`` and ``quarantine``.

    All feeds share these two tables under ``output``. A file's header is looked up within its micro-batch,
    so the stream must deliver whole files, as ``stream_lines`` does. When streaming an ``archive`` that spreads
    a file's lines across part files, the whole file is read from the archive when its first line arrives.
    """

    output: str
    feed: int
    archive: DataFrame | None = None

    fixed_fields = ("feed",)

    @classmethod
    def into(
        cls,
        spark: SparkSession,
        output: str,
        feed: int,
        archive: DataFrame | None = None,
    ) -> ExtractLoad:
        """Create the job for one feed, with its checkpoint stored alongside the shared tables."""
        return cls(spark, f"{output}/feed{feed}", output, feed, archive)

    @property
    def quarantine(self) -> BatchLog:
        return BatchLog(
            self.spark,
            f"{self.output}/quarantine",
            QUARANTINE_SCHEMA,
            writer=f"feed{self.feed}",
        )

    @property
    def _records(self) -> BatchLog:
        schema = f"feed int, file_name string, line_id bigint, {EXTRACT_RECORD.toDDL()}"
        return BatchLog(
            self.spark, f"{self.output}/records", schema, writer=f"feed{self.feed}"
        )

    def _whole_files(self, batch: DataFrame) -> DataFrame:
        if self.archive is None:
            return with_line_ids(batch)
        first_lines = self.archive.groupBy("file_name").agg(
            F.min("line_id").alias("line_id")
        )
        new_files = materialize(
            lookup_join(
                batch.select("line_id", "file_name"),
                first_lines,
                ["line_id"],
                "left_semi",
            )
        )
        return lookup_join(self.archive, new_files, ["file_name"], "left_semi")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        validated_lines = validate_feeds({self.feed: self._whole_files(batch)})
        run_concurrently(
            self.spark,
            lambda: self._records.append(
                select_accepted_records(
                    validated_lines, "feed", "file_name", "line_id"
                ),
                batch_id,
            ),
            lambda: self.quarantine.append(rejected_lines(validated_lines), batch_id),
        )

    def result(self) -> DataFrame:
        """Return the records from all feeds loaded into this output."""
        return self._records.read()


@dataclass(frozen=True)
class LiveAgeReport(StreamJob):
    """Incrementally update the numbered age report from a stream of stored records.

    Each micro-batch is aggregated as in the batch job, including its handling of hot customer keys, and added
    to running totals at the report's grain. The totals alternate between two directories, so a retried
    micro-batch reads the totals from before its first attempt.
    """

    states: DataFrame
    customers: DataFrame

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("statecode", "custnum", "networkurl")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        customers = self.customers
        if is_small(batch) and not is_small(customers):
            # Pre-filter with a semi join to avoid shuffling the full customer table for a small batch.
            customers = lookup_join(customers, batch, ["custnum"], "left_semi")
        totals = compute_age_totals(batch, self.states, customers)
        if batch_id > 0:
            combined_totals = totals.unionByName(
                read_folder(self.spark, self._totals_after(batch_id - 1), totals.schema)
            )
            totals = combined_totals.groupBy(*REPORT_KEY).agg(
                *(F.sum(name).alias(name) for name in AGE_TOTALS)
            )
        replace_folder(totals, self._totals_after(batch_id))
        report = build_numbered_report(
            read_folder(self.spark, self._totals_after(batch_id), totals.schema)
        )
        replace_folder(report, f"{self.folder}/report")

    def _totals_after(self, batch_id: int) -> str:
        return f"{self.folder}/totals_{'odd' if batch_id % 2 else 'even'}"

    def result(self) -> DataFrame:
        return read_if_exists(self.spark, f"{self.folder}/report", REPORT_SCHEMA)
