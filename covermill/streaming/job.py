"""Base classes for streaming jobs with a job directory, a checkpoint and an idempotent sink."""

from __future__ import annotations

import json
import logging
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from covermill import filesystem
from covermill.session import default_settings
from covermill.sinks.files import replace_partitions
from covermill.sources.tables import read_if_exists, list_existing_partitions
from covermill.streaming.logs import PeriodLog, repartition_by_period
from covermill.workspace import scratch_scope

log = logging.getLogger(__name__)

_A_CENTURY, _POLL_SECONDS = 36_500 * 86_400, 0.02


@dataclass(frozen=True)
class StreamJob(ABC):
    """A Structured Streaming query that stores its checkpoint and outputs under one ``folder``.

    A job restarted on the same directory resumes from its checkpoint and reads only unprocessed files.
    """

    spark: SparkSession
    folder: str

    output_mode: ClassVar[str] = "append"
    # Fields that determine the stored state and must not change between runs on the same directory.
    fixed_fields: ClassVar[tuple[str, ...]] = ()
    # Default Spark configuration for the query. Values set on the session take precedence.
    settings: ClassVar[Mapping[str, str]] = {}

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of the prepared stream. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output."""

    def start(self, stream: DataFrame, every: int | None = None) -> StreamingQuery:
        """Start the query with a trigger interval of ``every`` seconds, or with ``availableNow`` if unset."""
        self._claim_folder()
        trigger = (
            {"processingTime": f"{every} seconds"} if every else {"availableNow": True}
        )
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        with default_settings(self.spark, self.settings):
            return writer.foreachBatch(self._run_batch).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )

    def advance(self, stream: DataFrame) -> None:
        """Process and commit one micro-batch if new files are available, then stop."""
        query = self.start(stream, every=_A_CENTURY)
        try:
            while not query.awaitTermination(_POLL_SECONDS):
                if query.status["message"].startswith("Waiting"):
                    break
        finally:
            query.stop()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available files, stop, and return the :meth:`result`."""
        self.start(stream).awaitTermination()
        return self.result()

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.process(batch, batch_id)
        log.info("%s applied micro-batch %d", type(self).__name__, batch_id)

    def _claim_folder(self) -> None:
        config_path = f"{self.folder}/job.json"
        current_config = json.dumps(
            {"job": type(self).__name__}
            | {name: getattr(self, name) for name in self.fixed_fields}
        )
        stored_config = filesystem.read_metadata_file(self.spark, config_path)
        if stored_config is None:
            filesystem.write_metadata_file(self.spark, config_path, current_config)
        elif stored_config != current_config:
            raise ValueError(
                f"{self.folder} was filled by {stored_config} and cannot be continued by {current_config}"
            )


@dataclass(frozen=True)
class PeriodJob(StreamJob):
    """A job whose result for each time period depends only on the rows assigned to that period.

    Each micro-batch logs its contributions by period, and only the affected periods are recomputed
    from the log. There is no watermark, so late rows are never dropped. No state accumulates in
    memory, and the work per micro-batch does not grow with the history.
    """

    # DDL schemas of the contributions and the results, both excluding ``period``.
    log_schema: ClassVar[str]
    result_schema: ClassVar[str]

    def contribute(self, batch: DataFrame) -> DataFrame:
        """Reduce a micro-batch to the rows to log for each ``period``."""
        return batch

    @abstractmethod
    def summarize(self, contributions: DataFrame) -> DataFrame:
        """Compute the result rows, including ``period``, from all contributions to the affected periods."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        contribution_log = PeriodLog(
            self.spark, f"{self.folder}/contributions", self.log_schema
        )
        if periods := contribution_log.append(self.contribute(batch), batch_id):
            results_path = f"{self.folder}/results"
            stale_periods = list_existing_partitions(
                self.spark, results_path, "period", periods
            )
            replace_partitions(
                repartition_by_period(self.summarize(contribution_log.read(periods))),
                results_path,
                "period",
                stale_periods,
            )

    def result(self) -> DataFrame:
        return read_if_exists(
            self.spark, f"{self.folder}/results", self.result_schema
        ).drop("period")


def run_jobs(
    job_streams: Iterable[tuple[StreamJob, DataFrame]], every: int | None = None
) -> None:
    """Run jobs concurrently on their streams until all terminate. If one fails, the others are stopped."""
    with ExitStack() as cleanup:
        active_queries = []
        for job, stream in job_streams:
            active_queries.append(job.start(stream, every))
            cleanup.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
