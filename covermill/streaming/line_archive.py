"""Ingest text files into a line archive that the named queries can read."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from covermill import filesystem
from covermill.operators.ranking import add_row_numbers, sort_and_checkpoint
from covermill.schemas import LINES
from covermill.sources.lines import with_line_ids
from covermill.sources.tables import table_path
from covermill.streaming.job import StreamJob
from covermill.streaming.logs import BatchLog


@dataclass(frozen=True)
class LineArchive(StreamJob):
    """Append each incoming file exactly once to the archive at ``path``. This job must be its only writer.

    Line IDs increase in arrival order, so a higher ID indicates a more recent version of the same record.
    """

    path: str

    @classmethod
    def into(cls, spark: SparkSession, tables_dir: str, table_name: str) -> LineArchive:
        """Create the job for a stored line table, with its checkpoint stored alongside that table."""
        return cls(
            spark,
            f"{tables_dir}/{table_name}.progress",
            table_path(tables_dir, table_name),
        )

    @property
    def _lines(self) -> BatchLog:
        return BatchLog(self.spark, self.path, LINES.toDDL())

    def _highest_id_before(self, batch_id: int) -> int:
        """Return the max line ID before this micro-batch, saved ahead of the write so a retry assigns the same IDs."""
        metadata_path = f"{self.folder}/highest_ids/{batch_id}"
        if not (max_id := filesystem.read_metadata_file(self.spark, metadata_path)):
            filesystem.write_metadata_file(
                self.spark,
                metadata_path,
                max_id := str(self.result().agg(F.max("line_id")).first()[0] or 0),
            )
        return int(max_id)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        id_offset = self._highest_id_before(batch_id)
        numbered_lines = add_row_numbers(
            sort_and_checkpoint(
                with_line_ids(batch), ["arrived_at", "file_name", "line_id"]
            ),
            "line_id",
        )
        self._lines.append(
            numbered_lines.withColumn("line_id", col("line_id") + id_offset), batch_id
        )
        filesystem.write_metadata_file(
            self.spark,
            f"{self.folder}/highest_ids/{batch_id + 1}",
            str(id_offset + numbered_lines.count()),
        )

    def result(self) -> DataFrame:
        return self._lines.read()
