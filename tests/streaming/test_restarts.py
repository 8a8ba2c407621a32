"""However a stream is cut, stopped and retried, a job ends with the result of the batch SQL.

Each job gets the awkward tables in three instalments and in no order of time. After the second, it
is made to forget that it finished, as if it had died just before recording that.
"""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.functions import monotonically_increasing_id, pmod, xxhash64

from covermill.functions.times import DAY
from covermill.sources.tables import read_table, stream_files, stream_table, table_path
from covermill.streaming import (
    chat_batches,
    chat_lines,
    chat_messages,
    equivalent_sql,
    insurance,
    queries,
)
from tests.helpers import assert_matches_sql, started_ahead


def stream_incrementally(archive, folder, count, keep_together):
    """Yield a stream of the archive's rows so many times, each time with more files to read."""
    dealer = xxhash64(keep_together) if keep_together else monotonically_increasing_id()
    archive.withColumn("part", pmod(dealer, count)).write.parquet(
        f"{folder}/waiting", partitionBy="part"
    )
    for part in range(count):
        waiting = Path(folder, "waiting", f"part={part}")
        waiting.mkdir(exist_ok=True)
        waiting.rename(Path(folder, f"released_{part}"))
        yield stream_files(archive.sparkSession, f"{folder}/released_*", archive.schema)


@dataclass(frozen=True)
class RestartHarness:
    spark: SparkSession
    tables: str
    folder: str

    def job(self, job_type, *arguments):
        return job_type(self.spark, self.folder, *arguments)

    def with_stop_words(self, job_type, *arguments):
        return self.job(job_type, table_path(self.tables, "stop_words"), *arguments)

    def table(self, name):
        return read_table(self.spark, self.tables, name)

    def run(self, job, table, keep_together=None):
        streams = stream_incrementally(
            self.table(table), f"{self.folder}_{table}", 3, keep_together
        )
        for instalment, stream in enumerate(streams):
            job.catch_up(stream)
            if instalment == 1:
                records = list(Path(job.folder, "checkpoint", "commits").glob("*1*"))
                assert records
                for file in records:
                    file.unlink()
        return job.result()

    def expect(self, result, sql):
        return assert_matches_sql(result, sql, self.tables)


def latest_batch(trial):
    job = trial.with_stop_words(chat_batches.LatestBatchKeywords, "restarted_tokens")
    trial.expect(
        trial.run(job, "chat_lines"), equivalent_sql.CHAT_KEYWORDS_LATEST_BATCH
    )
    trial.expect(job.quarantine.read(), equivalent_sql.STREAM_CHAT_QUARANTINE)


def keywords_per_batch(trial):
    job = trial.with_stop_words(chat_batches.KeywordsPerBatch)
    trial.expect(trial.run(job, "chat_lines"), equivalent_sql.CHAT_KEYWORDS_PER_BATCH)


def saved_stop_lists(trial):
    job = trial.job(
        chat_batches.KeywordsPerBatchAsSaved,
        table_path(trial.tables, "stop_word_versions"),
    )
    trial.expect(trial.run(job, "chat_lines"), equivalent_sql.STREAM_STOP_LIST_REFRESH)


def batch_audit(trial):
    job = trial.with_stop_words(chat_batches.BatchAudit)
    trial.expect(trial.run(job, "chat_lines"), equivalent_sql.STREAM_BATCH_AUDIT)


def keyword_totals(trial):
    job = trial.with_stop_words(chat_lines.KeywordTotals)
    trial.expect(
        trial.run(job, "chat_lines"), equivalent_sql.CHAT_KEYWORD_TOTALS_RESTART
    )


def tokens(trial):
    job = trial.with_stop_words(chat_lines.ChatTokens)
    trial.expect(
        trial.run(job, "chat_lines").drop("file_name"),
        equivalent_sql.STREAM_CHAT_TOKENS,
    )


def intake(trial):
    job = trial.job(chat_lines.ChatIntake)
    valid = trial.run(job, "chat_lines").count()
    invalid = trial.expect(job.quarantine.read(), equivalent_sql.STREAM_CHAT_QUARANTINE)
    assert valid + invalid == trial.table("chat_lines").count()


def unique_messages(trial):
    trial.expect(
        trial.run(trial.job(chat_messages.UniqueMessages), "chat_messages"),
        equivalent_sql.STREAM_CHAT_DEDUP,
    )


def sessions(trial):
    trial.expect(
        trial.run(trial.job(chat_messages.ChatSessions), "chat_messages"),
        equivalent_sql.STREAM_CHAT_SESSIONS,
    )
    stored = trial.spark.read.parquet(f"{trial.folder}/results").drop("period")
    trial.expect(stored, equivalent_sql.STREAM_CHAT_SESSIONS)


def reply_waits(trial):
    trial.expect(
        trial.run(trial.job(chat_messages.ReplyWaits), "chat_messages"),
        equivalent_sql.STREAM_REPLY_WAIT,
    )


def sliding_keywords(trial):
    job = trial.with_stop_words(chat_messages.SlidingKeywords)
    trial.expect(
        trial.run(job, "chat_messages"), equivalent_sql.STREAM_SLIDING_KEYWORDS
    )


def age_report(trial):
    job = trial.job(
        insurance.LiveAgeReport,
        trial.table("state_names"),
        trial.table("policyholders"),
    )
    trial.expect(trial.run(job, "insurance_records"), equivalent_sql.STREAM_AGE_REPORT)


def extract_load(trial):
    for feed in (1, 2):
        records = trial.run(
            trial.job(insurance.ExtractLoad.into, feed),
            f"extract{feed}_lines",
            "file_name",
        )
    counts = (
        records.groupBy("feed", "file_name", "businessdate")
        .count()
        .withColumnRenamed("count", "records")
    )
    trial.expect(counts, equivalent_sql.EXTRACT_INCREMENTAL_LOAD)


SCENARIOS = [
    *(
        extract_load,
        sessions,
        reply_waits,
        sliding_keywords,
        unique_messages,
        age_report,
        latest_batch,
    ),
    *(
        keywords_per_batch,
        saved_stop_lists,
        batch_audit,
        keyword_totals,
        tokens,
        intake,
    ),
]


@pytest.fixture(scope="module")
def play(request, spark, awkward_tables, tmp_path_factory):
    folder = tmp_path_factory.mktemp("jobs")

    def run(scenario):
        scenario(RestartHarness(spark, awkward_tables, str(folder / scenario.__name__)))

    with started_ahead(request, run) as outcome:
        yield outcome


@pytest.mark.parametrize("scenario", SCENARIOS)
def test_stops_and_retries_change_no_result(play, scenario):
    play(scenario=scenario)


@pytest.fixture(scope="module")
def scattered_tables(spark, awkward_tables, tmp_path_factory):
    """The awkward tables in four files each, over which the lines of a delivered file are scattered."""
    folder = str(tmp_path_factory.mktemp("scattered"))
    for name in (
        "chat_lines",
        "chat_messages",
        "extract1_lines",
        "extract2_lines",
        "stop_words",
    ):
        read_table(spark, awkward_tables, name).repartition(4).write.parquet(
            table_path(folder, name)
        )
    return folder


@pytest.mark.parametrize(
    ("query", "job_type"),
    [
        (queries.chat_keyword_totals_restart, chat_lines.KeywordTotals),
        (queries.stream_chat_dedup, chat_messages.UniqueMessages),
        (queries.extract_incremental_load, insurance.ExtractLoad),
    ],
)
def test_a_replay_reads_its_table_in_place_and_resumes_after_a_crash(
    spark, awkward_tables, scattered_tables, output, monkeypatch, query, job_type
):
    process, applied, crashing = job_type.process, set(), True

    def watched(job, batch, batch_id):
        process(job, batch, batch_id)
        applied.add(batch_id)
        assert not (crashing and batch_id), "this micro-batch is meant to fail"

    monkeypatch.setattr(job_type, "process", watched)
    with pytest.raises(StreamingQueryException, match="meant to fail"):
        query(spark, scattered_tables, output)
    applied, crashing = set(), False
    sql = getattr(equivalent_sql, query.__name__.upper())
    assert assert_matches_sql(
        query(spark, scattered_tables, output), sql, awkward_tables
    )
    assert applied == {1}
    files_read = [
        line
        for log in Path(output).rglob("sources/0/[01]")
        for line in log.read_text().splitlines()[1:]
    ]
    assert files_read and all(scattered_tables in line for line in files_read)


def test_keyword_totals_keep_their_state_off_the_heap_in_any_session(
    spark, awkward_tables, output
):
    plain = spark.newSession()
    queries.chat_keyword_totals_restart(plain, awkward_tables, output, instalments=1)
    assert (
        "RocksDBStateStoreProvider"
        in Path(output, "checkpoint", "offsets", "0").read_text()
    )
    assert "RocksDB" not in plain.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_a_folder_cannot_be_continued_with_other_periods(spark, empty_tables, output):
    stream = stream_table(spark, empty_tables, "chat_messages")
    chat_messages.ChatSessions(spark, output).catch_up(stream)
    with pytest.raises(ValueError, match="cannot be continued"):
        chat_messages.ChatSessions(spark, output, period_seconds=DAY).catch_up(stream)


def test_a_period_must_hold_a_whole_window(spark, output):
    with pytest.raises(ValueError, match="cannot hold"):
        chat_messages.SlidingKeywords(spark, output, "stop words", window_seconds=DAY)
