"""Test streaming jobs that watch folders for new files. The chat lines are synthetic."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from covermill.schemas import (
    CHAT_MESSAGE,
    LINES,
    STATE,
    STOP_WORD_VERSION,
    STORED_RECORD,
)
from covermill.sizing import BROADCAST_LIMIT_SETTING
from covermill.sources.lines import stream_lines
from covermill.sources.tables import MICRO_BATCH_SIZE_SETTING, stream_files
from covermill.streaming import chat_batches
from covermill.streaming.chat_batches import (
    KeywordsPerBatch,
    KeywordsPerBatchAsSaved,
    LatestBatchKeywords,
)
from covermill.streaming.chat_lines import ChatIntake, ChatTokens, KeywordTotals
from covermill.streaming.chat_messages import UniqueMessages
from covermill.streaming.insurance import ExtractLoad, LiveAgeReport
from covermill.streaming.job import run_jobs
from covermill.streaming.line_archive import LineArchive
from covermill.workspace import shared_folder
from tests.deliveries import EXTRACT1, STOP_WORDS
from tests.helpers import (
    ARRIVAL_TIME,
    assert_rows,
    data_files,
    write_text_file,
    frame,
    jobs_started,
    make_record,
    rows,
    session_settings,
    write_parquet,
)


def _timestamp_at(seconds):
    return ARRIVAL_TIME + timedelta(seconds=seconds)


@pytest.fixture(autouse=True)
def no_stream_outlives_its_test(spark):
    yield
    for query in spark.streams.active:
        query.stop()


@pytest.fixture
def send(delivery):
    return lambda seconds, *lines: write_text_file(
        Path(delivery.chats, f"at{seconds}.txt"), lines, _timestamp_at(seconds)
    )


def test_running_job_publishes_latest_batch(spark, delivery, output, send):
    job = LatestBatchKeywords(spark, output, delivery.stop_words, "live_tokens")
    query = job.start(stream_lines(spark, delivery.chats), every=1)
    query.processAllAvailable()
    assert_rows(job.result(), [("claim", 3)])
    expected_tokens = [
        (1, "claim"),
        (1, "claim"),
        (1, "late"),
        (2, "hello"),
        (2, "claim"),
        (2, "open"),
    ]
    assert_rows(spark.table("live_tokens"), expected_tokens)

    published_files = data_files(f"{output}/keywords") + data_files(f"{output}/tokens")
    send(60, "nothing valid")
    send(-60, "9~old old~c")
    query.processAllAvailable()
    assert (
        data_files(f"{output}/keywords") + data_files(f"{output}/tokens")
        == published_files
    )
    assert job.quarantine.read().count() == 3

    write_text_file(Path(delivery.stop_words), [*STOP_WORDS, "please"])
    send(120, "3~please please pay~c")
    query.processAllAvailable()
    assert_rows(job.result(), [])
    assert_rows(spark.table("live_tokens"), [(3, "pay")])
    assert query.isActive


def test_micro_batch_publishes_every_interval_in_order(
    spark, delivery, output, send, monkeypatch
):
    job = LatestBatchKeywords(spark, output, delivery.stop_words, "ordered_tokens")
    job.catch_up(stream_lines(spark, delivery.chats))
    calls = {"replace_table": [], "replace_folder": [], "explode_tokens": []}

    def install_spy(name, original):
        def spy(df, *args):
            calls[name].append(rows(df))
            return original(df, *args)

        monkeypatch.setattr(chat_batches, name, spy)

    for name in calls:
        install_spy(name, getattr(chat_batches, name))
    send(100, "5~last last~c")
    send(49, "3~late~c")
    send(50, "4~edge~c")
    send(150, "6~the~c")
    assert_rows(job.catch_up(stream_lines(spark, delivery.chats)), [])
    assert calls["replace_folder"] == [
        [("claim", 3), ("late", 2)],
        [],
        [("last", 2)],
        [],
    ]
    assert calls["replace_table"][1:] == [[(4, "edge")], [(5, "last")] * 2, []]
    assert len(calls["explode_tokens"]) == 1


def test_spark_job_count_and_files_per_interval_are_constant(
    spark, fixed_partitions, delivery, tmp_path
):
    def run_and_count_spark_jobs(num_intervals):
        # Every other interval has no repeated keyword.
        lines = [
            (
                n,
                "file",
                _timestamp_at(50 * n),
                f"1~a b c d e f{' a b c d e f' * (n % 2)}~c",
            )
            for n in range(num_intervals)
        ]
        stream = stream_lines(
            spark, write_parquet(tmp_path / f"{num_intervals}.parquet", LINES, lines)
        )
        job = KeywordsPerBatch(
            spark, f"{tmp_path}/job{num_intervals}", delivery.stop_words
        )
        jobs_before = jobs_started(spark)
        job.start(stream).awaitTermination()
        assert len(data_files(f"{job.folder}/contributions")) == num_intervals
        assert len(data_files(f"{job.folder}/results")) == num_intervals / 2
        return jobs_started(spark) - jobs_before

    assert run_and_count_spark_jobs(40) == run_and_count_spark_jobs(400) < 20


def test_quarantine_records_source_file_line_numbers(spark, delivery, output, send):
    job = ChatIntake(spark, output)
    job.catch_up(stream_lines(spark, delivery.chats))
    send(60, "3~fine~c", "broken")
    send(70, "also broken")
    job.catch_up(stream_lines(spark, delivery.chats))
    expected = [(3, "x~hi~c"), (4, "4~hi~"), (2, "broken"), (1, "also broken")]
    assert_rows(job.quarantine.read().select("line_id", "raw_line"), expected)


def test_archived_line_ids_stay_sequential_after_retry(spark, delivery, output, send):
    job = LineArchive.into(spark, output, "chat_lines")
    job.catch_up(stream_lines(spark, delivery.chats))
    send(60, "3~fine~c", "broken")
    job.catch_up(stream_lines(spark, delivery.chats))
    for commit in Path(job.folder, "checkpoint", "commits").glob("*1*"):
        commit.unlink()
    send(70, "4~last~c")
    assert_rows(
        job.catch_up(stream_lines(spark, delivery.chats)).select("line_id"),
        zip(range(1, 8)),
    )


def test_null_timestamp_messages_are_spread_across_partitions_and_deduplicated(
    spark, tmp_path, output
):
    messages = [(i, 1, None, "hello", "c") for i in range(40)]
    job = UniqueMessages(spark, output)
    for name in ("first", "again"):
        write_parquet(tmp_path / "messages" / f"{name}.parquet", CHAT_MESSAGE, messages)
        assert_rows(
            job.catch_up(stream_files(spark, f"{tmp_path}/messages", CHAT_MESSAGE)),
            messages,
        )
    assert len(list(Path(output, "messages").glob("period=*"))) > 30


def test_new_stop_word_version_applies_from_next_batch(
    spark, delivery, output, send, tmp_path
):
    versions_dir = tmp_path / "versions"
    write_parquet(
        versions_dir / "first.parquet", STOP_WORD_VERSION, [(_timestamp_at(-5), "is")]
    )
    job = KeywordsPerBatchAsSaved(spark, output, str(versions_dir))
    query = job.start(stream_lines(spark, delivery.chats), every=1)
    query.processAllAvailable()

    write_parquet(
        versions_dir / "second.parquet",
        STOP_WORD_VERSION,
        [(_timestamp_at(50), "claim")],
    )
    send(10, "5~claim is~c")
    send(50, "5~claim is claim is~c")
    query.processAllAvailable()
    assert_rows(
        job.result(), [(_timestamp_at(0), "claim", 4), (_timestamp_at(50), "is", 2)]
    )


def test_new_batch_does_not_rewrite_earlier_batch_files(spark, delivery, output, send):
    job = KeywordsPerBatch(spark, output, delivery.stop_words, speaker="c")
    job.catch_up(stream_lines(spark, delivery.chats))
    files_before = data_files(f"{output}/results")
    send(99, "3~late payment late~c", "4~payment~a")
    assert_rows(
        job.catch_up(stream_lines(spark, delivery.chats)),
        [(_timestamp_at(0), "claim", 2), (_timestamp_at(50), "late", 2)],
    )
    assert set(files_before) < set(data_files(f"{output}/results"))


def test_totals_count_words_repeated_only_across_batches(spark, delivery, output, send):
    job = KeywordTotals(spark, output, delivery.stop_words)
    assert_rows(job.catch_up(stream_lines(spark, delivery.chats)), [("claim", 3)])
    send(60, "3~late payment~c")
    assert_rows(
        job.catch_up(stream_lines(spark, delivery.chats)), [("claim", 3), ("late", 2)]
    )


def test_extracts_are_loaded_exactly_once_regardless_of_file_age(
    spark, nothing_is_small, delivery, output
):
    scratch_dir = Path(shared_folder(spark), "covermill")
    job = ExtractLoad.into(spark, output, 1)
    scratch_before = set(scratch_dir.glob("scratch_*"))
    assert job.catch_up(stream_lines(spark, delivery.extracts[1])).count() == 3
    write_text_file(
        Path(delivery.extracts[1], "old.txt"),
        EXTRACT1,
        ARRIVAL_TIME - timedelta(days=365),
    )
    for _ in range(2):
        assert job.catch_up(stream_lines(spark, delivery.extracts[1])).count() == 6
    assert job.quarantine.read().count() == 4
    assert set(scratch_dir.glob("scratch_*")) == scratch_before


def test_small_batch_joins_customer_table_too_large_to_broadcast(
    spark, tmp_path, output
):
    records = [
        make_record(i, statecode="AA", custnum=custnum)
        for i, custnum in enumerate(["7", "7", "10", None])
    ]
    stream = stream_files(
        spark,
        write_parquet(tmp_path / "records.parquet", STORED_RECORD, records),
        STORED_RECORD,
    )
    customers_df = spark.range(50_000).selectExpr(
        "string(id) AS custnum", "id AS age", "'Baker' AS profession"
    )
    job = LiveAgeReport(
        spark, output, frame(spark, STATE, [("AA", "Aland")]), customers_df
    )
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "20k"}):
        assert_rows(job.catch_up(stream), [(1, 8.0, 3, "Aland", "noprotocal", "Baker")])


def test_backlog_is_split_into_micro_batches_by_size(spark, delivery, output, send):
    send(60, "3~late payment~c")
    with session_settings(spark, {MICRO_BATCH_SIZE_SETTING: "10b"}):
        assert (
            ChatIntake(spark, output)
            .catch_up(stream_lines(spark, delivery.chats))
            .count()
            == 3
        )
    assert len(list(Path(output, "chats").iterdir())) == 2


def test_one_failing_job_stops_the_others(spark, delivery, output):
    jobs = [
        ChatIntake(spark, f"{output}/intake"),
        ChatTokens(spark, f"{output}/tokens", f"{output}/no such list"),
    ]
    with pytest.raises(StreamingQueryException, match="PATH_NOT_FOUND"):
        run_jobs([(job, stream_lines(spark, delivery.chats)) for job in jobs], every=1)
    assert spark.streams.active == []
