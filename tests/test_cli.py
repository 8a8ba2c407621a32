"""End-to-end tests for every CLI command, using the shared test Spark session."""

from __future__ import annotations

import json
import os
import subprocess
import sys
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from covermill.cli import main
from covermill.named_queries import named_queries, parse_parameters
from covermill.plans.records.covers import cover_table
from covermill.schemas import CHAT_MESSAGE, CUSTOMER, STATE, STORED_RECORD
from covermill.sources.tables import read_table
from tests.deliveries import EXTRACT1, FIRST, EXPECTED_REPORT, SECOND
from tests.helpers import (
    ARRIVAL_TIME,
    assert_rows,
    data_files,
    write_text_file,
    embedded_database,
    make_record,
    sample_tables,
    write_parquet,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(command, *flags, **options):
        pairs = [
            (f"--{name.replace('_', '-')}", str(value))
            for name, value in options.items()
        ]
        main([command, *flags, *(arg for pair in pairs for arg in pair)])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def feeds(delivery):
    return {"extract1": delivery.extracts[1], "extract2": delivery.extracts[2]}


def _parse_printed_rows(stdout):
    """Parse a printed table into a set of row tuples, skipping the header."""
    return {
        tuple(map(str.strip, line.split("|")[1:-1]))
        for line in stdout.splitlines()[3:]
        if line.startswith("|")
    }


def test_batch_jobs(spark, run, feeds, delivery, output):
    assert "merged_records=5" in run(
        "clean", **feeds, output=f"{output}/clean", date=FIRST
    )
    assert "recovered_records=1" in run("recover", output=f"{output}/clean")
    assert "rows_published=4" in run(
        "publish",
        "--feed-dates",
        **feeds,
        output=f"{output}/pub",
        run_time=ARRIVAL_TIME,
    )
    assert_rows(
        spark.table("curated_records").select("systs").distinct(), [(ARRIVAL_TIME,)]
    )
    assert "4 enriched rows" in run(
        "enrich", **feeds, mixed=delivery.mixed, output=f"{output}/enriched"
    )


def test_report_writes_to_configured_jdbc_database(
    spark, run, feeds, delivery, tmp_path
):
    database = embedded_database()
    options = tmp_path / "jdbc.json"
    # Dummy credentials. The database creates the table in a schema named after the user.
    options.write_text(
        json.dumps({"user": "analyst", "password": "not-a-real-one", "batchsize": 2})
    )
    run(
        "report",
        **feeds,
        mixed=delivery.mixed,
        jdbc_url=database.url,
        jdbc_options=options,
        report_table="ages",
    )
    assert_rows(database.read_table(spark, "analyst.ages"), EXPECTED_REPORT)


def test_nightly(run, feeds, delivery, output):
    sources = {
        "mixed": delivery.mixed,
        "chats": delivery.chats,
        "stop_words": delivery.stop_words,
    }
    assert ("report", "age_report", "3") in _parse_printed_rows(
        run("nightly", **feeds, **sources, output=output)
    )


def test_new_process_can_query_published_tables_by_name(
    spark, run, feeds, delivery, tmp_path, output
):
    chats = {"chats": delivery.chats, "stop_words": delivery.stop_words}
    assert "'customers': 2" in run(
        "publish-deliveries",
        **feeds,
        mixed=delivery.mixed,
        output=f"{output}/delivered",
    )
    run("publish", **feeds, output=f"{output}/curated", curated_table="lake.curated")
    run("enrich", **feeds, mixed=delivery.mixed, output=f"{output}/enriched")
    run(
        "watch-chats",
        "--once",
        **chats,
        output=f"{output}/chat",
        token_table="lake.tokens",
    )
    table_names = [
        line.partition(":")[0] for line in run("tables", published=output).splitlines()
    ]
    assert table_names == [
        "customers",
        "enriched_records",
        "lake.curated",
        "lake.tokens",
        "records",
        "states",
    ]

    statement = """
        SELECT clean_name(networkname), statedesc, firstname,
               (SELECT max(businessdate) FROM lake.curated), (SELECT count(*) FROM lake.tokens)
        FROM records JOIN states USING (statecode) JOIN customers USING (custnum) WHERE issuerid = 13
    """
    command = [
        sys.executable,
        "-m",
        "covermill",
        "sql",
        "--published",
        output,
        statement,
    ]
    environment = os.environ | {"PYTHONPATH": str(Path(__file__).parents[1])}
    result = subprocess.run(
        command,
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert _parse_printed_rows(result.stdout) == {
        ("Elm3", "Aland", "Cy", str(SECOND), "6")
    }, result.stderr


def test_purged_tables_can_be_queried(run, tmp_path, output):
    records = [
        make_record(1, custnum="701", businessdate=FIRST),
        make_record(2, custnum="702", businessdate=SECOND),
    ]
    history = write_parquet(tmp_path / "history.parquet", STORED_RECORD, records)
    customers = write_parquet(tmp_path / "customers.parquet", CUSTOMER, [])
    with pytest.raises(SystemExit, match="no table has been published"):
        run("sql", "SELECT 1", published=output)
    run(
        "purge-customers",
        history=history,
        policyholders=customers,
        output=output,
        cut_off=SECOND,
    )
    assert _parse_printed_rows(
        run("sql", "SELECT custnum FROM insurance_records", published=output)
    ) == {("702",)}


def test_table_maintenance_commands(run, feeds, delivery, tmp_path, output):
    unpartitioned = write_parquet(
        tmp_path / "plain.parquet", STORED_RECORD, [make_record(1, businessdate=SECOND)]
    )
    customers = write_parquet(
        tmp_path / "customers.parquet", CUSTOMER, [("701", "Ann", "Li", 55, "Pilot")]
    )
    states = write_parquet(tmp_path / "states.parquet", STATE, [("AA", "Aland")])
    history = f"{output}/history"

    assert "1 records" in run("divide-history", history=unpartitioned, output=history)
    assert "3 records appended" in run("append-records", **feeds, history=history)
    ages = run(
        "watch-ages",
        "--once",
        history=history,
        states=states,
        policyholders=customers,
        output=f"{output}/ages",
    )
    assert _parse_printed_rows(ages) == {("1", "55.0", "1", "Aland", "http", "Pilot")}
    assert _parse_printed_rows(
        run("reload-dates", **feeds, history=history, date=SECOND)
    ) == {(str(SECOND), "3", "2", "true")}
    assert _parse_printed_rows(
        run("merge-covers", **feeds, history=unpartitioned, output=f"{output}/covers")
    ) == {("inserted", "3")}
    stdout = run(
        "merge-customers",
        mixed=delivery.mixed,
        policyholders=customers,
        output=f"{output}/customers",
    )
    assert _parse_printed_rows(stdout) == {("inserted", "1"), ("unchanged", "1")}


def test_merge_covers_keeps_record_from_latest_file_regardless_of_size(
    spark, run, tmp_path, output
):
    header, line = EXTRACT1[:2]
    write_text_file(tmp_path / "in" / "z.txt", [header, line])
    write_text_file(
        tmp_path / "in" / "a.txt",
        [header, line.replace("Birch", "Corrected")],
        ARRIVAL_TIME + timedelta(hours=1),
    )
    history = write_parquet(tmp_path / "history.parquet", STORED_RECORD, [])
    run("merge-covers", extract1=tmp_path / "in", history=history, output=output)
    assert_rows(
        cover_table(spark, output).read().select("networkname"), [("Corrected Dental",)]
    )


def test_named_queries_read_archived_text_files(spark, run, delivery, output):
    input_dirs = {
        "extract1": delivery.extracts[1],
        "extract2": delivery.extracts[2],
        "chat": delivery.chats,
    }
    for name, input_dir in input_dirs.items():
        run(
            "archive-lines",
            "--once",
            inbox=input_dir,
            tables=output,
            line_table=f"{name}_lines",
        )
    write_text_file(
        Path(delivery.extracts[1], "again.txt"),
        EXTRACT1,
        ARRIVAL_TIME + timedelta(days=1),
    )
    run(
        "archive-lines",
        "--once",
        inbox=delivery.extracts[1],
        tables=output,
        line_table="extract1_lines",
    )

    archived_rows = (
        read_table(spark, output, "extract1_lines").orderBy("line_id").collect()
    )
    assert [row.raw_line for row in archived_rows] == EXTRACT1 * 2
    redelivered_df = named_queries()["redelivered_files"](spark, output).filter(
        "redelivered"
    )
    assert [Path(row.file_name).name for row in redelivered_df.collect()] == [
        "again.txt"
    ]
    assert (
        len(_parse_printed_rows(run("query", "stream_chat_quarantine", tables=output)))
        == 2
    )


def test_file_streaming_commands(run, feeds, delivery, output):
    chats = {"chats": delivery.chats, "stop_words": delivery.stop_words}
    assert (
        len(
            _parse_printed_rows(
                run("watch-extracts", "--once", **feeds, output=f"{output}/extracts")
            )
        )
        == 5
    )
    assert _parse_printed_rows(
        run("watch-chats", "--once", **chats, speaker="c", output=f"{output}/live")
    ) == {("claim", "2")}
    assert _parse_printed_rows(
        run("archive-chats", "--once", **chats, output=f"{output}/all")
    ) == {(str(ARRIVAL_TIME), "claim", "3")}
    assert all(
        data_files(f"{output}/all/{job}")
        for job in ("totals", "tokens", "intake", "audit")
    )


def test_watch_messages(run, delivery, tmp_path, output):
    # Synthetic test message.
    write_parquet(
        tmp_path / "messages" / "first.parquet",
        CHAT_MESSAGE,
        [(1, 7, ARRIVAL_TIME, "card card", "c")] * 2,
    )
    sources = {"messages": tmp_path / "messages", "stop_words": delivery.stop_words}
    stdout = run("watch-messages", "--once", **sources, output=output)
    assert _parse_printed_rows(stdout) == {
        ("7", str(ARRIVAL_TIME), str(ARRIVAL_TIME), "1", "1")
    }
    assert all(data_files(f"{output}/{job}") for job in ("waits", "keywords", "unique"))


def test_wrong_output_path_exits_with_one_line_error(run, feeds, delivery):
    with pytest.raises(SystemExit, match="covermill enrich: .* is not replaced"):
        run("enrich", **feeds, mixed=delivery.mixed, output=delivery.chats)


def test_named_queries_are_listed_and_take_parameters(run, output):
    assert [line.split()[0] for line in run("list").splitlines()] == sorted(
        named_queries()
    )
    stdout = run(
        "query",
        "latest_records_preview",
        tables=sample_tables("sf0.001"),
        set="count=7",
        save=output,
    )
    assert stdout == "7 rows saved\n"


def test_parameter_types_are_inferred_from_defaults():
    queries = named_queries()
    raw_params = {
        "output": "out",
        "single_file": "false",
        "run_time": "2019-10-09T06:00",
    }
    expected = {
        "output": "out",
        "single_file": False,
        "run_time": datetime(2019, 10, 9, 6),
    }
    assert parse_parameters(queries["insurance_curate_publish"], raw_params) == expected
    dates = parse_parameters(
        queries["slice_day_changes"], {"dates": "2019-01-01,2019-01-02"}
    )
    assert dates == {"dates": (date(2019, 1, 1), date(2019, 1, 2))}


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("clean --output out", "give --extract1"),
        ("reload-dates --extract1 in --history out", "at least one --date"),
        ("query record_dedup --tables in --set count=3", "has no parameter count"),
        ("query balanced_export --tables in --set shards", "NAME=VALUE"),
    ],
)
def test_invalid_arguments_fail_fast_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments.split())
    assert complaint in capsys.readouterr().err
