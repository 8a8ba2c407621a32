"""Data quality reports on delivered extracts. ``validated`` is the output of ``validate_feeds``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, struct, when

from covermill.functions.text import ascii_lower
from covermill.operators.dedup import first_per_key
from covermill.operators.joins import lookup_join, weighted_join
from covermill.operators.profiling import file_digests
from covermill.operators.validation import (
    BAD_ARITY,
    MISSING_KEY,
    data_lines,
    with_first_line,
)
from covermill.plans.extracts.feeds import (
    FEED_FORMATS,
    FeedLines,
    select_accepted_records,
    union_feeds,
)
from covermill.schemas import EXTRACT_HEADER, RECORD_FIELDS
from covermill.workspace import materialize

_FILE_KEY = ["feed", "file_name"]

# Predicates that select the lines remaining at each cleaning stage.
_STAGE_FILTERS = {
    "total_lines": "true",
    "after_header": "verdict <> 'header'",
    "non_empty": "verdict IN ('accepted', 'rejected')",
    "accepted": "verdict = 'accepted'",
    "rejected": "verdict = 'rejected'",
}


def stage_counts(
    validated: DataFrame, feed_ids: Iterable[int] = FEED_FORMATS
) -> DataFrame:
    """Count each feed's lines at every cleaning stage in a single pass. Empty feeds get zero counts."""
    feed_structs = [
        struct(
            expr(f"{feed_id} AS feed"),
            *(
                expr(f"count_if(feed = {feed_id} AND {predicate}) AS {stage}")
                for stage, predicate in _STAGE_FILTERS.items()
            ),
        )
        for feed_id in feed_ids
    ]
    return validated.agg(array(*feed_structs).alias("rows")).select(inline("rows"))


def check_strict_load(validated: DataFrame) -> DataFrame:
    """Check whether an all-or-nothing load would succeed for each file.

    Such a load filters out lines that fail the feed's first check (key presence if required, otherwise
    field count) and aborts on any other invalid line.
    """
    skip_reason_cases = " ".join(
        f"WHEN {feed_id} THEN '{MISSING_KEY if line_format.require_first_field else BAD_ARITY}'"
        for feed_id, line_format in FEED_FORMATS.items()
    )
    flagged = validated.withColumn(
        "fatal",
        expr(f"verdict = 'rejected' AND reason <> CASE feed {skip_reason_cases} END"),
    )
    return flagged.groupBy(*_FILE_KEY).agg(
        expr("count_if(fatal OR verdict = 'accepted') AS passed_lines"),
        expr("count_if(fatal) AS fatal_lines"),
        expr("min(line_id) FILTER (WHERE fatal) AS first_fatal_line_id"),
        expr("count_if(fatal) = 0 AS loadable"),
    )


def check_headers(feeds: FeedLines) -> DataFrame:
    """Check each file's first line against the expected header, and count its repeats and the data lines."""
    lines = union_feeds(
        {
            feed_id: with_first_line(lines, EXTRACT_HEADER)
            for feed_id, lines in feeds.items()
        }
    )
    file_stats = lines.groupBy(*_FILE_KEY, "first_line").agg(
        expr("count_if(raw_line = first_line) - 1 AS later_copies"),
        expr("count_if(raw_line <> first_line AND raw_line <> '') AS data_lines"),
    )
    status = (
        when(col("first_line") == EXTRACT_HEADER, "ok")
        .when(ascii_lower("first_line") == EXTRACT_HEADER.lower(), "other_case")
        .otherwise("unexpected")
    )
    return file_stats.select(
        *_FILE_KEY, "first_line", status.alias("status"), "later_copies", "data_lines"
    )


def profile_field_counts(feeds: FeedLines) -> DataFrame:
    """Return the distribution of comma-separated field counts across each file's data lines."""
    lines = union_feeds(
        {feed_id: data_lines(lines, EXTRACT_HEADER) for feed_id, lines in feeds.items()}
    )
    field_count = expr(
        "octet_length(raw_line) - octet_length(replace(raw_line, ',')) + 1 AS field_count"
    )
    histogram = lines.groupBy(*_FILE_KEY, field_count).agg(
        count("*").alias("line_count"), F.min("line_id").alias("first_line_id")
    )
    share = col("line_count") / F.sum("line_count").over(Window.partitionBy(*_FILE_KEY))
    return histogram.select(
        *_FILE_KEY, "field_count", "line_count", share.alias("share"), "first_line_id"
    )


def count_unknown_keys(
    validated: DataFrame, states: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count each file's accepted records and those whose state code or customer number has no lookup match."""
    known_states = states.selectExpr("statecode", "true AS state_found").distinct()
    known_customers = customers.selectExpr(
        "custnum", "true AS customer_found"
    ).distinct()
    records = select_accepted_records(validated, *_FILE_KEY).selectExpr(
        *_FILE_KEY, "statecode", "custnum", "1L AS weight"
    )
    records = weighted_join(records, known_states, ["statecode"], "left").drop(
        "statecode"
    )
    records = weighted_join(records, known_customers, ["custnum"], "left")
    return records.groupBy(*_FILE_KEY).agg(
        expr("sum(weight) AS records"),
        expr("sum(if(state_found, 0, weight)) AS unknown_state"),
        expr("sum(if(customer_found, 0, weight)) AS unknown_customer"),
    )


def distinct_records(validated: DataFrame) -> DataFrame:
    """Deduplicate the accepted records and count each one's occurrences per feed."""
    count_exprs = [
        expr(f"count_if(feed = {feed_id}) AS copies{feed_id}")
        for feed_id in FEED_FORMATS
    ]
    return (
        select_accepted_records(validated, "feed")
        .groupBy(*RECORD_FIELDS)
        .agg(*count_exprs)
    )


def reconcile_feeds(validated: DataFrame) -> DataFrame:
    """Count the distinct records present in both feeds or in only one, per business date."""
    return (
        distinct_records(validated)
        .groupBy("businessdate")
        .agg(
            expr("count_if(copies1 > 0 AND copies2 > 0) AS in_both"),
            expr("count_if(copies2 = 0) AS only_in_1"),
            expr("count_if(copies1 = 0) AS only_in_2"),
        )
    )


def measure_file_overlap(validated: DataFrame) -> DataFrame:
    """Count each file's accepted lines and the distinct records not seen in any earlier file.

    Each record is attributed to the first file that contains it, which avoids pairwise file comparisons.
    """
    accepted = materialize(select_accepted_records(validated, "arrived_at", *_FILE_KEY))
    first_occurrences = first_per_key(
        accepted, RECORD_FIELDS, ["arrived_at", *_FILE_KEY]
    )
    new_record_counts = first_occurrences.groupBy(*_FILE_KEY).agg(
        count("*").alias("new_records")
    )
    file_stats = (
        accepted.groupBy(*_FILE_KEY)
        .agg(count("*").alias("records"))
        .join(new_record_counts, _FILE_KEY, "left")
    )
    return file_stats.fillna({"new_records": 0}).withColumn(
        "repeated_share", expr("(records - new_records) / records")
    )


def find_duplicate_files(feeds: FeedLines) -> DataFrame:
    """Map each file to the earliest file in its feed that has the same lines in the same order.

    A cheap order-independent checksum rules out nearly all files in one pass. Only files with
    matching checksums are sorted and hashed line by line.
    """
    lines = union_feeds(feeds)
    file_stats = materialize(
        lines.groupBy(*_FILE_KEY).agg(
            count("*").alias("line_count"),
            F.min("arrived_at").alias("arrived_at"),
            expr("sum(CAST(xxhash64(raw_line) AS DECIMAL(28))) AS checksum"),
        )
    )
    fingerprint_cols = ["feed", "line_count", "checksum"]
    duplicate_fingerprints = (
        file_stats.groupBy(*fingerprint_cols).count().filter("count > 1")
    )
    candidate_files = lookup_join(
        file_stats, duplicate_fingerprints, fingerprint_cols, "left_semi"
    ).select(*_FILE_KEY)
    digests = file_digests(
        lookup_join(lines, candidate_files, _FILE_KEY, "left_semi"), _FILE_KEY
    )

    files_with_digests = materialize(file_stats.join(digests, _FILE_KEY, "left"))
    original_files = (
        files_with_digests.filter("digest IS NOT NULL")
        .groupBy("feed", "digest")
        .agg(expr("min(struct(arrived_at, file_name)).file_name AS first_file"))
    )
    return lookup_join(
        files_with_digests, original_files, ["feed", "digest"], "left"
    ).selectExpr(
        *_FILE_KEY,
        "line_count",
        "coalesce(first_file, file_name) AS original_file",
        "coalesce(first_file <> file_name, false) AS redelivered",
    )
