"""Named queries that publish tables, then read them by name in an isolated session, as a later run would.

Each query takes the directory of stored tables and publishes under ``output``, which defaults to a new
directory in the shared folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from covermill.plans import defaults
from covermill.plans.extracts.feeds import get_archive_locations
from covermill.plans.extracts.publishing import curate, read_extract_rows, reshape
from covermill.plans.published.sql import run_sql, publish_deliveries
from covermill.session import create_isolated_session, run_concurrently
from covermill.sinks.catalog import register_tables, replace_table
from covermill.sources.tables import stream_table, table_path
from covermill.streaming.chat_batches import LatestBatchKeywords
from covermill.workspace import new_output_folder

# Pre-aggregate both sides so a skewed join key (a customer with a third of all records) produces few rows.
NETWORKS_PER_STATE = """
    WITH covers AS (SELECT statecode, networkname, custnum, count(*) AS records FROM records GROUP BY ALL),
         listed AS (SELECT custnum, count(*) AS listings FROM customers GROUP BY ALL),
         joined AS (
             SELECT statedesc, clean_name(networkname) AS cleannetworkname, custnum, records * listings AS joined_rows
             FROM covers JOIN listed USING (custnum) JOIN states USING (statecode)
         )
    SELECT statedesc, cleannetworkname, sum(joined_rows) AS joined_rows, count(DISTINCT custnum) AS customers
    FROM joined
    GROUP BY ALL
"""


def published_sql_query(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    statement: str = NETWORKS_PER_STATE,
) -> DataFrame:
    """Publish the delivered records, customers and states, and run a SQL statement against only those tables.

    By default, returns one row per state and cleaned network name, with joined row and distinct customer counts.
    """
    output = output or new_output_folder(spark, "published")
    publish_deliveries(
        spark,
        get_archive_locations(tables_dir),
        table_path(tables_dir, "cust_state_lines"),
        output,
    )
    return run_sql(create_isolated_session(spark), [output], statement)


def published_table_catalog(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    curated_table: str = "custdb.dfhivetbl",
    token_table: str = "custdb.joindfhive",
) -> DataFrame:
    """Publish the curated records and the latest batch's tokens as tables, then read them back by name.

    Returns one row per table, with its row count and number of distinct issuers or conversations.
    """
    output = output or new_output_folder(spark, "published")
    curated_df = curate(
        reshape(
            read_extract_rows(spark, get_archive_locations(tables_dir)),
            defaults.RUN_TIME,
        )
    )
    stop_words_path = table_path(tables_dir, "stop_words")
    chat_job = LatestBatchKeywords(
        spark, f"{output}/chat", stop_words_path, token_table, every_batch=False
    )
    run_concurrently(
        spark,
        lambda: replace_table(curated_df, curated_table, f"{output}/curated/table"),
        lambda: chat_job.catch_up(stream_table(spark, tables_dir, "chat_lines")),
    )
    chat_job.publish_if_absent()

    isolated_session = create_isolated_session(spark)
    id_columns = {curated_table: "issuerid", token_table: "chat_id"}
    count_dfs = (
        isolated_session.table(name).selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"count(DISTINCT {id_columns[name]}) AS distinct_ids",
        )
        for name in register_tables(isolated_session, output).keys() & id_columns
    )
    return reduce(DataFrame.unionByName, count_dfs)
