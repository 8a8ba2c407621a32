"""Reports on issuers and their provider networks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from covermill.functions.text import (
    HTTP,
    HTTPS,
    NO_PROTOCOL,
    register_clean_name,
    url_protocol,
)
from covermill.operators.graph import connected_components
from covermill.operators.joins import lookup_join
from covermill.operators.sketches import approx_distinct
from covermill.workspace import materialize

# Pre-aggregate by raw name so clean_name runs once per distinct spelling instead of once per record.
_NAME_VARIANTS_SQL = """
    SELECT clean_name(networkname) AS cleannetworkname,
           sum(records) AS records,
           count(*) AS spellings,
           min_by(networkname, struct(-records, networkname)) AS usual_spelling
    FROM (SELECT networkname, count(*) AS records
          FROM stored_records
          WHERE networkname IS NOT NULL
          GROUP BY networkname)
    GROUP BY cleannetworkname
"""


def find_network_name_variants(records: DataFrame) -> DataFrame:
    """Summarize the spelling variants that map to each cleaned network name.

    The ``stored_records`` temp view and ``clean_name`` function stay registered in the session for SQL users.
    """
    records.createOrReplaceTempView("stored_records")
    register_clean_name(records.sparkSession)
    return records.sparkSession.sql(_NAME_VARIANTS_SQL)


def compute_protocol_shares(records: DataFrame) -> DataFrame:
    """Return each issuer's record counts by URL protocol, HTTPS share and number of distinct HTTP URLs."""
    protocols_df = records.withColumn("protocal", url_protocol(col("networkurl")))
    insecure_url = expr(f"if(protocal = '{HTTP}', networkurl, NULL) AS insecure_url")
    counts_df = protocols_df.groupBy("issuerid", "protocal", insecure_url).count()
    return counts_df.groupBy("issuerid").agg(
        *(
            expr(f"sum(if(protocal = '{protocol}', count, 0)) AS {protocol}_records")
            for protocol in (HTTPS, HTTP, NO_PROTOCOL)
        ),
        expr(f"sum(if(protocal = '{HTTPS}', count, 0)) / sum(count) AS https_share"),
        count("insecure_url").alias("insecure_urls"),
    )


def estimate_distinct_customers(records: DataFrame) -> DataFrame:
    """Return each issuer's record count and approximate distinct customer count. Only sketches are shuffled."""
    estimates_df = approx_distinct(
        records.filter("issuerid IS NOT NULL"), ["issuerid"], "custnum"
    )
    return estimates_df.toDF("issuerid", "records", "customers")


def find_issuer_families(records: DataFrame) -> DataFrame:
    """Assign each issuer ID to its family: the connected component of IDs linked directly or transitively."""
    edges_df = materialize(records.groupBy("issuerid", "issuerid2").count())
    members_df = connected_components(edges_df.select("issuerid", "issuerid2")).toDF(
        "issuerid", "family_id"
    )
    issuer_counts_df = edges_df.groupBy("issuerid").agg(F.sum("count").alias("records"))
    members_df = materialize(members_df.join(issuer_counts_df, "issuerid", "left"))
    totals_df = members_df.groupBy("family_id").agg(
        expr("count(*) AS family_size"),
        expr("coalesce(sum(records), 0) AS family_records"),
    )
    return lookup_join(members_df, totals_df, ["family_id"]).select(
        "issuerid", "family_id", "family_size", "family_records"
    )
