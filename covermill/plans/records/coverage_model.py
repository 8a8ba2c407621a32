"""Impute missing market segments so the affected records do not have to be dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    expr,
    lit,
    regexp_extract_all,
)

from covermill.operators.classification import LabelImputationResult, impute_labels

_CATEGORICAL_COLUMNS = ["issuerid", "statecode", "sourcename", "dentalonlyplan"]


def impute_market_coverage(records: DataFrame) -> LabelImputationResult:
    """Impute the market segment with a classifier trained on categorical columns and network name tokens.

    Individual tokens generalize to unseen networks; the full normalized name distinguishes known
    networks regardless of case or punctuation.
    """
    name_tokens = regexp_extract_all(
        expr("lower(coalesce(networkname, ''))"), lit(r"[\p{L}\p{N}]+"), 0
    )
    category_terms = [
        expr(f"concat_ws('=', '{name}', {name})") for name in _CATEGORICAL_COLUMNS
    ]
    feature_terms = concat(
        array(*category_terms, concat_ws("=", lit("networkname"), name_tokens)),
        name_tokens,
    )
    examples_df = records.selectExpr(
        "record_id", "marketcoverage AS label", "networkname", *_CATEGORICAL_COLUMNS
    )
    return impute_labels(examples_df, "record_id", feature_terms)
