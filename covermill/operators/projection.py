"""Add columns while preventing the optimizer from duplicating their expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns whose expressions are evaluated once per row, however often they are referenced downstream.

    Catalyst inlines a projected expression into every filter that references it, which would parse a line once per
    validated field. It does not inline through generators, so the columns are wrapped in a single-row generator.
    """
    return df.select(
        "*",
        inline(
            array(struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )
