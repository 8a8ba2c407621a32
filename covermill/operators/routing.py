"""Route the lines of a mixed-layout file by record layout. Unmatched lines are marked ``unrouted``, never dropped."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, when

UNROUTED = "unrouted"


@dataclass(frozen=True)
class NullPattern:
    """The columns that must be non-null (``filled``) and null (``empty``) in a record layout."""

    filled: Sequence[str] = ()
    empty: Sequence[str] = ()

    def matches(self) -> Column:
        predicates = [f"`{name}` IS NOT NULL" for name in self.filled] + [
            f"`{name}` IS NULL" for name in self.empty
        ]
        return expr(" AND ".join(predicates))


def route_by_width(field_count: Column, widths: Mapping[str, int]) -> Column:
    """Return the first route whose width equals the line's field count."""
    return coalesce(
        *(when(field_count == width, route) for route, width in widths.items()),
        lit(UNROUTED),
    )


def route_by_nulls(patterns: Mapping[str, NullPattern]) -> Column:
    """Return the first route whose null pattern matches the line's fields."""
    return coalesce(
        *(when(pattern.matches(), route) for route, pattern in patterns.items()),
        lit(UNROUTED),
    )
