"""Registry of named queries: functions that take a session, the table directory and optional parameters."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame

from covermill.plans.chats import queries as chats
from covermill.plans.customers import queries as customers
from covermill.plans.enrichment import queries as enrichment
from covermill.plans.extracts import queries as extracts
from covermill.plans.nightly import nightly_full_run
from covermill.plans.published import queries as published
from covermill.plans.records import queries as records
from covermill.streaming import queries as streaming

Query = Callable[..., DataFrame]


def named_queries() -> dict[str, Query]:
    """Return the public functions of every ``queries`` module and the nightly run, keyed by name."""
    queries = {
        name: function
        for module in (
            extracts,
            customers,
            enrichment,
            records,
            chats,
            streaming,
            published,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
    return queries | {nightly_full_run.__name__: nightly_full_run}


def _parse_flag(text: str) -> bool:
    if text not in ("true", "false"):
        raise ValueError(f"expected true or false, not {text!r}")
    return text == "true"


# Parsers keyed by the type of a parameter's default value. Parameters of other types remain strings.
_PARSERS: dict[type, Callable[[str], Any]] = {
    bool: _parse_flag,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    tuple: lambda text: tuple(map(date.fromisoformat, text.split(","))),
}


def parse_parameters(query: Query, raw_params: Mapping[str, str]) -> dict[str, Any]:
    """Parse a query's optional parameters from strings. Dates use ISO format; multiple dates are comma-separated."""
    parameters = inspect.signature(query).parameters.values()
    defaults = {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }
    if unknown := sorted(raw_params.keys() - defaults.keys()):
        raise ValueError(
            f"{query.__name__} has no parameter {unknown[0]}; it takes {', '.join(defaults) or 'none'}"
        )
    return {
        name: _PARSERS.get(type(defaults[name]), str)(text)
        for name, text in raw_params.items()
    }
