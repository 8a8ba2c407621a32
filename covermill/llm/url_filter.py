"""URL allowlists and blocklists, matched with a broadcast trie over reversed host labels and path segments."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    ifnull,
    lit,
    octet_length,
    regexp_extract,
    size,
    split,
    struct,
    transform,
)

from covermill.functions.text import ascii_lower
from covermill.llm.staging import unpack_documents, join_by_size
from covermill.llm.tasks import make_text_udf
from covermill.sizing import weigh
from covermill.workspace import materialize_with_metrics

VERDICTS = ("allow", "block")

# Captures the host and the path after the first "://", excluding the query string and fragment.
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_PATH_SEGMENT_PATTERN = re.compile(r"[^/]*/")


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


class _Match(NamedTuple):
    """A matched rule, ordered by precedence: longest rule, then longest host, then "block" (sorts after "allow")."""

    length: int
    host_length: int
    verdict: str
    rule: str


class RuleTrie:
    """A trie of URL rules whose lookup time depends on the URL's length, not on the number of rules.

    Nodes are integer ids, and the root is 0. An edge is a host label or a path segment with its trailing slash.
    Each rule is stored at its last node, keyed by the remainder of its path.
    """

    def __init__(self, rules: Iterable[Rule]):
        self._children: dict[tuple[int, str], int] = {}
        self._rules: dict[tuple[int, str], _Match] = {}
        self._longest_rest: dict[int, int] = {}
        for verdict, host, path in rules:
            node, remainder = 0, path.rpartition("/")[2]
            for edge in [
                *reversed(host.split(".")),
                *_PATH_SEGMENT_PATTERN.findall(path),
            ]:
                node = self._children.setdefault((node, edge), len(self._children) + 1)
            match = _Match(len(host + path), len(host), verdict, host + path)
            self._rules[node, remainder] = max(
                match, self._rules.get((node, remainder), match)
            )
            self._longest_rest[node] = max(
                len(remainder), self._longest_rest.get(node, 0)
            )

    def _along_path(self, node: int | None, path: str) -> Iterator[_Match]:
        start = 0
        while node:
            prefixes = (
                path[start : start + length]
                for length in range(self._longest_rest.get(node, -1) + 1)
            )
            yield from filter(
                None, (self._rules.get((node, prefix)) for prefix in prefixes)
            )
            end = path.find("/", start) + 1
            node, start = (
                self._children.get((node, path[start:end])) if end else None
            ), end

    def match(self, host: str, path: str) -> _Match | None:
        """Return the matching rule with the highest precedence, or None if no rule matches."""
        node, matches = 0, []
        for label in reversed(host.split(".")):
            if not (node := self._children.get((node, label))):
                break
            matches += self._along_path(node, path)
        return max(matches, default=None)


def _validate_rules(
    spark: SparkSession, rules: DataFrame | Iterable[Rule]
) -> tuple[DataFrame, int]:
    """Validate and materialize the rules with lowercased hosts. Return them and the size of their text in bytes."""
    if not isinstance(rules, DataFrame):
        schema = pa.schema(dict.fromkeys(Rule._fields, pa.string()))
        rules = spark.createDataFrame(
            pa.Table.from_pylist([rule._asdict() for rule in rules], schema)
        )
    normalized_df = rules.filter("host <> ''").select(
        "verdict", ascii_lower("host"), ifnull("path", lit(""))
    )
    is_valid = expr(
        f"(verdict IN {VERDICTS}) IS TRUE AND left(path, 1) IN ('', '/') AND instr(host, '/') = 0"
    )
    materialized_df, metrics = materialize_with_metrics(
        normalized_df.toDF(*Rule._fields),
        size=F.sum(octet_length(concat("host", "path"))),
        faulty=count_if(~is_valid),
    )
    if metrics["faulty"]:
        raise ValueError(
            f"a rule needs a verdict in {VERDICTS}, a host without a slash and a path starting with one"
        )
    return materialized_df, metrics["size"] or 0


def _match_in_trie(urls: DataFrame, rules: DataFrame) -> DataFrame:
    broadcast_trie = urls.sparkSession.sparkContext.broadcast(RuleTrie(rules.collect()))
    match_type = pa.struct({"verdict": pa.string(), "rule": pa.string()})

    def match_addresses(addresses: pa.Array) -> pa.Array:
        dict_encoded = addresses.dictionary_encode()
        parts = (
            address.decode("utf-8", "replace").partition("/")
            for address in dict_encoded.dictionary.to_pylist()
        )
        matches = (
            broadcast_trie.value.match(host, slash + rest)
            for host, slash, rest in parts
        )
        return pa.array(
            [match and (match.verdict, match.rule) for match in matches], match_type
        ).take(dict_encoded.indices)

    match_udf = make_text_udf(
        urls.sparkSession, match_addresses, "verdict string, rule string"
    )
    return urls.withColumn("match", match_udf(concat("host", "path").cast("binary")))


def _match_by_join(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute the same matches without a broadcast trie, by joining distinct addresses to rules on host suffix."""
    labels = split("host", r"\.")
    suffixes = transform(
        labels, lambda _, i: array_join(F.slice(labels, i + 1, size(labels)), ".")
    )
    addresses = (
        urls.select("host", "path").distinct().withColumn("suffix", explode(suffixes))
    )
    precedence = "struct(length(host || path) AS length, length(host) AS host_length, verdict, host || path AS rule)"
    rule_lookup = weigh(
        rules.selectExpr("host AS suffix", "path AS prefix", f"{precedence} AS match")
    )
    matches = join_by_size(addresses, rule_lookup, "suffix").filter(
        "startswith(path, prefix)"
    )
    best_matches = matches.groupBy("host", "path").agg(F.max("match").alias("match"))
    return join_by_size(urls, weigh(best_matches), ["host", "path"], "left")


def judge_urls(
    pages: DataFrame,
    rules: DataFrame | Iterable[Rule],
    default: str = "allow",
    max_trie_bytes: int = 8 << 20,
) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from each row's ``url``, the longest matching ``rule`` and its ``verdict``.

    Ties are broken by the longer host, then in favor of the block rule. If no rule matches, the rule is null and
    the verdict is ``default``. Hosts are ASCII-lowercased and retain any port or username; paths are compared
    exactly. A null URL, or one without ``://``, has an empty host and path. All rows, including duplicates, and all
    columns are preserved, except that existing columns with those four names are replaced.

    A rules DataFrame has the columns of :class:`Rule`; a null path is treated as empty and a rule without a host is
    ignored. Rule sets with up to ``max_trie_bytes`` of text are broadcast, which avoids shuffling the pages. Larger
    rule sets are joined.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}, not {default!r}")
    rules, rule_bytes = _validate_rules(pages.sparkSession, rules)
    host, path = (
        regexp_extract(ifnull("url", lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    urls = pages.select(
        struct("*").alias("doc"), ascii_lower(host).alias("host"), path.alias("path")
    )
    match_rules = _match_in_trie if rule_bytes <= max_trie_bytes else _match_by_join
    return unpack_documents(
        match_rules(urls, rules),
        host=col("host"),
        path=col("path"),
        rule=col("match.rule"),
        verdict=coalesce("match.verdict", lit(default)),
    )
