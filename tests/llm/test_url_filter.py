from __future__ import annotations

import itertools
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from covermill.llm import equivalent_sql, queries
from covermill.llm.url_filter import VERDICTS, Rule, judge_urls
from tests.helpers import assert_rows, frame, physical_plan, sample_tables
from tests.llm.corpus import (
    assert_matches_corpus_sql,
    preserves_conflicting_columns,
    with_conflicting_columns,
)

# All URLs in this file are synthetic test data.
EDGE_CASE_URLS = [
    *[
        None,
        "",
        "example.com/en/",
        "://",
        "http:///en/",
        "http://example.com",
        "http://example.com?x=/en/",
    ],
    *[
        "HTTP://WWW.Example.COM/en/",
        "http://É.example.com/EN/",
        "http://example.com/en",
        "http://example.com//en/",
    ],
    *[
        "http://badexample.com/en/",
        "http://example.com:80/en/",
        "http://a.www.example.com/en/#/",
        "http://net/es/\n",
    ],
    *[
        "x?u=ftp://a.net/fr/b://c",
        "http://example.com./en/",
        "http://" + "a." * 20_000 + "net/fr/" + "b/" * 20_000,
    ],
]


def pages(spark, urls):
    return frame(spark, "url string", [(url,) for url in urls])


@pytest.mark.parametrize("max_trie_bytes", [1 << 20, 0], ids=["trie", "join"])
def test_longest_matching_rule_takes_precedence(spark, max_trie_bytes):
    hosts = [
        ".".join(labels)
        for count in (1, 2, 3)
        for labels in itertools.product(["a", "ab"], repeat=count)
    ]
    paths = ["", "/", "/a", "/ab", "/a/", "/a/b", "/a/b/", "//", "/ab/a"]
    rng = random.Random(4)
    rules = [
        Rule(rng.choice(VERDICTS), rng.choice(hosts), rng.choice(paths))
        for _ in range(50)
    ]

    def build_expected_row(host, path):
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        best = max(
            matches,
            key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
            default=None,
        )
        return (
            host,
            path,
            best and best.host + best.path,
            best.verdict if best else "block",
        )

    host_path_pairs = list(itertools.product([*hosts, "b"], paths)) * 2
    pages_df = with_conflicting_columns(
        pages(spark, [f"x://{host}{path}?q" for host, path in host_path_pairs]),
        "host",
        "rule",
    )
    result = judge_urls(pages_df, rules, "block", max_trie_bytes)
    assert_rows(
        result.select("host", "path", "rule", "verdict"),
        [build_expected_row(*pair) for pair in host_path_pairs],
    )
    assert preserves_conflicting_columns(result)


def test_accepts_rules_as_dataframe(spark):
    rules = frame(
        spark,
        "verdict string, host string, path string",
        [("block", "A.Org", None), ("block", None, "/")],
    )
    result = judge_urls(pages(spark, ["x://a.org", "x://b.org/"]), rules)
    assert_rows(result.select("rule", "verdict"), [("a.org", "block"), (None, "allow")])
    assert "Exchange" not in physical_plan(result)


@pytest.mark.parametrize(
    "rule",
    [Rule("deny", "a"), Rule(None, "a"), Rule("block", "a", "x"), Rule("block", "a/")],
)
def test_rejects_invalid_rule(spark, rule):
    with pytest.raises(ValueError, match="a rule needs"):
        judge_urls(pages(spark, []), [rule])


def test_matches_rule_with_deeply_nested_path(spark):
    result = judge_urls(
        pages(spark, ["x://a" + "/b" * 5_001]), [Rule("block", "a", "/b" * 5_000)]
    )
    assert_rows(result.select("verdict"), [("block",)])


def test_handles_empty_pages_or_rules(spark):
    assert_rows(judge_urls(pages(spark, []), queries.URL_RULES), [])
    assert_rows(judge_urls(pages(spark, [None]), []), [(None, "", "", None, "allow")])


def test_page_url_verdicts_matches_equivalent_sql(spark, tmp_path):
    pq.write_table(
        pa.table({"page_id": range(len(EDGE_CASE_URLS)), "url": EDGE_CASE_URLS}),
        tmp_path / "pages.parquet",
    )
    for tables_dir in (sample_tables("sf0.1"), str(tmp_path)):
        result = queries.page_url_verdicts(spark, tables_dir)
        assert_matches_corpus_sql(
            result, equivalent_sql.PAGE_URL_VERDICTS, tables_dir, "pages"
        )
