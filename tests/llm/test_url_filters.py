"""Test URL filtering against brute-force matching of every rule. All URLs are synthetic."""

import random

import duckdb
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.builders import get_query_plan
from tests.comparing import assert_same_rows
from tests.llm.corpus import sort_rows, collect_sorted_rows, with_conflicting_columns
from tierseries.llm import queries
from tierseries.llm.url_filters import (
    ALLOW,
    BLOCK,
    index_rules,
    classify_urls,
    filter_allowed_urls,
    create_rule_table,
)

EDGE_CASE_URLS = [
    *[
        None,
        "",
        "no scheme.net/",
        "://net/",
        "http://a.net",
        "http://a.net?x=/",
        "http://a.net#/",
    ],
    *[
        "HTTP://WWW.Example.NET/en/A",
        "http://example.net/EN/",
        "http://notexample.net/en/",
    ],
    *[
        "http://planet/",
        "http://a.net:80/",
        "http://a.org/?to=http://b.net/",
        "http://É.K.net/\n",
    ],
    *[
        "http://\u212a.org/fr/",
        "x\n://example.com/de/",
        "http://a.org/" + "long/" * 40_000,
    ],
]


def make_pages_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")


def lower(text):
    return text.encode().lower().decode()


def split_host_and_path(url):
    host_and_path = url.partition("://")[2].split("?")[0].split("#")[0]
    host, slash, path = host_and_path.partition("/")
    return lower(host), slash + path


def site_fits(rule, url):
    (host, path), (rule_host, slash, rule_path) = split_host_and_path(
        url
    ), rule.partition("/")
    return f".{host}".endswith(f".{lower(rule_host)}") and path.startswith(
        slash + rule_path
    )


def pattern_fits(rule, url):
    """Return whether the pattern matches the URL, tracking all reachable positions in the URL."""
    rule, url = lower(rule), lower(url)
    positions = set(range(len(url) + 1))
    if rule.startswith("||"):
        host_start = url.find("://") + 3
        host = split_host_and_path(url)[0]
        label_starts = {
            host_start + n for n, char in enumerate(f".{host}") if char == "."
        }
        rule, positions = rule[2:], label_starts if "://" in url else set()
    elif rule.startswith("|"):
        rule, positions = rule[1:], {0}
    for char in rule.removesuffix("|"):
        if char == "*":
            positions = set(range(min(positions, default=len(url) + 1), len(url) + 1))
        elif char == "^":
            separator_positions = [
                n for n in positions if not url[n : n + 1].encode().isalnum()
            ]
            positions = {min(n + 1, len(url)) for n in separator_positions}
        else:
            positions = {n + 1 for n in positions if url.startswith(char, n)}
    return len(url) in positions if rule.endswith("|") else bool(positions)


def reference_verdict(url, site_rules, pattern_rules):
    url = url or ""
    matches = [
        (matcher is site_fits, len(rule), verdict, rule)
        for matcher, rules in ((site_fits, site_rules), (pattern_fits, pattern_rules))
        for rule, verdict in rules.items()
        if matcher(rule, url)
    ]
    is_site, _, verdict, rule = max(matches, default=(None, 0, ALLOW, None))
    return (*split_host_and_path(url), rule, is_site, verdict)


@pytest.mark.parametrize("max_inline_bytes", [2**20, 0], ids=["inline", "joined"])
def test_random_rules_match_brute_force_reference(scattered, max_inline_bytes):
    rng = random.Random(1)
    words = ["a", "ab", "B", "ba", "c7", "é", "net", "org", "$"]

    def make_segments(separators, count_range):
        return "".join(
            rng.choice(separators) + rng.choice(words)
            for _ in range(rng.randint(*count_range))
        )

    def make_rules(make_rule):
        return {make_rule(): rng.choice([ALLOW, BLOCK]) for _ in range(60)}

    site_rules = make_rules(
        lambda: make_segments(".", (2, 2))[1:]
        + make_segments("/", (0, 1))
        + rng.choice(["", "/"])
    )
    site_rules |= queries.SITE_RULES | {"a.org/?to": BLOCK}
    affixes = [["", "", "|", "||", "^", "|http*"], ["", "", "|", "^", "*"]]
    pattern_rules = make_rules(
        lambda: rng.choice(affixes[0])
        + make_segments("./^*", (2, 3))[1:]
        + rng.choice(affixes[1])
    )
    urls = [
        f"http://{make_segments('.', (1, 3))[1:]}{make_segments('///?#.', (0, 4))}"
        for _ in range(400)
    ]
    urls += EDGE_CASE_URLS[:-1] * 2

    rules_df = create_rule_table(scattered, site_rules, pattern_rules)
    classified_df = classify_urls(
        make_pages_df(scattered, urls), rules_df, max_inline_bytes=max_inline_bytes
    )
    expected = [
        (n, url, *reference_verdict(url, site_rules, pattern_rules))
        for n, url in enumerate(urls)
    ]
    assert collect_sorted_rows(classified_df) == sort_rows(expected)
    assert all(
        sum(row[5] is is_site for row in expected) > 40
        for is_site in (True, False, None)
    )


def test_rules_are_indexed_by_rarest_complete_token(spark):
    urls = ["http://shop.com/cart", "http://news.com/cart", "http://news.com/"]
    site_rules = dict.fromkeys(["shop.com", "com/cart", "gone.com"], BLOCK)
    pattern_rules = dict.fromkeys(["||news.com/cart|", ".com/*shop*", "*art*"], BLOCK)
    index_df = index_rules(
        create_rule_table(spark, site_rules, pattern_rules), make_pages_df(spark, urls)
    )
    assert {
        rule: entry
        for rule, *entry in collect_sorted_rows(index_df, "rule", "token", "n_urls")
    } == {
        "shop.com": ["shop", 1],
        "com/cart": ["com", 3],
        "||news.com/cart|": ["cart", 2],
        ".com/*shop*": ["com", 3],
        "*art*": ["", 3],
    }


def test_large_blocklist_uses_join_with_at_most_one_candidate_rule_per_url(spark):
    rules_df = spark.range(0, 100_000, 2).selectExpr(
        "printf('site%d.com', id) AS rule", "true AS is_site", "'block' AS verdict"
    )
    pages_df = spark.range(60_000).selectExpr(
        "id", "printf('http://www.site%d.com/', id) AS url"
    )
    assert index_rules(rules_df, pages_df).agg(F.sum("n_urls")).first()[0] == 30_000
    allowed_df = filter_allowed_urls(pages_df, rules_df)
    assert "Join" in get_query_plan(allowed_df) and allowed_df.columns == ["id", "url"]
    assert collect_sorted_rows(allowed_df.groupBy(F.col("id") % 2).count()) == [
        (1, 30_000)
    ]


def test_wildcards_do_not_backtrack_on_long_url(spark):
    rules_df = create_rule_table(
        spark, {}, {"/long/*long*long*long*short": BLOCK, "/long/*long/|": ALLOW}
    )
    classified_df = classify_urls(
        make_pages_df(spark, EDGE_CASE_URLS[-1:]), rules_df, default=BLOCK
    )
    assert collect_sorted_rows(classified_df, "rule", "verdict") == [
        ("/long/*long/|", ALLOW)
    ]


def test_extra_columns_are_preserved_and_empty_rules_allow_all(spark):
    pages_df = with_conflicting_columns(make_pages_df(spark, ["http://a.net/", None]))
    pages_df = pages_df.withColumns(
        dict.fromkeys(["page", "best", "whole", "verdict"], F.lit("mine"))
    )
    assert collect_sorted_rows(
        filter_allowed_urls(pages_df, create_rule_table(spark, {}, {}))
    ) == collect_sorted_rows(pages_df)
    classified_df = classify_urls(
        pages_df, create_rule_table(spark, queries.SITE_RULES)
    )
    expected = [("mine", "mine", verdict) for verdict in (ALLOW, BLOCK)]
    assert collect_sorted_rows(classified_df, "`a.b`", "page", "verdict") == expected


@pytest.mark.parametrize("sites", [{"a.net": "deny"}, {"": BLOCK}, {"a.net": None}])
def test_rejects_invalid_rule(spark, sites):
    with pytest.raises(SparkRuntimeException, match="not a usable rule"):
        classify_urls(
            make_pages_df(spark, ["http://a.net/"]), create_rule_table(spark, sites)
        )


def test_url_verdicts_query_matches_sql_without_shuffle_or_python_udf(
    spark, sample_dir
):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    plan = get_query_plan(verdicts_df)
    assert not any(
        keyword in plan for keyword in ("Exchange", "Python", "Arrow", "from_json")
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
        expected = connection.sql(queries.SITE_RULES_SQL).to_arrow_table()
    site_verdicts_df = verdicts_df.withColumn(
        "verdict", F.when(F.isnotnull("rule"), F.col("verdict"))
    )
    assert_same_rows(site_verdicts_df.drop("pattern"), expected)
    no_site_match_df = (
        verdicts_df.filter(F.isnull("rule"))
        .select(F.isnull("pattern"), "verdict")
        .distinct()
    )
    assert set(collect_sorted_rows(no_site_match_df)) <= {(True, ALLOW), (False, BLOCK)}
