"""Allow or block URLs according to a rule table, using only built-in Spark functions.

A *site* rule is ``host`` or ``host/path``. It matches that host and its subdomains, ignoring case,
when the URL path starts with the rule's. A *pattern* matches anywhere in a URL, ignoring case::

    *    zero or more characters
    ^    one character other than A-Z and 0-9, or the end of the URL
    |    first or last in a pattern: the start or the end of the URL
    ||   first in a pattern: the start of the host, or of any of its labels

Each rule is compiled to a regular expression and indexed by whichever of its literal tokens occurs
in the fewest URLs. A URL is only tested against the rules indexed by its own tokens.
A rule without a whole token, such as ``*spam*``, has to be tested against every URL.
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tierseries.llm.words import text_or_empty
from tierseries.scratch import stage_to_parquet
from tierseries.sizing import KeyBloomFilter, prepare_join_lookup, salted_join

ALLOW, BLOCK = "allow", "block"

# Block adult, gambling and spam sites, non-content pages, and downloads.
DEFAULT_PATTERNS = dict.fromkeys(
    """
    ||adult^ ^porn^ ^xxx^ ^casino^ ^viagra^ ^cheap^pills^ ^payday^loans^ ^spam^farm^ ^link^farm^
    /wp-admin/ /wp-login.php^ /login? ^add-to-cart= ^phpsessid= ^jsessionid=
    .apk| .exe| .iso| .zip|
    """.split(),
    BLOCK,
)

_RULES_SCHEMA = "array<struct<rule: string, is_site: boolean, verdict: string>>"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_REGEX = "://([^/?#]*+)([^?#]*+)"
_TOKEN_REGEX = "[a-z0-9]++"
# A whole token is delimited on both sides, so it is also a token of every URL the rule matches.
_WHOLE_TOKEN_REGEX = f"(?<=[^a-z0-9*]){_TOKEN_REGEX}(?=[^a-z0-9*])"
_MATCH_ALL_TOKEN = ""
_ANCHORED_BODY_REGEX = r"(?s)\A(\|{0,2})(.*?)(\|?)\z"
_HOST_LABEL_REGEX = r"(?>.*?://)(?:[^/?#]*?\.)??"
_SEPARATOR_REGEX = r"(?:[^a-z0-9]|\z)"

# When several rules match a URL, the one that sorts highest by these columns takes precedence.
_PRECEDENCE_COLUMNS = ("is_site", "length", "verdict", "rule")


def create_rule_table(
    spark: SparkSession,
    sites: Mapping[str, str],
    patterns: Mapping[str, str] = DEFAULT_PATTERNS,
) -> DataFrame:
    """Create a table of ``rule``, ``is_site`` and ``verdict``. Prefer files for long rule lists."""
    rules = [
        {"rule": rule, "is_site": is_site, "verdict": verdict}
        for is_site, verdicts in ((True, sites), (False, patterns))
        for rule, verdict in verdicts.items()
    ]
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(json.dumps(rules)), _RULES_SCHEMA))
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_inline_bytes: int = 2**20,
) -> DataFrame:
    """Add the ``host``, ``path``, ``verdict`` and best matching ``rule`` for each ``url``.

    Site rules (``is_site``) take precedence over patterns, then longer rules, then block over
    allow, then the rule that sorts last. If no rule matches, ``rule`` is null and the verdict is
    ``default``. A null URL is treated as empty, and a URL without ``://`` has an empty host and
    path. Rules with a null or empty field, or with an unknown verdict, raise an error.

    A rule index of up to ``max_inline_bytes`` is inlined as a literal, so pages are not shuffled.
    A larger index is joined instead, with the same result.
    """
    url = text_or_empty("url")
    index = stage_to_parquet(index_rules(rules, pages), "url-index")
    n_rules, n_bytes = index.agg(
        F.count("*"), F.sum(F.octet_length(F.to_json(_rule_struct())))
    ).first()
    if (n_bytes or 0) <= max_inline_bytes:
        matches = F.filter(
            _lookup_candidate_rules(url, index, n_rules),
            lambda x: F.regexp_like(url, x.regex),
        )
        matched = pages.select(
            F.struct("*").alias("page"), F.array_max(matches).alias("best")
        )
    else:
        matched = _match_rules_by_join(
            pages.select(F.struct("*").alias("page"), url.alias("url")), index
        )
    return _with_verdicts(matched, default)


def filter_allowed_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the rows that :func:`classify_urls` allows, with only their original columns."""
    classified = classify_urls(
        pages.select("url", F.struct("*").alias("whole")), rules, default
    )
    return classified.filter(F.col("verdict") == ALLOW).select("whole.*")


def index_rules(rules: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each rule's ``regex``, its rarest ``token``, and the ``n_urls`` containing that token.

    A rule with a token that occurs in no URL can never match, so it is dropped.
    """
    rule_tokens = (
        _compile_rules(rules).withColumn("token", F.explode("tokens")).drop("tokens")
    )
    url_tokens = pages.select(
        F.explode(_tokenize_url(text_or_empty("url"))).alias("token")
    )
    counts = (
        KeyBloomFilter(rule_tokens, ["token"])
        .passing(url_tokens)
        .groupBy("token")
        .count()
    )
    token_frequency = F.struct(F.zeroifnull("count").alias("n_urls"), "token")
    return (
        rule_tokens.join(prepare_join_lookup(counts), "token", "left")
        .groupBy(*_PRECEDENCE_COLUMNS, "regex")
        .agg(F.min(token_frequency).alias("rarest"))
        .select(*_PRECEDENCE_COLUMNS, "regex", "rarest.*")
        .filter(F.col("n_urls") > 0)
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    rule, is_site = F.col("rule"), F.col("is_site")
    is_valid = (rule != "") & is_site.isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)
    error_message = F.format_string(
        "not a usable rule: %s, %s, %s", rule, is_site, "verdict"
    )
    delimited = F.concat(
        F.lit("."), rule, F.when(rule.contains("/"), "").otherwise("/")
    )
    literal = _ascii_lower(F.when(is_site, delimited).otherwise(rule))
    tokens = F.regexp_extract_all(literal, F.lit(_WHOLE_TOKEN_REGEX), 0)
    tokens = F.when(F.size(tokens) > 0, tokens).otherwise(
        F.array(F.lit(_MATCH_ALL_TOKEN))
    )
    return rules.withColumn("length", F.length(rule)).select(
        *_PRECEDENCE_COLUMNS,
        F.when(is_site, _site_regex(rule))
        .otherwise(_pattern_regex(rule))
        .alias("regex"),
        F.when(is_valid, tokens)
        .otherwise(F.raise_error(error_message))
        .alias("tokens"),
    )


def _site_regex(rule: Column) -> Column:
    host = F.substring_index(rule, "/", 1)
    path = F.substr(rule, F.length(host) + 1)
    escaped_parts = (
        F.regexp_replace(part, r"\p{Punct}", r"\\$0") for part in (host, path)
    )
    regex = F.format_string(
        rf"(?s)\A{_HOST_LABEL_REGEX}(?i:%s)(?![^/?#])%s", *escaped_parts
    )
    return F.when(rule.rlike("[?#]"), "(?!)").otherwise(regex)


def _pattern_regex(rule: Column) -> Column:
    """Convert a pattern to a regex, using atomic groups between wildcards to avoid backtracking."""
    start, body, end = (
        F.regexp_extract(rule, _ANCHORED_BODY_REGEX, n) for n in (1, 2, 3)
    )
    body = F.regexp_replace(body, r"[\p{Punct}&&[^*^]]", r"\\$0")
    for symbol, replacement in {"^": _SEPARATOR_REGEX, "*": ")(?>.*?"}.items():
        body = F.replace(body, F.lit(symbol), F.lit(replacement))
    start = (
        F.when(start == "||", _HOST_LABEL_REGEX).when(start == "|", "").otherwise(".*?")
    )
    end = F.when(end == "|", r"\z").otherwise("")
    return F.format_string(r"(?is)\A(?>%s%s%s)", start, body, end)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())


def _tokenize_url(url: Column) -> Column:
    tokens = F.regexp_extract_all(_ascii_lower(url), F.lit(_TOKEN_REGEX), 0)
    return F.array_union(tokens, F.array(F.lit(_MATCH_ALL_TOKEN)))


def _rule_struct() -> Column:
    return F.struct(*_PRECEDENCE_COLUMNS, "regex", "token")


def _lookup_candidate_rules(url: Column, index: DataFrame, n_rules: int) -> Column:
    """Look up the rules indexed by a URL's tokens in a hash table inlined as a single literal.

    The table is an array of buckets because Spark map lookups are linear scans.
    """
    buckets = [[] for _ in range(2 * n_rules + 1)]

    def bucket_index(token: Column) -> Column:
        return F.pmod(F.hash(token), F.lit(len(buckets)))

    bucketed = index.select(bucket_index(F.col("token")), _rule_struct().alias("entry"))
    for bucket, entry in bucketed.collect():
        buckets[bucket].append(entry.asDict())
    table_type = ArrayType(ArrayType(bucketed.schema["entry"].dataType))
    table = F.from_json(F.lit(json.dumps(buckets)), table_type)

    def lookup_rules(token: Column) -> Column:
        return F.filter(
            F.get(table, bucket_index(token)), lambda entry: entry.token == token
        )

    return F.flatten(F.transform(_tokenize_url(url), lookup_rules))


def _match_rules_by_join(pages: DataFrame, index: DataFrame) -> DataFrame:
    """Match each distinct URL once, salting the joins to handle skewed tokens and URLs."""
    tokens = (
        pages.select("url")
        .distinct()
        .withColumn("token", F.explode(_tokenize_url(F.col("url"))))
    )
    candidates = salted_join(tokens, index, ["token"], salt_by="url")
    matches = candidates.filter(F.regexp_like("url", "regex"))
    best_matches = matches.groupBy("url").agg(F.max(_rule_struct()).alias("best"))
    return salted_join(pages, best_matches, ["url"], salt_by="page", how="left")


def _with_verdicts(matched: DataFrame, default: str) -> DataFrame:
    host, path = (
        F.regexp_extract(text_or_empty("page.url"), _HOST_AND_PATH_REGEX, n)
        for n in (1, 2)
    )
    output_columns = {
        "host": _ascii_lower(host),
        "path": path,
        "rule": F.col("best.rule"),
        "is_site": F.col("best.is_site"),
        "verdict": F.coalesce("best.verdict", F.lit(default)),
    }
    page = F.col("page")
    for name, column in output_columns.items():
        page = page.withField(name, column)
    return matched.select(page.alias("page")).select("page.*")
