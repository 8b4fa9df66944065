"""URL filtering with allow and block rules, indexed by their rarest literal token.

A rule has the form ``host`` or ``host/path``. It matches a URL on that host or any subdomain whose
path starts with the rule's path. ``*`` matches any characters within the host or the path, and
``^`` matches a word boundary. For example, ``example.com/de/`` matches one section of a site, and
``*^casino^*`` matches every host containing that word.

Each rule is indexed by one token that every matching URL must contain. URLs are joined to rules on
their tokens, and regular expressions are evaluated only for those candidates. The cost per URL
therefore depends on the number of candidate rules, not on the total number of rules.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    inline,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    when,
)

from hazelake.llm.corpus import broadcast_if_small, read_pages
from hazelake.llm.text import ascii_lower

RULE_SCHEMA = "rule string, verdict string, priority int"

# Site-specific rules, which take precedence over the patterns below.
SITE_PRIORITY = 1
SITE_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}

# Blocklists of gambling, adult, pharma, spam and advertising host keywords, and non-content paths.
BLOCKED_HOST_WORDS = """
    bets betting casino gambling poker adult porn xxx pills viagra spam ads adserver
""".split()
BLOCKED_PATHS = ("/wp-admin^", "/wp-login^", "/*^checkout/", "/*^unsubscribe^")

_URL_PARTS = r"://([^/?#]*)([^?#]*)"
_WORD_BOUNDARY = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"

# Added to every URL's tokens as the join key for rules that have no complete literal word.
_WILDCARD_TOKEN = ""


def url_host(url: Column | str) -> Column:
    """Extract the lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; empty if none."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), _URL_PARTS, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``; empty if there is no host."""
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS, 2)


def default_rules(spark: SparkSession) -> DataFrame:
    """Return the built-in site rules and blocklist patterns as a DataFrame."""
    patterns = [f"*^{word}^*" for word in BLOCKED_HOST_WORDS] + [
        f"*{p}" for p in BLOCKED_PATHS
    ]
    rows = [(rule, verdict, SITE_PRIORITY) for rule, verdict in SITE_RULES.items()]
    rows += [(rule, "block", 0) for rule in patterns]
    structs = (struct(*map(lit, row)).cast(f"struct<{RULE_SCHEMA}>") for row in rows)
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path`` and the best match's ``rule``, ``priority`` and ``verdict``.

    ``rules`` follows ``RULE_SCHEMA``. Matching rules are ranked by highest priority, then longest
    rule, then block over allow, then descending rule text. If none matches, the verdict is
    ``default``. Rules with a null text or verdict are ignored, and a null priority ranks lowest.

    A null URL, or one without ``://``, has an empty host and path. All rows are preserved,
    including duplicates, and existing columns with any of the five output names are overwritten.
    """
    parsed_pages = pages.drop("rule", "priority", "verdict").withColumns(
        {"host": url_host("url"), "path": url_path("url")}
    )
    tokens = split(ascii_lower(concat("host", "path")), "[^a-z0-9]+")
    url_tokens = parsed_pages.select(
        "host",
        "path",
        explode(array_union(tokens, lit([_WILDCARD_TOKEN]))).alias("token"),
    )
    precedence = struct("priority", length("rule"), "verdict", "rule")
    best_matches = (
        url_tokens.join(index_rules(rules, url_tokens.select("token")), "token")
        .filter(regexp_like(concat("host", "path"), col("expression")))
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("winner"))
        .select("host", "path", "winner.rule", "winner.priority", "winner.verdict")
    )
    classified_pages = parsed_pages.join(best_matches, ["host", "path"], "left")
    return classified_pages.withColumn("verdict", coalesce("verdict", lit(default)))


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each distinct rule with its regex ``expression`` and its rarest ``token`` in URLs."""
    rule_columns = ("rule", "verdict", "priority")
    token_rank = struct(coalesce("count", lit(0)), -length("token"), "token")
    return broadcast_if_small(
        rules.dropna(subset=["rule", "verdict"])
        .select(*rule_columns, explode(_literal_tokens(col("rule"))).alias("token"))
        .join(url_tokens.groupBy("token").count(), "token", "left")
        .groupBy(*rule_columns)
        .agg(min_by("token", token_rank).alias("token"))
        .withColumn("expression", _rule_to_regex(col("rule")))
    )


def _literal_tokens(rule: Column) -> Column:
    """Extract a rule's tokens that are not next to a wildcard. Paths implicitly end in one."""
    pattern = when(rule.contains("/"), concat(rule, lit("*"))).otherwise(rule)
    token_regex = lit(r"(?<![a-z0-9*])[a-z0-9]++(?!\*)")
    tokens = regexp_extract_all(ascii_lower(pattern), token_regex, 0)
    return when(size(tokens) > 0, tokens).otherwise(lit([_WILDCARD_TOKEN]))


def _rule_to_regex(rule: Column) -> Column:
    """Convert a rule to a regular expression over the concatenated host and path."""

    def translate_pattern(pattern: Column, wildcard_regex: str) -> Column:
        escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
        with_boundaries = replace(escaped, lit("^"), lit(_WORD_BOUNDARY))
        return regexp_replace(with_boundaries, r"\*+", wildcard_regex)

    host = ascii_lower(substring_index(rule, "/", 1))
    return concat(
        when(host.startswith("*"), "(?s)^").otherwise(r"(?s)^(?:[^/]*\.)?"),
        translate_pattern(host, "[^/]*"),
        lit("(?![^/])"),
        translate_pattern(regexp_extract(rule, "(?s)/.*", 0), ".*"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict under the default rules and the deciding site rule or pattern."""
    classified_pages = apply_url_rules(
        read_pages(spark, data_dir), default_rules(spark)
    )
    is_site_rule = col("priority") == SITE_PRIORITY
    return classified_pages.select(
        "page_id",
        "host",
        "path",
        when(is_site_rule, col("rule")).alias("rule"),
        "verdict",
        when(~is_site_rule, col("rule")).alias("pattern"),
    )
