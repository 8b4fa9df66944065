"""Test token-indexed URL rule matching against a brute-force reference."""

import re
from collections import Counter
from random import Random

from hazelake.llm import urls
from hazelake.llm.corpus import read_pages
from hazelake.queries import sql_definition
from tests.comparing import assert_same_rows, run_sql, sorted_tuples
from tests.llm.building import CONFLICTING_COLUMN_NAMES, assert_no_python_udfs, pages


def parse_host_and_path(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    return host.encode().lower().decode(), path


def matches_rule(rule, host, path):
    def compile_pattern(pattern):
        metacharacters = {"*": ".*", "^": "(?:(?<![a-zA-Z0-9])|(?![a-zA-Z0-9]))"}
        return re.compile(
            "".join(metacharacters.get(char) or re.escape(char) for char in pattern),
            re.DOTALL,
        )

    rule_host, slash, rule_path = rule.partition("/")
    host_suffixes = [host.split(".", depth)[-1] for depth in range(host.count(".") + 1)]
    host_matches = any(map(compile_pattern(rule_host.lower()).fullmatch, host_suffixes))
    return host_matches and compile_pattern(slash + rule_path).match(path)


def classify_url_brute_force(url, rules):
    host, path = parse_host_and_path(url)
    matching_rules = [
        (priority, len(rule), verdict, rule)
        for rule, verdict, priority in rules
        if matches_rule(rule, host, path)
    ]
    _, _, verdict, rule = max(matching_rules, default=(0, 0, "allow", None))
    return host, path, rule, verdict


def test_indexed_matching_agrees_with_brute_force(spark):
    rng = Random(1)

    def generate_string(parts, max_parts):
        return "".join(rng.choices(parts, k=rng.randint(1, max_parts)))

    host_parts = ["ad", "S", "net", ".", ".", "-", "é"]
    path_parts = ["en", "A", "/", ".", "1", "(", "\n"]
    page_urls = [
        f"http://{generate_string(host_parts, 5)}/{generate_string([*path_parts, '?', '#'], 4)}"
        for _ in range(600)
    ]
    page_urls += [
        None,
        "",
        "net/",
        "://",
        "x://net",
        "a://b://net/",
        "http://É.NET/",
        f"x://a.net/{'ab/' * 30_000}",
    ]
    rules = [
        (
            generate_string([*host_parts, "*", "^"], 3)
            + rng.choice(["", "/", "/" + generate_string([*path_parts, "*", "^"], 3)]),
            rng.choice(["allow", "block"]),
            rng.randint(0, 1),
        )
        for _ in range(300)
    ]
    pages_df = pages(
        spark,
        [*enumerate(page_urls), (None, page_urls[0]), (1, page_urls[1])],
        clashing=True,
    )
    rules_df = spark.createDataFrame(
        [*rules, (None, "block", 9), ("*", None, 9)], urls.RULE_SCHEMA
    )
    verdicts_df = urls.apply_url_rules(
        pages_df.withColumn("verdict", pages_df.url), rules_df
    )
    actual = sorted_tuples(verdicts_df, "url", "host", "path", "rule", "verdict")
    assert Counter(actual) == Counter(
        (url, *classify_url_brute_force(url, rules))
        for url in page_urls + page_urls[:2]
    )
    assert len({row[3] for row in actual}) > 25
    assert set(sorted_tuples(verdicts_df, *CONFLICTING_COLUMN_NAMES)) == {
        ("extra",) * len(CONFLICTING_COLUMN_NAMES)
    }


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    tokens_df = spark.createDataFrame(
        [("com",)] * 3 + [("shop",)] * 2 + [("en",)], "token string"
    )
    expected = {
        "shop.com/en/": "en",
        "shop.com/en": "shop",
        "*shop.com": "com",
        "*shop*": "",
    }
    rules_df = spark.createDataFrame(
        [(rule, "block", 0) for rule in expected], urls.RULE_SCHEMA
    )
    assert (
        dict(sorted_tuples(urls.index_rules(rules_df, tokens_df), "rule", "token"))
        == expected
    )


def test_default_rules_match_brute_force_and_sql_on_sample_pages(spark, medium_dir):
    rules = sorted_tuples(urls.default_rules(spark))
    expected = []
    for page_id, url in sorted_tuples(read_pages(spark, medium_dir), "page_id", "url"):
        host, path, rule, verdict = classify_url_brute_force(url, rules)
        site, pattern = (rule, None) if rule in urls.SITE_RULES else (None, rule)
        expected.append((page_id, host, path, site, verdict, pattern))
    verdicts_df = urls.url_verdicts(spark, medium_dir)
    assert sorted_tuples(verdicts_df) == expected
    assert_no_python_udfs(verdicts_df)
    assert_same_rows(
        verdicts_df, run_sql(medium_dir, sql_definition(urls.url_verdicts))
    )


def test_handles_empty_pages_or_rules(spark):
    rules_df = urls.default_rules(spark)
    assert urls.apply_url_rules(pages(spark, []), rules_df).collect() == []
    verdicts_df = urls.apply_url_rules(
        pages(spark, [(1, "http://a.net/")]), rules_df.limit(0), default="block"
    )
    assert sorted_tuples(verdicts_df, "rule", "verdict") == [(None, "block")]
