"""Tests for URL rule matching against a brute-force reference. All hosts are synthetic."""

import random
import re

from tests.compare import assert_same_rows
from tests.llm.corpus import create_df, with_conflicting_columns
from tillroll.llm.url_filter import RULE_SCHEMA, classify_urls

PAGES_SCHEMA = "page_id bigint, url string"


def brute_force_verdict(url, rules, default):
    host, path = re.search("://([^/?#]*)([^?#]*)|$", url or "").groups("")
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return host, path, rule, verdict


def test_matches_brute_force_with_nested_rules_edge_case_urls_and_skew(spark):
    rng = random.Random(1)

    def random_host():
        return ".".join(rng.choices(["a", "b", "ab", "é", "a-b"], k=rng.randint(1, 4)))

    def random_path():
        return "/" + "".join(rng.choices("/xyé😀", k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), random_host(), random_path())
        for _ in range(400)
    ]
    rules += [
        (["allow", "block"][n % 2], "deep.test", "/" + "d" * n) for n in range(150)
    ]
    rules += [
        ("allow", "tie.test", "/"),
        ("block", "tie.test", "/"),
        ("allow", "bare.test", ""),
    ]
    urls = [
        f"https://{random_host()}{random_path()}{rng.choice(['', '?q=/x', '#/y'])}"
        for _ in range(1000)
    ]
    urls += [f"http://www.deep.test/{'d' * n}" for n in (0, 63, 64, 129, 50_000)]
    urls += [
        None,
        "",
        "a/x",
        "://",
        "x://A.É?/x",
        "h://a./x",
        "h://a:80/x",
        "h://tie.test/\n",
    ]
    urls += ["h://bare.test", "h://notbare.test/", "h://upper.test/z"]
    pages = [*enumerate(urls), *[(7, "http://a.b/x")] * 500, (None, "http://b/")]

    edge_case_rules = [
        (None, "a", "/"),
        ("block", None, "/"),
        ("maybe", "b", "/"),
        rules[0],
    ]
    rules_df = create_df(
        spark, [*rules, *edge_case_rules, ("allow", "UPPER.test", None)], RULE_SCHEMA
    )
    result_df = classify_urls(
        with_conflicting_columns(create_df(spark, pages, PAGES_SCHEMA)),
        rules_df,
        default="block",
    )
    rules.append(("allow", "upper.test", ""))
    assert_same_rows(
        result_df,
        [
            (page_id, *brute_force_verdict(url, rules, "block"))
            for page_id, url in pages
        ],
    )


def test_handles_empty_rules_and_empty_pages(spark):
    pages = [(1, "http://a.test/x")]
    rules = [("block", "test", "/")]
    result_df = classify_urls(
        create_df(spark, pages, PAGES_SCHEMA), create_df(spark, [], RULE_SCHEMA)
    )
    assert_same_rows(result_df, [(1, "a.test", "/x", None, "allow")])
    assert (
        classify_urls(
            create_df(spark, [], PAGES_SCHEMA), create_df(spark, rules, RULE_SCHEMA)
        ).collect()
        == []
    )
