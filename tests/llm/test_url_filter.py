import itertools
import random
import re

from namesake.llm.url_filter import apply_url_rules
from tests.support import rows

RULE_SCHEMA = "host string, path string, verdict string"
PAGE_SCHEMA = "url string, verdict string, key string, `a.b` string"
HOSTS = [
    "net",
    "a.net",
    "b.a.net",
    "c.b.a.net",
    "aa.net",
    "a-b.net",
    "é.org",
    "a.net.org",
    "",
]
PATHS = ["", "/", "/en", "/en/", "/en/x", "/é", "/en/\U0010ffff"]
EDGE_CASE_URLS = [
    None,
    "",
    "a.net/",
    "://",
    "x://A.NET:80/en/",
    "x://B.A.Net?u=y://z/",
    "x://É.org/#/",
]


def judged(url: str | None, rules: list[tuple]) -> tuple:
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = url_match.groups() if url_match else ("", "")
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(rule_host + prefix), len(rule_host), verdict, rule_host + prefix)
        for rule_host, prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return url, "k", None, host, path, rule, verdict


def test_longest_matching_rule_takes_precedence(spark, either_plan):
    rng = random.Random(1)
    host_paths = list(itertools.product(HOSTS, PATHS))
    rules = [
        (*pair, rng.choice(["allow", "block"]))
        for pair in rng.choices(host_paths, k=35)
    ]
    urls = [
        f"https://{sub}{host}{path}?q=/en/"
        for host, path in host_paths
        for sub in ("", "www.")
    ]
    urls += EDGE_CASE_URLS + ["http://a.net/en/hot"] * 60
    invalid_rules = [(None, "/", "block"), ("net", "/", None)]
    result_df = apply_url_rules(
        spark.createDataFrame([(url, "stale", "k", None) for url in urls], PAGE_SCHEMA),
        spark.createDataFrame(rules + invalid_rules, RULE_SCHEMA),
    )
    assert result_df.columns == ["url", "key", "a.b", "host", "path", "rule", "verdict"]
    assert rows(result_df) == rows(judged(url, rules) for url in urls)


def test_handles_empty_pages_or_rules(spark):
    pages = spark.createDataFrame([("http://a.net/",)], "url string")
    rules = spark.createDataFrame([("NET", None, "allow")], RULE_SCHEMA)
    assert apply_url_rules(pages.limit(0), rules).count() == 0
    assert apply_url_rules(pages, rules.limit(0), default="block").first()[-2:] == (
        None,
        "block",
    )
