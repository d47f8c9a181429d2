import random
import re

import pytest

from ledgerline.llm import queries, url_filter
from ledgerline.llm.queries import URL_RULES
from ledgerline.llm.url_filter import classify_urls
from tests.llm.corpora import lower
from tests.support import assert_same_rows, rows, read_stored_rows

PAGE_SCHEMA = "page_id long, url string"
RULE_SCHEMA = "verdict string, host string, path string"


def reference_url_verdict(page_id, url, rules):
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(suffix + prefix), verdict, suffix + prefix)
        for verdict, suffix, prefix in rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return page_id, host, path, rule, verdict


def test_longest_matching_rule_takes_precedence(cluttered, table):
    cases = {
        "https://WWW.Example.NET/en/1?x=/de/#top": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "https://example.net?/": ("example.net", "", None, "allow"),
        "https://example.net:8080/": ("example.net:8080", "/", None, "allow"),
        "https://É.planet/x\ny": ("É.planet", "/x\ny", None, "allow"),
        "a://org/fr/?next=b://net/": ("org", "/fr/", "org/fr/", "allow"),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        cluttered(PAGE_SCHEMA, enumerate(cases)), table(RULE_SCHEMA, *URL_RULES)
    )
    assert rows(classified_df) == [
        (page_id, *expected) for page_id, expected in enumerate(cases.values())
    ]


@pytest.mark.parametrize("prefix_bytes, broadcast_bytes", [(4, 1 << 20), (1, 0)])
def test_prefix_collisions_and_broadcast_threshold_do_not_affect_results(
    table, many_partitions, monkeypatch, prefix_bytes, broadcast_bytes
):
    monkeypatch.setattr(url_filter, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)

    def random_host(max_labels):
        return ".".join(
            rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, max_labels))
        )

    def random_path(max_length):
        return ("/" + "".join(rng.choices("xy/", k=max_length)))[
            : rng.randint(0, max_length)
        ]

    rules = [
        (
            rng.choice(["allow", "block"]),
            f"{random_host(2)}.{random_host(1)}",
            random_path(5),
        )
        for _ in range(300)
    ]
    pages = [
        (rng.choice([None, page_id, 7]), f"http://{random_host(5)}{random_path(7)}")
        for page_id in range(600)
    ]
    pages += [
        (1, "http://" + "a." * 50_000 + "b" + "/x" * 50_000),
        (2, "http://..a.b/"),
        (2, "http://a.b./"),
    ]
    classified_df = classify_urls(
        table(PAGE_SCHEMA, *pages),
        table(RULE_SCHEMA, *rules),
        prefix_bytes=prefix_bytes,
    )
    assert_same_rows(
        classified_df, [reference_url_verdict(*page, rules) for page in pages]
    )


def test_handles_invalid_rules_and_empty_inputs(table):
    pages_df = table(PAGE_SCHEMA, (1, "http://a.net/x"), (2, "http://b.org"))
    rules = [
        ("allow", None, "/"),
        (None, "net", "/"),
        ("skip", "net", "/"),
        ("allow", "ne", "t/"),
    ]
    classified_df = classify_urls(
        pages_df, table(RULE_SCHEMA, *rules, ("allow", "ORG", None)), "block"
    )
    assert rows(classified_df, "rule", "verdict") == [(None, "block"), ("org", "allow")]
    assert rows(classify_urls(pages_df, table(RULE_SCHEMA)), "verdict") == [
        ("allow",),
        ("allow",),
    ]
    assert rows(classify_urls(table(PAGE_SCHEMA), table(RULE_SCHEMA, *URL_RULES))) == []


def test_job_matches_brute_force_reference(spark, data_dir):
    expected = (
        reference_url_verdict(page["page_id"], page["url"], URL_RULES)
        for page in read_stored_rows(data_dir, "pages")
    )
    assert_same_rows(queries.url_filter(spark, data_dir), expected)
