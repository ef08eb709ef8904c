"""Tests for the URL filter against brute-force rule matching. All hosts are fictitious."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from foldcast.core.tables import create_local_table
from foldcast.llm.url_filter import ALLOW, BLOCK, DigestArray, UrlFilter
from tests.helpers import assert_rows, get_physical_plan

RULES_SCHEMA = "host string, path string, action string"


def test_applies_longest_matching_rule_across_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("foldcast.llm.url_filter.FILE_BYTES", 1000)
    rng = random.Random(1)

    def generate_host_and_path(n_labels, n_chars):
        host = ".".join(rng.choices(["a", "b", "ab", "é"], k=n_labels))
        return host, "/" + "".join(rng.choices("x/é", k=n_chars))

    rule_keys = (
        generate_host_and_path(rng.randint(1, 3), rng.randint(0, 3)) for _ in range(150)
    )
    rules = {key: rng.choice([ALLOW, BLOCK]) for key in rule_keys}
    urls = [
        generate_host_and_path(rng.randint(1, 5), rng.randint(0, 5))
        for _ in range(1000)
    ]

    def find_longest_match(host, path):
        matches = [
            (len(h + p), len(h), h + p, action)
            for (h, p), action in rules.items()
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(matches)[2:] if matches else (None, BLOCK)

    rules_df = create_local_table(
        spark, [(*key, action) for key, action in rules.items()], RULES_SCHEMA
    )
    UrlFilter.build(rules_df, str(tmp_path))
    url_filter = UrlFilter.open(spark, str(tmp_path))
    pages = create_local_table(
        spark, [(f"http://{host}{path}",) for host, path in urls], "url string"
    )
    result = url_filter.judge(pages, default=BLOCK)
    assert len(url_filter.files) > 2
    assert "Exchange" not in get_physical_plan(result)
    assert_rows(result.drop("url"), [(*url, *find_longest_match(*url)) for url in urls])


def test_handles_edge_case_urls_and_rules(spark, tmp_path):
    rules = [
        ("Bad.test", None, BLOCK),
        ("bad.test", "ok", ALLOW),
        ("both.test", "/", ALLOW),
        ("both.test", "/", BLOCK),
        (None, "/", BLOCK),
        ("test", "/", None),
    ]
    long_host = "x." * 50_000 + "bad.test"
    expected = [
        (None, "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        ("bad.test/x", "", "", None, ALLOW),
        ("HTTP://É.BAD.test?to=http://a/b", "É.bad.test", "", "bad.test", BLOCK),
        ("http://bad.test/okay#/x", "bad.test", "/okay", "bad.test/ok", ALLOW),
        ("http://bad.test/OK", "bad.test", "/OK", "bad.test", BLOCK),
        ("http://notbad.test/", "notbad.test", "/", None, ALLOW),
        ("http://both.test", "both.test", "", None, ALLOW),
        *[("http://both.test/\n", "both.test", "/\n", "both.test/", BLOCK)] * 2,
        (f"http://{long_host}", long_host, "", "bad.test", BLOCK),
    ]
    pages = create_local_table(spark, [row[:1] for row in expected], "url string")
    pages = pages.selectExpr("*", "1 AS host", "2 AS path")
    url_filter = UrlFilter.build(
        create_local_table(spark, rules, RULES_SCHEMA), str(tmp_path / "with space")
    )
    assert_rows(url_filter.judge(pages.selectExpr("*", "3 AS rule")), expected)
    assert url_filter.judge(pages.limit(0)).isEmpty()

    empty_filter = UrlFilter.build(
        create_local_table(spark, [], RULES_SCHEMA), str(tmp_path / "empty")
    )
    assert_rows(
        empty_filter.judge(pages).select("rule", "verdict").distinct(), [(None, ALLOW)]
    )


def test_resolves_hash_collisions_by_comparing_strings():
    digests = DigestArray(
        np.array([1, 7, 7, 9]), pa.array(list("abcd")), np.array([0, 0, 1, 1])
    )
    flags = digests.find(np.array([7, 7, 7, 9, 10, 0]), pa.array(list("bcxdda")))
    assert flags.tolist() == [0, 1, -1, 1, -1, -1]
