"""Test URL canonicalization, the blocked Bloom filter and verdicts against plain Python. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tallymill.llm import url_filter
from tallymill.llm.url_filter import (
    SiteRule,
    UrlList,
    filter_blocked_urls,
    classify_urls,
)
from tallymill.llm.urls import canonical_url, extract_host, extract_path
from tallymill.sources.tables import create_local_df
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpus import assert_columns_preserved, documents

PAGE_SCHEMA = "page_id bigint, url string"
RULES = [
    SiteRule("block", "net", "/"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
]


def make_url_list(spark, urls, **kwargs):
    return UrlList.of(
        create_local_df(spark, [(url,) for url in urls], "url string"), **kwargs
    )


def test_extracts_host_and_path_and_canonicalizes_url(spark):
    cases = [
        (
            "HTTPS://WWW.Example.ORG/A/b/?y=2&x=1#top",
            "www.example.org",
            "/A/b/",
            "example.org/A/b?x=1&y=2",
        ),
        ("http://me:pw@example.org.:80", "me:pw@example.org.:80", "", "example.org/"),
        (
            "http://example.org:8080?utm_source=x&gclid",
            "example.org:8080",
            "",
            "example.org:8080/",
        ),
        (
            "http://a.b/x/./../../z//%7e%2f%zz%?q=%41&",
            "a.b",
            "/x/./../../z//%7e%2f%zz%",
            "a.b/z/~%2F%zz%?q=A",
        ),
        ("http://a.b/x/%2E%2e/y?utm=1#?z", "a.b", "/x/%2E%2e/y", "a.b/y?utm=1"),
        ("x?to=ftp://ÉA.b/c\nd://e", "Éa.b", "/c\nd://e", "Éa.b/c\nd:/e"),
        ("file:///etc", "", "/etc", None),
        ("example.org/a", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ]
    urls_df = create_local_df(spark, [case[:1] for case in cases], "url string")
    url = F.col("url")
    assert_same_rows(
        urls_df.select(url, extract_host(url), extract_path(url), canonical_url(url)),
        cases,
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    urls_df = spark.range(120_000).select(
        "id", F.format_string("http://h%d.org/", "id").alias("url")
    )
    probed_df = UrlList.of(urls_df.where("id < 20000")).probe(
        urls_df.withColumn("canonical_url", canonical_url(urls_df.url))
    )
    positive_counts = dict(
        probed_df.groupBy(F.col("id") < 20_000).agg(F.count_if("possible")).collect()
    )
    assert positive_counts[True] == 20_000 and 0 < positive_counts[False] < 200


def reference_verdict(url, is_listed):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    host = host.lower()
    matching_rules = [
        r
        for r in RULES
        if (host == r.host or host.endswith(f".{r.host}")) and path.startswith(r.path)
    ]
    rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return (
        host,
        path,
        rule and rule.name,
        rule.verdict if rule else "block" if is_listed else "allow",
        is_listed,
    )


@pytest.mark.parametrize("large", [False, True])
def test_verdicts_are_exact_with_an_undersized_bloom_filter(
    spark, request, monkeypatch, stored_plans, large
):
    if large:
        request.getfixturevalue("as_if_large")
    monkeypatch.setattr(url_filter, "MAX_BLOCKS", 2)
    rng = random.Random(1)
    hosts = [
        "net",
        "a.net",
        "example.net",
        "m.example.net",
        "myexample.net",
        "example.com",
        "b.org",
        "b.com",
        "xnet",
    ]
    urls = [
        f"{host}/{folder}/{n}"
        for host in hosts
        for folder in ("en", "de", "fr", "end")
        for n in range(25)
    ]
    listed_urls = set(rng.sample(urls, 300))
    page_urls = urls + [min(listed_urls)] * 450
    url_templates = ["http://{}", "https://WWW.{}/", "http://{}?utm_medium=feed#top"]
    rows = [
        (page_id, rng.choice(url_templates).format(url))
        for page_id, url in enumerate(page_urls)
    ]
    blocklist = make_url_list(spark, [f"https://{url}" for url in listed_urls])
    pages_df = documents(spark, rows, PAGE_SCHEMA)

    classified_df = classify_urls(pages_df, blocklist, RULES)
    expected = [
        (page_id, *reference_verdict(raw_url, url in listed_urls))
        for (page_id, raw_url), url in zip(rows, page_urls)
    ]
    assert_same_rows(
        classified_df.select(
            "page.page_id", "host", "path", "rule", "verdict", "listed"
        ),
        expected,
    )
    probe_counts_df = (
        blocklist.probe(classified_df.where("NOT listed").select("canonical_url"))
        .groupBy("possible")
        .count()
    )
    assert len(probe_counts_df.collect()) == 2
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        " ".join([get_physical_plan(classified_df), *stored_plans]),
    )
    assert any("ShuffledHashJoin" in plan for plan in stored_plans)


def test_skewed_listed_url_is_spread_across_partitions(spark, as_if_large, uncoalesced):
    pages_df = documents(
        spark,
        [(n, f"http://a.org/{n if n % 3 else 'hot'}") for n in range(300)],
        PAGE_SCHEMA,
    )
    classified_df = classify_urls(
        pages_df, make_url_list(spark, ["http://a.org/hot"])
    ).select("listed", F.spark_partition_id())
    assert (
        len(
            {
                partition_id
                for is_listed, partition_id in classified_df.collect()
                if is_listed
            }
        )
        == 3
    )


def test_equal_length_rules_prefer_longer_host_then_block(spark):
    rules = [SiteRule("block", "org", "/ab"), SiteRule("allow", "a.org", "/")]
    rules += [SiteRule("allow", "b.com"), SiteRule("block", "b.com")]
    pages_df = documents(
        spark,
        [(1, "http://a.org/abc"), (2, "http://b.com"), (3, "http://a.org")],
        PAGE_SCHEMA,
    )
    classified_df = classify_urls(pages_df, make_url_list(spark, []), rules).select(
        "page.page_id", "rule", "verdict"
    )
    assert_same_rows(
        classified_df,
        [(1, "a.org/", "allow"), (2, "b.com", "block"), (3, None, "allow")],
    )
    with pytest.raises(ValueError):
        SiteRule("maybe", "org")


def test_handles_edge_case_rows(spark, as_if_large):
    long_url = "http://a.org/" + "x/" * 3_000 + "y" * 200_000
    allowed_rows = [
        (1, None),
        (2, ""),
        (None, "http://b.org/"),
        (3, "http://b.org/"),
        (3, "http://b.org/"),
        (4, long_url + "z"),
    ]
    rows = [*allowed_rows, (5, long_url), (None, long_url), (6, "http://a.net/")]
    pages_df = documents(spark, rows, PAGE_SCHEMA)
    pages_df = pages_df.withColumns(
        dict.fromkeys(
            ["page", "host", "verdict", "canonical_url", "block"], F.lit("mine")
        )
    )
    allowed_df = filter_blocked_urls(
        pages_df,
        make_url_list(spark, [None, "", "no scheme", long_url, long_url]),
        RULES,
    )
    assert_same_rows(
        allowed_df.select("page_id", "url", "verdict"),
        [(*row, "mine") for row in allowed_rows],
    )
    assert_columns_preserved(allowed_df, pages_df)
    assert (
        classify_urls(
            documents(spark, [], PAGE_SCHEMA), make_url_list(spark, [long_url])
        ).collect()
        == []
    )
