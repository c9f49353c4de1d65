"""Test URL classification and rule mining against brute force. All URLs are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from plantlake.llm.jobs import URL_LIST, url_verdicts
from plantlake.llm.url_filter import classify_urls, mine_rules, create_url_list
from plantlake.session import materialize
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import write_corpus, make_df, stored

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.com/en/",
        "://",
        "http://com",
        "http://com/",
        "http://xcom/en/",
    ),
    *(
        "HTTP://WWW.Example.COM/en/a",
        "http://a.www.example.com/en/?q#f",
        "http://example.com/EN/",
    ),
    *(
        "http://É.net/fr/x://y.com/",
        "http://a.net?x=/es/",
        "http://a.com:80/",
        "http://a.com./",
    ),
    *("a\n://b\n.net/es/\n", "http://" + "a." * 20_000 + "net/es/" + "b/" * 20_000),
]
LABELLED_SCHEMA = "url string, blocked boolean"


def reference_list_match(url: str | None) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = re.sub("[A-Z]", lambda letter: letter[0].lower(), host)
    matches = [
        (len(domain + prefix), domain + prefix, verdict)
        for verdict, domain, prefix in URL_LIST
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matches, default=(0, None, None))[1:]


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate (url, blocked) pairs, blocking URLs with "casino" or both "free" and "pills"."""
    rng, urls = random.Random(seed), []
    for i in range(count):
        host = rng.choice(["casino", "free", "news", "shop", "wiki"])
        path = rng.choice(["pills", "maps", "jobs"])
        url = f"https://{host}.{rng.choice(['test', 'example'])}/{path}/{i}"
        urls.append((url, host == "casino" or (host, path) == ("free", "pills")))
    return urls


def reference_rules(labelled: list[tuple[str, bool]]) -> list[tuple]:
    total_counts = Counter()
    blocked_counts = Counter()
    for url, is_blocked in set(labelled):
        _, domain, tld, path = re.findall("[a-z]+", url)
        tokens = sorted([f"host:{domain}", f"host:{tld}", f"path:{path}"])
        for items in (
            items for size in (1, 2, 3) for items in combinations(tokens, size)
        ):
            total_counts[items] += 1
            blocked_counts[items] += is_blocked
    confidences = {
        items: n / total_counts[items] for items, n in blocked_counts.items() if n >= 5
    }
    return [
        (list(items), blocked_counts[items], confidence)
        for items, confidence in confidences.items()
        if confidence >= 0.9
        and not any(
            {*other} < {*items} and confidences[other] >= confidence
            for other in confidences
        )
    ]


def test_longest_matching_entry_takes_precedence(spark, sample_dir, tmp_path):
    pages = [*stored(sample_dir, "pages"), *enumerate(EDGE_CASE_URLS, 1000)]
    pages += [pages[0], (None, pages[1][1])]
    corpus_dir = write_corpus(
        tmp_path, pages=pages, labels=stored(sample_dir, "labels")
    )
    classified = collect_rows(url_verdicts(spark, corpus_dir))
    list_matches = [(*row[:4], row[3] and row[4]) for row in classified]
    assert_same_rows(
        list_matches, [(page_id, *reference_list_match(url)) for page_id, url in pages]
    )
    assert all(
        row[4] == ("block" if row[5] else "allow") for row in classified if not row[3]
    )


@pytest.mark.parametrize("basket_tokens", [2, 10])
def test_mined_rules_match_reference_and_classify_unseen_urls(at_scale, basket_tokens):
    labelled = (
        generate_labelled_urls(1, 600) + [("https://news.test/maps/0", True)] * 300
    )
    labelled_df = at_scale.createDataFrame(
        [*labelled, (None, True), ("a://b/c", None)], LABELLED_SCHEMA
    )
    rules_df = materialize(
        mine_rules(labelled_df, basket_tokens=basket_tokens), "rules"
    )
    assert_same_rows(
        rules_df.select("items", "support", "confidence"), reference_rules(labelled)
    )

    unseen = generate_labelled_urls(2, 200)
    urls = enumerate(url for url, _ in unseen)
    pages_df = make_df(at_scale, urls, "pages", clashing="host rule verdict tokens")
    url_list = create_url_list(
        at_scale, [("allow", "Casino.test", None), ("block", None, "/")]
    )
    expected = [
        (page_id, "block" if blocked and "casino.test" not in url else "allow")
        for page_id, (url, blocked) in enumerate(unseen)
    ]
    assert_same_rows(
        classify_urls(pages_df, url_list, rules_df).select("page_id", "verdict"),
        expected,
    )


def test_many_shared_tokens_do_not_cause_combinatorial_explosion(spark):
    path = "/".join("x" * length for length in range(1, 61))
    labelled = [(f"https://spam.test/{path}/{i}", True) for i in range(20)]
    rules_df = mine_rules(spark.createDataFrame(labelled, LABELLED_SCHEMA))
    assert [(len(row["items"]), row["support"]) for row in rules_df.collect()] == [
        (1, 20)
    ] * 62


@pytest.mark.parametrize("long_urls", [2, 3])
def test_support_is_summed_across_short_and_long_urls(spark, long_urls):
    padding = "/".join("x" * length for length in range(1, 13))
    blocked = [
        *(f"spam/{padding}/{i}" for i in range(5)),
        *(f"free/pills/{padding if i < long_urls else ''}/{i}" for i in range(5)),
        *(f"cheap/loans/{i}" for i in range(4)),
        *("cheap/1", "bank/loans/1"),
    ]
    allowed = ["free/", "news/pills", "cheap/", "news/loans", f"news/{padding}"]
    labelled = [(f"https://{url}", url in blocked) for url in blocked + allowed]
    rules_df = mine_rules(spark.createDataFrame(labelled, LABELLED_SCHEMA)).filter(
        "size(items) > 1"
    )
    assert collect_rows(rules_df.select("items", "support")) == [
        (["host:free", "path:pills"], 5)
    ]


@pytest.mark.parametrize("shared_tokens", [0, 40])
def test_mines_rules_with_more_than_three_tokens(spark, shared_tokens):
    words = ["buy", "cheap", "now", "pills"]
    host = ".".join("x" * length for length in range(1, shared_tokens + 1))
    labelled = [
        (f"https://{host}/{'/'.join(path)}/{i}", len(path) == len(words))
        for path in [words, *combinations(words, 3)]
        for i in range(6)
    ]
    rules_df = mine_rules(spark.createDataFrame(labelled, LABELLED_SCHEMA))
    assert collect_rows(rules_df.select("items", "support")) == [
        ([f"path:{word}" for word in words], 6)
    ]
