"""Test URL rules on hand-written cases and reputation on simulated hosts. All URLs are fake."""

import numpy as np
import pytest

from roadlens.llm.queries import url_verdicts
from roadlens.llm.urls import fit_reputation, classify_urls
from tests.llm.corpus import make_edge_case_documents, prose, table
from tests.tables import bag

PAGES = "page_id bigint, url string, html string"
OUTCOMES = "url string, bad boolean"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
CASES = {
    "https://My.EXAMPLE.com/en/a?b=/c#d": (
        "my.example.com",
        "/en/a",
        "example.com/en/",
        "block",
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "x://net/es/\n://com/": ("net", "/es/\n://com/", "net/es/", "block"),
    "://É.NET:80/fr/": ("É.net:80", "/fr/", None, "allow"),
    "http://a.net/fr/"
    + "x" * 100_000: ("a.net", "/fr/" + "x" * 100_000, "net/fr/", "block"),
    "example.com/en/": ("", "", None, "block"),
    "": ("", "", None, "block"),
    None: ("", "", None, "block"),
}


def make_source(spark, pages=(), docs=(), labels=()) -> dict:
    tables = (
        table(spark, pages, PAGES),
        table(spark, docs),
        table(spark, labels, LABELS_SCHEMA),
    )
    return dict(zip(("pages", "documents", "labels"), tables))


def test_applies_rules_without_labels(spark):
    pages = [*enumerate(CASES), *enumerate(CASES), (None, None)]
    result = url_verdicts(spark, make_source(spark, pages)).collect()
    assert bag(row[:5] for row in result) == bag((n, *CASES[url]) for n, url in pages)


def test_empty_input_returns_no_rows(spark):
    assert url_verdicts(spark, make_source(spark)).collect() == []


def test_blocks_host_with_toxic_documents_unless_allowlisted(spark):
    hosts = [
        "fine.example.org",
        "vile.example.org",
        "fine.example.com",
        "vile.example.com",
    ]
    pages = [
        (
            n,
            f"http://{hosts[n % 4]}/{n}",
            f"<article>{'<h1>Title</h1>' * (n % 3 > 0)}<p>{prose(n)}",
        )
        for n in range(100)
    ]
    docs = [(1000 + n, prose(n)) for n in range(80)] + make_edge_case_documents()
    labels = [(1000 + n, 1, n % 2) for n in range(80)] + [
        (900, 0, 1),
        (None, None, None),
    ]
    result = url_verdicts(spark, make_source(spark, pages, docs, labels)).select(
        "host", "verdict"
    )
    assert bag(result) == dict.fromkeys(
        zip(hosts, ["allow", "block", "allow", "allow"]), 25
    )


def test_prior_and_posterior_lower_bound_match_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    is_bad = rng.random((600, 30)) < rng.beta(3, 7, (600, 1))
    rows = [
        (f"http://h{n}.example.org/", bad)
        for n, outcomes in enumerate(is_bad.tolist())
        for bad in outcomes
    ]
    reputation = fit_reputation(table(spark, rows, OUTCOMES))
    assert reputation.prior_pages["site"] == pytest.approx(10, rel=0.2)
    pages = table(spark, [(n, f"http://h{n}.example.org/") for n in range(5)], PAGES)
    for page in classify_urls(pages, reputation).collect():
        bad_count = is_bad[page.page_id].sum()
        posterior = rng.beta(3 + bad_count, 37 - bad_count, 50_000)
        assert page.bad_rate == pytest.approx(posterior.mean(), abs=0.015)
        assert page.bad_rate_bound == pytest.approx(
            np.quantile(posterior, 0.05), abs=0.025
        )


def test_hosts_with_few_observations_fall_back_to_registered_domain(spark):
    rows = [
        (f"http://h{n % 10}.{name}.co.uk/", name.startswith("vile") != (n % 19 == 0))
        for name in ("vile1", "vile2", "fine1", "fine2", "fine3")
        for n in range(100)
    ]
    rows += [
        ("http://once.fine1.co.uk/", True),
        (None, True),
        ("http://h1.fine1.co.uk/", None),
    ]
    expected_verdicts = {
        "http://new.vile1.co.uk/": "block",
        "http://fine1.co.uk@H1.vile1.co.uk.:8080/": "block",
        "http://once.fine1.co.uk/": "allow",
        "http://unknown.co.uk/": "allow",
        "http://192.0.2.1/": "allow",
    }
    pages = table(spark, list(enumerate(expected_verdicts)), PAGES)
    result = classify_urls(pages, fit_reputation(table(spark, rows, OUTCOMES)))
    assert bag(result.select("page_id", "verdict")) == bag(
        enumerate(expected_verdicts.values())
    )
