"""URL classification by explicit rules, falling back to host reputation when no rule matches.

Reputation is a hierarchical empirical Bayes estimate. A host's bad page rate has a beta prior
centred on its registered domain's rate, the domain's on its suffix's rate, and the suffix's on the
overall rate. The prior strength at each level is estimated from the labelled pages.
"""

import string
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    substring_index,
    translate,
    when,
)

from roadlens.operators.joins import lookup_with_auto_broadcast
from roadlens.sources.scratch import materialize

# Common multi-label public suffixes.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "com.au",
    "com.br",
    "com.cn",
)
_PARENTS = {"site": "domain", "domain": "suffix", "suffix": "root"}
# Bounds for the intraclass correlation of pages, and the default when it cannot be estimated.
_LEAST_CORRELATION = 0.001
_MOST_CORRELATION = 0.5
_USUAL_CORRELATION = 0.1


@dataclass(frozen=True)
class Rule:
    """A ``verdict`` for the paths that start with ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class Reputation:
    """Each level's ``bad`` and total ``pages`` counts by name, and its prior strength in pages."""

    overall_rate: float
    evidence: dict[str, DataFrame]
    prior_pages: dict[str, float]
    suffixes: Collection[str]


def _url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)


def _with_names(pages: DataFrame, suffixes: Collection[str]) -> DataFrame:
    """Add ``host``, ``path`` and a column per hierarchy level. ``site`` omits user info and port."""
    host = translate(_url_part(1), string.ascii_uppercase, string.ascii_lowercase)
    site = regexp_replace(substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", "")
    suffix_labels = lit(1)
    for count in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        has_known_suffix = substring_index("site", ".", -count).isin(*suffixes)
        suffix_labels = when(has_known_suffix, count).otherwise(suffix_labels)
    is_ip_address = col("site").rlike(r"^([0-9.]+|\[.*)\z")
    return (
        pages.withColumns({"host": host, "path": _url_part(2), "root": lit("")})
        .withColumn("site", site)
        .withColumn("labels", when(is_ip_address, 4).otherwise(suffix_labels))
        .withColumn("domain", expr("substring_index(site, '.', -labels - 1)"))
        .withColumn("suffix", expr("substring_index(site, '.', -labels)"))
    )


def _estimate_correlation(counts: DataFrame, parent: str) -> float:
    """Estimate the beta-binomial correlation from the dispersion of rates around their parents'.

    Uses the method of moments: the variance in excess of sampling noise, divided by the excess
    expected if all pages under a name had the same outcome.
    """
    parent_stats = counts.groupBy(parent).agg(
        expr("sum(bad * bad / pages) - sum(bad) * sum(bad) / sum(pages)").alias(
            "scatter"
        ),
        expr("sum(bad) / sum(pages) * (1 - sum(bad) / sum(pages))").alias("variance"),
        expr("sum(pages) - sum(pages * pages) / sum(pages)").alias("spread"),
        expr("count(*) - 1").alias("freedom"),
    )
    excess, max_excess = parent_stats.selectExpr(
        "sum(scatter - variance * freedom)", "sum(variance * (spread - freedom))"
    ).first()
    if (max_excess or 0) < 1e-6:
        return _USUAL_CORRELATION
    return min(max(excess / max_excess, _LEAST_CORRELATION), _MOST_CORRELATION)


def fit_reputation(
    outcomes: DataFrame, suffixes: Collection[str] = COMPOUND_SUFFIXES
) -> Reputation:
    """Fit host reputation from ``url`` and boolean ``bad``, skipping rows with no host or outcome.

    Duplicate rows are counted. Counts are scaled to their effective sample size before being rolled
    up to the parent level, so one very large host cannot dominate its domain.
    ``suffixes`` lists the multi-label public suffixes.
    """
    parsed = _with_names(outcomes.select("url", "bad").dropna(), suffixes).filter(
        "site != ''"
    )
    weighted = parsed.withColumns({"bad": col("bad").cast("double"), "pages": lit(1.0)})
    levels = [*_PARENTS, "root"]
    evidence = {}
    prior_pages = {}
    for level, parent in _PARENTS.items():
        sums = [F.sum(column).alias(column) for column in ("bad", "pages")]
        counts = materialize(weighted.groupBy(levels[levels.index(level) :]).agg(*sums))
        correlation = _estimate_correlation(counts, parent)
        evidence[level] = counts.select(level, "bad", "pages")
        prior_pages[level] = 1 / correlation - 1
        page_weight = 1 / (1 + (col("pages") - 1) * correlation)
        weighted = counts.withColumns(
            {column: col(column) * page_weight for column in ("bad", "pages")}
        )
    bad, pages = weighted.agg(F.sum("bad"), F.sum("pages")).first()
    return Reputation(
        ((bad or 0) + 0.5) / ((pages or 0) + 1), evidence, prior_pages, suffixes
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        rule_and_verdict = array(lit(rule.host + rule.path), lit(rule.verdict))
        return when(host_matches & col("path").startswith(rule.path), rule_and_verdict)

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return coalesce(*map(match_rule, longest_first), lit(None).cast("array<string>"))


def classify_urls(
    pages: DataFrame,
    reputation: Reputation,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and host reputation.

    The longest matching rule applies, with ties broken by rule order. If none matches, a page is
    blocked when ``bad_rate_bound`` exceeds ``max_bad_rate``. ``bad_rate`` is the beta posterior
    mean, and ``bad_rate_bound`` is the Wilson approximation of its lower bound at ``confidence``.

    A host without labelled pages falls back to its domain's prior. A URL that is null or lacks
    ``://`` has an empty host and path, and is blocked as untraceable. Duplicate rows and rows with
    a null ``page_id`` are classified normally.
    """
    parsed = _with_names(pages.select("page_id", "url"), reputation.suffixes)
    scored = parsed.select("page_id", "host", "path", *_PARENTS)
    scored = scored.withColumn("bad_rate", lit(reputation.overall_rate))
    rate, weight = col("bad_rate"), col("weight")
    for level in reversed(_PARENTS):
        prior = reputation.prior_pages[level]
        scored = (
            lookup_with_auto_broadcast(scored, reputation.evidence[level], [level])
            .fillna(0, ["bad", "pages"])
            .withColumn("weight", prior + col("pages"))
            .withColumn("bad_rate", (prior * rate + col("bad")) / weight)
            .drop("bad", "pages")
        )
    z2_over_n = NormalDist().inv_cdf(confidence) ** 2 / (weight + 1)
    bound = (
        rate + z2_over_n / 2 - sqrt(z2_over_n * (rate * (1 - rate) + z2_over_n / 4))
    ) / (1 + z2_over_n)
    fallback_verdict = when(
        (col("site") == "") | (bound > max_bad_rate), "block"
    ).otherwise("allow")
    return scored.withColumn("fitting", _longest_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        col("fitting")[0].alias("rule"),
        coalesce(col("fitting")[1], fallback_verdict).alias("verdict"),
        "bad_rate",
        bound.alias("bad_rate_bound"),
    )
