"""Filter URLs using manual rules, falling back to host reputation when no rule matches.

Reputation is the share of bad pages, estimated from labelled data. Most hosts have few or no labels, so each host's
beta prior is centred on the other hosts in its registered domain, the domain's prior on its suffix, and the suffix's
on all pages. Prior strength is estimated from the overdispersion among siblings (empirical Bayes under a beta-binomial
model). A host is blocked when the lower posterior bound of its share exceeds the threshold.

Only built-in Spark column functions are used.
"""

from collections.abc import Collection, Sequence
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerlake.operators.joins import lookup
from brokerlake.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. Any top-level domain also counts as a suffix.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.uk",
    "gov.uk",
    "org.uk",
    "com.au",
    "org.au",
    "com.br",
    "com.cn",
    "co.in",
    "co.jp",
    "co.kr",
    "com.mx",
    "co.nz",
    "com.tr",
    "co.za",
)

_HOST_LEVELS = ["site", "domain", "suffix", "everything"]
# The correlation between pages of one node is 1 / (prior strength + 1). These values clamp the prior strength to
# between 1 and 1000 pages, with a default of 9 when no node has a sibling to estimate it from.
_LEAST_CORRELATION = 1 / 1001
_MOST_CORRELATION = 1 / 2
_DEFAULT_CORRELATION = 1 / 10


class UrlRule(NamedTuple):
    """A verdict for a host and all its subdomains, applied to paths that start with `path`."""

    verdict: str
    host: str
    path: str


def url_host(url: Column | str) -> Column:
    """Extract the text from the first `://` up to `/`, `?` or `#`, lowercasing A-Z. Empty for null or without `://`."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the text after the host, up to `?` or `#`. Empty for null or without `://`."""
    return _extract_url_part(url, 2)


def filter_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    *,
    max_bad_share: float = 0.3,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Add a `verdict` for each `url` in `pages`, estimating reputation from the `url` and `is_bad` columns of `labels`.

    The longest matching rule applies and is recorded in `rule`; ties go to the first one listed. If no rule matches,
    the page is blocked when its host's share of bad pages exceeds `max_bad_share` with the given `confidence`. Also
    adds `host`, `path`, and the `bad_share` and `bad_share_bound` from `compute_host_reputation`, overwriting columns
    of the same names. A URL that is null or has no `://` gets an empty host, which matches no rule and is scored like
    any other host. If `labels` is empty, only rules can block a page.
    """
    parsed = pages.withColumns(
        {"host": url_host(pages["url"]), "path": url_path(pages["url"])}
    )
    reputation = compute_host_reputation(parsed, labels, confidence, suffixes).select(
        "host", "bad_share", "bad_share_bound"
    )
    scored = lookup(
        parsed.drop("bad_share", "bad_share_bound"), materialize(reputation), "host"
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    reputation_verdict = F.when(
        F.col("bad_share_bound") > max_bad_share, BLOCK
    ).otherwise(ALLOW)
    no_rule = F.lit(None).cast("string")
    return scored.withColumns(
        {
            "rule": F.coalesce(
                *(
                    F.when(_matches_rule(rule), rule.host + rule.path)
                    for rule in sorted_rules
                ),
                no_rule,
            ),
            "verdict": F.coalesce(
                *(F.when(_matches_rule(rule), rule.verdict) for rule in sorted_rules),
                reputation_verdict,
            ),
        }
    )


def compute_host_reputation(
    hosts: DataFrame,
    labels: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Return each distinct `host` with its `domain`, `suffix` and beta posterior (`alpha`, `beta`).

    `bad_share` is the posterior mean and `bad_share_bound` its lower bound. Labels are not deduplicated, and those
    with a null `is_bad` are ignored. Hosts that differ only in user name, port or trailing dot share one reputation.
    """
    labels_by_host = labels.filter(F.col("is_bad").isNotNull()).groupBy(
        url_host("url").alias("host")
    )
    child_counts = _with_host_hierarchy(
        labels_by_host.agg(
            F.count("*").alias("pages"), F.count_if("is_bad").alias("bad")
        ),
        suffixes,
    )

    # Bottom-up pass. A node's pages are correlated, so its parent receives only their effective sample size. This
    # prevents one very large host from dominating its domain.
    level_counts, correlation = {}, {}
    for depth, level in enumerate(_HOST_LEVELS):
        nodes = child_counts.groupBy(*_HOST_LEVELS[depth:]).agg(
            F.sum("pages").alias("pages"), F.sum("bad").alias("bad")
        )
        nodes = materialize(nodes)
        correlation[level] = (
            _estimate_sibling_correlation(nodes, _HOST_LEVELS[depth + 1])
            if level != _HOST_LEVELS[-1]
            else 0.0
        )
        weight = _effective_page_weight(correlation[level])
        level_counts[level] = nodes.select(
            level,
            F.struct("pages", "bad", weight.alias("worth")).alias(f"{level}_seen"),
        )
        child_counts = nodes.withColumns(
            {"pages": F.col("pages") * weight, "bad": F.col("bad") * weight}
        )

    scored = _with_host_hierarchy(hosts.select("host").distinct(), suffixes)
    for level in _HOST_LEVELS:
        scored = lookup(scored, level_counts[level], level)

    # Top-down pass from a uniform prior. Each level discounts its parent's posterior to form a prior, then adds its own
    # counts, excluding those of the next child in the hierarchy so that no page is counted twice.
    scored = scored.withColumns({"alpha": F.lit(1.0), "beta": F.lit(1.0)})
    for level, child in zip(_HOST_LEVELS[::-1], [*_HOST_LEVELS[-2::-1], None]):
        concentration = F.col("alpha") + F.col("beta")
        discount = (
            1 / (correlation[level] + (1 - correlation[level]) / (concentration + 1))
            - 1
        ) / concentration
        page_count, bad_count = (
            _leave_one_out_total(level, child, metric) for metric in ("pages", "bad")
        )
        scored = scored.withColumns(
            {
                "alpha": F.col("alpha") * discount + bad_count,
                "beta": F.col("beta") * discount + (page_count - bad_count),
            }
        )

    alpha, beta = F.col("alpha"), F.col("beta")
    summary = {
        "bad_share": alpha / (alpha + beta),
        "bad_share_bound": beta_lower_bound(alpha, beta, confidence),
    }
    return scored.select("host", "domain", "suffix", "alpha", "beta").withColumns(
        summary
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the value that a beta-distributed variable exceeds with probability `confidence`, which must be above 0.5.

    Uses Paulson's approximation, which treats the cube roots of the two underlying gamma variables as normal.
    It breaks down for very small `beta`, so `beta` is clamped from below, which can only lower the bound.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = F.greatest(beta, F.lit(0.5))
    var_a, var_b = 1 / (9 * alpha), 1 / (9 * beta)
    mean_a, mean_b = 1 - var_a, 1 - var_b
    sqrt_term = F.sqrt(
        mean_a * mean_a * var_b + mean_b * mean_b * var_a - z * z * var_a * var_b
    )
    odds = (
        alpha
        / beta
        * F.pow(
            (mean_a * mean_a - z * z * var_a) / (mean_a * mean_b + z * sqrt_term), 3
        )
    )
    return F.when(mean_a > z * F.sqrt(var_a), odds / (1 + odds)).otherwise(0.0)


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))


def _matches_rule(rule: UrlRule) -> Column:
    host = F.col("host")
    return ((host == rule.host) | host.endswith(f".{rule.host}")) & F.col(
        "path"
    ).startswith(rule.path)


def _with_host_hierarchy(hosts: DataFrame, suffixes: Collection[str]) -> DataFrame:
    """Add a column per hierarchy level: normalized hostname, registered domain, public suffix and the empty root."""
    hostname = F.regexp_replace(
        F.substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", ""
    )
    suffix_lengths = sorted(
        {suffix.count(".") + 1 for suffix in suffixes}, reverse=True
    )

    def extract_trailing_labels(extra_labels: int) -> Column:
        suffix_matches = (
            F.when(
                F.substring_index("site", ".", -length).isin(*suffixes),
                F.substring_index("site", ".", -length - extra_labels),
            )
            for length in suffix_lengths
        )
        return F.coalesce(
            *suffix_matches, F.substring_index("site", ".", -1 - extra_labels)
        )

    ancestor_columns = {
        "domain": extract_trailing_labels(1),
        "suffix": extract_trailing_labels(0),
        "everything": F.substring_index("site", ".", 0),
    }
    return hosts.withColumn("site", hostname).withColumns(ancestor_columns)


def _effective_page_weight(correlation: float) -> Column:
    """Return the per-page weight that converts a node's correlated `pages` to an effective sample size."""
    return 1 / (1 + (F.col("pages") - 1) * correlation)


def _estimate_sibling_correlation(nodes: DataFrame, parent_level: str) -> float:
    """Estimate a level's beta-binomial correlation by Kleinman's method of moments, pooled over all sibling groups.

    Nodes are weighted by effective sample size at the default correlation, so a very large node cannot dominate.
    """
    page_count = F.col("pages")
    weight = page_count * _effective_page_weight(_DEFAULT_CORRELATION)
    share = F.col("bad") / page_count
    mean = F.sum(weight * share) / F.sum(weight)

    def expected_sum_of_squares(variance: Column) -> Column:
        return (
            mean
            * (1 - mean)
            * (
                F.sum(weight * variance)
                - F.sum(weight * weight * variance) / F.sum(weight)
            )
        )

    sum_of_squares = F.sum(weight * share * share) - F.sum(weight) * mean * mean
    group_stats = nodes.groupBy(parent_level).agg(
        (sum_of_squares - expected_sum_of_squares(1 / page_count)).alias("excess"),
        expected_sum_of_squares(1 - 1 / page_count).alias("possible"),
    )
    excess, max_excess = group_stats.agg(F.sum("excess"), F.sum("possible")).first()
    if max_excess is None or max_excess < 1e-6:
        return _DEFAULT_CORRELATION
    return min(max(excess / max_excess, _LEAST_CORRELATION), _MOST_CORRELATION)


def _leave_one_out_total(level: str, child: str | None, metric: str) -> Column:
    total = F.zeroifnull(F.col(f"{level}_seen.{metric}"))
    return (
        total
        - F.zeroifnull(F.col(f"{child}_seen.{metric}") * F.col(f"{child}_seen.worth"))
        if child
        else total
    )
