"""URL classification in pure Spark SQL, using explicit rules and falling back to host reputation.

A host's share of bad pages has a beta prior centred on that of its registered domain, the domain's
on that of its public suffix, and the suffix's on the global share. Prior strength is estimated
from the data (empirical Bayes): the more siblings vary, the less they shrink towards their parent.
As a result, two bad pages do not block a host in a good domain, while a new host in a bad domain starts out blocked.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import literal, is_in, named_struct
from riskloom.llm.columns import ProtectedColumns
from riskloom.operators.frames import aggregate, with_totals
from riskloom.operators.joins import lookup_join
from riskloom.sources.scratch import Staged

# Common multi-label public suffixes. For a production crawl, pass those from the Public Suffix List.
COMPOUND_SUFFIXES = tuple(
    "ac.uk co.uk org.uk com.au com.br com.cn com.mx co.in co.jp co.nz co.za github.io".split()
)
# Minimum and maximum prior strength, as pseudo-counts of pages.
PRIOR_PAGES = (2.0, 1_000.0)

_URL = literal("://([^/?#]*)([^?#]*)")
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST = f"translate(regexp_extract(coalesce(url, ''), {_URL}, 1), '{_CAPITALS}', '{_CAPITALS.lower()}')"
_PATH = f"regexp_extract(coalesce(url, ''), {_URL}, 2)"
# Strip any user info, port and trailing dot from the host.
_HOSTNAME = "regexp_replace(host, " + literal(r"^.*@|\.?(:\d*)?\z") + ", '')"
_IS_IP_ADDRESS = "name RLIKE " + literal(r"^([\d.]+|\[.*\])\z")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> str:
        return f"endswith('.' || host, {literal('.' + self.host)}) AND startswith(path, {literal(self.path)})"


@dataclass(frozen=True)
class ReputationPolicy:
    """Policy that blocks a host when its share of bad pages exceeds `max_bad_share` at the given `confidence`."""

    max_bad_share: float = 0.5
    confidence: float = 0.95
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES


def _longest_matching_rule(rules: Sequence[UrlRule]) -> str:
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    match_exprs = [
        f"IF({r.fits()}, {named_struct(name=literal(r.name), verdict=literal(r.verdict))}, NULL)"
        for r in sorted_rules
    ]
    return f"coalesce({', '.join([*match_exprs, 'CAST(NULL AS struct<name: string, verdict: string>)'])})"


def _with_domain_and_suffix(
    hosts: DataFrame, compound_suffixes: Sequence[str]
) -> DataFrame:
    """Add the `suffix` and registered `domain` of each `name`. An IP address is its own domain, with an empty suffix."""
    suffix_lengths = sorted({suffix.count(".") + 1 for suffix in compound_suffixes})
    length_exprs = [
        f"IF({is_in(f"substring_index(name, '.', -{n})", compound_suffixes)}, {n}, 1)"
        for n in suffix_lengths
    ]
    n_suffix_labels = f"array_max(array({', '.join(['1', *length_exprs])}))"
    return hosts.selectExpr(
        "*",
        f"IF({_IS_IP_ADDRESS}, '', substring_index(name, '.', -{n_suffix_labels})) AS suffix",
        f"IF({_IS_IP_ADDRESS}, name, substring_index(name, '.', -{n_suffix_labels} - 1)) AS domain",
    )


def _shrink_to_parent(children: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each child's beta posterior (`mean`, `weight`) from its `n` and `bad` counts and its `parent` statistics.

    Prior strength is derived from the intraclass correlation, estimated by the method of moments: the
    part of the siblings' variance around their pooled share that sampling noise does not explain.
    """
    pooled_share = "try_divide(parent.bad, parent.n)"
    dof_correction = "(1 - try_divide(n, parent.n))"
    sampling_variance = (
        f"IF(n > 0, {pooled_share} * (1 - {pooled_share}) * {dof_correction}, 0)"
    )
    moments = children.selectExpr(
        "*",
        f"try_divide(pow(bad - n * {pooled_share}, 2), n) - {sampling_variance} AS excess",
        f"(n - 1) * {sampling_variance} AS scale",
    )
    min_prior, max_prior = map(literal, PRIOR_PAGES)
    prior_estimate = f"""CASE
        WHEN total.scale = 0 THEN {min_prior}
        WHEN total.excess <= 0 THEN {max_prior}
        ELSE total.scale / total.excess - 1 END"""
    prior = f"greatest(least({prior_estimate}, {max_prior}), {min_prior}) AS prior"
    posterior = (
        "(bad + prior * parent.mean) / (n + prior) AS mean",
        "n + prior AS weight",
    )
    return (
        with_totals(moments, "excess", "scale")
        .selectExpr("*", prior)
        .selectExpr(*keys, "n", "bad", *posterior)
    )


def _host_reputations(
    pages: DataFrame, outcomes: DataFrame, policy: ReputationPolicy
) -> DataFrame:
    unlabelled_urls = pages.selectExpr("url", "boolean(NULL) AS is_bad")
    all_urls = (
        outcomes.selectExpr("url", "boolean(is_bad)")
        .union(unlabelled_urls)
        .toDF("url", "is_bad")
    )
    host_outcomes = all_urls.selectExpr(f"{_HOST} AS host", "is_bad").selectExpr(
        f"{_HOSTNAME} AS name", "is_bad"
    )
    host_counts = aggregate(
        host_outcomes, ["name"], "count(is_bad) AS n", "count_if(is_bad) AS bad"
    )
    hosts = Staged(_with_domain_and_suffix(host_counts, policy.compound_suffixes)).rows

    def sum_counts(*keys: str) -> DataFrame:
        return aggregate(hosts, keys, "sum(n) AS n", "sum(bad) AS bad")

    def join_parent(
        children: DataFrame, parents: DataFrame, join_key: str
    ) -> DataFrame:
        return lookup_join(
            children,
            parents.selectExpr(join_key, "struct(n, bad, mean) AS parent"),
            [join_key],
        )

    global_stats = named_struct(
        n="total.n", bad="total.bad", mean="(total.bad + 0.5D) / (total.n + 1)"
    )
    suffixes = with_totals(sum_counts("suffix"), "n", "bad").selectExpr(
        "suffix", "n", "bad", f"{global_stats} AS parent"
    )
    domains = _shrink_to_parent(
        join_parent(
            sum_counts("suffix", "domain"),
            _shrink_to_parent(suffixes, ["suffix"]),
            "suffix",
        ),
        ["domain"],
    )
    # The lower bound uses a normal approximation with the posterior's mean and variance.
    margin = f"{literal(NormalDist().inv_cdf(policy.confidence))} * sqrt(mean * (1 - mean) / (weight + 1))"
    return _shrink_to_parent(
        join_parent(hosts, domains, "domain"), ["name"]
    ).selectExpr(
        "name AS _name",
        "mean AS bad_share",
        f"greatest(mean - {margin}, 0) AS bad_share_bound",
    )


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    policy: ReputationPolicy = ReputationPolicy(),
) -> DataFrame:
    """Add `host`, `path`, the longest matching `rule` (if any) and an allow or block `verdict` for each `url`.

    `outcomes` holds labelled pages (url, is_bad), used to estimate each host's posterior `bad_share` and its lower
    bound `bad_share_bound`. The bound sets the verdict when no rule matches. Block wins ties between equal-length rules.

    Null URLs and URLs without `://` get an empty host and path, and are grouped as a single host. Null
    labels are ignored, and outcomes are not deduplicated. With no evidence, a URL is allowed. Every row is classified,
    and empty input gives empty output. Other columns are preserved unless they share a name with an output column.
    """
    protected = ProtectedColumns(pages.drop("bad_share", "bad_share_bound"))
    parsed_df = protected.rows.withColumns(
        {"host": F.expr(_HOST), "path": F.expr(_PATH)}
    )
    reputations = _host_reputations(pages, outcomes, policy)
    scored_df = lookup_join(
        parsed_df.withColumn("_name", F.expr(_HOSTNAME)), reputations, ["_name"], "left"
    )
    reputation_verdict = (
        f"IF(bad_share_bound > {literal(policy.max_bad_share)}, 'block', 'allow')"
    )
    verdict_columns = {
        "rule": F.expr("rule.name"),
        "verdict": F.expr(f"coalesce(rule.verdict, {reputation_verdict})"),
    }
    return protected.restore(
        scored_df.drop("_name")
        .withColumn("rule", F.expr(_longest_matching_rule(rules)))
        .withColumns(verdict_columns)
    )
