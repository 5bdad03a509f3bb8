"""URL filtering by explicit allow and block rules, falling back to host reputation.

Bad-page rates follow a hierarchical model: a host's beta prior is centered on its registered domain's
rate, the domain's on its public suffix's, and the suffix's on the global rate. The prior strength at
each level is estimated from the labels. All transformations are Spark SQL expressions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtlens.llm.columns import empty_if_null
from debtlens.llm.gather import store
from debtlens.llm.skew import salted_join

ALLOW, BLOCK = "allow", "block"

# Common two-label public suffixes. For any other host, the suffix is its last label.
TWO_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "org.uk",
)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

# Prior strength as a pseudo-count of pages. The default applies when no group has two labelled members.
_MIN_STRENGTH = 2.0
_MAX_STRENGTH = 1000.0
_DEFAULT_STRENGTH = 10.0


class Rule(NamedTuple):
    """A ``verdict`` for a host and all its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class ReputationPolicy:
    """A host is blocked if its bad-page rate exceeds ``max_bad_rate`` by ``z`` posterior standard errors."""

    max_bad_rate: float = 0.5
    z: float = 1.645
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES


def filter_urls(
    pages_df: DataFrame,
    labels_df: DataFrame,
    rules: Sequence[Rule] = (),
    policy: ReputationPolicy = ReputationPolicy(),
) -> DataFrame:
    """Allow or block each page (``page_id``, ``url``), given ``labels_df`` with ``url`` and boolean ``bad``.

    Returns ``page_id``, ``host``, ``path``, the longest matching ``rule`` (ties go to the first listed)
    or null, the ``verdict``, and the host's ``bad_rate`` with its lower ``bad_rate_bound``. Rules take
    precedence over reputation. A null URL, or one without ``://``, has an empty host and path. Rows with
    duplicate or null ids are evaluated independently.
    """
    parsed_df = pages_df.select("page_id", *extract_host_and_path())
    reputation_df = compute_host_reputation(labels_df, parsed_df.select("host"), policy)
    host = F.col("host")
    matched_rule = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in reversed(sorted(rules, key=lambda rule: -len(rule.host + rule.path))):
        is_match = ((host == rule.host) | host.endswith(f".{rule.host}")) & F.col(
            "path"
        ).startswith(rule.path)
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        matched_rule = F.when(is_match, rule_struct).otherwise(matched_rule)
    reputation_verdict = F.when(
        F.col("bad_rate_bound") > policy.max_bad_rate, BLOCK
    ).otherwise(ALLOW)
    return salted_join(parsed_df, reputation_df, "host", spread_by="page_id").select(
        "page_id",
        "host",
        "path",
        matched_rule["rule"].alias("rule"),
        F.coalesce(matched_rule["verdict"], reputation_verdict).alias("verdict"),
        "bad_rate",
        "bad_rate_bound",
    )


def extract_host_and_path() -> tuple[Column, Column]:
    """Extract ``host`` (with ASCII letters lowercased) and ``path`` from the ``url`` column."""
    host, path = (
        F.regexp_extract(empty_if_null("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias(
        "host"
    ), path.alias("path")


def compute_host_reputation(
    labels_df: DataFrame,
    hosts_df: DataFrame,
    policy: ReputationPolicy = ReputationPolicy(),
) -> DataFrame:
    """Compute the posterior bad-page rate of every host in ``labels_df`` or the single-column ``hosts_df``.

    Returns ``host``, ``domain``, its ``count`` in ``hosts_df``, the ``labelled`` and ``bad`` page counts, the
    posterior mean ``bad_rate`` and its lower ``bad_rate_bound``, a Wilson approximation of the beta quantile.
    Unlabelled hosts fall back to their prior. Null labels are ignored and duplicates are each counted. If
    there are no labels at all, every rate is 0.5.
    """
    host_labels_df = labels_df.select(
        extract_host_and_path()[0], F.col("bad").cast("boolean")
    )
    combined_df = host_labels_df.unionByName(
        hosts_df.toDF("host").withColumn("asked", F.lit(True)), allowMissingColumns=True
    )
    host_counts_df = combined_df.groupBy("host").agg(
        F.count("asked").alias("count"),
        F.count("bad").alias("labelled"),
        F.count_if("bad").alias("bad"),
    )
    host_stats_df = store(
        host_counts_df.withColumns(
            _extract_domain_and_suffix(F.col("host"), policy.suffixes)
        )
    )

    def aggregate_counts(*keys: str) -> DataFrame:
        return host_stats_df.groupBy(*keys).agg(
            F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")
        )

    posterior_df = store(
        aggregate_counts("root").withColumn(
            "bad_rate", (F.col("bad") + 1) / (F.col("labelled") + 2)
        )
    )
    for parent_key, child_key in (("root", "suffix"), ("suffix", "domain")):
        posterior_df = store(
            _shrink_toward_parent(
                store(aggregate_counts(parent_key, child_key)), posterior_df, parent_key
            )
        )
    posterior_df = _shrink_toward_parent(host_stats_df, posterior_df, "domain")

    rate = F.col("bad_rate")
    z2_over_n = policy.z**2 / F.col("weight")
    lower_bound = (
        rate
        + z2_over_n / 2
        - F.sqrt(z2_over_n * rate * (1 - rate) + z2_over_n * z2_over_n / 4)
    ) / (1 + z2_over_n)
    columns = ("host", "domain", "count", "labelled", "bad", "bad_rate")
    return store(posterior_df.select(*columns, lower_bound.alias("bad_rate_bound")))


def _extract_domain_and_suffix(
    host: Column, suffixes: Sequence[str]
) -> dict[str, Column]:
    """Extract a host's registered domain and public suffix. An IP address is treated as its own domain."""
    hostname = F.regexp_replace(
        F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", ""
    )
    is_ip = hostname.rlike(r"^(\[|[0-9.]+\z)")
    last_labels = {
        count: F.substring_index(hostname, ".", -count) for count in (1, 2, 3)
    }
    has_two_label_suffix = last_labels[2].isin(*suffixes)
    return {
        "domain": F.when(is_ip, hostname)
        .when(has_two_label_suffix, last_labels[3])
        .otherwise(last_labels[2]),
        "suffix": F.when(is_ip, "")
        .when(has_two_label_suffix, last_labels[2])
        .otherwise(last_labels[1]),
        "root": F.lit(""),
    }


def _shrink_toward_parent(
    children_df: DataFrame, parents_df: DataFrame, parent_key: str
) -> DataFrame:
    """Add each child's posterior ``bad_rate`` and ``weight`` in pages, using its parent's rate as the prior mean."""
    parent_stats_df = parents_df.select(
        parent_key, F.struct("labelled", "bad", "bad_rate").alias("parent")
    )
    joined_df = children_df.join(parent_stats_df, parent_key)
    prior_strength = _estimate_prior_strength(joined_df.filter("labelled > 0"))
    weight = F.col("labelled") + prior_strength
    rate = (F.col("bad") + prior_strength * F.col("parent.bad_rate")) / weight
    return joined_df.withColumns({"bad_rate": rate, "weight": weight}).drop("parent")


def _estimate_prior_strength(children_df: DataFrame) -> float:
    """Estimate prior strength from binomial overdispersion among siblings (Kleinman's 1973 method of moments)."""
    n_labelled = F.col("labelled")
    prior_mean = F.col("parent.bad_rate")
    dof = 1 - n_labelled / F.col("parent.labelled")
    deviation = F.col("bad") / n_labelled - F.col("parent.bad") / F.col(
        "parent.labelled"
    )
    chi_square = n_labelled * deviation**2 / (prior_mean * (1 - prior_mean))
    excess, scale = children_df.agg(
        F.sum(chi_square - dof), F.sum((n_labelled - 1) * dof)
    ).first()
    if not scale:
        return _DEFAULT_STRENGTH
    return (
        min(max(scale / excess - 1, _MIN_STRENGTH), _MAX_STRENGTH)
        if excess > 0
        else _MAX_STRENGTH
    )
