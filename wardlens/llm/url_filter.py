"""Filter web pages by URL rules, falling back to host reputation in the link graph when no rule matches.

Trust propagates from trusted hosts along outgoing links (TrustRank; Gyöngyi et al., VLDB 2004). Distrust
propagates backward from blocked hosts to the hosts that link to them (Krishnan and Raj, AIRWeb 2006). Both are
personalised PageRank scores over the deduplicated host graph, and are computed together.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.cluster import store
from wardlens.llm.columns import null_to_empty
from wardlens.operators.relational import join_hot_keys, union_by_name

ALLOW, BLOCK = "allow", "block"
DAMPING = 0.85
TOLERANCE = 1e-3
THRESHOLD = 0.05

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class Rule:
    """A ``verdict`` for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The host and path, e.g. ``example.org/news/``."""
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the output of :func:`apply_rules` with a final ``verdict`` and host ``trust`` and ``distrust`` scores.

    If no rule matches, a page is blocked when its host's distrust exceeds its trust by at least ``threshold``.
    Hosts unreachable from any seed, such as the empty host of a null URL, are allowed. A null ``html`` has no links.
    """
    scored_df = apply_rules(pages, rules).join(
        store(propagate_trust(extract_host_links(pages), seeds)), "host", "left"
    )
    graph_verdict = F.when(
        F.col("distrust") - F.col("trust") >= threshold, BLOCK
    ).otherwise(ALLOW)
    verdict = F.coalesce("verdict", graph_verdict).alias("verdict")
    score_cols = ["trust", "distrust"]
    return scored_df.fillna(0.0, score_cols).select(
        "page_id", "host", "path", "rule", verdict, *score_cols
    )


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``page_id``, the ``host`` and ``path`` parsed from ``url``, and the matching ``rule`` and ``verdict``.

    The longest matching rule takes precedence, and block rules win ties. ``rule`` and ``verdict`` are null if no
    rule matches. A URL that is null or lacks ``://`` has an empty host and path. Duplicate rows are preserved,
    other columns are ignored, and empty input produces empty output.
    """
    parsed_df = pages.select(
        "page_id",
        _extract_host(),
        F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    rule_matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    ]
    best_match = F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    return parsed_df.withColumn("winner", best_match).select(
        *parsed_df.columns, "winner.*"
    )


def derive_seed_hosts(
    pages: DataFrame,
    rules: Sequence[Rule],
    blocked_words: Sequence[str] = (),
    min_agreement: float = 0.7,
) -> DataFrame:
    """Derive ``(host, verdict)`` seeds for use when no curated host lists are available.

    A host is blocked if its name contains one of ``blocked_words`` as a whole word. Otherwise it becomes a seed
    if the rules assign the same verdict to at least a ``min_agreement`` fraction of all its pages.
    """
    keyword_verdicts = [
        F.when(F.col("host").rlike(f"(?<![a-z]){re.escape(word)}(?![a-z])"), BLOCK)
        for word in blocked_words
    ]
    consensus_verdicts = [
        F.when(
            F.count_if(F.col("verdict") == verdict) >= min_agreement * F.count("*"),
            verdict,
        )
        for verdict in (BLOCK, ALLOW)
    ]
    pages_by_host = (
        apply_rules(pages, rules).filter(F.col("host") != "").groupBy("host")
    )
    return pages_by_host.agg(
        F.coalesce(*keyword_verdicts, *consensus_verdicts).alias("verdict")
    ).dropna()


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct ``(host, target)`` links from each page's ``html``, excluding links to the same host."""
    links = pages.select(
        _extract_host(),
        F.explode(F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN))).alias(
            "target"
        ),
    )
    normalized_links = links.withColumn("target", _ascii_lower(F.col("target")))
    return normalized_links.filter(
        (F.col("host") != "") & (F.col("host") != F.col("target"))
    ).distinct()


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reachable from ``seeds (host, verdict)`` via ``links``.

    Each seed contributes one unit of mass, so scores are comparable across crawl sizes. Random walks that reach
    a dangling host restart at the seeds. Each iteration propagates only the residual mass, until it falls to a
    ``tolerance`` fraction of the initial mass.
    """
    if not 0 < damping < 1 or tolerance <= 0:
        raise ValueError(
            "The damping must lie between 0 and 1, and the tolerance above 0."
        )
    links = store(links.select("host", "target"))
    join_keys = ["verdict", "host"]
    reversed_links = links.selectExpr("target as host", "host as target")
    edges = union_by_name(
        [
            links.withColumn("verdict", F.lit(ALLOW)),
            reversed_links.withColumn("verdict", F.lit(BLOCK)),
        ]
    )
    edge_weights = edges.groupBy(join_keys).agg((damping / F.count("*")).alias("share"))
    edges = store(join_hot_keys(edges, edge_weights, join_keys))

    valid_seeds = (
        seeds.select(join_keys).dropna().filter(F.col("verdict").isin(ALLOW, BLOCK))
    )
    frontiers = [store(valid_seeds.distinct().withColumn("mass", F.lit(1.0)))]
    masses = [_total_mass(frontiers[0])]
    while any(
        mass > tolerance * masses[0][verdict] for verdict, mass in masses[-1].items()
    ):
        contributions = edges.join(frontiers[-1], join_keys).groupBy(
            "verdict", F.col("target").alias("host")
        )
        frontiers.append(
            store(
                contributions.agg(F.sum(F.col("mass") * F.col("share")).alias("mass"))
            )
        )
        masses.append(_total_mass(frontiers[-1]))

    def aggregate_score(verdict: str) -> Column:
        # Restarting walks from dangling hosts at the seeds is equivalent to rescaling all scores uniformly.
        scale = masses[0].get(verdict, 0.0) / max(
            sum(mass.get(verdict, 0.0) for mass in masses), 1.0
        )
        return F.sum(
            F.when(F.col("verdict") == verdict, F.col("mass") * scale).otherwise(0.0)
        )

    return (
        union_by_name(frontiers)
        .groupBy("host")
        .agg(
            aggregate_score(ALLOW).alias("trust"),
            aggregate_score(BLOCK).alias("distrust"),
        )
    )


def _total_mass(frontier: DataFrame) -> dict[str, float]:
    return dict(frontier.groupBy("verdict").sum("mass").collect())


def _extract_host() -> Column:
    return _ascii_lower(
        F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, 1)
    ).alias("host")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
