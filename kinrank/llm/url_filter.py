"""URL filtering based on allow/block rules and host reputation in the link graph.

Rules decide the pages they match, and those pages' hosts become seeds. Trust propagates from the
seeds along links as personalised PageRank (TrustRank: Gyöngyi, Garcia-Molina and Pedersen, VLDB
2004). Distrust propagates in reverse, since a host controls its outbound links but not its inbound
ones (Krishnan and Raj, AIRWeb 2006). Implemented entirely with DataFrame expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    when,
)

from kinrank.llm.words import lower_ascii
from kinrank.operators.joins import LookupTable, lookup
from kinrank.sources.scratch import keeps_only_result, materialize

# Also match comments and scripts, without capturing a host, so that links inside them are skipped.
LINK_HOST_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+))"""
)


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


@dataclass(frozen=True)
class PropagationConfig:
    """Score propagation settings and the blocking threshold.

    Attributes:
        damping: The fraction of its incoming score that a host propagates.
        tolerance: Convergence threshold. Propagation stops once the total trust and total distrust
            received in an iteration are both below it. It also bounds the total truncation error
            of each score type, so keep it far below ``margin``.
        margin: A host is blocked if its distrust exceeds its trust by more than this. For scale, a
            fully blocked host with no links has a distrust of ``1 - damping``.
    """

    damping: float = 0.85
    tolerance: float = 0.0002
    margin: float = 0.02

    def __post_init__(self):
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                "damping must be from 0 to below 1, and tolerance positive"
            )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Classify each page (``page_id``, ``url``, ``html``) as allowed or blocked.

    The longest matching rule applies; ties go to the longer host, then to ``block``. Unmatched
    pages are classified by their host's scores. A URL that is null or lacks ``://`` has an empty
    host and path, is excluded from the graph, and is allowed. Null HTML has no links. Duplicate
    rows each get a verdict, and links between hosts are deduplicated.

    Args:
        rules: A manually maintained list, inlined into the query plan. Pass large host lists to
            :func:`host_scores` as seeds instead.

    Returns:
        ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and the host's ``trust`` and
        ``distrust``.
    """
    pages_with_rules = (
        pages.select(
            "page_id",
            _extract_host("url").alias("host"),
            _extract_path("url").alias("path"),
        )
        .withColumn("fitting", _match_longest_rule(rules))
        .select("page_id", "host", "path", "fitting.*")
    )
    trust = expr("avg(int(verdict <=> 'allow')) AS trust")
    distrust = expr("avg(int(verdict <=> 'block')) AS distrust")
    seeds = pages_with_rules.filter("host != ''").groupBy("host").agg(trust, distrust)
    scores = host_scores(extract_host_links(pages), seeds, propagation)
    score_verdict = expr(
        f"if(distrust - trust > {propagation.margin}, 'block', 'allow')"
    )
    return (
        lookup(pages_with_rules, scores, ["host"])
        .fillna(0.0, ["trust", "distrust"])
        .withColumn("verdict", coalesce("verdict", score_verdict))
        .select(*pages_with_rules.columns, "trust", "distrust")
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return distinct ``origin`` to ``destination`` host links, excluding self-links."""
    linked_hosts = array_distinct(regexp_extract_all("html", lit(LINK_HOST_PATTERN), 1))
    return (
        pages.select(
            _extract_host("url").alias("origin"),
            explode_outer(linked_hosts).alias("destination"),
        )
        .withColumn("destination", lower_ascii("destination"))
        .filter("origin != '' AND destination NOT IN ('', origin)")
        .distinct()
    )


@keeps_only_result
def host_scores(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Propagate the ``trust`` and ``distrust`` of each seed ``host`` over distinct links.

    Scores are the sum of per-iteration deltas, so each iteration only involves hosts that received
    a delta. Dangling hosts do not redistribute their score. The total delta decays by at least the
    factor ``damping`` per iteration, and bounds the remaining error of any score.
    """
    kinds = ["trust", "distrust"]
    delta_totals = {
        kind: F.sum(when(col("kind") == kind, col("amount"))) for kind in kinds
    }
    edges = _build_propagation_edges(links)
    unpivot_expr = "stack(2, 'trust', double(trust), 'distrust', double(distrust)) AS (kind, amount)"
    delta = seeds.selectExpr("host", unpivot_expr).filter("amount > 0")
    deltas = []
    while True:
        frontier = LookupTable.of(delta, **delta_totals)
        deltas.append(frontier.rows)
        if all((frontier.totals[kind] or 0) < propagation.tolerance for kind in kinds):
            break
        delta = (
            lookup(edges, frontier, ["host", "kind"], "inner")
            .groupBy(col("receiver").alias("host"), "kind")
            .agg(
                (propagation.damping * F.sum(col("amount") / col("degree"))).alias(
                    "amount"
                )
            )
        )
    score = (1 - propagation.damping) * F.sum("amount")
    by_host = reduce(DataFrame.union, deltas).groupBy("host")
    return by_host.pivot("kind", kinds).agg(score).fillna(0.0)


def _build_propagation_edges(links: DataFrame) -> DataFrame:
    """Build forward trust edges and reverse distrust edges, with each source's out-degree."""
    stack_expr = (
        "stack(2, origin, 'trust', destination, destination, 'distrust', origin)"
    )
    edges = materialize(links.selectExpr(f"{stack_expr} AS (host, kind, receiver)"))
    degrees = edges.groupBy("host", "kind").agg(count("*").alias("degree"))
    return materialize(lookup(edges, degrees, ["host", "kind"], "inner"))


def _extract_host(url_col: str) -> Column:
    return lower_ascii(regexp_extract(coalesce(url_col, lit("")), "://([^/?#]*)", 1))


def _extract_path(url_col: str) -> Column:
    return regexp_extract(coalesce(url_col, lit("")), "://[^/?#]*([^?#]*)", 1)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the longest ``rule`` matching ``host`` and ``path`` with its ``verdict``, or null."""

    def precedence(rule: UrlRule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == "block"

    def match_rule(rule: UrlRule) -> Column:
        in_domain = concat(lit("."), "host").endswith(lower_ascii(lit(f".{rule.host}")))
        fields = lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias(
            "verdict"
        )
        return when(in_domain & col("path").startswith(rule.path), struct(*fields))

    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    return coalesce(
        *map(match_rule, sorted(rules, key=precedence, reverse=True)), no_match
    )
