"""Allow or block URLs using explicit rules and trust and distrust propagated over the host link graph."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    translate,
    when,
)

from dialhouse.operators.frames import union_all
from dialhouse.operators.lookup import lookup_join, repeated_lookup
from dialhouse.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Keywords that flag a host as adult, gambling, pharmacy or link spam, matched as dot- or dash-delimited tokens.
BLOCKED_HOST_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_SCORE_COLUMNS = ["trust", "distrust", "exposure"]
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = r"""(?i)<a(?![^<>]*nofollow)\s[^<>]*?(?<=\s)href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"Unknown verdict {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    blocked_words: Sequence[str] = BLOCKED_HOST_WORDS,
    min_distrust: float = 0.01,
    distrust_ratio: float = 2.0,
    damping: float = 0.85,
    max_hops: int = 20,
) -> DataFrame:
    """Return page_id, host, path, rule, verdict and the `propagate_trust` scores for each page.

    `pages` must have page_id, url and html. The longest matching rule applies, with ties resolved in
    favour of blocking. A URL with no matching rule is blocked if its host's distrust or exposure is at
    least `min_distrust` and at least `distrust_ratio` times its trust. Trusted seeds are hosts whose pages
    are mostly allowed by the rules. Blocked seeds are hosts whose pages are mostly blocked or whose name
    contains one of `blocked_words`. A host seen only as a link target is evaluated on its root path.

    The host is parsed after the first `://`, with A-Z lower-cased. A URL that is null or lacks `://` has an
    empty host and path, and is allowed. Null html has no links, and long html is not truncated. Duplicate
    rows and null ids each produce a row, empty input produces no rows, and other columns are ignored.
    """
    parsed_urls = pages.select(
        "page_id",
        _extract_host("url").alias("host"),
        _extract_url_part("url", 2).alias("path"),
    )
    page_verdicts = _apply_rules(parsed_urls, rules)
    links = materialize(host_links(pages), "host-links")
    root_verdicts = _apply_rules(
        links.selectExpr("target AS host", "'/' AS path"), rules
    )
    seeds = _select_seed_hosts(page_verdicts, root_verdicts, blocked_words)
    scores = materialize(
        propagate_trust(links, seeds, damping, max_hops), "host-scores"
    )
    threshold = greatest(lit(min_distrust), distrust_ratio * col("trust"))
    is_distrusted = greatest("distrust", "exposure") >= threshold
    verdict = coalesce("verdict", when(is_distrusted, BLOCK).otherwise(ALLOW)).alias(
        "verdict"
    )
    scored_pages = lookup_join(page_verdicts, scores, "host", "left").fillna(
        0.0, _SCORE_COLUMNS
    )
    return scored_pages.select(
        "page_id", "host", "path", "rule", verdict, *_SCORE_COLUMNS
    )


def host_links(pages: DataFrame) -> DataFrame:
    """Return distinct (`source`, `target`) host pairs, excluding same-host and nofollow links."""
    targets = regexp_extract_all(col("html").cast("string"), lit(_LINKED_HOST_PATTERN))
    links = pages.select(
        _extract_host("url").alias("source"), explode(targets).alias("target")
    )
    links = links.withColumn("target", _lower_ascii(col("target")))
    return links.filter("source <> '' AND source <> target").distinct()


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, max_hops: int = 20
) -> DataFrame:
    """Compute `trust`, `distrust` and `exposure` for each `host` reachable from the seeds (host, trusted).

    Trust is personalised PageRank from the trusted seeds. Distrust is the same from the blocked seeds over
    reversed links, so it penalises hosts that link to a bad host rather than the hosts it links to. Each
    seed starts with a mass of 1, and mass at dangling nodes is dropped.

    Distrust is split across a host's inbound links, so a link farm dilutes it. Exposure does not depend on
    in-degree: for each blocked seed it links to, a host receives as much as if it were the only inbound
    link, plus `damping` times the mean received by the hosts it links to.

    Walks are truncated at `max_hops`, which loses less than `damping ** max_hops` per seed. The materialized
    links are salted and partitioned once. Each hop joins only the current frontier and is materialized.
    """
    edges = links.selectExpr(
        "stack(3, 'trust', source, target, source, 'distrust', target, source, target,"
        " 'exposure', target, source, source) AS (score, host, next, divider)"
    )
    degrees = materialize(
        edges.groupBy("score", "divider").agg(expr("count(*) AS degree")), "degrees"
    )
    transitions = materialize(
        lookup_join(edges, degrees, ["score", "divider"]).drop("divider"), "transitions"
    )
    score_type = expr(
        "explode(IF(trusted, array('trust'), array('distrust', 'exposure'))) AS score"
    )
    hops = [
        materialize(
            seeds.select(score_type, "host", lit(1 - damping).alias("mass")), "hop"
        )
    ]
    with repeated_lookup(transitions, "score", "host") as join_transitions:
        while len(hops) <= max_hops and not hops[-1].isEmpty():
            degree_expr = (
                "IF(score = 'exposure', 1, degree)" if len(hops) == 1 else "degree"
            )
            contributions = join_transitions(hops[-1]).groupBy(
                "score", col("next").alias("host")
            )
            hops.append(
                materialize(
                    contributions.agg(
                        expr(f"{damping}D * sum(mass / {degree_expr}) AS mass")
                    ),
                    "hop",
                )
            )
    totals = (
        expr(f"sum(IF(score = '{score}', mass, 0)) AS {score}")
        for score in _SCORE_COLUMNS
    )
    return union_all(hops).groupBy("host").agg(*totals)


def _extract_url_part(url: str, group: int) -> Column:
    return regexp_extract(
        coalesce(col(url).cast("string"), lit("")), _HOST_AND_PATH_PATTERN, group
    )


def _extract_host(url: str) -> Column:
    return _lower_ascii(_extract_url_part(url, 1))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _apply_rules(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    dotted_host = concat(lit("."), "host")
    rule_matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    first_match = coalesce(
        *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
    )
    return urls.withColumn("outcome", first_match).select(*urls.columns, "outcome.*")


def _select_seed_hosts(
    page_verdicts: DataFrame, root_verdicts: DataFrame, blocked_words: Sequence[str]
) -> DataFrame:
    def has_majority(verdict: str) -> Column:
        share_expr = f"avg(int(verdict <=> '{verdict}'))"
        return expr(
            f"coalesce({share_expr} FILTER (WHERE crawled), {share_expr}) > 0.5"
        )

    urls = union_all(
        [page_verdicts.selectExpr("host", "verdict", "true AS crawled"), root_verdicts]
    )
    keywords = array(*map(lit, blocked_words)).cast("array<string>")
    hosts = (
        urls.filter("host <> ''")
        .groupBy("host")
        .agg(
            has_majority(ALLOW).alias("allowed"),
            (
                has_majority(BLOCK) | arrays_overlap(split("host", "[.-]"), keywords)
            ).alias("blocked"),
        )
    )
    return hosts.filter("allowed OR blocked").selectExpr(
        "host", "NOT blocked AS trusted"
    )
