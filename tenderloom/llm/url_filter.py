"""URL filtering with explicit allow and block rules, falling back to host reputation.

The rules also seed the trust scores, which `link_graph` propagates to hosts that no rule covers. Only built-in
functions are used, and each task reduces its pages to hosts and edges before any shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderloom.llm.columns import (
    ascii_lower,
    carried,
    stash_columns,
    text_or_empty,
    restore_columns,
    with_columns_evaluated_once,
)
from tenderloom.llm.link_graph import (
    normalise_host,
    build_domain_edges,
    extract_hyperlink_edges,
    propagate_trust,
)
from tenderloom.operators.lookup import lookup
from tenderloom.storage.scratch import stage

ALLOW, BLOCK = "allow", "block"

Rules = Mapping[str, str]

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def match_url_rules(pages: DataFrame, rules: Rules) -> DataFrame:
    """Add `host`, `path`, the longest matching `rule` and its `verdict`; the last two are null if no rule matches.

    The host runs from after the first `://` up to `/`, `?` or `#`, with A to Z lowercased, and the path from there up
    to `?` or `#`. Both are empty if the URL is null or has no `://`. `rules` maps patterns like `example.org/docs/` to
    `allow` or `block`. A rule matches its host and all subdomains if its path is a prefix of the URL's path. Ties
    between rules of equal length go to the one with the longer host.
    """
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"A rule must {ALLOW} or {BLOCK}.")
    host, path = (
        F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = with_columns_evaluated_once(
        stash_columns(pages, "url"), host=ascii_lower(host), path=path
    )
    rules_by_priority = sorted(
        rules, key=lambda rule: (len(rule), len(rule.partition("/")[0])), reverse=True
    )
    match_exprs = (
        F.when(_matches_rule(rule), F.array(F.lit(rule), F.lit(rules[rule])))
        for rule in rules_by_priority
    )
    matched = parsed.withColumn(
        "match", F.coalesce(*match_exprs, F.lit(None).cast("array<string>"))
    )
    with_verdicts = matched.withColumns(
        {"rule": F.col("match")[0], "verdict": F.col("match")[1]}
    )
    return restore_columns(with_verdicts, pages, ["host", "path", "rule", "verdict"])


def compute_host_trust(
    pages: DataFrame,
    rules: Rules,
    seeds: DataFrame | None = None,
    link_subdomains: bool = True,
    damping: float = 0.85,
    iterations: int = 20,
) -> DataFrame:
    """Compute `trust` and `distrust` per `host` by propagating seed scores over the hyperlinks in the pages' `html`.

    A host is seeded with the fractions of its pages that the rules allow and block. `seeds` can supply any number of
    extra (`host`, `trust`, `distrust`) rows. With `link_subdomains`, each host is also linked with its domain.
    """
    with_rules = match_url_rules(pages.select("url", "html"), rules)
    allowed_fraction, blocked_fraction = (
        F.count_if(F.col("verdict") == verdict) / F.count("*")
        for verdict in (ALLOW, BLOCK)
    )
    by_host = with_rules.groupBy(normalise_host(F.col("host")).alias("host"))
    all_seeds = stage(
        by_host.agg(allowed_fraction.alias("trust"), blocked_fraction.alias("distrust"))
    )
    if seeds is not None:
        all_seeds = all_seeds.union(
            seeds.select(
                normalise_host(ascii_lower(F.col("host"))), "trust", "distrust"
            )
        )
    edges = extract_hyperlink_edges(with_rules)
    return propagate_trust(
        edges.union(build_domain_edges(all_seeds)) if link_subdomains else edges,
        all_seeds,
        damping,
        iterations,
    )


def judge_urls(
    pages: DataFrame,
    rules: Rules,
    host_trust: DataFrame,
    min_distrust: float = 0.1,
    distrust_ratio: float = 3.0,
) -> DataFrame:
    """Apply `match_url_rules`, join `trust` and `distrust` from `host_trust`, and assign every page a `verdict`.

    A page with no matching rule is blocked if its host's distrust is at least `min_distrust` and over `distrust_ratio`
    times its trust. Otherwise it is allowed, including when its host is missing or unknown.
    """
    with_rules = match_url_rules(stash_columns(pages, "url"), rules).withColumn(
        "node", normalise_host(F.col("host"))
    )
    scores = host_trust.select(F.col("host").alias("node"), "trust", "distrust")
    # Many pages may share a URL or have a null one, so also salt the join by page id to avoid skew.
    id_columns = [
        stashed_name
        for stashed_name, name in zip(carried(pages), pages.columns, strict=True)
        if name.lower() == "page_id"
    ]
    scored = lookup(
        with_rules, scores, ["node"], spread_by=["url", *id_columns]
    ).fillna(0.0, ["trust", "distrust"])
    is_distrusted = (F.col("distrust") >= min_distrust) & (
        F.col("distrust") > distrust_ratio * F.col("trust")
    )
    with_verdicts = scored.withColumn(
        "verdict", F.coalesce("verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW))
    )
    return restore_columns(
        with_verdicts, pages, ["host", "path", "rule", "verdict", "trust", "distrust"]
    )


def _matches_rule(rule: str) -> Column:
    domain, slash, path = rule.partition("/")
    host = F.col("host")
    domain = domain.encode().lower().decode()
    return ((host == domain) | host.endswith(f".{domain}")) & F.col("path").startswith(
        slash + path
    )
