"""The graph of links between hosts, and the trust and distrust that spread over it.

Trust is personalised PageRank from trusted seeds along the links (Gyöngyi et al., VLDB 2004): good hosts rarely link
to bad ones. Distrust is the same from blocked seeds against the links (Krishnan and Raj, AIRWeb 2006): hosts that link
to bad ones are suspect. Both run in built-in functions, in one join and one aggregate per iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderloom.llm.columns import ascii_lower
from tenderloom.operators.lookup import LookupTable, lookup
from tenderloom.storage.scratch import stage, stage_with_metrics

_LINK_HOST_PATTERN = (
    r"""<[aA]\s(?:[^<>]*?\s)?(?i:href\s*+=\s*+["']?\s*+(?:https?:)?)//([^/?#"'\s<>]+)"""
)
# A name of at most 253 characters with three or more labels, the last of which is no number.
_SUBDOMAIN_PATTERN = r"\A(?=.{1,253}\z)([^.]+\.){2,}[^.0-9][^.]*\z"
# Common names under which country registries give domains to unrelated owners, such as co.uk and com.br.
_PUBLIC_SUFFIX_PATTERN = r"\A(ac|co|com|edu|go|gob|gov|ne|net|or|org)\.[a-z]{2}\z"
# Scores are whole multiples of this fraction, so that their sums, and the verdicts, do not depend on any order.
_FIXED_POINT_SCALE = 1 << 28
_FLOW_KEY = ["trusting", "host"]


def normalise_host(host: Column) -> Column:
    """A host without user, port and final dot, which is how the graph names it."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def extract_hyperlink_edges(pages: DataFrame) -> DataFrame:
    """An edge from `source` to `target` for each host that an anchor in the `html` of a page on `host` points to."""
    targets = F.array_distinct(
        F.regexp_extract_all("html", F.lit(_LINK_HOST_PATTERN), 1)
    )
    links = pages.select(
        normalise_host(F.col("host")).alias("source"),
        F.explode(targets).alias("target"),
    )
    return links.withColumn("target", normalise_host(ascii_lower(F.col("target"))))


def build_domain_edges(hosts: DataFrame) -> DataFrame:
    """Edges both ways between each `host` and the domains above it, short of the top level and of registries.

    Through them a fresh subdomain shares the standing of its site before anything links to it.
    """
    labels = (
        hosts.select("host")
        .distinct()
        .filter(F.col("host").rlike(_SUBDOMAIN_PATTERN))
        .select(F.split("host", r"\."))
    )
    levels = labels.toDF("labels").withColumn(
        "level", F.explode(F.sequence(F.lit(3), F.size("labels")))
    )
    child, parent = (
        F.concat_ws(".", F.slice("labels", -size, size))
        for size in (F.col("level"), F.col("level") - 1)
    )
    within_site = levels.filter(~parent.rlike(_PUBLIC_SUFFIX_PATTERN))
    return within_site.select(
        F.stack(F.lit(2), child, parent, parent, child).alias("source", "target")
    )


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """The `trust` and `distrust` of each `host` that has any, from `seeds` with those columns and weights up to 1.

    A host's score is its own seed weight plus `damping` times what its neighbours pass on; each divides its score
    evenly among them. Seed weights are not normalised, so a score means the same in a graph of any size. Repeated
    edges count once, and loops and edges with a null or empty end not at all. Of repeated seeds the heaviest counts.
    """
    source, target = F.col("source"), F.col("target")
    proper = (
        edges.select(source, target)
        .filter((source != target) & (source != "") & (target != ""))
        .distinct()
    )
    both_ways = F.stack(
        F.lit(2), F.lit(True), source, target, F.lit(False), target, source
    )
    flows, size = stage_with_metrics(
        proper.select(both_ways.alias(*_FLOW_KEY, "receiver")), rows=F.count("*")
    )
    flows = stage(
        lookup(
            flows, flows.groupBy(*_FLOW_KEY).count(), _FLOW_KEY, spread_by=["receiver"]
        )
    )

    kinds = F.stack(
        F.lit(2),
        F.lit(True),
        _to_fixed_point("trust"),
        F.lit(False),
        _to_fixed_point("distrust"),
    ).alias("trusting", "units")
    weighted = seeds.select("host", kinds).filter(
        (F.col("units") > 0) & (F.col("host") != "")
    )
    restart = scores = LookupTable(
        weighted.groupBy(*_FLOW_KEY).agg(F.max("units").alias("units"))
    )
    for _ in range(iterations if size["rows"] else 0):
        giving = scores.join(flows, _FLOW_KEY, "inner", spread_by=["receiver"])
        received = giving.select(
            "trusting", "receiver", F.floor(F.col("units") * damping / F.col("count"))
        )
        summed = (
            restart.frame.union(received)
            .groupBy(*_FLOW_KEY)
            .agg(F.sum("units").alias("units"))
        )
        scores = LookupTable(summed.filter(F.col("units") > 0))

    def total(of_kind: Column) -> Column:
        return F.sum(F.when(of_kind, F.col("units")).otherwise(0)) / _FIXED_POINT_SCALE

    trusting = F.col("trusting")
    return scores.frame.groupBy("host").agg(
        total(trusting).alias("trust"), total(~trusting).alias("distrust")
    )


def _to_fixed_point(weight: str) -> Column:
    value = F.col(weight).cast("double")
    return F.when(
        F.isnotnull(value) & ~F.isnan(value),
        F.floor(F.least(value, F.lit(1.0)) * _FIXED_POINT_SCALE),
    )
