"""The place hierarchy and its official codes. Places are keyed by full path, because names recur across districts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.text import fold
from tenderloom.layout import PLACE_LEVELS
from tenderloom.operators.first_rows import keep_first
from tenderloom.operators.lookup import LookupTable, lookup
from tenderloom.operators.ordering import add_running_total
from tenderloom.plans.contracts import contracts, explode_places
from tenderloom.storage.scratch import stage

GEO_LEVELS = ("country", "district", "municipality")


def get_distinct_places(df: DataFrame) -> DataFrame:
    """Return the distinct places as spelled in the source, each with its `contracts` count and `first` occurrence.

    Contracts are pre-aggregated by place list, so each distinct list is parsed only once.
    """
    by_list = contracts(df, "localexecucao").groupBy("localexecucao")
    list_counts = by_list.agg(
        F.count("*").alias("contracts"), F.min("src_ord").alias("src_ord")
    )
    first_seen = F.min(F.struct("src_ord", "list_position")).alias("first")
    return (
        explode_places(list_counts)
        .groupBy(*PLACE_LEVELS)
        .agg(F.sum("contracts").alias("contracts"), first_seen)
    )


def build_snowflake(places: DataFrame) -> dict[str, DataFrame]:
    """Build one table per level from the output of `get_distinct_places`: `member_id`, `member_name`, `parent_id`.

    Ids are assigned per level in order of first occurrence. Each path is truncated at its first missing level.
    """
    path_prefixes = F.array(
        *(F.array(*PLACE_LEVELS[:depth]) for depth in range(1, len(PLACE_LEVELS) + 1))
    )
    paths = places.select(F.explode(path_prefixes).alias("path"), "first").filter(
        F.forall("path", F.isnotnull)
    )
    members = paths.groupBy("path").agg(F.min("first").alias("first"))
    members = members.select("path", F.size("path").alias("depth"), "first.*")
    ranked_df = add_running_total(
        members, ["src_ord", "list_position"], F.lit(1), by=["depth"]
    )
    ids = stage(
        ranked_df.select(
            "path", "depth", (F.col("weight_before") + 1).alias("member_id")
        )
    )

    parents = ids.filter(F.col("depth") < len(PLACE_LEVELS)).select(
        "path", F.col("member_id").alias("parent_id")
    )
    children = ids.select(
        "depth",
        "member_id",
        F.element_at("path", -1).alias("member_name"),
        F.slice("path", 1, F.col("depth") - 1).alias("path"),
    )
    hierarchy_df = lookup(children, parents, ["path"])
    return {
        level: hierarchy_df.filter(F.col("depth") == depth).drop("depth", "path")
        for depth, level in enumerate(GEO_LEVELS, start=1)
    }


def with_official_codes(places: DataFrame, geo_codes: DataFrame) -> DataFrame:
    """Add `country_code`, `district_code` and `municipality_code`, with null for unmatched levels.

    Name matching ignores case, accents and surrounding spaces. If several entries match, the smallest code is used.
    """
    valid_codes = geo_codes.filter(F.isnotnull("distrito") | F.isnull("concelho"))
    path = F.array_compact(_normalize_path(PLACE_LEVELS))
    code_lookup = LookupTable(
        valid_codes.groupBy(path.alias("path")).agg(F.min("geo_code").alias("geo_code"))
    )
    for depth, level in enumerate(GEO_LEVELS, start=1):
        keyed_df = places.withColumn("path", _normalize_path(PLACE_LEVELS[:depth]))
        places = (
            code_lookup.join(keyed_df, ["path"])
            .withColumnRenamed("geo_code", f"{level}_code")
            .drop("path")
        )
    return places


def find_closest_municipalities(places: DataFrame, geo_codes: DataFrame) -> DataFrame:
    """Fuzzy-match each unmatched municipality name to the official name with the smallest edit distance.

    A name is compared only with the official municipalities of its own district.
    """
    district_key = _normalize_path(PLACE_LEVELS[:2]).alias("district")
    candidates = geo_codes.dropna(subset=PLACE_LEVELS).select(
        district_key,
        "geo_code",
        F.col("concelho").alias("official_name"),
        _normalize_name("concelho").alias("listed"),
    )
    source_names = places.dropna(subset=PLACE_LEVELS).select(
        *PLACE_LEVELS, district_key, _normalize_name("concelho").alias("given")
    )
    distance = F.levenshtein("given", "listed").cast("bigint")
    scored_df = lookup(source_names, candidates, ["district"], "inner").select(
        *PLACE_LEVELS, "geo_code", "official_name", distance.alias("edit_distance")
    )
    return keep_first(scored_df, PLACE_LEVELS, ["edit_distance", "geo_code"]).filter(
        F.col("edit_distance") > 0
    )


def _normalize_name(name: str) -> Column:
    return fold(F.trim(name))


def _normalize_path(levels: Sequence[str]) -> Column:
    return F.array(*map(_normalize_name, levels))
