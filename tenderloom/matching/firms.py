"""Entity resolution and name matching for buyers and suppliers."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.text import (
    blank_to_null,
    code_of,
    fold,
    fully_matches,
    list_items,
    name_of,
    trigrams,
)
from tenderloom.operators.components import connected_components
from tenderloom.operators.lookup import lookup
from tenderloom.operators.similarity import find_similar_pairs
from tenderloom.plans.contracts import contracts
from tenderloom.storage.scratch import stage


def get_most_frequent_names(df: DataFrame) -> DataFrame:
    """Return the first-seen and most frequent name per buyer and supplier code, with mention and spelling counts."""
    parties = F.create_map(
        F.lit("buyer"),
        F.array("adjudicante"),
        F.lit("supplier"),
        list_items("adjudicatarios"),
    )
    mentions_df = (
        contracts(df, "adjudicante", "adjudicatarios")
        .select("src_ord", F.explode(parties).alias("party_role", "items"))
        .select(
            "party_role", "src_ord", F.posexplode("items").alias("position", "item")
        )
    )
    spellings_df = (
        mentions_df.groupBy("party_role", "item")
        .agg(
            F.count("*").alias("count"),
            F.min(F.struct("src_ord", "position")).alias("first"),
        )
        .withColumns({"party_code": code_of("item"), "name": name_of("item")})
        .filter((F.col("party_code") != "") & (F.col("name") != ""))
    )
    return spellings_df.groupBy("party_role", "party_code").agg(
        F.sum("count").alias("mentions"),
        F.count("*").alias("spellings"),
        F.min_by("name", "first").alias("first_name"),
        F.min_by("name", F.struct(-F.col("count"), "first")).alias("usual_name"),
        F.max("count").alias("usual_mentions"),
    )


def resolve_identities(df: DataFrame) -> DataFrame:
    """Cluster supplier entries into firms by transitively matching on tax number or name.

    Names are compared on alphanumeric characters only. Each entry is linked only to the smallest entry with the
    same match key, so the edge count for a common key is linear rather than quadratic.
    """
    code = code_of("entry")
    is_numeric = fully_matches(code, "[0-9]+")
    name = F.coalesce(name_of("entry"), F.when(~is_numeric, F.col("entry")))
    name_key = blank_to_null(F.regexp_replace(fold(name), "[^a-z0-9]+", ""))
    entries_df = stage(
        _get_supplier_entries(df).select(
            "entry", F.when(is_numeric, code).alias("number"), name_key.alias("name")
        )
    )

    match_keys_df = entries_df.unpivot("entry", None, "kind", "clue")
    by_match_key = match_keys_df.dropna().groupBy("kind", "clue")
    key_stats_df = by_match_key.agg(
        F.min("entry").alias("first_holder"), F.count("*").alias("count")
    )
    linked_df = lookup(
        match_keys_df,
        key_stats_df.filter(F.col("count") > 1).drop("count"),
        ["kind", "clue"],
    )
    edges = stage(
        linked_df.select(
            F.col("entry").alias("a"), F.coalesce("first_holder", "entry").alias("b")
        )
    )
    return connected_components(edges).toDF("supplier_entry", "firm_id", "firm_entries")


def find_similar_names(
    df: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return all pairs of distinct normalized supplier names with trigram Jaccard similarity >= `threshold`."""
    names_df = (
        _get_supplier_entries(df)
        .select(fold(name_of("entry")).alias("name"))
        .dropna()
        .distinct()
    )
    pairs_df = find_similar_pairs(
        names_df.withColumn("tokens", trigrams("name")), threshold
    )
    name_cols = ("one.name", "other.name")
    return pairs_df.select(
        F.least(*name_cols).alias("name_a"),
        F.greatest(*name_cols).alias("name_b"),
        "similarity",
    )


def _get_supplier_entries(df: DataFrame) -> DataFrame:
    """Return the distinct non-empty entries in the contracts' supplier lists."""
    entries_df = contracts(df, "adjudicatarios").select(
        F.explode(list_items("adjudicatarios")).alias("entry")
    )
    return entries_df.filter(F.col("entry") != "").distinct()
