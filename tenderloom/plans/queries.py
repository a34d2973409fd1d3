"""Queries that build individual tables of the star and relational models from a data directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderloom.plans import geography, relational, star
from tenderloom.plans.contracts import contracts
from tenderloom.plans.model import (
    BUYER,
    CONTRACT_TYPE,
    CPV,
    LEGAL_BASIS,
    LOCATION,
    NUMBERED_DIMENSIONS,
)
from tenderloom.sources.tables import read_rows, read_table


def flatten_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row in first normal form: atomic columns, buyer and CPV codes, and three place levels."""
    return star.flatten(_read_filled_rows(spark, data_dir))


def dim_buyer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the buyer dimension: one row per tax number, with the name from its first occurrence."""
    return star.build_code_dimension(
        _read_filled_rows(spark, data_dir), "adjudicante", BUYER
    )


def dim_cpv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the CPV dimension: one row per code, with the description from its first occurrence."""
    return star.build_code_dimension(_read_filled_rows(spark, data_dir), "cpv", CPV)


def dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the supplier dimension: one row per supplier that appears first in a supplier list."""
    return star.build_supplier_dimension(_read_filled_rows(spark, data_dir))


def bridge_first_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema's bridge table from contracts to their first-listed suppliers."""
    return star.build_first_supplier_bridge(_read_filled_rows(spark, data_dir))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension, with surrogate keys in order of first occurrence."""
    return star.build_numbered_dimension(flatten_contracts(spark, data_dir), LOCATION)


def dim_contract_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the (contract type, award procedure) dimension, with surrogate keys in order of first occurrence."""
    return star.build_numbered_dimension(
        _read_filled_rows(spark, data_dir), CONTRACT_TYPE
    )


def dim_legal_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legal basis dimension, with surrogate keys in order of first occurrence."""
    return star.build_numbered_dimension(
        _read_filled_rows(spark, data_dir), LEGAL_BASIS
    )


def fact_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table: one row per contract id, with foreign keys to five dimensions."""
    flat_df = flatten_contracts(spark, data_dir)
    return star.build_fact_table(flat_df, star.build_numbered_dimensions(flat_df))


def lookup_keys_with_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each update's surrogate keys in the existing dimensions, defaulting to 0 for unknown members."""
    dimensions = star.build_numbered_dimensions(flatten_contracts(spark, data_dir))
    updates = star.flatten(
        star.fill_missing(read_table(spark, data_dir, "contract_updates"))
    )
    key_cols = (table.key[0] for table in NUMBERED_DIMENSIONS)
    return (
        star.attach_keys(updates, dimensions)
        .select("src_ord", "idcontrato", *key_cols)
        .distinct()
    )


def contract_detail(
    spark: SparkSession, data_dir: str, ids: list[str] | None = None
) -> DataFrame:
    """Query the star schema for the fields shown on a contract's detail page."""
    return star.get_contract_details(star.build_star(read_rows(spark, data_dir)), ids)


def bridge_all_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table from contracts to all their suppliers, including supplier names."""
    return relational.build_supplier_bridge(
        contracts(read_rows(spark, data_dir), "adjudicatarios")
    ).links


def bridge_all_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table from contracts to all their places, including the place levels."""
    return relational.build_place_bridge(
        contracts(read_rows(spark, data_dir), "localexecucao")
    ).links


def snowflake_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the country, district and municipality tables, labelled by `geo_level`."""
    levels = geography.build_snowflake(_read_places(spark, data_dir))
    labelled_dfs = (
        table.select(F.lit(name).alias("geo_level"), "*")
        for name, table in levels.items()
    )
    return reduce(DataFrame.union, labelled_dfs)


def attach_official_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct places with their official codes, including unmatched places."""
    places = _read_places(spark, data_dir).drop("first")
    return geography.with_official_codes(
        places, read_table(spark, data_dir, "geo_codes")
    )


def suggest_place_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest official municipality for each abbreviated or misspelled name."""
    return geography.find_closest_municipalities(
        _read_places(spark, data_dir), read_table(spark, data_dir, "geo_codes")
    )


def _read_filled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.fill_missing(read_rows(spark, data_dir))


def _read_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.get_distinct_places(read_rows(spark, data_dir))
