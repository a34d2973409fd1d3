"""Data loss caused by the star schema keeping only the first row per contract ID and the first supplier per list."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.measures import total
from tenderloom.functions.text import blank_to_null, code_of, concat_matching_labels
from tenderloom.layout import LEVEL_DELIMITER, PLACE_LEVELS, SOURCE_COLUMNS
from tenderloom.operators.first_rows import flag_duplicates, find_duplicate_keys
from tenderloom.plans import model
from tenderloom.plans.contracts import contracts
from tenderloom.plans.star import fill_missing, build_first_supplier_bridge

LOADED = "loaded"


def count_table_rows(df: DataFrame) -> DataFrame:
    """Count the rows in the input and in each star table, and how many come only from discarded duplicates."""
    flagged_df = flag_duplicates(fill_missing(df), ["idcontrato"], "src_ord")
    occurrences_df = flagged_df.select(
        F.inline(_extract_dimension_members()), "is_repeat"
    ).filter(F.isnotnull("value"))
    members_df = occurrences_df.groupBy("table_name", "value", "qualifier").agg(
        F.bool_and("is_repeat").alias("is_repeat")
    )
    # Every row counts as loaded and every first occurrence is a fact row, so neither needs deduplication.
    target_tables = F.when(F.col("is_repeat"), F.lit([LOADED])).otherwise(
        F.lit([LOADED, model.FACT.name])
    )
    counts_df = (
        members_df.select("table_name", "is_repeat")
        .union(flagged_df.select(F.explode(target_tables), "is_repeat"))
        .groupBy("table_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("is_repeat").alias("discarded_only"),
        )
    )
    table_names = pa.table(
        {"table_name": [LOADED, *(table.name for table in model.STAR)]}
    )
    return (
        df.sparkSession.createDataFrame(table_names)
        .join(F.broadcast(counts_df), "table_name", "left")
        .fillna(0)
    )


def find_duplicate_ids(df: DataFrame) -> DataFrame:
    """Return each duplicated contract ID with its number of distinct `versions` and the columns that differ."""
    keyed_df = df.filter(F.isnotnull("idcontrato")).select("src_ord", *SOURCE_COLUMNS)
    duplicates_df = find_duplicate_keys(keyed_df, ["idcontrato"], "src_ord").join(
        keyed_df, ["idcontrato"], "inner"
    )
    # Wrap values in a struct so that min and max do not ignore nulls.
    diff_conditions = {
        name: F.min(F.struct(name)) != F.max(F.struct(name))
        for name in SOURCE_COLUMNS[1:]
    }
    return (
        duplicates_df.drop("src_ord")
        .distinct()
        .groupBy("idcontrato", "row_count")
        .agg(
            F.count("*").alias("versions"),
            F.min("first_src_ord").alias("kept_src_ord"),
            concat_matching_labels(diff_conditions).alias("differing_columns"),
        )
    )


def find_unlinked_suppliers(df: DataFrame) -> DataFrame:
    """Return suppliers with contracts missing from the bridge table, with the count and value of those contracts."""
    contract_suppliers_df = contracts(df, "suppliers", "price").withColumn(
        "supplier", F.explode("suppliers")
    )
    bridge_df = (
        build_first_supplier_bridge(df)
        .toDF("idcontrato", "supplier")
        .withColumn("linked", F.lit(True))
    )
    is_unlinked = F.isnull("linked")
    return (
        contract_suppliers_df.join(bridge_df, ["idcontrato", "supplier"], "left")
        .groupBy("supplier")
        .agg(
            F.count("*").alias("listed_contracts"),
            F.count_if(is_unlinked).alias("missed_contracts"),
            total(F.when(is_unlinked, F.col("price"))).alias("missed_value"),
        )
        .filter(F.col("missed_contracts") > 0)
    )


def _extract_dimension_members() -> Column:
    """Build an array of a filled row's `value` (null if absent) and `qualifier` for each dimension and the bridge."""
    no_qualifier = F.lit("")
    supplier = blank_to_null(code_of("adjudicatarios"))
    members = {
        model.BUYER: (code_of("adjudicante"), no_qualifier),
        model.CPV: (code_of("cpv"), no_qualifier),
        model.SUPPLIER: (supplier, no_qualifier),
        model.SUPPLIER_BRIDGE: (supplier, F.col("idcontrato")),
        model.LOCATION: (
            F.substring_index("localexecucao", LEVEL_DELIMITER, len(PLACE_LEVELS)),
            no_qualifier,
        ),
        model.CONTRACT_TYPE: (F.col("tipocontrato"), F.col("tipoprocedimento")),
        model.LEGAL_BASIS: (F.col("fundamentacao"), no_qualifier),
    }
    entries = (
        F.struct(
            F.lit(table.name).alias("table_name"),
            value.alias("value"),
            qualifier.alias("qualifier"),
        )
        for table, (value, qualifier) in members.items()
    )
    return F.array(*entries)
