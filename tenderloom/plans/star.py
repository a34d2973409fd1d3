"""The star schema: a fact table, six dimensions and a bridge table.

The extract is loaded without cleaning. Missing values become '' and a missing id 'nan', list columns are not exploded,
and strings are compared exactly. Dimensions are built from all rows, so a duplicate dropped from the fact table can
still add a dimension member. Conflicts are resolved by keeping the first row in file order (`src_ord`).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderloom.functions.text import code_of, hierarchy_pieces, name_of, null_to_blank
from tenderloom.layout import MISSING_KEY, PLACE_LEVELS, SOURCE_COLUMNS
from tenderloom.operators.first_rows import find_first_occurrences, keep_first
from tenderloom.operators.lookup import LookupTable
from tenderloom.operators.ordering import assign_surrogate_keys
from tenderloom.plans.model import (
    BUYER,
    CPV,
    FACT,
    NUMBERED_DIMENSIONS,
    SUPPLIER,
    SUPPLIER_BRIDGE,
    Model,
    Table,
)
from tenderloom.session import run_concurrently
from tenderloom.storage.scratch import stage

UNKNOWN_MEMBER = 0

_COMPOSITE_COLUMNS = ("adjudicante", "adjudicatarios", "cpv", "localexecucao")
_ATOMIC_COLUMNS = tuple(
    name for name in SOURCE_COLUMNS if name not in _COMPOSITE_COLUMNS
)


def fill_missing(df: DataFrame) -> DataFrame:
    """Fill null ids with 'nan' and nulls in all other source columns with ''."""
    return df.fillna(
        {name: MISSING_KEY if name == "idcontrato" else "" for name in SOURCE_COLUMNS}
    )


def flatten(df: DataFrame, passthrough_cols: Sequence[str] = ("src_ord",)) -> DataFrame:
    """Build the first-normal-form staging table: atomic columns, buyer and CPV codes, and three place levels."""
    place_parts = hierarchy_pieces("localexecucao")
    return df.select(
        *passthrough_cols,
        *_ATOMIC_COLUMNS,
        code_of("adjudicante").alias("idadjudicante_fk"),
        code_of("cpv").alias("codigocpv_fk"),
        *(
            F.get(place_parts, depth).alias(level)
            for depth, level in enumerate(PLACE_LEVELS)
        ),
    )


def get_first_name_per_code(
    df: DataFrame,
    source_col: str,
    table: Table,
    order_col: str,
    *,
    grouped: bool = False
) -> DataFrame:
    """Return each code in a `code - name` column with the `order_col` and name of its first row, even if null.

    Rows are first deduplicated on `source_col`. Set `grouped` if `find_first_occurrences` has already done this.
    """
    code_col, name_col = table.columns
    distinct_df = (
        df if grouped else df.groupBy(source_col).agg(F.min(order_col).alias(order_col))
    )
    parsed_df = distinct_df.select(
        code_of(source_col).alias(code_col),
        name_of(source_col).alias(name_col),
        order_col,
    )
    return keep_first(parsed_df, [code_col], [order_col])


def build_code_dimension(
    df: DataFrame, source_col: str, table: Table, *, grouped: bool = False
) -> DataFrame:
    """Build a dimension from a `code - name` column, keeping the name from each code's first occurrence."""
    return get_first_name_per_code(
        df, source_col, table, "src_ord", grouped=grouped
    ).drop("src_ord")


def build_supplier_dimension(df: DataFrame, *, grouped: bool = False) -> DataFrame:
    """Build the supplier dimension. Only a list's first supplier gets a key; the rest remain in the name column."""
    return build_code_dimension(
        _filter_rows_with_supplier(df), "adjudicatarios", SUPPLIER, grouped=grouped
    )


def build_first_supplier_bridge(df: DataFrame) -> DataFrame:
    """Build the bridge table of distinct (contract, first-listed supplier) pairs."""
    return (
        _filter_rows_with_supplier(df)
        .select("idcontrato", code_of("adjudicatarios").alias("idadjudicatario"))
        .distinct()
    )


def build_numbered_dimension(
    flat_df: DataFrame, table: Table, existing_df: DataFrame | None = None
) -> DataFrame:
    """Build a dimension with surrogate keys in first-occurrence order; given `existing_df`, return only new members."""
    return assign_surrogate_keys(
        flat_df, table.attributes, table.key[0], ["src_ord"], existing_df
    )


def build_numbered_dimensions(
    flat_df: DataFrame,
    tables: Model = NUMBERED_DIMENSIONS,
    distinct_values: Mapping[str, DataFrame] | None = None,
) -> dict[Table, LookupTable]:
    """Build the location, contract type and legal basis dimensions as lookup tables.

    Each uses `distinct_values` (from `get_dimension_values`) if given, or else scans its own columns of `flat_df`.
    """

    def build_lookup(table: Table) -> LookupTable:
        return LookupTable(
            build_numbered_dimension(
                distinct_values[table.name] if distinct_values else flat_df, table
            )
        )

    return dict(
        zip(
            tables,
            run_concurrently(flat_df.sparkSession, build_lookup, tables),
            strict=True,
        )
    )


def get_dimension_values(
    filled_df: DataFrame, numbered_tables: Model = NUMBERED_DIMENSIONS
) -> dict[str, DataFrame]:
    """Return each dimension's distinct source values with their first `src_ord`, keyed by table name."""
    source_cols = {
        BUYER.name: ["adjudicante"],
        CPV.name: ["cpv"],
        SUPPLIER.name: ["adjudicatarios"],
    }
    attributes = {table.name: table.attributes for table in numbered_tables}
    return find_first_occurrences(
        flatten(filled_df, ("src_ord", *_COMPOSITE_COLUMNS)),
        source_cols | attributes,
        "src_ord",
    )


def attach_keys(
    flat_df: DataFrame, dimensions: Mapping[Table, LookupTable]
) -> DataFrame:
    """Add each dimension's surrogate key to the flat rows. Unmatched values get the unknown member key, 0."""
    for table, dimension in dimensions.items():
        flat_df = dimension.join(flat_df, table.attributes, spread_by=["src_ord"])
    return flat_df.fillna(UNKNOWN_MEMBER, [table.key[0] for table in dimensions])


def build_fact_table(
    flat_df: DataFrame, dimensions: Mapping[Table, LookupTable]
) -> DataFrame:
    """Keep the first row per contract id and replace its dimension attributes with surrogate keys."""
    # Spark limits the window to one row per id before the shuffle. Unlike an aggregate over whole rows, the window
    # also lets Spark prune columns that downstream queries do not select.
    row_number = F.row_number().over(Window.partitionBy(*FACT.key).orderBy("src_ord"))
    deduplicated_df = (
        attach_keys(flat_df, dimensions)
        .withColumn("turn", row_number)
        .filter(F.col("turn") == 1)
    )
    return deduplicated_df.select(
        *(name for name in FACT.columns if name in deduplicated_df.columns)
    )


def build_star_tables(
    filled_df: DataFrame,
    flat_df: DataFrame,
    dimensions: Mapping[Table, LookupTable],
    distinct_values: Mapping[str, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Build all eight tables, keyed by name, from the filled rows, flattened rows and surrogate-key dimensions.

    The buyer, CPV and supplier dimensions are built from `distinct_values` (from `get_dimension_values`) if given.
    """
    grouped = distinct_values is not None
    buyers, categories, suppliers = (
        distinct_values[table.name] if grouped else filled_df
        for table in (BUYER, CPV, SUPPLIER)
    )
    return {
        FACT.name: build_fact_table(flat_df, dimensions),
        BUYER.name: build_code_dimension(buyers, "adjudicante", BUYER, grouped=grouped),
        CPV.name: build_code_dimension(categories, "cpv", CPV, grouped=grouped),
        SUPPLIER.name: build_supplier_dimension(suppliers, grouped=grouped),
        SUPPLIER_BRIDGE.name: build_first_supplier_bridge(filled_df),
        **{table.name: dimension.frame for table, dimension in dimensions.items()},
    }


def build_star(
    df: DataFrame,
    numbered_tables: Model = NUMBERED_DIMENSIONS,
    *,
    shared_pass: bool = False
) -> dict[str, DataFrame]:
    """Build the star schema. Each table scans its own columns of `df`, so stage it first if it is costly to compute.

    The dimensions in `numbered_tables` are computed eagerly, so callers can omit unneeded ones along with their keys.
    With `shared_pass`, all dimensions are built from a single scan, which suits callers that read every table.
    """
    filled_df = fill_missing(df)
    flat_df = flatten(filled_df)
    distinct_values = (
        get_dimension_values(filled_df, numbered_tables) if shared_pass else None
    )
    return build_star_tables(
        filled_df,
        flat_df,
        build_numbered_dimensions(flat_df, numbered_tables, distinct_values),
        distinct_values,
    )


def get_contract_details(
    star_tables: Mapping[str, DataFrame], ids: Sequence[str] | None = None
) -> DataFrame:
    """Join facts to their five dimensions and their suppliers, optionally filtered to the given contract ids."""
    facts, links = star_tables[FACT.name], star_tables[SUPPLIER_BRIDGE.name]
    if ids is not None:
        id_filter = F.col("idcontrato").isin(list(ids))
        facts, links = stage(facts.filter(id_filter)), links.filter(id_filter)

    def build_lookup(column: str) -> LookupTable:
        members = star_tables[FACT.parents[column].name]
        key = FACT.parents[column].key[0]
        return LookupTable(
            members
            if ids is None
            else members.join(facts.select(column).toDF(key), key, "left_semi")
        )

    supplier_ids = F.array_join(F.sort_array(F.collect_list("idadjudicatario")), ";")
    suppliers = links.groupBy("idcontrato").agg(supplier_ids.alias("supplier_ids"))
    details = facts.select(
        "idcontrato", "objectocontrato", "precocontratual", *FACT.parents
    )
    details = details.join(suppliers, "idcontrato", "left")

    dimensions = run_concurrently(facts.sparkSession, build_lookup, FACT.parents)
    for (column, table), dimension in zip(
        FACT.parents.items(), dimensions, strict=True
    ):
        details = dimension.join(
            details.withColumnRenamed(column, table.key[0]),
            table.key,
            spread_by=FACT.key,
        )
    return details.select(
        "idcontrato",
        "objectocontrato",
        "precocontratual",
        "tipocontrato",
        "tipoprocedimento",
        "fundamentacao",
        *PLACE_LEVELS,
        *BUYER.columns,
        *CPV.columns,
        null_to_blank("supplier_ids").alias("supplier_ids"),
    )


def _filter_rows_with_supplier(df: DataFrame) -> DataFrame:
    return df.filter(code_of("adjudicatarios") != "")
