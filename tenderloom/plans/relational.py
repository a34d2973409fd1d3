"""The third normal form (3NF) model.

Unlike the star schema, it contains only contracts with a valid id, explodes list columns so that every supplier and
place is linked, and uses null for all missing values.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.cleaning.types import typed_columns
from tenderloom.functions.text import blank_to_null, code_of, list_items, name_of
from tenderloom.layout import PLACE_LEVELS
from tenderloom.operators.first_rows import find_first_occurrences, keep_first
from tenderloom.operators.lookup import LookupTable
from tenderloom.operators.ordering import assign_surrogate_keys
from tenderloom.plans.contracts import split_contracts_and_rejects, explode_places
from tenderloom.plans.model import (
    BUYERS,
    CONTRACT_PLACES,
    CONTRACT_SUPPLIERS,
    CONTRACTS,
    CPV_CODES,
    PLACES,
    SUPPLIERS,
    Table,
)
from tenderloom.plans.star import build_code_dimension
from tenderloom.session import run_concurrently
from tenderloom.storage.scratch import stage

_ENTITY_COLUMNS = ("adjudicante", "adjudicatarios", "cpv", "localexecucao")


class Bridge(NamedTuple):
    """A many-to-many relationship: a dimension and its bridge table, which includes dimension columns by default."""

    members: DataFrame
    links: DataFrame


class RelationalModel(NamedTuple):
    """The seven tables keyed by name, and the rejected input rows, each with a `reason`."""

    tables: dict[str, DataFrame]
    rejects: DataFrame


def build_entity_table(
    df: DataFrame, source_col: str, table: Table, *, grouped: bool = False
) -> DataFrame:
    """Return one row per non-empty code in a `code - name` column, with the name from its first contract."""
    code_col, name_col = table.columns
    codes = build_code_dimension(df, source_col, table, grouped=grouped)
    return codes.filter(F.col(code_col) != "").withColumn(
        name_col, blank_to_null(name_col)
    )


def build_supplier_bridge(
    contracts_df: DataFrame,
    distinct_lists: DataFrame | None = None,
    *,
    named_links: bool = True
) -> Bridge:
    """Link each contract to all its suppliers, with the list position of each supplier's first occurrence.

    If `distinct_lists` (the `find_first_occurrences` result for `adjudicatarios`) is given, the suppliers are built
    from it and only the links scan `contracts_df`. Set `named_links=False` to skip the join that adds supplier names.
    """
    supplier_cols = (*SUPPLIERS.key, "list_position", "nomeadjudicatario", "src_ord")
    exploded_df = _explode_suppliers(contracts_df).select("idcontrato", *supplier_cols)
    if distinct_lists is None:
        exploded_df = candidates = stage(exploded_df)
    else:
        candidates = _explode_suppliers(distinct_lists)
    deduplicated_df = keep_first(
        candidates.select(*supplier_cols), SUPPLIERS.key, ["src_ord", "list_position"]
    )
    members = deduplicated_df.select(*SUPPLIERS.columns)
    links = exploded_df.drop("nomeadjudicatario", "src_ord")
    if not named_links:
        return Bridge(members, links)
    suppliers = LookupTable(members)
    return Bridge(suppliers.frame, suppliers.join(links, SUPPLIERS.key))


def build_place_bridge(
    contracts_df: DataFrame, distinct_lists: DataFrame | None = None
) -> Bridge:
    """Link each contract to all its places. Places get surrogate keys in order of first occurrence.

    If `distinct_lists` (the `find_first_occurrences` result for `localexecucao`) is given, the places are built from
    it and only the links scan `contracts_df`.
    """
    exploded_df = explode_places(contracts_df).select(
        "idcontrato", "src_ord", "list_position", *PLACE_LEVELS
    )
    if distinct_lists is None:
        exploded_df = candidates = stage(exploded_df)
    else:
        candidates = explode_places(distinct_lists)
    places = LookupTable(
        assign_surrogate_keys(
            candidates, PLACE_LEVELS, "idlocal", ["src_ord", "list_position"]
        )
    )
    return Bridge(
        places.frame,
        places.join(exploded_df, PLACE_LEVELS).select("idcontrato", *PLACES.columns),
    )


def build_relational(df: DataFrame) -> RelationalModel:
    """Normalise flat rows into 3NF tables. Every input row becomes either a contract or a reject."""
    contracts_df, rejects_df = split_contracts_and_rejects(df)
    distinct_values = find_first_occurrences(
        contracts_df, {column: [column] for column in _ENTITY_COLUMNS}, "src_ord"
    )
    suppliers = build_supplier_bridge(
        contracts_df, distinct_values["adjudicatarios"], named_links=False
    )
    places = build_place_bridge(contracts_df, distinct_values["localexecucao"])
    cleaned_cols = {
        **typed_columns(),
        **{
            name: blank_to_null(name)
            for name in ("objectocontrato", "fundamentacao", "descracordoquadro")
        },
        "idadjudicante": blank_to_null(code_of("adjudicante")),
        "cpv": blank_to_null(code_of("cpv")),
    }
    tables = {
        CONTRACTS.name: contracts_df.withColumns(cleaned_cols).select(
            *CONTRACTS.columns
        ),
        BUYERS.name: build_entity_table(
            distinct_values["adjudicante"], "adjudicante", BUYERS, grouped=True
        ),
        SUPPLIERS.name: suppliers.members,
        CPV_CODES.name: build_entity_table(
            distinct_values["cpv"], "cpv", CPV_CODES, grouped=True
        ),
        PLACES.name: places.members,
        CONTRACT_SUPPLIERS.name: suppliers.links.select(*CONTRACT_SUPPLIERS.columns),
        CONTRACT_PLACES.name: places.links.select(*CONTRACT_PLACES.columns),
    }
    return RelationalModel(tables, rejects_df)


def summarize_contracts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each contract with its buyer name, CPV description, and supplier and location counts."""
    supplier_links = tables[CONTRACT_SUPPLIERS.name].select(
        "idcontrato", F.lit(True).alias("to_supplier")
    )
    place_links = tables[CONTRACT_PLACES.name].select(
        "idcontrato", F.lit(False).alias("to_supplier")
    )
    links = supplier_links.union(place_links)
    counts = links.groupBy("idcontrato").agg(
        F.count_if("to_supplier").alias("supplier_count"),
        F.count_if(~F.col("to_supplier")).alias("location_count"),
    )
    summaries = (
        tables[CONTRACTS.name]
        .join(counts, "idcontrato", "left")
        .fillna(0, counts.columns[1:])
    )
    parents = CONTRACTS.parents.values()
    parent_lookups = run_concurrently(
        summaries.sparkSession, lambda table: LookupTable(tables[table.name]), parents
    )
    for table, parent_lookup in zip(parents, parent_lookups, strict=True):
        summaries = parent_lookup.join(summaries, table.key)
    return summaries.select(
        *CONTRACTS.columns,
        "nomeadjudicante",
        "descrcpv",
        "supplier_count",
        "location_count"
    )


def _explode_suppliers(df: DataFrame) -> DataFrame:
    """Explode each row into one row per distinct supplier, with the `list_position` and name of its first entry."""
    parsed_df = df.withColumn("items", list_items("adjudicatarios"))
    parsed_df = parsed_df.withColumn(
        "codes", F.transform("items", lambda item: code_of(item))
    )
    exploded_df = parsed_df.withColumn(
        "idadjudicatario", F.explode(F.array_remove(F.array_distinct("codes"), ""))
    )
    position = F.array_position("codes", F.col("idadjudicatario"))
    name = blank_to_null(name_of(F.element_at("items", position.cast("int"))))
    return exploded_df.withColumns(
        {"list_position": position, "nomeadjudicatario": name}
    )
