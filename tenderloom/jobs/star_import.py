"""Import an export into typed star schema tables, enforcing their constraints."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.text import fully_matches
from tenderloom.functions.values import PRICE_TYPE, as_price, as_whole_number
from tenderloom.operators.first_rows import flag_duplicates
from tenderloom.plans.model import NUMBERED_DIMENSIONS, STAR, Table
from tenderloom.quality.constraints import (
    TABLE_KEY,
    cell,
    matches_layout,
    find_orphans,
    per_table,
    with_key,
)
from tenderloom.storage.scratch import stage
from tenderloom.storage.store import Store

log = logging.getLogger(__name__)

REJECTS_TABLE = "rejects"

_SURROGATE_IDS = tuple(table.key[0] for table in NUMBERED_DIMENSIONS)
_SURROGATE_ID_PATTERN = "0|[1-9][0-9]{0,17}"
_PARSERS_BY_TYPE = {PRICE_TYPE: as_price, "bigint": as_whole_number}


def import_star(export: DataFrame, store: Store) -> None:
    """Overwrite the store's eight tables with the rows that satisfy all constraints, and `rejects` with the rest.

    A rejected row's `outcome` is the first match among 'malformed', 'null_value', 'duplicate_key' (an earlier row has
    the same key) and 'orphan'. All eight tables are created with their declared types, even if empty.
    """
    validated = with_key(export, STAR).withColumn("outcome", _row_level_reject_reason())
    flagged = flag_duplicates(validated, [*TABLE_KEY, "outcome"], "row_id")
    checked = flagged.withColumn(
        "outcome", F.coalesce("outcome", F.when(F.col("is_repeat"), "duplicate_key"))
    )
    # Partition by target so that partition pruning limits each later step to the tables it needs.
    target = F.when(F.isnull("outcome"), F.col("table_name")).otherwise(REJECTS_TABLE)
    routed = stage(
        checked.select(*export.columns, "outcome", target.alias("target")),
        partition_by="target",
    )

    candidates = routed.filter(F.col("target") != REJECTS_TABLE).select(
        "row_id", F.col("target").alias("table_name"), "cells"
    )
    rejects = routed.filter(F.col("target") == REJECTS_TABLE).drop("target")
    tables = {}
    parents = candidates.limit(0)
    # Validate parent tables first, because rejecting a fact orphans its bridge rows.
    for depth in sorted({table.depth for table in STAR}):
        level_tables = tuple(table for table in STAR if table.depth == depth)
        valid_rows = candidates.filter(
            F.col("table_name").isin([table.name for table in level_tables])
        )
        if depth:
            orphans = find_orphans(parents.union(valid_rows), level_tables).select(
                "row_id", F.lit("orphan").alias("outcome")
            )
            fk_checked = stage(valid_rows.join(orphans.distinct(), "row_id", "left"))
            valid_rows = fk_checked.filter(F.isnull("outcome")).drop("outcome")
            rejects = rejects.unionByName(fk_checked.filter(F.isnotnull("outcome")))
        parents = parents.union(valid_rows)
        tables |= {
            table.name: _build_typed_table(valid_rows, table) for table in level_tables
        }
    store.commit({**tables, REJECTS_TABLE: rejects})


def get_import_outcomes(export: DataFrame, store: Store) -> DataFrame:
    """Return the outcome of each row in the most recently imported export: 'loaded' or its reject reason."""
    rejected = store.read(REJECTS_TABLE).select("row_id", "outcome")
    return (
        export.select("row_id", "table_name")
        .join(rejected, "row_id", "left")
        .fillna("loaded", "outcome")
    )


def scan_table(store: Store, name: str) -> DataFrame:
    """Read a full table with its declared types and log its row count. Raises an error if the name is unknown."""
    table = store.read(name)
    log.info("%s holds %d rows", name, table.count())
    return table


def _row_level_reject_reason() -> Column:
    """Return 'malformed' or 'null_value' for a row that fails row-level validation, and null otherwise."""

    def get_surrogate_ids(table: Table) -> Column:
        return F.array(
            *(cell(table, name) for name in table.columns if name in _SURROGATE_IDS)
        )

    def get_required_values(table: Table) -> Column:
        return F.array(
            *(cell(table, name) for name in dict.fromkeys(table.key + table.required))
        )

    surrogate_id_tables = (
        table for table in STAR if set(table.columns) & set(_SURROGATE_IDS)
    )
    has_invalid_id = F.exists(
        per_table(surrogate_id_tables, get_surrogate_ids),
        lambda text: ~fully_matches(text, _SURROGATE_ID_PATTERN),
    )
    has_missing_value = F.exists(per_table(STAR, get_required_values), F.isnull)
    return F.when(~matches_layout(STAR) | has_invalid_id, "malformed").when(
        has_missing_value, "null_value"
    )


def _build_typed_table(valid_rows: DataFrame, table: Table) -> DataFrame:
    def parse_column(name: str) -> Column:
        text = cell(table, name)
        return (
            _PARSERS_BY_TYPE[table.types[name]](text) if name in table.types else text
        ).alias(name)

    return valid_rows.filter(F.col("table_name") == table.name).select(
        *map(parse_column, table.columns)
    )
