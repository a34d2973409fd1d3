"""Incrementally load a star schema, one delivery at a time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.operators.lookup import LookupTable
from tenderloom.plans import star
from tenderloom.plans.model import FACT, NUMBERED_DIMENSIONS, STAR, Table
from tenderloom.session import run_concurrently
from tenderloom.storage.store import Upsert, Store

INCREMENTAL_FACTS_TABLE = "later_facts"


def append_delivery(rows: DataFrame, store: Store) -> None:
    """Append a delivery's new rows to all eight star tables. The first delivery creates the tables.

    Existing rows and ids never change, and earlier deliveries are not reread. The result matches a full rebuild
    from all deliveries in order, so appending is idempotent. A ninth table, `later_facts`, records the `delivery_no`
    of each fact added after the first delivery; the number advances only for deliveries that add facts.
    """
    if store.is_empty():
        store.commit(star.build_star(rows))
        return
    existing = store.read_all()
    filled = star.fill_missing(rows)
    flat = star.flatten(filled)

    def extend_dimension(table: Table) -> LookupTable:
        existing_members = existing[table.name]
        return LookupTable(
            existing_members.unionByName(
                star.build_numbered_dimension(flat, table, existing_members)
            )
        )

    dimensions = run_concurrently(store.spark, extend_dimension, NUMBERED_DIMENSIONS)
    incoming = star.build_star_tables(
        filled, flat, dict(zip(NUMBERED_DIMENSIONS, dimensions, strict=True))
    )
    last_delivery = (
        existing[INCREMENTAL_FACTS_TABLE].agg(F.max("delivery_no")).first()[0]
        if INCREMENTAL_FACTS_TABLE in existing
        else None
    )
    delivery_no = F.lit((last_delivery or 1) + 1).alias("delivery_no")
    with store.transaction() as write:
        inserted = write(
            {
                table.name: _find_new_rows(
                    incoming[table.name], existing[table.name], table
                )
                for table in STAR
            }
        )
        write(
            {
                INCREMENTAL_FACTS_TABLE: Upsert(
                    inserted[FACT.name].select(*FACT.key, delivery_no)
                )
            }
        )


def flag_new_facts(store: Store, after_delivery: int = 1) -> DataFrame:
    """Return all stored facts, with `is_new` true for those added after the given delivery (by default the first)."""
    tables = store.read_all()
    if INCREMENTAL_FACTS_TABLE not in tables:
        return tables[FACT.name].withColumn("is_new", F.lit(False))
    new_fact_keys = tables[INCREMENTAL_FACTS_TABLE].filter(
        F.col("delivery_no") > after_delivery
    )
    facts = tables[FACT.name].join(new_fact_keys, list(FACT.key), "left")
    return facts.withColumn("is_new", F.isnotnull("delivery_no")).drop("delivery_no")


def _find_new_rows(incoming: DataFrame, existing: DataFrame, table: Table) -> Upsert:
    return Upsert(
        incoming.join(existing.select(*table.key), list(table.key), "left_anti")
    )
