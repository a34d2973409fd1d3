"""Full loads of the star, relational and geography models. Each run overwrites the store's tables in one commit."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tenderloom.cleaning.garbled_text import repair_text
from tenderloom.cleaning.quarantine import screen
from tenderloom.cleaning.types import typed_columns, unreadable_values
from tenderloom.plans import geography
from tenderloom.plans.model import FACT, RELATIONAL, STAR, Model
from tenderloom.plans.relational import build_relational
from tenderloom.plans.star import build_star
from tenderloom.quality.validation import violations
from tenderloom.storage.scratch import stage
from tenderloom.storage.store import Store

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "quarantined"
UNPARSABLE_VALUES_TABLE = "unreadable_values"
REJECTS_TABLE = "rejects"
VIOLATIONS_TABLE = "violations"
CODED_PLACES_TABLE = "coded_places"
SUGGESTIONS_TABLE = "suggestions"


def load_clean_star(rows: DataFrame, store: Store) -> None:
    """Repair the text, quarantine malformed rows, and store the rest as a star schema with a typed fact table.

    Writes `quarantined`, `unreadable_values` and `violations` in addition to the eight star tables.
    """
    accepted, quarantined = screen(stage(repair_text(rows)))
    tables = build_star(accepted, shared_pass=True)
    tables[FACT.name] = tables[FACT.name].withColumns(typed_columns())
    _commit_with_constraint_checks(
        store,
        STAR,
        {
            **tables,
            QUARANTINE_TABLE: quarantined,
            UNPARSABLE_VALUES_TABLE: unreadable_values(accepted),
        },
    )


def load_relational(rows: DataFrame, store: Store) -> None:
    """Store the seven third normal form (3NF) tables, along with `rejects` and `violations`."""
    tables, rejects = build_relational(rows)
    _commit_with_constraint_checks(
        store, RELATIONAL, {**tables, REJECTS_TABLE: rejects}
    )


def load_geography(rows: DataFrame, official: DataFrame, store: Store) -> None:
    """Store the `country`, `district` and `municipality` tables, and map the places in use to their official codes.

    The mapping is stored as `coded_places`; `suggestions` holds the closest official municipality for unmatched places.
    """
    places = stage(geography.get_distinct_places(rows))
    match_tables = {
        CODED_PLACES_TABLE: geography.with_official_codes(
            places.drop("first"), official
        ),
        SUGGESTIONS_TABLE: geography.find_closest_municipalities(places, official),
    }
    store.commit(geography.build_snowflake(places) | match_tables)


def _commit_with_constraint_checks(
    store: Store, model: Model, tables: dict[str, DataFrame]
) -> None:
    """Commit the tables, checking constraints on the written files. Violations are reported without failing the load."""
    observations = {table.name: Observation() for table in model}
    observed_tables = {
        name: tables[name].observe(observation, F.count("*").alias("rows"))
        for name, observation in observations.items()
    }
    with store.transaction() as write:
        written_tables = write(tables | observed_tables)
        row_counts = {
            name: observation.get["rows"] for name, observation in observations.items()
        }
        write({VIOLATIONS_TABLE: violations(written_tables, model, row_counts)})
    for table, rule, row_count in (
        store.read(VIOLATIONS_TABLE)
        .groupBy("table_name", "rule")
        .agg(F.sum("row_count"))
        .collect()
    ):
        log.warning("%d rows of %s break a %s constraint", row_count, table, rule)
