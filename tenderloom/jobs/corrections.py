"""Apply a feed of corrected and new records to the contracts, monthly totals and version history.

An update is applied if it was received no earlier than the stored record. Updates are deduplicated per contract by
keeping the latest, with ties going to the last in file order. A merge writes only the records it changes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.measures import trunc_to_month, total
from tenderloom.functions.values import is_contract_id
from tenderloom.layout import SOURCE_COLUMNS
from tenderloom.operators.first_rows import keep_last
from tenderloom.operators.merge import to_signed_deltas, get_upsert_rows
from tenderloom.operators.versions import build_version_history
from tenderloom.plans.contracts import contracts, select_rows_with_valid_id
from tenderloom.storage.scratch import stage
from tenderloom.storage.store import Upsert, Store

CONTRACTS_TABLE = "contracts"
REJECTED_UPDATES_TABLE = "set_aside"
LEDGER_TABLE = "ledger"
MONTHLY_TOTALS_TABLE = "monthly_totals"
HISTORY_TABLE = "history"

_RECORD_COLUMNS = (*SOURCE_COLUMNS, "received_at")
_LEDGER_COLUMNS = ("received_at", "signed_on", "price")


def store_contracts(rows: DataFrame, store: Store) -> None:
    """Initialise an empty store with the contracts of an extract. Does nothing if the store is not empty."""
    if store.is_empty():
        store.commit(
            {
                CONTRACTS_TABLE: contracts(rows, *_RECORD_COLUMNS).select(
                    *_RECORD_COLUMNS, F.lit("unchanged").alias("merge_action")
                )
            }
        )


def merge_updates(updates: DataFrame, store: Store) -> None:
    """Upsert updates into the stored contracts, keeping the latest version of each.

    `merge_action` records the action of the last merge that affected the row. Updates without a valid id are
    deduplicated and appended to the `set_aside` table.
    """
    applicable_updates = _get_applicable_updates(
        updates, store, CONTRACTS_TABLE, _RECORD_COLUMNS
    )
    is_unchanged = F.struct(*SOURCE_COLUMNS) == F.col("replaced").dropFields(
        "received_at"
    )
    action = (
        F.when(F.isnull("replaced"), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    upsert = Upsert(
        applicable_updates.select(*_RECORD_COLUMNS, action.alias("merge_action")),
        key="idcontrato",
    )
    invalid_updates = updates.filter(~is_contract_id("idcontrato"))
    existing_rejects = store.read_all().get(
        REJECTED_UPDATES_TABLE, invalid_updates.limit(0)
    )
    store.commit(
        {
            CONTRACTS_TABLE: upsert,
            REJECTED_UPDATES_TABLE: Upsert(invalid_updates.subtract(existing_rejects)),
        }
    )


def store_monthly_totals(rows: DataFrame, store: Store) -> None:
    """Initialise an empty store with totals per signing month and a ledger of each contract's contribution."""
    if store.is_empty():
        with store.transaction() as write:
            ledger = write(
                {LEDGER_TABLE: contracts(rows, *_LEDGER_COLUMNS).drop("src_ord")}
            )[LEDGER_TABLE]
            write(
                {
                    MONTHLY_TOTALS_TABLE: _sum_monthly_deltas(
                        _to_monthly_deltas(ledger.withColumn("sign", F.lit(1)))
                    )
                }
            )


def restate_totals(updates: DataFrame, store: Store) -> None:
    """Add the applicable updates to the stored totals and subtract the ledger entries they replace."""
    applicable_updates = stage(
        _get_applicable_updates(updates, store, LEDGER_TABLE, _LEDGER_COLUMNS)
    )
    totals = _sum_monthly_deltas(
        store.read(MONTHLY_TOTALS_TABLE).unionByName(
            _to_monthly_deltas(to_signed_deltas(applicable_updates))
        )
    )
    store.commit(
        {
            LEDGER_TABLE: Upsert(applicable_updates.drop("replaced"), key="idcontrato"),
            MONTHLY_TOTALS_TABLE: totals,
        }
    )


def compare_monthly_totals(store: Store) -> DataFrame:
    """Return each month's contract count and value in the first and current versions of the store."""
    before = store.read(MONTHLY_TOTALS_TABLE, at=1).toDF(
        "month_start", "contracts_before", "value_before"
    )
    after = store.read(MONTHLY_TOTALS_TABLE).toDF(
        "month_start", "contracts_after", "value_after"
    )
    comparison = before.join(after, "month_start", "full").fillna(0)
    return comparison.select(
        "month_start",
        "contracts_before",
        "contracts_after",
        "value_before",
        "value_after",
    )


def store_history(rows: DataFrame, updates: DataFrame, store: Store) -> None:
    """Overwrite `history` with the full record, validity period and changed columns of every contract version."""
    originals = select_rows_with_valid_id(rows, *_RECORD_COLUMNS).withColumn(
        "is_update", F.lit(False)
    )
    all_records = originals.union(
        select_rows_with_valid_id(updates, *_RECORD_COLUMNS).withColumn(
            "is_update", F.lit(True)
        )
    )
    tracked_columns = SOURCE_COLUMNS[1:]
    versions = build_version_history(
        all_records,
        "idcontrato",
        ["received_at", "is_update", "src_ord"],
        tracked_columns,
    )
    valid_from = F.col("received_at").alias("valid_from")
    history = versions.select(
        "idcontrato",
        "version_no",
        valid_from,
        "valid_to",
        *tracked_columns,
        "changed_columns"
    )
    store.commit({HISTORY_TABLE: history})


def _get_applicable_updates(
    updates: DataFrame, store: Store, table: str, attributes: tuple[str, ...]
) -> DataFrame:
    latest_updates = keep_last(
        select_rows_with_valid_id(updates, *attributes),
        ["idcontrato"],
        ["received_at", "src_ord"],
    )
    update_condition = F.col("received_at") >= F.col("replaced.received_at")
    return get_upsert_rows(
        latest_updates.drop("src_ord"), store, table, "idcontrato", update_condition
    )


def _to_monthly_deltas(entries: DataFrame) -> DataFrame:
    return entries.filter(F.isnotnull("signed_on")).select(
        trunc_to_month("signed_on").alias("month_start"),
        F.col("sign").alias("contracts"),
        (F.col("sign") * F.col("price")).alias("value"),
    )


def _sum_monthly_deltas(deltas: DataFrame) -> DataFrame:
    totals = deltas.groupBy("month_start").agg(
        F.sum("contracts").alias("contracts"), total("value").alias("value")
    )
    return totals.filter(F.col("contracts") > 0)
