"""Incrementally maintain the dashboard's monthly KPI cards.

A late row can replace a contract's current row, whose contribution to the cards must then be retracted. Streaming
aggregations do not support retractions, so the job maintains its own state tables: a ledger of each contract's current
row, contract counts per month and buyer (which give exact distinct buyer counts), and the monthly sums. Each batch
merges and rewrites only the ledger entries and counts that it affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tenderloom.functions.measures import trunc_to_month, safe_divide, total
from tenderloom.operators.merge import (
    to_signed_deltas,
    stage_with_key_filter,
    get_upsert_rows,
)
from tenderloom.plans.contracts import contracts
from tenderloom.storage.scratch import stage
from tenderloom.storage.store import Upsert, Store, Writer
from tenderloom.streaming.sinks import commit_each_batch

LEDGER = "ledger"
TALLIES = "tallies"
SUMS = "monthly_sums"
CARDS = "cards"


def maintain_cards(rows: DataFrame, store: Store) -> DataStreamWriter:
    """Update `cards` after each batch with contract and buyer counts and total and average value per signing month."""

    def apply_batch(batch_df: DataFrame, write: Writer) -> None:
        incoming_df = contracts(batch_df, "signed_on", "buyer", "price")
        is_first_batch = store.is_empty()
        if is_first_batch:
            entries_df = write({LEDGER: incoming_df})[LEDGER].withColumn(
                "sign", F.lit(1)
            )
            deltas_df = stage(
                _compute_deltas(entries_df).withColumn("before", F.lit(0))
            )
        else:
            is_earlier = F.col("src_ord") < F.col("replaced.src_ord")
            upserts_df = stage(
                get_upsert_rows(incoming_df, store, LEDGER, "idcontrato", is_earlier)
            )
            write({LEDGER: Upsert(upserts_df.drop("replaced"), key="idcontrato")})
            deltas_df, key_filter = stage_with_key_filter(
                _compute_deltas(to_signed_deltas(upserts_df)), "tally"
            )
            existing_df = store.read(TALLIES, only=key_filter).withColumnRenamed(
                "contracts", "before"
            )
            deltas_df = stage(
                deltas_df.join(existing_df, "tally", "left").fillna(0, "before")
            )

        new_count = F.col("before") + F.col("contracts")
        buyer_delta = (new_count > 0).cast("bigint") - (F.col("before") > 0).cast(
            "bigint"
        )
        partials_df = deltas_df.withColumn(
            "buyers", F.when(F.isnotnull("buyer"), buyer_delta).otherwise(0)
        )
        if not is_first_batch:
            partials_df = partials_df.unionByName(
                store.read(SUMS), allowMissingColumns=True
            )
        counts_upsert = Upsert(
            deltas_df.select("tally", new_count.alias("contracts")), key="tally"
        )
        write(
            {
                CARDS: _build_kpi_cards(
                    write(
                        {
                            TALLIES: counts_upsert,
                            SUMS: _aggregate_monthly_sums(partials_df),
                        }
                    )[SUMS]
                )
            }
        )

    return commit_each_batch(rows, store, apply_batch)


def _compute_deltas(entries_df: DataFrame) -> DataFrame:
    """Aggregate signed ledger entries into deltas per month and buyer, with `tally` as the composite string key."""
    sign = F.col("sign")
    dated_df = entries_df.filter(F.isnotnull("signed_on"))
    deltas_df = dated_df.groupBy(
        trunc_to_month("signed_on").alias("month_start"), "buyer"
    ).agg(
        F.sum(sign).alias("contracts"),
        F.sum(F.when(F.isnotnull("price"), sign).otherwise(0)).alias("priced"),
        total(sign * F.col("price")).alias("value"),
    )
    return deltas_df.withColumn("tally", F.concat_ws(" ", "month_start", "buyer"))


def _aggregate_monthly_sums(partials_df: DataFrame) -> DataFrame:
    counts = (F.sum(name).alias(name) for name in ("contracts", "priced", "buyers"))
    return (
        partials_df.groupBy("month_start")
        .agg(*counts, total("value").alias("value"))
        .filter(F.col("contracts") > 0)
    )


def _build_kpi_cards(monthly_sums_df: DataFrame) -> DataFrame:
    return monthly_sums_df.select(
        "month_start",
        "contracts",
        F.col("value").alias("total_value"),
        F.col("buyers").alias("active_buyers"),
        safe_divide(F.col("value"), F.col("priced")).alias("average_value"),
    )
