"""Incrementally maintain the contract table, its place surrogate keys and its corrections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tenderloom.functions.measures import TOTAL_TYPE
from tenderloom.layout import PLACE_LEVELS, SOURCE_COLUMNS
from tenderloom.operators.lookup import LookupTable, lookup, null_safe_join
from tenderloom.operators.merge import stage_with_key_filter
from tenderloom.operators.ordering import assign_surrogate_keys
from tenderloom.plans.contracts import select_rows_with_valid_id
from tenderloom.plans.star import fill_missing, flatten
from tenderloom.storage.scratch import stage
from tenderloom.storage.store import Upsert, Store, Writer
from tenderloom.streaming.sinks import commit_each_batch

CONTRACTS = "contracts"
INDEX = "contract_index"
PLACES = "places"
KEYED_ROWS = "keyed_rows"
ARRIVALS = "arrivals"
MATCHES = "matches"


def maintain_first_contracts(rows: DataFrame, store: Store) -> DataStreamWriter:
    """Deduplicate rows into `contracts`, keeping each contract's first row in file order regardless of arrival order.

    The stream is stateless. Each batch is compared with `contract_index`, a narrow table of each ID's first position
    and `rows_seen`, and only rows that are the earliest seen for their ID are upserted.
    """

    def merge_batch(batch_df: DataFrame, write: Writer) -> None:
        first_row = F.min_by(F.struct(*SOURCE_COLUMNS[1:], "src_ord"), "src_ord")
        by_id = select_rows_with_valid_id(batch_df, *SOURCE_COLUMNS).groupBy(
            "idcontrato"
        )
        deduped_df = by_id.agg(first_row.alias("row"), F.count("*").alias("rows_seen"))
        incoming_df, key_filter = stage_with_key_filter(
            deduped_df.select("idcontrato", "row.*", "rows_seen"), "idcontrato"
        )
        index_df = incoming_df.select("idcontrato", "src_ord", "rows_seen")
        upserts_df = incoming_df
        if not store.is_empty():
            index_by_id = index_df.unionByName(
                store.read(INDEX, only=key_filter)
            ).groupBy("idcontrato")
            index_df = stage(
                index_by_id.agg(
                    F.min("src_ord").alias("src_ord"),
                    F.sum("rows_seen").alias("rows_seen"),
                )
            )
            upserts_df = incoming_df.join(
                index_df, ["idcontrato", "src_ord"], "left_semi"
            )
        changes = {
            CONTRACTS: upserts_df.select(*SOURCE_COLUMNS, "src_ord"),
            INDEX: index_df,
        }
        write({name: Upsert(df, key="idcontrato") for name, df in changes.items()})

    return commit_each_batch(rows, store, merge_batch)


def counted_contracts(store: Store) -> DataFrame:
    """Return the contracts stored by `maintain_first_contracts`, with the `rows_seen` count for each ID."""
    tables = store.read_all()
    duplicate_counts_df = tables[INDEX].filter(F.col("rows_seen") > 1).drop("src_ord")
    return (
        tables[CONTRACTS]
        .join(duplicate_counts_df, "idcontrato", "left")
        .fillna(1, "rows_seen")
    )


def maintain_place_keys(rows: DataFrame, store: Store) -> DataStreamWriter:
    """Assign sequential surrogate keys to new places, and store each flattened row with its place key.

    The stored dimension is the only state. It is committed atomically with the rows, so a published key is never
    reused or changed.
    """

    def assign_place_keys(batch_df: DataFrame, write: Writer) -> None:
        flat_df = flatten(fill_missing(batch_df))
        place_lookup = LookupTable(
            _get_place_upserts(
                flat_df, None if store.is_empty() else store.read(PLACES)
            )
        )
        keyed_df = place_lookup.join(flat_df, PLACE_LEVELS).select(
            *flat_df.columns, "idlocalizacao"
        )
        write(
            {
                PLACES: Upsert(place_lookup.frame, key="idlocalizacao"),
                KEYED_ROWS: Upsert(keyed_df),
            }
        )

    return commit_each_batch(rows, store, assign_place_keys)


def match_updates(
    rows: DataFrame, updates: DataFrame, store: Store, days: int = 30
) -> DataStreamWriter:
    """Join each update to all rows with the same ID received up to `days` days earlier, and append to `matches`.

    Each match is written once, as soon as both sides have arrived. The stream is stateless: IDs, timestamps and prices
    from both feeds are stored in `arrivals`, and each batch is joined with the stored rows for its IDs.
    """

    def project_feed(feed_df: DataFrame, is_update: bool) -> DataFrame:
        return select_rows_with_valid_id(feed_df, "received_at", "price").withColumn(
            "is_update", F.lit(is_update)
        )

    def match_batch(batch_df: DataFrame, write: Writer) -> None:
        new_df, key_filter = stage_with_key_filter(batch_df.distinct(), "idcontrato")
        if store.is_empty():
            matches_df = _join_originals_to_updates(new_df, new_df, days)
        else:
            existing_df = stage(store.read(ARRIVALS, only=key_filter))
            new_df = stage(
                new_df.join(existing_df, ["is_update", "src_ord"], "left_anti").select(
                    *new_df.columns
                )
            )
            matches_df = _join_originals_to_updates(
                new_df.unionByName(existing_df), new_df, days
            ).union(_join_originals_to_updates(new_df, existing_df, days))
        write({ARRIVALS: Upsert(new_df), MATCHES: Upsert(matches_df)})

    return commit_each_batch(
        project_feed(rows, False).union(project_feed(updates, True)), store, match_batch
    )


def _join_originals_to_updates(
    left_df: DataFrame, right_df: DataFrame, days: int
) -> DataFrame:
    """Join the original rows in `left_df` to the updates in `right_df` received up to `days` days later.

    The join key includes an arrival time bucket, so rows of a frequently republished ID are compared only with updates
    close in time, and skewed IDs are split by size. Each update is replicated to its own bucket and the previous one.
    """
    bucket = F.floor(F.unix_date(F.to_date("received_at")) / days)

    def prepare_join_side(
        arrivals_df: DataFrame, prefix: str, price_alias: str, bucket_col: Column
    ) -> DataFrame:
        projected_df = arrivals_df.select(
            "idcontrato", bucket_col, "src_ord", "received_at", "price"
        )
        return projected_df.toDF(
            "idcontrato", "period", f"{prefix}_ord", f"{prefix}_at", price_alias
        )

    originals_df = prepare_join_side(
        left_df.filter(~F.col("is_update")), "original", "old_price", bucket
    )
    updates_df = prepare_join_side(
        right_df.filter("is_update"),
        "update",
        "new_price",
        F.explode(F.array(bucket, bucket - 1)),
    )
    pairs_df = lookup(
        originals_df,
        updates_df,
        ["idcontrato", "period"],
        "inner",
        spread_by=["original_ord"],
    )
    in_window = F.col("update_at").between(
        F.col("original_at"), F.col("original_at") + F.make_dt_interval(F.lit(days))
    )
    price_change = (
        (F.col("new_price") - F.col("old_price")).cast(TOTAL_TYPE).alias("price_change")
    )
    return pairs_df.filter(in_window).select(
        "update_ord",
        "original_ord",
        "idcontrato",
        "old_price",
        "new_price",
        price_change,
    )


def _get_place_upserts(flat_df: DataFrame, existing_df: DataFrame | None) -> DataFrame:
    """Return the batch's places with their new or existing keys, and row counts and first positions across batches."""
    aggregates = (
        F.count("*").alias("row_count"),
        F.min("src_ord").alias("first_src_ord"),
    )
    places_df = stage(flat_df.groupBy(*PLACE_LEVELS).agg(*aggregates))
    new_keys_df = assign_surrogate_keys(
        places_df, PLACE_LEVELS, "idlocalizacao", ["first_src_ord"], existing_df
    )
    combined_df = places_df.unionByName(new_keys_df, allowMissingColumns=True)
    if existing_df is not None:
        combined_df = combined_df.unionByName(
            null_safe_join(
                existing_df, places_df.select(*PLACE_LEVELS), PLACE_LEVELS, "left_semi"
            )
        )
    return combined_df.groupBy(*PLACE_LEVELS).agg(
        F.max("idlocalizacao").alias("idlocalizacao"),
        F.sum("row_count").alias("row_count"),
        F.min("first_src_ord").alias("first_src_ord"),
    )
