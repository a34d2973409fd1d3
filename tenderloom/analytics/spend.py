"""Spend aggregations by buyer, category, location and framework agreement."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.measures import safe_divide, total
from tenderloom.functions.text import blank_to_null
from tenderloom.functions.values import to_cents
from tenderloom.layout import PLACE_LEVELS
from tenderloom.operators.first_rows import keep_first
from tenderloom.operators.ordering import cumulative_counts, quantile_columns
from tenderloom.plans.contracts import contracts, explode_places
from tenderloom.storage.scratch import stage


def aggregate_by_buyer(rows: DataFrame) -> DataFrame:
    """Return contract count, value, lower median price, supplier count, signing period and main division per buyer."""
    deduped = contracts(rows, "buyer", "price", "suppliers", "signed_on", "division")
    deduped = stage(deduped.filter(F.isnotnull("buyer")).drop("idcontrato", "src_ord"))
    buyer_totals = deduped.groupBy("buyer").agg(
        F.count("*").alias("contracts"),
        total("price").alias("total_value"),
        *_signing_period_aggs(),
    )
    price_counts = cumulative_counts(deduped, ["buyer"], "price", to_cents("price"))
    medians = price_counts.groupBy("buyer").agg(
        *quantile_columns("price", {"median_price": 50})
    )
    awards = deduped.select("buyer", F.explode("suppliers").alias("supplier"))
    supplier_counts = awards.groupBy("buyer").agg(
        F.count_distinct("supplier").alias("suppliers")
    )
    counts = (
        deduped.filter(F.isnotnull("division"))
        .groupBy("buyer", F.col("division").alias("main_division"))
        .count()
    )
    main_divisions = keep_first(counts, ["buyer"], [-F.col("count"), "main_division"])
    profiles = buyer_totals
    for metrics in (medians, supplier_counts, main_divisions):
        profiles = profiles.join(metrics, "buyer", "left")
    return profiles.fillna(0, "suppliers").select(
        "buyer",
        "contracts",
        "total_value",
        "median_price",
        "suppliers",
        "first_signed",
        "last_signed",
        "main_division",
    )


def build_spend_cube(rows: DataFrame) -> DataFrame:
    """Build a cube of contract count and value by year, division and procedure.

    `grouped_by` contains the initials of the dimensions in each grouping set. The input is pre-aggregated at the
    finest grain, so contract rows are not replicated once per grouping set.
    """
    dimensions = {"y": "signing_year", "d": "division", "p": "tipoprocedimento"}
    pre_aggregated = (
        contracts(rows, "signed_on", "division", "tipoprocedimento", "price")
        .groupBy(
            F.year("signed_on").cast("bigint").alias("signing_year"),
            "division",
            blank_to_null("tipoprocedimento").alias("tipoprocedimento"),
        )
        .agg(
            F.count("*").alias("contracts"),
            total("price").alias("value"),
            F.count("price").alias("priced"),
        )
    )
    grouped_by = F.concat_ws(
        "",
        *(
            F.when(F.grouping(name) == 0, initial)
            for initial, name in dimensions.items()
        ),
    )
    cube = pre_aggregated.cube(*dimensions.values()).agg(
        grouped_by.alias("grouped_by"),
        F.sum("contracts").alias("contracts"),
        total("value").alias("total_value"),
        safe_divide(total("value"), F.sum("priced")).alias("average_value"),
    )
    return cube.select(
        "grouped_by", *dimensions.values(), "contracts", "total_value", "average_value"
    )


def aggregate_by_geography(rows: DataFrame) -> DataFrame:
    """Roll up contract count and value over the location hierarchy, splitting each price equally among its locations.

    Contracts are pre-aggregated per distinct location list. Under each ancestor, only the first location in a list
    contributes to the count, which avoids a distinct count that would shuffle every contract id four times.
    """
    depths = range(len(PLACE_LEVELS) + 1)
    by_location_list = contracts(rows, "localexecucao", "price").groupBy(
        "localexecucao"
    )
    pre_aggregated = by_location_list.agg(
        F.count("*").alias("count"), total("price").alias("value")
    )
    exploded = explode_places(pre_aggregated).withColumn(
        "share", safe_divide("value", F.size("places"))
    )
    for depth in depths:
        count_at_depth = F.when(
            _is_first_occurrence_at_levels(PLACE_LEVELS[:depth]), F.col("count")
        ).otherwise(0)
        exploded = exploded.withColumn(f"contracts_{depth}", count_at_depth)

    geo_depth = len(PLACE_LEVELS) - F.bit_count(F.grouping_id())
    totals = exploded.rollup(*PLACE_LEVELS).agg(
        geo_depth.cast("bigint").alias("geo_depth"),
        F.get(
            F.array(*(F.sum(f"contracts_{depth}") for depth in depths)), geo_depth
        ).alias("contracts"),
        F.sum("share").alias("allocated_value"),
    )
    return totals.select("geo_depth", *PLACE_LEVELS, "contracts", "allocated_value")


def aggregate_by_framework_agreement(rows: DataFrame) -> DataFrame:
    """Return total and centralised contract counts, party counts, value and signing period per framework agreement."""
    deduped = contracts(
        rows,
        "descracordoquadro",
        "buyer",
        "suppliers",
        "price",
        "centralised",
        "signed_on",
    )
    framework_contracts = deduped.filter(F.col("descracordoquadro") != "")
    awards = framework_contracts.select(
        "*", F.posexplode_outer("suppliers").alias("position", "supplier")
    )
    is_first_row = F.coalesce("position", F.lit(0)) == 0
    return awards.groupBy("descracordoquadro").agg(
        F.count_if(is_first_row).alias("contracts"),
        F.count_distinct("buyer").alias("buyers"),
        F.count_distinct("supplier").alias("suppliers"),
        total(F.when(is_first_row, F.col("price"))).alias("total_value"),
        F.count_if(is_first_row & F.col("centralised")).alias("centralised_contracts"),
        *_signing_period_aggs(),
    )


def _is_first_occurrence_at_levels(ancestor_levels: Sequence[str]) -> Column:
    """Return true if no earlier entry in `places` matches the current location on all `ancestor_levels`."""

    def has_same_ancestor(place: Column) -> Column:
        return reduce(
            and_,
            (place[level].eqNullSafe(F.col(level)) for level in ancestor_levels),
            F.lit(True),
        )

    return ~F.exists(F.slice("places", 1, "list_position"), has_same_ancestor)


def _signing_period_aggs() -> tuple[Column, Column]:
    return F.min("signed_on").alias("first_signed"), F.max("signed_on").alias(
        "last_signed"
    )
