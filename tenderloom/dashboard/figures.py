"""Dashboard measures applied to contracts, and the job that stores them."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.dashboard import measures
from tenderloom.functions.measures import trunc_to_month
from tenderloom.functions.text import blank_to_null, code_of, name_of
from tenderloom.operators.first_rows import get_top_rows
from tenderloom.plans.contracts import contracts
from tenderloom.storage.scratch import stage
from tenderloom.storage.store import Store

RECENT_CONTRACTS_LIMIT = 5

_CARD_MEASURES = ("total_value", "active_buyers", "conversion_rate", "average_value")


@dataclass(frozen=True)
class Figure:
    """A dashboard element, defined by its required contract attributes and the function that computes it."""

    attributes: tuple[str, ...]
    measure: Callable[[DataFrame], DataFrame]

    def of_contracts(self, kept: DataFrame) -> DataFrame:
        """Compute the figure from contracts that already have the required attributes."""
        return self.measure(kept).withColumnRenamed("transactions", "contracts")

    def of_rows(self, rows: DataFrame) -> DataFrame:
        """Compute the figure from a flat extract."""
        return self.of_contracts(contracts(rows, *self.attributes))


def _compute_kpi_cards(kept: DataFrame) -> DataFrame:
    """Compute monthly KPIs. A buyer counts as converted in any month in which it used a centralised procedure."""
    dated_df = kept.filter(F.isnotnull("signed_on"))
    kpis_df = measures.compute_period_kpis(
        dated_df,
        trunc_to_month("signed_on"),
        "buyer",
        F.col("centralised"),
        F.col("price"),
    )
    kpis_df = kpis_df.withColumnsRenamed(
        {"period": "month_start", "active": "active_buyers"}
    ).drop("converted")
    return measures.with_period_change(kpis_df, "month_start", "month", _CARD_MEASURES)


def _compute_procedure_shares(kept: DataFrame) -> DataFrame:
    shares_df = measures.compute_channel_shares(kept, "procedure")
    return shares_df.withColumnsRenamed(
        {"procedure": "tipoprocedimento", "share": "contract_share"}
    )


def _get_recent_contracts(kept: DataFrame) -> DataFrame:
    """Return the most recently published contracts with their buyer names and CPV descriptions.

    Names are looked up only for the codes in the result, each from the first contract that has that code.
    """
    published_df = kept.filter(F.isnotnull("published_on"))
    latest_df = get_top_rows(
        published_df, [F.desc("published_on"), "idcontrato"], RECENT_CONTRACTS_LIMIT
    )
    composite_cols = (
        F.col("adjudicante").alias("buyer_name"),
        F.col("cpv").alias("cpv_description"),
    )

    def unpivot_codes(rows: DataFrame, *id_cols: str) -> DataFrame:
        unpivoted_df = rows.unpivot(
            list(id_cols), list(composite_cols), "label", "cell"
        )
        return unpivoted_df.withColumn("code", blank_to_null(code_of("cell")))

    display_cols = ("row_no", "idcontrato", "published_on", "price", "tipoprocedimento")
    latest_codes_df = unpivot_codes(latest_df, *display_cols).drop("cell")
    names_df = (
        unpivot_codes(kept, "src_ord")
        .join(F.broadcast(latest_codes_df), ["label", "code"], "left_semi")
        .groupBy("label", "code")
        .agg(blank_to_null(name_of(F.min_by("cell", "src_ord"))).alias("name"))
    )
    names_by_label = F.map_from_entries(
        F.collect_list(F.struct("label", "name"))
    ).alias("name")
    enriched_df = (
        latest_codes_df.join(F.broadcast(names_df), ["label", "code"], "left")
        .groupBy(*display_cols)
        .agg(names_by_label)
    )
    return enriched_df.select(
        "row_no",
        "idcontrato",
        "published_on",
        "name.buyer_name",
        "name.cpv_description",
        "price",
        "tipoprocedimento",
    )


FIGURES = {
    "cards": Figure(("signed_on", "buyer", "centralised", "price"), _compute_kpi_cards),
    "monthly_trend": Figure(
        ("signed_on", "price"),
        lambda kept: measures.monthly_totals(kept, "signed_on", "price"),
    ),
    "category_distribution": Figure(
        ("tipocontrato", "price"),
        lambda kept: measures.get_top_categories(kept, "tipocontrato", "price"),
    ),
    "weekday_counts": Figure(
        ("signed_on",), lambda kept: measures.count_by_weekday(kept, "signed_on")
    ),
    "source_share": Figure(("procedure",), _compute_procedure_shares),
    "recent_contracts": Figure(
        ("published_on", "adjudicante", "cpv", "price", "tipoprocedimento"),
        _get_recent_contracts,
    ),
}


def refresh(rows: DataFrame, store: Store) -> None:
    """Compute all dashboard figures from a single read of the rows and store them in one commit."""
    required_attributes = dict.fromkeys(
        name for figure in FIGURES.values() for name in figure.attributes
    )
    contracts_df = stage(contracts(rows, *required_attributes))
    store.commit(
        {name: figure.of_contracts(contracts_df) for name, figure in FIGURES.items()}
    )


def compute_daily_conversion(
    events_df: DataFrame, goal_event: str = "purchase"
) -> DataFrame:
    """Compute daily active users, converted users, conversion rate and day-over-day changes from usage events."""
    valid_events_df = events_df.dropna(subset=["ts", "user_id"])
    kpis_df = measures.compute_period_kpis(
        valid_events_df, F.to_date("ts"), "user_id", F.col("event_type") == goal_event
    )
    daily_df = kpis_df.select(
        F.col("period").alias("event_day"),
        F.col("active").alias("active_users"),
        F.col("converted").alias("converted_users"),
        "conversion_rate",
    )
    return measures.with_period_change(
        daily_df, "event_day", "day", ["active_users", "conversion_rate"]
    )
