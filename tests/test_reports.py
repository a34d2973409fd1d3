"""Tests for the reports, using small inputs with hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from tenderloom.analytics import audit, spend, suppliers, timing
from tenderloom.dashboard.figures import FIGURES
from tenderloom.matching import double_awards, firms
from tests.support import assert_same_rows, frame, row


@pytest.fixture
def extract(spark):
    """Return a factory for DataFrames of contracts 1, 2, ... that overrides valid defaults with the given columns."""

    def build(**columns):
        row_overrides = (
            dict(zip(columns, values)) for values in zip(*columns.values(), strict=True)
        )
        return frame(
            spark,
            [
                row(n, str(n), **overrides)
                for n, overrides in enumerate(row_overrides, 1)
            ],
        )

    return build


def test_cards_compare_only_with_previous_calendar_month(extract):
    df = extract(
        datacelebracaocontrato=["2023-12-31", "2024-01-01", "2024-01-02", "2024-03-01"],
        precocontratual=["100", "150", None, "10"],
        adjudicante=["1", "1", "2", None],
        procedimentocentralizado=["Não", "Sim", "Não", "Sim"],
    )
    expected = [
        (date(2023, 12, 1), 1, 100, 1, 0.0, 100.0, None, None, None, None),
        (date(2024, 1, 1), 2, 150, 2, 0.5, 150.0, 50.0, 100.0, None, 50.0),
        (date(2024, 3, 1), 1, 10, 0, None, 10.0, None, None, None, None),
    ]
    assert_same_rows(FIGURES["cards"].of_rows(df), expected)
    expected_trend = [(date(2024, 2, 1), 0, 0), *(card[:3] for card in expected)]
    assert_same_rows(FIGURES["monthly_trend"].of_rows(df), expected_trend)


def test_unnamed_categories_are_not_ranked_and_zero_total_gives_null_shares(extract):
    df = extract(
        tipocontrato=["B", "A", "Other", None], precocontratual=["-5", "-5", "4", "6"]
    )
    expected = [("A", 1, 1, -5, None), ("B", 2, 1, -5, None), ("Other", 5, 2, 10, None)]
    assert_same_rows(FIGURES["category_distribution"].of_rows(df), expected)


def test_geography_rollup_counts_contract_once_per_ancestor(extract):
    totals_df = spend.aggregate_by_geography(
        extract(
            localexecucao=["Z, D, A | Y | Z, D, B | Z, D, A"], precocontratual=["90"]
        )
    )
    expected = [(0, None, 1, 90.0), (1, "Y", 1, 30.0), (1, "Z", 1, 60.0)]
    assert_same_rows(
        totals_df.filter("geo_depth <= 1").drop("distrito", "concelho"), expected
    )


def test_joint_contract_value_is_split_among_suppliers(extract):
    df = extract(
        adjudicatarios=["a | b | a", "c | d", "a"],
        precocontratual=["0.05", "-0.05", "0.05"],
    )
    top_suppliers_df = suppliers.get_top_suppliers_by_division(df, count=3).select(
        "rank_no", "supplier", "awarded_value"
    )
    assert_same_rows(
        top_suppliers_df,
        [
            (1, "a", Decimal("0.08")),
            (2, "b", Decimal("0.03")),
            (3, "c", Decimal("-0.03")),
        ],
    )
    assert_same_rows(
        suppliers.compute_concentration_by_buyer(df),
        [("9", Decimal("0.10"), 2, 0.75, 0.625)],
    )
    assert_same_rows(
        suppliers.find_joint_supplier_pairs(df),
        [("a", "b", 1, 2, 1, 0.5), ("c", "d", 1, 1, 1, 1.0)],
    )


def test_contract_is_active_for_its_duration_from_signing_date(extract):
    signing_dates = ["2024-01-01", "2024-01-04", "2024-01-09"]
    df = extract(
        datacelebracaocontrato=signing_dates, prazoexecucao=["2", "9" * 18, "0"]
    )
    daily_metrics = [(1, 1, 100), (0, 1, 100), (0, 0, 0), (1, 1, 100)]
    assert_same_rows(
        timing.count_active_contracts_per_day(df),
        [
            (date(2024, 1, day), *metrics)
            for day, metrics in enumerate(daily_metrics, 1)
        ],
    )


def test_thirty_day_window_includes_both_bounds(extract):
    df = extract(datacelebracaocontrato=["2024-01-01", "2024-01-30", "2024-02-29"])
    assert_same_rows(
        timing.find_repeat_awards(df), [("9", "71", date(2024, 1, 30), 2, 200)]
    )


def test_price_equal_to_iqr_fence_is_not_an_outlier(extract):
    df = extract(
        precocontratual=["10", "10", "15", "15", "20", "20", "50", "50.01", "0"]
    )
    assert_same_rows(
        audit.find_price_outliers(df).select("idcontrato", "q1", "q3", "group_size"),
        [("8", 10, 20, 8)],
    )


def test_dropped_duplicate_is_excluded_from_search_and_matching(spark):
    descriptions = [
        ("1", "Papel"),
        ("1", "Gestão de obras"),
        ("2", "gestao de OBRAS"),
        ("3", "Obras, de gestão e mais"),
    ]
    df = frame(
        spark,
        [
            row(n, contract_id, objectocontrato=text)
            for n, (contract_id, text) in enumerate(descriptions)
        ],
    )
    assert_same_rows(
        audit.search(df, "obras gestão").select("idcontrato"), [("2",), ("3",)]
    )
    assert_same_rows(double_awards.find_duplicate_publications(df), [("2", "3", 0.6)])


def test_entity_resolution_links_firm_across_rename_and_mistyped_id(extract):
    aliases = ["1 - Old", "1 - Água, Lda.", "7 - AGUA LDA", "7", "old"]
    unrelated_firms = ["- - Elm", "- - Fir", "- - ..."]
    resolved_df = firms.resolve_identities(
        extract(adjudicatarios=aliases + unrelated_firms)
    )
    expected = [
        *((entry, "1 - Old", 5) for entry in aliases),
        *((entry, entry, 1) for entry in unrelated_firms),
    ]
    assert_same_rows(resolved_df, expected)
