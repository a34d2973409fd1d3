"""Tests for the machine learning models, evaluated on held-out contracts."""

import math
import random
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tenderloom.learning import divisions, forecast, prices, queries, segments, unusual
from tenderloom.plans.contracts import contracts
from tenderloom.sources.tables import read_rows
from tests.support import assert_same_rows, fragment, frame, row, to_sorted_tuples


@pytest.fixture(scope="module")
def kept(spark, data_dir):
    contracts_pdf = contracts(
        read_rows(spark, data_dir), "buyer", "division", "price"
    ).toPandas()
    return contracts_pdf.assign(
        price=contracts_pdf.price.astype(float),
        held_out=contracts_pdf.idcontrato.str[-1].isin(["0", "5"]),
    )


def test_division_classifier_beats_majority_class_baseline(spark, data_dir, kept):
    is_training = kept.division.notna() & ~kept.held_out
    baseline = (
        kept.division[kept.held_out].dropna() == kept.division[is_training].mode()[0]
    ).mean()
    predictions_df = queries.predict_cpv_division(spark, data_dir)
    result_pdf = predictions_df.toPandas()
    assert sorted(result_pdf.idcontrato) == sorted(kept.idcontrato[~is_training])
    assert result_pdf.predicted_division.isin(kept.division[is_training]).all()
    assert result_pdf.confidence.between(0, 1).all()
    assert divisions.compute_accuracy(predictions_df) >= baseline + 0.4


def test_division_prediction_has_no_label_leakage(spark):
    rows = [
        row(1, "1", objectocontrato="Pão", cpv="03"),
        row(2, "2", objectocontrato="Obra", cpv="45"),
        row(3, "3", objectocontrato="Obra", cpv="45"),
        row(4, "10", objectocontrato="PAO 7", cpv="99"),
        fragment(5, "11"),
    ]
    predictions_df = divisions.predict_divisions(frame(spark, rows)).drop("confidence")
    assert to_sorted_tuples(predictions_df) == [("10", "99", "03"), ("11", None, "45")]


def test_price_model_beats_median_baseline(spark, data_dir, kept):
    is_training = (kept.price > 0) & ~kept.held_out
    baseline = (
        np.log(
            kept.price[kept.held_out & (kept.price > 0)]
            / kept.price[is_training].median()
        )
        .abs()
        .mean()
    )
    estimates_df = queries.estimate_contract_price(spark, data_dir)
    result_pdf = estimates_df.toPandas()
    assert sorted(result_pdf.idcontrato) == sorted(kept.idcontrato[~is_training])
    assert result_pdf.predicted_price.between(0, math.inf, inclusive="neither").all()
    assert prices.mean_log_error(estimates_df) <= 0.75 * baseline


def test_price_model_learns_rare_value_of_high_cardinality_feature(spark):
    common_rows = [
        row(n, f"{n}1", tipocontrato=f"Type {n % 500}") for n in range(1, 1501)
    ]
    rare_rows = [
        row(2000, "2", tipocontrato="Rare", precocontratual="100000"),
        row(2001, "5", tipocontrato="Rare"),
    ]
    estimates_df = prices.estimate_prices(
        frame(spark, [*common_rows, *rare_rows, row(2002, "10", tipocontrato="Type 3")])
    )
    assert dict(estimates_df.drop("actual_price").collect()) == pytest.approx(
        {"5": 100_000, "10": 100}, rel=0.1
    )


def test_models_fit_one_training_row_and_predict_null_without_training_data(spark):
    held_out = [row(2, "10", precocontratual="5", cpv="45"), fragment(3, "11")]
    one_training_row_df = frame(spark, [row(1, "1"), *held_out])
    no_training_rows_df = frame(spark, held_out)
    assert_same_rows(
        prices.estimate_prices(one_training_row_df),
        [("10", 5, 100.0), ("11", None, 100.0)],
    )
    assert_same_rows(
        prices.estimate_prices(no_training_rows_df),
        [("10", 5, None), ("11", None, None)],
    )
    assert_same_rows(
        divisions.predict_divisions(one_training_row_df),
        [("10", "45", "30", 1.0), ("11", None, "30", 1.0)],
    )
    assert_same_rows(
        divisions.predict_divisions(no_training_rows_df),
        [("10", "45", None, None), ("11", None, None, None)],
    )


def test_segments_are_compact_and_centroids_match_segment_means(spark, data_dir, kept):
    counts = pd.crosstab(kept.buyer, kept.division)
    contracts_per_buyer = counts.sum(axis=1)
    profiles = counts.div(contracts_per_buyer, axis=0)[contracts_per_buyer >= 10]

    segmentation = segments.segment(read_rows(spark, data_dir))

    buyers_pdf = segmentation.buyers.toPandas().set_index("buyer")
    assert buyers_pdf.contracts.to_dict() == contracts_per_buyer.to_dict()
    assignments = buyers_pdf.segment.dropna().astype(int).sort_index()
    assert list(assignments.index) == list(profiles.index)
    assert set(assignments) == {1, 2, 3, 4, 5, 6}
    centroids = profiles.groupby(assignments).mean()
    squared_distances = (
        (profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) + 1 == assignments).mean() >= 0.95
    total_sum_of_squares = ((profiles - profiles.mean()) ** 2).sum().sum()
    assert (
        squared_distances[np.arange(len(assignments)), assignments - 1].sum()
        <= 0.6 * total_sum_of_squares
    )
    assert_same_rows(
        segmentation.centres.drop("buyers"),
        [(*key, share) for key, share in centroids.stack().items() if share],
    )


@pytest.mark.parametrize("profiles", [0, 1, 2])
def test_fewer_profiles_than_segments(spark, profiles):
    buyers = ["99"] * 9 + [str(10 + i) for i in range(profiles)] * 10
    rows = [
        row(n, str(n), adjudicante=buyer, cpv=buyer)
        for n, buyer in enumerate(buyers, 1)
    ]
    result_df = segments.segment(frame(spark, rows)).buyers.select(
        "contracts", "segment"
    )
    assert_same_rows(result_df, [(9, None), *((10, i + 1) for i in range(profiles))])


def test_forecast_captures_seasonality_and_trend_without_test_set_leakage(spark):
    publications = [
        (division, f"{2022 + year}-{month:02}-15")
        for year in range(3)
        for month in range(1, 10 if year == 2 else 13)
        for division in ["03", "45", "45"] * (5 if month == 12 else 1) * 2**year
    ]
    publications += [("03", "2024-12-31"), ("99", "2024-10-01")]
    rows = [
        row(n, str(n), cpv=division, datapublicacao=day)
        for n, (division, day) in enumerate(publications, 1)
    ]
    expected = [
        (
            division,
            date(2024, month, 1),
            int((division, month) == ("03", 12)),
            4.0 * base_count * (5 if month == 12 else 1),
        )
        for division, base_count in (("03", 1), ("45", 2))
        for month in (10, 11, 12)
    ]
    assert_same_rows(forecast.backtest(frame(spark, rows)), expected)


@pytest.mark.parametrize(
    ("totals", "expected"), [({}, 0), ({-4: 6, -1: 2}, 2), ({-300: 1, -1: 24}, 2)]
)
def test_forecast_falls_back_to_recent_mean_without_comparable_year(totals, expected):
    assert forecast.forecast_total(totals, 0) == expected


def test_forecast_beats_monthly_mean_baseline_on_generated_data(spark, data_dir):
    data_dir = str(Path(data_dir).with_name("sf0.1"))
    result_pdf = queries.forecast_monthly_contracts(spark, data_dir).toPandas()
    contracts_pdf = (
        contracts(read_rows(spark, data_dir), "division", "published_on")
        .dropna()
        .toPandas()
    )
    training_pdf = contracts_pdf[
        contracts_pdf.published_on < result_pdf.month_start.min()
    ]
    num_months = (
        len(
            pd.period_range(
                training_pdf.published_on.min(), result_pdf.month_start.min(), freq="M"
            )
        )
        - 1
    )
    baseline = result_pdf.division.map(
        training_pdf.division.value_counts() / num_months
    )
    assert len(result_pdf) == 3 * training_pdf.division.nunique()
    actual = result_pdf.actual_contracts
    assert (result_pdf.forecast_contracts - actual).abs().sum() <= 0.7 * (
        baseline - actual
    ).abs().sum()


def test_injected_anomalies_rank_highest_with_expected_reason(spark):
    rng = random.Random(1)

    def make_contract(n, **overrides):
        defaults = {
            "adjudicatarios": f"{n % 20} - Firm",
            "precocontratual": str(rng.randrange(70, 120)),
        }
        return row(n, str(n), **defaults | overrides)

    high_value_fields = {
        "precocontratual": "90000",
        "tipoprocedimento": "Tender",
        "adjudicatarios": "99 - Builder",
    }
    anomalies = {
        "price": make_contract(901, precocontratual="9000000", adjudicatarios=None),
        "duration": make_contract(902, prazoexecucao="99999"),
        "delay": make_contract(903, datapublicacao="2023-01-01"),
        "supplier": make_contract(904, adjudicatarios="99 - Builder"),
        "procedure": make_contract(
            905, **high_value_fields | {"tipoprocedimento": "Direct"}
        ),
    }
    rows = [
        *map(make_contract, range(1, 400)),
        *(make_contract(n, **high_value_fields) for n in range(400, 500)),
        fragment(999, "999"),
    ]

    scored_rows = (
        unusual.score_contracts(frame(spark, [*rows, *anomalies.values()]))
        .orderBy("rank_no")
        .collect()
    )

    assert len(scored_rows) == len(rows) + len(anomalies)
    top_five = {record.main_reason: record.idcontrato for record in scored_rows[:5]}
    assert top_five == {
        reason: anomaly["idcontrato"] for reason, anomaly in anomalies.items()
    }
    assert all(
        record.rank_no == 1 + sum(other.score > record.score for other in scored_rows)
        for record in scored_rows
    )
