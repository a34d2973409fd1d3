"""Test that sketch estimates and PageRank scores stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from tenderloom.analytics import queries, sketches
from tenderloom.matching.queries import award_network_rank
from tenderloom.plans.contracts import contracts
from tenderloom.sources.tables import read_rows
from tests.support import frame, row, to_sorted_tuples


@pytest.fixture(scope="module", params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def kept(spark, folder):
    return contracts(
        read_rows(spark, folder), "buyer", "suppliers", "signed_on", "division", "price"
    ).collect()


def test_approx_distinct_party_counts_are_within_tolerance(spark, folder, kept):
    contracts_by_period = defaultdict(list)
    for contract in kept:
        for period in (
            (f"{contract.signed_on:%Y-%m}", f"{contract.signed_on:%Y}", "all")
            if contract.signed_on
            else ()
        ):
            contracts_by_period[period].append(contract)

    estimates = queries.approx_distinct_parties(spark, folder).collect()

    assert sorted(estimate.period_label for estimate in estimates) == sorted(
        contracts_by_period
    )
    for period, count, approx_buyers, approx_suppliers in estimates:
        period_contracts = contracts_by_period[period]
        assert count == len(period_contracts)
        assert approx_buyers == pytest.approx(
            len({contract.buyer for contract in period_contracts} - {None}),
            rel=0.05,
            abs=2,
        )
        exact_suppliers = len(
            {code for contract in period_contracts for code in contract.suppliers}
        )
        assert approx_suppliers == pytest.approx(exact_suppliers, rel=0.05, abs=2)


def test_approx_price_quantiles_are_within_rank_error(spark, folder, kept):
    prices_by_division = defaultdict(list)
    for contract in kept:
        for division in (
            {contract.division, "all"} - {None} if contract.price is not None else ()
        ):
            prices_by_division[division].append(contract.price)

    estimates = queries.approx_price_quantiles(spark, folder).collect()

    assert sorted(estimate.division for estimate in estimates) == sorted(
        prices_by_division
    )
    for division, count, min_price, max_price, *quantiles in estimates:
        prices = sorted(prices_by_division[division])
        assert (count, min_price, max_price) == (len(prices), prices[0], prices[-1])
        for probability, price in zip((0.5, 0.9, 0.99), quantiles):
            assert price in prices
            assert bisect_right(prices, price) >= (probability - 0.005) * count - 1
            assert bisect_left(prices, price) <= (probability + 0.005) * count


def test_quantiles_preserve_decimal_precision_for_large_prices(spark):
    price = "9999999999999999.99"
    estimates_df = sketches.estimate_price_quantiles(
        frame(spark, [row(1, "1", precocontratual=price, cpv=None)])
    )
    assert to_sorted_tuples(estimates_df) == [("all", 1, *[Decimal(price)] * 5)]


def test_pagerank_is_within_tolerance_of_exact_solution(spark, folder, kept):
    edges = [
        (contract.buyer, code)
        for contract in kept
        for code in contract.suppliers
        if contract.buyer and code != contract.buyer
    ]
    node_index = {
        party: n for n, party in enumerate({party for edge in edges for party in edge})
    }
    weights = np.zeros((len(node_index), len(node_index)))
    for buyer, supplier in edges:
        weights[node_index[buyer], node_index[supplier]] += 1
    weights += weights.T
    degrees = weights.sum(axis=0)
    exact_scores = np.linalg.solve(
        np.eye(len(node_index)) - 0.85 * weights / degrees,
        np.full(len(node_index), 0.15 / len(node_index)),
    )

    ranks = award_network_rank(spark, folder).collect()

    assert sorted(rank.party_code for rank in ranks) == sorted(node_index)
    for party, link_weight, score in ranks:
        assert (link_weight, score) == (
            degrees[node_index[party]],
            pytest.approx(exact_scores[node_index[party]], rel=0.01),
        )
