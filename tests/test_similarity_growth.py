"""Tests for the similarity join's shuffle behavior when its inputs are too large to broadcast."""

from fractions import Fraction

from tenderloom.operators.similarity import find_similar_pairs
from tenderloom.session import BROADCAST_BYTES
from tests.support import frame, get_physical_plan, staged_tables


def test_signatures_are_joined_only_once(spark, configure):
    configure({BROADCAST_BYTES: "0"})
    rows = [
        (n, [f"{n // 2} {token}" for token in range(10 + n % 2)]) for n in range(20)
    ]

    with staged_tables() as staged:
        pairs_df = find_similar_pairs(
            frame(spark, rows, "n int, tokens array<string>"), Fraction(4, 5)
        )

    assert (
        sum("bit_count" in get_physical_plan(df) for df in (*staged.values(), pairs_df))
        == 1
    )
    assert sorted(pairs_df.select("one.n", "other.n").collect()) == [
        (n, n + 1) for n in range(0, 20, 2)
    ]
