"""Test upserting contract corrections and maintaining the stored aggregates derived from the contracts."""

from datetime import date, datetime

from tenderloom.dashboard import figures
from tenderloom.jobs import corrections
from tenderloom.layout import SOURCE_COLUMNS
from tests.support import frame, row, stopping_before_commit, to_sorted_tuples

EARLIER = datetime(2024, 1, 1)
LATER = datetime(2024, 2, 1)
ROWS = [
    row(1, "1"),
    row(2, "2"),
    row(3, "3", datacelebracaocontrato="2023-06-01"),
    row(4, "4"),
    row(5, "4", received_at=LATER),
]
UPDATES = [
    row(1, "1", precocontratual="1"),
    row(2, "1", precocontratual=None),
    row(3, "2", precocontratual="2", received_at=EARLIER),
    row(4, "3", datacelebracaocontrato="2024-03-01"),
    row(5, "4", received_at=LATER),
    row(6, "5", precocontratual="5"),
    row(6, "5", precocontratual="5"),
    row(7, "5.0"),
]


def test_merge_is_idempotent_and_incremental(spark, store):
    corrections.store_contracts(frame(spark, ROWS), store)
    with stopping_before_commit():
        corrections.merge_updates(frame(spark, UPDATES), store)
    expected = [
        ("1", None, "updated"),
        ("2", "100", "unchanged"),
        ("3", "100", "updated"),
        ("4", "100", "unchanged"),
    ]

    def read_contracts():
        return to_sorted_tuples(
            store.read(corrections.CONTRACTS_TABLE).select(
                "idcontrato", "precocontratual", "merge_action"
            )
        )

    for _ in range(2):
        corrections.store_contracts(frame(spark, ROWS), store)
        corrections.merge_updates(frame(spark, UPDATES), store)
        assert read_contracts() == [*expected, ("5", "5", "inserted")]
    assert (
        store.read_with_commits(corrections.CONTRACTS_TABLE)
        .filter(f"commit_no = {store.last_commit()}")
        .isEmpty()
    )
    assert to_sorted_tuples(
        store.read(corrections.REJECTED_UPDATES_TABLE).select("idcontrato")
    ) == [("5.0",)]

    corrections.merge_updates(
        frame(spark, [row(1, "4", precocontratual="4"), row(2, "5"), row(3, None)]),
        store,
    )
    assert read_contracts() == [*expected, ("5", "100", "updated")]
    assert to_sorted_tuples(
        store.read(corrections.REJECTED_UPDATES_TABLE).select("idcontrato")
    ) == [("5.0",), (None,)]


def test_restatement_moves_contracts_between_months_idempotently(spark, store):
    corrections.store_monthly_totals(frame(spark, ROWS), store)
    for _ in range(2):
        corrections.restate_totals(frame(spark, UPDATES), store)
        assert to_sorted_tuples(corrections.compare_monthly_totals(store)) == [
            (date(2023, 6, 1), 1, 0, 100, 0),
            (date(2024, 1, 1), 3, 4, 300, 205),
            (date(2024, 3, 1), 0, 1, 0, 100),
        ]


def test_history_stores_full_record_for_each_version(spark, store):
    corrections.store_history(frame(spark, ROWS), frame(spark, UPDATES), store)
    history_df = store.read(corrections.HISTORY_TABLE)
    assert set(history_df.columns) >= set(SOURCE_COLUMNS)
    assert to_sorted_tuples(history_df.groupBy("idcontrato").max("version_no")) == [
        ("1", 3),
        ("2", 2),
        ("3", 2),
        ("4", 1),
        ("5", 1),
    ]


def test_dashboard_refresh_is_atomic(spark, store):
    def count_contracts_per_table():
        tables = store.read_all()
        recent_count = tables.pop("recent_contracts").count()
        return [
            recent_count,
            *(df.groupBy().sum("contracts").first()[0] for df in tables.values()),
        ]

    figures.refresh(frame(spark, ROWS), store)
    with stopping_before_commit():
        figures.refresh(frame(spark, ROWS[:2]), store)
    assert count_contracts_per_table() == [4] * 6
    figures.refresh(frame(spark, ROWS[:2]), store)
    assert count_contracts_per_table() == [2] * 6
