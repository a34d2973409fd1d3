"""Tests that streaming jobs match the batch results regardless of arrival order, batch size and restarts."""

import os
from collections import Counter
from contextlib import contextmanager
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tenderloom.layout import SOURCE_COLUMNS
from tenderloom.sources.folders import stream_folder
from tenderloom.sources.tables import ROWS_SCHEMA, stream_parquet
from tenderloom.storage.filesystem import publish_text
from tenderloom.streaming import cards, contracts, ingest, queries
from tenderloom.streaming.sinks import run_available_now
from tests.files import make_text_file
from tests.plain_star import split_location_levels
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    load_table,
    row,
    stopping_before_commit,
    to_sorted_tuples,
)


class Inbox:
    """A landing folder for Parquet files, read as a streaming source."""

    def __init__(self, spark, folder):
        folder.mkdir()
        self._folder = folder
        self.stream = stream_parquet(spark, str(folder), ROWS_SCHEMA, files_per_batch=1)

    def deliver(self, records):
        file_index = len(list(self._folder.iterdir()))
        pq.write_table(
            make_arrow_table(records, ROWS_SCHEMA),
            self._folder / f"{file_index}.parquet",
        )


@contextmanager
def stopping_after_commit():
    """Inject and expect a stream failure after a batch is committed to the store but before Spark checkpoints it."""

    def publish_and_fail(*args):
        publish_text(*args)
        raise OSError("power cut")

    with patch(
        "tenderloom.storage.store.publish_text", publish_and_fail
    ), pytest.raises(Exception, match="power cut"):
        yield


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "inbox")


@pytest.fixture(scope="module")
def thirds(odd_dir):
    rows = load_table(odd_dir, "contract_rows")
    return rows[0::3], rows[1::3], rows[2::3]


def run_with_restarts(job, inbox, store, batches):
    """Process three batches, failing and restarting just before the second commit and just after the third."""
    inbox.deliver(batches[0])
    run_available_now(job(inbox.stream, store))
    for batch, inject_failure in zip(
        batches[1:], (stopping_before_commit, stopping_after_commit)
    ):
        inbox.deliver(batch)
        with inject_failure():
            run_available_now(job(inbox.stream, store))
        run_available_now(job(inbox.stream, store))


@pytest.mark.parametrize(
    ("job", "read", "query"),
    [
        (
            contracts.maintain_first_contracts,
            contracts.counted_contracts,
            queries.stream_first_contracts,
        ),
        (
            cards.maintain_cards,
            lambda store: store.read(cards.CARDS),
            queries.stream_dashboard_cards,
        ),
        (
            ingest.monitor_quality,
            lambda store: store.read(ingest.WINDOWS),
            queries.stream_quality_windows,
        ),
    ],
)
def test_stored_table_matches_batch_result_after_restarts(
    inbox, store, tmp_path, odd_dir, thirds, job, read, query
):
    run_with_restarts(job, inbox, store, thirds)
    assert_matches_sql(read(store).toArrow(), query, odd_dir)
    assert (tmp_path / "store/_checkpoint/state").exists() == (
        job is ingest.monitor_quality
    )


def test_location_surrogate_keys_are_dense_and_stable(inbox, store, thirds):
    run_with_restarts(contracts.maintain_place_keys, inbox, store, thirds)

    locations = {
        record["src_ord"]: split_location_levels(record["localexecucao"] or "")
        for batch in thirds
        for record in batch
    }
    dimension_df = store.read(contracts.PLACES)
    ids = {member[:3]: member.idlocalizacao for member in dimension_df.collect()}
    assert sorted(ids.values()) == list(range(1, len(set(locations.values())) + 1))
    assert all(
        ids[member[:3]] == member.idlocalizacao
        for member in store.read(contracts.PLACES, at=1).collect()
    )
    first_seen = {
        location: position
        for position, location in sorted(locations.items(), reverse=True)
    }
    counts = Counter(locations.values())
    assert_same_rows(
        dimension_df,
        [
            (*location, ids[location], count, first_seen[location])
            for location, count in counts.items()
        ],
    )
    keyed_df = store.read(contracts.KEYED_ROWS).select("src_ord", "idlocalizacao")
    assert_same_rows(
        keyed_df,
        [(position, ids[location]) for position, location in locations.items()],
    )


def test_superseded_rows_are_retracted_from_cards(inbox, store):
    inbox.deliver(
        [
            row(9, "1", adjudicante="8", datacelebracaocontrato="2020-01-01"),
            row(8, "2", adjudicante="7"),
        ]
    )
    run_available_now(cards.maintain_cards(inbox.stream, store))
    inbox.deliver([row(1, "1"), row(2, "2", precocontratual=None)])
    run_available_now(cards.maintain_cards(inbox.stream, store))
    assert to_sorted_tuples(store.read(cards.CARDS).drop("month_start")) == [
        (2, 100, 1, 100.0)
    ]


def test_stream_completes_interrupted_compaction_after_restart(inbox, store):
    for batch_id in range(8):
        inbox.deliver([row(20 - batch_id, str(1 + batch_id % 3))])
    with patch.object(
        store, "compact", side_effect=OSError("power cut")
    ), pytest.raises(Exception, match="power cut"):
        run_available_now(contracts.maintain_first_contracts(inbox.stream, store))
    run_available_now(contracts.maintain_first_contracts(inbox.stream, store))
    assert (
        len(store.folders(contracts.CONTRACTS))
        == len(store.folders(contracts.INDEX))
        == 1
    )

    inbox.deliver([row(1, "1")])
    run_available_now(contracts.maintain_first_contracts(inbox.stream, store))
    counts_df = contracts.counted_contracts(store).select(
        "idcontrato", "src_ord", "rows_seen"
    )
    assert to_sorted_tuples(counts_df) == [("1", 1, 4), ("2", 13, 3), ("3", 15, 2)]


def test_checkpoint_inconsistent_with_store_is_rejected(inbox, store):
    with store.transaction(batch=5):
        pass
    inbox.deliver([row(1, "1")])
    with pytest.raises(Exception, match="ends with batch 5"):
        run_available_now(ingest.monitor_quality(inbox.stream, store))


def test_updates_match_rows_regardless_of_arrival_order(
    spark, inbox, store, tmp_path, odd_dir, thirds
):
    updates = load_table(odd_dir, "contract_updates")
    update_inbox = Inbox(spark, tmp_path / "updates")
    for row_batch, update_batch in zip(thirds, (updates[:100], [], updates[50:])):
        inbox.deliver(row_batch)
        update_inbox.deliver(update_batch)
        with stopping_after_commit():
            run_available_now(
                contracts.match_updates(inbox.stream, update_inbox.stream, store)
            )
        run_available_now(
            contracts.match_updates(inbox.stream, update_inbox.stream, store)
        )
    matches_df = store.read(contracts.MATCHES)
    assert_matches_sql(matches_df.toArrow(), queries.stream_match_updates, odd_dir)
    assert not (tmp_path / "store/_checkpoint/state").exists()


def test_files_are_ingested_exactly_once_regardless_of_age_and_stored_by_route(
    spark, store, tmp_path
):
    folder = tmp_path / "files"
    valid_row = row(1, "5")
    folder.mkdir()
    file_stream = stream_folder(spark, str(folder))
    for encoding, mtime in (("utf-8", 1_700_000_000), ("latin-1", 1_000_000_000)):
        (folder / encoding).write_bytes(
            make_text_file([valid_row, row(2, "x")], encoding) + b"\t" * 15
        )
        os.utime(folder / encoding, (mtime, mtime))
        with stopping_after_commit():
            run_available_now(ingest.ingest_files(file_stream, store))
        run_available_now(ingest.ingest_files(file_stream, store))

    record_numbers = {
        route: to_sorted_tuples(store.read(route).select("record_no"))
        for route in ingest.ROUTES
    }
    assert record_numbers == {
        "accepted": [(1,), (1,)],
        "quarantined": [(2,), (2,)],
        "skipped": [(3,), (3,)],
    }
    accepted_df = store.read("accepted").select(*SOURCE_COLUMNS)
    assert_same_rows(accepted_df, [[valid_row[name] for name in SOURCE_COLUMNS]] * 2)
