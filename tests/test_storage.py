"""Tests for the table store and scratch tables."""

import os
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tenderloom.jobs.sql_access import register_tables
from tenderloom.session import run_concurrently
from tenderloom.storage import scratch
from tenderloom.storage.store import Upsert, Store, UnknownTableError
from tenderloom.streaming.sinks import compact_when_due
from tests.support import frame, to_sorted_tuples


def pairs(spark, *records):
    return frame(spark, records, "value string, key bigint")


def test_commit_overwrites_appends_and_upserts(spark, tmp_path):
    store = Store(spark, str(tmp_path / "a [strange] {name}"))
    first_df = pairs(spark, ("a", 1), ("b", 2))
    second_df = pairs(spark, ("c", 2), ("d", 3))
    third_df = pairs(spark, (None, 3))
    store.commit(
        dict.fromkeys(["replaced", "extended", "merged", "untouched"], first_df)
    )
    store.commit(
        {
            "replaced": second_df,
            "extended": Upsert(second_df),
            "merged": Upsert(second_df, "key"),
        }
    )
    store.commit({"merged": Upsert(third_df, "key")})

    assert {name: to_sorted_tuples(df) for name, df in store.read_all().items()} == {
        "replaced": [("c", 2), ("d", 3)],
        "extended": [("a", 1), ("b", 2), ("c", 2), ("d", 3)],
        "merged": [("a", 1), ("c", 2), (None, 3)],
        "untouched": [("a", 1), ("b", 2)],
    }
    assert to_sorted_tuples(store.read("replaced", at=1)) == to_sorted_tuples(first_df)
    assert to_sorted_tuples(store.read_with_commits("merged")) == [
        ("a", 1, 1),
        ("c", 2, 2),
        (None, 3, 3),
    ]


def test_compaction_preserves_rows_and_batch_id(spark, store):
    for batch_id, value in enumerate("ab"):
        with store.transaction(batch_id) as write:
            write(
                {
                    "table": Upsert(
                        pairs(spark, (value, 1), (value, 2 + batch_id)), "key"
                    )
                }
            )
    store.compact("table")
    assert len(store.folders("table")) == 1
    assert to_sorted_tuples(store.read("table")) == [("a", 2), ("b", 1), ("b", 3)]
    assert store.last_batch() == 1


def test_upsert_does_not_rewrite_existing_folders(spark, store):
    previous_folders = []
    for key in range(7):
        store.commit({"table": Upsert(pairs(spark, ("a", key)), "key")})
        assert store.folders("table")[:-1] == previous_folders
        previous_folders = store.folders("table")


def test_periodic_compaction_limits_folder_count_for_small_writes(spark, store):
    for batch_id in range(19):
        batch_df = pairs(spark, (str(batch_id), -1), ("own", batch_id))
        store.commit({"keyed": Upsert(batch_df, "key"), "appended": Upsert(batch_df)})
        compact_when_due(store, batch_id)
        compactions = 2 * ((batch_id + 1) // 8)
        assert store.last_commit() == batch_id + 1 + compactions
        assert len(store.folders("keyed")) == len(store.folders("appended")) <= 8
    assert len(store.folders("keyed")) == 4
    assert sorted(to_sorted_tuples(store.read("keyed"))) == [
        ("18", -1),
        *(("own", batch_id) for batch_id in range(19)),
    ]
    assert to_sorted_tuples(
        store.read("keyed", at=10 + 2, only=lambda df: df.filter("key < 0"))
    ) == [("9", -1)]
    assert (
        store.read("appended").distinct().count()
        == store.read("appended").count()
        == 38
    )


def test_folder_count_stays_bounded_over_fifty_batches(spark, store):
    for batch_id in range(50):
        with store.transaction(batch_id) as write:
            write(
                {"keyed": Upsert(pairs(spark, (str(batch_id), batch_id % 30)), "key")}
            )
        compact_when_due(store, batch_id)
        assert len(store.folders("keyed")) <= 13
    assert (store.last_commit(), store.last_batch()) == (50 + 50 // 8, 49)
    assert to_sorted_tuples(store.read("keyed")) == to_sorted_tuples(
        [(str(batch_id), batch_id % 30) for batch_id in range(20, 50)]
    )


def test_store_with_relative_path_can_be_registered(spark, tmp_path):
    store = Store(spark, os.path.relpath(tmp_path / "my store"))
    store.commit({"pairs": pairs(spark, ("a", 1))})
    register_tables(store, "relative")
    assert to_sorted_tuples(spark.table("relative.pairs")) == [("a", 1)]


def test_commit_is_atomic_on_partial_failure(spark, store):
    store.commit({"one": pairs(spark, ("old", 1))})
    failing_df = spark.range(1).selectExpr(
        "CAST(raise_error('disk full') AS STRING) AS value"
    )
    with pytest.raises(Exception, match="disk full"):
        store.commit({"one": pairs(spark, ("new", 1)), "two": failing_df})
    assert {name: to_sorted_tuples(df) for name, df in store.read_all().items()} == {
        "one": [("old", 1)]
    }


def test_concurrent_write_conflict_fails_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as write:
        write({"table": pairs(spark, ("slow", 1))})
        store.commit({"table": pairs(spark, ("quick", 1))})
    assert to_sorted_tuples(store.read("table")) == [("quick", 1)]


@pytest.mark.parametrize("name", ["other", "", None, "../store/table"])
def test_reading_unknown_table_raises(spark, store, name):
    store.commit({"table": pairs(spark)})
    with pytest.raises(UnknownTableError):
        store.read(name)


def test_staging_uses_shared_folder_and_temporary_scratch_removes_only_its_own_tables(
    spark,
):
    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    outer_paths = get_input_paths(scratch.stage(spark.range(3)))
    with scratch.temporary_scratch(spark):
        (inner_paths,) = run_concurrently(
            spark, lambda df: get_input_paths(scratch.stage(df)), [spark.range(3)]
        )

    assert all(
        path.is_relative_to(spark.conf.get(scratch.SHARED_FOLDER_KEY))
        for path in outer_paths + inner_paths
    )
    assert {path.exists() for path in outer_paths} == {True}
    assert {path.exists() for path in inner_paths} == {False}


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_config(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_KEY):
        scratch.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "label"
        )
