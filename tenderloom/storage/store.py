"""A Parquet table store with atomic multi-table commits."""

import json
import uuid
from bisect import bisect
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tenderloom.operators.first_rows import keep_last
from tenderloom.session import run_concurrently
from tenderloom.storage.filesystem import (
    exists,
    escape_glob,
    publish_text,
    qualify_path,
    read_text,
)
from tenderloom.storage.scratch import new_scratch_path, write_table


@dataclass(frozen=True)
class Upsert:
    """Rows to upsert into a stored table by `key`, or to append if no key is given."""

    rows: DataFrame
    key: str | None = None


Changes = Mapping[str, DataFrame | Upsert]
Writer = Callable[[Changes], dict[str, DataFrame]]
RowFilter = Callable[[DataFrame], DataFrame]


class UnknownTableError(LookupError):
    """Raised when the requested table does not exist in the store."""


class Store:
    """A transactional store for the tables maintained by one job.

    Each change is written to a new folder and then committed by a manifest, `_commits/<n>.json`, that lists the folders
    of each table. An interrupted job therefore has no visible effect and is safe to retry, a job can read the tables
    it is about to modify, and files are never overwritten or deleted. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = qualify_path(spark, folder)

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Store":
        """Create an empty store in the shared scratch folder, for results needed only during the current run."""
        return cls(spark, new_scratch_path(spark, label))

    def last_commit(self) -> int:
        """Return the latest commit number (starting at 1), or 0 if the store is empty."""
        upper_bound = 1
        while self._has_commit(upper_bound):
            upper_bound *= 2
        return bisect(
            range(1, upper_bound),
            False,
            lo=upper_bound // 2,
            key=lambda n: not self._has_commit(n),
        )

    def is_empty(self) -> bool:
        """Return whether the store has no commits."""
        return not self._has_commit(1)

    def last_batch(self) -> int:
        """Return the ID of the last committed micro-batch (starting at 0), or -1 if there is none."""
        return self._state()["batch"]

    def commit(self, changes: Changes) -> None:
        """Write tables concurrently and commit them atomically. A plain DataFrame replaces its table."""
        with self.transaction() as write:
            write(changes)

    @contextmanager
    def transaction(self, batch: int | None = None) -> Iterator[Writer]:
        """Open a multi-step transaction, so that tables can be derived from others in the same commit.

        The yielded function writes changes and returns the written rows. All writes are committed when the block exits
        without an error.
        """
        commit_no = self.last_commit() + 1
        state = self._state(commit_no - 1)

        def write_change(name: str, change: DataFrame | Upsert) -> DataFrame:
            is_upsert = isinstance(change, Upsert)
            df, key = (change.rows, change.key) if is_upsert else (change, None)
            metadata = state["tables"].get(name) if is_upsert else None
            part = f"commit_no={commit_no}/{uuid.uuid4().hex}"
            written_df = write_table(df, f"{self.folder}/{name}/{part}")
            state["tables"][name] = {
                "parts": [*(metadata["parts"] if metadata else ()), part],
                "key": key,
                "schema": written_df.schema.jsonValue(),
            }
            return written_df

        def write(changes: Changes) -> dict[str, DataFrame]:
            written_dfs = run_concurrently(
                self.spark, lambda name: write_change(name, changes[name]), changes
            )
            return dict(zip(changes, written_dfs, strict=True))

        yield write
        if batch is not None:
            state["batch"] = batch
        publish_text(
            self.spark, f"{self.folder}/_commits/{commit_no}.json", json.dumps(state)
        )

    def read(
        self, name: str, at: int | None = None, only: RowFilter | None = None
    ) -> DataFrame:
        """Read a table as of commit `at` (default: latest). `only` filters by key before the parts are merged."""
        return self._combined(name, self._table(name, at), only).drop("commit_no")

    def read_all(self) -> dict[str, DataFrame]:
        """Return a consistent snapshot of all tables at the latest commit, keyed by name."""
        commit_no = self.last_commit()
        return {
            name: self.read(name, commit_no)
            for name in self._state(commit_no)["tables"]
        }

    def read_with_commits(self, name: str, at: int | None = None) -> DataFrame:
        """Read a table like `read`, including the `commit_no` that wrote each row."""
        return self._combined(name, self._table(name, at))

    def folders(self, name: str) -> list[str]:
        """Return a table's active Parquet folders, oldest first, excluding those used only by earlier commits."""
        return [f"{self.folder}/{name}/{part}" for part in self._table(name)["parts"]]

    def compact(self, name: str) -> None:
        """Rewrite a table into a single folder to reduce read cost after many appends or upserts."""
        self.commit({name: self.read(name)})

    def _combined(
        self, name: str, metadata: dict[str, Any], only: RowFilter | None = None
    ) -> DataFrame:
        def scan(parts: list[str]) -> DataFrame:
            reader = self.spark.read.schema(
                StructType.fromJson(metadata["schema"]).add("commit_no", "long")
            )
            df = reader.option("basePath", root).parquet(
                *(escape_glob(f"{root}/{part}") for part in parts)
            )
            return only(df) if only else df

        root = f"{self.folder}/{name}"
        parts = metadata["parts"]
        key = metadata["key"]
        if key is None or len(parts) == 1:
            return scan(parts)
        # The first part is usually most of the table, so anti-join it against later keys instead of aggregating it.
        base_df = scan(parts[:1])
        changes_df = scan(parts[1:])
        unchanged_df = base_df.join(changes_df.select(key), key, "left_anti").select(
            *base_df.columns
        )
        return unchanged_df.unionByName(keep_last(changes_df, [key], ["commit_no"]))

    def _has_commit(self, commit_no: int) -> bool:
        return exists(self.spark, f"{self.folder}/_commits/{commit_no}.json")

    def _state(self, commit_no: int | None = None) -> dict[str, Any]:
        commit_no = self.last_commit() if commit_no is None else commit_no
        if commit_no == 0:
            return {"tables": {}, "batch": -1}
        return json.loads(
            read_text(self.spark, f"{self.folder}/_commits/{commit_no}.json")
        )

    def _table(self, name: str, at: int | None = None) -> dict[str, Any]:
        tables = self._state(at)["tables"]
        if name not in tables:
            raise UnknownTableError(
                f"No table {name!r} in {self.folder}; it holds {sorted(tables) or 'nothing'}."
            )
        return tables[name]
