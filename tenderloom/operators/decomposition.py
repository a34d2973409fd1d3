"""Lossless table decomposition based on approximate functional dependencies."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.operators.discovery import Columns, Structure
from tenderloom.operators.first_rows import keep_first
from tenderloom.operators.lookup import LookupTable, lookup, null_safe_join


@dataclass(frozen=True)
class Split:
    """Extracted dependent columns: their most frequent values per determinant, and the rows that differ from them."""

    determinant: Columns
    columns: Columns
    members: DataFrame
    exceptions: DataFrame


@dataclass(frozen=True)
class Decomposition:
    """The core table left after decomposition, and the splits in the order they were applied."""

    key: Columns
    core: DataFrame
    splits: Sequence[Split]

    def rejoin(self) -> DataFrame:
        """Reconstruct the original table by joining the splits back onto the core."""
        df = self.core
        for split in reversed(self.splits):
            overrides_df = split.exceptions.select(
                *self.key, F.struct(*split.columns).alias("_own")
            )
            joined_df = null_safe_join(
                lookup(df, split.members, split.determinant),
                overrides_df,
                self.key,
                "left",
            )
            restored_df = joined_df.withColumn(
                "_values", F.coalesce("_own", F.struct(*split.columns))
            )
            df = restored_df.select(*df.columns, "_values.*")
        return df


def decompose(df: DataFrame, structure: Structure) -> Decomposition:
    """Extract each determinant's dependent columns into a table keyed by that determinant.

    Processing determinants from coarsest to finest leaves no transitive dependency in any table. Rows that violate
    a dependency keep their original values in an exceptions table, so the decomposition is lossless on dirty data.
    """
    core_columns, splits = list(df.columns), []
    for determinant, dependents in structure.determinants.items():
        extracted_columns = tuple(
            name
            for name in dependents
            if name in core_columns and name not in structure.key
        )
        if extracted_columns and set(determinant) <= set(core_columns):
            splits.append(
                _split_table(df, structure.key, determinant, extracted_columns)
            )
            core_columns = [
                name for name in core_columns if name not in extracted_columns
            ]
    return Decomposition(structure.key, df.select(*core_columns), splits)


def _split_table(
    df: DataFrame, key: Columns, determinant: Columns, dependents: Columns
) -> Split:
    values = F.struct(*dependents)
    counts_df = df.groupBy(*determinant, values.alias("_usual")).count()
    mode_lookup = LookupTable(
        keep_first(counts_df, determinant, [-F.col("count"), "_usual"]).drop("count")
    )
    joined_df = mode_lookup.join(
        df.select(*dict.fromkeys(key + determinant + dependents)), determinant
    )
    exceptions_df = joined_df.filter(values != F.col("_usual")).select(
        *key, *dependents
    )
    return Split(
        determinant,
        dependents,
        mode_lookup.frame.select(*determinant, "_usual.*"),
        exceptions_df,
    )
