"""Quarantine rows that are not valid contract records, such as fragments of a split record."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.text import concat_matching_labels, null_to_blank
from tenderloom.functions.values import is_contract_id
from tenderloom.storage.store import Store


class ValidationResult(NamedTuple):
    """Accepted and quarantined rows.

    Every input row appears in exactly one of the two. Quarantined rows keep all their columns and add `reasons`.
    """

    accepted: DataFrame
    quarantined: DataFrame


def default_quarantine_rules() -> dict[str, Column]:
    """Return rules that detect record fragments: a tail has text in the id column, and a head is missing the flag."""
    has_id = null_to_blank("idcontrato") != ""
    return {
        "missing_id": ~has_id,
        "bad_id": has_id & ~is_contract_id("idcontrato"),
        "missing_flag": null_to_blank("procedimentocentralizado") == "",
    }


def screen(
    rows: DataFrame, rules: Mapping[str, Column] | None = None
) -> ValidationResult:
    """Split rows into accepted and quarantined. `rules` maps each quarantine reason to its failure condition."""
    flagged = rows.withColumn(
        "reasons",
        concat_matching_labels(default_quarantine_rules() if rules is None else rules),
    )
    is_valid = F.col("reasons") == ""
    return ValidationResult(
        flagged.filter(is_valid).drop("reasons"), flagged.filter(~is_valid)
    )


def store_screened(rows: DataFrame, store: Store) -> None:
    """Write valid rows to the `accepted` table and invalid rows, with their reasons, to `quarantined`."""
    store.commit(screen(rows)._asdict())
