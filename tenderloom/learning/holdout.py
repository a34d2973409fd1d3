"""Deterministic train/test split for contracts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_held_out() -> Column:
    """Return true for contracts whose id ends in 0 or 5, a 20% holdout that stays stable as the data grows."""
    return F.substring("idcontrato", -1, 1).isin("0", "5")
