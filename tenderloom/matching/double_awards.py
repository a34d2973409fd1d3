"""Detect duplicate awards published under different ids."""

from fractions import Fraction
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.text import words
from tenderloom.operators.first_rows import keep_first, find_duplicate_keys
from tenderloom.operators.similarity import find_similar_pairs
from tenderloom.plans.contracts import select_rows_with_valid_id

_BLOCKING_COLUMNS = ("buyer", "price", "signed_on", "adjudicatarios")


def find_duplicate_publications(
    df: DataFrame, threshold: Fraction = Fraction(3, 5)
) -> DataFrame:
    """Return contract pairs with the same blocking key whose descriptions share at least `threshold` of their words.

    The blocking key is buyer, price, signing date and suppliers. Most keys are unique, which is detected by counting
    their hashes. Those rows still take part in deduplication by id, but their descriptions are never tokenized.
    """
    terms_hash = F.when(
        reduce(and_, map(F.isnotnull, _BLOCKING_COLUMNS)),
        F.xxhash64(*_BLOCKING_COLUMNS),
    )
    hashed_df = select_rows_with_valid_id(
        df, *_BLOCKING_COLUMNS, "objectocontrato"
    ).withColumn("terms_hash", terms_hash)
    counted_df = find_duplicate_keys(hashed_df, ["terms_hash"], "src_ord").join(
        hashed_df, ["terms_hash"]
    )
    has_duplicate_key = F.isnotnull("terms_hash") & F.isnotnull("row_count")
    candidate = F.struct(
        F.struct(*_BLOCKING_COLUMNS).alias("terms"),
        words("objectocontrato").alias("tokens"),
    )
    flagged_df = counted_df.select(
        "idcontrato", "src_ord", F.when(has_duplicate_key, candidate).alias("suspect")
    )
    deduplicated_df = keep_first(flagged_df, ["idcontrato"], ["src_ord"])
    candidates_df = deduplicated_df.filter(F.isnotnull("suspect")).select(
        "idcontrato", "src_ord", "suspect.*"
    )
    left_is_first = F.col("one.src_ord") < F.col("other.src_ord")
    left_id = F.col("one.idcontrato")
    right_id = F.col("other.idcontrato")
    return find_similar_pairs(candidates_df, threshold, block="terms").select(
        F.when(left_is_first, left_id).otherwise(right_id).alias("first_id"),
        F.when(left_is_first, right_id).otherwise(left_id).alias("second_id"),
        "similarity",
    )
