"""Exact Jaccard similarity self-join that avoids comparing all pairs.

Identical sets are deduplicated first and expanded back to rows at the end. With tokens sorted by ascending frequency,
similar sets must share two tokens in their prefixes (Wang, Li and Feng, SIGMOD 2012). Sets of similar size are
therefore joined only on pairs of prefix tokens, and a match is kept only for the first shared pair. A positional
filter (Xiao et al., WWW 2008) and a 128-bit bitmap filter (Sandes, Teodoro and Melo, 2017) prune most false positives,
and the remaining candidates are verified in full. There are no false negatives.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderloom.operators.lookup import LookupTable, lookup, salted_join
from tenderloom.session import estimate_task_count
from tenderloom.storage.scratch import stage, stage_with_metrics

# Larger sets would generate too many token pairs, so they are joined on single tokens instead.
_MAX_PAIRED_SIZE = 100
_FINGERPRINT_WORDS = range(2)
# Join cost is quadratic in the sets per signature, so salt at a much lower threshold than for an ordinary join key.
_SETS_PER_SALT = 1000
_SALTS_PER_CORE = 8


def find_similar_pairs(
    df: DataFrame, threshold: Fraction, block: str | None = None
) -> DataFrame:
    """Return each pair of rows with similar `tokens` once, as structs `one` and `other` with their `similarity`.

    Tokens must be distinct within a row. If `block` is set, only rows with the same blocking key value are paired.
    """
    set_key = [
        (F.col(block) if block else F.lit(0)).alias("block"),
        F.sort_array("tokens").alias("tokens"),
    ]
    non_empty_df = df.filter(F.size("tokens") > 0)
    rows_df = stage(
        non_empty_df.select(
            F.monotonically_increasing_id().alias("row_id"),
            F.struct("*").alias("row"),
            *set_key,
        )
    )
    distinct_sets = LookupTable(
        rows_df.groupBy("block", "tokens").agg(
            F.min("row_id").alias("id"), F.count("*").alias("rows")
        )
    )
    rows_by_set = LookupTable(
        distinct_sets.join(rows_df, ["block", "tokens"], spread_by=["row_id"]).select(
            "id", "row_id", "row"
        )
    )

    self_pairs_df = distinct_sets.frame.filter(F.col("rows") > 1).select(
        "id", "id", F.lit(1.0)
    )
    set_pairs_df = stage(
        _find_similar_sets(distinct_sets, threshold).union(self_pairs_df)
    )
    # One pair of sets can fan out to many row pairs, so repartition after expanding the first side.
    expanded_df = _join_pair_side(
        set_pairs_df, rows_by_set, "one", "other_id"
    ).repartition("one_row_id")
    row_pairs_df = _join_pair_side(
        expanded_df, rows_by_set, "other", "one_row_id"
    ).filter("one_id <> other_id OR one_row_id < other_row_id")
    return row_pairs_df.select(
        F.col("one_row").alias("one"), F.col("other_row").alias("other"), "similarity"
    )


def generate_candidate_pairs(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return unique candidate pairs (`one_id`, `other_id`) from distinct sets with `id`, `block` and `tokens`."""
    spark = sets_df.sparkSession
    size = F.col("size")
    prefix_size = F.size("rarest").cast("bigint")
    is_large = size > _MAX_PAIRED_SIZE
    min_match_size = _ceil_times(size, threshold)
    signature_count = F.sum(
        F.when(min_match_size <= _MAX_PAIRED_SIZE, prefix_size * prefix_size).otherwise(
            2 * prefix_size
        )
    )
    sketches_df, metrics = stage_with_metrics(
        _build_set_sketches(sets_df, threshold),
        sets=F.count("*"),
        signatures=signature_count,
    )
    # Each sketch is small but explodes into dozens of signatures, so size partitions by signature count.
    num_partitions = estimate_task_count(spark, metrics["signatures"] or 0)
    sketches_df = sketches_df.repartition(num_partitions, "id")
    # The smaller set must share a larger fraction of its tokens, so a shorter prefix is enough.
    short_prefix = F.slice("rarest", 1, _prefix_length(2 * threshold / (1 + threshold)))
    smaller_df = sketches_df.withColumns(
        {"rarest": short_prefix, "band": _size_band(size)}
    )
    larger_df = sketches_df.withColumn(
        "band", F.explode(F.sequence(_size_band(min_match_size), _size_band(size)))
    )
    smaller_signatures_df = _generate_signatures(
        smaller_df, "one", singles=is_large, pairs=~is_large
    )
    larger_signatures_df = _generate_signatures(
        larger_df, "other", singles=is_large, pairs=min_match_size <= _MAX_PAIRED_SIZE
    )

    total_size = F.col("one_size") + F.col("other_size")
    is_ordered = F.expr(
        "one_size < other_size OR (one_size = other_size AND one_id < other_id)"
    )
    passes_positional_filter = F.least("one_reach", "other_reach") >= _ceil_times(
        total_size, threshold / (1 + threshold)
    )
    # Each token in only one set flips one bit, so the Hamming distance is a lower bound on the symmetric difference.
    hamming_distance = sum(
        F.expr(f"bit_count(one_bits_{word} ^ other_bits_{word})")
        for word in _FINGERPRINT_WORDS
    )
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    passes_bitmap_filter = (
        hamming_distance * max_diff_ratio.denominator
        <= total_size * max_diff_ratio.numerator
    )
    is_first_match = ~F.arrays_overlap("one_passed", "other_passed")

    def repartition_and_join(
        left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
    ) -> DataFrame:
        return left.repartition(num_partitions, *keys).join(
            right.repartition(num_partitions, *keys), list(keys), how
        )

    # Each salt replicates a signature's smaller sets. Cap the number of salts to avoid quadratic replication.
    sets_per_salt = max(
        _SETS_PER_SALT,
        metrics["sets"] // (_SALTS_PER_CORE * spark.sparkContext.defaultParallelism),
    )
    joined_df = salted_join(
        larger_signatures_df,
        smaller_signatures_df,
        ["signature"],
        "inner",
        sets_per_salt,
        spread_by=["other_id"],
        join=repartition_and_join,
    )
    return joined_df.filter(
        is_ordered & passes_positional_filter & passes_bitmap_filter & is_first_match
    ).select("one_id", "other_id")


def _find_similar_sets(distinct_sets: LookupTable, threshold: Fraction) -> DataFrame:
    # Stage the candidates: a shuffle lookup reads its input twice, which would recompute the signature join.
    candidates_df = stage(generate_candidate_pairs(distinct_sets.frame, threshold))
    pairs_df = _join_pair_side(
        _join_pair_side(candidates_df, distinct_sets, "one", "other_id"),
        distinct_sets,
        "other",
        "one_id",
    )
    overlap = F.size(F.array_intersect("one_tokens", "other_tokens"))
    total_size = F.size("one_tokens") + F.size("other_tokens")
    is_similar = F.equal_null("one_block", "other_block") & (
        overlap >= _ceil_times(total_size, threshold / (1 + threshold))
    )
    return pairs_df.filter(is_similar).select(
        "one_id", "other_id", (overlap / (total_size - overlap)).alias("similarity")
    )


def _join_pair_side(
    pairs: DataFrame, table: LookupTable, side: str, spread_by: str
) -> DataFrame:
    """Join `table` on the set ID of one side of each pair, prefixing the added columns with `side`."""
    joined_df = table.join(
        pairs.withColumn("id", F.col(f"{side}_id")), ["id"], "inner", [spread_by]
    )
    side_cols = (
        F.col(name).alias(f"{side}_{name}")
        for name in table.frame.columns
        if name != "id"
    )
    return joined_df.select(*pairs.columns, *side_cols)


def _build_set_sketches(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Build a sketch per set: `id`, `size`, prefix token hashes sorted by frequency (`rarest`) and fingerprint words."""
    token_count = sets_df.agg(F.sum(F.size("tokens"))).first()[0] or 0
    partitioned_df = sets_df.repartition(
        estimate_task_count(sets_df.sparkSession, token_count), "id"
    )
    tokens_df = partitioned_df.select(
        "id", F.xxhash64("block").alias("block"), F.explode("tokens").alias("text")
    )
    tokens_df = tokens_df.select(
        "id", "block", F.xxhash64("block", "text").alias("token")
    )
    frequencies_df = lookup(
        tokens_df,
        tokens_df.groupBy("token").count().filter(F.col("count") > 1),
        ["token"],
    )
    # The low seven bits of a token's hash select the fingerprint bit to flip.
    fingerprint = (
        F.expr(f"bit_xor(if((token >> 6) & 1 = {word}, 1L << (token & 63), 0))").alias(
            f"bits_{word}"
        )
        for word in _FINGERPRINT_WORDS
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("count", "token")))["token"]
    sketches_df = frequencies_df.groupBy("id", "block").agg(
        F.count("*").alias("size"), sorted_tokens.alias("rarest"), *fingerprint
    )
    # Append the block hash as an extra token common to the block, so single-token sets still have a pair to match on.
    prefix = F.slice(
        F.array_append("rarest", F.col("block")), 1, _prefix_length(threshold)
    )
    return sketches_df.withColumn("rarest", prefix).drop("block")


def _generate_signatures(
    sketches_df: DataFrame, side: str, singles: Column, pairs: Column
) -> DataFrame:
    """Generate one signature row per pair of prefix tokens. A single token is represented as a pair with itself.

    `passed` holds the other tokens before the second. If the matched set has none of them, overlap is at most `reach`.
    """
    first_tokens_df = sketches_df.withColumn(
        "first", F.explode(F.sequence(F.lit(0), F.size("rarest") - 1))
    )
    first_pos = F.col("first")
    second_pos = F.col("second")
    prefix = F.col("rarest")
    second_positions = F.sequence(
        first_pos, F.when(pairs, F.size(prefix) - 1).otherwise(first_pos)
    )
    side_cols = (
        F.col(name).alias(f"{side}_{name}")
        for name in sketches_df.columns
        if name not in ("rarest", "band")
    )
    token_pairs_df = first_tokens_df.withColumn(
        "second", F.explode(second_positions)
    ).filter(singles | (second_pos > first_pos))
    return token_pairs_df.select(
        F.xxhash64("band", prefix[first_pos], prefix[second_pos]).alias("signature"),
        F.array_remove(F.slice(prefix, 1, second_pos), prefix[first_pos]).alias(
            f"{side}_passed"
        ),
        (F.col("size") - second_pos + (second_pos > first_pos).cast("int")).alias(
            f"{side}_reach"
        ),
        *side_cols,
    )


def _size_band(size: Column) -> Column:
    return F.floor(F.log2(size))


def _prefix_length(overlap_fraction: Fraction) -> Column:
    """Return the prefix length that guarantees two shared tokens if a set shares `overlap_fraction` of its tokens."""
    size = F.col("size")
    return (size - _ceil_times(size, overlap_fraction) + 2).cast("int")


def _ceil_times(value: Column, fraction: Fraction) -> Column:
    """Compute `ceil(value * fraction)` in integer arithmetic, so rounding cannot drop pairs exactly at the threshold."""
    scaled = value * fraction.numerator + (fraction.denominator - 1)
    return F.call_function("div", scaled, F.lit(fraction.denominator))
