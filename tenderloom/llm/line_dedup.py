"""Line-level deduplication across documents, for boilerplate such as menus, licences and copied passages.

Lines are exploded, normalised and hashed, then distinct documents are counted per hash. Only hashes and positions are
shuffled. Counts use map-side aggregation and the join back is salted, so a line that occurs in every document does not
cause skew. Each text is then reassembled from its remaining line positions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.llm.columns import (
    ascii_lower,
    carried,
    stash_columns,
    text_or_empty,
    restore_columns,
    with_columns_evaluated_once,
)
from tenderloom.operators.lookup import lookup
from tenderloom.storage.scratch import stage

_WHITESPACE = " \t\n\v\f\r"
# Use two hashes, since a single 64-bit hash would have thousands of collisions across a trillion lines.
_LINE_KEY = ["hash_a", "hash_b"]
# The text hash distinguishes rows with the same id.
_TEXT_KEY = ["doc_id", "text_hash"]


def dedup_lines(
    docs: DataFrame,
    min_documents: int = 2,
    min_length: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Add `kept_text` (the deduplicated text), `n_lines` (the original line count) and `n_dropped`.

    Lines are split on LF and compared after trimming ASCII whitespace and lowercasing A-Z. If a line has at least
    `min_length` code points and occurs in at least `min_documents` documents, all its occurrences are dropped. With
    `keep_first`, it is kept in the document with the smallest `doc_id` that contains it. Retained lines are unchanged.

    Null or empty text counts as one empty line, and dropping every line leaves an empty string. Rows with the same id
    count as one document towards `min_documents`. Rows with a null id count as one document that sorts last.
    """
    input_df = stash_columns(docs, "doc_id", "text").withColumn(
        "text_hash", F.xxhash64("text")
    )
    lines_df = stage(_hash_lines(input_df, min_length))
    docs_by_line = lines_df.select(*_LINE_KEY, "doc_id").distinct().groupBy(*_LINE_KEY)
    doc_counts_df = docs_by_line.agg(
        F.count("*").alias("documents"), F.min("doc_id").alias("first_id")
    )
    duplicate_keys_df = doc_counts_df.filter(F.col("documents") >= min_documents).drop(
        "documents"
    )
    lines_to_drop_df = lookup(
        lines_df,
        duplicate_keys_df,
        _LINE_KEY,
        "inner",
        spread_by=[*_TEXT_KEY, "position"],
    )
    if keep_first:
        lines_to_drop_df = lines_to_drop_df.filter(
            ~F.col("doc_id").eqNullSafe(F.col("first_id"))
        )
    drop_positions_df = lines_to_drop_df.groupBy(*_TEXT_KEY).agg(
        F.collect_set("position").alias("dropped")
    )
    # Pass only one copy of the text column through the join, since it may be shuffled.
    stashed_text = F.col(
        carried(docs)[[name.lower() for name in docs.columns].index("text")]
    )
    joined_df = lookup(input_df.drop("text"), drop_positions_df, _TEXT_KEY).withColumn(
        "text", stashed_text
    )
    return restore_columns(
        _reassemble_text(joined_df), docs, ["kept_text", "n_lines", "n_dropped"]
    )


def _hash_lines(df: DataFrame, min_length: int) -> DataFrame:
    lines_df = df.select(
        *_TEXT_KEY,
        F.posexplode(F.split(text_or_empty("text"), "\n")).alias("position", "line")
    )
    normalised_df = with_columns_evaluated_once(
        lines_df, key=ascii_lower(F.btrim("line", F.lit(_WHITESPACE)))
    ).filter(F.length("key") >= min_length)
    hash_cols = (F.xxhash64(F.lit(name), "key").alias(name) for name in _LINE_KEY)
    return normalised_df.select(*_TEXT_KEY, "position", *hash_cols)


def _reassemble_text(df: DataFrame) -> DataFrame:
    lines = F.col("lines")
    is_unchanged = F.isnull("dropped")
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "dropped"
    )
    rebuilt_text = F.concat_ws(
        "\n",
        F.transform(F.sort_array(retained_positions), lambda position: lines[position]),
    )
    return with_columns_evaluated_once(
        df, lines=F.split(text_or_empty("text"), "\n")
    ).withColumns(
        {
            "kept_text": F.when(is_unchanged, text_or_empty("text")).otherwise(
                rebuilt_text
            ),
            "n_lines": F.size(lines).cast("bigint"),
            "n_dropped": F.when(is_unchanged, 0)
            .otherwise(F.size("dropped"))
            .cast("bigint"),
        }
    )
