"""Split delimited files that are too large for a single task.

Quoted fields may contain line breaks, so a task that starts mid-file cannot know whether it is inside one. Lines are
therefore grouped into blocks, and each block is scanned twice: once assuming it starts outside quotes and once inside.
The actual quote state and record offset of each block are then derived from these small summaries alone.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderloom.functions.encoding import LATIN_1, is_utf8
from tenderloom.functions.records import Dialect
from tenderloom.storage.scratch import stage

_LINES_PER_BLOCK_BITS = 12
_BLOCK_KEY = ["file_id", "block"]


def build_record_aligned_chunks(lines_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Group `Folder.lines` into chunks of complete records, with `file_id`, `records_before` and `text`."""
    block = F.struct(
        "split_start", F.shiftright("line_no", _LINES_PER_BLOCK_BITS).alias("block_no")
    )
    content = _concat_bytes(F.concat("line", F.lit("\n")), "line_no")
    blocks_df = stage(
        lines_df.groupBy("file_id", block.alias("block")).agg(content.alias("content"))
    )
    states_df = stage(_resolve_quote_states(_scan_block_quotes(blocks_df, dialect)))

    # Most blocks are already record-aligned. Only blocks that share a quoted field need to be merged.
    standalone_df = blocks_df.join(states_df.filter("stands_alone"), _BLOCK_KEY)
    merged_df = (
        blocks_df.join(states_df.filter("NOT stands_alone"), _BLOCK_KEY)
        .groupBy("file_id", "piece", "file_is_utf8")
        .agg(
            F.min("records_before").alias("records_before"),
            _concat_bytes(F.col("content"), "block").alias("content"),
        )
    )
    text = dialect.decode("content", F.col("file_is_utf8"))
    return merged_df.union(standalone_df.select(*merged_df.columns)).select(
        "file_id", "records_before", text.alias("text")
    )


def _scan_block_quotes(blocks_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Scan each block from both starting states, `outside` and `inside` quotes.

    Each result holds whether the block ends with an `open` quote and how many `records` start in it.
    """

    def summarize_block(text: Column, continued_records: int) -> Column:
        record_count = F.size(dialect.records(text)) - continued_records
        return F.struct(
            dialect.ends_inside_quotes(text).cast("int").alias("open"),
            record_count.alias("records"),
        )

    raw_text = F.decode("content", LATIN_1)
    return blocks_df.select(
        *_BLOCK_KEY,
        is_utf8("content").alias("is_utf8"),
        summarize_block(raw_text, continued_records=0).alias("outside"),
        summarize_block(F.concat(F.lit('"'), raw_text), continued_records=1).alias(
            "inside"
        ),
    )


def _resolve_quote_states(summaries_df: DataFrame) -> DataFrame:
    """Propagate the quote state through the blocks of each file.

    A block whose end state is independent of its start state resets the state; any other preserves or flips it. The
    state after a block is therefore that of the last reset, flipped once for each flipping block since.
    """
    file_window = Window.partitionBy("file_id")
    running_window = file_window.orderBy("block")
    from_outside = F.col("outside.open")
    from_inside = F.col("inside.open")
    flip_count = F.col("flips")
    base_state = F.last(
        F.when(from_outside == from_inside, from_outside - flip_count), ignorenulls=True
    ).over(running_window)
    states_df = (
        summaries_df.withColumn(
            "flips", F.count_if(from_outside > from_inside).over(running_window)
        )
        .withColumn(
            "ends_open", F.pmod(F.coalesce(base_state, F.lit(0)) + flip_count, 2) == 1
        )
        .withColumn(
            "starts_open", F.lag("ends_open", default=False).over(running_window)
        )
    )
    starts_in_quotes = F.col("starts_open")
    record_count = F.when(starts_in_quotes, F.col("inside.records")).otherwise(
        F.col("outside.records")
    )
    return states_df.select(
        *_BLOCK_KEY,
        F.count_if(~starts_in_quotes).over(running_window).alias("piece"),
        (~starts_in_quotes & ~F.col("ends_open")).alias("stands_alone"),
        (F.sum(record_count).over(running_window) - record_count).alias(
            "records_before"
        ),
        F.bool_and("is_utf8").over(file_window).alias("file_is_utf8"),
    )


def _concat_bytes(content: Column, order_by: str) -> Column:
    """Concatenate a group's bytes in order. The cast to string is safe: Spark neither validates nor alters them."""
    parts = F.sort_array(
        F.collect_list(F.struct(order_by, content.cast("string").alias("text")))
    )
    return F.array_join(parts["text"], "").cast("binary")
