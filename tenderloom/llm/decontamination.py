"""Detection and removal of benchmark contamination in training text.

Every window (n-gram) of normalised benchmark words is added to a broadcast hash index. Tasks scan each document with
a rolling hash and verify hash matches against the actual words, so collisions never cause false positives. The corpus
is not shuffled. The index size is estimated first: if it exceeds the limit, the index is split into shards that fit,
and the corpus is scanned once per shard.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tenderloom.llm.batches import (
    make_batch_udf,
    broadcast,
    to_bytes_list,
    lengths_to_offsets,
    concat_ranges,
    segmented_sum,
)
from tenderloom.llm.columns import (
    append_struct_fields,
    ascii_lower,
    stash_columns,
    text_or_empty,
    restore_columns,
    with_columns_evaluated_once,
)
from tenderloom.operators.ordering import add_running_total
from tenderloom.storage.scratch import stage, stage_with_metrics

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The same tokenisation rule for UTF-8 bytes: lowercase ASCII letters and map word separators to spaces.
_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

_WINDOWS_PER_PASSAGE = 1000
_BYTES_PER_WINDOW = 40
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_RESULT_SCHEMA = (
    f"n_words bigint, n_hit bigint, hit_spans {_SPANS_TYPE}, item_ids array<string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    max_index_bytes: int = 64 << 20,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `hit_spans`, `item_ids` and `contaminated`, given a `benchmark` of `item_id` and `text`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. An item's windows
    are its n-grams of `window_words` words; a shorter item is one window, and an item without words has none. A
    document word is a hit if any matching window covers it. `hit_spans` are the maximal runs of hits, as zero-based
    word indices with an exclusive `end`. `item_ids` lists the matching items' ids as sorted, distinct strings.

    Null text has no words. An item with a null id produces hits but is not listed. Document ids are not used.
    No broadcast exceeds `max_index_bytes` by more than a thousand windows.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1.")
    empty_results = {
        "hit_spans": F.array().cast(_SPANS_TYPE),
        "item_ids": F.array().cast("array<string>"),
    }
    working_df = stash_columns(docs, "text").withColumns(empty_results)
    for shard_idx, shard_df in enumerate(
        _shard_benchmark(benchmark, window_words, max_index_bytes)
    ):
        # Materialise the results between passes so that no task holds two shards in memory.
        working_df = _scan_documents(
            stage(working_df) if shard_idx else working_df,
            WindowIndex(shard_df.toArrow()),
        )
    flagged_df = working_df.withColumn("contaminated", F.col("n_hit") > 0)
    return restore_columns(
        flagged_df, docs, ["n_words", "n_hit", "hit_spans", "item_ids", "contaminated"]
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows of `docs` flagged by `find_contamination`, leaving the rest unchanged."""
    flagged_df = find_contamination(stash_columns(docs, "text"), benchmark, **options)
    return restore_columns(flagged_df.filter(~F.col("contaminated")), docs)


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Run `find_contamination` and add `clean_text`: the text with each hit span replaced by a newline."""
    flagged_df = find_contamination(docs, benchmark, **options)
    remove_spans_udf = make_batch_udf(docs.sparkSession, _remove_spans, "utf8 binary")
    is_contaminated = F.col("contaminated")
    remaining_text = remove_spans_udf(
        F.when(is_contaminated, F.col("text")), "hit_spans"
    )["utf8"].cast("string")
    clean_text = (
        F.when(is_contaminated, remaining_text)
        .otherwise(F.col("text"))
        .alias("clean_text")
    )
    return append_struct_fields(
        flagged_df, ["text", "hit_spans", "contaminated"], F.struct(clean_text)
    )


class WindowIndex:
    """A hash index of benchmark windows, stored in flat arrays: sorted hashes with an occupancy table as a prefilter.

    Identical windows are deduplicated into one entry with a posting list of passages. A prompt shared by thousands of
    items, or a phrase repeated within one item, is therefore verified only once per occurrence.
    """

    def __init__(self, passages: pa.Table) -> None:
        words, offsets = _split_words(passages["passage"].combine_chunks())
        window_sizes = passages["window_words"].to_numpy()
        window_counts = np.diff(offsets) - window_sizes + 1
        window_starts = concat_ranges(offsets[:-1], window_counts)
        lengths = np.repeat(window_sizes, window_counts)
        self._sizes = set(window_sizes.tolist())
        hashes = np.zeros(len(lengths), np.uint64)
        for length, rolling_hashes in _hash_windows(words, self._sizes):
            hashes[lengths == length] = rolling_hashes[window_starts[lengths == length]]

        order = np.argsort(hashes)
        word_starts = lengths_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words)) + 1
        ).astype(np.uint32)
        hashes, text = hashes[order], b" ".join(words)
        starts = word_starts[window_starts][order]
        ends = word_starts[window_starts + lengths][order] - 1
        is_new = np.ones(len(hashes), bool)
        for i in np.flatnonzero(hashes[:-1] == hashes[1:]):
            is_new[i + 1] = (
                text[starts[i] : ends[i]] != text[starts[i + 1] : ends[i + 1]]
            )
        self._hashes = hashes[is_new]
        self._start = starts[is_new]
        self._end = ends[is_new]
        self._text = text
        self._passage_offsets = np.flatnonzero(np.append(is_new, True)).astype(np.int32)
        self._passage = np.repeat(
            np.arange(len(window_counts), dtype=np.int32), window_counts
        )[order]
        self._item_ids = passages["item_id"].to_pylist()
        slot_bits = (8 * len(hashes) + 1).bit_length()
        self._slot_shift = np.uint64(64 - slot_bits)
        self._used = np.zeros(1 << slot_bits, bool)
        self._used[hashes >> self._slot_shift] = True

    def occurrences(
        self, words: list[bytes], offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, start word, exclusive end word, entry id) for each verified match in a batch of texts."""
        for length, rolling_hashes in _hash_windows(words, self._sizes):
            starts = np.flatnonzero(
                self._used[(rolling_hashes >> self._slot_shift).view(np.int64)]
            )
            low, high = (
                np.searchsorted(self._hashes, rolling_hashes[starts], side)
                for side in ("left", "right")
            )
            starts, entry_ids = np.repeat(starts, high - low), concat_ranges(
                low, high - low
            )
            text_indices = np.searchsorted(offsets, starts, "right") - 1
            candidates = np.column_stack(
                (
                    text_indices,
                    starts,
                    self._start[entry_ids],
                    self._end[entry_ids],
                    entry_ids,
                )
            )
            for text_idx, start, byte_start, byte_end, entry_id in candidates[
                starts + length <= offsets[text_indices + 1]
            ].tolist():
                if (
                    b" ".join(words[start : start + length])
                    == self._text[byte_start:byte_end]
                ):
                    yield text_idx, start, start + length, entry_id

    def items_with(self, entries: set[int]) -> set[str]:
        """Return the ids of the benchmark items that contain any of the given entries."""
        entry_ids = np.fromiter(entries, np.int64, len(entries))
        starts = self._passage_offsets[entry_ids]
        ends = self._passage_offsets[entry_ids + 1]
        return {
            self._item_ids[passage]
            for passage in self._passage[concat_ranges(starts, ends - starts)].tolist()
        } - {None}


def _shard_benchmark(
    benchmark: DataFrame, window_words: int, max_bytes: int
) -> list[DataFrame]:
    """Split items into overlapping passages of normalised words, sharded so each `WindowIndex` fits the limit."""
    words = F.regexp_extract_all(
        ascii_lower(text_or_empty("text")), F.lit(_WORD_PATTERN), 0
    )
    items_df = with_columns_evaluated_once(
        benchmark.select("item_id", "text"), words=words
    ).filter(F.size("words") > 0)
    window_size = F.least(F.size("words"), F.lit(window_words))
    start = F.explode(
        F.sequence(
            F.lit(1), F.size("words") - window_size + 1, F.lit(_WINDOWS_PER_PASSAGE)
        )
    )
    passage = F.slice("words", "start", window_size + (_WINDOWS_PER_PASSAGE - 1))
    passages_df = items_df.withColumn("start", start).select(
        F.col("item_id").cast("string"),
        window_size.alias("window_words"),
        F.concat_ws(" ", passage).alias("passage"),
        (F.size(passage) - window_size + 1).alias("windows"),
    )
    index_bytes = (
        F.octet_length(F.concat_ws(" ", "item_id", "passage"))
        + F.col("windows") * _BYTES_PER_WINDOW
    )
    passages_df, metrics = stage_with_metrics(passages_df, bytes=F.sum(index_bytes))
    if (metrics["bytes"] or 0) <= max_bytes:
        return [passages_df]
    cumulative_df = stage(
        add_running_total(
            passages_df.withColumn("order", F.xxhash64("*")), ["order"], index_bytes
        )
    )
    shard_idx = F.floor(F.col("weight_before") / max_bytes)
    return [
        cumulative_df.filter(shard_idx == i)
        for i in range(-(-metrics["bytes"] // max_bytes))
    ]


def _scan_documents(df: DataFrame, windows: WindowIndex) -> DataFrame:
    spark = df.sparkSession
    broadcast_index = broadcast(spark, windows)
    scan_udf = make_batch_udf(
        spark, lambda *columns: _scan(*columns, broadcast_index.value), _RESULT_SCHEMA
    )
    return append_struct_fields(
        df, ["text", "hit_spans", "item_ids"], scan_udf("text", "hit_spans", "item_ids")
    )


def _scan(
    texts: pa.Array,
    previous_spans: pa.Array,
    previous_item_ids: pa.Array,
    windows: WindowIndex,
) -> tuple:
    """Scan texts against one shard and merge the results with those of previous shards."""
    words, offsets = _split_words(texts)
    # Pad each text with one non-hit position so that spans cannot cross text boundaries.
    padded_offsets = offsets + np.arange(len(offsets))
    hit_mask = np.zeros(padded_offsets[-1], bool)
    item_ids = [set(ids) for ids in previous_item_ids.to_pylist()]
    for text_offset, spans in zip(
        padded_offsets.tolist(), previous_spans.to_pylist(), strict=False
    ):
        for span in spans:
            hit_mask[text_offset + span["start"] : text_offset + span["end"]] = True
    entries_by_text = defaultdict(set)
    for text_idx, start, end, entry_id in windows.occurrences(words, offsets):
        hit_mask[start + text_idx : end + text_idx] = True
        entries_by_text[text_idx].add(entry_id)
    for text_idx, entry_ids in entries_by_text.items():
        item_ids[text_idx] |= windows.items_with(entry_ids)

    start, end = np.flatnonzero(np.diff(hit_mask, prepend=False)).reshape(-1, 2).T
    span_offsets = np.searchsorted(start, padded_offsets)
    text_offset = np.repeat(padded_offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [start - text_offset, end - text_offset], ["start", "end"]
    )
    spans = pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans)
    return (
        np.diff(offsets),
        segmented_sum(hit_mask, padded_offsets),
        spans,
        [sorted(ids) for ids in item_ids],
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> tuple[list[bytes]]:
    clean_texts = []
    for text, text_spans in zip(to_bytes_list(texts), spans.to_pylist(), strict=True):
        in_word = np.frombuffer(text.translate(_NORMALISATION_TABLE), np.uint8) != ord(
            " "
        )
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        bounds = [
            0,
            *chain.from_iterable(
                (starts[span["start"]], ends[span["end"] - 1]) for span in text_spans
            ),
            len(text),
        ]
        clean_texts.append(
            b"\n".join(
                text[start:end]
                for start, end in zip(bounds[::2], bounds[1::2], strict=True)
            )
        )
    return (clean_texts,)


def _split_words(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Return a flat list of the normalised words of all texts, and each text's offset into it."""
    words_per_text = [
        text.translate(_NORMALISATION_TABLE).split() for text in to_bytes_list(texts)
    ]
    return list(chain.from_iterable(words_per_text)), lengths_to_offsets(
        [len(words) for words in words_per_text]
    )


def _hash_windows(
    words: list[bytes], window_sizes: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window size with the rolling hashes of all windows of that size, indexed by start word."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    rolling_hashes = np.ones(len(words) + 1, np.uint64)
    for size in range(1, max(window_sizes, default=0) + 1):
        rolling_hashes = (
            rolling_hashes[:-1] * _HASH_MULTIPLIER + word_hashes[size - 1 :]
        )
        if size in window_sizes:
            yield size, rolling_hashes
