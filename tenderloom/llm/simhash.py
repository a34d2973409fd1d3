"""Near-duplicate detection by SimHash (Charikar, STOC 2002; Manku et al., WWW 2007).

Texts are reduced to 64-bit fingerprints in one pass. An aggregation deduplicates the fingerprints, so later stages
process one row regardless of the number of copies. `hamming_join` builds edges between the distinct fingerprints, and
each connected component is a group. Grouping never shuffles the text or collects the data on a single node.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tenderloom.llm.batches import make_batch_udf, to_bytes_list
from tenderloom.llm.columns import (
    append_struct_fields,
    carried,
    stash_columns,
    restore_columns,
)
from tenderloom.llm.hamming_join import find_spanning_edges
from tenderloom.operators.components import find_component_leaders
from tenderloom.operators.first_rows import keep_first
from tenderloom.operators.lookup import LookupTable, lookup
from tenderloom.storage.scratch import stage, stage_with_metrics

_HASH_SEED = 42
_HASH_CHUNK_SIZE = 65_535
# The text hash distinguishes rows that share an id.
_TEXT_KEY = ["doc_id", "text_hash"]


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add `fingerprint`, the text's SimHash as a signed 64-bit integer.

    The text is split on ASCII whitespace, with A to Z lowercased. Each shingle of `shingle_words` consecutive words is
    joined by spaces and hashed with XXH64 (seed 42); a shorter text forms a single shingle. A fingerprint bit is set if
    it is set in more than half of the hashes, including duplicates. Null texts and texts without words yield 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1.")

    def compute_fingerprints(texts: pa.Array) -> tuple[list[int]]:
        return (
            [_compute_simhash(text, shingle_words) for text in to_bytes_list(texts)],
        )

    return append_struct_fields(
        docs,
        ["text"],
        make_batch_udf(docs.sparkSession, compute_fingerprints, "fingerprint bigint")(
            "text"
        ),
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    segment_bits: int = 2,
) -> DataFrame:
    """Return only the `doc_id`, `fingerprint`, `component_id` and `group_size` of each row.

    Fingerprints within Hamming distance `max_distance` are connected, with no special handling of 0, and each connected
    component is a group. `component_id` is the smallest `doc_id` in the group, or null if all of its ids are null.
    """
    groups = _assign_groups(docs, shingle_words, max_distance, segment_bits)
    return groups.select("doc_id", "fingerprint", "component_id", "group_size")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    segment_bits: int = 2,
) -> DataFrame:
    """Keep the row with the smallest `doc_id` (nulls last) in each group from `find_near_duplicate_groups`.

    Rows are returned unchanged. Ties on that id are broken by row content, and only one of any identical rows is kept.
    """
    members = _assign_groups(docs, shingle_words, max_distance, segment_bits).filter(
        F.col("group_size") > 1
    )
    has_min_id = F.col("doc_id").eqNullSafe(F.col("component_id"))
    tied_groups = LookupTable(
        members.filter(has_min_id).groupBy("group").count().filter(F.col("count") > 1)
    )
    dropped_or_tied = tied_groups.join(members, ["group"]).filter(
        ~has_min_id | F.isnotnull("count")
    )
    keyed_docs = (
        stash_columns(docs, "doc_id", "text")
        .withColumn("text_hash", F.xxhash64("text"))
        .drop("text")
    )
    deduplicated = lookup(
        keyed_docs,
        dropped_or_tied.select(*_TEXT_KEY).distinct(),
        _TEXT_KEY,
        "left_anti",
    )
    if tied_groups.row_count:
        tied_rows = lookup(
            keyed_docs,
            dropped_or_tied.filter(has_min_id).select(*_TEXT_KEY, "group").distinct(),
            _TEXT_KEY,
            "inner",
        )
        tiebreaker = F.struct(*carried(docs)).cast("string")
        deduplicated = deduplicated.unionByName(
            keep_first(tied_rows, ["group"], [tiebreaker]).drop("group")
        )
    return restore_columns(deduplicated, docs)


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, segment_bits: int
) -> DataFrame:
    """Return each row's keys, without the text, and its `group`, identified by one of the group's fingerprints."""
    keyed_docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    fingerprinted = stage(with_fingerprints(keyed_docs, shingle_words).drop("text"))
    distinct_fingerprints = fingerprinted.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    nodes, metrics = stage_with_metrics(distinct_fingerprints, rows=F.count("*"))
    leaders = find_component_leaders(
        stage(
            find_spanning_edges(
                nodes, metrics["rows"], max_distance, segment_bits
            ).distinct()
        )
    )

    with_leaders = leaders.join(
        nodes.withColumn("node", F.col("fingerprint")), ["node"]
    )
    duplicates = with_leaders.filter(
        F.isnotnull("leader") | (F.col("copies") > 1)
    ).withColumn("group", F.coalesce("leader", "node"))
    group_stats = duplicates.groupBy("group").agg(
        F.min("first_id").alias("component_id"), F.sum("copies").alias("group_size")
    )
    grouped = lookup(
        fingerprinted,
        lookup(duplicates.select("fingerprint", "group"), group_stats, ["group"]),
        ["fingerprint"],
    )
    singleton_defaults = {
        "group": F.col("fingerprint"),
        "component_id": F.col("doc_id"),
        "group_size": F.lit(1),
    }
    return grouped.withColumns(
        {name: F.coalesce(name, value) for name, value in singleton_defaults.items()}
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[shift:] for shift in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_CHUNK_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_CHUNK_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )
