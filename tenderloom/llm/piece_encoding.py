"""SentencePiece encoding with seeded BPE-dropout (Provilkov et al., ACL 2020), and lossless decoding.

Encoding starts from single characters. A priority queue holds every adjacent pair that forms a piece. The best-ranked
pair (leftmost on ties) is popped and merged, and the newly adjacent pairs are enqueued. With dropout, a popped pair
may be skipped instead, based on a hash of the seed, document, position and pair. Tokenisation is therefore
deterministic across runs, retries and partitionings, and varies with the seed.

Texts are split into *segments* wherever no piece spans two adjacent characters. Segments are independent, so each task
vectorises a merge step across the queues of all its short segments. No shuffle is needed.
"""

import heapq
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.llm.batches import (
    Texts,
    make_batch_udf,
    broadcast,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from tenderloom.llm.columns import append_struct_fields
from tenderloom.llm.vocabulary import Vocabulary, utf8_lengths, add_leading_space

_CHUNK_BYTES = 1 << 17
_SLAB_POINTS = 1 << 18
_LONG_SEGMENT = 64
_POSITION_BITS = 32
_PAIR_HASH_BITS = 10
_NO_MERGE = np.iinfo(np.int64).max
_MERGED_SENTINEL = -1


def encode(
    docs: DataFrame, model_path: str | None = None, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `lossless`, which is true if the ids decode back to the original text.

    `model_path` points to a SentencePiece BPE model; see `Vocabulary.load`. Each candidate merge is skipped with
    probability `dropout`: 0 gives the model's standard tokenisation and 1 gives single characters. Use a different
    `seed` for each epoch. Identical texts are only guaranteed the same tokens if they share a `doc_id`; a null id is
    treated like any other value. Null or empty text produces no tokens.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1.")
    spark = docs.sparkSession
    vocabulary = Vocabulary.load(model_path)
    codec_bc = broadcast(spark, (Encoder(vocabulary, dropout), Decoder(vocabulary)))

    def encode_and_verify(
        texts: pa.Array, dropout_keys: pa.Array
    ) -> tuple[pa.Array, pa.Array, pa.Array]:
        encoder, decoder = codec_bc.value
        token_ids = encoder.encode(texts, dropout_keys.to_numpy())
        lossless = pc.equal(
            decoder.decode(token_ids), texts.fill_null("").cast(pa.large_binary())
        )
        return token_ids, token_ids.value_lengths(), lossless

    result_schema = "token_ids array<int>, n_tokens bigint, lossless boolean"
    encode_udf = make_batch_udf(spark, encode_and_verify, result_schema, _CHUNK_BYTES)
    dropout_key = F.xxhash64(F.lit(seed).cast("bigint"), F.col("doc_id").cast("bigint"))
    return append_struct_fields(
        docs, ["doc_id", "text"], encode_udf("text", dropout_key)
    )


def decode(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode `token_ids` into a new `decoded` text column.

    A null or empty list decodes to an empty string. Null, special and out-of-vocabulary ids are skipped, and invalid
    UTF-8 sequences are replaced with U+FFFD.
    """
    spark = df.sparkSession
    decoder_bc = broadcast(spark, Decoder(Vocabulary.load(model_path)))
    decode_udf = make_batch_udf(
        spark,
        lambda token_ids: (decoder_bc.value.decode(token_ids),),
        "utf8 binary",
        _CHUNK_BYTES,
    )
    text = F.make_valid_utf8(
        decode_udf(F.col("token_ids").cast("array<bigint>"))["utf8"].cast("string")
    )
    return append_struct_fields(df, ["token_ids"], F.struct(text.alias("decoded")))


class Encoder:
    """BPE encoder whose merge table assigns a merge id to every split of a piece into two other pieces."""

    def __init__(self, vocabulary: Vocabulary, dropout: float) -> None:
        if not vocabulary.is_merge_type():
            raise ValueError("Merge dropout needs a BPE model.")
        piece_to_id = dict(zip(vocabulary.pieces, vocabulary.ids.tolist(), strict=True))
        merges = [
            (
                piece_to_id[piece[:split]],
                piece_to_id[piece[split:]],
                piece_to_id[piece],
                rank,
                ord(piece[split - 1]),
                ord(piece[split]),
            )
            for piece, rank in zip(
                vocabulary.pieces, vocabulary.ranks().tolist(), strict=True
            )
            for split in range(1, len(piece))
            if piece[:split] in piece_to_id and piece[split:] in piece_to_id
        ]
        left_ids, right_ids, self._merged, rank, left_chars, right_chars = np.array(
            merges
        ).T.copy()
        # Reserve two ids past the vocabulary: one for unknown characters and one for end of text.
        self._unknown = vocabulary.size
        self._text_end = vocabulary.size + 1
        self._id_count = vocabulary.size + 2
        self._pairs = pd.Index(left_ids * self._id_count + right_ids)
        # Looking up a pair with no merge returns -1, which indexes the trailing `_NO_MERGE` entry.
        self._priority = np.append(rank << _POSITION_BITS, _NO_MERGE)
        self._may_join = np.zeros(1 << 2 * _PAIR_HASH_BITS, bool)
        self._may_join[_hash_char_pair(left_chars, right_chars)] = True
        char_to_id = {
            ord(piece): piece_id
            for piece, piece_id in piece_to_id.items()
            if len(piece) == 1
        }
        self._character_id = np.full(max(char_to_id) + 2, self._unknown, np.int32)
        self._character_id[list(char_to_id)] = list(char_to_id.values())
        self._byte_ids = vocabulary.byte_ids
        self._skip_below = round(dropout * 2**32)

    def encode(self, texts: pa.Array, dropout_keys: np.ndarray) -> pa.ListArray:
        """Return the token ids of each text. Each text's 64-bit dropout key determines which merges are skipped."""
        prefixed_texts = add_leading_space(texts)
        code_points = np.insert(prefixed_texts.points, prefixed_texts.offsets[1:], 0)
        offsets = prefixed_texts.offsets + np.arange(len(prefixed_texts) + 1)
        symbols = self._character_id.take(code_points, mode="clip")
        symbols[offsets[1:] - 1] = self._text_end
        segment_offsets = (
            Texts(code_points, offsets)
            .cut(
                ~self._may_join.take(_hash_char_pair(code_points[:-1], code_points[1:]))
            )
            .offsets
        )
        # Each position's key is its text's dropout key plus its offset within the text.
        position_keys = np.repeat(
            dropout_keys - offsets[:-1], np.diff(offsets)
        ) + np.arange(len(code_points))

        block_starts = np.searchsorted(
            segment_offsets, np.arange(0, len(code_points), _SLAB_POINTS)
        )
        for start, end in pairwise(
            np.unique([*block_starts, len(segment_offsets) - 1])
        ):
            block = slice(segment_offsets[start], segment_offsets[end])
            symbols[block] = self._merge(
                symbols[block],
                position_keys[block],
                segment_offsets[start : end + 1] - block.start,
            )
        return self._token_lists(symbols, code_points)

    def _merge(
        self,
        char_ids: np.ndarray,
        position_keys: np.ndarray,
        segment_offsets: np.ndarray,
    ) -> np.ndarray:
        """Apply BPE merges, leaving each piece's id at its first position and `_MERGED_SENTINEL` at the rest."""
        # Append an unmergeable sentinel that follows the last character and, via index -1, precedes the first.
        symbols = np.append(char_ids.astype(np.int64), self._text_end)
        positions = np.arange(len(symbols))
        next_pos, prev_pos = positions + 1, positions - 1
        merge_ids = self._merge_numbers(symbols, np.roll(symbols, -1))
        queue = self._priority[merge_ids] | positions

        for segment_index in np.flatnonzero(np.diff(segment_offsets) > _LONG_SEGMENT):
            segment = slice(
                segment_offsets[segment_index], segment_offsets[segment_index + 1]
            )
            symbols[segment] = self._merge_one_segment(
                symbols[segment].tolist(), position_keys[segment]
            )
            queue[segment] = _NO_MERGE

        active_starts = segment_offsets[:-1]
        while len(active_starts):
            # Finished segments contain only `_NO_MERGE`, so they can be scanned with the preceding active segment.
            best = np.minimum.reduceat(queue, active_starts)
            has_merge = np.flatnonzero(best != _NO_MERGE)
            active_starts = active_starts[has_merge]
            left = best[has_merge] & ((1 << _POSITION_BITS) - 1)
            queue[left] = _NO_MERGE
            left = left[~self._is_skipped(position_keys[left], merge_ids[left])]
            right = next_pos[left]
            successor = next_pos[right]
            symbols[left], symbols[right], queue[right] = (
                self._merged[merge_ids[left]],
                _MERGED_SENTINEL,
                _NO_MERGE,
            )
            next_pos[left], prev_pos[successor] = successor, left
            updated_pos = np.concatenate((left, prev_pos[left[left > 0]]))
            merge_ids[updated_pos] = new_merge_ids = self._merge_numbers(
                symbols[updated_pos], symbols[next_pos[updated_pos]]
            )
            queue[updated_pos] = self._priority[new_merge_ids] | updated_pos
        return symbols[:-1]

    def _merge_one_segment(
        self, symbols: list[int], position_keys: np.ndarray
    ) -> list[int]:
        """Merge one long segment using a heap, since the per-step scan in `_merge` would take quadratic time."""
        n_symbols, heap = len(symbols), []
        next_pos = list(range(1, n_symbols + 1))
        prev_pos = list(range(-1, n_symbols))

        def push_candidate(left: int, right: int) -> None:
            if (
                left >= 0
                and right < n_symbols
                and (pair_key := symbols[left] * self._id_count + symbols[right])
                in self._pairs
            ):
                merge_id = self._pairs.get_loc(pair_key)
                heapq.heappush(
                    heap,
                    (
                        int(self._priority[merge_id]),
                        left,
                        right,
                        symbols[left],
                        symbols[right],
                        merge_id,
                    ),
                )

        for left in range(n_symbols):
            push_candidate(left, left + 1)
        while heap:
            _, left, right, *expected_symbols, merge_id = heapq.heappop(heap)
            if [symbols[left], symbols[right]] != expected_symbols or self._is_skipped(
                position_keys[left : left + 1], merge_id
            )[0]:
                continue
            successor = next_pos[right]
            symbols[left], symbols[right] = (
                int(self._merged[merge_id]),
                _MERGED_SENTINEL,
            )
            next_pos[left], prev_pos[successor] = successor, left
            push_candidate(prev_pos[left], left)
            push_candidate(left, successor)
        return symbols

    def _merge_numbers(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left_ids * self._id_count + right_ids)

    def _is_skipped(
        self, position_keys: np.ndarray, merge_ids: np.ndarray | int
    ) -> np.ndarray:
        return (
            mix64((position_keys + (merge_ids << _POSITION_BITS)).view(np.uint64)) >> 32
            < self._skip_below
        )

    def _token_lists(
        self, symbols: np.ndarray, code_points: np.ndarray
    ) -> pa.ListArray:
        """Collect the remaining symbols into one token list per text, with byte fallback for unknown characters."""
        positions = np.flatnonzero(symbols != _MERGED_SENTINEL)
        tokens = symbols[positions]
        if len(unknown_indices := np.flatnonzero(tokens == self._unknown)):
            unknown_chars = code_points[positions[unknown_indices]]
            token_counts = np.ones(len(tokens), np.int64)
            token_counts[unknown_indices] = utf8_lengths(unknown_chars)
            tokens = np.repeat(tokens, token_counts)
            utf8 = unknown_chars.tobytes().decode("utf-32-le").encode()
            tokens[tokens == self._unknown] = self._byte_ids[
                np.frombuffer(utf8, np.uint8)
            ]
        text_ends = np.flatnonzero(tokens == self._text_end)
        offsets = np.concatenate(([0], text_ends - np.arange(len(text_ends)))).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, np.delete(tokens, text_ends))


class Decoder:
    """Token decoder backed by a contiguous buffer of every token's bytes."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        id_to_bytes = [b""] * (vocabulary.size + 1)
        for piece_id, piece in zip(vocabulary.ids, vocabulary.pieces, strict=True):
            id_to_bytes[piece_id] = piece.encode()
        for byte, piece_id in enumerate(vocabulary.byte_ids):
            id_to_bytes[piece_id] = bytes([byte])
        self._silent = vocabulary.size
        self._bytes = np.frombuffer(b"".join(id_to_bytes), np.uint8)
        self._lengths = np.array([len(token_bytes) for token_bytes in id_to_bytes])
        self._starts = lengths_to_offsets(self._lengths)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Return the UTF-8 bytes of each text, stripping the leading space added during encoding."""
        ids = token_ids.flatten().fill_null(self._silent).to_numpy().astype(np.int64)
        ids[(ids < 0) | (ids > self._silent)] = self._silent
        lengths = self._lengths[ids]
        content = self._bytes[concat_ranges(self._starts[ids], lengths)].tobytes()
        offsets = lengths_to_offsets(lengths)[
            lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        ].tolist()
        return pa.array(
            [content[start:end].removeprefix(b" ") for start, end in pairwise(offsets)],
            pa.large_binary(),
        )


def _hash_char_pair(left_chars: np.ndarray, right_chars: np.ndarray) -> np.ndarray:
    """Hash adjacent characters to an index in the mergeable-pair table. Collisions only make segments longer."""
    mask = (1 << _PAIR_HASH_BITS) - 1
    return (left_chars & mask) << _PAIR_HASH_BITS | (right_chars & mask)
