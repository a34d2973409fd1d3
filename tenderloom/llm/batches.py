"""Helpers for vectorised NumPy text processing within a task, chunked to bound memory usage."""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = "4m"
# The shifts and multipliers of the SplitMix64 finaliser.
_HASH_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes to handle long texts, unless the session already sets a limit."""
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, _MAX_BATCH_BYTES)


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model with its class definitions, so executors do not need the package installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def make_batch_udf(
    spark: SparkSession,
    batch_fn: Callable[..., tuple],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct with the fields in `schema_ddl`.

    `batch_fn` takes one Arrow array per argument and returns one sequence per field. Batches are split into chunks
    based on the size of the first argument; individual rows are never split.
    """
    limit_arrow_batch_size(spark)
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            args = batch if isinstance(batch, tuple) else (batch,)
            for chunk in chunk_slices(args[0], chunk_bytes):
                results = batch_fn(*(arg[chunk] for arg in args))
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(results, arrow_fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    return F.arrow_udf(process_batches, schema)


def chunk_slices(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of a text or list array, each holding up to about `chunk_bytes` excluding its last row."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    chunk_ids = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // chunk_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(values)])]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to their start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segmented_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values` independently, so rounding errors never carry over. Empty segments sum to 0."""
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    is_nonempty = offsets[:-1] < offsets[1:]
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def mix64(keys: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit keys so that their high bits are pseudorandom."""
    for shift, multiplier in _HASH_MIX_STEPS:
        keys = (keys ^ (keys >> np.uint64(shift))) * np.uint64(multiplier)
    return keys


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored as a flat array of code points. Text `i` is `points[offsets[i] : offsets[i + 1]]`."""

    points: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: list[str | None]) -> "Texts":
        """Build a batch from strings, treating nulls as empty strings."""
        strings = [string or "" for string in strings]
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
        return cls(
            code_points,
            lengths_to_offsets(np.fromiter(map(len, strings), np.int64, len(strings))),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of code points in each text."""
        return np.diff(self.offsets)

    def cut(self, split_after: np.ndarray) -> "Texts":
        """Split the texts after each code point where `split_after` is true, preserving existing boundaries."""
        is_boundary = np.ones(len(self.points) + 1, bool)
        is_boundary[1:-1] = split_after
        is_boundary[self.offsets] = True
        return Texts(self.points, np.flatnonzero(is_boundary))

    def take(self, indices: np.ndarray) -> "Texts":
        """Return the texts at `indices`."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        return Texts(
            self.points[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def distinct(self, indices: np.ndarray | None = None) -> tuple["Texts", np.ndarray]:
        """Dictionary-encode all texts, or those at `indices`, returning the distinct texts and inverse indices."""
        encoded = (
            self.as_binary() if indices is None else self.as_binary().take(indices)
        ).dictionary_encode()
        _, byte_offsets, data_buffer = encoded.dictionary.buffers()
        offsets = (
            np.frombuffer(byte_offsets, np.int64, len(encoded.dictionary) + 1)
            // self.points.itemsize
        )
        code_points = np.frombuffer(data_buffer or b"", np.uint32, offsets[-1])
        return Texts(code_points, offsets), encoded.indices.to_numpy().astype(np.int64)

    def as_binary(self) -> pa.Array:
        """Return a zero-copy Arrow binary view of the texts, for hashing and sorting."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.points.itemsize),
            pa.py_buffer(self.points),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def to_string_list(texts: pa.Array) -> list[str]:
    """Convert an Arrow text column to strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return [text.decode(errors="replace") for text in to_bytes_list(texts)]


def to_bytes_list(texts: pa.Array) -> list[bytes]:
    """Convert an Arrow text column to UTF-8 byte strings. Nulls become empty byte strings."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
