"""Utilities for applying NumPy functions to a text column in batches of a few megabytes."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays use tens of bytes per byte of text, so this bounds memory usage per task.
BATCH_BYTES = 2 << 20

WHITESPACE = b" \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def build_byte_lookup(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table for membership in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index for each element of a flattened list array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers uniformly over 64 bits with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


@dataclass(frozen=True)
class Texts:
    """Byte strings in a contiguous buffer: string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array) -> "Texts":
        values = values.cast(pa.large_binary())
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.BinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def to_strings(self) -> list[str]:
        return [
            value.decode(errors="replace") for value in self.to_arrow().to_numpy(False)
        ]

    def lower(self) -> "Texts":
        """Lowercase ASCII letters, leaving all other characters unchanged."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def cut(self, is_segment_start: np.ndarray) -> tuple["Texts", np.ndarray]:
        """Split before each flagged byte. Return the segments and per-text segment offsets."""
        is_boundary = np.append(is_segment_start, True)
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Texts(self.data, boundaries), np.searchsorted(boundaries, self.offsets)

    def words(self, separators: bytes = WHITESPACE) -> tuple["Texts", np.ndarray]:
        """Tokenise on ``separators``. Return the words and per-text word offsets."""
        is_word_byte = ~build_byte_lookup(separators)[self.data]
        follows_boundary = np.insert(~is_word_byte, 0, True)
        follows_boundary[self.offsets] = True
        word_starts = np.flatnonzero(is_word_byte & follows_boundary[:-1])
        boundaries = np.flatnonzero(
            np.append(follows_boundary[:-1][is_word_byte], True)
        )
        return Texts(self.data[is_word_byte], boundaries), np.searchsorted(
            word_starts, self.offsets
        )

    def distinct(self) -> tuple["Texts", np.ndarray]:
        """Dictionary-encode the strings, returning the distinct values and each string's index."""
        encoded = self.to_arrow().dictionary_encode()
        return Texts.of(encoded.dictionary), encoded.indices.to_numpy()


def iter_text_batches(
    values: pa.Array, max_bytes: int = BATCH_BYTES
) -> Iterator[Texts]:
    """Yield batches of at most ``max_bytes``, in order. An oversized text gets its own batch."""
    offsets, start = Texts.of(values).offsets, 0
    while start < len(values):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield Texts.of(values[start:stop])
        start = stop


def map_texts(
    func: Callable[[Texts], pa.Array],
    text: Column,
    return_type: str,
    max_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` to a text column as a batched Arrow UDF, treating nulls as empty strings."""

    def apply_in_batches(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts) for texts in iter_text_batches(values, max_bytes)]
        )

    return F.arrow_udf(apply_in_batches, return_type)(F.coalesce(text, F.lit("")))
