"""Arrow helpers for batch processing in Python workers.

Words repeat often, so each batch is dictionary-encoded first and expensive steps run once per
distinct word. Batches are sliced by byte size, which bounds a worker's memory by its longest text.
"""

import ctypes
import gc
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from pricetide.llm.documents import sanitize_text

MAX_SLICE_BYTES = 3 * 2**20


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = pc.dictionary_encode(words)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace (space, and tab through carriage return)."""
        words = drop_empty_strings(pc.ascii_split_whitespace(texts))
        return cls.of(words.values, words.offsets.to_numpy())

    def concatenate(self, lists: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct word, concatenate the lists in word order for each text."""
        return merge_lists(lists.take(self.codes), self.bounds)

    def refine(self, subwords: pa.ListArray) -> "Words":
        """Replace each distinct word with its ``subwords``."""
        encoded = pc.dictionary_encode(subwords.values)
        text_codes = self.concatenate(
            pa.ListArray.from_arrays(subwords.offsets, encoded.indices)
        )
        return Words(
            encoded.dictionary,
            text_codes.values.to_numpy(),
            text_codes.offsets.to_numpy(),
        )


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to slices of a text column in an Arrow UDF. Null text is passed as empty."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_slices(texts)]
        )

    return arrow_udf(apply, return_type)(sanitize_text(text))


def iter_slices(values: pa.Array, max_bytes: int = MAX_SLICE_BYTES) -> Iterator[slice]:
    """Yield string or binary array slices of up to ``max_bytes``; larger values get their own."""
    offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
    start = 0
    release_memory()
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end
    release_memory()


def release_memory() -> None:
    """Release unused memory to the operating system.

    Workers are reused across tasks, so Python, Arrow and libc would otherwise each retain their
    peak allocation, on top of the executor's heap.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive offsets. An empty segment sums to 0."""
    sums = np.add.reduceat(np.append(values, 0), offsets[:-1])
    return np.where(np.diff(offsets) > 0, sums, 0)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand (start, length) ranges into a flat array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def merge_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def drop_empty_strings(lists: pa.ListArray) -> pa.ListArray:
    """Drop the empty strings from lists of strings."""
    is_non_empty = pc.binary_length(lists.values).to_numpy() > 0
    offsets = lengths_to_offsets(is_non_empty)[lists.offsets.to_numpy()]
    return pa.ListArray.from_arrays(offsets, lists.values.filter(is_non_empty))


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    values = values.cast(pa.binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and offsets; the inverse of ``flatten_binary_array``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
