"""A byte-level BPE vocabulary and its merge rules, loaded from a ``tokenizers`` JSON file.

Token ids are stored as binary, one little-endian uint32 each. Trainers memory-map this layout,
and Spark can slice, concatenate and hash it without unpacking.
"""

import json
import os
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from pricetide.llm.batches import (
    lengths_to_offsets,
    flatten_binary_array,
    build_binary_array,
    expand_ranges,
)
from pricetide.llm.splitting import CHAR_TO_BYTE, WordSplitter, token_to_bytes

ID_TYPE = np.dtype("<u4")
REMOVED_ID = -1
# Vectorized (lockstep) merging is quadratic in word length, so longer words use the heap.
MAX_LOCKSTEP_BYTES = 48


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    return build_binary_array(ids.astype(ID_TYPE), offsets * ID_TYPE.itemsize)


class Vocabulary:
    """A BPE vocabulary loaded on the driver and serialized with tasks; executors need no file."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(
            model.get(option) for option in unsupported_options
        ):
            raise ValueError(f"{path} does not hold a plain BPE model")
        self.splitter = WordSplitter(config)

        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        self.marks_word_ends = bool(word_suffix)
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        alphabet = sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)
        self._inner_ids = [vocab[char] for char in alphabet]
        self._last_ids = [vocab[char + word_suffix] for char in alphabet]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int32
        )
        id_to_bytes = {
            token_id: token_to_bytes(token) for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: text.encode() for text, token_id in self.special_ids.items()
        }
        self.spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)]
        )

    def symbols_of(self, word: bytes) -> list[int]:
        """Return a word's byte-level token ids, before any merges."""
        return [*map(self._inner_ids.__getitem__, word[:-1]), self._last_ids[word[-1]]]

    def merge_by_heap(self, symbols: list[int]) -> int:
        """Apply BPE merges to one word in place, in O(n log n), and return the merge count.

        The symbols form a doubly linked list, and a min-heap orders adjacent pairs by rank, then
        position. Each merge replaces the right-hand symbol with ``REMOVED_ID``. Stale heap entries
        are skipped when popped (lazy deletion).
        """
        get_rank = self._ranks.get
        merged_ids = self._merged_ids
        size, num_merges = len(symbols), 0
        prev_links = list(range(-1, size))
        next_links = list(range(1, size + 1))
        ranks = map(get_rank, pairwise(symbols))
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
        heapify(heap)
        while heap:
            rank, left = heappop(heap)
            right = next_links[left]
            if right == size or get_rank((symbols[left], symbols[right])) != rank:
                continue
            num_merges += 1
            symbol = symbols[left] = merged_ids[rank]
            symbols[right] = REMOVED_ID
            prev_pos = prev_links[left]
            next_pos = next_links[right]
            next_links[left], prev_links[next_pos] = next_pos, left
            if (
                prev_pos >= 0
                and (rank := get_rank((symbols[prev_pos], symbol))) is not None
            ):
                heappush(heap, (rank, prev_pos))
            if (
                next_pos < size
                and (rank := get_rank((symbol, symbols[next_pos]))) is not None
            ):
                heappush(heap, (rank, left))
        return num_merges

    def encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Return the exact token ids for each word produced by the splitter."""
        data, offsets = flatten_binary_array(words)
        starts = offsets[:-1]
        ends = offsets[1:]
        lengths = np.diff(offsets)
        symbols = np.array(self._inner_ids, np.int32)[data]
        symbols[ends - 1] = np.array(self._last_ids, np.int32)[data[ends - 1]]

        is_regular = np.ones(len(words), bool)
        for text, token_id in self.special_ids.items():
            is_match = np.asarray(pc.equal(words, text))
            symbols[expand_ranges(starts[is_match], lengths[is_match])] = REMOVED_ID
            symbols[starts[is_match]] = token_id
            is_regular &= ~is_match
        is_long = is_regular & (lengths > MAX_LOCKSTEP_BYTES)
        for start, end in zip(starts[is_long], ends[is_long]):
            self.merge_by_heap(word := symbols[start:end].tolist())
            symbols[start:end] = word
        self._merge_in_lockstep(
            symbols, starts[is_regular & ~is_long], lengths[is_regular & ~is_long]
        )

        keep_mask = symbols != REMOVED_ID
        return pa.ListArray.from_arrays(
            lengths_to_offsets(keep_mask)[offsets], symbols[keep_mask]
        )

    def _merge_in_lockstep(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ):
        """Merge short words in place. Each vectorized step merges every word's lowest-rank pair."""
        no_merge_rank = len(self._merges)
        positions = expand_ranges(starts, lengths)
        ranks = np.append(
            self._ranks_of(symbols[positions[:-1]], symbols[positions[1:]]),
            no_merge_rank,
        )
        while len(positions):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = no_merge_rank
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            can_merge = best_pairs >> 32 != no_merge_rank
            rank, pair_idx = np.divmod(best_pairs[can_merge], 1 << 32)
            merged_ids = self._merges[rank, 2]
            ranks[pair_idx - 1] = self._ranks_of(
                symbols[positions[pair_idx - 1]], merged_ids
            )
            ranks[pair_idx] = self._ranks_of(
                merged_ids, symbols[positions.take(pair_idx + 2, mode="clip")]
            )
            symbols[positions[pair_idx]], symbols[positions[pair_idx + 1]] = (
                merged_ids,
                REMOVED_ID,
            )
            is_active = np.repeat(can_merge, lengths)
            is_active[pair_idx + 1] = False
            positions = positions[is_active]
            ranks = ranks[is_active]
            lengths = lengths[can_merge] - 1

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the maximum rank plus one if it has no merge rule."""
        ranks = self._pair_index.get_indexer(left.astype(np.int64) << 32 | right)
        return np.where(ranks < 0, len(self._merges), ranks)

    @cached_property
    def _pair_index(self) -> pd.Index:
        return pd.Index(self._merges[:, 0].astype(np.int64) << 32 | self._merges[:, 1])

    @cached_property
    def _ranks(self) -> dict[tuple[int, int], int]:
        return {(a, b): rank for rank, (a, b, _) in enumerate(self._merges.tolist())}

    @cached_property
    def _merged_ids(self) -> list[int]:
        return self._merges[:, 2].tolist()
