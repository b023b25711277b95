"""MinHash signatures and an inverted-index similarity join over one tile of documents."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pricetide.llm.batches import Words, lengths_to_offsets, expand_ranges, segment_sums

SHINGLE_BATCH_SIZE = 1024
POSTING_LIST_BATCH_SIZE = 16
# The multipliers of the SplitMix64 finalizer.
MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
MIX_SECOND = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for near-duplicate detection.

    Two texts match if the Jaccard similarity of their shingle sets is at least ``percent``.
    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer
    than ``shingle_words`` words forms a single shingle, and a text without words has none.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 96
    miss_rate: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.min_matches < 1
        ):
            raise ValueError("these settings cannot find links at the stated miss rate")

    @cached_property
    def min_matches(self) -> int:
        """The number of signature collisions required of a candidate pair.

        This is the highest cutoff that keeps the false negative rate within ``miss_rate`` for a
        pair exactly at the similarity threshold.
        """
        n = self.coordinates
        p = self.percent / 100
        miss_prob = 0.0
        for matches in range(n):
            miss_prob += math.comb(n, matches) * p**matches * (1 - p) ** (n - matches)
            if miss_prob > self.miss_rate:
                return matches
        return n

    @property
    def prefix_length(self) -> int:
        """The number of coordinates that guarantees a collision for a pair with ``min_matches``."""
        return self.coordinates - self.min_matches + 1


def compute_signatures(settings: SimilaritySettings, texts: pa.Array) -> pa.StructArray:
    """Return the distinct shingle count and MinHash signature of each text.

    Each signature entry hashes a coordinate together with its minimum shingle. A text without
    shingles has an empty signature.
    """
    words, columns, offsets = _build_shingles(texts, settings.shingle_words)
    word_bytes = words.distinct.cast(pa.binary()).to_pylist()
    word_hashes = np.array([*map(xxhash.xxh3_64_intdigest, word_bytes), 0], np.uint64)
    hashes = np.zeros(offsets[-1], np.uint64)
    for column in columns:
        hashes = _mix_hash(hashes + word_hashes[column])

    seeds = _mix_hash(np.arange(1, settings.coordinates + 1, dtype=np.uint64))
    multipliers = (seeds.astype(np.uint32) | 1)[:, None]
    sizes = np.zeros(len(texts), np.int64)
    min_hashes = []
    for row in np.flatnonzero(np.diff(offsets)):
        row_hashes = np.sort(hashes[offsets[row] : offsets[row + 1]])
        sizes[row] = 1 + np.count_nonzero(row_hashes[1:] != row_hashes[:-1])
        min_hashes.append(_min_hash_shingles(row_hashes, multipliers))
    entries = _mix_hash(
        np.array(min_hashes, np.uint64).reshape(-1, len(seeds)) + seeds
    ).view(np.int64)
    signatures = pa.ListArray.from_arrays(
        lengths_to_offsets(sizes > 0) * len(seeds), entries.ravel()
    )
    return pa.StructArray.from_arrays([sizes, signatures], ["n_shingles", "signature"])


class CoordinateIndex:
    """Inverted index from (coordinate, value) pairs to sorted posting lists of documents.

    ``hosts`` are the indexed rows. Queries use DivideSkip (Li, Lu and Lu, 2008): the shortest
    posting lists (the prefix) are merged to generate candidates, and the longer lists are probed
    only for those candidates.
    """

    def __init__(
        self, settings: SimilaritySettings, signatures: np.ndarray, hosts: np.ndarray
    ):
        self._similarity = settings
        self._size = len(signatures)
        self._lists = (
            pd.factorize(signatures.ravel())[0].reshape(signatures.shape) * self._size
        )
        self._postings = np.sort((self._lists[hosts] + hosts[:, None]).ravel())
        starts = np.searchsorted(self._postings, self._lists)
        lengths = np.searchsorted(self._postings, self._lists + self._size) - starts
        shortest_first = np.argsort(lengths, axis=1)
        self._lists, self._starts, self._lengths = (
            np.take_along_axis(table, shortest_first, 1)
            for table in (self._lists, starts, lengths)
        )

    def merge_prefix(self, query_row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return candidates from the prefix lists and their collision counts, highest first."""
        prefix = (query_row, slice(self._similarity.prefix_length))
        postings = self._postings[
            expand_ranges(self._starts[prefix], self._lengths[prefix])
        ]
        collisions = np.bincount(postings % self._size)
        candidates = np.argsort(-collisions, kind="stable")[
            : np.count_nonzero(collisions)
        ]
        return candidates, collisions[candidates]

    def matching(
        self, query_row: int, hosts: np.ndarray, collisions: np.ndarray
    ) -> np.ndarray:
        """Probe the long posting lists, pruning candidates that cannot reach ``min_matches``."""
        remaining_lists = self._lists[query_row, self._similarity.prefix_length :]
        while len(remaining_lists) and len(hosts):
            lookup_keys = remaining_lists[:POSTING_LIST_BATCH_SIZE, None] + hosts
            remaining_lists = remaining_lists[POSTING_LIST_BATCH_SIZE:]
            found = self._postings.take(
                np.searchsorted(self._postings, lookup_keys), mode="clip"
            )
            collisions = collisions + (found == lookup_keys).sum(axis=0)
            can_match = (
                collisions + len(remaining_lists) >= self._similarity.min_matches
            )
            hosts = hosts[can_match]
            collisions = collisions[can_match]
        return hosts


class ShingleSets:
    """Full shingle sets for exact Jaccard checks. Shingles are dictionary-encoded, not hashed."""

    def __init__(self, settings: SimilaritySettings, texts: pa.Array):
        words, columns, offsets = _build_shingles(texts, settings.shingle_words)
        shingle_ids = np.zeros(offsets[-1], np.int64)
        for column in columns:
            shingle_ids = pd.factorize(
                shingle_ids * (len(words.distinct) + 1) + column
            )[0]
        row_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
        row_ids, self._members = np.divmod(
            pd.unique(row_ids << 32 | shingle_ids), 1 << 32
        )
        self._sizes = np.bincount(row_ids, minlength=len(texts))
        self._bounds = lengths_to_offsets(self._sizes)
        self._marks = np.zeros(len(shingle_ids), np.int8)
        self._percent = settings.percent

    def linked(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose Jaccard similarity to ``row`` meets the threshold."""
        shingles = self._members[self._bounds[row] : self._bounds[row + 1]]
        sizes = self._sizes[candidates]
        self._marks[shingles] = 1
        is_shared = self._marks[
            self._members[expand_ranges(self._bounds[candidates], sizes)]
        ]
        self._marks[shingles] = 0
        overlap = segment_sums(is_shared, lengths_to_offsets(sizes))
        return candidates[
            100 * overlap >= self._percent * (len(shingles) + sizes - overlap)
        ]


def find_tile_edges(settings: SimilaritySettings, tile: pa.Table) -> pa.Table:
    """Return (node, other) edges spanning each connected component of near duplicates in a tile.

    The tile has columns known_as, is_guest, signature and text. Rows with ``is_guest`` set are
    queried against an index of the rest, and rows with the same ``known_as`` node are already
    connected. The likeliest candidates are checked first, in growing batches. Those already in the
    query's component are skipped, which avoids all-pairs comparison within a duplicate cluster.
    """
    is_query = tile["is_guest"].to_numpy()
    signatures = pc.list_flatten(tile["signature"]).to_numpy().reshape(len(tile), -1)
    index = CoordinateIndex(settings, signatures, np.flatnonzero(~is_query))
    shingle_sets = ShingleSets(settings, tile["text"].combine_chunks())
    node_codes, nodes = pd.factorize(tile["known_as"].to_numpy())
    component = np.arange(len(nodes))

    for query_row in np.flatnonzero(is_query):
        candidates, collisions = index.merge_prefix(query_row)
        batch_size = 2
        while (
            disconnected := component[node_codes[candidates]]
            != component[node_codes[query_row]]
        ).any():
            candidates = candidates[disconnected]
            collisions = collisions[disconnected]
            matches = index.matching(
                query_row, candidates[:batch_size], collisions[:batch_size]
            )
            if len(matches) and len(
                verified := shingle_sets.linked(query_row, matches)
            ):
                merge_mask = np.isin(component, component[node_codes[verified]])
                component[merge_mask] = component[node_codes[query_row]]
            candidates = candidates[batch_size:]
            collisions = collisions[batch_size:]
            batch_size = batch_size * 32

    roots = pd.Series(nodes).groupby(component).transform("min").to_numpy()
    return pa.table({"node": nodes[nodes != roots], "other": roots[nodes != roots]})


def _build_shingles(
    texts: pa.Array, width: int
) -> tuple[Words, list[np.ndarray], np.ndarray]:
    """Return the words, one array of word codes per shingle position, and per-text shingle offsets.

    Texts shorter than ``width`` are padded with a sentinel code that no word uses.
    """
    words = Words.between_spaces(pc.ascii_lower(texts))
    lengths = np.diff(words.bounds)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    padded = np.insert(
        words.codes, np.repeat(words.bounds[1:], width), len(words.distinct)
    )
    starts = expand_ranges(words.bounds[:-1] + width * np.arange(len(texts)), counts)
    return words, [padded[starts + i] for i in range(width)], lengths_to_offsets(counts)


def _min_hash_shingles(hashes: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the hash with the smallest 32-bit product for each multiplier.

    ``hashes`` must be sorted; ties go to the first.
    """
    batch_size = max(SHINGLE_BATCH_SIZE, 2 * len(multipliers))
    if len(hashes) <= batch_size:
        return hashes[(multipliers * hashes.astype(np.uint32)).argmin(axis=1)]
    batches = np.split(hashes, range(batch_size, len(hashes), batch_size))
    batch_minima = np.concatenate(
        [_min_hash_shingles(batch, multipliers) for batch in batches]
    )
    return _min_hash_shingles(np.sort(batch_minima), multipliers)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * MIX_FIRST
    values = (values ^ (values >> 27)) * MIX_SECOND
    return values ^ (values >> 31)
