"""A minimal acyclic finite-state transducer (FST) from words to token IDs, with zero-copy reads.

Each arc consumes one byte or the end-of-word marker and emits the ID prefix common to all words
reachable through it. Emitting IDs this early lets words with a common suffix share states.

The binary layout is the arc count, the arc keys (state and label, ascending), the target states,
the output offsets and finally the outputs. The last state is the start state.
"""

import mmap
import os
from itertools import groupby

import numpy as np
import pyarrow as pa

from pricetide.llm.batches import lengths_to_offsets, flatten_binary_array, merge_lists

END_OF_WORD = 256
LABELS = 257
MAX_WORD_BYTES = 64

Entry = tuple[tuple[int, ...], tuple[int, ...]]


def compile_lexicon(ids_by_word: dict[bytes, list[int]]) -> bytes:
    """Build and serialise the FST. Words must be at most ``MAX_WORD_BYTES`` bytes long."""
    states: dict[tuple, int] = {(): 0}

    def build_state(entries: list[Entry], depth: int, num_emitted: int) -> int:
        arcs = []
        for label, group in groupby(entries, key=lambda entry: entry[0][depth]):
            arc_entries = list(group)
            prefix = os.path.commonprefix([ids for _, ids in arc_entries])
            target = (
                0
                if label == END_OF_WORD
                else build_state(arc_entries, depth + 1, len(prefix))
            )
            arcs.append((label, prefix[num_emitted:], target))
        return states.setdefault(tuple(arcs), len(states))

    with_empty_word = {b"": []} | ids_by_word
    build_state(
        sorted(((*w, END_OF_WORD), tuple(ids)) for w, ids in with_empty_word.items()),
        0,
        0,
    )
    keys = [
        state_id * LABELS + arc[0] for arcs, state_id in states.items() for arc in arcs
    ]
    _, outputs, targets = zip(*(arc for arcs in states for arc in arcs))
    sections = [
        np.array([len(keys), *keys], "<i8"),
        np.array(targets, "<i4"),
        lengths_to_offsets(np.array([len(output) for output in outputs])).astype("<i4"),
        np.array([token_id for output in outputs for token_id in output], "<i4"),
    ]
    return b"".join(section.tobytes() for section in sections)


class Lexicon:
    """A zero-copy view of a compiled FST."""

    def __init__(self, buffer: bytes | mmap.mmap):
        num_arcs = int(np.frombuffer(buffer, "<i8", 1)[0])
        self._keys = np.frombuffer(buffer, "<i8", num_arcs, offset=8)
        arc_data = np.frombuffer(buffer, "<i4", offset=8 * (num_arcs + 1))
        self._targets, offsets, ids = np.split(arc_data, [num_arcs, 2 * num_arcs + 1])
        self._outputs = pa.ListArray.from_arrays(offsets, ids)
        self.state_count = int(self._keys[-1]) // LABELS + 1

    @classmethod
    def mapped(cls, path: str) -> "Lexicon":
        """Memory-map a lexicon file so that all workers on a machine share its pages."""
        with open(path, "rb") as file:
            return cls(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Look up a batch of words and return a mask of the accepted words and their token IDs."""
        content, offsets = flatten_binary_array(words)
        labels = np.insert(content.astype(np.int16), offsets[1:], END_OF_WORD)
        lengths = np.diff(offsets) + 1
        offsets = lengths_to_offsets(lengths)

        path = np.full(len(labels), -1, np.int32)
        positions = offsets[:-1]
        states = np.full(len(words), self.state_count - 1)
        while len(positions):
            lookup_keys = states.astype(np.int64) * LABELS + labels[positions]
            arcs = np.searchsorted(self._keys, lookup_keys).clip(
                max=len(self._keys) - 1
            )
            has_arc = self._keys[arcs] == lookup_keys
            path[positions[has_arc]] = arcs[has_arc]
            is_active = has_arc & (labels[positions] != END_OF_WORD)
            positions = positions[is_active] + 1
            states = self._targets[arcs[is_active]]

        accepted = path[offsets[1:] - 1] >= 0
        outputs = self._outputs.take(path[np.repeat(accepted, lengths)])
        return accepted, merge_lists(outputs, lengths_to_offsets(lengths[accepted]))
