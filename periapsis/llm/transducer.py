"""A minimal acyclic finite-state transducer from words to token ids, stored in a flat file that tasks memory-map.

Ids are emitted as soon as the bytes read so far determine them (Mihov and Maurel, 2001). The rest of
a word then usually has no output, and equivalent states are stored once, so words share their
suffixes as well as their prefixes.
"""

from bisect import bisect_left
from collections.abc import Mapping
from itertools import chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from periapsis.llm import arrays

# This byte never occurs in UTF-8, so it can mark the end of a word.
_END_OF_WORD = 0xFE

# File layout: a header of array lengths, then these arrays. Each state has four 64-bit masks marking which bytes have
# an arc; `first_arcs` indexes the first arc of each mask. An arc's output is a slice of `ids` between two `bounds`.
_LAYOUT = {
    "masks": "<u8",
    "first_arcs": "<i4",
    "targets": "<i4",
    "outputs": "<i4",
    "bounds": "<i4",
    "ids": "<i4",
}


def compile_transducer(lexicon: Mapping[str, tuple[int, ...]]) -> bytes:
    """Build and serialise the minimal transducer that maps each word in `lexicon` to its token ids."""
    entries = sorted(
        (word.encode() + bytes([_END_OF_WORD]), ids) for word, ids in lexicon.items()
    )
    words = [word for word, _ in entries]
    token_ids = [ids for _, ids in entries]
    states: dict[tuple[int, ...], int] = {}
    outputs: dict[tuple[int, ...], int] = {(): 0}

    def build_state(start: int, end: int, depth: int, num_emitted: int) -> int:
        """Return the state id for `words[start:end]`, which share their first `depth` bytes and `num_emitted` ids."""
        arcs = []
        while start < end and depth < len(words[start]):
            split = bisect_left(
                words, words[start][: depth + 1] + b"\xff", start + 1, end
            )
            common_ids = (
                commonprefix(token_ids[start:split])
                if split > start + 1
                else token_ids[start]
            )
            target = build_state(start, split, depth + 1, len(common_ids))
            arcs += (
                words[start][depth],
                target,
                outputs.setdefault(common_ids[num_emitted:], len(outputs)),
            )
            start = split
        return states.setdefault(tuple(arcs), len(states))

    build_state(0, len(words), 0, 0)
    labels, targets, arc_outputs = (
        np.fromiter(chain.from_iterable(states), np.int64).reshape(-1, 3).T
    )
    mask_idx = (
        4 * np.repeat(np.arange(len(states)), [len(arcs) // 3 for arcs in states])
        + labels // 64
    )
    masks = np.zeros(4 * len(states), np.uint64)
    np.bitwise_or.at(masks, mask_idx, np.uint64(1) << (labels % 64).astype(np.uint64))
    first_arcs = arrays.lengths_to_offsets(np.bitwise_count(masks))
    bounds = arrays.lengths_to_offsets([len(ids) for ids in outputs])
    sections = (
        masks,
        first_arcs,
        targets,
        arc_outputs,
        bounds,
        np.fromiter(chain.from_iterable(outputs), np.int64),
    )
    header = np.array([len(section) for section in sections], "<i8")
    return header.tobytes() + b"".join(
        section.astype(dtype).tobytes()
        for section, dtype in zip(sections, _LAYOUT.values())
    )


class Transducer:
    """A memory-mapped compiled transducer. All workers on a machine share its pages."""

    def __init__(self, path: str) -> None:
        buffer = np.asarray(np.memmap(path, np.uint8, "r"))
        offset = 8 * len(_LAYOUT)
        sections = []
        for length, dtype in zip(buffer[:offset].view("<i8"), _LAYOUT.values()):
            sections.append(np.frombuffer(buffer, dtype, length, offset))
            offset += sections[-1].nbytes
        (
            self.masks,
            self.first_arcs,
            self.targets,
            self.outputs,
            self.bounds,
            self.ids,
        ) = sections
        self.states = len(self.masks) // 4

    def lookup(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, or null if it is not in the lexicon. Vectorised over words, one byte per step."""
        data, offsets = arrays.get_bytes_and_offsets(words)
        data = np.insert(data, offsets[1:], _END_OF_WORD)
        word_idx = np.arange(len(words))
        state = np.full(len(words), self.states - 1)
        pos = offsets[:-1] + word_idx
        accepted = np.zeros(len(words), bool)
        emissions = [np.empty((2, 0), np.int64)]
        while len(word_idx):
            label = data[pos]
            mask_idx = 4 * state + label // 64
            bit = np.uint64(1) << (label % 64)
            arc_mask = self.masks[mask_idx]
            active = np.flatnonzero(arc_mask & bit)
            arc = (
                self.first_arcs[mask_idx]
                + np.bitwise_count(arc_mask & (bit - np.uint64(1)))
            )[active]
            word_idx = word_idx[active]
            pos = pos[active]
            output = self.outputs[arc]
            is_end = label[active] == _END_OF_WORD
            emissions.append(np.stack([word_idx[output > 0], output[output > 0]]))
            accepted[word_idx[is_end]] = True
            word_idx = word_idx[~is_end]
            pos = pos[~is_end] + 1
            state = self.targets[arc[~is_end]]
        emitted = np.hstack(emissions)
        emitted = emitted[:, accepted[emitted[0]]]
        word_idx, output = emitted[:, np.argsort(emitted[0], kind="stable")]
        lengths = self.bounds[output + 1] - self.bounds[output]
        list_offsets = arrays.lengths_to_offsets(
            np.bincount(word_idx, lengths, len(words)).astype(np.int64)
        ).astype(np.int32)
        ids = self.ids[arrays.concat_ranges(self.bounds[output], lengths)]
        return pa.ListArray.from_arrays(list_offsets, ids, mask=pa.array(~accepted))
