"""Array helpers for work inside tasks. A batch of texts is one flat array, with offsets that tell the texts apart."""

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

HASH_MULTIPLIER_32 = np.uint32(0x9E3779B1)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary array without nulls, and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_by_bytes(values: pa.Array, size: int) -> Iterator[pa.Array]:
    """Cut a string or binary array into runs of whole values, each of at most `size` bytes or of one value."""
    offsets = get_bytes_and_offsets(values)[1]
    first = 0
    while first < len(values):
        last = max(
            first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        )
        yield values.slice(first, last - first)
        first = last


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some runs starts if they are laid end to end, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of many ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first of a run of equal ones."""
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    return first


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and exclusive ends of the runs of true flags."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def hash_ngrams(symbols: np.ndarray, length: int) -> np.ndarray:
    """A 32-bit hash of every run of `length` symbols, in log(length) passes. Its high bits are the best mixed."""
    hashes = symbols.astype(np.uint32) * HASH_MULTIPLIER_32
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = (
            hashes[:-step] ^ (hashes[:-step] >> 15)
        ) * HASH_MULTIPLIER_32 + hashes[step:]
        covered += step
    return hashes


def to_lowercase_code_points(
    texts: pa.Array, categories: str
) -> tuple[np.ndarray, np.ndarray]:
    """The code points of the texts in lower case, and the offsets of the texts.

    A character counts if its Unicode category starts with one of the letters in `categories`. All
    others become 0, and so does one position added after each text.
    """
    strings = texts.to_pylist()
    points = np.frombuffer("\0".join([*strings, ""]).encode("utf-32-le"), np.uint32)
    planes = int(points.max(initial=0)) // 0x10000 + 1
    return fold_table(categories, planes).take(points), lengths_to_offsets(
        [len(text) + 1 for text in strings]
    )


@cache
def fold_table(categories: str, planes: int) -> np.ndarray:
    """What `folded` makes of each code point in the first Unicode planes."""
    characters = map(chr, range(min(planes * 0x10000, sys.maxunicode + 1)))
    return np.array(
        [
            ord(c.lower()[0]) * (unicodedata.category(c)[0] in categories)
            for c in characters
        ],
        np.uint32,
    )


def build_struct_lists(
    lengths: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Lists of structs, from the lengths of the lists and one flat array per field."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), structs
    )
