"""Vectorised reading of text columns inside tasks.

An Arrow string column is one byte buffer plus offsets.  The functions here find
words in that buffer and hash runs of bytes or words with numpy, so no Python object
is made per word.  Texts are always read whole; ``slices`` only bounds how many texts
are worked on at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_M1 = np.uint64(0x9E3779B97F4A7C15)
_M2 = np.uint64(0xD6E8FEB86659FD93)
_TAIL = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [2**64 - 1], dtype=np.uint64)

# Word bytes of normalised text: digits, lower-case letters and every non-ASCII byte.
NORMAL_WORD = np.zeros(256, dtype=bool)
NORMAL_WORD[0x30:0x3A] = NORMAL_WORD[0x61:0x7B] = NORMAL_WORD[0x80:] = True
# Words of raw text: everything between blanks and the controls from tab to return.
RAW_WORD = np.ones(256, dtype=bool)
RAW_WORD[0x20] = RAW_WORD[0x09:0x0E] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


class Texts(NamedTuple):
    """Some consecutive texts: rows first..last of the batch, their bytes, and where
    each text begins and ends in them."""
    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Byte range of each word, and for each text the range of its words."""
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a string or binary column in pieces of about ``limit`` bytes (a
    longer text makes a piece of its own).  Null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        last = min(last, len(column))
        yield Texts(first, last, raw[at[first]:at[last]], at[first:last + 1] - at[first])
        first = last


def find_words(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray) -> Words:
    """Maximal runs of word bytes; no word crosses from one text into the next."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = is_word[data]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    begins[cuts] = inside[cuts]
    stops = inside[:-1] & ~inside[1:]
    stops[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, bounds))


def mix(a: np.ndarray, b) -> np.ndarray:
    """Hash of the pair (a, b); the order of the two matters."""
    x = a * _M1
    x ^= x >> np.uint64(32)
    x += b
    x *= _M2
    x ^= x >> np.uint64(29)
    x *= _M1
    x ^= x >> np.uint64(32)
    return x


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, zeros after the end."""
    padded = np.zeros(len(data) + 8, dtype=np.uint8)
    padded[:len(data)] = data
    return np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range, eight bytes at a time."""
    eights = eight_bytes(data)
    length = ends - starts
    out = mix(eights[starts] & _TAIL[np.minimum(length, 8)], length.astype(np.uint64))
    live = np.flatnonzero(length > 8)
    at = starts[live] + 8
    while len(live):
        left = ends[live] - at
        out[live] = mix(out[live], eights[at] & _TAIL[np.minimum(left, 8)])
        more = left > 8
        live, at = live[more], at[more] + 8
    return out


def hash_windows(units: np.ndarray, width: int, have: int = 1) -> np.ndarray:
    """Hash of every run of ``width`` consecutive units, by doubling: a run of twice
    the length is the pair of two runs.  Entry i belongs to the run that starts at i.
    The input may already describe ``have`` units in each entry."""
    out = units
    while have < width:
        step = min(have, width - have)
        if len(out) <= step:
            return np.zeros(0, np.uint64)
        out = mix(out[:-step], out[step:])
        have += step
    return out


def room_after(bounds: np.ndarray, total: int) -> np.ndarray:
    """For each unit, how many units of its own text start at or after it."""
    return np.repeat(bounds[1:], np.diff(bounds)) - np.arange(total)


def owner(bounds: np.ndarray) -> np.ndarray:
    """For each unit, the text it belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def list_column(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """A list column whose rows take ``counts`` values each, in order."""
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), values)


def signed(hashes: np.ndarray) -> pa.Array:
    """Hashes as Spark's long type."""
    return pa.array(np.ascontiguousarray(hashes).view(np.int64))


def string_column(data: np.ndarray, kept: np.ndarray, bounds: np.ndarray, kind=pa.string()) -> pa.Array:
    """A string or binary column of the bytes that ``kept`` marks, cut at ``bounds``."""
    ends = np.concatenate([[0], np.cumsum(kept, dtype=np.int64)])[bounds]
    if ends[-1] >= 2**31:
        raise ValueError("a text of 2 GB or more does not fit a string column")
    return pa.Array.from_buffers(kind, len(bounds) - 1, [
        None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data[kept]))])


def marked(size: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A mask of ``size`` entries that is true inside any of the ranges first..last."""
    edges = np.bincount(first, minlength=size + 1) - np.bincount(last, minlength=size + 1)
    return np.cumsum(edges[:-1]) > 0
