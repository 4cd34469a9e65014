"""Word hashes of many texts at once, computed on their UTF-8 bytes.

A word is a run of bytes without ASCII white space (space and 0x09 to 0x0D).
With ``split_marks`` runs of ASCII punctuation are words of their own.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 22

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _kinds(split_marks: bool) -> np.ndarray:
    kinds = np.ones(256, np.uint8)
    kinds[[9, 10, 11, 12, 13, 32]] = 0
    if split_marks:
        kinds[[b for b in range(33, 127) if not chr(b).isalnum()]] = 2
    return kinds


_KINDS = {marks: _kinds(marks) for marks in (False, True)}
_BYTE_VALUES = np.random.default_rng(17).integers(1, 2**63, 256, dtype=np.uint64)


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, _BASE_INVERSE):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each row begins in them (one more entry than rows).

    A null text is empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces_of[T: (str, bytes)](text: T, size: int = PIECE_BYTES) -> Iterator[T]:
    """A text in pieces of about ``size``, cut before spaces, so that the words of a very long one are never all held."""
    at, space = 0, " " if isinstance(text, str) else b" "
    while at < len(text):
        end = text.find(space, at + size) if len(text) - at > size else -1
        yield text[at : end if end >= 0 else len(text)]
        at = end if end >= 0 else len(text)


def word_spans(raw: np.ndarray, rows: np.ndarray, split_marks: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and where each row's words begin among them."""
    kinds = np.zeros(len(raw) + 2, np.uint8)
    kinds[1:-1] = _KINDS[split_marks][raw]
    change = kinds[1:] != kinds[:-1]
    change[rows] = True
    solid = kinds != 0
    starts = np.flatnonzero(change & solid[1:])
    ends = np.flatnonzero(change & solid[:-1])
    return starts, ends, np.searchsorted(starts, rows)


def word_hashes(texts: pa.Array, split_marks: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of every text, and where each text's words begin (one more entry than texts)."""
    raw, rows = text_bytes(texts)
    starts, ends, bounds = word_spans(raw, rows, split_marks)
    return span_hashes(raw, starts, ends), bounds


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each of ``starts`` up to its end."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    power, inverse = _powers(1 << int(len(raw)).bit_length())
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * power[: len(raw)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive entries."""
    n = max(0, len(hashes) - length + 1)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = out * _BASE + hashes[i : i + n]
    return mixed(out)
