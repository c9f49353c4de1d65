"""Vectorized processing of Arrow text columns as flat byte and word arrays."""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plantlake.llm.arrays import span_hashes

# Bytes of text a task processes at a time. Intermediate arrays need about 50x as much memory.
CHUNK_BYTES = 1 << 20

SPACE_BYTE = ord(" ")


def make_translation_table(
    separators: str = string.whitespace, lower: bool = False
) -> bytes:
    """Build a byte table that maps ``separators`` to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower else table


PRESERVE_CASE = make_translation_table()
LOWER_CASE = make_translation_table(lower=True)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a large string or large binary array without nulls."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``data`` and ``offsets`` in a zero-copy binary array. Inverse of ``to_utf8_buffers``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield (row slice, whole texts) chunks of about ``chunk_bytes``. Nulls become empty strings."""
    texts = texts.cast(pa.large_string()).fill_null("")
    boundaries = (
        np.flatnonzero(np.diff(to_utf8_buffers(texts)[1][:-1] // chunk_bytes)) + 1
    )
    for start, stop in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield slice(start, stop), texts[start:stop]


class Words:
    """The words in a chunk of texts, stored contiguously with one trailing space each.

    ``data[edges[i]:edges[i + 1]]`` is word ``i`` with its trailing space. Text ``t`` spans word
    indices ``firsts[t]`` to ``firsts[t + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array, table: bytes) -> None:
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        data, offsets = to_utf8_buffers(
            pc.binary_join_element_wise(texts, empty, space)
        )
        data = translate(data, table)
        is_word_byte = data != SPACE_BYTE
        is_terminator = ~is_word_byte & np.roll(is_word_byte, 1)
        self.data = data[is_word_byte | is_terminator]
        self.edges = np.concatenate([[0], np.flatnonzero(self.data == SPACE_BYTE) + 1])
        self.firsts = np.searchsorted(np.flatnonzero(is_terminator), offsets)

    def __len__(self) -> int:
        return len(self.edges) - 1

    def column(self) -> pa.Array:
        """Return all words as an Arrow array, including trailing spaces."""
        return from_utf8_buffers(self.data, self.edges)

    def shingle_hashes(self, length: int) -> np.ndarray:
        """Hash every shingle of ``length`` words, including those that cross text boundaries."""
        starts = self.edges[: max(len(self) - length + 1, 0)]
        return span_hashes(self.data, starts, self.edges[length:])

    def passages(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Return the bytes of each word range, including trailing spaces."""
        spans = zip(self.edges[starts].tolist(), self.edges[stops].tolist())
        data = memoryview(self.data)
        return [data[start:stop].tobytes() for start, stop in spans]
