"""Batch tokenization that encodes each distinct pre-token only once.

A byte-level BPE tokenizer first splits text with a regular expression and never merges across the
splits. Some boundaries can be detected from the two adjacent characters alone: before whitespace
that follows non-whitespace, and before punctuation that follows a letter or digit. Splitting there
gives short, frequently repeated pre-tokens whose concatenated ids equal those of the full text.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from plantlake.llm.texts import from_utf8_buffers, translate, to_utf8_buffers

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_BYTES = 4

# Per-worker token id cache limits: number of pre-tokens and bytes per pre-token.
_MAX_CACHE_ENTRIES = 1 << 20
_MAX_CACHE_KEY_BYTES = 48

# Possible second-to-last UTF-8 bytes of a non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = b"\x80\x81\x9a\xc2"


# Byte-level vocabularies remap bytes that are not printable Latin-1 characters.
_UNPRINTABLE = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
_BYTE_TO_CODEPOINT = [
    0x100 + _UNPRINTABLE.index(b) if b in _UNPRINTABLE else b for b in range(256)
]
# ASCII and Latin-1 letters with an optional leading space; the pre-tokenizer never splits these.
_PLAIN_WORD = re.compile(rb" ?(?:[A-Za-z]++|\xc3[^\x97\xb7])++")


class EncodedBatch(NamedTuple):
    """Token ids and offsets for a batch. Text ``t`` spans pre-tokens ``firsts[t]:firsts[t + 1]``.
    Pre-token ``p`` starts at byte offset ``cuts[p]`` and token offset ``id_offsets[p]``.
    """

    ids: np.ndarray
    id_offsets: np.ndarray
    cuts: np.ndarray
    firsts: np.ndarray


def _byte_isin(data: np.ndarray, members: bytes) -> np.ndarray:
    return translate(data, _build_membership_table(members)).view(bool)


@lru_cache
def _build_membership_table(members: bytes) -> bytes:
    return bytes(byte in members for byte in range(256))


class Encoder:
    """Caching encoder that returns the same ids as the tokenizer with ``add_special_tokens=False``.

    For tokenizers other than byte-level BPE, each text is treated as a single pre-token.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._known: dict[bytes, bytes] = {}
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        reserved_chars = set("".join(token.content for token in added_tokens))
        self._punctuation = "".join(
            sorted(set(string.punctuation) - reserved_chars)
        ).encode()
        self._can_cut = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and reserved_chars.isdisjoint(string.whitespace)
            and not any(
                t.rstrip or t.single_word or t.content.isalpha() for t in added_tokens
            )
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._can_cut:
            non_space = data > ord(" ")
            non_space[1:] &= ~(
                _byte_isin(data[:-1], _UNICODE_SPACE_BYTES) & (data[1:] > 127)
            )
            alphanumeric = _byte_isin(
                data, (string.ascii_letters + string.digits).encode()
            )
            is_boundary[1:-1] = non_space[:-1] & _byte_isin(
                data[1:], string.whitespace.encode()
            )
            is_boundary[1:-1] |= alphanumeric[:-1] & _byte_isin(
                data[1:], self._punctuation
            )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _learn(self, pre_token: bytes) -> bytes:
        if self._can_cut and _PLAIN_WORD.fullmatch(pre_token):
            byte_level_text = pre_token.decode("latin-1").translate(_BYTE_TO_CODEPOINT)
            ids = [token.id for token in self._merge(byte_level_text)]
        else:
            text = pre_token.decode(errors="replace")
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        ids = array("I", ids).tobytes()
        if len(self._known) >= _MAX_CACHE_ENTRIES:
            self._known.clear()
        if len(pre_token) <= _MAX_CACHE_KEY_BYTES:
            self._known[pre_token] = ids
        return ids

    def encode(self, texts: pa.Array) -> EncodedBatch:
        data, offsets = to_utf8_buffers(texts)
        boundaries = self._cuts(data, offsets)
        pre_tokens = from_utf8_buffers(data, boundaries).dictionary_encode()
        distinct = pre_tokens.dictionary.to_numpy(zero_copy_only=False)
        get_cached = self._known.get
        ids = [
            get_cached(pre_token) or self._learn(pre_token) for pre_token in distinct
        ]
        ids, id_offsets = to_utf8_buffers(
            pa.array(ids, pa.large_binary()).take(pre_tokens.indices)
        )
        text_offsets = np.searchsorted(boundaries, offsets)
        return EncodedBatch(
            ids.view(np.uint32), id_offsets // ID_BYTES, boundaries, text_offsets
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the per-process encoder, so tasks on the same worker share its cache."""
    return Encoder(definition)


def broadcast_tokenizer(
    spark: SparkSession, tokenizer_file: str | None
) -> Broadcast[str]:
    """Broadcast a ``tokenizers`` JSON file, falling back to the default in ``TOKENIZER_DIR``."""
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
