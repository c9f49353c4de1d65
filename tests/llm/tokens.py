"""Helpers to encode with the unmodified tokenizer and generate token boundary edge cases."""

from __future__ import annotations

import os
import random
from functools import cache

from tokenizers import Tokenizer

from plantlake.llm.encoding import DEFAULT_TOKENIZER

FRAGMENTS = [
    *(
        "the",
        "Word",
        "s",
        "ll",
        "'",
        "'s",
        "'re",
        "12",
        "3",
        ".",
        ",",
        "!!",
        "-",
        "é",
        "ß",
        "日本",
    ),
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\x1c",
        "\x00",
        "\x85",
        "\u00a0",
        "\u2009",
    ),
    *("\u1680", "\u205f", "\u3000", "’", "😀", "<|endoftext|>", "<|", "|>"),
]


def generate_edge_case_text(rng: random.Random, n_fragments: int) -> str:
    return "".join(rng.choices(FRAGMENTS, k=n_fragments))


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


def reference_token_ids(text: str | None) -> list[int]:
    return _tokenizer().encode(text or "", add_special_tokens=False).ids
