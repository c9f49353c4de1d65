"""Incremental token counting that avoids re-encoding a whole document after an edit.

Each document has a segment tree whose leaves are short runs of whole pre-tokens and whose nodes
store the character and token counts of their subtrees. An edit locates the leaves it overlaps,
padded by one character on each side because it may shift a pre-token boundary. Only those leaves
are re-encoded, and their ancestors' sums are updated. The root always holds the exact count.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlake.functions.measures import pushdown_barrier
from plantlake.llm.arrays import to_struct_array
from plantlake.llm.documents import unique_column_name
from plantlake.llm.encoding import Encoder, broadcast_tokenizer, encoder_for
from plantlake.llm.tasks import make_text_udf
from plantlake.llm.texts import to_utf8_buffers

LEAF_PRE_TOKENS = 16

_TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"
_EDITS_SCHEMA = "array<struct<start: bigint, end: bigint, replacement: string>>"
_EDIT_RESULT_SCHEMA = f"struct<text: string, tree: {_TREE_SCHEMA}, tokens_before: bigint, reencoded_chars: bigint>"


class TokenTree:
    """Array-backed segment tree. Node 1 is the root, node ``n`` has children ``2n`` and ``2n + 1``,
    and leaves fill the second half. Rows 0 and 1 of ``sums`` hold character and token counts.
    """

    def __init__(self, sums: np.ndarray) -> None:
        self.sums, self.leaves = sums, sums.shape[1] // 2

    @classmethod
    def over(cls, boundaries: np.ndarray) -> TokenTree:
        """Build a tree from pre-token ``boundaries``, given as character and token offsets."""
        n_leaves = 1 << (boundaries.shape[1] // (2 * LEAF_PRE_TOKENS)).bit_length()
        tree = cls(np.zeros((2, 2 * n_leaves), np.int32))
        tree.refill(0, n_leaves, boundaries)
        return tree

    @property
    def chars(self) -> int:
        return int(self.sums[0, 1])

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def locate(self, char_offset: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf containing or nearest to ``char_offset``."""
        char_counts, node, start = self.sums[0], 1, 0
        char_offset = max(min(char_offset, self.chars - 1), 0)
        while node < self.leaves:
            node *= 2
            if char_offset >= start + char_counts[node]:
                start = start + int(char_counts[node])
                node = node + 1
        return node - self.leaves, start, start + int(char_counts[node])

    def refill(self, first_leaf: int, end_leaf: int, boundaries: np.ndarray) -> None:
        """Distribute pre-tokens evenly across the leaf range and update the ancestors' sums."""
        n_leaves = end_leaf - first_leaf
        low = self.leaves + first_leaf
        high = self.leaves + end_leaf
        leaf_bounds = boundaries[
            :, np.arange(n_leaves + 1) * (boundaries.shape[1] - 1) // n_leaves
        ]
        self.sums[:, low:high] = leaf_bounds[:, 1:] - leaf_bounds[:, :-1]
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            children = self.sums[:, 2 * low : 2 * high]
            self.sums[:, low:high] = children[:, ::2] + children[:, 1::2]


@dataclass
class _EditRegion:
    """Adjacent leaves affected by edits. ``parts`` is their new text up to source offset ``done``."""

    first_leaf: int
    start: int
    done: int
    last_leaf: int = 0
    end: int = 0
    parts: list[str] = field(default_factory=list)


def _find_edit_regions(
    tree: TokenTree, text: str, edits: list[dict | None]
) -> list[_EditRegion]:
    valid_edits = (
        edit for edit in edits if edit and None not in (edit["start"], edit["end"])
    )
    sorted_edits = sorted(
        (edit["start"], edit["end"], edit["replacement"] or "") for edit in valid_edits
    )
    regions: list[_EditRegion] = []
    for start, end, replacement in sorted_edits:
        start = min(max(start, regions[-1].done if regions else 0), len(text))
        end = min(max(end, start), len(text))
        first_leaf, leaf_start, _ = tree.locate(start - 1)
        if not regions or first_leaf > regions[-1].last_leaf:
            regions.append(_EditRegion(first_leaf, leaf_start, leaf_start))
        region = regions[-1]
        region.parts += [text[region.done : start], replacement]
        region.done, (region.last_leaf, _, region.end) = end, tree.locate(end)
    for region in regions:
        region.parts.append(text[region.done : region.end])
    return regions


def _pre_token_boundaries(encoder: Encoder, texts: pa.Array) -> list[np.ndarray]:
    """Return each text's pre-token boundaries as character and token offsets."""
    encoded = encoder.encode(texts)
    continuation_offsets = np.flatnonzero(to_utf8_buffers(texts)[0] >> 6 == 2)
    char_offsets = encoded.cuts - np.searchsorted(continuation_offsets, encoded.cuts)
    boundaries = np.stack([char_offsets, encoded.id_offsets])
    return [boundaries[:, start : end + 1] for start, end in pairwise(encoded.firsts)]


def _load_or_build_trees(
    encoder: Encoder, texts: pa.Array, stored_trees: pa.Array
) -> list[TokenTree]:
    new_boundaries = iter(
        _pre_token_boundaries(encoder, texts.filter(stored_trees.is_null()))
    )
    return [
        (
            TokenTree(np.stack([tree["chars"].values, tree["tokens"].values]))
            if tree.is_valid
            else TokenTree.over(next(new_boundaries))
        )
        for tree in stored_trees
    ]


def _edit_and_recount(
    encoder: Encoder, texts: pa.Array, stored_trees: pa.Array, edits: pa.Array
) -> pa.Array:
    trees = _load_or_build_trees(encoder, texts, stored_trees)
    tokens_before = np.array([tree.tokens for tree in trees], np.int64)
    edited_texts = [None] * len(texts)
    dirty_regions = []
    for row, row_edits in enumerate(edits.to_pylist()):
        if row_edits:
            text, parts, cursor = texts[row].as_py(), [], 0
            if trees[row].chars != len(text):
                raise ValueError("A text has changed since its token tree was made.")
            for region in _find_edit_regions(trees[row], text, row_edits):
                parts += [text[cursor : region.start], "".join(region.parts)]
                dirty_regions.append((row, region, parts[-1]))
                cursor = region.end
            edited_texts[row] = "".join(parts) + text[cursor:]

    reencoded_chars = np.zeros(len(texts), np.int64)
    passages = pa.array([passage for _, _, passage in dirty_regions], pa.large_string())
    for (row, region, passage), boundaries in zip(
        dirty_regions, _pre_token_boundaries(encoder, passages)
    ):
        trees[row].refill(region.first_leaf, region.last_leaf + 1, boundaries)
        reencoded_chars[row] += len(passage)
    chars, tokens = (
        pa.array([t.sums[row] for t in trees], pa.list_(pa.int32())) for row in (0, 1)
    )
    return to_struct_array(
        text=pa.array(edited_texts, pa.string()),
        tree=to_struct_array(chars=chars, tokens=tokens),
        tokens_before=tokens_before,
        reencoded_chars=reencoded_chars,
    )


def count_tokens(
    docs: DataFrame,
    edits: Column | None = None,
    tree: Column | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Apply ``edits`` to each row's ``text`` and count its tokens without a shuffle.

    Adds or replaces ``tokens_before``, ``n_tokens``, ``reencoded_chars`` and ``token_tree``. Store
    ``token_tree`` and pass it as ``tree`` with the next edits; rows without a tree are encoded once
    in full.

    ``edits`` is an array of ``start``, ``end`` (code point offsets into the input text, end
    exclusive) and ``replacement``, applied in the sort order of those fields. Edits are clipped to
    the text and so as not to overlap earlier edits. An edit with a null offset is ignored, and a
    null replacement deletes the range. Null text is treated as empty and stays null unless edited.
    Rows are processed independently, so null ids and duplicates need no special handling. Empty
    input produces empty output.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    edit_udf = make_text_udf(
        lambda *columns: _edit_and_recount(encoder_for(tokenizer_bc.value), *columns),
        _EDIT_RESULT_SCHEMA,
    )
    temp_col = unique_column_name(docs, "outcome")
    # Evaluate the edits first: Spark cannot plan a Python UDF whose argument has nested lambdas.
    docs = docs.withColumn(temp_col, pushdown_barrier(F.lit(edits).cast(_EDITS_SCHEMA)))
    docs = docs.withColumn(
        temp_col, edit_udf("text", F.lit(tree).cast(_TREE_SCHEMA), temp_col)
    )
    result = F.col(temp_col)
    columns = {
        "text": F.coalesce(result.text, F.col("text")),
        "tokens_before": result.tokens_before,
        "n_tokens": result.tree.tokens[1].cast("bigint"),
        "reencoded_chars": result.reencoded_chars,
        "token_tree": result.tree,
    }
    return docs.withColumns(columns).drop(temp_col)
