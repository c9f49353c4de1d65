"""Near-duplicate detection using SimHash (Charikar, 2002) and bit-sliced comparison.

Identical fingerprints are deduplicated first. Two fingerprints within Hamming distance ``radius``
match on at least one of any ``radius + 1`` disjoint bit bands, so each goes to one bucket per band.
Oversized buckets are split the same way on their non-constant bits, which bounds task size without
missing any match. Each bucket is compared in bit slices and emits a spanning forest, not all pairs.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from plantlake.llm.arrays import (
    unpack_bits,
    expand_ranges,
    pack_bits,
    lengths_to_offsets,
    find_run_boundaries,
)
from plantlake.llm.documents import document_key, unique_column_name
from plantlake.llm.tasks import map_groups, make_text_udf
from plantlake.llm.texts import LOWER_CASE, Words
from plantlake.operators.components import connected_components
from plantlake.operators.joins import salted_join, union_by_name
from plantlake.session import materialize

SHINGLE_WORDS = 4
RADIUS = 4
BUCKET_ROWS = 8192

_SEED = 42
_LANES = 64
_ALL_LANES = np.uint64(2**_LANES - 1)
_BYTE_BITS = unpack_bits(np.arange(256))[:, :8].astype(np.float64)
# Number of blocks compared per batch, sized so that their counters fit in the CPU cache.
_BLOCKS_AT_ONCE = 1 << 14


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words(texts, LOWER_CASE)
    text_starts = words.firsts[:-1]
    text_ends = words.firsts[1:]
    shingle_counts = np.maximum(
        text_ends - text_starts - shingle_words + 1, text_ends > text_starts
    )
    text_indices, starts = expand_ranges(text_starts, text_starts + shingle_counts)
    stops = np.minimum(starts + shingle_words, text_ends[text_indices])
    data = words.data.tobytes()
    spans = zip(words.edges[starts].tolist(), (words.edges[stops] - 1).tolist())
    hashes = np.array(
        [xxh64_intdigest(data[start:stop], _SEED) for start, stop in spans], "u8"
    )
    # Per-byte histograms need 8 passes over the hashes instead of 64.
    set_bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BYTE_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        pack_bits(2 * np.hstack(set_bit_counts) > shingle_counts[:, None]).view(
            np.int64
        )
    )


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's SimHash as a bigint: the bits set in over half of its shingles' XXH64 hashes.

    A-Z is lower-cased and every occurrence of a shingle counts. A text with fewer than
    ``shingle_words`` words forms a single shingle; null or wordless texts have fingerprint zero.
    """
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )(text)


def _carry_save(
    total: np.ndarray, a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Add three bits in every lane; return the sum bits and the carry bits."""
    partial_sum = total ^ a
    return partial_sum ^ b, (total & a) | (partial_sum & b)


def _find_matching_lanes(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block's active lanes; return matching probe and lane indices.

    Each lane's Hamming distance is a bit-sliced counter in ``counter_bits``, initialised to
    overflow once it exceeds ``radius``. A block is pruned when all its lanes have overflowed.
    """
    width = max(radius.bit_length(), 2)
    initial_count = (1 << width) - 1 - radius
    counter_bits = [
        np.full(len(probes), _ALL_LANES * (initial_count >> d & 1))
        for d in range(width)
    ]
    probe_indices = np.arange(len(probes))
    for low_bit in range(0, 64, 4):
        # The arithmetic shift copies one bit of the probe into all lanes.
        mismatches = [
            planes[bit][blocks] ^ (probes << (63 - bit) >> 63).view(np.uint64)
            for bit in range(low_bit, low_bit + 4)
        ]
        counter_bits[0], twos_a = _carry_save(counter_bits[0], *mismatches[:2])
        counter_bits[0], twos_b = _carry_save(counter_bits[0], *mismatches[2:])
        counter_bits[1], carry = _carry_save(counter_bits[1], twos_a, twos_b)
        for i in range(2, width):
            counter_bits[i], carry = counter_bits[i] ^ carry, counter_bits[i] & carry
        lane_masks = lane_masks & ~carry
        if not lane_masks.all():
            active = np.flatnonzero(lane_masks)
            state = (probe_indices, probes, blocks, lane_masks, *counter_bits)
            probe_indices, probes, blocks, lane_masks, *counter_bits = (
                values[active] for values in state
            )
    match_indices, lane_indices = np.nonzero(unpack_bits(lane_masks))
    return probe_indices[match_indices], lane_indices


def _unite(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge edges into a union-find forest in place, keeping all paths fully compressed."""
    while (disjoint := roots[src] != roots[dst]).any():
        src = roots[src[disjoint]]
        dst = roots[dst[disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := roots[roots], roots):
            roots[:] = compressed


def _find_spanning_edges(members: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Compare fingerprints pairwise within each bucket; return a spanning forest of the matches."""
    fingerprints = members["fingerprint"].to_numpy()
    bucket_offsets = find_run_boundaries(members["bucket"].to_numpy())
    scan_starts = np.arange(len(fingerprints)) + 1
    scan_ends = np.repeat(bucket_offsets[1:], np.diff(bucket_offsets))
    start_blocks = scan_starts // _LANES
    end_blocks = np.where(scan_starts < scan_ends, -(-scan_ends // _LANES), 0)
    # Bit plane b holds bit b of every fingerprint, packed 64 per machine word.
    planes = pack_bits(
        unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % _LANES))).T
    ).reshape(64, -1)

    roots = np.arange(len(fingerprints))
    block_offsets = lengths_to_offsets(np.maximum(end_blocks - start_blocks, 0))
    for start, stop in pairwise(
        find_run_boundaries(block_offsets[:-1] // _BLOCKS_AT_ONCE)
    ):
        probe_indices, blocks = expand_ranges(
            start_blocks[start:stop], end_blocks[start:stop]
        )
        probe_indices += start
        skip_low = np.maximum(scan_starts[probe_indices] - blocks * _LANES, 0).astype(
            np.uint64
        )
        skip_high = np.maximum(
            (blocks + 1) * _LANES - scan_ends[probe_indices], 0
        ).astype(np.uint64)
        lane_masks = (_ALL_LANES << skip_low) & (_ALL_LANES >> skip_high)
        match_indices, lane_indices = _find_matching_lanes(
            planes, fingerprints[probe_indices], blocks, lane_masks, radius
        )
        _unite(
            roots,
            probe_indices[match_indices],
            blocks[match_indices] * _LANES + lane_indices,
        )
    has_parent = roots != np.arange(len(fingerprints))
    return pa.record_batch(
        {"one": fingerprints[has_parent], "other": fingerprints[roots[has_parent]]}
    )


def _partition_bitmask(bits: Column, num_masks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``num_masks`` masks."""
    positions = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda pos: F.getbit(bits, pos) == 1
    )
    one = F.lit(1).cast("bigint")
    zero = F.lit(0).cast("bigint")

    def build_mask(mask_index: Column) -> Column:
        mask_positions = F.filter(
            positions, lambda _, index: index % num_masks == mask_index
        )
        return F.aggregate(
            mask_positions,
            zero,
            lambda acc, pos: acc.bitwiseOR(F.call_function("shiftleft", one, pos)),
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_masks - 1)), build_mask)


def _split_buckets(members: DataFrame, bucket: Column, band_masks: Column) -> DataFrame:
    exploded = members.select(
        "fingerprint", bucket.alias("bucket"), F.explode(band_masks).alias("part")
    )
    band_value = F.col("fingerprint").bitwiseAND(F.col("part"))
    return exploded.select(
        F.xxhash64("bucket", "part", band_value).alias("bucket"), "fingerprint"
    )


def link_fingerprints(
    fingerprints: DataFrame, radius: int = RADIUS, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return edges (``one``, ``other``) between distinct ``fingerprint`` values. They yield the
    same connected components as all pairs within ``radius`` bits, regardless of ``bucket_rows``.
    """
    if not 0 <= radius < bucket_rows.bit_length():
        raise ValueError("A bucket must have room for 2 ** radius fingerprints.")
    band_masks = pack_bits(
        np.arange(64) % (radius + 1) == np.arange(radius + 1)[:, None]
    )
    members = _split_buckets(
        fingerprints,
        F.lit(0),
        F.lit(band_masks.view(np.int64).tolist()).cast("array<bigint>"),
    )
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    bounded_members = []
    while True:
        bucket_stats = members.groupBy("bucket").agg(
            F.count("*").alias("rows"), varying_bits.alias("bits")
        )
        oversized = materialize(
            bucket_stats.filter(F.col("rows") > bucket_rows), "crowded"
        )
        if oversized.isEmpty():
            break
        split_masks = oversized.select(
            "bucket", _partition_bitmask(F.col("bits"), radius + 1).alias("parts")
        )
        with_masks = materialize(
            salted_join(members, split_masks, "bucket", salt="fingerprint"), "buckets"
        )
        bounded_members.append(with_masks.filter(F.col("parts").isNull()).drop("parts"))
        members = _split_buckets(with_masks, F.col("bucket"), F.col("parts"))
    find_edges = partial(_find_spanning_edges, radius=radius)
    all_members = union_by_name(*bounded_members, members)
    return map_groups(
        all_members, "bucket", "fingerprint", find_edges, "one bigint, other bigint"
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    columns = document_key().alias("key"), fingerprint("text", shingle_words).alias(
        "fingerprint"
    )
    return materialize(docs.select(*columns), "fingerprints")


def _find_components(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum document ``key`` and ``component``."""
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key")), "distinct"
    )
    components = connected_components(link_fingerprints(nodes, radius), "one", "other")
    joined = nodes.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row. The component id is
    the smallest id transitively connected through fingerprints within ``radius`` bits.

    Null and empty texts have fingerprint zero and are matched normally; long texts are not
    truncated. Duplicate rows are preserved. ``component_id`` is null only if every id in the group
    is null. Extra columns are ignored, and empty input produces empty output.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words)
    nodes = _find_components(fingerprints, radius)
    component_stats = nodes.groupBy("component").agg(
        F.min("key").alias("least"), F.count("*").alias("size")
    )
    nodes = salted_join(
        nodes,
        component_stats.filter(F.col("size") > 1),
        "component",
        salt="fingerprint",
    )
    component_ids = nodes.select(
        "fingerprint", F.coalesce("least", "key").doc_id.alias("component_id")
    )
    joined = salted_join(fingerprints, component_ids, "fingerprint", salt="key")
    return joined.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept. Ties are broken by the text hash, then arbitrarily
    among rows with the same id and text.
    """
    key_col = unique_column_name(docs, "key")
    nodes = _find_components(_fingerprint_documents(docs, shingle_words), radius)
    canonical_keys = (
        nodes.groupBy("component").agg(F.min("key").alias(key_col)).select(key_col)
    )
    canonical_docs = docs.withColumn(key_col, document_key()).join(
        canonical_keys, key_col, "left_semi"
    )
    return canonical_docs.dropDuplicates([key_col]).drop(key_col)
