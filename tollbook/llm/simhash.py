"""Near-duplicate document detection using 64-bit SimHash fingerprints and a pigeonhole join.

Fingerprints are split into blocks of bits. Two fingerprints within Hamming distance d differ in at
most d blocks, so joining on every combination of all but d blocks finds them (Manku, Jain and
Das Sarma, 2007). Oversized buckets are subdivided in the same way using the unmasked bits. No pair
within the distance is missed, and identical fingerprints are deduplicated before the join.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tollbook.functions.columns import array, with_columns, aliased_columns, union_all
from tollbook.llm.components import with_component_ids, with_component_labels
from tollbook.llm.frames import DOCUMENT_KEY, salted_join, quoted_column, sanitize_text
from tollbook.llm.workers import BLOCK_BYTES, apply_row_udf
from tollbook.sources.scratch import materialize

_SEED = 42
_WHITE_SPACE = re.compile(rb"\s")
# The value of each bit in a signed 64-bit integer.
_BIT_MASKS = [*(1 << bit for bit in range(63)), -(1 << 63)]
_BUCKET_KEY = ["mask", "bits"]
_KEY_FIELDS = {
    "unnamed": "key.unnamed",
    "id": "coalesce(string(key.id), '')",
    "hash": "key.hash",
}


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for SimHash fingerprinting and matching.

    Fingerprints use shingles of `shingle_words` words and match at a Hamming distance of at most
    `max_distance`. The other two settings only affect performance: `shared_blocks` is the number
    of blocks a candidate pair must share, and `bucket_size` is the maximum number of fingerprints
    compared pairwise in one bucket.
    """

    shingle_words: int = 3
    max_distance: int = 2
    shared_blocks: int = 4
    bucket_size: int = 256

    def __post_init__(self):
        if min(self.shingle_words, self.shared_blocks) < 1 or self.max_distance < 0:
            raise ValueError(
                "shingles and keys cannot be empty, nor the distance negative"
            )
        if self.bucket_size < 2**self.max_distance:
            raise ValueError(
                "a bucket must hold at least 2 ** max_distance fingerprints"
            )

    def finer_masks(self, mask: int) -> list[int]:
        """Refine `mask` so any close pair that matches under it matches under some new mask."""
        unmasked_bits = [bit for bit in _BIT_MASKS if not mask & bit]
        n_blocks = min(self.shared_blocks + self.max_distance, len(unmasked_bits))
        blocks = [sum(unmasked_bits[offset::n_blocks]) for offset in range(n_blocks)]
        return [
            mask | sum(key_blocks)
            for key_blocks in combinations(blocks, n_blocks - self.max_distance)
        ]


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's `doc_id`, hex `fingerprint` and `component_id` (its group's minimum id).

    Text is split on ASCII whitespace, with A-Z lowercased. Text shorter than a shingle is treated
    as one shingle. Null or blank text has fingerprint zero, which is matched like any other. Rows
    with null or duplicate ids are matched by text; a group with only null ids has a null
    `component_id`. Text is hashed block by block and never truncated. Empty input returns an empty
    result, and other columns are ignored.
    """
    hex_expr = "lower(lpad(hex(node), 16, '0'))"
    fingerprints_df = _compute_fingerprints(docs, settings)
    groups_df = with_component_ids(
        fingerprints_df, "doc_id", find_close_pairs(fingerprints_df, settings)
    )
    return groups_df.select(
        "doc_id", *aliased_columns(fingerprint=hex_expr), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the lowest id with nulls last.

    Ties are broken by the lowest text hash, then by the values of the other columns. All columns
    pass through unchanged regardless of name, and the text is shuffled only once.
    """
    fingerprints_df = _compute_fingerprints(docs, settings)
    groups_df = with_component_labels(
        fingerprints_df, "doc_id", find_close_pairs(fingerprints_df, settings)
    )
    canonical_keys_df = materialize(
        groups_df.groupBy("label").agg(*aliased_columns(key="min(key)")), "keepers"
    )
    tiebreaker_col = F.to_json(
        F.struct(*(quoted_column(name) for name in docs.columns if name != "text"))
    )
    keyed_df = docs.select(
        F.struct("*").alias("row"),
        tiebreaker_col.alias("others"),
        *aliased_columns(key=DOCUMENT_KEY),
    )
    # Flatten the key so the window and join share one shuffle; a struct would be cast between them.
    keyed_df, canonical_keys_df = (
        with_columns(df, **_KEY_FIELDS) for df in (keyed_df, canonical_keys_df)
    )
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(_KEY_FIELDS)} ORDER BY others)"
    )
    deduplicated_df = with_columns(keyed_df, copy=row_number_expr).filter("copy = 1")
    return deduplicated_df.join(
        canonical_keys_df, list(_KEY_FIELDS), "left_semi"
    ).select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash from the bits set in over half the XXH64 shingle hashes."""
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingle_blocks(text.lower(), shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return np.packbits(2 * bit_counts > n_shingles).view(np.int64).item()


def find_close_pairs(
    fingerprints_df: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Find all pairs `a` < `b` of `node` values within `max_distance`. Pairs may be repeated."""
    pending_df = with_columns(
        materialize(fingerprints_df.select("node").distinct(), "distinct"), mask="0L"
    )
    masks, joinable_dfs = [0], []
    while masks:
        mask_entries = (
            f"{mask}L, {array(f'{m}L' for m in settings.finer_masks(mask))}"
            for mask in masks
        )
        entries_df = pending_df.select(
            "node",
            *aliased_columns(mask=f"explode(map({', '.join(mask_entries)})[mask])"),
        )
        # Deduplicate: two oversized buckets can send a fingerprint to the same sub-bucket.
        entries_df = with_columns(
            entries_df.distinct() if joinable_dfs else entries_df, bits="node & mask"
        )
        bucket_sizes_df = (
            entries_df.groupBy(*_BUCKET_KEY)
            .agg(*aliased_columns(size="count(*)"))
            .filter("size > 1")
        )
        members_df = materialize(
            salted_join(entries_df, bucket_sizes_df, _BUCKET_KEY, "node"), "buckets"
        )
        joinable_dfs.append(members_df.filter(f"size <= {settings.bucket_size}"))
        pending_df = members_df.filter(f"size > {settings.bucket_size}")
        masks = [mask for (mask,) in pending_df.select("mask").distinct().collect()]
    left_df, right_df = (
        union_all(joinable_dfs).selectExpr(*_BUCKET_KEY, f"node AS {alias}")
        for alias in "ab"
    )
    match_condition = f"a < b AND bit_count(a ^ b) <= {settings.max_distance}"
    return (
        left_df.join(right_df.hint("merge"), _BUCKET_KEY)
        .filter(match_condition)
        .select("a", "b")
    )


def _compute_fingerprints(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    fingerprint_fn = partial(fingerprint, shingle_words=settings.shingle_words)
    fingerprint_col = apply_row_udf(
        docs.sparkSession, fingerprint_fn, "BIGINT", f"binary({sanitize_text()})"
    )
    fingerprints_df = docs.select(
        "doc_id", *aliased_columns(key=DOCUMENT_KEY), fingerprint_col.alias("node")
    )
    return materialize(fingerprints_df, "fingerprints")


def _iter_shingle_blocks(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles for each text block, carrying trailing words over to the next block."""
    words, n_words, start = [], 0, 0
    while start < len(text):
        whitespace_match = _WHITE_SPACE.search(text, start + BLOCK_BYTES)
        stop = whitespace_match.end() if whitespace_match else len(text)
        block_words = text[start:stop].split()
        words = words[max(len(words) - size + 1, 0) :] + block_words
        n_words, start = n_words + len(block_words), stop
        yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
    if 0 < n_words < size:
        yield iter([b" ".join(words)])
