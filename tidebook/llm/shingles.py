"""Per-document word shingle sets, ordered by ascending document frequency across the corpus.

Shingle hashes are several times larger than the source text, so they are never shuffled row by
row. Documents are hash-partitioned into blocks. Each block counts its shingles locally and sends
packed 32-bit tags to their hash buckets, which return totals only for tags seen at least twice.
Tag collisions inflate counts, which can change the order of a set but never its contents.
"""

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.llm.batches import (
    lengths_to_offsets,
    pack_binary_array,
    unpack_binary_array,
)
from tidebook.llm.frames import (
    DOCUMENT_KEY,
    select_keyed_texts,
    get_shuffle_partitions,
    materialize,
)
from tidebook.llm.words import Words
from tidebook.operators.skew import broadcast_if_small

_BLOCK_BYTES = 6 * 2**20
_ROW_BYTES = 64
_COUNTS_SCHEMA = "block int, bucket int, tags binary, counts binary"
_SETS_SCHEMA = "text_hash long, size long, digest binary, shared binary"


def shingle_sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the shingle set ``size`` for each row of ``docs``.

    Sets with enough shared shingles to reach the similarity ``threshold`` also get a ``digest``
    and ``shared``: the shingles that occur in other documents, packed as ascending 64-bit tokens.
    A token's top byte is its log-scaled frequency, so the rarest shingles sort first.

    Rows with the same id and text hash to the same block. To limit skew, a key that exceeds the
    block size is reduced to two rows, enough to mark its shingles as shared, and the resulting
    set is joined back to all of its rows.
    """
    texts = select_keyed_texts(docs)
    key = F.struct(*DOCUMENT_KEY)
    sum_bytes = F.sum(F.octet_length("text") + _ROW_BYTES).alias("bytes")
    key_sizes = materialize(texts.groupBy(key.alias("key")).agg(sum_bytes))
    total_bytes, max_key_bytes = key_sizes.selectExpr(
        "nvl(sum(bytes), 0)", "nvl(max(bytes), 0)"
    ).first()
    n_blocks = max(
        math.ceil(total_bytes / _BLOCK_BYTES), get_shuffle_partitions(docs.sparkSession)
    )
    if max_key_bytes <= _BLOCK_BYTES:
        return _build_sets_by_block(texts, n_blocks, width, threshold)

    skewed_keys = broadcast_if_small(
        key_sizes.filter(F.col("bytes") > _BLOCK_BYTES).select("key")
    )
    join_condition = key == F.col("key")
    skewed_texts = texts.join(skewed_keys, join_condition, "left_semi")
    representatives = materialize(skewed_texts.distinct())
    reduced_texts = (
        texts.join(skewed_keys, join_condition, "left_anti")
        .union(representatives)
        .union(representatives)
    )
    sets = materialize(_build_sets_by_block(reduced_texts, n_blocks, width, threshold))
    skewed_sets = broadcast_if_small(
        sets.join(skewed_keys, join_condition, "left_semi").distinct()
    )
    expanded_sets = (
        skewed_texts.select(key.alias("key"))
        .join(skewed_sets, join_condition)
        .drop("key")
    )
    return sets.join(skewed_keys, join_condition, "left_anti").union(expanded_sets)


def _build_sets_by_block(
    texts: DataFrame, n_blocks: int, width: int, threshold: Fraction
) -> DataFrame:
    block_id = F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(n_blocks)).cast("int")
    by_block = texts.withColumn("block", block_id).groupBy("block")
    shared_counts = (
        by_block.applyInArrow(
            lambda rows: _count_block_shingles(rows, width, n_blocks), _COUNTS_SCHEMA
        )
        .groupBy("bucket")
        .applyInArrow(_aggregate_bucket_counts, _COUNTS_SCHEMA)
    )
    return by_block.cogroup(shared_counts.groupBy("block")).applyInArrow(
        lambda rows, counts: _build_ordered_sets(
            rows, counts, width, n_blocks, threshold
        ),
        f"doc_id {dict(texts.dtypes)['doc_id']}, {_SETS_SCHEMA}",
    )


def _hash_distinct_shingles(
    rows: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = Words(pc.ascii_lower(rows["text"].combine_chunks()))
    window_counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    hashes = words.window_hashes(width, window_counts)
    offsets = lengths_to_offsets(window_counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = _find_run_starts(hashes)
    is_first[offsets[:-1][window_counts > 0]] = True
    return hashes[is_first], lengths_to_offsets(is_first)[offsets]


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_run_start


def _compute_slots(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map shingle hashes to counter slots: bucket id in the high 32 bits, tag in the low 32."""
    return ((hashes >> 32) * n_buckets >> 32 << 32) | (hashes & 0xFFFFFFFF)


def _count_block_shingles(rows: pa.Table, width: int, n_buckets: int) -> pa.Table:
    """Return one row per bucket with this block's tags and their local document frequencies."""
    slots = np.sort(_compute_slots(_hash_distinct_shingles(rows, width)[0], n_buckets))
    run_starts = np.flatnonzero(_find_run_starts(slots))
    counts = np.diff(run_starts, append=len(slots))
    slots = slots[run_starts]
    bucket_ids = (slots >> 32).astype(np.int32)
    bucket_starts = np.flatnonzero(_find_run_starts(bucket_ids))
    block_ids = pa.repeat(rows["block"][0], len(bucket_starts))
    return _build_counts_table(
        block_ids,
        bucket_ids[bucket_starts],
        slots,
        counts,
        np.append(bucket_starts, len(slots)),
    )


def _aggregate_bucket_counts(rows: pa.Table) -> pa.Table:
    """Sum one bucket's counts by tag and return each block's tags whose total exceeds one."""
    tags, offsets = unpack_binary_array(rows["tags"], np.uint32)
    counts, _ = unpack_binary_array(rows["counts"], np.uint32)
    sorted_keys = np.sort(
        tags.astype(np.uint64) << 32 | np.arange(len(tags), dtype=np.uint64)
    )
    order = sorted_keys.astype(np.uint32)
    run_starts = np.flatnonzero(_find_run_starts(sorted_keys >> 32))
    sums = np.add.reduceat(counts[order], run_starts, dtype=np.uint64).clip(
        max=2**32 - 1
    )
    totals = np.empty_like(counts)
    totals[order] = np.repeat(sums, np.diff(run_starts, append=len(tags)))
    is_shared = totals > 1
    offsets = lengths_to_offsets(is_shared)[offsets]
    shared_counts = _build_counts_table(
        rows["block"], rows["bucket"], tags[is_shared], totals[is_shared], offsets
    )
    return shared_counts.filter(np.diff(offsets) > 0)


def _build_counts_table(
    block_ids, bucket_ids, tags: np.ndarray, counts: np.ndarray, offsets
) -> pa.Table:
    packed = [
        pack_binary_array(values.astype(np.uint32), offsets)
        for values in (tags, counts)
    ]
    return pa.table(
        [block_ids, bucket_ids, *packed], ["block", "bucket", "tags", "counts"]
    )


def _lookup_document_frequencies(
    slots: np.ndarray, shared_counts: pa.Table
) -> np.ndarray:
    """Look up each slot's document frequency in ``shared_counts``, defaulting to 1."""
    if not shared_counts.num_rows:
        return np.ones(len(slots), np.uint32)
    tags, offsets = unpack_binary_array(shared_counts["tags"], np.uint32)
    counts, _ = unpack_binary_array(shared_counts["counts"], np.uint32)
    bucket_ids = np.repeat(
        shared_counts["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
    )
    indices = pc.index_in(slots, pa.array(bucket_ids << 32 | tags))
    return pc.take(counts, indices).fill_null(1).to_numpy()


def _build_ordered_sets(
    rows: pa.Table,
    shared_counts: pa.Table,
    width: int,
    n_buckets: int,
    threshold: Fraction,
) -> pa.Table:
    hashes, offsets = _hash_distinct_shingles(rows, width)
    frequencies = _lookup_document_frequencies(
        _compute_slots(hashes, n_buckets), shared_counts
    )
    is_shared = frequencies > 1
    log_frequencies = (3 * np.log2(frequencies[is_shared])).astype(np.uint64)
    tokens = log_frequencies << 56 | hashes[is_shared] >> 8
    token_offsets = lengths_to_offsets(is_shared)[offsets]

    sizes = np.diff(offsets)
    is_candidate = (
        np.diff(token_offsets) * threshold.denominator >= sizes * threshold.numerator
    )
    digests = [None] * len(sizes)
    shared_tokens = [None] * len(sizes)
    for row in np.flatnonzero(is_candidate & (sizes > 0)):
        digests[row] = xxhash.xxh3_128_digest(
            hashes[offsets[row] : offsets[row + 1]].tobytes()
        )
        shared_tokens[row] = np.sort(
            tokens[token_offsets[row] : token_offsets[row + 1]]
        ).tobytes()
    columns = [
        sizes,
        pa.array(digests, pa.binary()),
        pa.array(shared_tokens, pa.binary()),
    ]
    return pa.table(
        [*rows.select(DOCUMENT_KEY).columns, *columns],
        [*DOCUMENT_KEY, "size", "digest", "shared"],
    )
