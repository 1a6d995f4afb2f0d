"""Best-fit packing of documents into training sequences with mixed sources and no duplicates."""

import math
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidebook.llm.frames import materialize

_ITEM_COLUMNS = ("doc_id", "source", "cluster", "total")
_PLACEMENT_SCHEMA = "bin_id long, bin_offset long"
_MAX_COPIES_PER_ROW = 4096


def pack_sequences(
    items: DataFrame, capacity: int, shard_pieces: int = 2048
) -> DataFrame:
    """Pack documents into bins of ``capacity`` tokens, with no source or cluster repeated in a bin.

    ``items`` has ``doc_id``, ``n_tokens``, ``source`` and ``cluster`` (its duplicate group). A null
    source or cluster never conflicts. Only documents longer than a bin are split, into full-size
    pieces and a remainder. The output has one row per piece: those columns, with ``n_tokens`` set
    to the piece's length, plus its ``start_token`` in the document, ``bin_id`` and ``bin_offset``.

    A document with a null or non-positive size yields one row with 0 tokens and no bin. Duplicate
    rows are each packed, ids may be null, and other columns are ignored. Pieces are hash-partitioned
    into shards of about ``shard_pieces`` to avoid skew from a large source or cluster, and each
    shard is packed in descending order of difficulty. Ties are broken by id, and the result does
    not depend on the input partitioning.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    total_tokens = F.greatest(F.col("n_tokens").cast("long"), F.lit(0)).alias("total")
    item_counts = materialize(
        items.select(*_ITEM_COLUMNS[:-1], total_tokens).groupBy(*_ITEM_COLUMNS).count()
    )
    n_pieces = item_counts.selectExpr(
        f"sum(count * greatest(ceil(total / {capacity}), 1))"
    ).first()[0]
    n_shards = math.ceil((n_pieces or 1) / shard_pieces)

    pieces = _explode_pieces(item_counts, capacity).select(
        *("doc_id", "source", "cluster", "start_token", "n_tokens"),
        F.pmod(
            F.xxhash64(*_ITEM_COLUMNS, "copy", "start_token"), F.lit(n_shards)
        ).alias("shard"),
    )
    schema = StructType(
        [*pieces.drop("shard").schema, *StructType.fromDDL(_PLACEMENT_SCHEMA)]
    )
    return pieces.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(shard, capacity, n_shards), schema
    )


def pack_best_fit(
    sizes: list[int], sources: list[int], clusters: list[int], capacity: int
) -> list[tuple[int, int]]:
    """Return each item's bin and offset, in input order. Sources and clusters are bitmasks.

    Open bins are kept sorted by remaining capacity. The search starts at the first bin with enough
    space and continues until it finds one with no source or cluster conflict.
    """
    open_bins: list[tuple[int, int, int, int]] = []
    n_bins, placements = 0, []
    for size, source, cluster in zip(sizes, sources, clusters):
        for i in range(bisect_left(open_bins, (size,)), len(open_bins)):
            remaining, bin_index, bin_sources, bin_clusters = open_bins[i]
            if not (bin_sources & source or bin_clusters & cluster):
                del open_bins[i]
                break
        else:
            remaining = capacity
            bin_index = n_bins
            bin_sources = 0
            bin_clusters = 0
            n_bins += 1
        placements.append((bin_index, capacity - remaining))
        if remaining > size:
            insort(
                open_bins,
                (
                    remaining - size,
                    bin_index,
                    bin_sources | source,
                    bin_clusters | cluster,
                ),
            )
    return placements


def _explode_pieces(item_counts: DataFrame, capacity: int) -> DataFrame:
    """Explode to one row per piece of each copy, numbering copies in two steps to limit array size."""
    batch_starts = f"sequence(0, count - 1, {_MAX_COPIES_PER_ROW})"
    copy_indices = f"sequence(first, least(first + {_MAX_COPIES_PER_ROW}, count) - 1)"
    start_tokens = f"sequence(0, greatest(total - 1, 0), {capacity})"
    return (
        item_counts.selectExpr("*", f"explode({batch_starts}) AS first")
        .selectExpr("*", f"explode({copy_indices}) AS copy")
        .selectExpr("*", f"explode({start_tokens}) AS start_token")
        .selectExpr("*", f"least(total - start_token, {capacity}) AS n_tokens")
    )


def _pack_shard(pieces: pa.Table, capacity: int, n_shards: int) -> pa.Table:
    shard_id = pieces["shard"][0].as_py()
    tiebreakers = [
        (name, "ascending") for name in ("doc_id", "start_token", "source", "cluster")
    ]
    pieces = pieces.append_column(
        "difficulty", _compute_packing_difficulty(pieces, capacity)
    )
    pieces = pieces.sort_by(
        [("difficulty", "descending"), *tiebreakers, ("n_tokens", "descending")]
    )
    pieces = pieces.drop_columns(["shard", "difficulty"])
    sizes = [size for size in pieces["n_tokens"].to_pylist() if size]
    placements = pack_best_fit(
        sizes,
        _encode_bitmasks(pieces["source"]),
        _encode_bitmasks(pieces["cluster"]),
        capacity,
    )
    null_padding = [None] * (len(pieces) - len(sizes))
    bin_ids = [
        bin_index * n_shards + shard_id for bin_index, _ in placements
    ] + null_padding
    offsets = [offset for _, offset in placements] + null_padding
    pieces = pieces.append_column("bin_id", pa.array(bin_ids, pa.int64()))
    return pieces.append_column("bin_offset", pa.array(offsets, pa.int64()))


def _compute_packing_difficulty(pieces: pa.Table, capacity: int) -> pa.Array:
    """Sum the fraction of a bin each piece fills and the fraction of the shard it conflicts with.

    If sorted by length alone, the short pieces of a dominant source would come last, conflict with
    every open bin, and each need a new one.
    """
    sizes = pieces["n_tokens"].to_numpy()
    conflict_counts = np.zeros(len(pieces))
    for labels in (pieces["source"].to_pylist(), pieces["cluster"].to_pylist()):
        counts = Counter(label for label in labels if label is not None)
        conflict_counts = np.maximum(
            conflict_counts, [counts[label] for label in labels]
        )
    return pa.array(
        np.where(sizes > 0, sizes / capacity + conflict_counts / len(pieces), 0)
    )


def _encode_bitmasks(labels: pa.ChunkedArray) -> list[int]:
    """Encode each distinct label in the shard as a unique bit, and null as 0."""
    masks = {None: 0}
    return [masks.setdefault(label, 1 << len(masks)) for label in labels.to_pylist()]
