"""SentencePiece encoding with seeded BPE-dropout (Provilkov et al., 2020), and decoding.

Candidate merges are processed in priority order. A merge is skipped if a hash of the seed,
document, position and merged piece falls below the dropout rate. A word's segmentation therefore
varies by occurrence and seed, but is deterministic across executors and retries.
"""

from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.llm.batches import (
    limit_arrow_batch_size,
    pack_list_array,
    unpack_list_array,
    lengths_to_offsets,
    unpack_binary_array,
)
from tidebook.llm.piece_model import PieceModel

# Words up to this many characters are merged in vectorised passes; longer ones use a heap.
_SHORT_WORD = 256
_POSITION_MASK = 2**32 - 1
_TOMBSTONE = -1
_UINT64_MASK = 2**64 - 1


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    dropout: float = 0.1,
    seed: int = 0,
    output: str = "pieces",
) -> DataFrame:
    """Encode ``text`` as piece ids in the ``output`` column, replacing it if it exists.

    Without dropout the ids match SentencePiece's, except that a literal U+2581 is encoded as bytes
    so that it does not decode as a space. Null and empty texts produce no pieces. Rows with the
    same id (including null) and text are encoded identically. All other columns are preserved, and
    no shuffle is needed.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be between 0 and 1")

    @F.arrow_udf("array<int>")
    def encode_texts(texts: pa.Array, keys: pa.Array) -> pa.Array:
        return encode_batch(
            model, texts.to_pylist(), keys.to_numpy().view(np.uint64), dropout
        )

    # Marked nondeterministic only to stop the optimiser rerunning the UDF for each column reference.
    encode_udf = encode_texts.asNondeterministic()
    pieces = encode_udf(F.col("text").cast("string"), F.xxhash64(F.lit(seed), "doc_id"))
    return limit_arrow_batch_size(docs).withColumn(output, pieces)


def decode_pieces(
    df: DataFrame, model: PieceModel, pieces: str = "pieces", output: str = "decoded"
) -> DataFrame:
    """Decode the ids in ``pieces`` to text in the ``output`` column, replacing it if it exists.

    Null and empty lists decode to an empty string, and control pieces are omitted. Null ids,
    unknown ids and invalid UTF-8 bytes become U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return pa.array(decode_batch(model, ids), pa.string())

    return limit_arrow_batch_size(df).withColumn(output, decode_ids(pieces))


def encode_batch(
    model: PieceModel, texts: list[str | None], keys: np.ndarray, dropout: float
) -> pa.ListArray:
    """Encode each text as piece ids, using its 64-bit key to seed merge dropout."""
    texts = [model.prefix + text if text else "" for text in texts]
    lengths = np.array([len(text) for text in texts], np.int64)
    offsets = lengths_to_offsets(lengths)
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<i4")
    merge_queue = _MergeQueue(model, code_points, offsets, keys, dropout)
    merge_queue.run()

    live_positions = np.flatnonzero(merge_queue.symbols[:-1] != _TOMBSTONE)
    ids = merge_queue.symbols[live_positions]
    offsets = np.searchsorted(live_positions, offsets)
    is_unknown = ids == model.unknown
    unknown_code_points = code_points[live_positions[is_unknown]]
    widths = np.ones(len(ids), np.int64)
    widths[is_unknown] += np.searchsorted(
        [0x80, 0x800, 0x10000], unknown_code_points, side="right"
    )
    ids = np.repeat(ids, widths)
    fallback_bytes = np.frombuffer(
        unknown_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    ids[ids == model.unknown] = model.byte_ids[fallback_bytes]
    return pack_list_array(ids, lengths_to_offsets(widths)[offsets])


def decode_batch(model: PieceModel, pieces: pa.Array) -> list[str]:
    """Decode each list of piece ids to text."""
    ids, offsets = unpack_list_array(pieces)
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown).astype(
        np.int32
    )
    data, byte_offsets = unpack_binary_array(model.surfaces.take(ids), np.uint8)
    return [
        data[start:end].tobytes().decode(errors="replace").removeprefix(model.prefix)
        for start, end in pairwise(byte_offsets[offsets].tolist())
    ]


class _MergeQueue:
    """A queue of candidate merges over a batch of texts, stored as one linked list of symbols.

    No piece spans two characters that are never adjacent in the vocabulary, so the texts split
    into words that can be merged independently. ``_queue`` holds the priority of merging each
    symbol with the next: the rank of the merged piece, then the position.
    """

    def __init__(
        self,
        model: PieceModel,
        code_points: np.ndarray,
        offsets: np.ndarray,
        keys: np.ndarray,
        dropout: float,
    ) -> None:
        self._model = model
        self._skip_below = round(dropout * 2**32)
        self._priorities = model.ranks.astype(np.int64) << 32
        self._nothing = self._priorities[model.unknown]
        # A sentinel terminates the list and also acts as the first symbol's predecessor.
        self.symbols = np.append(model.symbols(code_points), np.int32(model.unknown))
        end = len(code_points)
        positions = np.arange(end + 1, dtype=np.int32)
        self._keys = np.repeat(keys - offsets[:-1].astype(np.uint64), np.diff(offsets))

        is_start = np.append(True, ~model.may_join(self.symbols))
        is_start[offsets] = True
        self._bounds = np.flatnonzero(is_start)
        self._preceding = positions - 1
        self._following = positions + 1
        self._preceding[self._bounds] = self._following[self._bounds - 1] = end
        self._products = model.merged(self.symbols, self.symbols[self._following])
        self._queue = self._priorities.take(self._products) | positions

    def run(self) -> None:
        """Process all candidate merges, including those created by earlier merges."""
        words = np.column_stack([self._bounds[:-1], self._bounds[1:]])
        lengths = np.diff(self._bounds)
        for start, end in words[lengths > _SHORT_WORD].tolist():
            self._run_heap(start, end)
        words = words[(lengths > 1) & (lengths <= _SHORT_WORD)]
        while len(words):
            best = np.minimum.reduceat(self._queue, words.ravel())[::2]
            pending = np.flatnonzero(best < self._nothing)
            words = words.take(pending, axis=0)
            self._take(best.take(pending) & _POSITION_MASK)

    def _run_heap(self, start: int, end: int) -> None:
        """Process one long word in O(n log n), popping one candidate at a time from a heap."""
        arrays = (
            self._queue,
            self.symbols,
            self._products,
            self._preceding,
            self._following,
        )
        queue, symbols, merged_ids, preceding, following = map(memoryview, arrays)
        priorities = memoryview(self._priorities)
        no_merge = int(self._nothing)
        lookup_merge = lru_cache(2**16)(
            lambda left, right: int(self._model.merged(left, right))
        )
        key = int(self._keys[start])
        heap = queue[start:end].tolist()
        heapify(heap)
        while (best := heappop(heap)) < no_merge:
            pos = best & _POSITION_MASK
            if (
                queue[pos] != best
                or _hash_candidate(key + pos, merged_ids[pos]) < self._skip_below
            ):
                continue
            right_pos = following[pos]
            symbols[pos], symbols[right_pos], queue[right_pos] = (
                merged_ids[pos],
                _TOMBSTONE,
                no_merge,
            )
            following[pos], preceding[following[right_pos]] = following[right_pos], pos
            for changed in (preceding[pos], pos):
                merged_ids[changed] = lookup_merge(
                    symbols[changed], symbols[following[changed]]
                )
                queue[changed] = priorities[merged_ids[changed]] | changed
                heappush(heap, queue[changed])

    def _take(self, positions: np.ndarray) -> None:
        """Apply the merges at ``positions`` (one per word), except those skipped by dropout."""
        self._queue[positions] = self._nothing
        keyed_positions = self._keys.take(positions) + positions.view(np.uint64)
        positions = positions[
            _hash_candidate(
                keyed_positions, self._products.take(positions).astype(np.uint64)
            )
            >= self._skip_below
        ]
        right_positions = self._following.take(positions).astype(np.intp)
        next_positions = self._following.take(right_positions)
        self.symbols[positions], self.symbols[right_positions] = (
            self._products.take(positions),
            _TOMBSTONE,
        )
        self._queue[right_positions] = self._nothing
        self._following[positions], self._preceding[next_positions] = (
            next_positions,
            positions,
        )

        changed = np.concatenate([self._preceding.take(positions), positions])
        next_symbols = self.symbols.take(self._following.take(changed))
        merged_ids = self._model.merged(self.symbols.take(changed), next_symbols)
        self._products[changed] = merged_ids
        self._queue[changed] = self._priorities.take(merged_ids) | changed


def _hash_candidate(
    keyed_position: np.ndarray | int, merged_id: np.ndarray | int
) -> np.ndarray | int:
    """Return a uniform 32-bit hash of a keyed position and merged piece id, based on SplitMix64."""
    state = (keyed_position * 0x9E3779B97F4A7C15 + merged_id) & _UINT64_MASK
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        state = (state ^ state >> 31) * multiplier & _UINT64_MASK
    return state >> 32
