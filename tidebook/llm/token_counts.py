"""Byte-level BPE token counting without materialising the token sequences."""

import json
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tidebook.llm.batches import limit_arrow_batch_size

# The published byte-level BPE pre-tokenizer pattern, which splits text into words before merging.
_WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_MAX_CACHED_WORDS = 1_200_000
_MAX_CACHED_WORD_BYTES = 40

# Merge table indexed by symbol id: merges[left][right] = (rank, merged symbol id).
Merges = list[dict[int, tuple[int, int]]]


def count_tokens(
    docs: DataFrame, tokenizer_path: str, output_col: str = "n_tokens"
) -> DataFrame:
    """Count the tokens in ``text``, adding or replacing the column ``output_col``.

    ``tokenizer_path`` is a byte-level BPE ``tokenizer.json`` on the driver. Each special token in
    the text counts as one token, and none are added. Null and empty texts have 0 tokens.
    Rows are counted independently, with no shuffle, and other columns are preserved.
    """
    merges, special_tokens = read_tokenizer(tokenizer_path)
    # Each worker process fills its own copy of the empty cache and reuses it across tasks.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (merges, special_tokens, {})
    )

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(*broadcast_state.value)
        for texts in batches:
            yield pa.array(
                [counter.count(text or "") for text in texts.to_pylist()], pa.int64()
            )

    return limit_arrow_batch_size(docs).withColumn(
        output_col, count_tokens_udf(F.col("text").cast("string"))
    )


def read_tokenizer(path: str) -> tuple[Merges, list[str]]:
    """Load the merges and special tokens from a tokenizer file. Symbol ids 0-255 are raw bytes."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    preserves_text = not (
        spec.get("normalizer") or pre_tokenizer.get("add_prefix_space")
    )
    if (
        not preserves_text
        or pre_tokenizer.get("type") != "ByteLevel"
        or model.get("ignore_merges")
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    symbol_ids = {character: byte for byte, character in _bytes_to_unicode().items()}
    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    for left, right in pairs:
        symbol_ids.setdefault(left + right, len(symbol_ids))
    merges: Merges = [{} for _ in symbol_ids]
    for rank, (left, right) in enumerate(pairs):
        merges[symbol_ids[left]][symbol_ids[right]] = (rank, symbol_ids[left + right])
    return merges, [token["content"] for token in spec.get("added_tokens", [])]


def _bytes_to_unicode() -> dict[int, str]:
    """Map bytes to tokenizer characters: visible ones to themselves, the rest to U+0100 and up."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    identity_map = {byte: chr(byte) for byte in range(256)}
    return identity_map | {byte: chr(256 + i) for i, byte in enumerate(remapped_bytes)}


class TokenCounter:
    """A BPE token counter with a bounded cache of counts for short words."""

    def __init__(
        self, merges: Merges, special_tokens: list[str], cache: dict[str, int]
    ) -> None:
        self._merges, self._cache = merges, cache
        self._find_words = regex.compile(_WORD).findall
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._split = regex.compile(
            "|".join(map(regex.escape, longest_first)) or "(?!)"
        ).split

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``, counting each special token as one."""
        segments = self._split(text)
        get_cached = self._cache.get
        n_tokens = len(segments) - 1
        for segment in segments:
            for word in self._words(segment):
                n_tokens += get_cached(word) or self._count_word(word)
        return n_tokens

    def _words(self, text: str) -> list[str]:
        """Pre-tokenize ``text`` into words.

        Regex engines disagree on which recently added Unicode characters are letters, so text with
        recent or non-printable characters falls back to the slower pre-tokenizer that the
        vocabulary was trained with.
        """
        if text.isascii() or text.replace("\n", "").isprintable():
            return self._find_words(text, concurrent=False)
        spans = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
        return [text[start:end] for _, (start, end) in spans]

    def _count_word(self, word: str) -> int:
        word_bytes = word.encode()
        n_tokens = len(word_bytes) - count_merges(word_bytes, self._merges)
        if len(word_bytes) <= _MAX_CACHED_WORD_BYTES:
            if len(self._cache) >= _MAX_CACHED_WORDS:
                self._cache.clear()
            self._cache[word] = n_tokens
        return n_tokens


def count_merges(word: bytes, merges: Merges) -> int:
    """Count the BPE merges applied to one word, in O(n log n).

    The symbols form a linked list, and a heap orders the adjacent pairs by rank, then position.
    A heap entry is skipped as stale if either of its symbols has changed.
    """
    # The trailing None is a sentinel for both ends of the list, since index -1 wraps around to it.
    symbols: list[int | None] = [*word, None]
    next_positions = list(range(1, len(symbols) + 1))
    prev_positions = list(range(-1, len(symbols)))
    heap = [
        (merge[0], pos, merge[1], left, symbols[pos + 1])
        for pos, left in enumerate(word)
        if (merge := merges[left].get(symbols[pos + 1]))
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        _, pos, merged, left, right = heappop(heap)
        right_pos = next_positions[pos]
        if symbols[pos] != left or symbols[right_pos] != right:
            continue
        n_merges += 1
        symbols[pos], symbols[right_pos] = merged, None
        prev_pos = prev_positions[pos]
        next_pos = next_positions[right_pos]
        next_positions[pos], prev_positions[next_pos] = next_pos, pos
        if merge := merges[merged].get(symbols[next_pos]):
            heappush(heap, (merge[0], pos, merge[1], merged, symbols[next_pos]))
        if prev_pos >= 0 and (merge := merges[symbols[prev_pos]].get(merged)):
            heappush(heap, (merge[0], prev_pos, merge[1], symbols[prev_pos], merged))
    return n_merges
