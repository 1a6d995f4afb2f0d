"""Dictionary-encoded words and sliding-window hashes for a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tidebook.llm.batches import lengths_to_offsets, concat_ranges, segment_sums

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """A batch of texts split into words on ASCII whitespace. Null texts have no words.

    ``codes`` is a flat array of indices into ``vocabulary``, one per word. ``counts`` and
    ``offsets`` give each text's slice of that array.
    """

    def __init__(self, texts: pa.Array) -> None:
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        self.vocabulary = encoded.dictionary
        self.codes = codes[is_word]
        self.counts = segment_sums(
            is_word, lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
        )
        self.offsets = lengths_to_offsets(self.counts)

    def count_where(self, vocabulary_mask: pa.BooleanArray) -> np.ndarray:
        """Count the words in each text that are selected by ``vocabulary_mask``."""
        mask = vocabulary_mask.to_numpy(zero_copy_only=False)
        return segment_sums(mask[self.codes], self.offsets)

    def window_hashes(self, width: int, window_counts: np.ndarray) -> np.ndarray:
        """Return a flat array of 64-bit hashes for each text's first ``window_counts`` windows.

        Each window spans ``width`` words and is truncated at the end of its text. Identical
        windows have the same hash across batches.
        """
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        starts = lengths_to_offsets(self.counts + width)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[concat_ranges(starts[:-1], self.counts)] = word_hashes[self.codes]
        rolling_hashes = np.zeros(starts[-1], np.uint64)
        for step in range(width):
            rolling_hashes *= _HASH_MULTIPLIER
            rolling_hashes += padded[step : step + len(rolling_hashes)]
        return rolling_hashes[concat_ranges(starts[:-1], window_counts)]
