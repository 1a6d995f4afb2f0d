"""Text statistics used by the quality rules, computed over each full text in one pass."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidebook.llm.batches import unpack_binary_array, concat_ranges, segment_sums
from tidebook.llm.words import Words

REPEAT_WINDOW = 5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    a an and are as at be by for from have in is it of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
""".split()

# The UTF-8 bytes that each signal counts. Bytes >= 0xC0 are lead bytes of non-ASCII characters.
_COUNTED_BYTES = {
    "word_chars": [
        b for b in (*range(0x80), *range(0xC0, 0x100)) if chr(b) not in " \t\n\v\f\r"
    ],
    "n_symbols": list(b"#*$%&|<>"),
    "n_letters": [*string.ascii_letters.encode(), *range(0xC0, 0x100)],
    "n_capitals": list(string.ascii_uppercase.encode()),
    "n_exclamations": list(b"!"),
    "n_sentence_marks": list(b".?!"),
}

SIGNALS = (
    "n_words",
    *_COUNTED_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
    "n_stop_words",
    "n_bare_marks",
)


def compute_text_signals(text: Column) -> Column:
    """Return a struct of the ``SIGNALS`` for a text, all 0 if the text is null or empty.

    Line counts exclude blank lines. ``n_repeat_words`` counts words covered by a 5-gram that occurs
    more than once in the text, ``n_stutters`` counts words equal to the previous word, and
    ``n_bare_marks`` counts punctuation-only words.
    """
    fields = ", ".join(f"{name} long" for name in SIGNALS)
    return F.arrow_udf(_compute_signal_batch, f"struct<{fields}>")(text.cast("string"))


def _compute_signal_batch(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    lowercase_vocab = pc.ascii_lower(words.vocabulary)
    stop_words = pa.array(STOP_WORDS, lowercase_vocab.type)
    is_punctuation = pc.equal(pc.ascii_ltrim(lowercase_vocab, string.punctuation), "")
    counts = {
        "n_words": words.counts,
        **_count_bytes(texts),
        **_count_lines(texts),
        "n_repeat_words": _count_repeat_words(words),
        "n_stutters": _count_consecutive_repeats(words),
        "n_stop_words": words.count_where(pc.is_in(lowercase_vocab, stop_words)),
        "n_bare_marks": words.count_where(is_punctuation),
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[n], pa.int64()) for n in SIGNALS], SIGNALS
    )


def _count_bytes(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = unpack_binary_array(texts, np.uint8)
    histograms = np.zeros((len(texts), 256), np.int64)
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        histograms[row] = np.bincount(data[start:end], minlength=256)
    return {
        name: histograms[:, byte_values].sum(axis=1)
        for name, byte_values in _COUNTED_BYTES.items()
    }


def _count_lines(texts: pa.Array) -> dict[str, list[int]]:
    encoded_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    lines_per_text = [
        list(filter(bytes.strip, text.split(b"\n"))) for text in encoded_texts
    ]
    return {
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
    }


def _count_repeat_words(words: Words) -> np.ndarray:
    ngram_counts = np.maximum(words.counts - REPEAT_WINDOW + 1, 0)
    # Salt with the row index so that identical n-grams in different texts hash differently.
    row_indices = np.repeat(np.arange(len(ngram_counts), dtype=np.uint64), ngram_counts)
    hashes = words.window_hashes(REPEAT_WINDOW, ngram_counts) + row_indices
    sorted_hashes = np.sort(hashes)
    is_repeated = pc.is_in(
        hashes, pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    )
    starts = concat_ranges(words.offsets[:-1], ngram_counts)[
        is_repeated.to_numpy(zero_copy_only=False)
    ]
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return segment_sums(is_covered, words.offsets)


def _count_consecutive_repeats(words: Words) -> np.ndarray:
    equals_previous = np.diff(words.codes, prepend=-1) == 0
    equals_previous[words.offsets[:-1][words.counts > 0]] = False
    return segment_sums(equals_previous, words.offsets)
