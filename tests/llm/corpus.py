"""Small synthetic corpora for testing the corpus operators."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    bitmap block cluster document kept key n_tokens n_words part pieces position quality rank row
    scan score signals size text_hash words odd.name
""".split()

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def prose(seed, n_words=80):
    """Generate sentences of random words and real stop words. Different seeds share no passages."""
    rng = random.Random(seed)

    def generate_word(position):
        if position % 3 == 1:
            return rng.choice(["the", "of", "and", "to", "in", "with"])
        return "".join(rng.choices(_SYLLABLES, k=3)) + (
            "." if position % 9 == 8 else ""
        )

    return " ".join(map(generate_word, range(n_words)))


def make_edge_case_documents():
    """Return (doc_id, text) pairs: nulls, blanks, duplicates, unusual characters, very long text."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\v\f\r\n"),
        (None, prose("no id")),
        (None, None),
        (903, prose("repeated row")),
        (903, prose("repeated row")),
        (904, prose("one id")),
        (904, prose("two texts")),
        (905, "Ünï CÖDE İ K 漢字 😀 \x00 \x1c\x85 é\r\n"),
        (-906, "\n".join(prose(f"long {line}", 20) for line in range(2500))),
    ]


def make_documents_table(rows):
    """Build an Arrow documents table from (doc_id, text) pairs, adding ``CONFLICTING_COLUMNS``."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": f"src{doc_id % 7}" if doc_id else None,
        }
        for doc_id, text in rows
    ]
    return add_conflicting_columns(pa.Table.from_pylist(records, DOCUMENTS_SCHEMA))


def add_conflicting_columns(table, column_names=CONFLICTING_COLUMNS):
    """Return ``table`` with a string column appended for each name in ``column_names``."""
    for name in column_names:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return table


def documents(spark, rows):
    """Build a documents DataFrame from (doc_id, text) pairs, adding ``CONFLICTING_COLUMNS``."""
    return spark.createDataFrame(make_documents_table(rows))


def write_table_dir(tmp_path, table, name="documents"):
    """Write ``table`` to ``<tmp_path>/<name>.parquet`` and return the directory path."""
    pq.write_table(table, Path(tmp_path, f"{name}.parquet"))
    return str(tmp_path)


def to_sorted_tuples(rows):
    """Convert rows to a sorted list of tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)
