"""Corpus-wide line deduplication using only built-in DataFrame functions.

Only line hashes are sorted. The result is a run-length encoded keep bitmap per document, which
is small enough to store alongside the corpus and is applied to the texts in a separate step.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidebook.llm.frames import (
    DOCUMENT_KEY,
    join_document_results,
    select_keyed_texts,
    lower_ascii,
    get_shuffle_partitions,
    materialize,
    unique_column_name,
)

_WHITESPACE = " \t\n\v\f\r"
_LINE_HASH_COLUMNS = ("hash_high", "hash_low")
_FINAL_SALT = -1


def build_keep_bitmaps(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``keep_runs`` for each document with lines to drop.

    Lines are compared by a 128-bit hash after trimming whitespace and lowercasing A-Z. A line of
    at least ``min_length`` code points is kept only in the smallest ``doc_id`` that contains it,
    including any repeats within that document. ``keep_runs`` holds the lengths of alternating runs
    of kept and dropped lines, starting with a kept run. Lines after the last run are kept.

    Rows that share an id count as one document, and null ids sort last. Null and empty texts are
    treated as one empty line and have nothing dropped. Other columns are ignored.
    """
    # Salt the line hash to handle skew, since one line may make up much of the corpus. Deduplicate
    # within each salt bucket ("lane"), then compare only the first document from each bucket.
    salt = F.pmod(
        F.xxhash64(*DOCUMENT_KEY), F.lit(get_shuffle_partitions(docs.sparkSession))
    )
    lines = materialize(_hash_lines(docs, min_length)).withColumns(
        {"lane": salt, "keep": F.lit(True)}
    )
    first_pass = _mark_first_occurrence(lines).withColumn(
        "lane", F.expr(f"if(keep, {_FINAL_SALT}, lane)")
    )
    return (
        _mark_first_occurrence(first_pass)
        .filter("NOT keep")
        .groupBy(*DOCUMENT_KEY)
        .agg(_run_length_encode(F.collect_set("position")).alias("keep_runs"))
    )


def apply_keep_bitmap(text: Column, keep_runs: Column) -> Column:
    """Remove the lines that the bitmap drops from ``text``. A null bitmap keeps all lines."""
    drop_mask = F.flatten(
        F.transform(keep_runs, lambda run, i: F.array_repeat(i % 2 == 1, run))
    )
    lines = F.zip_with(
        F.split(text, "\n"),
        drop_mask,
        lambda line, drop: F.when(~drop.eqNullSafe(True), line),
    )
    return F.when(keep_runs.isNull(), text).otherwise(F.array_join(lines, "\n"))


def count_dropped_lines(keep_runs: Column) -> Column:
    """Return the number of lines a bitmap drops, or 0 if it is null."""
    dropped_runs = F.filter(keep_runs, lambda _, i: i % 2 == 1)
    return F.coalesce(
        F.aggregate(dropped_runs, F.lit(0), lambda acc, run: acc + run), F.lit(0)
    )


def drop_duplicate_lines(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Remove the duplicate lines found by ``build_keep_bitmaps``, preserving all rows and columns.

    A null text stays null, and a text whose lines are all dropped becomes empty.
    """
    bitmap_col = unique_column_name(docs, "bitmap")
    return (
        join_document_results(docs, build_keep_bitmaps(docs, min_length), bitmap_col)
        .withColumn(
            "text", apply_keep_bitmap(F.col("text"), F.col(bitmap_col)["keep_runs"])
        )
        .drop(bitmap_col)
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    return (
        select_keyed_texts(docs)
        .select(
            *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("position", "line")
        )
        .withColumn("line", F.btrim("line", F.lit(_WHITESPACE)))
        .filter(F.length("line") >= min_length)
        .withColumn("line", lower_ascii(F.col("line")))
        .select(
            F.xxhash64(F.lit(0), "line").alias("hash_high"),
            F.xxhash64(F.lit(1), "line").alias("hash_low"),
            *DOCUMENT_KEY,
            "position",
        )
    )


def _mark_first_occurrence(lines: DataFrame) -> DataFrame:
    """Scan each (hash, salt) group in document order and clear ``keep`` after its first document."""
    keys = (*_LINE_HASH_COLUMNS, "lane")
    order = (F.asc_nulls_last("doc_id"), "position")
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_first = F.col("doc_id").eqNullSafe(F.first("doc_id").over(window))
    return (
        lines.repartitionByRange(*keys)
        .sortWithinPartitions(*keys, *order)
        .withColumn("keep", F.col("keep") & is_first)
    )


def _run_length_encode(positions: Column) -> Column:
    """Convert dropped positions to run lengths, computed as the gaps between run boundaries."""
    next_positions = F.transform(positions, lambda position: position + 1)
    boundaries = F.sort_array(
        F.concat(
            F.array_except(positions, next_positions),
            F.array_except(next_positions, positions),
        )
    )
    run_lengths = F.zip_with(
        boundaries, F.array_prepend(boundaries, 0), lambda end, start: end - start
    )
    return F.array_compact(run_lengths)
