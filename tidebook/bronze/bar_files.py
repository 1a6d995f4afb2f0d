"""Bronze archives that hold one JSON file per bar, as ``bars/trade_date=D/NAME``.

These functions take a file listing: rows of ``file_path``, ``body`` and ``written_at``, from a
table or from ``sources.files.list_files``.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.functions.feed_json import (
    ANY_OBJECT,
    BAR,
    NUMBER_FIELDS,
    bar_numbers,
    json_type,
    object_fields,
    parse_value,
    string_value,
)
from tidebook.functions.text import parse_leading_date
from tidebook.session import materialize
from tidebook.sources.files import format_range_name, in_date_range
from tidebook.sources.lakehouse import Lakehouse
from tidebook.sources.raw import FILE_LISTING_SCHEMA
from tidebook.sources.tables import Table

_BAR_PATH_PATTERN = r"^bars/trade_date=([^/]+)/[^/]+\z"


def filter_files_by_date(
    files: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Select files in date partitions, optionally limited to a date range.

    Adds the raw partition value as ``folder_date``.
    """
    return (
        files.withColumn(
            "folder_date", F.regexp_extract("file_path", _BAR_PATH_PATTERN, 1)
        )
        .filter("folder_date != ''")
        .filter(in_date_range(F.col("folder_date").try_cast("date"), start, end))
    )


def read_bars(
    lake: Lakehouse,
    files: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Parse each bar file into one typed row.

    Corrupt files are kept, flagged and logged with their raw text. Ticker and date come from the
    file body, never from the path.
    """
    parsed = filter_files_by_date(files, start, end).withColumn(
        "bar", parse_value(F.col("body"), BAR)
    )
    corrupt_files = parsed.filter("bar IS NULL").select("file_path", "body")
    lake.log("corrupt_bar_files", corrupt_files, format_range_name(start, end))
    return parsed.select(
        "file_path",
        "folder_date",
        F.isnull("bar").alias("is_corrupt"),
        string_value(F.col("bar.ticker")).alias("ticker"),
        parse_leading_date("bar.date").alias("trade_date"),
        *bar_numbers(F.col("bar")),
    )


def profile_json_fields(files: DataFrame) -> DataFrame:
    """Report the file count and date range for each top-level field and JSON type."""
    # Append a null sentinel entry per file to count the total files in the same pass.
    entries = F.array_append(object_fields(F.col("fields")), F.lit(None))
    field_counts = materialize(
        filter_files_by_date(files)
        .withColumn("fields", parse_value(F.col("body"), ANY_OBJECT))
        .select("folder_date", F.inline(entries))
        .groupBy(
            F.col("key").alias("field_name"),
            json_type(F.col("value")).alias("json_type"),
        )
        .agg(
            F.expr("count(*) AS files"),
            F.expr("min(folder_date) AS first_folder_date"),
            F.expr("max(folder_date) AS last_folder_date"),
        )
    )
    total_files = (
        field_counts.filter("field_name IS NULL").select(F.sum("files")).scalar()
    )
    return field_counts.filter("field_name IS NOT NULL").select(
        "field_name",
        "json_type",
        "files",
        (F.col("files") / total_files).alias("file_share"),
        "first_folder_date",
        "last_folder_date",
        F.col("field_name")
        .isin("ticker", "date", *NUMBER_FIELDS.values())
        .alias("is_used"),
    )


def get_compacted_table(lake: Lakehouse) -> Table:
    """Return the compacted table: a file listing partitioned by ``folder_date``."""
    schema = f"{FILE_LISTING_SCHEMA}, folder_date string"
    return Table(
        lake.spark, f"{lake.bronze}/bars_compact", schema, "folder_date", ("file_path",)
    )


def compact(lake: Lakehouse, files: DataFrame) -> DataFrame:
    """Compact bar files into a few large files per date and summarise the partitions written.

    Raises if the compacted file or byte counts differ from the source, which is left unmodified.
    """
    source = filter_files_by_date(files)
    table = get_compacted_table(lake)
    table.replace_partitions(source)

    size_aggs = [
        F.expr("count(*) AS source_files"),
        F.expr("sum(octet_length(body)) AS body_bytes"),
    ]
    source_stats = source.groupBy("folder_date").agg(*size_aggs)
    compacted_stats = (
        table.read()
        .withColumn("output_file", F.input_file_name())
        .groupBy("folder_date")
        .agg(
            *size_aggs,
            F.expr("min(file_path) AS first_path"),
            F.expr("max(file_path) AS last_path"),
            F.expr("max(written_at) AS last_written_at"),
            F.expr("int(count(DISTINCT output_file)) AS output_files"),
        )
    )
    summary = materialize(
        source_stats.join(compacted_stats, source_stats.columns, "left")
    )
    mismatch = summary.filter("output_files IS NULL").first()
    if mismatch:
        raise RuntimeError(
            f"the compact copy of {mismatch.folder_date} differs from its source"
        )
    return summary
