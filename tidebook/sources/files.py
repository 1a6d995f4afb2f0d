"""Readers for raw files: JSON bars, holdings CSVs and file listings with contents."""

import uuid
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.feed_json import NUMBER_FIELDS, NUMBERS_AS_TEXT, bar_numbers
from tidebook.session import qualify_path, folder_exists

HOLDING_FIELDS = ["portfolio_name", "as_of_date", "ticker", "quantity"]
HOLDING_LINE_SCHEMA = ", ".join(f"{field} string" for field in HOLDING_FIELDS)

# Use RFC 4180 quoting and preserve whitespace.
CSV_FORMAT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# An inclusive (start, end) date range. None leaves that side unbounded.
DateRange = tuple[date | None, date | None]
ALL_DATES: DateRange = (None, None)


def validate_date_range(start: date | None, end: date | None) -> None:
    """Raise ``ValueError`` if ``end`` is before ``start``."""
    if start and end and end < start:
        raise ValueError(f"the end date {end} is before the start date {start}")


def in_date_range(date_column: Column, start: date | None, end: date | None) -> Column:
    """Check that a date is within an inclusive range. Either bound may be None."""
    validate_date_range(start, end)
    condition = F.lit(True)
    if start:
        condition &= date_column >= start
    if end:
        condition &= date_column <= end
    return condition


def list_dates(start: date | None, end: date | None) -> list[date] | None:
    """Return all dates in an inclusive range, or None if either bound is missing."""
    if not (start and end):
        return None
    return [
        date.fromordinal(ordinal)
        for ordinal in range(start.toordinal(), end.toordinal() + 1)
    ]


def format_range_name(start: date | None, end: date | None) -> str:
    """Format a date range as the load name used to partition logs."""
    return f"{start or 'first'}_{end or 'last'}" if start or end else "all"


def extract_as_of_date(path: Column) -> Column:
    """Extract the ``as_of_date`` partition value from a path, or null if it has none."""
    pattern = r"(?:^|/)as_of_date=([^/]*)/"
    return F.when(path.rlike(pattern), F.regexp_extract(path, pattern, 1))


def read_bar_folders(
    spark: SparkSession, folder: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """The JSON bars under ``folder/trade_date=D/``, one per line, with typed numbers.

    A date range limits the folders that are opened. A broken line gives a row of nulls, and a
    folder that does not exist yet gives no rows. NaN and Infinity are numbers only in bars with a
    ``bar_id``, which were landed from a typed table; from the feed they are words.
    """
    in_range = in_date_range(F.col("trade_date").try_cast("date"), start, end)
    schema = f"bar_id bigint, ticker string, date string, {NUMBERS_AS_TEXT}, trade_date string"
    return (
        spark.read.schema(schema)
        .json([folder] if folder_exists(spark, folder) else [])
        .filter(in_range)
        .select(
            "bar_id",
            "ticker",
            F.col("date").alias("bar_date"),
            *bar_numbers(
                F.struct(*NUMBER_FIELDS.values()), non_finite=F.isnotnull("bar_id")
            ),
        )
    )


def read_holdings_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read all holdings CSVs under ``folder`` as string columns. Each file must have a header.

    An ``as_of_date=D`` partition folder overrides the date in its files. A quoted empty field stays
    an empty string, while an unquoted one is null. Spark needs a ``nullValue``, so a random
    sentinel is used to avoid matching real data.
    """
    raw_holdings = (
        spark.read.schema(HOLDING_LINE_SCHEMA)
        .options(**CSV_FORMAT, nullValue=uuid.uuid4().hex, multiLine=True)
        .csv(
            folder, recursiveFileLookup=True, unescapedQuoteHandling="BACK_TO_DELIMITER"
        )
    )
    partition_date = extract_as_of_date(F.col("_metadata.file_path"))
    return raw_holdings.withColumn(
        "as_of_date", F.coalesce(partition_date, "as_of_date")
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the relative path, text and modification time of each file under ``folder``.

    The path comes from file metadata, so filtering on it skips non-matching files. Spark's scan
    omits empty files, so they are added from its file index with a null ``written_at``.
    """
    prefix = qualify_path(spark, folder).rstrip("/") + "/"

    def build_relative_path_expr(uri_column: str) -> str:
        decoded_path = (
            f"url_decode(replace(replace({uri_column}, ':///', ':/'), '+', '%2B'))"
        )
        return f"substring({decoded_path}, {len(prefix) + 1}) AS file_path"

    files = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    scanned_files = files.selectExpr(
        build_relative_path_expr("_metadata.file_path"),
        "string(content) AS body",
        "modificationTime AS written_at",
    )
    file_index = spark.createDataFrame(
        pa.table({"path": pa.array(files.inputFiles(), pa.string())})
    )
    empty_files = file_index.selectExpr(
        build_relative_path_expr("path"), "'' AS body"
    ).join(scanned_files, "file_path", "left_anti")
    return scanned_files.unionByName(empty_files, allowMissingColumns=True)
