"""DataFrame helpers shared by the corpus operators."""

import string
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.session import create_scratch_folder

# Ids may be null or duplicated, so results are joined back on both id and text hash.
DOCUMENT_KEY = ("doc_id", "text_hash")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id``, ``text_hash`` and a non-null ``text`` to avoid name collisions."""
    text = text_or_empty()
    return docs.select(
        "doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def join_document_results(
    docs: DataFrame, results: DataFrame, output_col: str
) -> DataFrame:
    """Left-join ``results`` to ``docs`` as the struct ``output_col``, null where unmatched.

    ``results`` must be unique on ``DOCUMENT_KEY``, and ``docs`` must not contain ``output_col``.
    """
    result_structs = results.select(F.struct("*").alias(output_col))
    same_id = F.col("doc_id").eqNullSafe(F.col(output_col)["doc_id"])
    same_text = F.xxhash64(text_or_empty()) == F.col(output_col)["text_hash"]
    return docs.join(result_structs, same_id & same_text, "left")


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z, using the much faster built-in ``lower`` for pure ASCII text."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def deterministic_sample(df: DataFrame, size: int) -> DataFrame:
    """Return a reproducible sample of at most ``size`` rows, selected and ordered by row hash.

    Rows are prefiltered, since otherwise every task would emit its own top ``size`` rows.
    """
    row_hash = F.xxhash64(*df.columns)
    prefiltered = df.filter(F.pmod(row_hash, F.lit(max(df.count(), 1))) < 2 * size)
    return prefiltered.orderBy(row_hash).limit(size)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared scratch folder as Parquet and read it back, truncating lineage.

    The table survives executor loss, so upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    with _setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
