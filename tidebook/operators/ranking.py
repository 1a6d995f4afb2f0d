"""Exact row numbers, ranks and medians for groups too large for a single task."""

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidebook.operators.skew import salted_join
from tidebook.session import materialize

# monotonically_increasing_id stores a row's position within its partition in the lower 33 bits.
_POSITION_MASK = 2**33 - 1


def number_rows(
    df: DataFrame, order_by: list[str], id_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive integer IDs starting at ``after + 1``, ordered by the ``order_by`` columns.

    Each task numbers one sorted range partition. Only partition sizes are collected to the driver.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"monotonically_increasing_id() & {_POSITION_MASK} AS _position",
        )
    )
    sizes = dict(partitioned.groupBy("_range").count().collect())
    preceding_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets = ", ".join(map(str, accumulate(preceding_sizes, initial=after + 1)))
    return partitioned.selectExpr(
        f"int(array({offsets})[_range] + _position) AS {id_col}", *df.columns
    )


def with_rank_counts(
    df: DataFrame, keys: list[str], value_col: str, row_key: list[str]
) -> DataFrame:
    """Add the group size (``peers``) and the counts of its rows ranked ``lower`` and ``higher``.

    Rows are first counted per distinct value. These counts are then range-partitioned, and each
    partition's running count is offset by the total of the preceding partitions.
    """
    df = materialize(df)
    value_counts = materialize(
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("_ties"))
        .repartitionByRange(*keys, value_col)
        .withColumn("_range", F.spark_partition_id())
    )
    group_window = Window.partitionBy(*keys)
    range_counts = (
        value_counts.groupBy(*keys, "_range")
        .agg(F.sum("_ties").alias("_rows"))
        .withColumn("peers", F.sum("_rows").over(group_window))
        .withColumn(
            "_through_range", F.sum("_rows").over(group_window.orderBy("_range"))
        )
    )
    range_window = Window.partitionBy(*keys, "_range").orderBy(value_col)
    rank_counts = (
        value_counts.withColumn("_through_value", F.sum("_ties").over(range_window))
        .join(range_counts, [*keys, "_range"])
        .withColumn("lower", F.expr("_through_range - _rows + _through_value - _ties"))
        .selectExpr(
            *keys, value_col, "peers", "lower", "peers - lower - _ties AS higher"
        )
    )
    return salted_join(df, rank_counts, [*keys, value_col], row_key)


def exact_median(
    df: DataFrame,
    keys: list[str],
    value_col: str,
    output_col: str,
    accuracy: int = 5000,
) -> DataFrame:
    """Compute the exact median of non-null ``value_col`` per group, without collecting any group.

    The first pass bounds the median with a mergeable quantile sketch. A second pass over ``df``
    counts the rows below the lower bound and sorts only the values within the bounds, about
    ``6 / accuracy`` of the group.
    """
    margin = 3 / accuracy
    bounds = df.groupBy(*keys).agg(
        F.count("*").alias("_rows"),
        F.percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy).alias(
            "_bracket"
        ),
    )
    # Give the small side its own shuffle so that AQE can broadcast it or apply a skew join.
    value_counts = (
        df.join(bounds.hint("rebalance"), keys)
        .filter(f"{value_col} <= _bracket[1]")
        .groupBy(
            *keys,
            "_rows",
            F.expr(f"if({value_col} >= _bracket[0], {value_col}, NULL) AS _inside"),
        )
        .count()
    )
    value_window = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("_inside"))
    return (
        value_counts.withColumn("_through", F.sum("count").over(value_window))
        .filter("2 * _through >= _rows AND 2 * (_through - count) <= _rows")
        .groupBy(*keys)
        .agg(F.avg("_inside").alias(output_col))
    )
