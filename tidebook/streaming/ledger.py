"""Exactly-once appends for sources that may redeliver a row at any later time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.functions.times import utc_date
from tidebook.session import materialize
from tidebook.sources.tables import Table


def append_new_records(
    ledger: Table, df: DataFrame, key: list[str], ts_col: str
) -> DataFrame:
    """Append rows whose ``key`` is not yet in ``ledger``, a table partitioned by ``month``.

    A redelivered row has the same timestamp in ``ts_col``, so the duplicate check scans only the
    batch's month partitions and time range, regardless of the ledger's size. Returns the ledger
    rows in that range, including the new ones.
    """
    month = F.trunc(utc_date(ts_col), "month")
    df = materialize(
        df.withColumn("month", month).selectExpr(*ledger.columns).distinct()
    )
    months, min_ts, max_ts = df.selectExpr(
        "collect_set(month)",
        f"unix_micros(min({ts_col}))",
        f"unix_micros(max({ts_col}))",
    ).first()
    if not months:
        return df
    time_filter = (
        f"{ts_col} BETWEEN timestamp_micros({min_ts}) AND timestamp_micros({max_ts})"
    )
    ledger.append(
        df.join(ledger.read_partitions(months).filter(time_filter), key, "left_anti")
    )
    return ledger.read_partitions(months).filter(time_filter)
