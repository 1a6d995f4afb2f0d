"""Build the security, date and portfolio dimensions and assign their surrogate keys.

The portfolio dimension has one row per snapshot: a portfolio with two as-of dates has two
surrogate keys, both independent of its Silver id.
"""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.conventions import BENCHMARK
from tidebook.gold.schema import StarSchema
from tidebook.operators.ranking import number_rows
from tidebook.operators.skew import BROADCAST_BYTES, estimate_size_bytes
from tidebook.session import run_concurrently, materialize
from tidebook.silver.securities import with_sector
from tidebook.sources.lakehouse import Lakehouse
from tidebook.sources.tables import CatalogTable, Table

logger = logging.getLogger(__name__)

DIMENSIONS = ("dim_security", "dim_date", "dim_portfolio")
SECURITY_DETAILS_SCHEMA = """
    security_id int, ticker string, issuer_name string, sector string, industry string,
    is_benchmark boolean
"""

_IDS_PER_PAGE = 64


def rebuild_dimensions(
    star: StarSchema,
    prices: DataFrame,
    holdings: DataFrame,
    dates: DataFrame | None = None,
) -> dict[str, int]:
    """Overwrite all three dimensions, assigning ids in natural key order, and return row counts.

    Pass ``dates`` to avoid a scan if the trading dates are already known. Surrogate keys may
    change, so the portfolio fact tables must be reloaded afterwards.
    """

    def rebuild(table: CatalogTable, source: DataFrame) -> int:
        id_column, *natural_key = table.columns
        table.overwrite(
            number_rows(source.select(*natural_key).distinct(), natural_key, id_column)
        )
        return table.read().count()

    row_counts = run_concurrently(
        star.spark,
        lambda: rebuild(star.securities, prices),
        lambda: rebuild(star.dates, prices if dates is None else dates),
        lambda: rebuild(star.portfolios, holdings),
    )
    counts_by_dimension = dict(zip(DIMENSIONS, row_counts, strict=True))
    logger.info("rebuilt the dimensions with these row counts: %s", counts_by_dimension)
    return counts_by_dimension


def find_new_members(table: CatalogTable, source: DataFrame) -> DataFrame:
    """Return members of ``source`` missing from a dimension, with ids continuing from its max."""
    id_column, *natural_key = table.columns
    existing = table.read()
    max_id = existing.select(F.max(id_column)).first()[0] or 0
    new_members = (
        source.select(*natural_key).distinct().join(existing, natural_key, "left_anti")
    )
    return number_rows(new_members, natural_key, id_column, after=max_id)


def extend_dimensions(star: StarSchema, prices: DataFrame, holdings: DataFrame) -> None:
    """Append new members to all three dimensions, keeping existing ids and fact rows valid."""
    run_concurrently(
        star.spark,
        lambda: star.securities.append(find_new_members(star.securities, prices)),
        lambda: star.dates.append(find_new_members(star.dates, prices)),
        lambda: star.portfolios.append(find_new_members(star.portfolios, holdings)),
    )


def reassign_surrogate_keys(star: StarSchema) -> None:
    """Reassign security and portfolio ids in the dimensions and facts to match a full rebuild.

    Tickers that no longer have prices are dropped. No metrics are recomputed, and a fact table
    is rewritten only if ids changed in a dimension it references. This step is not safe to
    retry after an interruption.
    """

    def renumber(table: CatalogTable, members: DataFrame) -> DataFrame:
        id_column, *natural_key = table.columns
        return number_rows(
            members.withColumnRenamed(id_column, "old_id"), natural_key, id_column
        )

    def remap_foreign_keys(fact: Table) -> None:
        if columns := id_maps.keys() & fact.columns:
            df = fact.read()
            for column in columns:
                pages = (
                    F.broadcast(id_maps[column])
                    if can_broadcast[column]
                    else id_maps[column]
                )
                df = (
                    df.join(
                        pages, F.expr(f"page = {column} DIV {_IDS_PER_PAGE}"), "left"
                    )
                    .withColumn(
                        column,
                        F.expr(f"nvl(ids[{column} % {_IDS_PER_PAGE}], {column})"),
                    )
                    .drop("page", "ids")
                )
            if not all(map(can_broadcast.get, columns)):
                df = df.hint("rebalance", fact.partition_by)
            fact.in_place.replace_partitions(df)

    priced = star.securities.read().join(
        star.prices.read().select("ticker").distinct(), "ticker"
    )
    securities, portfolios = run_concurrently(
        star.spark,
        lambda: renumber(star.securities, priced),
        lambda: renumber(star.portfolios, star.portfolios.read()),
    )
    id_maps = {}
    for column, members in {
        "security_id": securities,
        "portfolio_id": portfolios,
    }.items():
        changed_ids = members.filter(f"old_id != {column}").select("old_id", column)
        if not changed_ids.isEmpty():
            id_maps[column] = materialize(
                _pack_id_mapping(changed_ids.toDF("old_id", "new_id"))
            )
    can_broadcast = {
        column: estimate_size_bytes(pages) <= BROADCAST_BYTES
        for column, pages in id_maps.items()
    }
    # Rewrite the fact tables sequentially: each has two copies on disk until its rewrite commits.
    remap_foreign_keys(star.positions)
    remap_foreign_keys(star.performance_state)
    run_concurrently(
        star.spark,
        lambda: star.securities.overwrite(securities),
        lambda: star.portfolios.overwrite(portfolios),
    )


def _pack_id_mapping(changed_ids: DataFrame) -> DataFrame:
    """Pack new ids into one ``ids`` array per ``page`` of consecutive old ids; null if unchanged.

    This fits several times as many ids into a broadcast as one row per id would.
    """
    entries = f"collect_list(struct(old_id % {_IDS_PER_PAGE}, new_id))"
    return (
        changed_ids.groupBy(F.expr(f"old_id DIV {_IDS_PER_PAGE}").alias("page"))
        .agg(F.expr(f"map_from_entries({entries}) AS moves"))
        .selectExpr(
            "page", f"transform(sequence(0, {_IDS_PER_PAGE - 1}), i -> moves[i]) AS ids"
        )
    )


def list_members(star: StarSchema) -> DataFrame:
    """Union the stored members of all three dimensions into one DataFrame."""
    exprs = {
        "dim_security": ("security_id", "ticker", "date(NULL)"),
        "dim_date": ("date_id", "string(NULL)", "trade_date"),
        "dim_portfolio": ("portfolio_id", "portfolio_name", "as_of_date"),
    }
    dfs = (
        star.tables[name].read().selectExpr(f"'{name}'", *exprs[name])
        for name in DIMENSIONS
    )
    members = reduce(DataFrame.union, dfs)
    return members.toDF("dimension", "member_id", "member_name", "member_date")


def write_security_details(
    lake: Lakehouse,
    securities: DataFrame,
    profiles: DataFrame,
    benchmark: str = BENCHMARK,
) -> Table:
    """Write the security dimension enriched with each ticker's current profile."""
    details = Table(
        lake.spark, f"{lake.gold}/dim_security_details", SECURITY_DETAILS_SCHEMA
    )
    enriched = with_sector(securities, profiles)
    details.overwrite(enriched.withColumn("is_benchmark", F.col("ticker") == benchmark))
    return details
