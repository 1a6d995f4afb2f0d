"""Valuation of holdings on every trading day.

The product of holdings and days is by far the largest relation in the system, so valuation
shuffles as little of it as possible. Each ticker's prices are packed into one array, a curve.
Holdings are partitioned by snapshot and joined to their curves, which are summed within each task.
The arrays are expanded to daily rows only at the end, by index lookup.

Each snapshot is treated as buy-and-hold from its as-of date. It is valued only on days when all of
its tickers have a price, so a missing price is never reported as a loss.
"""

import math
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidebook.analytics.market import Market
from tidebook.conventions import BENCHMARK, HOLDING_KEY, SNAPSHOT_KEY
from tidebook.functions.numbers import hash_bucket, is_finite_positive
from tidebook.operators.skew import (
    BROADCAST_BYTES,
    broadcast_if_small,
    estimate_size_bytes,
    salted_join,
)
from tidebook.session import run_concurrently, get_parallelism, materialize
from tidebook.silver.holdings import clean_holdings
from tidebook.sources.lakehouse import Lakehouse
from tidebook.sources.raw import read_raw

# Snapshots over the holding or price limit are split into parts and valued in separate tasks.
HOLDINGS_PER_PART = 2048
PRICES_PER_PART = 2**19
POSITIONS_PER_TASK = 8_000_000

_CURVE_BYTES_EXPR = "64 + octet_length(ticker) + 9L * size(curve)"


def filter_valid_holdings(holdings: DataFrame) -> DataFrame:
    """Return the Silver holdings with a finite, positive quantity."""
    return holdings.filter(is_finite_positive("quantity")).select(
        *HOLDING_KEY, "quantity"
    )


def get_latest_holdings(holdings: DataFrame) -> DataFrame:
    """Return the latest snapshot of valid holdings for each portfolio."""
    valid_holdings = materialize(filter_valid_holdings(holdings))
    latest = valid_holdings.groupBy("portfolio_name").agg(
        F.max("as_of_date").alias("as_of_date")
    )
    return salted_join(valid_holdings, latest, SNAPSHOT_KEY, ["ticker"], "left_semi")


def find_snapshots_holding(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the keys of snapshots that hold any ticker in ``prices`` on its ``trade_date``."""
    latest = prices.groupBy("ticker").agg(F.max("trade_date").alias("trade_date"))
    return (
        filter_valid_holdings(holdings)
        .join(broadcast_if_small(latest), "ticker")
        .filter("as_of_date <= trade_date")
        .select(*SNAPSHOT_KEY)
        .distinct()
    )


def lead_over_snapshots(column: str, default: int) -> Column:
    """Return ``column`` from the portfolio's next snapshot, or ``default`` if there is none.

    Expects one row per snapshot.
    """
    snapshot_window = Window.partitionBy("portfolio_name").orderBy("as_of_date")
    return F.lead(column, 1, default).over(snapshot_window)


class Book:
    """Silver holdings of all portfolios, priced against a single market.

    With ``carry``, missing prices are forward-filled; otherwise days with missing prices are not
    valued. The constructor eagerly computes and checkpoints ``holdings`` and ``curves``, and the
    ``market`` attribute reads from those curves instead of the source.
    """

    def __init__(
        self,
        market: Market,
        holdings: DataFrame,
        carry: bool = False,
        holdings_per_part: int = HOLDINGS_PER_PART,
        broadcast_bytes: int = BROADCAST_BYTES,
    ):
        if holdings_per_part < 2:
            raise ValueError("a part must have room for at least two holdings")
        self.spark = market.spark
        self._carry = carry
        self._broadcast_bytes = broadcast_bytes
        self.calendar, valid_holdings = run_concurrently(
            self.spark,
            lambda: market.calendar,
            lambda: materialize(filter_valid_holdings(holdings)),
        )
        max_curves_per_part = PRICES_PER_PART // max(self.calendar.last_day, 1)
        self._per_part = min(holdings_per_part, max(max_curves_per_part, 2))
        self._curve_bytes, self.holding_count = run_concurrently(
            self.spark,
            lambda: self._pack_curves(market, carry),
            lambda: self._cut_into_parts(valid_holdings),
        )
        self.start_days = self.calendar.nearest_days(self._as_of_dates)
        self.is_split = self._most_parts > 1
        self._placement = [*SNAPSHOT_KEY, "part"] if self.is_split else SNAPSHOT_KEY
        max_positions = self.holding_count * self.calendar.last_day
        self.tasks = max(
            get_parallelism(self.spark), math.ceil(max_positions / POSITIONS_PER_TASK)
        )
        self._placed = self.holdings.repartition(self.tasks, *self._placement)

    @classmethod
    def from_raw(
        cls,
        spark: SparkSession,
        data_dir: str,
        carry: bool = False,
        benchmark: str = BENCHMARK,
    ) -> "Book":
        """Build a book from a directory of raw tables, cleaning them on read."""
        holdings = clean_holdings(read_raw(spark, data_dir, "raw_holdings"))
        return cls(Market.from_raw(spark, data_dir, benchmark), holdings, carry)

    @classmethod
    def from_lakehouse(
        cls, lake: Lakehouse, carry: bool = False, benchmark: str = BENCHMARK
    ) -> "Book":
        """Build a book from a lakehouse's Silver tables."""
        return cls(Market(lake.prices.read(), benchmark), lake.holdings.read(), carry)

    def _pack_curves(self, market: Market, carry: bool) -> int:
        """Checkpoint the price curves and return their size in bytes."""
        self.curves = materialize(
            self.calendar.pack(market.usable, "adj_close", carry=carry)
        )
        prices = self.calendar.unpack(self.curves, "adj_close")
        self.market = Market(prices, market.benchmark_ticker, self.calendar)
        return self.curves.selectExpr(f"coalesce(sum({_CURVE_BYTES_EXPR}), 0)").first()[
            0
        ]

    def _cut_into_parts(self, valid_holdings: DataFrame) -> int:
        """Assign each holding to a ``part``, checkpoint the result and return the row count."""
        self._sizes = valid_holdings.groupBy(*SNAPSHOT_KEY).agg(
            F.expr("int(count(*)) AS holding_count"),
            F.expr(f"int(ceil(count(*) / {self._per_part})) AS parts"),
        )
        row_count, self._most_parts, self._as_of_dates = self._sizes.selectExpr(
            "nvl(sum(holding_count), 0)",
            "nvl(max(parts), 1)",
            "collect_set(as_of_date)",
        ).first()
        if self._most_parts == 1:
            count = F.count("*").over(Window.partitionBy(*SNAPSHOT_KEY)).cast("int")
            with_counts = valid_holdings.withColumns(
                {"holding_count": count, "parts": F.lit(1)}
            )
        else:
            with_counts = salted_join(
                valid_holdings, self._sizes, SNAPSHOT_KEY, ["ticker"]
            )
        part = hash_bucket(["ticker"], F.col("parts"))
        self.holdings = materialize(with_counts.withColumn("part", part))
        return row_count

    def require_carry(self) -> None:
        """Raise unless prices are forward-filled, as gaps would silently corrupt some metrics."""
        if not self._carry:
            raise ValueError("this figure needs a Book made with carry=True")

    @cached_property
    def snapshots(self) -> DataFrame:
        """Each snapshot's ``holding_count``, ``parts``, ``start_day`` and ``base_day``."""
        return self._sizes.join(self.start_days, "as_of_date")

    def priced(self, ticker_labels: DataFrame | None = None) -> DataFrame:
        """Return holdings with their ticker's ``curve`` and ``first_day``, partitioned by snapshot.

        Curves of the most widely held tickers are broadcast, up to the size limit. The rest use a
        salted join and are trimmed to start at the as-of date before repartitioning.
        ``ticker_labels`` adds a few per-ticker columns to the curves. Holdings with no price
        history are dropped.
        """
        quotes, can_broadcast = self._quotes(ticker_labels)
        if can_broadcast:
            return self._placed.join(F.broadcast(quotes), "ticker")

        hot_quotes, cold_quotes = self._by_demand(quotes)
        hot_keys = F.broadcast(hot_quotes.select("ticker"))
        cold_holdings = self.holdings.join(hot_keys, "ticker", "anti")
        quote_cols = quotes.drop("ticker").columns
        hot_lookup = F.broadcast(
            hot_quotes.select("ticker", F.struct(*quote_cols).alias("sent"))
        )
        return (
            self._from_as_of_date(
                salted_join(cold_holdings, cold_quotes, ["ticker"], SNAPSHOT_KEY)
            )
            .unionByName(
                self.holdings.join(hot_keys, "ticker", "semi"), allowMissingColumns=True
            )
            .repartition(self.tasks, *self._placement)
            .join(hot_lookup, "ticker", "left")
            .withColumns(
                {name: F.coalesce(name, f"sent.{name}") for name in quote_cols}
            )
            .drop("sent")
        )

    def held(self, snapshots: DataFrame) -> DataFrame:
        """Join each holding to its row in ``snapshots``, without attaching prices."""
        return self.with_snapshot_columns(self._placed, snapshots)

    def quoted(
        self,
        snapshots: DataFrame,
        ticker_labels: DataFrame | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Join ``held`` to the price curves, for metrics that look up only a few prices.

        If the curves are too large to broadcast, holdings are shuffled by ticker instead, so later
        shuffles include only the selected prices.
        """
        quotes, can_broadcast = self._quotes(ticker_labels)
        if can_broadcast:
            return self.held(snapshots).join(F.broadcast(quotes), "ticker", how)
        return salted_join(self.held(snapshots), quotes, ["ticker"], SNAPSHOT_KEY, how)

    def _quotes(self, ticker_labels: DataFrame | None) -> tuple[DataFrame, bool]:
        """Return the curves joined to their labels, and whether the result can be broadcast."""
        if ticker_labels is None:
            return self.curves, self._curve_bytes <= self._broadcast_bytes
        labels = materialize(ticker_labels)
        total_bytes = self._curve_bytes + estimate_size_bytes(labels)
        return (
            self.curves.join(labels, "ticker", "left"),
            total_bytes <= self._broadcast_bytes,
        )

    def _by_demand(self, quotes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the quotes of held tickers into hot and cold subsets.

        The hot subset contains the most widely held tickers that fit within the broadcast limit.
        Tickers are bucketed by holding count and then by hash into at most a few thousand tiers.
        """
        tier_expr = "int(8 * log2(count)) * 16 + pmod(xxhash64(ticker), 16) AS tier"
        tiers = self.holdings.groupBy("ticker").count().selectExpr("ticker", tier_expr)
        quotes = materialize(quotes.join(tiers, "ticker"))
        labels = F.to_json(F.struct(*quotes.drop(*self.curves.columns).columns))
        sizes = quotes.groupBy("tier").agg(
            F.sum(F.expr(_CURVE_BYTES_EXPR) + F.octet_length(labels))
        )
        total_bytes, cutoff_tier = 0, -1
        for tier, tier_bytes in sorted(sizes.collect(), reverse=True):
            total_bytes += tier_bytes
            if total_bytes > self._broadcast_bytes:
                cutoff_tier = tier
                break
        is_hot = F.col("tier") > cutoff_tier
        return quotes.filter(is_hot).drop("tier"), quotes.filter(~is_hot).drop("tier")

    def _from_as_of_date(self, priced_holdings: DataFrame) -> DataFrame:
        """Trim each curve to start at the last trading day on or before the as-of date."""
        trimmed_cols = {
            name: F.expr(
                f"slice({name}, greatest(base_day - first_day, 0) + 1, size({name}))"
            )
            for name in ("curve", "is_quoted")
            if name in priced_holdings.columns
        }
        return (
            priced_holdings.join(self.start_days, "as_of_date")
            .withColumns(trimmed_cols)
            .withColumn("first_day", F.greatest("first_day", "base_day"))
            .drop("start_day", "base_day")
        )

    def with_snapshot_columns(
        self, holdings: DataFrame, snapshots: DataFrame
    ) -> DataFrame:
        """Join snapshot-partitioned holdings to one row per snapshot, replicated for each part."""
        if self.is_split:
            snapshots = snapshots.selectExpr(
                "*", "explode(sequence(0, parts - 1)) AS part"
            )
        snapshot_parts = snapshots.drop("parts").repartition(
            self.tasks, *self._placement
        )
        return holdings.join(snapshot_parts.hint("shuffle_hash"), self._placement)

    def baskets(self, priced_holdings: DataFrame, *labels: str) -> DataFrame:
        """Aggregate priced holdings by snapshot and ``labels``, from the as-of date onward.

        A basket is a holding of quantity 1 whose ``curve`` is the total value of its ``members``,
        null on days when any of them lacks a price. Parts are summed first and then combined by
        tree aggregation, so no task collects more curves at once than fit in a part.
        """
        num_days_expr = f"{self.calendar.last_day} - first_day + 1"
        # The cast makes the elements nullable; without it a missing price would count as 0.
        total_expr = f"""aggregate(
            held,
            CAST(array_repeat(0D, {num_days_expr}) AS array<double>),
            (total, h) -> zip_with(
                total,
                slice(h.curve, first_day - h.first_day + 1, {num_days_expr}),
                (value, price) -> value + h.quantity * price))"""

        def sum_curves(df: DataFrame) -> DataFrame:
            return (
                df.groupBy(
                    *SNAPSHOT_KEY,
                    *labels,
                    "holding_count",
                    "parts",
                    "start_day",
                    "part",
                )
                .agg(
                    F.expr("collect_list(struct(quantity, first_day, curve)) AS held"),
                    F.expr("max(greatest(first_day, start_day)) AS first_day"),
                    F.expr("int(sum(members)) AS members"),
                )
                .selectExpr(
                    "* EXCEPT (held)", "1D AS quantity", f"{total_expr} AS curve"
                )
            )

        active = priced_holdings.join(self.start_days, "as_of_date")
        active = active.filter(f"start_day <= {self.calendar.last_day}")
        baskets = sum_curves(active.withColumn("members", F.lit(1)))
        num_parts = self._most_parts
        while num_parts > 1:
            baskets = sum_curves(
                baskets.withColumn("part", F.expr(f"int(part DIV {self._per_part})"))
            )
            num_parts = math.ceil(num_parts / self._per_part)
        return baskets

    @cached_property
    def _histories(self) -> DataFrame:
        all_days_expr = f"sequence(first_day, {self.calendar.last_day})"
        return (
            self.baskets(self.priced())
            .filter("members = holding_count")
            .selectExpr(
                *SNAPSHOT_KEY,
                "holding_count",
                "parts",
                f"filter({all_days_expr}, (day, i) -> curve[i] IS NOT NULL) AS days",
                "array_compact(curve) AS totals",
            )
        )

    @cached_property
    def values(self) -> DataFrame:
        """Portfolio value and return since the prior valuation, per snapshot and valuation day."""
        days = self._histories.selectExpr("*", "posexplode_outer(days) AS (i, day)")
        return self.calendar.with_date(days).selectExpr(
            *SNAPSHOT_KEY,
            "trade_date",
            "holding_count",
            "totals[i] AS portfolio_value",
            "try_divide(totals[i], get(totals, i - 1)) - 1 AS daily_return",
        )

    @cached_property
    def histories(self) -> DataFrame:
        """Valuation ``days`` and values (``totals``) per valued snapshot, materialized once."""
        return materialize(self._histories.drop("holding_count")).filter(
            "size(days) > 0"
        )

    @cached_property
    def coverage(self) -> DataFrame:
        """Price coverage per snapshot: the ``held_days`` count and the ``unvalued_days`` array."""
        last_day = self.calendar.last_day
        held_days_expr = f"sequence(start_day, {last_day})"
        return (
            self.snapshots.filter(f"start_day <= {last_day}")
            .join(self.histories.select(*SNAPSHOT_KEY, "days"), SNAPSHOT_KEY, "left")
            .selectExpr(
                *SNAPSHOT_KEY,
                "holding_count",
                f"{last_day} - start_day + 1 AS held_days",
                f"array_except({held_days_expr}, coalesce(days, array())) AS unvalued_days",
            )
        )

    @cached_property
    def unvalued_days(self) -> DataFrame:
        """One row per snapshot and ``trade_date`` excluded because a price is missing."""
        days = self.coverage.selectExpr(
            *SNAPSHOT_KEY, "explode_outer(unvalued_days) AS day"
        )
        return self.calendar.with_date(days).drop("day")

    def positions(
        self, holdings: DataFrame, snapshot_labels: DataFrame | None = None
    ) -> DataFrame:
        """Explode each priced holding or basket to one row per valuation day of its snapshot.

        Each row has the position and portfolio values for the current, previous and first
        valuation days. These are looked up by array index, so callers need no window or join.
        ``days_before`` and ``days_after`` count the snapshot's earlier and later valuation days.
        """
        histories = self.histories
        if snapshot_labels is not None:
            histories = histories.join(snapshot_labels, SNAPSHOT_KEY, "left")
        return (
            self.with_snapshot_columns(holdings, histories)
            .selectExpr("*", "posexplode(days) AS (days_before, day)")
            .selectExpr(
                "* EXCEPT (first_day, curve, days, totals)",
                "size(days) - days_before - 1 AS days_after",
                "get(days, days_before - 1) AS previous_day",
                "curve[day - first_day] AS adj_close",
                "quantity * adj_close AS position_value",
                "quantity * curve[previous_day - first_day] AS previous_position_value",
                "quantity * curve[days[0] - first_day] AS first_position_value",
                "totals[days_before] AS portfolio_value",
                "get(totals, days_before - 1) AS previous_portfolio_value",
            )
            .transform(self.calendar.with_date)
        )
