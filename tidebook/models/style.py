"""Returns-based style analysis of portfolios (Sharpe, 1992)."""

import math
import sys
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.analytics.book import Book
from tidebook.conventions import SNAPSHOT_KEY, TRADING_DAYS_PER_QUARTER
from tidebook.functions.numbers import hash_bucket
from tidebook.operators.calendar import pad_curve
from tidebook.operators.kernels import solve_simplex_least_squares, to_matrix
from tidebook.session import get_parallelism, materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target sizes per task, which cogroups a block of sector levels with a chunk of portfolio values.
LEVELS_PER_BLOCK = 2_000_000
VALUES_PER_CHUNK = 200_000


def fit_style_weights(
    book: Book,
    levels: DataFrame,
    min_days: int = TRADING_DAYS_PER_QUARTER,
    levels_per_block: int = LEVELS_PER_BLOCK,
) -> DataFrame:
    """Fit the long-only sector index weights that best replicate each snapshot's daily returns.

    ``levels`` is the output of ``sector_levels`` and may contain any number of sectors. Sectors
    are processed in blocks: each iteration solves a small least squares problem per snapshot over
    the current block and the sectors already selected. Once no block improves the fit, it is
    globally optimal. ``fit_error`` is the root mean square of the residuals.
    """
    num_days = book.calendar.last_day
    series = (
        book.calendar.with_date(levels)
        .drop("day")
        .withColumnRenamed("sector", "ticker")
    )
    packed = book.calendar.pack(series, "index_level").withColumn("curve", pad_curve())
    curves = materialize(packed.selectExpr("ticker AS sector", "curve"))
    histories = book.histories.filter(f"size(days) > {min_days}")
    num_blocks = max(math.ceil(curves.count() * num_days / levels_per_block), 1)
    num_chunks = max(
        math.ceil(histories.count() * num_days / VALUES_PER_CHUNK),
        get_parallelism(book.spark),
    )
    replicated = curves.withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), F.lit(num_chunks - 1)))
    )

    fits = histories.withColumn(
        "chunk", hash_bucket(SNAPSHOT_KEY, num_chunks)
    ).selectExpr(
        *(*SNAPSHOT_KEY, "chunk", "days", "totals"),
        "CAST(NULL AS array<struct<sector string, weight double, errors binary>>) AS mix",
        "double('Infinity') AS fit_error",
        "false AS improved",
    )
    num_converged = 0
    block_ids = cycle(range(num_blocks))
    while num_converged < num_blocks:
        block = replicated.filter(
            hash_bucket(["sector"], num_blocks) == next(block_ids)
        )
        cogrouped = fits.groupBy("chunk").cogroup(block.groupBy("chunk"))
        fits = materialize(cogrouped.applyInArrow(_refit, fits.schema))
        num_converged = num_converged + 1 if fits.filter("improved").isEmpty() else 1

    weights = "map_from_arrays(mix.sector, mix.weight) AS weights"
    return (
        fits.selectExpr(
            *SNAPSHOT_KEY,
            "chunk",
            "size(days) - 1 AS return_days",
            weights,
            "fit_error",
        )
        .join(replicated.drop("curve"), "chunk")
        .withColumn("weight", F.expr("coalesce(weights[sector], 0D)"))
        .select(*SNAPSHOT_KEY, "sector", "return_days", "weight", "fit_error")
    )


def _refit(fits: pa.Table, block: pa.Table) -> pa.Table:
    """Refit each snapshot on its selected sectors plus those in ``block``, keeping improvements."""
    rows = [row | {"improved": False} for row in fits.to_pylist()]
    if block.num_rows:
        sectors = block["sector"].to_pylist()
        levels = to_matrix(block["curve"]).T
        for row in rows:
            mix, rmse = _fit_sector_mix(row, sectors, levels[np.array(row["days"]) - 1])
            if rmse < row["fit_error"] * (1 - 1e-9) - 1e-12:
                row.update(mix=mix, fit_error=rmse, improved=True)
    return pa.Table.from_pylist(rows, fits.schema)


def _fit_sector_mix(
    fit: dict, sectors: list[str], levels: np.ndarray
) -> tuple[list[tuple], float]:
    values = np.array(fit["totals"])
    block_errors = np.nan_to_num(levels[1:] / levels[:-1] - 1).T - (
        values[1:] / values[:-1] - 1
    )
    selected_errors = {
        entry["sector"]: np.frombuffer(entry["errors"]) for entry in fit["mix"] or []
    }
    sector_errors = selected_errors | dict(zip(sectors, block_errors, strict=True))
    errors = np.array(list(sector_errors.values())).T
    weights = solve_simplex_least_squares(errors)
    mix = [
        (name, w, sector_errors[name].tobytes())
        for name, w in zip(sector_errors, weights)
        if w > 0
    ]
    return mix, np.sqrt(np.mean((errors @ weights) ** 2))
