"""Temporary views of a book's supporting metrics. See ``gold.views`` for persistent views."""

from pyspark.sql import DataFrame

from tidebook.analytics import attribution
from tidebook.analytics.book import Book


def register_contribution_view(book: Book) -> None:
    """Register ``contribution_to_return`` in the book's session."""
    attribution.security_contributions(book).createOrReplaceTempView(
        "contribution_to_return"
    )


def register_sector_views(book: Book, profiles: DataFrame) -> None:
    """Register ``sector_exposure`` and ``sector_performance`` in the book's session."""
    sector_positions = attribution.sector_positions(book, profiles)
    attribution.sector_weights(sector_positions).createOrReplaceTempView(
        "sector_exposure"
    )
    attribution.sector_returns(sector_positions).createOrReplaceTempView(
        "sector_performance"
    )


def register_point_in_time_view(book: Book, profiles: DataFrame) -> None:
    """Register ``point_in_time_sector_exposure`` in the book's session."""
    exposure = attribution.point_in_time_sector_weights(book, profiles)
    exposure.createOrReplaceTempView("point_in_time_sector_exposure")
