"""Tidebook: compute risk metrics from raw daily equity prices and portfolio holdings."""

__version__ = "0.1.0"
