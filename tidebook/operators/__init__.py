"""Reusable distributed operators that are robust to data skew."""
