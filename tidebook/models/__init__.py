"""Estimators and machine learning models for returns and holdings."""
