"""Data quality reports on rejected, missing and anomalous records."""
