"""Silver layer: validated, deduplicated prices and holdings."""
