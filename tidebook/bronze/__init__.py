"""Bronze (raw) layer: feed requests and responses, ingested bars and uploaded files."""
