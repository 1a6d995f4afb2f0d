"""Raw input readers and lakehouse table definitions."""
