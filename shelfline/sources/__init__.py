"""Input tables: declared schemas, checked reads and file streams."""
