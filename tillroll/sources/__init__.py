"""Where data comes from and goes to: landing tables, JSON-lines files,
typed Parquet tables and the shared work folder."""
