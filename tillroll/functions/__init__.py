"""Column-level helpers: JSON field extraction, calendar arithmetic, text."""
