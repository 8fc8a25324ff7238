"""Generic DataFrame operators: ranking, profiling, duplicates, outliers,
referential integrity, deduplication, graph components and text matching.
Each takes DataFrames and column names and returns a DataFrame."""
