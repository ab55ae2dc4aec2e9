"""Jobs over a folder of input tables, and the DuckDB statements of what they return."""
