"""Reading input tables, loading raw files and writing result tables."""
