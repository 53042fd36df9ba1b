"""Readers: Parquet tables, CSV (plain, gzip, raw lines), landed API responses."""
