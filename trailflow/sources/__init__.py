"""Readers with explicit schemas for Parquet tables, whole-file JSON, CSV files and .xlsx workbooks."""
