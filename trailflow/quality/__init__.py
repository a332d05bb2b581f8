"""Data quality audits of uploads, tables, scanners and merged times, and of the corrections applied in silver."""
