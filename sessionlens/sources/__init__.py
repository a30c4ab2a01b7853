"""Readers: Parquet tables of lines, manifest, stored sessions and registry; folders of log files."""
