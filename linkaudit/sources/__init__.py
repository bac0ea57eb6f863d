"""Readers for raw input files and Parquet tables."""
