"""Readers: Parquet tables, whole-file corpora, label text files and ';' CSV extracts."""
