"""Inputs: parquet tables, text folders, topics, generators and literal rows."""
