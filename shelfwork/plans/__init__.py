"""Batch jobs that read inputs, chain operators and write the requested outputs.

Each `*_sql` module provides DuckDB SQL reference queries for testing the corresponding job module.
"""
