"""Readers and writers for warehouse tables, text files, stored tables and databases."""
