"""Readers and writers: landed tables, partner CSV lines, online JSON
messages, and the results table in Parquet or headed CSV form."""
