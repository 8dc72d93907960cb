"""Inventory, sales and purchasing analytics for a pharmacy stock ledger, on Spark.

Operators are plain functions from DataFrames to DataFrames; ``stockbook.plans``
binds them to tables stored as Parquet under a data folder.
"""
