"""Structured Streaming versions of the loads and reports.

A feed is the Parquet files named ``<feed>*.parquet`` in a folder; new files are
new arrivals. Every query keeps its progress in a checkpoint folder, so stopping
it at any point and starting it again with the same checkpoint neither loses nor
repeats input.
"""
