"""isobar: hourly weather-station observations on Spark.

Reads station archives (plain or gzip ISD-Lite text) and an observation
feed, keeps run-dated Parquet snapshots, and computes per-station reports,
climate summaries, data-quality checks and streaming aggregates with the
DataFrame API.
"""

__version__ = "0.1.0"
