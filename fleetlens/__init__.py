"""Vehicle telemetry analytics on Apache Spark.

Raw JSON readings become typed, partitioned Parquet; alerts are raised for
overheating, speeding and low fuel; event-time windows rate driving style,
flag anomalies and forecast maintenance; reports and data-quality checks run
over the stored tables. Every transformation is a plain ``DataFrame ->
DataFrame`` function built from Spark's own expressions, so the same logic
runs in batch and in Structured Streaming.
"""

__version__ = "0.1.0"
