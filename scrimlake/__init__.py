"""Match telemetry on Spark: ingestion, warehouse maintenance, analytics, streaming and ML."""

__version__ = "0.1.0"
