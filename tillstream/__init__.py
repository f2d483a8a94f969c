"""Purchase-event analytics on PySpark: ingestion, loading, geolocation, ranking and publishing."""

__version__ = "0.1.0"
