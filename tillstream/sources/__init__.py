"""Readers for the Parquet archive, landed purchase files and geolocation releases."""
