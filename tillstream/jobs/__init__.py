"""Batch jobs that modify stored tables, publish results or generate test load."""
