"""Sinks for job outputs, upserted tables and scratch tables on shared storage."""
