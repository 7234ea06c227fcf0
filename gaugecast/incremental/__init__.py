"""Persisted tables that scheduled batch jobs update incrementally, without a full rebuild."""
