"""Readers that turn stored tables, landed files and raw payloads into typed rows."""
