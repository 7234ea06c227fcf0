"""Fitting, validating and applying forecast models."""
