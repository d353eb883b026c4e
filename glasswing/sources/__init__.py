"""Readers for the raw inputs of diagnostics jobs."""
