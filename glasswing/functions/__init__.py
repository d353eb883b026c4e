"""Reusable column expressions (JVM-side built-ins only)."""
