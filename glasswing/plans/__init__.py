"""Jobs of signature ``(spark, root)`` that read tables from ``root`` and run operators."""
