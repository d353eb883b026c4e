"""Reports follow one chosen model throughout."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from glasswing.plans import reports


def test_a_report_leaves_no_shuffle_files_of_its_steps(spark, tmp_path):
    disk = spark._jsc.sc().env().blockManager().diskBlockManager()
    before = disk.getAllFiles().size()
    counted = lambda spark, root: spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    index = reports.run_report(spark, "", [("a", "first", counted), ("b", "second", counted)], "made-up", str(tmp_path / "report")).collect()
    assert [r["rows"] for r in index] == [7, 7]
    assert disk.getAllFiles().size() <= before
