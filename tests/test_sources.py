"""Reading exports and removing re-sent copies."""

from __future__ import annotations

from glasswing.sources.tables import read_csv, read_unique


def test_read_csv_with_header_and_inferred_types(spark, tmp_path):
    # A made-up two-row export.
    path = tmp_path / "t.csv"
    path.write_text("key,amount,label\n1,2.5,a\n2,,b\n")
    df = read_csv(spark, str(path))
    assert dict(df.dtypes) == {"key": "int", "amount": "double", "label": "string"}
    assert df.where("amount IS NULL").count() == 1


def test_read_unique_counts_copies_once(spark, odd):
    df = read_unique(spark, odd, "scores")
    assert df.count() == df.select("score_id").distinct().count()
