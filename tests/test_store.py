"""The stored feature table: write, preview, one-year read and keyed merges."""

from __future__ import annotations
from punctual.plans.features import PREPARE_FEATURES_SQL
from tests.conftest import duck


def test_prepare_features_writes_and_replaces_the_table(spark, small_dir, capsys):
    import os
    import tempfile

    from punctual.plans.features import prepare_features
    path = os.path.join(tempfile.mkdtemp(prefix="punctual-prepared-"), "features")
    expected = duck(small_dir).execute(
        f"SELECT count(*), count(*) FILTER (WHERE HDays IS NULL) FROM ({PREPARE_FEATURES_SQL})").fetchone()
    for _ in range(2):
        table = prepare_features(spark, small_dir, out_path=path)
        assert table.count() == expected[0]
    assert f"{expected[0]} kept rows, {expected[1]} without a calendar day" in capsys.readouterr().out
    assert sorted(d for d in os.listdir(path) if d.startswith("Year="))
    assert spark.read.parquet(path).count() == expected[0]
