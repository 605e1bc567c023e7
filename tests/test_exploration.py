"""The exploration end to end and its one-hot step run over whole frames and report sane metrics."""

from __future__ import annotations

import pytest

from punctual.plans import exploration as ex
from punctual.plans.features import TOTALS_SQL
from tests.conftest import duck


def test_exploration_report_sections(spark, medium_dir):
    rows = ex.exploration_report(spark, medium_dir).collect()
    sections = {r.section for r in rows}
    assert {"totals", "delay_rate_by_month", "delay_rate_by_hour", "top_carriers", "confusion_lr",
            "report_lr", "confusion_rf50", "report_rf50"} <= sections
    flights, delayed = duck(medium_dir).execute(TOTALS_SQL).fetchone()
    got = {r.metric: r.value for r in rows if r.section == "totals"}
    assert got == {"flights": flights, "delayed": delayed}
    for model in ("lr", "rf50"):
        cells = sum(r.value for r in rows if r.section == f"confusion_{model}")
        micro = {r.metric: r.value for r in rows if r.section == f"report_{model}" and r.item == "micro"}
        assert cells > 0
        assert micro["precision"] == pytest.approx(micro["accuracy"])


def test_encoded_categorical_classifier_report(spark, medium_dir):
    rep = {r.average: r for r in ex.encoded_categorical_classifier(spark, medium_dir).collect()}
    assert set(rep) == {"micro", "binary"}
    assert 0.0 <= rep["binary"].recall <= 1.0
    assert rep["micro"].accuracy == pytest.approx(rep["binary"].accuracy)
    assert rep["micro"].accuracy > 0.5
