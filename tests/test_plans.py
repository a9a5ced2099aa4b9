"""Test the physical plan properties that the jobs rely on for performance at scale."""

import re

import pytest
from classgauge.operators.splits import stratified_split
from classgauge.plans import common, comparison, dataset
from classgauge.sources import inputs
from tests.support import get_physical_plan


def get_scanned_columns(df) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: (.*)", get_physical_plan(df))
        for name in re.findall(r"(\w+):", schema)
    }


def test_run_and_model_filters_are_pushed_down(spark, sample):
    assert "In(run, [advanced,quick])" in get_physical_plan(
        comparison.confusion_shift(spark, sample)
    )
    assert "In(model, [v1,v2])" in get_physical_plan(
        comparison.prediction_changes(spark, sample)
    )


def test_stratified_split_does_not_shuffle_input_rows(spark, sample, as_if_large):
    assert not re.search(
        r"\bExchange\b",
        get_physical_plan(stratified_split(common.chosen_images(spark, sample))),
    )


def test_large_class_list_is_not_broadcast(spark, sample, as_if_large, monkeypatch):
    monkeypatch.setattr(inputs, "MAX_BROADCAST_BYTES", 10)
    assert "Broadcast" not in get_physical_plan(
        dataset.approx_stable_split(spark, sample)
    )
