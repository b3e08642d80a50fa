"""Recipes over several tables, and their replay from the saved steps."""

from __future__ import annotations

import pytest

from linkmart.operators.linkage import recipe_from_json, recipe_json, run_recipe
from linkmart.plans.linked_export import linked_people_export, replay
from linkmart.session import run_dir


def test_steps_name_the_tables_they_use(spark):
    people = spark.createDataFrame([("1", " Ana "), ("2", "Bo")], "id string, name string")
    towns = spark.createDataFrame([("1", "Oslo", "x"), ("1", "Rome", "x")], "id string, town string, name string")
    steps = [
        {"step": "strip_whitespace", "table": "people", "columns": ["name"], "into": "clean"},
        {"step": "lookup_first", "table": "clean", "using": {"right": "towns"}, "key": "id", "columns": ["town"], "order": ["town"]},
        {"step": "join", "table": "clean", "using": {"other": "towns"}, "keys": ["id"], "how": "left_semi"},
    ]
    done = run_recipe({"people": people, "towns": towns}, recipe_from_json(recipe_json(steps)))
    assert [tuple(r) for r in done["clean"].collect()] == [("1", "Ana", "Oslo")]
    assert done["people"].collect() == people.collect()
    with pytest.raises(KeyError):
        recipe_json([{"step": "unheard of", "table": "people"}])


def test_replayed_export_is_the_same(spark, odd):
    out = [run_dir(spark, "export-test") for _ in range(2)]
    first = linked_people_export(spark, odd, out[0])
    again = replay(spark, odd, f"{out[0]}/steps.json", out[1])
    assert sorted(first.collect(), key=str) == sorted(again.collect(), key=str)
    assert first.columns == again.columns and first.count() > 0
