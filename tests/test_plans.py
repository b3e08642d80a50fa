"""Plan checks: no nested-loop or cartesian joins, no Python evaluation, and filters
and column pruning pushed to the Parquet scans."""

from __future__ import annotations

import pytest

from linkmart.plans import graph_queries, integrity, linked_records, warehouse

BAD_NODES = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"]

QUERIES = [
    warehouse.run_album_context, warehouse.run_manager_year_share, warehouse.run_manager_publisher_shares,
    warehouse.run_album_tracks_info, warehouse.run_album_rule_violations,
    
    
    
    
    
    integrity.run_check_primary_keys, integrity.run_check_foreign_keys,
    graph_queries.run_resource_authors_languages, graph_queries.run_resource_by_homepage,
    graph_queries.run_creators_page, graph_queries.run_ask_less_populated, graph_queries.run_category_profiles,
    linked_records.run_merge_people, linked_records.run_reconcile_people, linked_records.run_reconcile_people_fuzzy,
    linked_records.run_enrich_people, linked_records.run_name_join_coverage,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_nested_loops_or_python(spark, sf01, query):
    plan = plan_of(query(spark, sf01))
    for node in BAD_NODES:
        assert node not in plan, f"{node} in plan of {query.__name__}"


def test_triple_patterns_push_predicates(spark, sf01):
    plan = plan_of(graph_queries.run_resources_by_author(spark, sf01))
    assert "PushedFilters: [" in plan and "EqualTo(p,http://kb.example.org/ontology/author)" in plan


def test_all_references_are_checked_in_one_aggregation(spark, sf01):
    plan = plan_of(integrity.run_check_foreign_keys(spark, sf01))
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
