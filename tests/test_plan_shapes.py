"""Tests for the physical plan properties that let queries scale to large or skewed inputs."""

import re

import pytest
from pyspark.sql.functions import expr

from shelflens.operators import matching
from shelflens.operators.complaints import count_at_risk_complaints
from shelflens.operators.joins import join_lookup, bloom_prefilter
from shelflens.plans import catalog, complaints, feedback, inputs, marks, profiles, text
from shelflens.session import session_settings
from shelflens.sources.dump_files import read_dump
from shelflens.sources.tables import read_table
from tests.support import get_physical_plan

LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


@pytest.fixture(autouse=True)
def unabridged_plans_with_stock_skew_handling(spark):
    settings = {
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with session_settings(spark, settings):
        yield


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark):
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    lookup_df = spark.range(90_000).groupBy(expr("id % 60000 AS key")).count()
    with session_settings(spark, LARGE_INPUT_CONF):
        assert "skew=true" in get_physical_plan(
            join_lookup(skewed_df, lookup_df, "key")
        )


def get_semi_join_left_operators(plan):
    """Return the operators between the plan's only semi join and its left-side scan."""
    (subplan,) = re.findall(
        r"LeftSemi(.*?(?:FileScan|MapPartitions|Range \())", plan, re.DOTALL
    )
    return subplan


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(-150_000, 150_000, 3)
    filtered_df = bloom_prefilter(spark.range(-150_000, 150_000), keys_df, "id")
    assert keys_df.subtract(filtered_df).isEmpty() and filtered_df.count() < 100_100


def test_large_catalog_filters_dump_lines_before_shuffle(spark, tiny_dir):
    lines_df = read_dump(spark, inputs.dump(spark, tiny_dir))
    catalog_df = read_table(spark, tiny_dir, "listings")
    with session_settings(spark, LARGE_INPUT_CONF):
        matched_df = matching.match_lines_to_products(
            lines_df, matching.resolve_product_categories(catalog_df), redistribute=True
        )
        subplan = get_semi_join_left_operators(get_physical_plan(matched_df))
    assert subplan.endswith("MapPartitions") and not re.search(
        "Exchange|Arrow|Python", subplan
    )


def test_small_catalog_filters_dump_lines_with_broadcast_join(spark, tiny_dir):
    lines_df = read_dump(spark, inputs.dump(spark, tiny_dir))
    catalog_df = read_table(spark, tiny_dir, "listings")
    plan = get_physical_plan(
        matching.match_lines_to_products(
            lines_df, matching.resolve_product_categories(catalog_df), redistribute=True
        )
    )
    (subplan,) = re.findall(r"Filter [^\n]*_found(.*?)MapPartitions", plan, re.DOTALL)
    assert "BroadcastHashJoin" in subplan and "Exchange" not in subplan


def test_small_risk_list_filters_reviews_before_shuffle(spark, tiny_dir):
    scored_df = spark.range(9).selectExpr("id AS nm_id", "1D AS pred_rating")
    rules = inputs.load_aspect_rules(spark, tiny_dir)
    reviews_df = read_table(spark, tiny_dir, "reviews").withColumn(
        "nm_id", expr("nm_id % 20")
    )
    assert "Exchange" not in get_semi_join_left_operators(
        get_physical_plan(count_at_risk_complaints(scored_df, reviews_df, rules))
    )


def test_uses_skew_join_when_risk_list_is_too_large_to_broadcast(spark, tiny_dir):
    scored_df = spark.range(90_000).selectExpr("id AS nm_id", "1D AS pred_rating")
    reviews_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id AS review_id",
        "if(id % 3 = 0, 0, id) AS nm_id",
        "1 AS mark",
        "md5(string(id)) AS text",
    )
    rules = inputs.load_aspect_rules(spark, tiny_dir)
    with session_settings(spark, LARGE_INPUT_CONF):
        plan = get_physical_plan(count_at_risk_complaints(scored_df, reviews_df, rules))
    assert re.search(r"skew=true.*LeftSemi", plan) and re.search(
        r"hashpartitioning\(nm_id#\w+, text", plan
    )


def test_risk_report_pushes_down_product_filter(spark, tiny_dir):
    assert re.search(
        r"PushedFilters: \[[^\n]*In\(nm_id",
        get_physical_plan(complaints.risk_report(spark, tiny_dir)),
    )


def test_tagging_avoids_joins_and_prunes_columns(spark, tiny_dir):
    plan = get_physical_plan(complaints.main_complaint(spark, tiny_dir))
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<nm_id:bigint,mark:int,text:string>"
    ]
    assert plan.count("Exchange hashpartitioning") == 2 and not re.search(
        "Join|Window|Python", plan
    )


def test_linear_scoring_shuffles_only_to_deduplicate(spark, tiny_dir):
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)",
        get_physical_plan(marks.score_marks_linear(spark, tiny_dir)),
    )
    assert shuffle_keys == ["nm_id"]


@pytest.mark.parametrize(
    ("query", "field"),
    [(catalog.flatten_products, "salePriceU"), (feedback.match_feedback, "answer")],
)
def test_json_is_parsed_once(spark, tiny_dir, query, field):
    assert get_physical_plan(query(spark, tiny_dir)).count(f"StructField({field},") == 1


@pytest.mark.parametrize("query", [profiles.top_words, complaints.aspect_examples])
def test_top_k_is_applied_before_shuffle(spark, tiny_dir, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_physical_plan(query(spark, tiny_dir))
    )


@pytest.mark.parametrize("query", [text.tfidf_vectors, marks.score_marks_linear])
def test_tfidf_stays_in_the_jvm(spark, tiny_dir, query):
    assert not re.search("Arrow|Python", get_physical_plan(query(spark, tiny_dir)))
