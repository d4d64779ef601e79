"""Tests for the data jobs, from dump ingestion to dataset publishing."""

import json
from collections import Counter
from pathlib import Path

from shelflens.domain import ASPECT_FLAGS
from shelflens.jobs import ingest, prepare, snapshot
from shelflens.jobs.publish import Dataset, publish_dataset
from shelflens.operators.matching import resolve_product_categories
from shelflens.operators.sampling import compute_split_sizes
from shelflens.plans import (
    complaints_sql,
    datasets,
    feedback,
    feedback_sql,
    inputs,
    inputs_sql,
)
from shelflens.session import session_settings
from shelflens.sources import schemas
from shelflens.sources.dump_files import write_dump
from shelflens.sources.reports import read_json_lines
from shelflens.sources.tables import read_table
from shelflens.sources.versions import VersionedOutput
from tests import awkward
from tests.support import assert_same_rows, to_sorted_rows, run_sql, make_table_df


def expected_counts(n_rows):
    n_test, n_val = compute_split_sizes(n_rows)
    return {"train": n_rows - n_test - n_val, "val": n_val, "test": n_test}


def test_resolve_product_categories_keeps_last_by_default(spark):
    listings = make_table_df(spark, "listings", awkward.LISTINGS)
    assert dict(to_sorted_rows(resolve_product_categories(listings)))[1] == "lamps"
    assert (
        dict(to_sorted_rows(resolve_product_categories(listings, keep="first")))[1]
        == "mugs"
    )


def test_sample_below_cap_keeps_all_valid_reviews(spark, awkward_dir):
    valid_reviews = run_sql(awkward_dir, feedback_sql.VALID_REVIEWS).drop_columns(
        "line_id"
    )
    assert_same_rows(feedback.build_reviews(spark, awkward_dir), valid_reviews)


def test_capped_sample_counts_duplicates_and_is_independent_of_file_layout(
    spark, project, tmp_path
):
    reviews = (
        [(5, "одно и то же")] * 300
        + [(5, f"хорошо {n}") for n in range(300)]
        + [(1, f"плохо {n}") for n in range(50)]
    )
    lines = [
        json.dumps({"nmId": 1, "mark": mark, "text": text}) for mark, text in reviews
    ] + ['{"nmId": 1}']
    catalog = make_table_df(spark, "listings", awkward.LISTINGS)
    samples = []
    for n_files, ordered_lines in [(1, lines), (4, lines[::-1])]:
        dump_path = str(tmp_path / f"dump-{n_files}")
        write_dump(
            make_table_df(
                spark,
                "feedback_lines",
                [
                    (i, f"a/{i % n_files}.zst", line)
                    for i, line in enumerate(ordered_lines)
                ],
            ),
            dump_path,
        )
        samples.append(
            to_sorted_rows(ingest.build_reviews(project, dump_path, catalog, cap=200))
        )

    review_ids, _, _, marks, _, sampled_texts, _ = zip(*samples[0])
    assert (
        samples[0]
        == samples[1]
        == to_sorted_rows(
            read_json_lines(spark, project.interim("reviews_jsonl"), schemas.REVIEWS)
        )
    )
    assert (
        review_ids == tuple(range(1, 251))
        and Counter(marks) == {5: 200, 1: 50}
        and set(marks[:50]) == {1, 5}
    )
    assert 75 < sampled_texts.count("одно и то же") < 125
    summary = project.sampling_summary.read().first()
    assert (summary.n_matched, summary.cap, summary.seed) == (651, 200, 42)
    assert (
        summary.valid_by_mark
        == {"1": 50, "2": 0, "3": 0, "4": 0, "5": 600}
        == summary.sampled_by_mark | {"5": 600}
    )


def test_land_dump_is_idempotent(spark, project, awkward_dir):
    dump_path = inputs.dump(spark, awkward_dir)
    assert to_sorted_rows(ingest.land_dump(project, dump_path)) == to_sorted_rows(
        ingest.land_dump(project, dump_path)
    )


def test_raw_files_and_landing_table_produce_same_ids_and_splits(
    spark, project, tiny_dir
):
    dump_path = inputs.dump(spark, tiny_dir)
    catalog = read_table(spark, tiny_dir, "listings")
    rules = inputs.load_aspect_rules(spark, tiny_dir)
    splits = []
    ingest.land_dump(project, dump_path)
    for source, n_partitions in [(dump_path, "2"), (None, "7")]:
        with session_settings(spark, {"spark.sql.shuffle.partitions": n_partitions}):
            reviews = ingest.build_reviews(project, source, catalog, cap=None)
            splits.append(
                to_sorted_rows(prepare.prepare_reviews(project, reviews, rules).splits)
            )
    assert splits[0] and splits[0] == splits[1]


def test_snapshot_omits_missing_and_empty_inputs(spark, project):
    snapshot.take_snapshot(project, None, make_table_df(spark, "reviews", []))
    (snapshot_file,) = Path(
        VersionedOutput(spark, project.snapshot.path).current()
    ).glob("*.json")
    assert json.loads(snapshot_file.read_text()).keys() == {"collected_at", "link_key"}


def test_prepare_catalog_matches_reference_sql_and_split_sizes(spark, awkward_dir):
    prepared = datasets.prepare_catalog(spark, awkward_dir).toArrow()
    assert_same_rows(
        prepared.drop_columns("split"),
        run_sql(
            awkward_dir,
            f"WITH {inputs_sql.PRODUCTS_CTE} SELECT * EXCLUDE split FROM products",
        ),
    )
    assert Counter(prepared["split"].to_pylist()) == expected_counts(len(prepared))


def test_prepare_reviews_writes_clean_reviews_splits_and_class_weights(
    spark, project, awkward_dir
):
    prepared = prepare.prepare_reviews(
        project,
        make_table_df(spark, "reviews", awkward.REVIEWS),
        inputs.load_aspect_rules(spark, awkward_dir),
    )
    statement = f"""WITH {inputs_sql.CLEAN_REVIEWS_CTE}
        SELECT * EXCLUDE split FROM clean JOIN ({complaints_sql.ASPECT_FLAGS}) USING (review_id)"""
    expected = run_sql(awkward_dir, statement)
    assert expected.column_names[-5:] == list(ASPECT_FLAGS)
    assert_same_rows(project.clean_reviews.read(), expected)
    assert_same_rows(prepared.splits, datasets.prepare_reviews(spark, awkward_dir))
    assert prepared.counts == {"clean": len(expected), **expected_counts(len(expected))}

    train_df = spark.read.parquet(
        f"{VersionedOutput(spark, project.review_splits.path).current()}/split=train"
    )
    assert project.class_weights.read().first().train_counts == Counter(
        str(row.mark) for row in train_df.collect()
    )


def test_published_datasets_pass_integrity_checks(spark, awkward_dir):
    result = datasets.publish_datasets(spark, awkward_dir).toPandas()
    assert (
        result.intact.all()
        and (result.n_bytes > 0).all()
        and result.run_id.nunique() == 2
    )
    for _, group in result.groupby("dataset"):
        assert dict(zip(group.split, group.n_rows)) == expected_counts(
            int(group.n_rows.sum())
        )


def test_publishing_retains_versions_and_detects_corruption(spark, project):
    first_run_id, second_run_id = (
        publish_dataset(
            project.store,
            "numbers",
            "rating",
            spark.range(n).selectExpr("id", "if(id < 3, 'train', 'test') AS split"),
        )
        for n in (5, 9)
    )
    latest_dataset = Dataset.newest(project.store, "numbers")
    assert (
        latest_dataset.run_id == second_run_id
        and Path(project.store.artifact(first_run_id, "manifest/dataset.json")).exists()
    )
    assert to_sorted_rows(
        latest_dataset.verify().select("split", "n_rows", "intact")
    ) == [
        ("test", 6, True),
        ("train", 3, True),
        ("val", 0, True),
    ]

    spark.range(1, 4).write.parquet(
        project.store.artifact(second_run_id, "data/splits/split=train"),
        mode="overwrite",
    )
    verification_df = Dataset.newest(project.store, "numbers").verify()
    assert to_sorted_rows(verification_df.select("split", "n_rows", "intact")) == [
        ("test", 6, True),
        ("train", 3, False),
        ("val", 0, True),
    ]
