"""Validate the corpus queries and pipeline on the test datasets against brute force, SQL or held-out labels."""

import hashlib
import math
import random
import re
import zlib
from functools import cache

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from shelflens.llm import queries, queries_sql
from shelflens.llm.tables import read_table, store
from shelflens.sizing import create_local_df
from tests.llm import test_line_dedup, test_near_duplicates, test_repeats
from tests.llm.corpus import collect_by_doc_id, generate_text, with_clashing_columns
from tests.llm.test_sharding import assert_balanced
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def texts(tiny_dir):
    docs = pd.read_parquet(f"{tiny_dir}/documents.parquet").sort_values("doc_id")
    assert list(docs.doc_id) == list(range(len(docs)))
    return list(docs.text)


def run_sql(data_dir, statement, **frames):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        for name, frame in frames.items():
            connection.register(name, frame)
        return pa.table(connection.sql(statement))


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def test_duplicate_classes(spark, tiny_dir, texts):
    clusters_df = queries.duplicate_classes(spark, tiny_dir)
    assert dict(
        clusters_df.select("doc_id", "class_id").collect()
    ) == test_near_duplicates.brute_force_clusters(texts)


def test_shard_assignments(spark, tiny_dir, texts):
    actual = queries.shard_assignments(spark, tiny_dir).toArrow().sort_by("doc_id")
    assert_same_rows(
        actual.select(["doc_id", "size"]),
        run_sql(tiny_dir, queries_sql.DOCUMENT_SIZES_SQL),
    )
    assert actual["text_crc32"].to_pylist() == [
        zlib.crc32(text.encode()) for text in texts
    ]
    assert_balanced(actual.to_pandas(), 16)


def test_toxicity_scores(spark, large_dir):
    scored = queries.toxicity_scores(spark, large_dir).toPandas()
    assert list(scored.held_out) == [
        assign_fold(doc_id, 4) == 2 for doc_id in scored.doc_id
    ]
    predictions_by_label = (
        scored[scored.held_out]
        .merge(pd.read_parquet(f"{large_dir}/labels.parquet"))
        .groupby("toxic")
        .predicted
    )
    assert (
        predictions_by_label.mean()[1] > 0.9 and predictions_by_label.mean()[0] < 0.01
    )


def test_document_likelihoods(spark, small_dir):
    actual = queries.document_likelihoods(spark, small_dir).toArrow()
    scores = actual.to_pandas()
    assert list(scores.held_out) == [
        assign_fold(doc_id, 5) == 1 for doc_id in scores.doc_id
    ]
    expected = run_sql(
        small_dir,
        queries_sql.WHOLE_WORD_SCORES_SQL,
        held_out=actual.filter(actual["held_out"]),
    )
    assert_same_rows(actual.select(expected.column_names), expected)
    sums = scores.groupby("held_out")[["score", "n_tokens"]].sum()
    assert (scores.score < 0).all() and (sums.score / sums.n_tokens).between(
        -6, -4
    ).all()


def test_likelihoods_match_reference_forward_algorithm(
    spark, tiny_dir, texts, monkeypatch
):
    models, original_adapt = [], queries.adapt
    monkeypatch.setattr(
        queries,
        "adapt",
        lambda *args: models.append(original_adapt(*args)) or models[0],
    )
    actual = collect_by_doc_id(queries.document_likelihoods(spark, tiny_dir))
    token_probs = dict(zip(models[0].spellings, map(math.exp, models[0].log_probs)))

    @cache
    def log10_marginal(word):
        forward_probs = [1.0]
        for end in range(1, len(word) + 1):
            forward_probs.append(
                sum(
                    forward_probs[start] * token_probs.get(word[start:end], 0)
                    for start in range(end)
                )
            )
        return math.log10(forward_probs[-1])

    for doc_id, text in enumerate(texts):
        expected = sum(
            log10_marginal(b" " + word) for word in text.encode().lower().split()
        ) + math.log10(token_probs[b""])
        assert actual[doc_id].score == pytest.approx(expected)


def test_deduplicated_lines(spark, tiny_dir, texts):
    actual = collect_by_doc_id(queries.deduplicated_lines(spark, tiny_dir))
    for doc_id, removed_indices in enumerate(
        test_line_dedup.brute_force_line_dedup(texts, 0.8)
    ):
        retained_lines = [
            line
            for i, line in enumerate(texts[doc_id].split("\n"))
            if i not in removed_indices
        ]
        assert (actual[doc_id].removed_lines, actual[doc_id].text) == (
            removed_indices,
            "\n".join(retained_lines),
        )
    assert any(row.n_removed for row in actual.values())


def test_mixture_draws(spark, small_dir):
    rows = queries.mixture_draws(spark, small_dir).toPandas()
    for dimension in ("source", "lang", "topic"):
        sqrt_tokens = rows.n_tokens.groupby(rows[dimension]).sum() ** 0.5
        expected_tokens = (
            (rows.n_tokens * rows.probability).groupby(rows[dimension]).sum()
        )
        assert list(expected_tokens / expected_tokens.sum()) == pytest.approx(
            list(sqrt_tokens / sqrt_tokens.sum()), abs=0.015
        )


def test_benchmark_leaks(spark, small_dir):
    docs, items = (
        pd.read_parquet(f"{small_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    for frame in (docs, items):
        frame["text"] = [
            " ".join(re.findall(r"\w+", text.lower())) for text in frame.text
        ]
    expected_leaks = {
        doc.doc_id: sorted(items.item_id[[text in doc.text for text in items.text]])
        for doc in docs.itertuples()
    }
    assert any(expected_leaks.values())
    assert (
        dict(
            queries.benchmark_leaks(spark, small_dir)
            .select("doc_id", "item_ids")
            .collect()
        )
        == expected_leaks
    )


def test_nearest_neighbours(spark, large_dir):
    exact = run_sql(large_dir, queries_sql.EXACT_NEIGHBOURS_SQL).to_pandas()
    approx = queries.nearest_neighbours(spark, large_dir).toPandas()
    matched = approx.merge(exact, on=["query_id", "vec_id"])
    assert len(approx) == len(exact) and len(matched) >= 0.9 * len(exact)
    assert list(matched.score_x) == pytest.approx(list(matched.score_y), rel=1e-12)


def test_repeated_passages(spark, tiny_dir, texts):
    actual = collect_by_doc_id(queries.repeated_passages(spark, tiny_dir))
    overlapping_ids = test_repeats.find_overlapping_texts(texts, 51)
    for doc_id, (retained_bytes, spans) in enumerate(
        test_repeats.brute_force_substring_dedup(texts, 400)
    ):
        n_bytes = len(texts[doc_id].encode())
        digest = hashlib.sha256(retained_bytes).hexdigest()
        assert actual[doc_id] == (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            digest,
            doc_id in overlapping_ids,
        )


def test_pipeline_applies_every_stage(spark, small_dir):
    output = corpus_pipeline.run(spark, small_dir).toPandas()
    toxic_ids = set(
        collect_by_doc_id(
            queries.toxicity_scores(spark, small_dir).where("predicted = 1")
        )
    )
    contaminated_ids = set(
        collect_by_doc_id(
            queries.benchmark_leaks(spark, small_dir).where("contaminated")
        )
    )
    docs = pd.read_parquet(f"{small_dir}/documents.parquet")
    assert (
        toxic_ids
        and contaminated_ids
        and not (toxic_ids | contaminated_ids) & set(output.doc_id)
        and output.text.is_unique
    )
    assert (
        len(output.merge(docs)) == len(output)
        and (output.lang == "en").mean() < (docs.lang == "en").mean() - 0.1
    )
    assert_balanced(output, 16)


@pytest.mark.parametrize("wanted", ["true", "false"], ids=["odd rows", "no rows"])
def test_stages_handle_edge_case_rows_and_preserve_extra_columns(
    spark, tiny_dir, wanted
):
    source_df = read_table(spark, tiny_dir, "documents")
    edge_case_rows = [
        (None, "no id", None, None, None),
        (-1, None, None, "src0", 0),
        (-2, "", "en", None, 0),
    ]
    edge_case_rows += [
        (-3, generate_text(random.Random(1), 150_000), "en", "src0", None)
    ]
    edge_case_df = create_local_df(spark, edge_case_rows * 2, source_df.schema.toDDL())
    docs = store(
        with_clashing_columns(source_df.union(edge_case_df)).where(expr(wanted))
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs
        docs = store(stage(spark, docs, tiny_dir))
        assert docs.columns == input_df.columns and set(docs.collect()) <= set(
            input_df.collect()
        )
    sharded_df = corpus_pipeline.STAGES[-1][1](spark, docs, tiny_dir)
    assert sharded_df.count() == len(collect_by_doc_id(sharded_df)) == docs.count()
