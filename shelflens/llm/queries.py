"""Queries that run each corpus operator with production settings on the full tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    expr,
    get,
    length,
    lit,
    reduce,
    sha2,
    size,
    when,
    zeroifnull,
)

from shelflens.llm.decontamination import split_question_answer, with_leaks
from shelflens.llm.language_model import PieceModel, adapt, count_words, score_documents
from shelflens.llm.line_dedup import dedup_lines
from shelflens.llm.mixing import MixtureRecipe, fit_mixture, with_sampling_columns
from shelflens.llm.near_duplicates import cluster_near_duplicates
from shelflens.llm.neighbours import build_index
from shelflens.llm.pair_index import build_pair_index
from shelflens.llm.periodic_runs import find_periodic_runs
from shelflens.llm.quality import fit_quality, score_quality
from shelflens.llm.repeats import (
    find_documents_sharing_passages,
    remove_repeated_substrings,
)
from shelflens.llm.sharding import assign_shards
from shelflens.llm.tables import read_table, store
from shelflens.llm.token_alignment import TokenizerPair
from shelflens.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

N_SHARDS = 16
TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.3
# Downweight large sources, languages and topics: target shares are proportional to the square root of their size.
BALANCED_RECIPE = MixtureRecipe({"source": None, "lang": None, "topic": None})
VOCABULARY_FILE = "piece_bpe_32k.model"
BYTE_LEVEL_TOKENIZER_FILE = "byte_bpe_50k.json"


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the cluster's representative."""
    return cluster_near_duplicates(_read_texts(spark, data_dir)).withColumn(
        "kept", col("doc_id") == col("class_id")
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot and text checksum, using 16 shards balanced by byte size."""
    docs = _read_texts(spark, data_dir).withColumn(
        "text_crc32", crc32(coalesce("text", lit("")))
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(docs, N_SHARDS).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def fit_toxicity_with_holdout(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on a data directory, holding out a quarter of the labels."""
    return fit_toxicity(
        _read_texts(spark, data_dir),
        read_table(spark, data_dir, "labels").filter(~_in_fold(2, 4)),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored = score_toxicity(
        _read_texts(spark, data_dir), fit_toxicity_with_holdout(spark, data_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _in_fold(2, 4).alias("held_out"), "score", predicted)


def document_likelihoods(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's holdout flag and log10 probability under models trained on 80% of the corpus.

    ``vocabulary`` is the path to a SentencePiece model and defaults to the one in ``$TOKENIZER_DIR``.
    """
    docs = _read_texts(spark, data_dir)
    held_out = _in_fold(1, 5)
    base_model = PieceModel.from_sentencepiece(
        vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    word_counts = count_words(docs.filter(~held_out))
    scored = score_documents(docs, adapt(base_model, word_counts), word_counts)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines with a word-level Jaccard similarity of at least 0.8 to an earlier line."""
    return dedup_lines(_read_texts(spark, data_dir), threshold=0.8).withColumn(
        "n_removed", size("removed_lines")
    )


def mixture_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and outcome for a mixture balanced by source, language and topic.

    ``gap`` is the largest deviation from any target, as a fraction of the mixture.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source", "lang"
    )
    levels = [col("levels")[name].alias(name) for name in BALANCED_RECIPE.targets]
    mixture = fit_mixture(docs, BALANCED_RECIPE)
    sampled = with_sampling_columns(docs, mixture).withColumn("gap", lit(mixture.gap))
    return sampled.select(
        "doc_id", *levels, "n_tokens", "probability", "selected", "gap"
    )


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_question_answer(read_table(spark, data_dir, "benchmark"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items, and maximum BM25 score and overlaps."""
    metrics = "bm25", "question_overlap", "answer_overlap"
    return with_leaks(
        _read_texts(spark, data_dir), load_benchmark_items(spark, data_dir)
    ).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        col("leaks.item_id").alias("item_ids"),
        *[zeroifnull(array_max(f"leaks.{name}")).alias(name) for name in metrics],
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours of each embedding whose ID is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return build_index(vectors, k=10).search(vectors.filter(col("vec_id") % 100 == 0))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by repeated 400-byte substrings, and a hash of the remaining text.

    ``shares_passage`` flags documents that share over 50 consecutive words (often under 400 bytes) with another one.
    """
    docs = _read_texts(spark, data_dir)
    shared_passage_docs = store(
        find_documents_sharing_passages(docs, min_words=51)
    ).withColumn("shares_passage", lit(True))
    summaries = remove_repeated_substrings(docs, window=400).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
    return summaries.join(shared_passage_docs, "doc_id", "left").fillna(
        {"shares_passage": False}
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and whether it is in the 20% holdout set."""
    docs = _read_texts(spark, data_dir)
    held_out = _in_fold(0, 5)
    scored = score_quality(
        docs, fit_quality(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return per-document alignment statistics for two tokenizers, including the corpus frequency of the links.

    ``tokenizer_dir`` contains both tokenizer files and defaults to ``$TOKENIZER_DIR``.
    """
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizers = TokenizerPair.from_files(
        os.path.join(directory, BYTE_LEVEL_TOKENIZER_FILE),
        os.path.join(directory, VOCABULARY_FILE),
    )
    digest = (
        when(col("n_groups") > 0, sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    scored = build_pair_index(
        _read_texts(spark, data_dir), tokenizers, details=[digest]
    ).scores()
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, most-repeated run, and hashes of its runs and collapsed text."""
    max_exponent_run = reduce(
        "runs",
        get("runs", 0),
        lambda best, run: when(
            run.length * best.period > best.length * run.period, run
        ).otherwise(best),
    )
    serialized_runs = expr(
        r"transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n'))"
    )
    return (
        find_periodic_runs(docs)
        .withColumn("strongest", max_exponent_run)
        .select(
            "doc_id",
            size("runs").cast("long").alias("n_runs"),
            "strongest.*",
            expr("1000 * strongest.length div strongest.period AS exponent_milli"),
            sha2(array_join(serialized_runs, ""), 256).alias("runs_sha256"),
            sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
