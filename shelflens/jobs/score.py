"""Run batch inference on new tables with models loaded from an experiment store. No models are trained here."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct

from shelflens.domain import ASPECTS, FINAL_TEST_RUN
from shelflens.functions.feedback import is_negative
from shelflens.functions.text import normalize_text, is_nonempty_after_normalization
from shelflens.jobs.project import Project
from shelflens.jobs.train_marks import TFIDF_RUN, latest_tfidf_model
from shelflens.jobs.train_rating import TrainedRatingModel
from shelflens.models.mark_transformers import Transformer
from shelflens.operators.aspects import (
    AspectRules,
    get_aspect_flag_columns,
    negative_aspects_by_category,
)
from shelflens.operators.cleaning import clean_catalog, clean_reviews
from shelflens.operators.complaints import get_main_complaints
from shelflens.operators.default_words import (
    build_default_lemmas,
    build_default_lexicon,
)
from shelflens.operators.joins import bloom_prefilter
from shelflens.operators.lexicon import with_display_names
from shelflens.operators.ranking import with_row_number
from shelflens.sources.reports import write_csv
from shelflens.sources.run_store import RunStore
from shelflens.sources.tables import overwrite_table
from shelflens.workspace import materialize_as_parquet, run_concurrently


def diagnose_catalog(
    project: Project,
    catalog: DataFrame,
    reviews: DataFrame,
    store: RunStore,
    run_name: str = FINAL_TEST_RUN,
    lexicon: DataFrame | None = None,
    lemmas: DataFrame | None = None,
    aspects: Sequence[str] = ASPECTS,
) -> DataFrame:
    """Clean a raw ``catalog`` and predict each product's rating with the latest rating network for ``run_name``.

    Writes three reports: all predictions, the full risk list of reviewed products, and negative review aspects by
    category. The last two include display names. Returns all scored products; ``risk_rank`` and ``complaint`` are null
    for those without a clean review. ``lexicon`` and ``lemmas`` default to the built-in word lists.
    """
    lexicon = build_default_lexicon(project.spark) if lexicon is None else lexicon
    lemmas = build_default_lemmas(project.spark) if lemmas is None else lemmas
    scored = TrainedRatingModel.newest(store, run_name).explain(clean_catalog(catalog))
    scored = scored.select(
        "nm_id", "category", "rating", "in_train", "brand_code", "pred_rating"
    )
    rules = AspectRules.from_lexicon(lexicon, lemmas, aspects)

    def clean_and_tag(df: DataFrame) -> DataFrame:
        tagged = rules.tag(clean_reviews(df))
        return materialize_as_parquet(
            tagged.select(
                "nm_id", "category", "mark", *get_aspect_flag_columns(tagged).values()
            )
        )

    def report_negative_reviews() -> DataFrame:
        negative_reviews = clean_and_tag(reviews.filter(is_negative()))
        by_category = with_display_names(
            negative_aspects_by_category(negative_reviews),
            lexicon,
            "category",
            "leading_aspect",
        )
        write_csv(by_category, project.report("negative_aspects_by_category"))
        return negative_reviews

    predictions, negative_reviews = run_concurrently(
        project.spark,
        lambda: overwrite_table(scored, project.report("rating_predictions")),
        report_negative_reviews,
    )
    # Non-negative reviews only affect the main complaint of products that have no clean negative review.
    products_without_negatives = predictions.join(
        negative_reviews.select("nm_id").distinct(), "nm_id", "left_anti"
    )
    tagged = negative_reviews.union(
        clean_and_tag(_select_non_negative_reviews(reviews, products_without_negatives))
    )

    reviewed = predictions.join(
        get_main_complaints(tagged).select("nm_id", "complaint"), "nm_id"
    )
    ranked = with_display_names(
        with_row_number(reviewed, "risk_rank", ["pred_rating", "nm_id"]),
        lexicon,
        "category",
        "complaint",
    )
    columns = [
        "nm_id",
        "category",
        "category_title",
        *scored.columns[2:],
        "risk_rank",
        "complaint",
        "complaint_title",
    ]
    risk_list = write_csv(
        ranked.select(columns).orderBy("risk_rank"), project.report("risk_list")
    )
    unreviewed = with_display_names(
        predictions.join(risk_list, "nm_id", "left_anti"), lexicon, "category"
    )
    return risk_list.unionByName(unreviewed, allowMissingColumns=True)


def _select_non_negative_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return a superset of the non-negative reviews of ``products``; the Bloom filter allows false positives.

    Duplicates share a product and mark, so they are kept or dropped together and deduplication still picks the same row.
    """
    non_negative_reviews = reviews.filter(~is_negative() | isnull("mark"))
    # Skip the Bloom filter if the key types differ, since equal ids would hash differently.
    if reviews.schema["nm_id"].dataType != products.schema["nm_id"].dataType:
        return non_negative_reviews
    return bloom_prefilter(non_negative_reviews, products, "nm_id")


def score_reviews(
    project: Project,
    texts: DataFrame,
    store: RunStore,
    run_name: str = TFIDF_RUN,
    text_col: str = "text",
) -> DataFrame:
    """Write and return ``texts`` with ``n_known_terms``, ``pred_mark`` and ``probability`` columns added.

    Uses the latest TF-IDF classifier for ``run_name``. The model only reads ``text_col``, so the input needs no marks.
    Rows whose text is null or empty after normalization are dropped.
    """
    explain = latest_tfidf_model(store, run_name).explain
    scored = _with_predictions(
        texts, text_col, explain, ["n_known_terms", "pred_mark", "probability"]
    )
    return overwrite_table(scored, project.report("mark_predictions"))


def score_with_transformer(
    project: Project, texts: DataFrame, model: Transformer, text_col: str = "text"
) -> DataFrame:
    """Like ``score_reviews``, but use a transformer and add ``n_tokens``, ``pred_mark`` and ``top_score``."""
    scored = _with_predictions(
        texts, text_col, model.predict, ["n_tokens", "pred_mark", "top_score"]
    )
    return overwrite_table(scored, project.report("transformer_predictions"))


def _with_predictions(
    texts: DataFrame,
    text_col: str,
    predict: Callable[[DataFrame], DataFrame],
    output_cols: Sequence[str],
) -> DataFrame:
    nonempty_texts = texts.filter(is_nonempty_after_normalization(text_col))
    scored = predict(
        nonempty_texts.select(
            struct("*").alias("review"), normalize_text(text_col).alias("text_norm")
        )
    )
    passthrough_cols = [
        col("review")[name].alias(name)
        for name in texts.columns
        if name not in output_cols
    ]
    return scored.select(*passthrough_cols, *output_cols)
