"""Command-line interface: ``python -m shelflens <command> --project <folder> [options]``.

Each command is a function in this module. Its parameters become CLI options, and the returned DataFrame is printed.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from datetime import timedelta
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame

from shelflens.domain import (
    ASPECTS,
    FINAL_TEST_RUN,
    MARK_EXPERIMENT,
    MAX_PAGES,
    PRODUCTS_PER_CATEGORY,
    RATING_EXPERIMENT,
    REVIEWS_PER_MARK,
    SEED,
)
from shelflens.functions.feedback import is_negative
from shelflens.jobs import (
    collect,
    diagnose,
    explore,
    finetune,
    ingest,
    inventory,
    prepare,
    publish,
    reproduce,
    score,
    snapshot,
    train_marks,
    train_rating,
    tune,
)
from shelflens.jobs.project import Project
from shelflens.jobs.search import Search
from shelflens.models import Model, topics
from shelflens.models.blocks import BLOCK_ROWS
from shelflens.models.mark_networks import SEQUENCE_PRESETS
from shelflens.models.mark_transformers import Transformer
from shelflens.models.minibatches import Trial
from shelflens.models.rating_networks import PRESETS, TabledRatingModel
from shelflens.operators import experiments
from shelflens.operators.aspects import AspectRules
from shelflens.operators.default_words import (
    build_default_lemmas,
    build_default_lexicon,
)
from shelflens.operators.encoding import DEFAULT_FEATURES, Features
from shelflens.operators.lexicon import fetch_stop_words
from shelflens.operators.terms import count_topic_terms
from shelflens.session import build_session
from shelflens.sizing import create_local_df
from shelflens.sources import schemas
from shelflens.sources.page_files import compute_store_usage
from shelflens.sources.reports import write_csv
from shelflens.sources.run_store import RunStore
from shelflens.sources.tables import read_parquet
from shelflens.sources.versions import VersionedOutput
from shelflens.streaming import pages as page_streams
from shelflens.streaming import reviews as review_streams
from shelflens.streaming.inbox import Inbox

Command = Callable[..., DataFrame]

COMMANDS: dict[str, Command] = {}

OPTION_HELP = {
    "project": "folder that holds the outputs of all stages",
    "plan": "Parquet table of the searches to collect",
    "pages": "folder of saved pages, as <category>/<tag>/page_<NNN>.json",
    "responses": "Parquet table of logged search responses",
    "dump": "folder of zstd-compressed JSON lines",
    "catalog": "Parquet table to use instead of the project's catalog",
    "reviews": "Parquet table to use instead of the project's reviews",
    "lexicon": "Parquet table of aspect cues, stop lists and display names, instead of the built-in lists",
    "lemmas": "Parquet table of word forms and their lemmas, instead of the built-in forms",
    "weights": "Parquet table of model weights to use instead of the project's trained network",
    "tensors": "Parquet table of transformer weights, one row per tensor entry",
    "vocabulary": "Parquet table of the transformer's token ids and tokens",
    "name": "name of the model in that table",
    "model": "folder of a transformer and its tokenizer",
    "tokenizer": "file with one token per line, instead of the model's own",
    "max_tokens": "tokens to read of each text; 0 keeps the model's own length",
    "run_rates": "each run's first learning rate",
    "run_tokens": "each run's tokens per text",
    "run_epochs": "each run's most epochs",
    "aspects": "the lexicon's aspect lists to use, in the order that breaks ties",
    "store": "experiment store to use instead of the project's",
    "run_name": "name of the run whose newest model is restored",
    "texts": "Parquet table with a column of review texts",
    "text_column": "name of that column",
    "numeric": "product columns to standardise",
    "skewed": "those of them to take the logarithm of first",
    "one_hot": "product column with an input for each value",
    "by_rating": "product column to encode by its mean rating",
    "inbox": "folder in which Parquet files arrive",
    "target": "products to collect per category",
    "max_pages": "pages to read per search",
    "cap": "reviews to keep per mark",
    "test_share": "share of the rows that go to test",
    "val_share": "share of the rows that go to val",
    "epochs": "most epochs to train a network for",
    "patience": "epochs without improvement on val before a network stops",
    "learning_rate": "learning rate of the networks before tuning",
    "batch_size": "rows per training step",
    "block_rows": "rows that a copy of a network trains on between synchronisations",
    "search": "name under which the network search keeps its state, and is resumed",
    "task": "what the networks predict",
    "stop_after": "run and epoch after which to stop for now",
    "divisors": "train on these fractions of train: 4 means a quarter",
    "back": "how many builds ago",
    "versions": "newest versions to keep of each output",
    "min_age_days": "days for which any folder is kept",
    "max_trees": "most trees to boost",
    "length": "products to list",
    "seed": "seed of all random choices",
    "start_at": "first stage to run",
    "method": "topic model",
    "view": "what to show",
    "keep": "what the table holds",
}


def command(function: Command) -> Command:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def build_catalog(
    project: Project,
    plan: str,
    pages: str,
    target: int = PRODUCTS_PER_CATEGORY,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Build the catalog from a directory of saved search pages."""
    return collect.build_catalog(
        project, _read_table(project, plan, "search_plan"), pages, target, max_pages
    )


@command
def resume_catalog(
    project: Project,
    plan: str,
    pages: str,
    responses: str,
    target: int = PRODUCTS_PER_CATEGORY,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Backfill missing and corrupt pages from logged responses, then rebuild the catalog."""
    plan_df = _read_table(project, plan, "search_plan")
    responses_df = _read_table(project, responses, "search_responses")
    return collect.resume_collection(
        project, plan_df, pages, responses_df, target, max_pages
    )


@command
def catalog_changes(project: Project, back: int = 1) -> DataFrame:
    """Write the listings that were added, removed or changed since an earlier catalog version."""
    return write_csv(
        collect.catalog_changes(project, back), project.report("catalog_changes")
    )


@command
def page_usage(project: Project, pages: str) -> DataFrame:
    """Count searches, pages and bytes per category in a directory of saved pages."""
    return compute_store_usage(project.spark, pages)


@command
def find_damaged_lines(project: Project, dump: str) -> DataFrame:
    """Write the file and line number of every dump line that is malformed or has no product id."""
    return write_csv(
        ingest.damaged_lines(project.spark, dump), project.report("damaged_lines")
    )


@command
def land_dump(project: Project, dump: str) -> DataFrame:
    """Decompress the review dump into a landing table and report line counts."""
    return ingest.land_dump(project, dump)


@command
def build_reviews(
    project: Project,
    dump: str | None = None,
    catalog: str | None = None,
    cap: int = REVIEWS_PER_MARK,
    seed: int = SEED,
) -> DataFrame:
    """Sample valid reviews of catalog products from a dump or the landing table. A cap of 0 keeps all reviews."""
    ingest.build_reviews(
        project, dump, _read_catalog(project, catalog), cap or None, seed
    )
    return project.sampling_summary.read()


@command
def take_snapshot(project: Project) -> DataFrame:
    """Summarize the data the project has collected so far."""
    catalog, reviews = (
        table.read() if table.is_complete() else None
        for table in (project.catalog, project.reviews)
    )
    return snapshot.extract_snapshot_metrics(
        snapshot.take_snapshot(project, catalog, reviews)
    )


@command
def prepare_catalog(
    project: Project,
    catalog: str | None = None,
    test_share: float = 0.2,
    val_share: float = 0.1,
    seed: int = SEED,
) -> DataFrame:
    """Clean and split the given catalog, defaulting to the project's catalog."""
    return _build_counts_df(
        project,
        prepare.prepare_catalog(
            project, _read_catalog(project, catalog), test_share, val_share, seed
        ),
    )


@command
def prepare_reviews(
    project: Project,
    lexicon: str | None = None,
    lemmas: str | None = None,
    reviews: str | None = None,
    test_share: float = 0.2,
    val_share: float = 0.1,
    seed: int = SEED,
) -> DataFrame:
    """Clean, tag and split the given reviews, defaulting to the project's reviews."""
    raw_df = _read_table(project, reviews or project.reviews.path, "reviews")
    rules = _load_aspect_rules(project, lexicon, lemmas)
    return _build_counts_df(
        project,
        prepare.prepare_reviews(project, raw_df, rules, test_share, val_share, seed),
    )


@command
def publish_datasets(project: Project, seed: int = SEED) -> DataFrame:
    """Publish and verify new versions of both prepared datasets."""
    store = project.store
    weights = project.class_weights.read()
    publish.publish_dataset(
        store, RATING_EXPERIMENT, "rating", project.catalog_splits.read(), seed=seed
    )
    publish.publish_dataset(
        store, MARK_EXPERIMENT, "mark", project.review_splits.read(), weights, seed
    )
    product_checks, review_checks = (
        publish.Dataset.newest(store, name).verify()
        for name in (RATING_EXPERIMENT, MARK_EXPERIMENT)
    )
    return product_checks.union(review_checks)


@command
def explore_datasets(project: Project, lexicon: str | None = None) -> DataFrame:
    """Profile the prepared data and export the negative reviews for each aspect."""
    lexicon_df = _load_lexicon(project, lexicon)
    reviews = project.review_splits.read()
    explore.extract_negative_reviews(project, reviews, lexicon_df)
    return explore.explore(project, project.catalog_splits.read(), reviews, lexicon_df)


@command
def find_topics(
    project: Project,
    lexicon: str | None = None,
    method: Literal["lda", "nmf"] = "lda",
    seed: int = SEED,
) -> DataFrame:
    """Fit a topic model on the negative reviews: per category with LDA, or across all categories with NMF."""
    lexicon_df = _load_lexicon(project, lexicon)
    negative_df = project.clean_reviews.read().filter(is_negative())
    if method == "lda":
        topics_df = topics.fit_lda_topics(
            count_topic_terms(negative_df, fetch_stop_words(lexicon_df, "topics")),
            seed=seed,
        )
    else:
        topics_df = topics.fit_nmf_topics(
            negative_df, fetch_stop_words(lexicon_df, "general"), seed=seed
        )
    return write_csv(topics_df, project.report(f"{method}_topics"))


@command
def train_rating_models(
    project: Project,
    epochs: int = 50,
    patience: int = 10,
    learning_rate: float = 0.001,
    batch_size: int = 64,
    max_trees: int = 100,
    block_rows: int = BLOCK_ROWS,
    numeric: Sequence[str] = DEFAULT_FEATURES.numeric,
    skewed: Sequence[str] = DEFAULT_FEATURES.skewed,
    one_hot: str = DEFAULT_FEATURES.one_hot,
    by_rating: str = DEFAULT_FEATURES.by_rating,
    search: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Train, tune and test the rating models on the prepared catalog."""
    presets = _override_trial_settings(
        PRESETS.values(),
        epochs=epochs,
        patience=patience,
        learning_rate=learning_rate,
        batch_size=batch_size,
    )
    products = project.catalog_splits.read()
    features = Features(numeric, skewed, one_hot, by_rating)
    return train_rating.train_rating_models(
        project.store,
        products,
        presets,
        max_trees,
        seed,
        block_rows,
        features,
        _search(search),
    )


@command
def train_mark_models(
    project: Project,
    epochs: int = 10,
    patience: int = 3,
    learning_rate: float = 0.001,
    batch_size: int = 64,
    block_rows: int = BLOCK_ROWS,
    search: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Train, tune and test the mark classifiers on the prepared reviews."""
    settings = {
        "epochs": epochs,
        "patience": patience,
        "learning_rate": learning_rate,
        "batch_size": batch_size,
    }
    presets = _override_trial_settings(SEQUENCE_PRESETS.values(), **settings)
    reviews = project.review_splits.read()
    return train_marks.train_mark_models(
        project.store, reviews, presets, seed, block_rows, _search(search)
    )


@command
def import_transformer(
    project: Project, tensors: str, vocabulary: str, name: str, model: str
) -> DataFrame:
    """Import a transformer from a weights table into a model directory and list its tensor shapes."""
    tables = _read_table(project, tensors, "transformer_weights"), _read_table(
        project, vocabulary, "transformer_vocab"
    )
    transformer = Transformer.from_tables(*tables, name)
    transformer.save(project.spark, model)
    shapes = [
        (tensor_name, values.shape)
        for tensor_name, values in sorted(transformer.weights.items())
    ]
    return create_local_df(project.spark, shapes, "tensor STRING, shape ARRAY<INT>")


@command
def finetune_transformer(
    project: Project,
    model: str,
    run_rates: Sequence[float] = tuple(
        setting.learning_rate for setting in finetune.SETTINGS
    ),
    run_tokens: Sequence[int] = tuple(setting.length for setting in finetune.SETTINGS),
    run_epochs: Sequence[int] = tuple(setting.epochs for setting in finetune.SETTINGS),
    batch_size: int = 32,
    patience: int = 2,
    block_rows: int = BLOCK_ROWS,
    search: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Fine-tune a pretrained transformer on a balanced sample of the prepared reviews and compare validation scores."""
    settings = [
        finetune.Setting(*run_params)
        for run_params in zip(run_rates, run_tokens, run_epochs, strict=True)
    ]
    base_model = Transformer.load(project.spark, model)
    reviews = project.review_splits.read()
    runs = finetune.finetune_transformer(
        project.store,
        reviews,
        base_model,
        model,
        settings,
        batch_size,
        patience,
        seed,
        block_rows,
        _search(search),
    )
    rows = [
        (fit.trial.name, fit.best_epoch, fit.best["val_macro_f1"], selected)
        for fit, _, selected in runs
    ]
    return create_local_df(
        project.spark,
        rows,
        "run_name STRING, best_epoch INT, val_macro_f1 DOUBLE, selected BOOLEAN",
    )


@command
def search_networks(
    project: Project,
    task: tune.Task,
    store: str | None = None,
    search: str = "networks",
    stop_after: Sequence[int] = (),
    epochs: int = 0,
    seed: int = SEED,
) -> DataFrame:
    """Start or resume a hyperparameter search and show its epoch history. If epochs is 0, use the preset limits."""
    if len(stop_after) not in (0, 2):
        raise ValueError("--stop-after takes a run and an epoch.")
    splits_df = {"rating": project.catalog_splits, "mark": project.review_splits}[
        task
    ].read()
    search_config = Search(search, tuple(stop_after) or None)
    return tune.search_networks(
        _get_run_store(project, store), task, splits_df, search_config, seed, epochs
    ).orderBy("run_no", "epoch")


@command
def gain_from_data(
    project: Project, divisors: Sequence[int] = train_marks.DIVISORS, seed: int = SEED
) -> DataFrame:
    """Compare learning curves of the TF-IDF and CNN classifiers on increasing fractions of the prepared reviews."""
    return train_marks.gain_from_data(
        project.store, project.review_splits.read(), divisors, seed
    )


@command
def show_runs(
    project: Project,
    view: Literal["results", "leaderboard", "families", "overview"] = "results",
) -> DataFrame:
    """Show the experiment log: test results, the validation leaderboard, the best run per model family, or all runs."""
    views = {
        "results": experiments.results_summary,
        "leaderboard": experiments.leaderboard,
        "families": experiments.best_per_family,
        "overview": experiments.run_overview,
    }
    return views[view](project.store.runs(), project.store.metrics())


@command
def reproduce_metrics(project: Project) -> DataFrame:
    """Score the published test splits with the saved models and compare the recomputed and logged metrics."""
    store = project.store
    rmse = reproduce.recompute_rmse(
        store, RATING_EXPERIMENT, train_rating.TrainedRatingModel.newest(store)
    )
    macro_f1 = reproduce.recompute_macro_f1(
        store, MARK_EXPERIMENT, train_marks.latest_tfidf_model(store)
    )
    return reproduce.join_logged_metrics(
        rmse.union(macro_f1), store.runs(), store.metrics()
    )


@command
def risk_report(
    project: Project,
    weights: str | None = None,
    lexicon: str | None = None,
    length: int = 10,
) -> DataFrame:
    """List the highest-risk products, using the project's latest tested network or one loaded from a weights table."""
    return diagnose.write_risk_report(
        project,
        _load_rating_model(project, weights),
        _load_lexicon(project, lexicon),
        length,
    )


@command
def score_catalog(
    project: Project,
    catalog: str | None = None,
    reviews: str | None = None,
    store: str | None = None,
    run_name: str = FINAL_TEST_RUN,
    lexicon: str | None = None,
    lemmas: str | None = None,
    aspects: Sequence[str] = ASPECTS,
) -> DataFrame:
    """Score every product in a catalog with a saved rating network and write the full risk report."""
    catalog_df = _read_catalog(project, catalog)
    reviews_df = _read_table(project, reviews or project.reviews.path, "reviews")
    lookup_tables = _load_lexicon(project, lexicon), _load_lemmas(project, lemmas)
    return score.diagnose_catalog(
        project,
        catalog_df,
        reviews_df,
        _get_run_store(project, store),
        run_name,
        *lookup_tables,
        aspects,
    )


@command
def score_reviews(
    project: Project,
    texts: str,
    text_column: str = "text",
    store: str | None = None,
    run_name: str = train_marks.TFIDF_RUN,
) -> DataFrame:
    """Predict a mark for every text in a table using a saved TF-IDF classifier."""
    texts_df = project.spark.read.parquet(
        VersionedOutput(project.spark, texts).current()
    )
    return score.score_reviews(
        project, texts_df, _get_run_store(project, store), run_name, text_column
    )


@command
def score_with_transformer(
    project: Project,
    texts: str,
    text_column: str = "text",
    model: str | None = None,
    tokenizer: str | None = None,
    max_tokens: int = 0,
) -> DataFrame:
    """Predict a mark for every text in a table using the given transformer or the project's latest fine-tuned one."""
    transformer = Transformer.load(
        project.spark, model or finetune.selected_model_path(project.store), tokenizer
    )
    texts_df = project.spark.read.parquet(
        VersionedOutput(project.spark, texts).current()
    )
    scoring_model = transformer.with_length(max_tokens or transformer.network.length)
    return score.score_with_transformer(project, texts_df, scoring_model, text_column)


@command
def diagnose_from_raw(
    project: Project,
    plan: str,
    pages: str,
    dump: str,
    lexicon: str | None = None,
    lemmas: str | None = None,
    weights: str | None = None,
    cap: int = REVIEWS_PER_MARK,
    length: int = 10,
    seed: int = SEED,
    start_at: Literal[
        "catalog", "reviews", "prepare", "report", "unfinished"
    ] = "catalog",
) -> DataFrame:
    """Run the full pipeline from raw pages and the review dump to the risk report. A cap of 0 keeps all reviews."""
    raw_inputs = diagnose.RawInputs(
        _read_table(project, plan, "search_plan"),
        pages,
        dump,
        _load_lexicon(project, lexicon),
    )
    start_stage = (
        diagnose.find_first_incomplete_stage(project)
        if start_at == "unfinished"
        else start_at
    )
    rules = _load_aspect_rules(project, lexicon, lemmas)
    model = _load_rating_model(project, weights)
    return diagnose.diagnose(
        project, raw_inputs, rules, model, cap or None, length, seed, start_stage
    )


@command
def stream_pages(
    project: Project, inbox: str, keep: Literal["all", "first"] = "all"
) -> DataFrame:
    """Incrementally ingest new search pages, keeping all product rows or only each product's first occurrence."""
    job = {
        "all": page_streams.ingest_pages,
        "first": page_streams.track_first_sightings,
    }[keep]
    return job(Inbox(project.spark, inbox), project.stream(f"products_{keep}"))


@command
def stream_feedback(
    project: Project, inbox: str, catalog: str | None = None
) -> DataFrame:
    """Append the valid reviews from the dump lines that arrived since the last run."""
    source = Inbox(project.spark, inbox)
    catalog_df = _read_catalog(project, catalog)
    return review_streams.ingest_feedback(source, project.stream("reviews"), catalog_df)


@command
def stream_sample(
    project: Project,
    inbox: str,
    catalog: str | None = None,
    cap: int = REVIEWS_PER_MARK,
    seed: int = SEED,
) -> DataFrame:
    """Update the capped sample of reviews from the dump lines that arrived since the last run."""
    source = Inbox(project.spark, inbox)
    catalog_df = _read_catalog(project, catalog)
    return review_streams.track_sample(
        source, project.stream("sample"), catalog_df, cap, seed
    )


@command
def stream_complaints(
    project: Project, inbox: str, lexicon: str | None = None, lemmas: str | None = None
) -> DataFrame:
    """Update each product's main complaint from the reviews that arrived since the last run."""
    rules = _load_aspect_rules(project, lexicon, lemmas)
    return review_streams.track_complaints(
        Inbox(project.spark, inbox), project.stream("complaints"), rules
    )


@command
def show_outputs(
    project: Project, versions: int = 2, min_age_days: float = 7
) -> DataFrame:
    """List the project's output directories, showing which are current and which have expired and can be deleted."""
    folders_df = inventory.list_output_folders(
        project.spark, project.root, versions, timedelta(days=min_age_days)
    )
    return folders_df.orderBy("output", "folder")


def _read_table(project: Project, path: str, schema_name: str) -> DataFrame:
    return read_parquet(project.spark, path, schemas.TABLES[schema_name])


def _read_catalog(project: Project, path: str | None) -> DataFrame:
    return _read_table(project, path or project.catalog.path, "listings")


def _load_lexicon(project: Project, path: str | None) -> DataFrame:
    return (
        _read_table(project, path, "lexicon")
        if path
        else build_default_lexicon(project.spark)
    )


def _load_lemmas(project: Project, path: str | None) -> DataFrame:
    return (
        _read_table(project, path, "lemmas")
        if path
        else build_default_lemmas(project.spark)
    )


def _get_run_store(project: Project, path: str | None) -> RunStore:
    return RunStore(project.spark, path) if path else project.store


def _search(name: str | None) -> Search | None:
    return Search(name) if name else None


def _load_aspect_rules(project: Project, lexicon: str, lemmas: str) -> AspectRules:
    return AspectRules.from_lexicon(
        _load_lexicon(project, lexicon), _load_lemmas(project, lemmas)
    )


def _load_rating_model(project: Project, weights: str | None) -> Model:
    if weights:
        return TabledRatingModel.load(_read_table(project, weights, "model_weights"))
    return train_rating.TrainedRatingModel.newest(project.store)


def _build_counts_df(project: Project, splits: prepare.Prepared) -> DataFrame:
    return create_local_df(
        project.spark, splits.counts.items(), "part STRING, n_rows BIGINT"
    )


def _override_trial_settings(
    presets: Iterable[Trial], **settings: object
) -> list[Trial]:
    return [replace(trial, **settings) for trial in presets]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelflens", description="Find listings at risk of a low rating, and why."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in inspect.signature(function, eval_str=True).parameters.values():
            annotation = parameter.annotation
            required = parameter.default is parameter.empty
            default = None if required else parameter.default
            (item_type,) = (
                get_args(annotation)
                if get_origin(annotation) is Sequence
                else [annotation]
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=item_type if item_type in (int, float) else str,
                choices=(
                    get_args(annotation) if get_origin(annotation) is Literal else None
                ),
                nargs="*" if get_origin(annotation) is Sequence else None,
                required=required,
                default=default,
                help=OPTION_HELP[parameter.name]
                + ("" if default is None else f" (default: {default})"),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    settings = vars(build_parser().parse_args(argv))
    logging.basicConfig()
    logging.getLogger("shelflens").setLevel(logging.INFO)
    function = COMMANDS[settings.pop("command")]
    project = Project(build_session(), settings.pop("project"))
    function(project, **settings).show(50, truncate=60)
