"""End-to-end CLI tests on a shared project, from raw files through model training to the risk report."""

import shutil

import pytest

from shelflens import cli
from shelflens.jobs.diagnose import find_first_incomplete_stage
from shelflens.jobs.project import Project
from shelflens.plans import complaints_sql, inputs
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def project(spark, tmp_path_factory):
    return Project(spark, str(tmp_path_factory.mktemp("project")))


@pytest.fixture(scope="module")
def run(project):
    def parse_and_run(command_line):
        args = vars(
            cli.build_parser().parse_args(
                [*command_line.split(), "--project", project.root]
            )
        )
        del args["project"]
        return cli.COMMANDS[args.pop("command")](project, **args)

    return parse_and_run


@pytest.fixture(scope="module")
def resumed(spark, project, run, tiny_dir):
    """Resume the pipeline after the catalog stage and return the risk report.

    The pages path does not exist on resume, so the pipeline must not rerun the catalog stage.
    """
    plan_args = f"--plan {tiny_dir}/search_plan.parquet"
    lexicon_args = (
        f"--lexicon {tiny_dir}/lexicon.parquet --lemmas {tiny_dir}/lemmas.parquet"
    )
    assert find_first_incomplete_stage(project) == "catalog"
    run(f"build-catalog {plan_args} --pages {inputs.page_store(spark, tiny_dir)}")
    assert find_first_incomplete_stage(project) == "reviews"
    raw_input_args = (
        f"{plan_args} --pages /nowhere --dump {inputs.dump(spark, tiny_dir)}"
    )
    return run(
        f"diagnose-from-raw {raw_input_args} {lexicon_args} --weights {tiny_dir}/model_weights.parquet --cap 0 --start-at unfinished"
    ).toArrow()


def test_pipeline_resumes_from_first_incomplete_stage(project, resumed, tiny_dir):
    assert resumed["complaint_title"].null_count == 0
    report_without_titles = resumed.drop_columns(["category_title", "complaint_title"])
    assert_same_rows(
        report_without_titles, run_sql(tiny_dir, complaints_sql.RISK_REPORT_FROM_RAW)
    )
    snapshot = project.snapshot.read().first()
    assert snapshot.collection.n_products == snapshot.catalog.n_products
    assert sum(snapshot.sampling.sampled_by_mark.values()) == snapshot.reviews.n_reviews
    assert find_first_incomplete_stage(project) == "report"


def test_rewriting_catalog_invalidates_downstream_outputs(
    spark, project, resumed, tmp_path
):
    project_copy = Project(spark, str(shutil.copytree(project.root, tmp_path / "copy")))
    assert find_first_incomplete_stage(project_copy) == "report"
    project_copy.catalog.write(project.catalog.read())
    assert find_first_incomplete_stage(project_copy) == "catalog"
    project_copy.collection_summary.write(project.collection_summary.read())
    assert find_first_incomplete_stage(project_copy) == "reviews"


@pytest.mark.parametrize(
    "line",
    [
        "take-snapshot",
        "explore-datasets --lexicon {tables}/lexicon.parquet",
        "find-topics --method nmf --lexicon {tables}/lexicon.parquet",
        "stream-sample --cap 3 --inbox {inbox}",
        "search-networks --task rating --store {inbox}/store --stop-after 1 2",
        "show-outputs --versions 1",
    ],
    ids=lambda line: line.split()[0],
)
def test_commands_run_on_stored_pipeline_outputs(
    run, resumed, tiny_dir, tmp_path, line
):
    shutil.copyfile(f"{tiny_dir}/feedback_lines.parquet", tmp_path / "lines.parquet")
    rows = run(line.format(tables=tiny_dir, inbox=tmp_path)).collect()
    # The pipeline output has too few negative reviews to fit a topic model.
    assert bool(rows) != line.startswith("find-topics")


def test_main_prints_row_counts(spark, tmp_path, awkward_dir, capsys):
    cli.main(
        [
            "prepare-catalog",
            "--project",
            str(tmp_path),
            "--catalog",
            f"{awkward_dir}/listings.parquet",
            "--test-share",
            "0.5",
        ]
    )
    stdout = capsys.readouterr().out.replace(" ", "")
    assert all(
        row in stdout for row in ("|clean|9|", "|train|3|", "|val|1|", "|test|5|")
    )
