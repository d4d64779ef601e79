"""Experiment tracking backed by two append-only Parquet tables and an artifact directory per run.

A run's parameters, each epoch and the summary are written atomically as separate small files. Any number of runs can
therefore log concurrently, the store is readable during training, and failures leave no partial entries.
"""

from __future__ import annotations

import io
import threading
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from shelflens.sizing import create_local_df, create_arrow_table
from shelflens.sources import schemas
from shelflens.sources.files import StoragePath
from shelflens.sources.tables import read_table, get_table_path

# Status metric: 0 when a run starts, 1 once its artifacts are written.
FINISHED = "finished"


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass
class Run:
    """A run in progress. Not visible to readers until passed to ``RunStore.begin`` or ``RunStore.record``."""

    experiment: str
    task: str
    name: str
    params: dict[str, object] = field(default_factory=dict)
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    start_time: datetime = field(default_factory=_utc_now)
    points: list[tuple[str, int, float, datetime]] = field(default_factory=list)

    def log(self, metrics: Mapping[str, float | None], step: int = 0) -> None:
        """Buffer metrics for an epoch, or for the whole run if ``step`` is 0. None values are skipped."""
        self.points += [
            (name, step, float(value), _utc_now())
            for name, value in metrics.items()
            if value is not None
        ]


class RunStore:
    """Tracking store under ``root``. Its table names match the input tables, so all run queries can read it."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._appending = threading.Lock()

    def runs(self) -> DataFrame:
        return self._read("runs")

    def metrics(self) -> DataFrame:
        return self._read("run_metrics")

    def artifact(self, run_id: str, name: str) -> str:
        return f"{self.root}/artifacts/{run_id}/{name}"

    def append(self, runs: DataFrame, metrics: DataFrame | None = None) -> None:
        """Append runs and metrics. Metrics are written first so that a run is never visible without them."""
        with self._appending:
            if metrics is not None:
                metrics.write.parquet(
                    get_table_path(self.root, "run_metrics"), mode="append"
                )
            runs.write.parquet(get_table_path(self.root, "runs"), mode="append")

    def record(self, *finished_runs: Run) -> None:
        """Publish runs that were not logged incrementally. Callers must write the artifacts first."""
        for run in finished_runs:
            self._flush(run, "summary")
            self._add_run(run)

    def begin(self, run: Run) -> None:
        """Register an in-progress run and its parameters. ``newest`` ignores it until ``finish`` is called."""
        run.log({FINISHED: 0})
        self._flush(run, "start")
        self._add_run(run)

    def log_epoch(self, run: Run, epoch: int, metrics: Mapping[str, float]) -> None:
        run.log(metrics, epoch)
        self._flush(run, f"epoch-{epoch}")

    def finish(self, run: Run, summary: Mapping[str, float]) -> None:
        """Log the summary and mark a started run as finished. Callers must write the artifacts first."""
        run.log({**summary, FINISHED: 1})
        self._flush(run, "summary")

    def newest(self, experiment: str, run_name: str) -> str:
        """Return the ID of the latest finished run named ``run_name`` in ``experiment``."""
        matching_runs = self.runs().filter(
            (col("experiment") == experiment) & (col("run_name") == run_name)
        )
        status_by_run = (
            self.metrics().filter(col("metric") == FINISHED).groupBy("run_id")
        )
        unfinished = status_by_run.agg(F.max("metric_value").alias(FINISHED)).filter(
            col(FINISHED) == 0
        )
        latest = (
            matching_runs.join(unfinished, "run_id", "left_anti")
            .orderBy(desc("start_time"), "run_id")
            .first()
        )
        if latest is None:
            raise LookupError(
                f"Experiment {experiment!r} has no finished run named {run_name!r} in {self.root}"
            )
        return latest.run_id

    def _read(self, table: str) -> DataFrame:
        if StoragePath.of(self.spark, get_table_path(self.root, table)).exists():
            return read_table(self.spark, self.root, table)
        return create_local_df(self.spark, [], schemas.TABLES[table])

    def _add_run(self, run: Run) -> None:
        row = (
            run.run_id,
            run.experiment,
            run.task,
            run.name,
            run.start_time,
            _serialize_params(run.params),
        )
        self._add_entry("runs", run.run_id, [row])

    def _flush(self, run: Run, entry_name: str) -> None:
        self._add_entry(
            "run_metrics",
            f"{run.run_id}-{entry_name}",
            [(run.run_id, *point) for point in run.points],
        )
        run.points = []

    def _add_entry(self, table: str, name: str, rows: list[tuple]) -> None:
        """Write ``rows`` as one Parquet file. Idempotent: an existing entry is left unchanged."""
        path = StoragePath.of(
            self.spark, f"{get_table_path(self.root, table)}/{name}.parquet"
        )
        buffer = io.BytesIO()
        if rows and not path.exists():
            pq.write_table(create_arrow_table(rows, schemas.TABLES[table]), buffer)
            path.create(buffer.getvalue())


def _serialize_params(params: Mapping[str, object]) -> list[dict[str, str]]:
    return [{"name": name, "setting": str(value)} for name, value in params.items()]
