"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelflens.sizing import create_local_df

SYLLABLES = "ba be ko ku mi na ñe ol pé ri sa tu vö ze жу ли".split()
# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = "row key size Shard slot score class_id kept lines leaks cell values profile tile _slot _bucket a.b".split()


def words(rng: random.Random, n_words: int, longest: int = 4) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, longest)))
        for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split(" ")
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = generate_text(rng, 1)
    return " ".join(tokens)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return documents(spark, enumerate(texts))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id BIGINT, text STRING")


def with_clashing_columns(frame: DataFrame) -> DataFrame:
    return frame.select(
        "*", *[lit("mine").alias(name) for name in COLLIDING_COLUMN_NAMES]
    )


def collect_by_doc_id(frame: DataFrame) -> dict:
    return {row.doc_id: row for row in frame.collect()}


def uses_python_workers(frame: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", frame._jdf.queryExecution().executedPlan().toString()
        )
    )
