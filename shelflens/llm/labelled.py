"""Draw a size-bounded sample of complete labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from shelflens.functions.draws import seeded_row_hash
from shelflens.llm.tables import store, select_id_and_text
from shelflens.operators.sampling import capped_sample
from shelflens.sizing import collect_bounded, create_local_df


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    max_bytes: int,
    seed: int,
) -> DataFrame:
    """Return (key, text, label) for a uniform sample of the documents listed in ``labels`` (doc_id, ``label_col``).

    At most ``max_rows`` documents are sampled. They are then added in seeded random order without truncation, skipping
    any that would take the total above ``max_bytes``. ``key`` is a hash of the id and text, so the sample is
    independent of partitioning and rows are deduplicated. Label rows with a null value or no matching document are
    ignored. A document with conflicting labels gets label 1.
    """
    label = (col(label_col).cast("int") != 0).cast("int").alias("label")
    valid_labels_df = labels.select(col("doc_id").cast("long"), label).dropna()
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(F.max("label").alias("label"))
    texts_df = select_id_and_text(docs).withColumn("key", xxhash64("doc_id", "text"))
    sizes_df = texts_df.select(
        "doc_id", "key", octet_length("text").alias("size")
    ).distinct()
    candidates_df = store(
        sizes_df.join(doc_labels_df, "doc_id").drop("doc_id")
    ).withColumn("pool", lit(0))
    sampled_df = capped_sample(
        candidates_df, ["key"], "pool", max_rows, seed
    ).withColumn("turn", seeded_row_hash(seed, "turn", "key"))

    selected_rows, remaining_bytes = [], max_bytes
    for row in (
        collect_bounded(sampled_df, max_rows, "sampled documents")
        .sort_by("turn")
        .to_pylist()
    ):
        if row["size"] <= remaining_bytes:
            selected_rows.append((row["key"], row["label"]))
            remaining_bytes -= row["size"]
    selected_df = broadcast(
        create_local_df(docs.sparkSession, selected_rows, "key BIGINT, label INT")
    )
    return texts_df.join(selected_df, "key").select("key", "text", "label").distinct()
