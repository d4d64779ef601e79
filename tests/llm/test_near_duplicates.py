import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from shelflens.llm.components import find_connected_components
from shelflens.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from shelflens.llm.probminhash import Shingles
from shelflens.sizing import create_local_df
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_documents_df,
    generate_text,
    split_words,
    with_clashing_columns,
)


def count_shingles(text, n=5):
    words = split_words((text or "").lower())
    return Counter(
        tuple(words[start : start + n]) for start in range(max(len(words) - n + 1, 1))
    )


def probability_jaccard(x, y):
    weight_pairs = Counter((x[shingle], y[shingle]) for shingle in x.keys() | y.keys())
    return sum(
        count / sum(n * max(xj / xi, yj / yi) for (xj, yj), n in weight_pairs.items())
        for (xi, yi), count in weight_pairs.items()
        if xi and yi
    )


def brute_force_clusters(texts):
    shingle_counts = [count_shingles(text) for text in texts]
    cluster_ids = np.arange(len(texts))
    for a, b in combinations(range(len(texts)), 2):
        if (
            cluster_ids[a] != cluster_ids[b]
            and probability_jaccard(shingle_counts[a], shingle_counts[b]) >= 0.8 - 1e-12
        ):
            cluster_ids[cluster_ids == max(cluster_ids[a], cluster_ids[b])] = min(
                cluster_ids[a], cluster_ids[b]
            )
    return dict(enumerate(cluster_ids.tolist()))


def test_similarity_upper_bound_and_estimate_agree_with_probability_jaccard():
    rng = random.Random(2)
    texts = [
        " ".join(
            rng.choices("abcdefghijkl", range(1, 13), k=rng.choice([1, 6, 30, 400]))
        )
        for _ in range(12)
    ]
    shingles = Shingles.of(pa.array(texts), 1)
    signatures = shingles.signatures(4096, seed=1)
    bounds = shingles.similarity_bounds()
    for a, b in combinations(range(len(texts)), 2):
        expected = probability_jaccard(
            count_shingles(texts[a], 1), count_shingles(texts[b], 1)
        )
        assert shingles.similarity(a, b) == pytest.approx(expected)
        assert bounds[a, b] >= expected
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            expected, abs=0.035
        )


def test_signatures_are_independent_of_batching():
    rng = random.Random(3)
    texts = [generate_text(rng, n_words) for n_words in (0, 3, 50, 3000)]
    batch_signatures = Shingles.of(pa.array(texts), 5).signatures(125, 7)
    assert (
        batch_signatures
        == np.vstack(
            [Shingles.of(pa.array([text]), 5).signatures(125, 7) for text in texts]
        )
    ).all()


@pytest.mark.parametrize("block_texts", [500, 12])
def test_clusters_match_brute_force(spark, unmerged_partitions, block_texts):
    rng = random.Random(4)
    base = generate_text(rng, 150)
    chain = [generate_text(rng, 200)]
    for _ in range(15):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    texts = (
        [apply_random_edits(rng, base, rng.randrange(6)) for _ in range(130)]
        + chain
        + [generate_text(rng, 40) for _ in range(20)]
    )
    texts += [
        None,
        "",
        " \n",
        "two words",
        "Two\tWORDS",
        "two other words",
        base.upper(),
        "spam " * 50,
        "spam " * 9,
    ]
    rng.shuffle(texts)
    docs = with_clashing_columns(make_documents_df(spark, texts))
    assert dict(
        cluster_near_duplicates(
            docs, SimilarityConfig(block_texts=block_texts)
        ).collect()
    ) == brute_force_clusters(texts)


def test_keeps_one_unmodified_row_per_cluster(spark):
    rng = random.Random(5)
    long_text = generate_text(rng, 100_000)
    rows = [
        (9, long_text),
        (4, apply_random_edits(rng, long_text, 200)),
        (5, long_text[:300_000]),
        (7, "twice"),
        (7, "twice"),
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, (None, "no id"), (1, "no id"), (None, "another")])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and set(
        deduplicated_df.collect()
    ) <= set(docs.collect())
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        4: 1,
        5: 1,
        7: 1,
        None: 2,
    }


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_connected_components_of_shuffled_path_and_star_graph(spark):
    path = random.Random(6).sample(range(100), 100)
    edges = [*pairwise(path), *[(999, leaf) for leaf in range(500, 600)], (7000, 7000)]
    roots = dict(
        find_connected_components(
            create_local_df(spark, edges, "a BIGINT, b BIGINT")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )


def test_duplicate_ids_keep_lexicographically_smallest_text(spark):
    rows = [(1, "ko ku"), (1, "ba be"), (1, "sa tu")]
    assert [
        drop_near_duplicates(documents(spark, input_rows)).collect()
        for input_rows in (rows, rows[::-1])
    ] == [[(1, "ba be")]] * 2
