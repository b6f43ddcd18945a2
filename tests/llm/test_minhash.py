from collections import Counter
from itertools import combinations
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterwatch.llm.components import local_connected_components
from meterwatch.llm.minhash import (
    MinHashParams,
    WeightedSampler,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from meterwatch.llm.parcels import TaskSizes
from tests.llm.corpora import (
    TINY_SIZES,
    make_docs_df,
    replace_random_words,
    sort_rows,
    generate_text,
)


def find_clusters_reference(texts):
    """Cluster texts by brute-force pairwise weighted Jaccard similarity."""
    shingle_counts = [
        Counter(zip(*(text.split()[offset:] for offset in range(5)))) for text in texts
    ]
    doc_freq = Counter(shingle for counts in shingle_counts for shingle in counts)
    idf = {
        shingle: 1 + log((1 + len(texts)) / (1 + max(n, len(texts) / 100)))
        for shingle, n in doc_freq.items()
    }
    weights = [
        Counter({shingle: (1 + log(n)) * idf[shingle] for shingle, n in counts.items()})
        for counts in shingle_counts
    ]
    edges = [
        (i, j)
        for i, j in combinations(range(len(texts)), 2)
        if (weights[i] & weights[j]).total() >= 0.8 * (weights[i] | weights[j]).total()
    ]
    return local_connected_components(len(texts), *np.array(edges).T).tolist()


@pytest.mark.parametrize(
    "sizes", [TaskSizes(), TaskSizes(3_000, 4_000, 6)], ids=["whole", "in tiles"]
)
def test_clusters_match_brute_force_reference(spark, sizes):
    base = generate_text(200, 0)
    edit_chain = [generate_text(150, 1)]
    for step in range(8):
        edit_chain.append(replace_random_words(edit_chain[-1], 2, 100 + step))
    variants = [replace_random_words(base, 3, 200 + seed) for seed in range(8)]
    texts = (
        [replace_random_words(base, seed % 6, seed) for seed in range(30)]
        + edit_chain
        + [generate_text(80, seed) for seed in range(2, 20)]
    )
    texts += [
        replace_random_words(variant, seed % 3, 300 + seed)
        for seed, variant in enumerate(variants * 4)
    ]
    texts += [" ".join([generate_text(20, 30)] * repeats) for repeats in (1, 9, 10, 20)]
    texts = np.random.default_rng(0).permutation(texts).tolist()
    expected = find_clusters_reference(texts)
    assert 25 < len(set(expected)) < len(texts) - 25
    actual = sorted(
        cluster_near_duplicates(
            make_docs_df(spark, enumerate(texts)), sizes=sizes
        ).collect()
    )
    assert actual == [
        (doc_id, root, doc_id == root) for doc_id, root in enumerate(expected)
    ]


def test_finds_duplicates_in_bucket_with_dissimilar_pivot(spark):
    shared_prefix = generate_text(400, 0)
    texts = [
        f"{shared_prefix} {generate_text(60, 1 + i // 2)} tail{i}" for i in range(12)
    ]
    params = MinHashParams(bands=12, band_samples=1)
    actual = sorted(
        cluster_near_duplicates(
            make_docs_df(spark, enumerate(texts)), params, TINY_SIZES
        ).collect()
    )
    assert (
        [row.class_id for row in actual]
        == find_clusters_reference(texts)
        == [i // 2 * 2 for i in range(12)]
    )


@pytest.mark.parametrize(
    "rare_share, classes", [(0, 30), (MinHashParams().rare_share, 1)]
)
def test_rare_share_prevents_edits_from_outweighing_heavily_duplicated_text(
    spark, rare_share, classes
):
    near_duplicates = [
        f"{generate_text(100, 0)} {generate_text(10, seed)}" for seed in range(1, 31)
    ]
    docs_df = make_docs_df(
        spark, enumerate(near_duplicates + [f"filler {i}" for i in range(3_000)])
    )
    clusters_df = cluster_near_duplicates(docs_df, MinHashParams(rare_share=rare_share))
    assert clusters_df.where("kept").count() == 3_000 + classes


def test_repeated_shared_boilerplate_does_not_make_pages_duplicates(spark):
    pages = [
        f"{'click here ' * 2_000}{generate_text(100, 0)} {generate_text(10, seed)}"
        for seed in range(1, 301)
    ]
    assert cluster_near_duplicates(make_docs_df(spark, enumerate(pages))).where(
        "kept"
    ).count() == len(pages)


def test_sample_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    shingles = rng.integers(0, 2**63, 600).astype(np.uint64)
    weights_a = rng.uniform(0.5, 9, 600)
    weights_b = weights_a * rng.choice([0.4, 1, 1, 2], 600)
    sampler = WeightedSampler(8_000, seed=0)
    collision_rate = np.mean(
        sampler.sample(shingles, weights_a)
        == sampler.sample(shingles[::-1].copy(), weights_b[::-1])
    )
    assert collision_rate == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum(),
        abs=0.02,
    )


def test_keeps_one_row_per_cluster_for_edge_cases(spark):
    long_text = generate_text(30_000, 0)
    retained_rows = [
        (1, None),
        (3, "Two words"),
        (5, "!!!"),
        (6, "???"),
        (7, long_text),
        (9, "twice"),
        (9, "same id"),
        (None, "x"),
    ]
    duplicate_rows = [
        (2, ""),
        (4, "two, WORDS."),
        (8, replace_random_words(long_text, 9, 1)),
        (9, "twice"),
        (None, long_text),
    ]
    docs_df = make_docs_df(spark, duplicate_rows + retained_rows).withColumns(
        {"document": F.lit(1), "row": F.lit(2)}
    )
    assert sort_rows(drop_near_duplicates(docs_df).collect()) == sort_rows(
        (*row, 1, 2) for row in retained_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_docs_df(spark, [])).collect() == []
