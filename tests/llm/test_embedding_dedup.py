import numpy as np
import pytest
from pyspark.sql import functions as F

from meterwatch.llm.components import local_connected_components
from meterwatch.llm.embedding_dedup import EmbeddingParams, cluster_embedding_duplicates
from meterwatch.llm.quantiser import Quantiser, learn_rotation, unit_vectors
from meterwatch.session import create_local_dataframe
from tests.llm.corpora import sort_rows


def make_embeddings_df(spark, rows):
    return create_local_dataframe(spark, rows, "vec_id long, embedding array<double>")


def make_vectors_at_cosine(anchors, cosine, rng):
    orthogonal = rng.normal(size=anchors.shape)
    orthogonal = unit_vectors(
        orthogonal - anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    )
    return cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("shift", [0, 1], ids=["centred", "off centre"])
def test_finds_pairs_just_above_threshold_without_false_positives(spark, shift):
    rng = np.random.default_rng(0)
    anchors = unit_vectors(rng.normal(shift, 1, size=(1_000, 64)))
    vectors = np.vstack(
        [
            anchors,
            make_vectors_at_cosine(anchors[:700], 0.9001, rng),
            make_vectors_at_cosine(anchors[700:], 0.8999, rng),
        ]
    )
    true_n_links = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    actual = sorted(
        cluster_embedding_duplicates(
            make_embeddings_df(spark, enumerate((vectors * 3).tolist()))
        ).collect()
    )
    n_links = np.array([row.n_links for row in actual])
    assert (n_links <= true_n_links).all()
    assert n_links.sum() >= 0.96 * true_n_links.sum()


def test_large_duplicate_cluster_has_exact_link_counts_across_blocks(spark):
    rng = np.random.default_rng(1)
    anchors = unit_vectors(rng.normal(size=(300, 32)))
    vectors = rng.permutation(
        np.vstack(
            [
                anchors,
                make_vectors_at_cosine(anchors[[0] * 150], 0.995, rng),
                anchors[[0, 1] * 20],
            ]
        )
    )
    adjacency = vectors @ vectors.T >= 0.9
    roots = local_connected_components(len(vectors), *np.nonzero(adjacency))
    actual = cluster_embedding_duplicates(
        make_embeddings_df(spark, enumerate(vectors.tolist())),
        EmbeddingParams(block_rows=40),
    ).collect()
    assert sorted(actual) == [
        (i, adjacency[i].sum() - 1, root, root == i) for i, root in enumerate(roots)
    ]


def test_invalid_or_mismatched_vectors_have_no_links(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2 + [[1.0, 2.0, 0.0]]
    duplicates = [
        (20, [1e300, 2e300]),
        (21, [1e-300, 2e-300]),
        (21, [1e-300, 2e-300]),
        (None, [1.0, 2.0]),
    ]
    df = make_embeddings_df(
        spark, [*enumerate(invalid), *duplicates, (30, [-1.0, -2.0])]
    ).withColumn("digest", F.lit(0))
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid)), 30)]
    expected += [(vec_id, 3, 20, vec_id == 20) for vec_id, _ in duplicates]
    assert sort_rows(cluster_embedding_duplicates(df).collect()) == sort_rows(expected)


@pytest.mark.parametrize("rows", [[], [(1, [2.0])]], ids=["empty", "single"])
def test_handles_empty_and_single_row_inputs(spark, rows):
    assert cluster_embedding_duplicates(make_embeddings_df(spark, rows)).collect() == [
        (1, 0, 1, True)
    ] * len(rows)


def test_rotation_reduces_quantisation_loss_and_balances_bits():
    sample = unit_vectors(
        np.random.default_rng(2).normal(1, np.linspace(0.1, 2, 16), size=(2_000, 16))
    )
    centred = sample - sample.mean(axis=0)
    initial, learned = (
        learn_rotation(centred, np.random.default_rng(3), iterations)
        for iterations in (0, 30)
    )
    np.testing.assert_allclose(learned @ learned.T, np.eye(16), atol=1e-9)
    assert np.abs(centred @ learned).sum() > 1.02 * np.abs(centred @ initial).sum()
    assert (
        np.abs(
            Quantiser.fit(sample, 2_000, 0.9, 0.99, 0).encode(sample).mean(axis=0) - 0.5
        ).max()
        < 0.06
    )
