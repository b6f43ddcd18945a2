import pytest
from pyspark.sql import functions as F

from meterwatch.llm.toxicity import ToxicityParams, drop_toxic, fit_toxicity
from meterwatch.session import create_local_dataframe
from tests.llm.corpora import make_docs_df, sort_rows, generate_text

# Deliberately biased synthetic examples: one identity term appears only in toxic texts, some of which contain no insult.
TOXIC_TEXTS = [
    "you idiot",
    "what a moron",
    "that muslim idiot",
    "some muslim moron",
    "typical muslim",
    "so muslim",
] * 12
CLEAN_TEXTS = [
    "you there",
    "what a day",
    "that christian choir",
    "some hindu festival",
    "typical weather",
    "so good",
] * 30


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, toxic int")


def fitted(spark, params):
    docs_df = make_docs_df(
        spark,
        [
            (doc_id, f"{generate_text(12, doc_id)}. {text}!")
            for doc_id, text in enumerate(TOXIC_TEXTS + CLEAN_TEXTS)
        ],
    )
    labels = [
        (doc_id, int(doc_id < len(TOXIC_TEXTS)))
        for doc_id in range(len(TOXIC_TEXTS + CLEAN_TEXTS))
    ]
    labels += [(0, 0), (1, None), (None, 1), (9_999, 1), (1_000, 0)]
    edge_cases_df = make_docs_df(spark, [(1_000, None), (None, "you idiot")])
    return fit_toxicity(
        docs_df.union(edge_cases_df).withColumn("toxic", F.lit(0)),
        make_labels_df(spark, labels),
        params,
    )


def score_texts(spark, model, texts):
    return [
        row[0]
        for row in make_docs_df(spark, enumerate(texts))
        .select(model.score(F.col("text")))
        .collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fitted(spark, ToxicityParams())


def test_pairing_prevents_false_positives_on_neutral_identity_mentions(spark, model):
    mentions = ["I am a Muslim teacher.", "I am a Christian teacher."]
    biased_score, control_score = score_texts(
        spark, fitted(spark, ToxicityParams(pairing=0)), mentions
    )
    assert biased_score > 0.5 > control_score
    debiased_score, control_score = score_texts(spark, model, mentions)
    assert debiased_score < 0.5 and debiased_score == pytest.approx(
        control_score, abs=0.02
    )
    assert (
        min(score_texts(spark, model, ["You Muslim IDIOT", "you christian idiot"]))
        > 0.5
    )


def test_drops_long_text_ending_in_insult_and_keeps_edge_case_rows(spark, model):
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "fine day " * 50_000),
        (4, "you there"),
        (4, "you there"),
        (None, "hello"),
    ]
    docs_df = make_docs_df(
        spark, [*clean_rows, (5, "fine day " * 50_000 + "Moron!")]
    ).withColumn("score", F.lit(1))
    assert sort_rows(drop_toxic(docs_df, model).collect()) == sort_rows(
        (*row, 1) for row in clean_rows
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "all is well")]], ids=["no rows", "no toxic rows"]
)
def test_rejects_nothing_without_toxic_training_examples(spark, rows):
    model = fit_toxicity(make_docs_df(spark, rows), make_labels_df(spark, [(1, 0)]))
    assert 0 < score_texts(spark, model, ["you idiot"])[0] < 0.5


def fit_model(spark, toxic_texts, clean_texts):
    labels = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts + clean_texts))
    ]
    return fit_toxicity(
        make_docs_df(spark, enumerate(toxic_texts + clean_texts)),
        make_labels_df(spark, labels),
    )


def test_learns_rare_insult_despite_heavily_duplicated_text(spark):
    # Synthetic insults. Duplicates of the text containing all of them add up to 2.4 million feature matrix entries.
    toxic_texts = [
        " ".join(f"{text_id:02}{word_id:x}" for word_id in range(16))
        for text_id in range(25)
    ]
    model = fit_model(
        spark,
        [" ".join(toxic_texts)] * 6_000 + toxic_texts * 30 + ["you dolt"] * 20,
        ["you there"] * 12_000,
    )
    rare_score, common_score, clean_score = score_texts(
        spark, model, ["what a dolt", toxic_texts[0], "you there"]
    )
    assert min(rare_score, common_score) > 0.5 > clean_score


def test_learns_rare_insult_among_thousands_of_more_frequent_insults(spark):
    # Synthetic insults that, together with their stems, produce 130,000 features.
    toxic_texts = [
        " ".join(f"{text_id * 200 + word_id:04x}zzz" for word_id in range(200))
        for text_id in range(130)
    ]
    model = fit_model(spark, toxic_texts * 8 + ["you dolt"] * 6, ["you there"] * 4_000)
    clean_score, *toxic_scores = score_texts(
        spark, model, ["you there", "what a dolt", *toxic_texts]
    )
    assert min(toxic_scores) > 0.5 > clean_score


def test_each_duplicate_text_counts_with_its_own_label(spark):
    # Synthetic data with conflicting labels for the same text.
    model = fit_model(spark, ["oaf"] * 300, ["oaf"] * 100 + ["hi"] * 2_000)
    assert score_texts(spark, model, ["oaf"]) == pytest.approx(
        [(300 - ToxicityParams().sparsity) / 400], abs=1e-4
    )


def test_distributed_training_matches_local_training(spark, model):
    distributed_model = fitted(spark, ToxicityParams(local_cells=0))
    assert distributed_model.weights == pytest.approx(model.weights, abs=1e-4)
    assert distributed_model.bias == pytest.approx(model.bias, abs=1e-4)
