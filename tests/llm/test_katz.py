from collections import Counter, defaultdict
from functools import cache
from math import log10

import pytest
from pyspark.sql import functions as F

from meterwatch.llm.katz import KatzParams, fit_and_score, fit_katz
from meterwatch.llm.parcels import TaskSizes
from tests.llm.corpora import TINY_SIZES, make_docs_df, generate_text

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "W1 w2\x0bw1\xa0É é",
    "w0 " * 900,
    "always together " * 9,
    generate_text(60, 1),
]
TEXTS = [
    generate_text(20 + 7 * (seed % 9), seed, vocabulary=700) for seed in range(60)
] + EDGE_CASE_TEXTS


def tokenize(text):
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceKatzModel:
    """Dictionary-based reference implementation of the Katz back-off model."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for history, word in self.events(text):
                for start in range(order):
                    self.followers[history[start:]][word] += 1
        self.seen = Counter(
            (len(history), n)
            for history, word_counts in self.followers.items()
            for n in word_counts.values()
        )

    def events(self, text):
        padded = ["start"] * (self.order - 1) + tokenize(text)
        return [
            (tuple(padded[i - self.order + 1 : i]), padded[i])
            for i in range(self.order - 1, len(padded))
        ]

    def discounted(self, history_length, count):
        cutoff_correction = (
            6 * self.seen[history_length, 6] / self.seen[history_length, 1]
        )
        good_turing_count = (
            (count + 1)
            * self.seen[history_length, count + 1]
            / self.seen[history_length, count]
        )
        discount = (good_turing_count / count - cutoff_correction) / (
            1 - cutoff_correction
        )
        return count * discount if count <= 5 and 0 < discount < 1 else count

    @cache
    def known(self, history):
        word_counts = self.followers.get(history, Counter())
        discounted = {
            word: self.discounted(len(history), count)
            for word, count in word_counts.items()
        }
        return {
            word: count / (word_counts.total() + (discounted == dict(word_counts)))
            for word, count in discounted.items()
        }

    def probability(self, history, word):
        seen_probs = self.known(history)
        if word in seen_probs or not history:
            return seen_probs.get(word, 1 - sum(seen_probs.values()))
        lower_order_probs = self.known(history[1:])
        backoff_weight = (1 - sum(seen_probs.values())) / (
            1 - sum(lower_order_probs[token] for token in seen_probs)
        )
        return backoff_weight * self.probability(history[1:], word)

    def score(self, text):
        return sum(log10(self.probability(*ngram)) for ngram in self.events(text))


@pytest.mark.parametrize(
    "order, sizes", [(3, TaskSizes()), (2, TINY_SIZES), (1, TaskSizes())]
)
def test_scores_match_reference_model(spark, order, sizes):
    rows = [*enumerate(TEXTS), (3, TEXTS[3]), (None, "w0 new")]
    train_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 4 != 2
    ]
    reference = ReferenceKatzModel(train_texts, order)
    counts = Counter(token for text in train_texts for token in tokenize(text))
    docs_df = make_docs_df(spark, rows).withColumns(
        {"Score": F.lit("taken"), "row": F.col("text")}
    )
    results = fit_and_score(
        docs_df, F.col("doc_id") % 4 != 2, KatzParams(order), sizes
    ).collect()
    assert Counter((doc.doc_id, doc.row) for doc in results) == Counter(rows)
    for doc in results:
        token_counts = [counts[token] for token in tokenize(doc.row)]
        assert (doc.n_tokens, doc.n_known, doc.train_tokens) == (
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
        )
        assert doc.base_score == pytest.approx(
            sum(
                log10((c + 1) / (counts.total() + len(counts) + 1))
                for c in token_counts
            )
        )
        assert doc.score == pytest.approx(reference.score(doc.row), rel=1e-5)


def test_conditional_probabilities_sum_to_one(spark):
    texts = [generate_text(40, seed, vocabulary=60) for seed in range(20)] + [
        "only this"
    ] * 8
    vocabulary = [*sorted({word for text in texts for word in text.split()}), "unknown"]
    histories = [
        "",
        "w0",
        "w0 w1",
        "w0 w0 w0",
        "only",
        "only this",
        "w9 unknown",
        "w3a w3b",
    ]
    eval_df = make_docs_df(
        spark,
        enumerate(
            f"{history} {word}" for history in histories for word in ["", *vocabulary]
        ),
    )
    model = fit_katz(
        make_docs_df(spark, enumerate(texts)).select("text"), KatzParams(order=4)
    )
    scores = [
        row.token_scores
        for row in sorted(model.score(eval_df, per_token=True).collect())
    ]
    for i, history in enumerate(histories):
        history_scores = scores[i * (len(vocabulary) + 1) :][: len(vocabulary) + 1]
        assert sum(
            10 ** log_probs[len(history.split())] for log_probs in history_scores
        ) == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize(
    "rows", [[], [(1, "two words"), (2, None)]], ids=["no rows", "no training rows"]
)
def test_all_tokens_are_unknown_without_training_data(spark, rows):
    results = fit_and_score(make_docs_df(spark, rows), F.lit(False)).collect()
    assert sorted(map(tuple, results)) == [
        (doc_id, len(tokenize(text)), 0, 0, 0.0, 0.0) for doc_id, text in rows
    ]
