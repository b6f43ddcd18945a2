import re

import pytest
from pyspark.sql import functions as F

from meterwatch.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from meterwatch.session import create_local_dataframe
from tests.llm.corpora import make_docs_df, sort_rows, generate_text

QUESTION = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION[4:]),
    (9, QUESTION[4:]),
    (3, "Été chaud"),
    (4, "lone"),
    (5, None),
    (6, "?!"),
]
BENCHMARK_ITEMS += [(None, "nameless item here"), (7, "la " * 10)]
TEXTS = [
    f"Before: {QUESTION.upper().replace(' ', ', ')}! After, lone.",
    " ".join(QUESTION.split()[:9]),
    " ".join(QUESTION.split()[:10]),
    "été chaud, Été_CHAUD lone alone",
    f"{generate_text(20_000, 0)} {QUESTION} nameless item here",
    "la " * 3_000,
    "",
    None,
]
ROWS = [*enumerate(TEXTS), (0, TEXTS[0]), (0, "clean twin"), (None, "lone")]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_local_dataframe(spark, items, "item_id long, text string")


def words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def find_contamination_reference(text):
    doc_words = words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, words(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        ngram_size = min(len(item_words), 10)
        ngrams = [
            item_words[i : i + ngram_size]
            for i in range(len(item_words) - ngram_size + 1)
            if ngram_size
        ]
        for start in (
            i for i in range(len(doc_words)) if doc_words[i : i + ngram_size] in ngrams
        ):
            matched_positions |= set(range(start, start + ngram_size))
            item_ids |= {item_id} - {None}
    return (
        len(doc_words),
        len(matched_positions),
        sorted(item_ids),
        bool(matched_positions),
    )


@pytest.mark.parametrize(
    "per_broadcast", [1_000, 5], ids=["one pass", "several passes"]
)
def test_find_contamination_matches_brute_force_reference(spark, per_broadcast):
    actual = find_contamination(
        make_docs_df(spark, ROWS), make_benchmark_df(spark), per_broadcast=per_broadcast
    ).drop("spans")
    assert sort_rows(actual.collect()) == sort_rows(
        (*row, *find_contamination_reference(row[1])) for row in ROWS
    )


def test_removes_spans_or_documents_and_preserves_other_columns(spark):
    rows = [(1, "  " + TEXTS[0]), (2, " Clean. "), (3, None)]
    docs = make_docs_df(spark, rows).withColumns(
        {"spans": F.lit(1), "contaminated": F.lit(True), "row": F.lit(2)}
    )
    clean_rows = [(*row, 1, True, 2) for row in rows[1:]]
    assert (
        sort_rows(drop_contaminated(docs, make_benchmark_df(spark)).collect())
        == clean_rows
    )
    decontaminated = remove_contaminated_spans(docs, make_benchmark_df(spark)).collect()
    assert sort_rows(decontaminated) == [
        (1, "  Before: After, ", 1, True, 2),
        *clean_rows,
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        drop_contaminated(make_docs_df(spark, []), make_benchmark_df(spark)).count()
        == 0
    )
    assert drop_contaminated(
        make_docs_df(spark, ROWS), make_benchmark_df(spark, [])
    ).count() == len(ROWS)
