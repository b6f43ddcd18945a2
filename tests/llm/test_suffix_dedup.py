import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterwatch.llm.parcels import TaskSizes
from meterwatch.llm.suffix_dedup import (
    bucket_pointers,
    find_duplicate_spans,
    remove_duplicate_spans,
)
from tests.llm.corpora import (
    TINY_SIZES,
    make_docs_df,
    replace_random_words,
    sort_rows,
    generate_text,
)

REPETITIVE_PARTS = st.lists(
    st.sampled_from([b"\0" * 5, b"ab" * 4, b"\xff"]), max_size=12
)


def find_repeats_reference(rows, length):
    """Find and remove duplicate spans by brute force, indexing every byte window of every text in one dictionary."""
    docs = [
        (doc_id, np.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, data in sorted(docs, key=lambda doc: doc[1]):
        for offset in range(len(data) - length + 1):
            min_rank_by_window.setdefault(data[offset : offset + length], rank)
    for doc_id, rank, data in docs:
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if min_rank_by_window[data[offset : offset + length]] < rank:
                duplicate_mask[offset : offset + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def make_edge_case_rows():
    passage = generate_text(30, 1000)
    long_text = generate_text(3_000, 1001)
    texts = [
        f"{generate_text(15, seed)} {passage} {generate_text(9, -seed)}"
        for seed in range(1, 130)
    ]
    texts += [
        long_text,
        replace_random_words(long_text, 150, 1),
        long_text[:49],
        long_text[100:150],
        long_text[200:230],
        long_text[230:260],
        None,
        "",
    ]
    texts += [
        "a" * 500,
        "a" * 49,
        "ab" * 99 + "a" * 60,
        "\0" * 70,
        "\0" * 55,
        "é" * 30 + "è",
        "ũ" + "é" * 31,
    ]
    texts += [
        "".join(random.Random(seed).choices(["x" * 7, "y" * 9], k=40))
        for seed in range(9)
    ]
    doc_ids = random.Random(0).sample(range(-50, 200), len(texts))
    return [
        *zip(doc_ids, texts),
        (500, generate_text(40, 7000)),
        (500, generate_text(40, 7000)),
        (None, long_text[:300]),
        (None, "z" * 80),
    ]


@pytest.mark.parametrize(
    "length, sizes",
    [(50, TaskSizes()), (50, TINY_SIZES), (17, TINY_SIZES), (130, TaskSizes())],
)
def test_duplicate_spans_match_brute_force_reference(spark, length, sizes):
    results = find_duplicate_spans(
        make_docs_df(spark, make_edge_case_rows()), length, sizes=sizes
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in results
    ]
    assert sort_rows(actual) == sort_rows(
        find_repeats_reference(make_edge_case_rows(), length)
    )


@given(st.lists(REPETITIVE_PARTS, min_size=1), st.integers(6, 50))
def test_bucket_pointers_order_suffixes_lexicographically(parts_per_text, depth):
    texts = [b"".join(parts) for parts in parts_per_text]
    padded_bytes = np.array([list(text.ljust(100, b"\0")) for text in texts], np.uint8)
    pointers = bucket_pointers(padded_bytes, np.array(list(map(len, texts))), depth)
    positions = [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - depth + 1)
    ]
    prefix_pointers = {
        (texts[row][offset : offset + depth], pointers[row, offset])
        for row, offset in positions
    }
    assert len(prefix_pointers) == len(dict(prefix_pointers))
    assert (np.diff([pointer for _, pointer in sorted(prefix_pointers)]) > 0).all()


def test_span_removal_preserves_utf8_boundaries_and_all_columns(spark):
    rows = [
        (1, "é" * 30 + "è"),
        (2, "xũ" + "é" * 30 + "ày"),
        (3, "é" * 30),
        (4, None),
        (5, ""),
    ]
    docs_df = make_docs_df(spark, rows).withColumns(
        {"kept": F.lit("mine"), "row": F.array(F.lit(1)), "id": F.lit(7)}
    )
    deduplicated_df = remove_duplicate_spans(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [rows[0], (2, "xy"), (4, None), (5, "")]
    assert sort_rows(deduplicated_df.collect()) == [
        (*row, "mine", [1], 7) for row in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_duplicate_spans(make_docs_df(spark, [])).collect() == []
