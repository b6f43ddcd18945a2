"""Tests for the predefined queries against the sample tables."""

import html
import re

import pytest

from meterwatch.llm import queries, queries_sql
from tests.support import assert_same_rows, connect_duckdb


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.url_verdicts, queries_sql.URL_VERDICTS_SQL),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["url_verdicts", "benchmark_overlap"],
)
def test_query_matches_reference_sql(spark, medium_tables, query, statement):
    assert_same_rows(
        query(spark, medium_tables),
        connect_duckdb(medium_tables).sql(statement).to_arrow_table(),
    )


def test_page_texts_extracts_blocks_from_article_element(spark, medium_tables):
    text_by_page_id = dict(
        queries.page_texts(spark, medium_tables).select("page_id", "text").collect()
    )
    for page_id, page_html in (
        connect_duckdb(medium_tables).sql("SELECT page_id, html FROM pages").fetchall()
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        assert text_by_page_id.pop(page_id) == "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
    assert not text_by_page_id


def test_detects_toxicity_in_held_out_documents(spark, large_tables):
    connection = connect_duckdb(large_tables)
    connection.register(
        "scores", queries.toxicity_scores(spark, large_tables).toArrow()
    )
    positive_rate_sql = "SELECT toxic, avg(predicted) FROM scores JOIN labels USING (doc_id) WHERE held_out GROUP BY toxic"
    positive_rate_by_label = dict(connection.sql(positive_rate_sql).fetchall())
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.01


def test_source_mix_allocates_full_word_budget(spark, medium_tables):
    mix_pdf = queries.source_mix(spark, medium_tables).toPandas()
    source_stats = mix_pdf.groupby("source").agg(
        target=("target", "max"), taken=("taken", "sum"), longest=("size", "max")
    )
    assert source_stats.target.sum() == pytest.approx(mix_pdf["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats.longest
    ).all()
