"""End-to-end pipeline tests on a synthetic corpus with one injected test case per stage."""

from pyspark.sql import functions as F

import corpus_pipeline
from meterwatch.session import create_local_dataframe
from tests.llm.corpora import make_docs_df, replace_random_words, generate_text


def write_tables(spark, tables_dir, rows, labels, benchmark_items):
    extra_columns = {
        "source": F.lit(None).cast("string"),
        "n_chars": F.length("text"),
        "size": F.lit("own"),
        "row": F.lit(0),
    }
    make_docs_df(spark, rows).withColumns(extra_columns).write.parquet(
        f"{tables_dir}/documents.parquet"
    )
    create_local_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{tables_dir}/labels.parquet"
    )
    create_local_dataframe(
        spark, benchmark_items, "item_id long, text string"
    ).write.parquet(f"{tables_dir}/benchmark.parquet")
    return str(tables_dir)


def test_each_stage_removes_only_its_injected_case(spark, tmp_path):
    clean_docs = {doc_id: generate_text(200, doc_id) for doc_id in range(60)} | {
        60: None,
        None: "no id",
    }
    toxic_docs = {
        doc_id: f"{generate_text(200, doc_id)} idiot" for doc_id in range(100, 121)
    }
    unique_text = generate_text(150, 200) + "!"
    question = generate_text(25, 300)
    injected_rows = [
        (201, replace_random_words(clean_docs[1], 1, 0)),
        (2, clean_docs[2]),
        (203, unique_text + clean_docs[3][:300]),
        (204, f"so {question}"),
    ]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in (*range(50), *range(100, 120))]
    tables_dir = write_tables(
        spark,
        tmp_path,
        [*clean_docs.items(), *toxic_docs.items(), *injected_rows],
        labels,
        [(1, question)],
    )
    mix_df = corpus_pipeline.run(spark, tables_dir)
    assert mix_df.columns == [
        "doc_id",
        "text",
        "source",
        "n_chars",
        "size",
        "row",
        "copy",
    ]
    rows = mix_df.collect()
    assert {row.doc_id: row.text for row in rows} == clean_docs | {203: unique_text}
    assert [(row.n_chars, row.size) for row in rows] == [
        (row.text and len(row.text), "own") for row in rows
    ]
    assert len(rows) == len(clean_docs) + 1


def test_empty_tables_produce_empty_mix(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).collect()
        == []
    )
