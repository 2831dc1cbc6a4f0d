"""Tests that each pipeline stage processes its target rows, keeps clean documents and handles edge cases."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import documents, edge_case_rows, generate_prose
from wellwatch.llm.corpus import read_table

# The toxic phrase is synthetic test data.
TOXIC_DOCS = [
    (n, f"{generate_prose(60, n)} Blarg, blarg!", "forum") for n in range(100, 120)
]
CLEAN_DOCS = [
    (n, generate_prose(200, n), "forum" if n < 10 else "web") for n in range(60)
]
DUPLICATE_DOCS = [(200, CLEAN_DOCS[0][1]), (201, CLEAN_DOCS[1][1].replace("\n", "  "))]
BENCHMARK_ITEM = generate_prose(30, 300)
CONTAMINATED_DOCS = [
    (300, f"{generate_prose(50, 301)} {BENCHMARK_ITEM} {generate_prose(50, 302)}")
]


def write_input_tables(spark, input_dir, rows):
    labels = [
        (row[0], 1, int(row in TOXIC_DOCS))
        for row in rows
        if row in CLEAN_DOCS[::2] + TOXIC_DOCS[::2]
    ]
    documents(spark, rows).write.parquet(f"{input_dir}/documents.parquet")
    spark.createDataFrame(
        labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{input_dir}/labels.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)] if rows else [], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


def test_each_stage_produces_expected_rows(spark, tmp_path):
    data_dir = write_input_tables(
        spark,
        tmp_path,
        CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS + edge_case_rows(),
    )
    results = [read_table(spark, data_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1], data_dir).write.parquet(f"{data_dir}/{name}")
        results.append(spark.read.parquet(f"{data_dir}/{name}"))
    *stage_dfs, index_df = results
    doc_ids = [
        [row.doc_id for row in df.select("doc_id").collect()] for df in stage_dfs
    ]

    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs)
    assert set(doc_ids[0]) - set(doc_ids[1]) == set(range(100, 120))
    assert (
        set(doc_ids[1]) - set(doc_ids[2]) == {200, 201, 901, 902}
        and doc_ids[2].count(906) == 1
    )
    assert set(doc_ids[2]) - set(doc_ids[3]) == {300}
    assert [doc_ids[4].count(n) for n in [*range(10), None]] == [3] * 11
    assert {row[0] for row in index_df.select(F.explode("doc_ids")).collect()} == set(
        doc_ids[4]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_produces_no_sequences(spark, tmp_path, rows):
    assert corpus_pipeline.run_pipeline(
        spark, write_input_tables(spark, tmp_path, rows)
    ).isEmpty()
