"""Test the corpus queries and pipeline against the generated tables."""

import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.llm.corpus import (
    load_reference_encoder,
    make_edge_case_rows,
    load_sentencepiece_model,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.test_jaccard_join import brute_force_clusters as classes_by_brute_force
from tests.support import assert_same_rows, table, write_parquet_file
from tillhouse.llm import queries
from tillhouse.llm.tasks import materialize_and_clean_shuffle
from tillhouse.sql_forms import load_sql_query

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def stored(sample_dir, table_name, column):
    columns = (
        pq.read_table(f"{sample_dir}/{table_name}.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    return dict(zip(columns["doc_id"], columns[column]))


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.repeated_passage_removal,
        queries.page_url_verdicts,
        queries.nearest_embeddings,
    ],
)
def test_queries_match_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "pages", "embeddings"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
        expected = conn.sql(load_sql_query(query.__name__))
        result_df = query(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


def test_token_queries_match_reference_tokenizers(spark, sample_dir):
    texts = stored(sample_dir, "documents", "text")
    encodings = [
        ids + [2]
        for ids in map(load_reference_encoder("word_bpe_49k.json"), texts.values())
    ]
    checksums = [zlib.crc32(np.array(ids, "<u4")) for ids in encodings]
    assert_same_rows(
        queries.token_file_digests(spark, sample_dir),
        zip(
            texts,
            accumulate(map(len, encodings), initial=0),
            map(len, encodings),
            checksums,
        ),
    )
    token_counts = map(
        len, map(load_reference_encoder("piece_bpe_32k.model"), texts.values())
    )
    assert_same_rows(
        queries.document_token_counts(spark, sample_dir),
        [
            (doc_id, len(texts[doc_id].encode()), n, n > 4096)
            for doc_id, n in zip(texts, token_counts)
        ],
    )


def test_near_duplicates_match_brute_force(spark, sample_dir):
    expected = classes_by_brute_force(
        list(stored(sample_dir, "documents", "text").items())
    )
    result_df = queries.near_duplicate_classes(spark, sample_dir)
    assert_same_rows(
        result_df,
        [
            (doc_id, cluster_id, link_count)
            for doc_id, cluster_id, _, link_count in expected
        ],
    )


def test_sampled_encodings_round_trip(spark, sample_dir):
    model = load_sentencepiece_model()
    samples = queries.sampled_segmentations(spark, sample_dir).toArrow()
    decoded = zip(
        samples["doc_id"].to_pylist(), model.decode(samples["ids"].to_pylist())
    )
    assert set(decoded) == set(stored(sample_dir, "documents", "text").items())


@pytest.mark.parametrize(
    "query, truth, column, fold, least",
    [
        (queries.document_languages, ("documents", "lang"), "lang_pred", (2, 4), 0.95),
        (
            queries.document_quality_scores,
            ("labels", "quality"),
            "predicted",
            (0, 5),
            0.93,
        ),
    ],
)
def test_classifiers_are_accurate_on_held_out_rows(
    spark, sample_dir, query, truth, column, fold, least
):
    truth, predictions = stored(sample_dir, *truth), query(spark, sample_dir).collect()
    for row in predictions:
        assert row.held_out == (
            zlib.crc32(str(row.doc_id).encode()) % fold[1] == fold[0]
        )
    held_out_rows = [row for row in predictions if row.held_out and row.doc_id in truth]
    assert np.mean([row[column] == truth[row.doc_id] for row in held_out_rows]) >= least


def write_corpus(output_dir, rows, labels, benchmark_items):
    rows = [(doc_id, text, None, "web", text and len(text)) for doc_id, text in rows]
    for name, table_rows, schema in [
        ("documents", rows, DOCUMENTS_SCHEMA),
        ("labels", labels, "doc_id long, quality int"),
        ("benchmark", benchmark_items, "item_id long, text string"),
    ]:
        write_parquet_file(
            output_dir / f"{name}.parquet", table_rows, StructType.fromDDL(schema)
        )
    return str(output_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_docs = {doc_id: generate_text(150, doc_id) for doc_id in range(60)}
    low_quality_docs = {
        doc_id: generate_text(150, doc_id).replace(" ", "### ")
        for doc_id in range(100, 140)
    }
    passage = generate_text(50, 500)
    benchmark_text = generate_text(20, 501)
    injected_docs = {
        200: clean_docs[0],
        201: clean_docs[1] + " extra",
        202: f"{passage} {generate_text(100, 202)}",
        203: f"{generate_text(50, 203)} {passage} {generate_text(50, 204)}",
        205: f"{generate_text(130, 205)} {benchmark_text}",
    }
    labels = [(doc_id, int(doc_id < 100)) for doc_id in [*range(50), *range(100, 130)]]
    corpus_dir = write_corpus(
        tmp_path,
        (clean_docs | low_quality_docs | injected_docs).items(),
        labels,
        [(1, benchmark_text)],
    )

    expected = clean_docs | {
        202: generate_text(100, 202),
        203: f"{generate_text(50, 203)} {generate_text(50, 204)}",
    }
    model = load_sentencepiece_model()
    results = corpus_pipeline.run(spark, corpus_dir).collect()
    assert_same_rows(
        [(row.doc_id, model.decode(row.ids)) for row in results],
        3 * [*expected.items()],
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_stages_preserve_schema_for_edge_case_and_empty_inputs(spark, tmp_path, rows):
    corpus_dir = write_corpus(
        tmp_path, [], [(doc_id, 1) for doc_id, _ in rows], [(None, None)]
    )
    docs_df = add_conflicting_columns(
        table(spark, [row + (None,) * 3 for row in rows], DOCUMENTS_SCHEMA)
    )
    expected_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = materialize_and_clean_shuffle(stage(spark, docs_df, corpus_dir))
    # Document 8 is one word repeated 400 times, so substring deduplication removes it entirely.
    assert {row.doc_id for row in docs_df.select("doc_id").collect()} == set(
        dict(rows)
    ) - {8}
