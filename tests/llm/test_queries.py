"""Tests for the named queries and the corpus pipeline, using the supplied tables and synthetic cases."""

import hashlib
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from tests.builders import write_parquet_file
from tests.compare import assert_matches_sql, get_test_data_dir
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    mutate_text,
    make_random_text,
)
from tests.llm.test_packing import assert_packed
from txnrisk.cli import main
from txnrisk.llm import queries
from txnrisk.llm.__main__ import PARSER
from txnrisk.llm.corpus import DOCUMENTS, LABELS
from txnrisk.llm.tokenizer_files import tokenizer_path

QUERIES_WITH_SQL = [
    name.removesuffix("_SQL").lower() for name in vars(queries) if name.endswith("_SQL")
]


@pytest.fixture(scope="module")
def tables():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(tables):
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(DOCUMENTS.path(tables)).to_pylist()
    }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, tables, name):
    assert_matches_sql(
        getattr(queries, name)(spark, tables),
        tables,
        getattr(queries, f"{name.upper()}_SQL"),
    )


def test_token_counts(spark, tables, texts):
    counts = map(
        len,
        SentencePieceProcessor(tokenizer_path(queries.PIECE_MODEL)).encode(
            list(texts.values())
        ),
    )
    expected = [
        (doc_id, len(text.encode()), count, count > 4096)
        for (doc_id, text), count in zip(texts.items(), counts)
    ]
    assert sorted(queries.token_counts(spark, tables).collect()) == sorted(expected)


def test_packed_pieces(spark, tables, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    rows = queries.packed_pieces(spark, tables).collect()
    ids_by_doc = {
        doc_id: np.array([*tokenizer.encode(text).ids, 1], "<u4")
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, i, zlib.crc32(ids[i : i + 4096]))
        for doc_id, ids in ids_by_doc.items()
        for i in range(0, len(ids), 4096)
    ]
    assert sorted(
        (row["doc_id"], row["start"], row["ids_crc32"]) for row in rows
    ) == sorted(expected)
    assert (
        assert_packed(rows, 4096) <= 1.015 * sum(map(len, ids_by_doc.values())) / 4096
    )


def test_best_segmentations(spark, tables, texts):
    rows = queries.best_segmentations(spark, tables).collect()
    expected = SentencePieceProcessor(tokenizer_path(queries.PIECE_MODEL)).encode(
        list(texts.values())
    )
    assert {row["doc_id"]: row["ids"] for row in rows if row["rank"] == 1} == dict(
        zip(texts, expected)
    )
    assert all(row["round_trip"] and row["rank"] <= 3 for row in rows)


def test_query_runs_from_cli(spark, tables, tmp_path):
    assert (
        main(["query", "document_quality", tables, "--save", f"{tmp_path}/out"], PARSER)
        == 0
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out").count()
        == DOCUMENTS.read(spark, tables).count()
    )


@pytest.mark.parametrize(
    "name", ["nearest_vectors", "repeated_passages", "packed_pieces", "archived_pages"]
)
def test_result_is_unchanged_after_losing_all_shuffle_output(
    spark, no_broadcasts, name
):
    result_df = getattr(queries, name)(spark, get_test_data_dir("sf0.001"))
    expected = result_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(result_df.collect()) == sorted(expected)


def write_corpus(data_dir, texts, labels):
    rows = [
        {"doc_id": doc_id, "text": text, "quality": labels.get(doc_id)}
        for doc_id, text in enumerate(texts)
    ]
    for dataset in (DOCUMENTS, LABELS):
        write_parquet_file(dataset.path(data_dir), rows, dataset.schema)
    return str(data_dir)


def test_jaccard_classes_returns_cluster_and_near_duplicate_count_per_document(
    spark, tmp_path
):
    words = [f"w{i}" for i in range(120)]
    overlapping_texts = [
        " ".join(words[start : start + 100]) for start in (0, 0, 5, 10)
    ]
    rows = collect_by_id(
        queries.jaccard_classes(
            spark, write_corpus(tmp_path, [*overlapping_texts, "alone", None], {})
        )
    )
    actual = [
        (rows[doc_id]["component_id"], rows[doc_id]["n_links"])
        for doc_id in sorted(rows)
    ]
    assert actual == [(0, 2), (0, 2), (0, 3), (0, 1), (4, 0), (5, 0)]


def test_pipeline_removes_repeated_passages_of_at_least_35_words(spark):
    passages = [
        " ".join(f"p{size}w{i}" for i in range(size))
        for size in (34, 34, 35, 35, 49, 49)
    ]
    texts = [f"{passage} own{doc_id}" for doc_id, passage in enumerate(passages)]
    rows = collect_by_id(
        corpus_pipeline.cut_repeated_passages(
            spark, make_documents_df(spark, texts), ""
        )
    )
    assert [rows[doc_id]["text"] for doc_id in sorted(rows)] == [
        *texts[:2],
        "own2",
        "own3",
        "own4",
        "own5",
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], {})).collect() == []
