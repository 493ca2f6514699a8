"""Integration tests for the corpus queries and pipeline."""

import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    replace_words,
    create_df,
    generate_low_quality_text,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.test_pii import reference_spans
from tillroll.llm import queries
from tillroll.llm.tokens import ID_TYPE, get_tokenizer_path
from tillroll.statements import load_query_sql


def read_column_by_doc_id(data_dir, table, column_name):
    columns = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns[column_name]))


def ids_checksum(tokenizer, text, eos_id):
    return zlib.crc32(np.array([*tokenizer.encode(text or "").ids, eos_id], ID_TYPE))


def write_corpus(spark, corpus_dir, docs, labels=(), items=()):
    docs_df = create_df(spark, docs, "doc_id bigint, text string").selectExpr(
        "*", "length(text) n_chars"
    )
    with_conflicting_columns(docs_df).write.parquet(f"{corpus_dir}/documents.parquet")
    create_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_df(spark, items, "item_id bigint, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_url_verdicts_match_reference_sql(spark, medium_data):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW pages AS FROM '{medium_data}/pages.parquet'")
        expected = connection.sql(load_query_sql(queries.url_verdicts)).fetchall()
    assert_same_rows(queries.url_verdicts(spark, medium_data), expected)


def test_pii_span_digests_match_reference(spark, medium_data):
    texts = read_column_by_doc_id(medium_data, "documents", "text")
    for row in queries.personal_data_spans(spark, medium_data).collect():
        spans = reference_spans(texts.pop(row.doc_id))
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == sha256(serialized.encode()).hexdigest()
        assert row.spans.startswith(serialized)
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
    assert not texts


def test_stored_token_id_checksums_match_tokenizer(spark, small_data):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    texts = read_column_by_doc_id(small_data, "documents", "text")
    stored = queries.stored_token_ids(spark, small_data).select("doc_id", "ids_crc32")
    assert_same_rows(
        stored,
        [(doc_id, ids_checksum(tokenizer, texts[doc_id], 0)) for doc_id in texts],
    )


def test_accuracy_on_held_out_labels(spark, large_data):
    labels = read_column_by_doc_id(large_data, "labels", "quality")
    scores = queries.quality_scores(spark, large_data).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scores
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in scores
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean(predictions) == pytest.approx(label, abs=0.05)


def test_quality_rules_agree_with_labels(spark, large_data):
    labels = read_column_by_doc_id(large_data, "labels", "quality")
    verdicts = (
        queries.quality_verdicts(spark, large_data).filter("NOT base_failed").collect()
    )
    for label, tolerance in ((0, 0.05), (1, 0.01)):
        predictions = [row.kept for row in verdicts if labels.get(row.doc_id) == label]
        assert np.mean(predictions) == pytest.approx(label, abs=tolerance)


def test_pipeline_applies_every_stage(spark, tmp_path):
    high_quality = {n: generate_prose(n, 100 + n) for n in range(100, 160)}
    low_quality = {n: generate_low_quality_text(n, 200) for n in range(200, 224)}
    # The email address is synthetic.
    special_cases = {
        300: high_quality[100],
        301: replace_words(high_quality[101], 50),
        302: f"{generate_prose(1, 100)} {generate_prose(2, 40)} {generate_prose(3, 70)}",
        303: f"{generate_prose(4, 220)} someone@mail.test",
    }
    labels = [(n, int(n in high_quality)) for n in (*high_quality, *low_quality)]
    docs = {**high_quality, **low_quality, **special_cases}.items()
    corpus_dir = write_corpus(
        spark, tmp_path, docs, labels, [(1, generate_prose(2, 40))]
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    expected = {**high_quality, 303: f"{generate_prose(4, 220)} <EMAIL>"}
    packed = corpus_pipeline.run(spark, corpus_dir).select("doc_id", "ids_crc32")
    assert_same_rows(
        packed,
        [(doc_id, ids_checksum(tokenizer, expected[doc_id], 1)) for doc_id in expected],
    )


@pytest.mark.parametrize(
    ("docs", "kept"),
    [(make_edge_case_rows(), [0, 3, 4, 5, 6, 7, 8, 20, 21, 21, None]), ([], [])],
)
def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, docs, kept):
    packed = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, docs))
    assert_same_rows(
        packed.filter("piece = 0").select("doc_id"), [(doc_id,) for doc_id in kept]
    )
