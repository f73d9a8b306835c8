from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from martsmith.llm.piece_encoding import read_model
from martsmith.llm.queries import DOCUMENTS
from tests.llm.plain import make_unique_text, words
from tests.support import create_df, collect_sorted_rows, write_table


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = make_unique_text("shared", 60)
    texts = {
        1: f"{make_unique_text('a', 100)}\n{passage}",
        2: f"{passage}\n{make_unique_text('b', 100)}",
        3: f"{make_unique_text('a', 100)}\n{passage}",
        4: make_unique_text("c", 100),
        5: f"{make_unique_text('c', 100)} edited",
        6: "too short",
        7: "again and " * 50,
        8: None,
        9: "",
        10: make_unique_text("long", 40_000),
        None: make_unique_text("d", 100),
    }
    rows = [
        (doc_id, text, None, None, len(text or ""), "mine")
        for doc_id, text in [*texts.items(), (4, texts[4])]
    ]
    docs = create_df(spark, f"{DOCUMENTS.ddl}, kept string", rows)
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        outputs[name] = docs.collect()
        assert name == "tokens" or docs.dtypes == list(DOCUMENTS.columns.items())

    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in outputs.items()
    }
    assert id_counts["quality_rules"] == Counter([1, 2, 3, 4, 4, 5, 10, None])
    assert id_counts["line_dedup"] == Counter([1, 2, 4, 4, 5, 10, None])
    assert id_counts["near_duplicates"] == Counter([1, 2, 4, 10, None])
    deduplicated_texts = {
        row.doc_id: row.text
        for row in outputs["near_duplicates"]
        if row.n_chars == len(row.text)
    }
    assert deduplicated_texts == {n: texts[n] for n in (1, 4, 10, None)} | {
        2: make_unique_text("b", 100)
    }
    assert (
        id_counts["source_mix"]
        == id_counts["tokens"]
        == Counter([1, 2, 4, None] * 2 + [10])
    )
    tokenizer = SentencePieceProcessor(model_proto=read_model(spark))
    assert all(
        row.token_ids == tokenizer.encode(deduplicated_texts[row.doc_id])
        for row in outputs["tokens"]
    )


def test_pipeline_returns_validated_tokens_for_deduplicated_texts(spark, data_dir):
    rows = corpus_pipeline.run(spark, data_dir).collect()
    tokenizer = SentencePieceProcessor(model_proto=read_model(spark))
    texts = {row.doc_id: tokenizer.decode(row.token_ids) for row in rows}
    assert all(row.parity and row.round_trip for row in rows)
    assert len(set(texts.values())) == len(texts) and all(map(words, texts.values()))
    assert set(Counter(row.doc_id for row in rows).values()) == {1, 2}


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    write_table(tmp_path, DOCUMENTS)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_resumes_from_failed_stage_after_write_error(store, tmp_path, monkeypatch):
    write_table(
        tmp_path,
        DOCUMENTS,
        [
            {"doc_id": 1, "text": make_unique_text("a", 60)},
            {"doc_id": 2, "text": "too short"},
        ],
    )
    (first, filter_quality), *_, (last, encode_tokens) = corpus_pipeline.STAGES

    def failing_stage(spark, docs, sf_dir):
        return docs.selectExpr("string(raise_error('stopped')) AS text")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(first, filter_quality), (last, failing_stage)]
    )
    with pytest.raises(SparkRuntimeException, match="stopped"):
        corpus_pipeline.run_with_checkpoints(store, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(first, failing_stage), (last, encode_tokens)]
    )
    results = corpus_pipeline.run_with_checkpoints(store, str(tmp_path))
    assert collect_sorted_rows(results[first], "doc_id") == [
        (1,)
    ] and collect_sorted_rows(results[last], "doc_id", "round_trip") == [(1, True)]
