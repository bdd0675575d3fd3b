"""Tests for the corpus plans and pipeline on the provided tables, edge cases and empty input."""

import hashlib
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskloom.llm import plans, statements
from riskloom.session import concurrently
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    assert_gapless,
    edge_case_rows,
    make_documents_df,
    make_low_quality_text,
    make_prose,
    token_ids,
    write_corpus,
)


def table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("awkward"),
        list(enumerate(text for _, text in edge_case_rows())),
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (plans.repeated_passage_report, statements.REPEATED_PASSAGES),
        (plans.near_duplicate_report, statements.NEAR_DUPLICATE_GROUPS),
        (plans.quality_rule_report, statements.QUALITY_RULE_VERDICTS),
    ],
    ids=["passages", "near duplicates", "rules"],
)
def test_plan_matches_reference_sql(request, spark, tables, plan, statement):
    corpus_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        connection.register("documents", table(corpus_dir, "documents"))
        expected = pa.table(connection.sql(statement))
    actual = plan(spark, corpus_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def test_quality_predictions_are_accurate_on_held_out_labels(spark, data_dir):
    scores = plans.quality_score_report(spark, data_dir).toArrow()
    assert scores["held_out"].to_pylist() == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in scores["doc_id"].to_pylist()
    ]
    held_out = (
        scores.join(table(data_dir, "labels"), "doc_id", join_type="inner")
        .to_pandas()
        .query("held_out")
    )
    assert len(scores) == len(table(data_dir, "documents"))
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9


def test_tokenisation_report_hashes_token_ids_and_decoded_text(
    spark, awkward_dir, tokenizer
):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    ids_by_doc = [
        token_ids(tokenizer, text)
        for text in table(awkward_dir, "documents")["text"].to_pylist()
    ]
    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(tokenizer.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in enumerate(ids_by_doc)
    ]
    assert_same_rows(plans.tokenisation_report(spark, awkward_dir), expected)


def test_packing_preserves_tokens_with_low_padding(spark, data_dir, tokenizer):
    placements = plans.packing_report(spark, data_dir).toArrow()
    ids_by_doc = {
        row["doc_id"]: [*token_ids(tokenizer, row["text"]), 1]
        for row in table(data_dir, "documents").to_pylist()
    }
    assert assert_gapless(placements, 2_048) < 0.01 and sum(
        placements["length"].to_pylist()
    ) == sum(map(len, ids_by_doc.values()))
    for chunk in placements.to_pylist():
        ids = np.array(ids_by_doc[chunk["doc_id"]], "<u4")
        assert chunk["ids_crc32"] == zlib.crc32(
            ids[chunk["start"] :][: chunk["length"]]
        )
        assert chunk["doc_tokens"] == len(ids)


def test_blocks_host_with_low_quality_page_text(spark, tmp_path):
    pages = [
        (
            f"http://good.example.net/{n}",
            f"<script>{make_low_quality_text(n)}</script><p>{make_prose(n, 80)}</p>",
        )
        for n in range(20)
    ]
    pages += [
        (
            f"http://junk.example.net/{n}",
            f"<nav>{make_prose(n, 900)}</nav><p>{make_low_quality_text(n)}",
        )
        for n in range(20)
    ]
    urls, html = zip(*pages, ("http://junk.example.net/", None), (None, ""))
    pq.write_table(
        pa.table({"page_id": range(42), "url": urls, "html": html}),
        tmp_path / "pages.parquet",
    )
    verdict_counts_df = (
        plans.url_verdict_report(spark, str(tmp_path))
        .groupBy("host", "verdict")
        .count()
    )
    assert_same_rows(
        verdict_counts_df,
        [
            ("good.example.net", "allow", 20),
            ("junk.example.net", "block", 21),
            ("", "allow", 1),
        ],
    )


def test_empty_tables_return_empty_results(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, [])
    jobs = [
        corpus_pipeline.run,
        plans.quality_score_report,
        plans.repeated_bytes_report,
        plans.packing_report,
    ]
    assert concurrently(spark, lambda job: job(spark, corpus_dir).collect(), jobs) == [
        []
    ] * len(jobs)


def test_each_pipeline_stage_produces_expected_output(
    spark, store, tmp_path, tokenizer
):
    passage = make_prose(1_000, 100)
    clean_docs = {n: make_prose(n, 60 + 5 * n) for n in range(60)}
    rule_failing_docs = {n: make_low_quality_text(n) for n in range(100, 120)} | {
        120: None,
        121: "",
    }
    punctuation_heavy_docs = {
        n: make_prose(n, 90).replace(" ", " !!!!! ") for n in range(200, 212)
    }
    duplicate_docs = {300: clean_docs[40], 301: clean_docs[41] + " appended"}
    shared_passage_docs = {
        400: f"{make_prose(400, 60)} a{passage}",
        401: f"b{passage}c {make_prose(401, 60)}",
        402: passage,
    }
    rows = [
        *(
            clean_docs
            | rule_failing_docs
            | punctuation_heavy_docs
            | duplicate_docs
            | shared_passage_docs
        ).items(),
        (0, clean_docs[0]),
        (None, make_prose(500, 9_000)),
    ]
    labels = dict.fromkeys(clean_docs, 1) | dict.fromkeys(
        [*range(100, 120), *range(200, 208)], 0
    )
    corpus_dir = write_corpus(tmp_path, rows, labels)

    placements = corpus_pipeline.run(spark, corpus_dir, store.root).toArrow()
    stage_dfs = [store.read(name) for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(
        df.dtypes == spark.read.parquet(f"{corpus_dir}/documents.parquet").dtypes
        for df in stage_dfs
    )
    remaining_ids = dict(rows).keys()
    for df, dropped_ids in zip(
        stage_dfs, [rule_failing_docs, punctuation_heavy_docs, duplicate_docs, [402]]
    ):
        remaining_ids -= set(dropped_ids)
        assert {row.doc_id for row in df.collect()} == remaining_ids

    expected_texts = clean_docs | {
        400: f"{make_prose(400, 60)} a",
        401: f"bc {make_prose(401, 60)}",
        None: make_prose(500, 9_000),
    }
    assert_same_rows(
        stage_dfs[-1],
        [(doc_id, text, len(text), "mine") for doc_id, text in expected_texts.items()],
    )
    packed_lengths = placements.group_by("doc_id").aggregate([("length", "sum")])
    assert_same_rows(
        packed_lengths,
        [
            (doc_id, len(token_ids(tokenizer, text)) + 1)
            for doc_id, text in expected_texts.items()
        ],
    )
    assert_gapless(placements, 2_048)


def test_each_stage_handles_edge_cases_and_column_collisions_in_isolation(
    spark, awkward_dir
):
    colliding_columns = {
        name: F.lit(None).cast("string")
        for name in ("kept", "score", "n_removed", "_id", "given_0", "start")
    }
    docs_df = make_documents_df(spark, edge_case_rows()).withColumns(colliding_columns)
    stages = dict(corpus_pipeline.STAGES).values()
    *filtered_tables, chunks = concurrently(
        spark, lambda stage: stage(spark, docs_df, awkward_dir).toArrow(), stages
    )
    assert all(result.column_names == docs_df.columns for result in filtered_tables)
    after_rules, after_classifier, after_doc_dedup, after_substring_dedup = (
        result["text"].to_pylist() for result in filtered_tables
    )

    assert None not in after_rules and after_rules.count(make_prose(9, 100)) == 2
    assert len(after_classifier) == len(edge_case_rows())
    assert [
        after_doc_dedup.count(text)
        for text in (None, "", make_prose(7, 120), make_prose(9, 100))
    ] == [1, 1, 1, 1]
    assert [
        after_substring_dedup.count(text)
        for text in (None, "", make_prose(11, 100), make_prose(9, 100))
    ] == [1, 1, 1, 0]
    assert chunks["start"].to_pylist().count(0) == len(edge_case_rows())
