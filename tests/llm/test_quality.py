"""Tests for the quality rules against reference counts and the ranking classifier on held-out documents."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.llm import quality_classifier
from riskloom.llm.quality_features import FEATURES, with_features
from riskloom.llm.quality_rules import Rule, apply_rules
from riskloom.sources.scratch import Staged
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    edge_case_rows,
    make_documents_df,
    make_low_quality_text,
    make_prose,
)

BASE_COUNTS = [
    f"counts.{name}"
    for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
]


def expected_base_counts(text: str) -> tuple[int, ...]:
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_base_counts_match_reference_on_edge_cases(spark):
    rows = [
        *edge_case_rows(),
        (1, "a b c x a b c a\n\n \n \na b\na b\na b \n<#|>"),
        (2, "a a a"),
        (3, "a a a a"),
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {name: F.lit(7) for name in ("words", "counts", "kept", "body", "at", "tag")}
    )
    assert_same_rows(
        apply_rules(docs_df).select("doc_id", *BASE_COUNTS),
        [(doc_id, *expected_base_counts(text or "")) for doc_id, text in rows],
    )
    assert apply_rules(make_documents_df(spark, [])).collect() == []


def test_each_rule_flags_violating_text(spark):
    words = make_prose(1, 120).split()
    expected = {
        make_prose(1, 50): [],
        make_prose(1, 49): ["too_few_words"],
        None: ["too_few_words"],
        " ".join(words[:75] + words[:25]): [],
        " ".join(words[:74] + words[:26]): ["repeated_phrases"],
        " ".join(word if len(word) < 5 else word * 4 for word in words): [
            "word_length"
        ],
        " ".join(word if len(word) < 5 else f"#{word}" for word in words): ["symbols"],
        " ".join(word if len(word) < 5 else word.upper() for word in words): [
            "capitals"
        ],
        " ".join(word for word in words if len(word) > 4): ["few_stop_words"],
        " ".join(words) + "\nMore" * 9: ["repeated_lines"],
        "".join(
            f"• {' '.join(words[start : start + 9])}\n" for start in range(0, 120, 9)
        ): ["bullet_lines"],
        "".join(
            f"{' '.join(words[start : start + 8])}...\n" for start in range(0, 120, 8)
        ): ["ellipsis_lines"],
    }
    result_df = apply_rules(make_documents_df(spark, enumerate(expected))).select(
        "text", "failed_rules", "kept"
    )
    assert_same_rows(
        result_df,
        [
            (text, failed_rules, not failed_rules)
            for text, failed_rules in expected.items()
        ],
    )


def test_custom_rules_run_without_python_udfs_or_shuffle(spark):
    docs_df = spark.range(1, 5).selectExpr("id AS doc_id", "repeat('ab ', id) AS text")
    filtered_df = apply_rules(
        docs_df, [Rule("length", "n_words", least=2, most=3)]
    ).filter("kept")
    assert sorted(row.doc_id for row in filtered_df.collect()) == [2, 3]
    assert not re.search(
        "Python|Arrow|Exchange|Generate",
        filtered_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert apply_rules(docs_df, []).filter("kept").count() == 4


@pytest.fixture(scope="module")
def featured(spark):
    rows = [
        (n, make_low_quality_text(n) if n % 5 == 0 else make_prose(n, 60 + n % 200))
        for n in range(600)
    ]
    return Staged(with_features(make_documents_df(spark, rows)).drop("text")).rows


@pytest.fixture(scope="module")
def labels(spark):
    """Return labels for half the documents, including a few incorrect, duplicate, conflicting, null and orphaned ones."""
    base_labels = [(n, int(n % 5 != 0) ^ (n % 97 == 1)) for n in range(300)]
    edge_case_labels = [
        base_labels[7],
        (8, 0),
        (301, None),
        (302, 2),
        (None, 1),
        (9_999, 0),
    ]
    return spark.createDataFrame(
        pa.table(dict(zip(["doc_id", "quality"], zip(*base_labels, *edge_case_labels))))
    )


def test_classifies_held_out_documents_and_scores_edge_cases(
    spark, featured, labels, large_scale
):
    model = quality_classifier.train(featured, labels)
    held_out = (
        quality_classifier.with_scores(featured, model)
        .filter("doc_id >= 300")
        .collect()
    )
    assert np.mean([row.kept == (row.doc_id % 5 != 0) for row in held_out]) > 0.98

    docs_df = make_documents_df(spark, edge_case_rows()).withColumns(
        {"features": F.lit("mine"), "score": F.lit("replaced")}
    )
    scored_rows = quality_classifier.score_documents(docs_df, model).collect()
    assert len(scored_rows) == len(edge_case_rows()) and all(
        0 <= row.score <= 1 and row.features == "mine" for row in scored_rows
    )
    text_score_pairs = {(row.text or "", row.score) for row in scored_rows}
    assert len(text_score_pairs) == len(dict(text_score_pairs))


def test_training_is_deterministic_regardless_of_partitioning(featured, labels):
    model = quality_classifier.train(featured, labels, max_pairs=64)
    assert (
        quality_classifier.train(
            featured.repartition(5), labels.repartition(2), max_pairs=64
        )
        == model
    )


def test_reject_share_applies_to_whole_corpus(featured, labels):
    model = quality_classifier.train(featured, labels, reject_share=0.4, max_pairs=64)
    assert quality_classifier.with_scores(featured, model).filter(
        "NOT kept"
    ).count() == pytest.approx(240, abs=1)


def test_fit_ranking_recovers_weights_from_simulated_preferences(spark):
    rng = np.random.default_rng(0)
    features = rng.random((500, len(FEATURES)))
    weights = rng.normal(size=len(FEATURES))
    a, b = rng.integers(0, 500, (2, 40_000))
    a_wins = rng.random(len(a)) < 1 / (
        1 + np.exp((features[b] - features[a]) @ weights)
    )
    docs_df = spark.createDataFrame(
        pa.table({"doc_id": range(500), "features": features.tolist()})
    )
    pairs_df = spark.createDataFrame(
        pa.table(
            {"winner_id": np.where(a_wins, a, b), "loser_id": np.where(a_wins, b, a)}
        )
    )
    assert quality_classifier.fit_ranking(docs_df, pairs_df) == pytest.approx(
        weights, abs=0.15
    )


def test_preference_pairs_respect_max_pairs_and_rank_good_over_bad(spark):
    labels_df = spark.range(3_000).selectExpr("id AS doc_id", "id % 3 > 0 AS is_good")
    pairs = quality_classifier.sample_preference_pairs(
        labels_df, max_pairs=400
    ).collect()
    assert 300 < len(pairs) <= 400 and all(
        winner % 3 > 0 and loser % 3 == 0 for winner, loser in pairs
    )


def test_keeps_all_documents_when_there_are_no_preference_pairs(featured, labels):
    model = quality_classifier.train(featured, labels.filter("quality = 1"))
    assert_same_rows(
        quality_classifier.with_scores(featured, model).select("kept").distinct(),
        [(True,)],
    )
    empty_df = featured.limit(0)
    assert (
        quality_classifier.with_scores(
            empty_df, quality_classifier.train(empty_df, labels)
        ).collect()
        == []
    )
