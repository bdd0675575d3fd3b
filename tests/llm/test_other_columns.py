"""Tests that operators preserve passthrough columns, even when their names collide with internal columns."""

import pytest
from pyspark.sql import functions as F

from riskloom.llm.near_dedup import drop_near_duplicates
from riskloom.llm.quality_classifier import QualityModel, score_documents
from riskloom.llm.quality_features import FEATURES
from riskloom.llm.quality_rules import apply_rules
from riskloom.llm.substring_dedup import remove_repeated_passages
from riskloom.llm.suffix_array_dedup import remove_repeated_bytes
from riskloom.llm.url_filter import classify_urls
from tests.llm.corpora import make_documents_df, make_prose

INTERNAL_COLUMN_NAMES = (
    "_id",
    "_TEXT_HASH",
    "_text",
    "_record",
    "_spans",
    "_stretches",
    "_copy",
    "_features",
    "_name",
)
PASSTHROUGH_COLUMNS = (
    *INTERNAL_COLUMN_NAMES,
    "_salt",
    "meta.source",
    "crawl date",
    "back`tick",
)
OPERATORS = {
    "passages": remove_repeated_passages,
    "bytes": remove_repeated_bytes,
    "near duplicates": drop_near_duplicates,
    "rules": apply_rules,
    "classifier": lambda docs_df: score_documents(
        docs_df, QualityModel((0.0,) * len(FEATURES), 0.0)
    ),
    "urls": lambda pages_df: classify_urls(
        pages_df, pages_df.selectExpr("url", "false AS is_bad")
    ),
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_preserves_passthrough_column_names_order_and_values(spark, operator):
    passthrough = {name: f"my {name}" for name in PASSTHROUGH_COLUMNS}
    docs_df = make_documents_df(
        spark, [(1, make_prose(1, 100)), (2, make_prose(2, 100)), (3, None)]
    ).coalesce(1)
    docs_df = docs_df.withColumns(
        {
            name: F.lit(value)
            for name, value in ({"url": "http://example.net/"} | passthrough).items()
        }
    )
    result_df = operator(docs_df)
    assert result_df.columns[: len(docs_df.columns)] == docs_df.columns
    assert [
        {name: row[name] for name in passthrough} for row in result_df.collect()
    ] == [passthrough] * 3
