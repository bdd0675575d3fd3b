"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables, and
processes the full output of the previous stage. All but the last preserve their input columns,
regardless of name. Long texts are not truncated, null text is treated as empty, rows are not dropped
for having a null id, and empty input yields empty output. Duplicate rows get no special handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import (
    near_dedup,
    packing,
    quality_classifier,
    quality_rules,
    suffix_array_dedup,
)
from riskloom.llm.bpe import BytePairCodec
from riskloom.llm.inputs import prepare_text_scan, read_features, read_labels
from riskloom.llm.plans import END_OF_DOCUMENT_ID
from riskloom.sources.store import Store
from riskloom.sources.tables import read_as_stored

# Shorter than 50 words of typical prose, so every repeated passage of that length is removed.
REPEAT_WINDOW_BYTES = 250


def _safe_column_names(docs: DataFrame) -> list[str]:
    return [
        name if name in ("doc_id", "text") else f"given_{index}"
        for index, name in enumerate(docs.columns)
    ]


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias passthrough columns so they cannot collide with an operator's output columns."""
    return prepare_text_scan(docs).toDF(*_safe_column_names(docs))


def _restore_columns(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    return result_df.select(*_safe_column_names(docs)).toDF(*docs.columns)


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return _restore_columns(
        quality_rules.apply_rules(_alias_passthrough_columns(docs)).filter("kept"), docs
    )


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by the quality classifier. A score equal to the threshold passes.

    The classifier is trained on the raw corpus because rule filtering leaves too few low-quality examples.
    """
    model = quality_classifier.train(
        read_features(spark, sf_dir), read_labels(spark, sf_dir)
    )
    return _restore_columns(
        quality_classifier.score_documents(
            _alias_passthrough_columns(docs), model
        ).filter("kept"),
        docs,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents match at 80% similarity over five-word shingles. Texts with no words never match and are kept.
    """
    return _restore_columns(
        near_dedup.drop_near_duplicates(_alias_passthrough_columns(docs)), docs
    )


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 250-byte substring, update `n_chars`, and drop documents emptied by the removal.

    Texts with nothing to remove are kept unchanged, even if null or empty.
    """
    input_df = docs.drop("n_chars")
    deduped_df = suffix_array_dedup.remove_repeated_bytes(
        _alias_passthrough_columns(input_df), REPEAT_WINDOW_BYTES
    )
    retained_df = deduped_df.filter("n_removed = 0 OR n_removed < n_bytes")
    cleaned_df = _restore_columns(
        retained_df.withColumn("text", suffix_array_dedup.drop_partial_characters()),
        input_df,
    )
    return cleaned_df.withColumn("n_chars", F.length("text")).to(
        docs.schema.toNullable()
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 2,048-token sequence."""
    chunks_df = packing.pack_documents(
        prepare_text_scan(docs), BytePairCodec(), END_OF_DOCUMENT_ID
    )
    return chunks_df.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_strings),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents`. Each result is written as Parquet, under `output` if given, and read back."""
    store = Store(spark, output)
    docs = read_as_stored(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store.write(name, stage(spark, docs, sf_dir))
    return docs
