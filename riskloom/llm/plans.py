"""Predefined corpus jobs. Each applies one operator to a whole table and reports hashes in place of long texts."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import literal, literal_list
from riskloom.llm import bpe, near_dedup, packing, quality_classifier, quality_rules
from riskloom.llm.inputs import read_columns, read_features, read_labels, read_texts
from riskloom.llm.minhash import MinHash
from riskloom.llm.substring_dedup import remove_repeated_passages
from riskloom.llm.suffix_array_dedup import remove_repeated_bytes
from riskloom.llm.url_filter import UrlRule, classify_urls

END_OF_DOCUMENT_ID = 1
HELD_OUT = "crc32(string(doc_id)) % 3 = 1"
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
# Matches non-content HTML: scripts, styles, navigation, comments, tags and character references.
_MARKUP = r"(?is)<(script|style|nav)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&(?!amp;)#?\w+;"


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing every 35-word window that occurs more than once in the corpus."""
    deduplicated = remove_repeated_passages(read_texts(spark, data_dir))
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing every 400-byte substring that occurs more than once in the corpus."""
    return remove_repeated_bytes(read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word, symbol and repetition counts, and the quality rules it fails."""
    base_rules = literal_list(rule.name for rule in quality_rules.BASE_RULES)
    return quality_rules.apply_rules(read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"counts.{name}"
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
        ),
        f"arrays_overlap(failed_rules, array({base_rules})) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def quality_score_report(
    spark: SparkSession, data_dir: str, max_pairs: int = quality_classifier.MAX_PAIRS
) -> DataFrame:
    """Train the quality classifier and score each document. A third of the labels are held out for evaluation."""
    features_df = read_features(spark, data_dir)
    labels = read_labels(spark, data_dir).filter(f"NOT {HELD_OUT}")
    model = quality_classifier.train(features_df, labels, max_pairs=max_pairs)
    scored = quality_classifier.with_scores(features_df, model)
    return scored.selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", "score", "int(kept) AS predicted"
    )


def tokenisation_report(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Report each document's token count, with hashes of its token ids and decoded text."""
    codec = bpe.BytePairCodec(tokenizer)
    return bpe.decode_documents(
        bpe.encode_documents(read_texts(spark, data_dir), codec), codec
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded_text, 256) AS decoded_sha256",
    )


def near_duplicate_report(
    spark: SparkSession, data_dir: str, percent: int = 85
) -> DataFrame:
    """Per document, its group of near duplicates, and whether it is the one to keep."""
    return near_dedup.near_duplicate_groups(
        read_texts(spark, data_dir), MinHash(percent)
    )


def packing_report(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Report each document chunk's position in a 2,048-token training sequence and a checksum of its token ids."""
    docs = read_texts(spark, data_dir)
    codec = bpe.BytePairCodec(tokenizer)
    return packing.pack_documents(
        docs, codec, END_OF_DOCUMENT_ID, payload="crc32(ids) AS ids_crc32"
    )


def url_verdict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed. A page counts against its host if its text fails the quality rules."""
    pages = read_columns(spark, data_dir, "pages", "page_id", "url", "html")
    page_text = f"replace(regexp_replace(html, {literal(_MARKUP)}, ' '), '&amp;', '&')"
    fetched = pages.filter("html IS NOT NULL")
    quality_flags = fetched.selectExpr(
        "url", f"NOT {quality_rules.compile_rules(page_text)}.kept AS is_bad"
    )
    classified = classify_urls(pages.drop("html"), quality_flags, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_share", "bad_share_bound"
    )
