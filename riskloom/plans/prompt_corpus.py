"""Cleaning, profiling and term weighting for the labelled prompt corpus."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs.prompts import build_corpus
from riskloom.operators import corpus, terms
from riskloom.plans.inputs import kept_prompts, read_prompts
from riskloom.sources.store import Store


def build_prompt_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine both prompt datasets, remove empty, conflicting, duplicate and leaked prompts, and audit each row."""
    return build_corpus(read_prompts(spark, data_dir), Store(spark, output_dir))


def prompt_corpus_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the prompts that the corpus build would drop, by reason, without writing any output."""
    return corpus.corpus_report(corpus.audit_prompts(read_prompts(spark, data_dir)))


def prompt_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the retained prompts by split, source and label, with totals."""
    return corpus.prompt_crosstab(kept_prompts(spark, data_dir))


def prompt_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether prompt length or language leaks the label within each source."""
    return corpus.prompt_profile(kept_prompts(spark, data_dir))


def prompt_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each label's prompt lengths on a logarithmic scale."""
    return corpus.prompt_length_histogram(kept_prompts(spark, data_dir))


def prompt_label_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three training prompts per label for manual inspection."""
    return corpus.prompt_label_samples(kept_prompts(spark, data_dir))


def word_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for each prompt's word unigrams and bigrams."""
    return terms.term_weights(kept_prompts(spark, data_dir), "word")


def char_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for each prompt's character n-grams within word boundaries."""
    return terms.term_weights(kept_prompts(spark, data_dir), "char")
