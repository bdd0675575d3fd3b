"""Tests for building and sampling the prompt corpus. All prompts are synthetic."""

import json
from collections import Counter
from riskloom.plans import inputs, prompt_corpus


def test_samples_are_filtered_training_prompts_with_single_line_previews(
    spark, data_dir
):
    train_rows = (
        inputs.kept_prompts(spark, data_dir).filter("split = 'train'").collect()
    )
    population = {
        (row.source, row.prompt_id, row.label, row.text[:150].replace("\n", " "))
        for row in train_rows
    }
    samples = set(prompt_corpus.prompt_label_samples(spark, data_dir).collect())
    assert samples <= population
    assert list(Counter(row.label for row in samples).values()) == [3, 3, 3]
