"""Tests for tree training on data spanning multiple blocks. Most reduce the block size to run quickly."""

from pathlib import Path

import numpy as np
import pytest
from riskloom.jobs import fraud
from riskloom.operators import model_table
from riskloom.sources.scratch import Revised


def test_revised_rdd_truncates_lineage_and_cleans_up_checkpoints_and_cache(spark):
    versions = []
    with Revised(spark, spark.sparkContext.parallelize([0, 100], 2)) as state:
        for step in range(23):
            assert state.current.collect() == [step, 100 + step]
            versions.append(state.current)
            state.revise(lambda x: x + 1)
        checkpoint_dirs = [
            Path(rdd.getCheckpointFile().removeprefix("file:"))
            for rdd in versions
            if rdd.isCheckpointed()
        ]
        assert [path.exists() for path in checkpoint_dirs] == [False, True]
        assert sum(rdd.is_cached for rdd in versions) == 1
    assert not checkpoint_dirs[1].exists() and not any(
        rdd.is_cached for rdd in versions
    )
