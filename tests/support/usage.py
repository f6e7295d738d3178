"""Helpers for checking resource usage: Arrow batch sizes and shuffle writes."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


@contextmanager
def batches_of_at_most(n_bytes: int) -> Iterator[None]:
    """Make HTML-parsing Arrow UDFs created in the block fail on batches larger than ``n_bytes``."""
    arrow_udf = F.arrow_udf

    def make_size_checked_udf(func: Callable, return_type: object) -> Callable:
        def check_batch_size(batch: pa.Array) -> pa.Array:
            assert batch.nbytes <= n_bytes, f"a batch of {batch.nbytes} bytes"
            return batch

        def wrapper(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return func(map(check_batch_size, batches))

        return arrow_udf(wrapper, return_type)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(F, "arrow_udf", make_size_checked_udf)
        yield


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle bytes written by its Spark jobs."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in stage_ids
    )
