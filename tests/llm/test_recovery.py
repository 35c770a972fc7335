"""Tests that results are unchanged when executors and their shuffle files are lost."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

import corpus_pipeline
from movemart.llm.queries import masked_documents


@contextmanager
def losing_shuffle_files(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister each shuffle's map outputs once, as soon as any exist. Yield the affected job IDs."""
    spark_env = spark._jsc.sc().env()
    tracker = spark.sparkContext.statusTracker()
    shuffles = spark_env.mapOutputTracker().shuffleStatuses()
    executor_id = spark_env.executorId()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, shuffles.keySet().mkString(" ").split()))

    excluded_shuffle_ids = get_shuffle_ids()
    job_ids = set()
    stop_event = Event()

    def drop_shuffle_outputs() -> None:
        while not stop_event.wait(0.01):
            for shuffle_id in get_shuffle_ids() - excluded_shuffle_ids:
                shuffle = shuffles.get(shuffle_id)
                if shuffle.isDefined() and shuffle.get().numAvailableMapOutputs():
                    shuffle.get().removeOutputsOnExecutor(executor_id)
                    excluded_shuffle_ids.add(shuffle_id)
                    job_ids.update(tracker.getActiveJobsIds())

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs)
        try:
            yield job_ids
        finally:
            stop_event.set()
        future.result()


def count_retried_stages(spark: SparkSession, job_ids: set[int]) -> int:
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job in filter(None, map(tracker.getJobInfo, job_ids))
        for stage_id in job.stageIds
    }
    return sum(
        stage.currentAttemptId > 0
        for stage in filter(None, map(tracker.getStageInfo, stage_ids))
    )


@pytest.mark.parametrize("job", [masked_documents, corpus_pipeline.run])
def test_results_are_unchanged_after_shuffle_file_loss(
    spark, cluster, sample_data, job
):
    with losing_shuffle_files(cluster) as affected_job_ids:
        actual = job(cluster, sample_data("0.001")).collect()
    assert count_retried_stages(cluster, affected_job_ids) > 0
    expected = job(spark, sample_data("0.001")).collect()
    assert sorted(actual, key=repr) == sorted(expected, key=repr) != []
