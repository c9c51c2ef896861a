"""Operators return the same rows when shuffle outputs are lost mid-job, as happens on executor loss."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from drawsight.llm import queries
from tests.helpers import assert_same_rows, collect_sorted_tuples


@contextmanager
def losing_shuffle_outputs(spark):
    """Report this host's shuffle files as lost to the scheduler once per job. Yields the affected job ids."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = context.env().blockManager().blockManagerId().host()
    affected_jobs = set()
    stop_event = threading.Event()

    def inject_failures():
        while not stop_event.wait(0.005):
            if new_jobs := set(tracker.getActiveJobsIds()) - affected_jobs:
                affected_jobs.update(new_jobs)
                context.dagScheduler().workerRemoved(
                    "worker", host, "removed by the test"
                )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield affected_jobs
        finally:
            stop_event.set()
            future.result()


@pytest.mark.parametrize(
    "query",
    [
        queries.token_file_index,
        queries.embedding_components,
        queries.packed_pieces,
        queries.repeated_passages,
        queries.simhash_components,
        queries.quality_grades,
        queries.language_predictions,
        queries.language_model_scores,
    ],
)
def test_lost_shuffle_outputs_do_not_change_results(spark, small_dir, query):
    expected = collect_sorted_tuples(query(spark, small_dir))
    with losing_shuffle_outputs(spark) as affected_jobs:
        actual = collect_sorted_tuples(query(spark, small_dir))
    tracker = spark.sparkContext.statusTracker()
    stages = [
        tracker.getStageInfo(stage_id)
        for job_id in affected_jobs
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert any(
        stage and stage.currentAttemptId for stage in stages
    ), "no stage had to run again"
    assert_same_rows(actual, expected)
