"""Test that reports recover from repeated shuffle output loss, simulating executor failures."""

from contextlib import contextmanager
from threading import Event, Thread

from caretally import reports
from tests.builders import settings
from tests.comparison import assert_matches_sql

# Use more partitions than task slots so some tasks have yet to fetch shuffle data when it is lost.
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "20",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def losing_shuffles(spark):
    """Unregister all shuffle output whenever a stage starts, and yield the observed stage IDs."""
    output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    executor_id = spark.sparkContext.getConf().get("spark.executor.id")
    status_tracker = spark.sparkContext.statusTracker()
    stage_ids = set()
    stop_event = Event()

    def drop_shuffle_outputs():
        while not stop_event.wait(0.005):
            if new_stage_ids := set(status_tracker.getActiveStageIds()) - stage_ids:
                stage_ids.update(new_stage_ids)
                output_tracker.removeOutputsOnExecutor(executor_id)

    thread = Thread(target=drop_shuffle_outputs)
    thread.start()
    try:
        yield stage_ids
    finally:
        stop_event.set()
        thread.join()


def test_ids_ranks_and_layout_are_deterministic_across_stage_retries(spark, medium_dir):
    with settings(spark, MANY_PARTITIONS_CONF), losing_shuffles(spark) as stage_ids:
        for name in ("load_star_quarantine", "facility_totals", "fact_layout"):
            report = reports.get_available_reports()[name]
            assert_matches_sql(
                report(spark, medium_dir), reports.get_report_sql(report), medium_dir
            )
    stage_infos = map(spark.sparkContext.statusTracker().getStageInfo, stage_ids)
    assert any(stage.currentAttemptId > 0 for stage in stage_infos if stage)
