"""Results are unchanged when part of each shuffle's output is lost and recomputed."""

import pytest

from lodgelens.catalog import jobs
from tests.comparing import assert_rows_equal, collect_sorted_rows


def simulate_shuffle_output_loss(spark):
    """Unregister the first map output of every shuffle to simulate executor loss."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    server_id = spark_env.blockManager().shuffleServerId()
    for shuffle_id in tracker.shuffleStatuses().keys().mkString(" ").split():
        status = tracker.shuffleStatuses().get(int(shuffle_id))
        if status.isDefined() and len(status.get().mapStatuses()):
            status.get().removeMapOutput(0, server_id)
    tracker.incrementEpoch()


def count_executed_stages(spark, job_group):
    """Count the stages in a job group that completed at least one task (i.e. were not skipped)."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        tracker.getStageInfo(stage_id) for job in job_infos for stage_id in job.stageIds
    )
    return sum(stage is not None and stage.numCompletedTasks > 0 for stage in stages)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name", ["radius_join", "top_guests_by_bookings", "listing_price_history"]
)
def test_recomputed_tasks_partition_rows_deterministically(spark, awkward_dir, name):
    result = jobs()[name](spark, awkward_dir)
    expected = collect_sorted_rows(result)
    simulate_shuffle_output_loss(spark)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", f"recover {name}")
    try:
        assert_rows_equal(result, expected)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert count_executed_stages(spark, f"recover {name}") > 1
