"""Check that publishing a warehouse uses few tasks regardless of its day partition count. Events are synthetic."""

from datetime import datetime, timedelta
from uuid import uuid4

from adlog.dataset import Dataset
from adlog.plans.publishing import ALL_EVENTS, publish
from adlog.session import LISTING_PARALLELISM_KEY, get_parallelism
from tests.snapshots import make_event, write_snapshot


def test_publish_does_not_launch_one_task_per_day_partition(spark, tmp_path):
    num_days = 40 + 2 * get_parallelism(spark)
    sc = spark.sparkContext
    job_group = uuid4().hex
    rows = [
        make_event(f"e{day}", "u", datetime(2024, 1, 1) + timedelta(days=day))
        for day in range(num_days)
    ]
    dataset = Dataset(spark, write_snapshot(tmp_path / "snapshot", standard_store=rows))
    warehouse = dataset.trial_warehouse()
    warehouse.standard.append(dataset.standard)

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        publish(warehouse)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert spark.table(f"{warehouse.database}.{ALL_EVENTS}").count() == num_days
    assert spark.conf.get(LISTING_PARALLELISM_KEY, None) is None

    tracker = sc.statusTracker()
    stage_ids = [
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        < num_days
    )
