"""Query plan size estimates and runtime scan metrics."""

import uuid

from pyspark.sql import DataFrame, Row, SparkSession

from tierlake.session import configured


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from the input file sizes.

    Filters and aggregates do not lower it, and joins multiply it. Like Spark's own broadcast
    planning, it uses compressed file sizes; ``spark.sql.sources.fileCompressionFactor`` adjusts
    for that.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasting is off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within the broadcast threshold."""
    return estimated_bytes(df) <= broadcast_limit(df.sparkSession)


def bytes_to_read(df: DataFrame) -> int:
    """Return the total size of the files that a query scans after partition pruning."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        scan.selectedPartitions().totalFileSize()
        for scan in scans
        if scan.getClass().getSimpleName() == "FileSourceScanExec"
    )


def collect_with_scan_metrics(df: DataFrame) -> tuple[list[Row], int, int]:
    """Collect a small result and return it with the input records and bytes from task metrics."""
    sc = df.sparkSession.sparkContext
    tag = uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        # Vectored reads run on other threads, so their bytes are missing from task metrics.
        with configured(
            df.sparkSession, {"parquet.hadoop.vectored.io.enabled": "false"}
        ):
            result = df.collect()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages = [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]
    return (
        result,
        sum(s.inputRecords() for s in stages),
        sum(s.inputBytes() for s in stages),
    )
