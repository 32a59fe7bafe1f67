"""DataFrame size estimates that don't require running a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmart.session import shuffle_partitions

# Below this size, a single task finishes faster than a job to plan the partitioning would.
TINY_BYTES = 512 * 1024


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by `rows.explain("cost")`.

    Stored tables are sized from their files. Estimates for filters, joins and aggregations are
    pessimistic, so materialize those results first if they may be small.
    """
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_tiny(rows: DataFrame) -> bool:
    return estimated_bytes(rows) < TINY_BYTES


def choose_task_count(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, reduced if needed to avoid tiny partitions."""
    return min(
        shuffle_partitions(rows.sparkSession), 1 + estimated_bytes(rows) // TINY_BYTES
    )


def fits_in_memory(rows: DataFrame, num_tasks: int = 1) -> bool:
    """Whether `rows`, dealt over `tasks`, stay within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold * num_tasks
