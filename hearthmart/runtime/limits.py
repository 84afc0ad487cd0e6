"""Size limits for broadcasts and tasks. Operators compare measured row counts and byte sizes against them."""

from math import ceil

from pyspark.sql import DataFrame

BROADCAST_LIMIT_SETTING = "spark.hearthmart.broadcastBytes"
TASK_LIMIT_SETTING = "spark.hearthmart.taskRows"

# Tasks smaller than this fraction of the task limit are not worth the scheduling overhead.
_MIN_TASK_FRACTION = 0.05


def broadcast_limit(df: DataFrame) -> int:
    """Return the session's maximum in-memory size of a broadcast, in bytes."""
    return int(df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(64 * 1024 * 1024)))


def task_limit(df: DataFrame) -> int:
    """Return the session's maximum number of rows that a single task may hold at once."""
    return int(df.sparkSession.conf.get(TASK_LIMIT_SETTING, "500000"))


def task_count(df: DataFrame, row_count: int) -> int:
    """Return enough tasks to keep ``row_count`` rows within the task limit, or more if cores would be idle."""
    required_tasks = row_count / task_limit(df)
    return max(
        1,
        ceil(required_tasks),
        min(
            int(required_tasks / _MIN_TASK_FRACTION),
            df.sparkSession.sparkContext.defaultParallelism,
        ),
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
