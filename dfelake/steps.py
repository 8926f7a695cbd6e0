"""Steps of a job that can be stopped at any time and started again.

Each step writes its result to a folder of its own. A job that is started
again reads the results it finds and goes on with the first step that has
none, so a step may depend on everything before it being as it was.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Groups in which replies are stored. More requests make larger groups, not more of them, as
#: each group may make the service go through all that it has.
MOST_GROUPS = 32


def _path(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    found, files = _path(spark, path)
    return files.exists(found)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``, in order; none if it does not exist."""
    found, files = _path(spark, path)
    return sorted(s.getPath().getName() for s in files.listStatus(found) if s.isDirectory()) if files.exists(found) else []


def finished(spark: SparkSession, path: str) -> bool:
    """Whether a step's result lies complete at ``path``."""
    return exists(spark, f"{path}/_SUCCESS")


def once(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The rows of ``make()``, written to ``path`` unless an earlier start of the job has done so."""
    if not finished(spark, path):
        make().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def replies_once(
    requests: DataFrame, key: str, ask: Callable[[DataFrame], DataFrame], path: str, at_once: int
) -> DataFrame:
    """Ask an outside service, storing each group of replies as it arrives.

    A group holds about ``at_once`` requests, or more where they would make
    over ``MOST_GROUPS`` groups; ``ask`` limits how many are sent at the same
    time. ``requests`` must be stored rows, the same at every start. After a
    stop only groups without stored replies are asked again.
    """
    spark = requests.sparkSession
    groups = min(MOST_GROUPS, max(1, -(-requests.count() // at_once)))
    for group in range(groups):
        of_group = requests.where(F.pmod(F.xxhash64(key), F.lit(groups)) == group)
        once(spark, f"{path}/group={group}", lambda rows=of_group: ask(rows))
    return spark.read.parquet(path).drop("group")
