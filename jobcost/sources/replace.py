"""Written tables that a rerun replaces at their own path.

A run writes the new table into a staging folder beside the path and moves it there once the
write has succeeded, so any reader finds one plain table at the path, and a failed run leaves the
previous one untouched. A table that was there before is moved aside, not deleted: it stays beside
the new one as ``_replaced-<name>-<time>``, which Spark skips when it reads the parent folder, and
can be removed once no reader needs it.

On file systems where moving a folder takes two steps, a reader may find no table for a moment.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    fs, p = _file_system(spark, path)
    return fs.exists(p)


def _move(fs, source, target) -> None:
    if not fs.rename(source, target):
        raise OSError(f"could not move {source} to {target}")


def replace_table(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Puts the table that ``write(folder)`` writes at ``path``, in place of an earlier one."""
    fs, target = _file_system(spark, path)
    beside, name, now = target.getParent(), target.getName(), time.time_ns()
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    staged = new_path(beside, f"_staged-{name}-{now}")
    try:
        write(staged.toString())
        aside = new_path(beside, f"_replaced-{name}-{now}") if fs.exists(target) else None
        if aside:
            _move(fs, target, aside)
        try:
            _move(fs, staged, target)
        except Exception:
            if aside:
                _move(fs, aside, target)
            raise
    except Exception:
        fs.delete(staged, True)    # made by this call
        raise
