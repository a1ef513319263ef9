"""Getting executors ready for this library's Python code over texts."""

from __future__ import annotations

import shutil
import tempfile
from functools import lru_cache
from pathlib import Path

from pyspark.sql import SparkSession

import replaylab

BATCH_SETTING, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 2_000


@lru_cache(maxsize=1)
def _archive() -> tuple[tempfile.TemporaryDirectory, str]:
    """A zip file of the package; the folder around it goes when the program ends."""
    folder = tempfile.TemporaryDirectory(prefix="replaylab-package-")
    package = Path(replaylab.__file__).parent
    return folder, shutil.make_archive(f"{folder.name}/replaylab", "zip", package.parent, package.name)


@lru_cache(maxsize=8)
def _send(application: str, spark: SparkSession) -> None:
    spark.sparkContext.addPyFile(_archive()[1])


def ship_library(spark: SparkSession) -> None:
    """Send the package to the executors, once per application, so that their Python finds it.

    Texts are long, so unless the session says otherwise they travel to
    Python in smaller batches than Spark's usual 10,000 rows, which bounds
    the memory of both sides.
    """
    if spark.conf.get(BATCH_SETTING) == "10000":
        spark.conf.set(BATCH_SETTING, str(BATCH_ROWS))
    _send(spark.sparkContext.applicationId, spark)
