"""Writing report tables and locating the shared output folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

FILE_ROWS = 1_000_000
WRITTEN_SCHEMA = StructType([StructField("report", StringType()), StructField("rows", LongType())])


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh folder of its own; a
    cluster session without one is an error, because a machine-local folder
    would not be visible to the executors.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="replaylab-"))
    return spark.sparkContext.getCheckpointDir()


def new_run_dir(spark: SparkSession, study: str) -> str:
    """A fresh folder for one run's written tables, under the shared folder."""
    return os.path.join(shared_dir(spark), "runs", f"{study}-{uuid.uuid4().hex}")


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write one new table, in files of at most ``FILE_ROWS`` rows."""
    df.write.mode("errorifexists").option("maxRecordsPerFile", FILE_ROWS).format(fmt).save(path)


def write_reports(spark: SparkSession, reports: Mapping[str, DataFrame], out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write each named report as its own new table under ``out_dir`` and list what was written.

    Returns one row per table, ``report`` and ``rows``, counted by reading
    the written table back.
    """
    written = []
    for name, df in reports.items():
        path = os.path.join(out_dir, name)
        write_table(df, path, fmt=fmt)
        written.append((name, spark.read.format(fmt).load(path).count()))
    return spark.createDataFrame(written, WRITTEN_SCHEMA)


def replace_reports(spark: SparkSession, reports: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write reports beside their earlier versions, then switch to all new ones at once.

    Each version has a folder of its own, and the table ``current`` under
    ``out_dir`` says which one ``read_report`` takes. It gets its new rows in a
    single file after everything is written, so a run that fails midway leaves
    the earlier reports readable. Earlier versions are kept. Returns one row
    per table, ``report`` and ``rows``.
    """
    version = uuid.uuid4().hex
    written = write_reports(spark, {os.path.join(name, version): df for name, df in reports.items()}, out_dir)
    named = written.select(F.substring_index("report", "/", 1).alias("report"), "rows", F.col("report").alias("path"))
    named.withColumn("written_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(os.path.join(out_dir, "current"))
    return named.select("report", "rows")


def read_report(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The version of a report that was written last by ``replace_reports``."""
    versions = spark.read.parquet(os.path.join(out_dir, "current")).where(F.col("report") == name)
    newest = versions.agg(F.max_by("path", "written_at").alias("path")).first().path
    if newest is None:
        raise ValueError(f"no report {name} in {out_dir}")
    return spark.read.parquet(os.path.join(out_dir, newest))


def cut_lineage(spark: SparkSession, df: DataFrame, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Materialise a DataFrame as a Parquet table in the shared folder and read it back.

    Used between stages of a long study so that a lost executor recomputes
    from the written table, not from the raw uploads. Filters on the columns
    in ``by`` later read only the files they need.
    """
    path = os.path.join(shared_dir(spark), "stages", f"{name}-{uuid.uuid4().hex}")
    df.write.partitionBy(*by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
