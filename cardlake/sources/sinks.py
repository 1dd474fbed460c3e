"""Writing tables so that readers only ever see complete output.

A table written with :func:`replace_table` lives in a folder holding one
sub-folder per run under ``runs/`` and a commit log under ``commits/``.  A
run's data is written first; only when that job has succeeded is a one-row
commit record appended.  Readers (:func:`read_committed`) follow the newest
commit record, so a run stopped at any point -- even in the middle of its
write -- is never visible, a restart needs no cleanup, and each new commit
replaces the earlier output as far as every reader is concerned.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, as named by ``spark.checkpoint.dir``.

    Jobs that keep state or cut lineage write there, never to a
    machine-local temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder inside the shared scratch folder."""
    return f"{shared_folder(spark)}/cardlake-{purpose}-{uuid.uuid4().hex}"


# Folders made by ``saved`` within each open block of ``temporary_tables``.
_temporary: list[list[str]] = []


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Removes, at the end of the block, every table that :func:`saved` has written in it."""
    made: list[str] = []
    _temporary.append(made)
    try:
        yield
    finally:
        _temporary.remove(made)
        for folder in made:
            remove_own_folder(spark, folder)


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the calling code has made itself in this run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh shared folder and return it read back.

    The copy cuts the lineage, survives the loss of any executor, can be
    pruned by column and fixes values that depend on how rows were partitioned.
    """
    folder = new_work_folder(df.sparkSession, purpose)
    for made in _temporary:
        made.append(folder)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


# CSV with a header in which line breaks, quotes, outer white space and microseconds survive.
# Files are compressed: records that may hold line breaks are read one file per task either way.
CSV_OPTIONS = {
    "compression": "gzip",
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def _options(fmt: str) -> dict[str, str]:
    return CSV_OPTIONS if fmt == "csv" else {}


def replace_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new committed version of the table at ``path``.

    Returns the run id.  The data is complete on storage before the commit
    record naming it exists, so readers switch from the old version to the
    new one in one step.
    """
    spark = df.sparkSession
    run_id = f"{datetime.now(timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:12]}"
    writer = df.write.format(fmt).options(**_options(fmt)).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(f"{path}/runs/{run_id}")
    record = spark.createDataFrame([(run_id, fmt)], "run_id string, format string").withColumn(
        "committed_at", F.current_timestamp()
    )
    record.coalesce(1).write.mode("append").parquet(f"{path}/commits")
    return run_id


def latest_run(spark: SparkSession, path: str) -> tuple[str, str]:
    """Run id and format of the newest committed version of a table."""
    commits = spark.read.parquet(f"{path}/commits")
    row = commits.orderBy(F.col("committed_at").desc(), F.col("run_id").desc()).select("run_id", "format").first()
    if row is None:
        raise FileNotFoundError(f"no committed version of the table at {path}")
    return row["run_id"], row["format"]


def read_committed(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read the newest committed version of a table written by :func:`replace_table`.

    CSV files do not tell their column types, so name them by ``schema``;
    without it their columns are text.
    """
    run_id, fmt = latest_run(spark, path)
    reader = spark.read.format(fmt).options(**_options(fmt))
    return (reader.schema(schema) if schema else reader).load(f"{path}/runs/{run_id}")


def write_tables(tables: dict[str, DataFrame], folder: str, fmt: str = "parquet") -> dict[str, str]:
    """Write each named DataFrame as a committed table ``folder/name``."""
    return {name: replace_table(df, f"{folder.rstrip('/')}/{name}", fmt) for name, df in tables.items()}
