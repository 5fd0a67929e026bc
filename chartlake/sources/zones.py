"""Stored zones: raw documents, bronze and silver, partitioned by snapshot key.

Every write uses dynamic partition overwrite, so a rerun replaces exactly the
snapshot keys it carries rows for and leaves every other day and region alone.
Bronze and silver keep one marked row for an empty chart, so one write replaces
full and empty charts alike.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake import schemas, session


def key_path(root: str, process_date: str, region: str) -> str:
    return os.path.join(root, f"process_date={process_date}", f"region={region}")


def write_partitioned(df: DataFrame, root: str, fmt: str = "parquet", cluster: bool = True) -> None:
    """Write ``df`` under ``root`` partitioned by snapshot key, replacing only its keys.

    With ``cluster`` rows are first shuffled by key so each key lands in one
    file.  Rows exploded from raw documents already sit with their document
    (one snapshot per row, one task), so the ingest writes them unshuffled.
    """
    if cluster:
        df = df.repartition(*schemas.KEY)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*schemas.KEY)
        .format(fmt)
        .save(root)
    )


def clear_keys(spark: SparkSession, root: str, ddl: str, keys: Iterable[tuple[str, str]]) -> None:
    """Replace the partitions of ``keys`` under ``root`` with an empty file.

    Used for snapshot keys whose new chart is empty: dynamic overwrite would
    otherwise leave their old rows in place.
    """
    data_ddl = ", ".join(
        f for f in (p.strip() for p in ddl.split(",")) if f.split()[0] not in schemas.KEY
    )
    empty = spark.createDataFrame([], data_ddl)
    for process_date, region in keys:
        empty.write.mode("overwrite").parquet(key_path(root, process_date, region))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_partitioned(spark: SparkSession, root: str, ddl: str) -> DataFrame:
    """Read a zone with its declared schema (key columns stay strings)."""
    return spark.read.schema(ddl).option("basePath", root).parquet(root)


def read_keys(spark: SparkSession, root: str, ddl: str, keys: list[tuple[str, str]]) -> DataFrame:
    """Read only the leaf partitions of ``keys``.

    Only those directories are listed, so a daily run over a zone with years
    of history never lists the whole table.
    """
    if not keys:
        return spark.createDataFrame([], ddl)
    paths = [key_path(root, d, r) for d, r in sorted(set(keys))]
    return spark.read.schema(ddl).option("basePath", root).parquet(*paths)


def restrict_to_keys(df: DataFrame, keys: list[tuple[str, str]]) -> DataFrame:
    """Keep rows of the given snapshot keys.

    The date and region lists become partition filters, so only the touched
    partitions are listed and scanned; the exact pairs are then matched.
    """
    if not keys:
        return df.where(F.lit(False))
    dates = sorted({d for d, _ in keys})
    regions = sorted({r for _, r in keys})
    cond = F.col("process_date").isin(dates) & F.col("region").isin(regions)
    pairs = F.lit(False)
    by_date: dict[str, list[str]] = {}
    for d, r in keys:
        by_date.setdefault(d, []).append(r)
    for d, rs in by_date.items():
        pairs = pairs | ((F.col("process_date") == d) & F.col("region").isin(sorted(rs)))
    return df.where(cond & pairs)


def write_raw_documents(docs: DataFrame, root: str) -> None:
    """Write one UTF-8 JSON document per snapshot key (non-ASCII left unescaped).

    ``docs`` has ``process_date, region, document`` (the JSON text).  Each key
    has exactly one row, so each leaf partition holds a single document and
    no shuffle is needed.
    """
    (
        docs.select("document", *schemas.KEY)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*schemas.KEY)
        .text(root)
    )


def read_raw_documents(spark: SparkSession, root: str) -> DataFrame:
    """Raw documents written by :func:`write_raw_documents`, shaped like landed files.

    Columns ``file_path, content, size_bytes, modified_at, process_date, region``;
    each file is read whole.
    """
    df = (
        spark.read.schema("value STRING, process_date STRING, region STRING")
        .option("basePath", root)
        .text(root, wholetext=True)
    )
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("value").alias("content"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        "process_date",
        "region",
    )


def read_landed_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw chart files in the downloader's own layout ``{root}/{REGION}/{date}.json``.

    Each file becomes one row shaped like ``snapshot_files``; globs select the
    snapshots to read (for example ``root/US/2024-01-15.json``).
    """
    df = spark.read.text(paths, wholetext=True)
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("value").alias("content"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )


# ------------------------------------------------------------ logs of checks


def append_checks(df: DataFrame, root: str) -> None:
    """Add the outcomes of one run's checks to the log under ``root``."""
    df.withColumn("checked_at", F.current_timestamp()).write.mode("append").parquet(root)


def latest_checks(spark: SparkSession, root: str, subject: str) -> DataFrame:
    """The last outcome of everything ever checked, one row for each value of ``subject``."""
    log = spark.read.parquet(root)
    last = log.groupBy(subject).agg(F.max_by(F.struct(*log.columns), "checked_at").alias("last"))
    return last.select("last.*").drop("checked_at")


# ----------------------------------------------------- upserts by partition


def frozen(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it back.

    Cuts lineage in one job: used where a store is rewritten from its own
    rows, so the result no longer reads the store it replaces.  The folder is
    new for each call and lives on the cluster's shared checkpoint storage.  A
    caller that names a new ``path`` there can delete it once it is used.
    """
    spark = df.sparkSession
    path = path or session.scratch_root(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def delete_staged(spark: SparkSession, path: str) -> None:
    """Delete a staged table that this run wrote and no longer needs."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def cached(df: DataFrame) -> DataFrame:
    """Cache a small intermediate that several steps of a job reuse."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def read_partitions(spark: SparkSession, root: str, ddl: str, column: str, values: list[str]) -> DataFrame:
    """Rows of the given partitions (``column=value`` directories) that exist under ``root``."""
    paths = [os.path.join(root, f"{column}={v}") for v in sorted(set(values))]
    paths = [p for p in paths if path_exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], ddl)
    return spark.read.schema(ddl).option("basePath", root).parquet(*paths)


def overwrite_partitions(df: DataFrame, root: str, *columns: str) -> None:
    """Replace the partitions of ``df`` under ``root`` (dynamic overwrite on ``columns``)."""
    (
        df.repartition(*columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(root)
    )


def replace_partitions(
    spark: SparkSession, df: DataFrame, root: str, column: str, values: list[str], ddl: str
) -> None:
    """Make partitions ``column=value`` for ``values`` hold exactly the rows of ``df``.

    ``df`` must not read ``root`` any more (see :func:`frozen`); partitions
    that end up without rows are overwritten with an empty file.
    """
    present = {str(r[0]) for r in df.select(column).distinct().collect()}
    if present:
        overwrite_partitions(df, root, column)
    data_ddl = ", ".join(f for f in (p.strip() for p in ddl.split(",")) if f.split()[0] != column)
    for value in sorted(set(values) - present):
        path = os.path.join(root, f"{column}={value}")
        if path_exists(spark, path):
            spark.createDataFrame([], data_ddl).write.mode("overwrite").parquet(path)
