"""The daily refinement jobs: raw chart files to bronze and silver zones.

The flagship job reads landed raw chart documents, stores every item in a
bronze zone (all fields kept, plus chart position and snapshot key), and
stores the flat, typed silver table refined from the same bronze rows.  Both zones are
partitioned by ``(process_date, region)``; a rerun replaces exactly the
snapshot keys it read, and a key whose new chart is empty loses its old rows.

Plan shape: the JSON text is parsed once per file (no schema inference);
the parsed charts are cached for the few small actions of the job (damaged
file report, key list, bronze write, silver write).  Parsing, exploding and
refining fuse into one stage with no shuffle: a snapshot is one row, so its
items already sit in one task when the partitioned writers run.
``bronze_to_silver`` instead reads only the stored bronze partitions of the
requested keys (listing just those directories) and prunes the ``item``
VARIANT column.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake import schemas, session
from chartlake.operators import snapshots as snap
from chartlake.sources import tables, zones


@dataclass(frozen=True)
class Lake:
    """Locations of the stored zones under one lake root."""

    root: str

    @property
    def raw(self) -> str:
        return os.path.join(self.root, "raw")

    @property
    def bronze(self) -> str:
        return os.path.join(self.root, "bronze")

    @property
    def silver(self) -> str:
        return os.path.join(self.root, "silver")

    @property
    def damaged(self) -> str:
        return os.path.join(self.root, "quarantine", "damaged_files")

    @property
    def rejected_rows(self) -> str:
        return os.path.join(self.root, "quarantine", "silver_rows")

    @property
    def typed_bronze(self) -> str:
        return os.path.join(self.root, "typed_bronze")

    @property
    def gold(self) -> str:
        return os.path.join(self.root, "gold")

    @property
    def rejected_fetches(self) -> str:
        return os.path.join(self.root, "quarantine", "fetches")


@dataclass
class StoredSnapshots:
    """Outcome of storing bronze: the keys stored, the keys with any readable file, and the damaged files known so far."""

    keys: list[tuple[str, str]]
    readable: list[tuple[str, str]]
    damaged: DataFrame


def parse_for_ingest(files: DataFrame) -> DataFrame:
    """Parsed charts with only what the ingest needs (the whole-document VARIANT is dropped)."""
    parsed = snap.parse_snapshot_files(files)
    return parsed.select(
        "file_path", "size_bytes", "root", "region", "process_date",
        "content_length", "readable", "items", "n_items",
    )


def _store(
    spark: SparkSession,
    files: DataFrame,
    lake: Lake,
    strict: bool,
    with_silver: bool,
    required: list[tuple[str, str]] | None = None,
) -> StoredSnapshots:
    """Parse raw files once; store bronze (and silver) of every usable snapshot key.

    The parsed charts are cached for the job's few actions: the damaged-file
    report, the list of keys read, the bronze write and the silver write.
    When ``required`` keys lack a readable file, the job fails before writing
    any snapshot and names them.  A readable file without ``items`` adds no rows
    and replaces none.
    """
    parsed = parse_for_ingest(files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        zones.append_checks(snap.file_checks(parsed), lake.damaged)
        charts = parsed.where("readable").groupBy(*schemas.KEY).agg(F.count("items").alias("usable")).collect()
        readable = sorted((r["process_date"], r["region"]) for r in charts)
        keys = sorted((r["process_date"], r["region"]) for r in charts if r["usable"])
        absent = sorted(set(required or []) - set(readable))
        if absent:
            names = ", ".join(f"{r}/{d}" for d, r in absent)
            raise FileNotFoundError(f"no readable raw snapshot for: {names}")
        if keys:
            bronze = snap.explode_items(parsed, keep_empty_markers=True)
            zones.write_partitioned(bronze, lake.bronze, cluster=False)
            if with_silver:
                zones.write_partitioned(snap.silver_to_store(bronze, strict=strict), lake.silver, cluster=False)
    finally:
        parsed.unpersist()
    return StoredSnapshots(keys, readable, known_damage(spark, lake))


def known_damage(spark: SparkSession, lake: Lake) -> DataFrame:
    """Damaged files over all runs: a file stays listed until a later run finds it mended."""
    return zones.latest_checks(spark, lake.damaged, "file_path").where(F.col("reason").isNotNull())


def store_snapshots(spark: SparkSession, files: DataFrame, lake: Lake) -> StoredSnapshots:
    """Parse raw files once and store their items in the bronze and silver zones."""
    return _store(spark, files, lake, strict=False, with_silver=True)


def store_bronze(spark: SparkSession, files: DataFrame, lake: Lake) -> StoredSnapshots:
    """Parse raw files once and store their items in the bronze zone.

    Damaged files (empty, invalid, or without an ``items`` array) are written
    to the quarantine report and never treated as empty charts.
    """
    return _store(spark, files, lake, strict=False, with_silver=False)


def read_bronze(spark: SparkSession, lake: Lake, keys: list[tuple[str, str]] | None = None) -> DataFrame:
    if keys is None:
        return zones.read_partitioned(spark, lake.bronze, schemas.BRONZE_DDL)
    return zones.read_keys(spark, lake.bronze, schemas.BRONZE_DDL, keys)


def read_silver(spark: SparkSession, lake: Lake, keys: list[tuple[str, str]] | None = None) -> DataFrame:
    if keys is None:
        stored = zones.read_partitioned(spark, lake.silver, schemas.STORED_SILVER_DDL)
    else:
        stored = zones.read_keys(spark, lake.silver, schemas.STORED_SILVER_DDL, keys)
    return stored.where("empty_chart IS NULL").select(*schemas.SILVER_COLUMNS)


def raw_to_bronze(spark: SparkSession, files: DataFrame, lake: Lake) -> DataFrame:
    """Explode readable raw chart files into the bronze zone; return the stored rows."""
    stored = store_bronze(spark, files, lake)
    if not stored.keys:
        return spark.createDataFrame([], ", ".join(_bronze_view_ddl()))
    return snap.bronze_view(read_bronze(spark, lake, stored.keys))


def _bronze_view_ddl() -> list[str]:
    types = {"item_pos": "INT"}
    return [f"{c} {types.get(c, 'STRING')}" for c in schemas.BRONZE_COLUMNS]


def raw_to_silver(spark: SparkSession, files: DataFrame, lake: Lake, strict: bool = False) -> DataFrame:
    """Flagship daily job: raw chart files to bronze and silver; returns the stored silver rows.

    Both zones are written from the same cached parse (one pass over the
    JSON); the returned rows are read back from the silver partitions of the
    keys just refreshed.
    """
    stored = _store(spark, files, lake, strict=strict, with_silver=True)
    if not stored.keys:
        return spark.createDataFrame([], schemas.SILVER_DDL)
    return read_silver(spark, lake, stored.keys)


def bronze_to_silver(spark: SparkSession, lake: Lake, keys: list[tuple[str, str]] | None = None) -> DataFrame:
    """Refine an already stored bronze zone into silver (all keys, or the given ones).

    Only stored bronze is read, never raw.  Returns the stored silver rows of those keys.
    """
    if keys is None or keys:
        zones.write_partitioned(snap.silver_to_store(read_bronze(spark, lake, keys)), lake.silver)
    return read_silver(spark, lake, keys)


def rerun_snapshot_days(
    spark: SparkSession,
    files: DataFrame,
    lake: Lake,
    dates: list[str] | None = None,
    regions: list[str] | None = None,
    keys: list[tuple[str, str]] | None = None,
) -> DataFrame:
    """Rerun refinement for chosen snapshots, replacing only those in bronze and silver.

    Either ``dates`` x ``regions`` (regions default to the default region) or an
    explicit list of ``keys``.  Files are selected by path before any JSON is
    parsed.  A requested key without a readable file is an error naming it.
    Without any request, every snapshot that has a readable file is rerun.
    """
    if keys is None and dates is None and regions is None:
        return raw_to_silver(spark, files, lake)
    if keys is None:
        regions = regions or [schemas.DEFAULT_REGION]
        keys = sorted({(d, r) for d in (dates or []) for r in regions})
    wanted = sorted(set(keys))
    # the request is a list held by the caller, so broadcasting it is bounded
    key_df = F.broadcast(spark.createDataFrame(wanted, "process_date STRING, region STRING"))
    path_key = [
        F.regexp_extract("file_path", snap.C.SNAPSHOT_PATH_PATTERN, 3).alias("process_date"),
        F.regexp_extract("file_path", snap.C.SNAPSHOT_PATH_PATTERN, 2).alias("region"),
    ]
    selected = (
        files.select("*", *path_key)
        .join(key_df, schemas.KEY, "left_semi")
        .drop(*schemas.KEY)
    )
    stored = _store(spark, selected, lake, strict=False, with_silver=True, required=wanted)
    return read_silver(spark, lake, stored.keys)


def silver_history_merge(spark: SparkSession, history: DataFrame, files: DataFrame, lake: Lake) -> DataFrame:
    """Upsert freshly refined snapshots into the stored silver history.

    ``history`` is first stored as the lake's silver zone (partitioned by
    snapshot key); refining ``files`` then replaces whole snapshot keys in
    place, including keys whose new chart is empty, and keeps every other
    row as it was.  Running it again gives the same table.
    """
    zones.write_partitioned(history.select(*schemas.SILVER_COLUMNS), lake.silver)
    _store(spark, files, lake, strict=False, with_silver=True)
    return read_silver(spark, lake)


# ---------------------------------------------------------------- table runners


def run_lake(spark: SparkSession, purpose: str) -> Lake:
    """A fresh lake for one run of a job, under the session's shared checkpoint folder."""
    session.prepare(spark)
    return Lake(session.scratch_root(spark, purpose))


def run_raw_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """raw_to_silver over the ``snapshot_files`` table of ``tables_dir``."""
    return raw_to_silver(spark, tables.snapshot_files(spark, tables_dir), run_lake(spark, "raw-to-silver"))


def run_raw_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_to_bronze(spark, tables.snapshot_files(spark, tables_dir), run_lake(spark, "raw-to-bronze"))


def run_bronze_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store bronze from ``snapshot_files``, then refine only the stored bronze."""
    lake = run_lake(spark, "bronze-to-silver")
    stored = store_bronze(spark, tables.snapshot_files(spark, tables_dir), lake)
    return bronze_to_silver(spark, lake, stored.keys)


def run_rerun_snapshot_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rerun refinement for every snapshot key that has a readable raw file."""
    return rerun_snapshot_days(spark, tables.snapshot_files(spark, tables_dir), run_lake(spark, "rerun"))


def run_silver_history_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_history_merge(
        spark,
        tables.video_history(spark, tables_dir),
        tables.snapshot_files(spark, tables_dir),
        run_lake(spark, "history-merge"),
    )
