"""Typed bronze: chart items as one nested column whose fields are inferred from all raw files together.

The default bronze keeps each item as a VARIANT, which never needs a schema.  This optional layout gives every field
that any item of any file holds a typed column of its own, so that plain Parquet readers can use it.  The schema is
an aggregate over all items, so a field found on one day only is a column on all days.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartlake import schemas
from chartlake.operators import snapshots as snap
from chartlake.plans import ingest
from chartlake.sources import tables

INVENTORY = "field_path STRING, data_type STRING, filled BIGINT"


def stored_type(found: T.DataType) -> T.DataType | None:
    """The column type for what was found in JSON; None for an object that never holds a field.

    Whole numbers within 64 bits are BIGINT, numbers of any other sort make the column DOUBLE, and fields of
    different kinds, or without any value, are text.
    """
    if isinstance(found, T.StructType):
        fields = [T.StructField(f.name, kind) for f in found.fields if (kind := stored_type(f.dataType)) is not None]
        return T.StructType(fields) if fields else None
    if isinstance(found, T.ArrayType):
        return T.ArrayType(stored_type(found.elementType) or T.StringType())
    if isinstance(found, (T.BooleanType, T.LongType)):
        return found
    return T.DoubleType() if isinstance(found, (T.DecimalType, T.DoubleType, T.FloatType)) else T.StringType()


def as_ddl(kind: T.DataType) -> str:
    """The type as DDL text that quotes field names."""
    if isinstance(kind, T.StructType):
        return "STRUCT<" + ", ".join(f"`{f.name.replace('`', '``')}`: {as_ddl(f.dataType)}" for f in kind.fields) + ">"
    return f"ARRAY<{as_ddl(kind.elementType)}>" if isinstance(kind, T.ArrayType) else kind.simpleString()


def inferred_type(items: DataFrame) -> T.StructType:
    """The nested type that holds every field of every object in the VARIANT column ``item``."""
    objects = items.where(F.schema_of_variant("item").startswith("OBJECT"))
    found = objects.agg(F.schema_of_variant_agg("item")).first()[0]
    kind = stored_type(T.DataType.fromDDL(found.replace("OBJECT<", "STRUCT<"))) if found.startswith("OBJECT") else None
    return kind or T.StructType([])


def leaves(kind: T.StructType, path: tuple[str, ...] = ()) -> Iterator[tuple[tuple[str, ...], str]]:
    """Path and type name of every field that is not an object."""
    for field in kind.fields:
        if isinstance(field.dataType, T.StructType):
            yield from leaves(field.dataType, (*path, field.name))
        else:
            yield (*path, field.name), "ARRAY" if isinstance(field.dataType, T.ArrayType) else field.dataType.simpleString().upper()


def store_typed_bronze(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Store every item of the readable files under ``root`` and report the stored fields: type and number of values.

    The table has the typed column ``item`` and is partitioned by snapshot key.  Items that are not objects have a null
    ``item``.  The whole table is written anew, as a new field changes its schema.  Field names are case-sensitive.
    """
    items = snap.explode_items(snap.parse_snapshot_files(files)).select("item", *schemas.KEY).persist(StorageLevel.MEMORY_AND_DISK)
    was = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        kind = inferred_type(items)
        if not kind.fields:
            return spark.createDataFrame([], INVENTORY)
        typed = items.select(F.try_variant_get("item", "$", as_ddl(kind)).alias("item"), *schemas.KEY)
        typed.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*schemas.KEY).parquet(root)
        stored = spark.read.parquet(root)
        fields = list(leaves(stored.schema["item"].dataType))
        column = lambda path: F.col(".".join(f"`{name.replace('`', '``')}`" for name in ("item", *path)))
        filled = stored.agg(*(F.count(column(path)).alias(str(k)) for k, (path, _) in enumerate(fields))).first()
    finally:
        spark.conf.set("spark.sql.caseSensitive", was)
        items.unpersist()
    return spark.createDataFrame([(".".join(path), name, n) for (path, name), n in zip(fields, filled)], INVENTORY)


def run_typed_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed bronze of all raw files, with the schema that was stored."""
    lake = ingest.run_lake(spark, "typed-bronze")
    return store_typed_bronze(spark, tables.snapshot_files(spark, tables_dir), lake.typed_bronze)
