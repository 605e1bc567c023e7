"""The stored feature table: Parquet partitioned by Year, and a keyed variant.

Jobs that share the feature table write it once and read it back; reading
one year then touches only that year's partition (a partition filter, not a
row filter).  The keyed variant is partitioned by delivered file and merged
file by file, so a re-delivered file replaces its earlier rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punctual.schema import FEATURE_COLUMNS, FEATURE_SCHEMA

LINE_COLUMNS = ["source_file", "line_no"]

# Two tables may hold delivered files of the same name.
FILE_COLUMNS = ["table", "source_file"]

# The stored table keeps each row's delivered line after the feature columns.
STORED_FEATURE_SCHEMA = T.StructType(
    list(FEATURE_SCHEMA.fields)
    + [T.StructField("source_file", T.StringType(), True), T.StructField("line_no", T.LongType(), True)]
)

KEYED_FEATURE_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType(), True)]
    + [f for f in FEATURE_SCHEMA.fields]
    + [T.StructField(c, T.StringType(), True) for c in FILE_COLUMNS]
)


def storage_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's checkpoint directory.

    Read from ``spark.checkpoint.dir`` or the SparkContext's checkpoint
    directory; a cluster names a shared file system there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("no checkpoint directory set: set spark.checkpoint.dir to a shared folder")
    return root


def new_path(spark: SparkSession, name: str) -> str:
    """A folder under the storage root that no other table has: results still being read stay whole."""
    return os.path.join(storage_root(spark), "punctual", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a folder of its own and read back.

    The written table cuts the lineage: a lost executor costs a file read, not
    the work before it.
    """
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``, on whichever file system it names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def write_feature_table(features: DataFrame, path: str) -> None:
    """Write the feature table, replacing any earlier one, partitioned by Year.

    The delivered line (source_file, line_no) is stored too when present, so
    keyed jobs such as the seeded split can read it back.
    """
    cols = FEATURE_COLUMNS + [c for c in LINE_COLUMNS if c in features.columns]
    features.select(*cols).write.mode("overwrite").partitionBy("Year").parquet(path)


def read_feature_table(spark: SparkSession, path: str, year: int | None = None,
                       lineage: bool = False) -> DataFrame:
    """Read the stored feature table (one year only when ``year`` is given).

    The year filter is on the partition column, so only that year's folder
    is listed and read.
    """
    df = spark.read.schema(STORED_FEATURE_SCHEMA).parquet(path)
    if year is not None:
        df = df.filter(F.col("Year") == F.lit(year))
    return df.select(*FEATURE_COLUMNS, *(LINE_COLUMNS if lineage else []))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """At most ``n`` rows of a table, as a DataFrame (no action here)."""
    return df.limit(n)


def merge_keyed_features(spark: SparkSession, path: str, incoming: DataFrame) -> None:
    """Merge feature rows keyed by (table, source_file, line_no) into the keyed table at ``path``.

    Matched keys are replaced, new keys inserted, nothing is deleted.  The
    table is partitioned by delivered file and written with dynamic partition
    overwrite, so only files present in ``incoming`` are rewritten.  Both the
    incoming and the merged rows are stored first: the former are parsed once,
    and the latter no longer read the partitions about to be replaced.  Rows
    are dealt by file for the write, large files to several tasks.
    """
    names, keys = KEYED_FEATURE_SCHEMA.fieldNames(), [*FILE_COLUMNS, "line_no"]
    merged = incoming = incoming.dropDuplicates(keys).select(*names).checkpoint()
    if path_exists(spark, path):
        current = spark.read.schema(KEYED_FEATURE_SCHEMA).parquet(path)
        touched = current.join(incoming.select(*FILE_COLUMNS).distinct(), FILE_COLUMNS, "left_semi")
        kept = touched.join(incoming.select(*keys), keys, "left_anti")
        merged = kept.select(*names).unionByName(incoming).checkpoint()
    (merged.hint("rebalance", *FILE_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*FILE_COLUMNS).parquet(path))


def read_keyed_features(spark: SparkSession, path: str) -> DataFrame:
    """The keyed feature table: source_file, line_no and the feature columns."""
    df = spark.read.schema(KEYED_FEATURE_SCHEMA).parquet(path)
    return df.select(*LINE_COLUMNS, *FEATURE_COLUMNS)
