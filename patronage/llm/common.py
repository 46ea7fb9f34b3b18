"""Words, and tables kept between the steps of a job."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.sources.storage import shared_root

# Words are runs of anything but ASCII white space, in every operator here.
WHITE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_MADE: dict[int, tuple[DataFrame, str]] = {}


def count_words(text: str | Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def first_by_hash(rows: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """The ``n`` rows whose ``key`` has the smallest seeded hashes; null keys are left out.

    Only the part of the hash range that holds about four times as many rows is
    sorted, so that tasks hand on few rows however large the table is.
    """
    usable = rows.where(F.col(key).isNotNull())
    place = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11)
    share = min(1.0, 4 * n / max(1, usable.count()))
    return usable.where(place <= int(share * (1 << 53))).orderBy(place, key).limit(n)


def fresh_folder(spark: SparkSession) -> str:
    """A new path in the session's shared folder.

    It lies in a folder named for the application, which can go when the
    application has ended.
    """
    return posixpath.join(shared_root(spark), "patronage", "llm", spark.sparkContext.applicationId, uuid.uuid4().hex)


def store(df: DataFrame) -> DataFrame:
    """Write a table to the session's shared folder and read it back.

    This cuts the lineage: the rows are computed once, and a lost executor
    costs no more than reading them again.
    """
    spark = df.sparkSession
    path = fresh_folder(spark)
    # Shuffle files would otherwise stay until the driver collects its garbage.
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    out = spark.read.schema(df.schema).parquet(path)
    _MADE[id(out)] = (out, path)
    return out


def discard(df: DataFrame) -> None:
    """Delete a table that ``store`` wrote and no later step reads."""
    _, path = _MADE.pop(id(df))
    spark = df.sparkSession
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hadoop_path, True)
