"""Where jobs keep their tables, and the sinks they write with.

Job outputs live in a shared folder: the one the session names in
``spark.checkpoint.dir`` (a cluster-wide location), or an explicit root.  A
stage's table counts as present only when Spark's commit marker is there, so
a stage that died half-way is simply run again.
"""

from __future__ import annotations

import copy
import functools
import hashlib
import posixpath
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder for job tables and checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "job tables and checkpoints are written there"
        )
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.checkpoint`` at the shared folder when unset."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(posixpath.join(root, "lineage"))
    return root


@functools.lru_cache(maxsize=1)
def _code_version() -> str:
    """Digest of this package's source, so a code change never reuses old tables."""
    digest = hashlib.sha256()
    package = Path(__file__).resolve().parents[1]
    for path in sorted(package.rglob("*")):
        if path.suffix in (".py", ".sql"):
            digest.update(path.relative_to(package).as_posix().encode())
            digest.update(path.read_bytes())
    return digest.hexdigest()


def _fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Identify an input set by its files' paths, sizes and modification times."""
    digest = hashlib.sha256(_code_version().encode())
    for path in sorted(paths):
        hpath, fs = _hadoop_path(spark, path)
        digest.update(path.encode())
        if fs.exists(hpath):
            for status in fs.listStatus(hpath):
                digest.update(
                    f"{status.getPath()}|{status.getLen()}|{status.getModificationTime()}".encode()
                )
    return digest.hexdigest()[:16]


def lasting_folder(spark: SparkSession, source_dir: str, root: str | None = None) -> str:
    """Folder for what outlives a change of the files in ``source_dir``."""
    key = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return posixpath.join(root or shared_root(spark), "patronage", "lasting", key)


class Workspace:
    """Tables of one input set, under ``<root>/patronage/<fingerprint>``."""

    def __init__(self, spark: SparkSession, inputs: list[str], root: str | None = None):
        self.spark = spark
        base = root or shared_root(spark)
        self.root = posixpath.join(base, "patronage", _fingerprint(spark, inputs))

    def part(self, name: str) -> Workspace:
        """A workspace of its own inside this one."""
        inner = copy.copy(self)
        inner.root = self.path(name)
        return inner

    def path(self, name: str) -> str:
        return posixpath.join(self.root, name)

    def has(self, name: str) -> bool:
        return path_exists(self.spark, posixpath.join(self.path(name), "_SUCCESS"))

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace a table and read it back, which also cuts the lineage."""
        write_table(df, self.path(name), partition_by=partition_by)
        return self.spark.read.parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def table(self, name: str, build, partition_by: list[str] | None = None) -> DataFrame:
        """Read a committed table, building and writing it first if absent."""
        if not self.has(name):
            return self.write(build(), name, partition_by=partition_by)
        return self.read(name)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwriting Parquet sink: a rerun replaces the whole table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_snapshot(scored: DataFrame, root: str, run_date: str) -> None:
    """Write one dated snapshot; a rerun for the same date replaces that date only."""
    (
        scored.withColumn("run_date", F.lit(run_date).cast("date"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date")
        .parquet(root)
    )


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the newest run_date in a snapshot store; fails when there is none.

    The newest date comes from the folder names, without reading any column;
    the read is then pruned to that one partition.
    """
    if not path_exists(spark, root):
        raise FileNotFoundError(f"no scoring snapshot under {root}")
    store = spark.read.parquet(root)
    newest = store.select(F.max("run_date").alias("d")).first()
    if newest is None or newest["d"] is None:
        raise FileNotFoundError(f"no scoring snapshot under {root}")
    return store.where(F.col("run_date") == F.lit(newest["d"]))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session.

    The package is zipped in memory, written once to the shared folder
    under its code digest, and added with ``addPyFile``, so executors load
    the same code as the driver without any installation step.
    """
    sc = spark.sparkContext
    token = f"{sc.applicationId}:{_code_version()}"
    if token in _SHIPPED:
        return
    import io
    import zipfile

    package = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in sorted(package.rglob("*")):
            if path.suffix in (".py", ".sql"):
                zf.write(path, posixpath.join(package.name, path.relative_to(package).as_posix()))
    target = posixpath.join(shared_root(spark), "patronage", "code", f"patronage-{_code_version()[:16]}.zip")
    hpath, fs = _hadoop_path(spark, target)
    if not fs.exists(hpath):
        out = fs.create(hpath, True)
        try:
            out.write(bytearray(buffer.getvalue()))
        finally:
            out.close()
    sc.addPyFile(target)
    _SHIPPED.add(token)
