"""Stage tables: where a job writes what later jobs read.

Stages are written as Parquet under the session's shared work folder, which is
``spark.checkpoint.dir`` when the cluster names one (the same folder the
cluster uses to cut lineage), else a ``peerval`` folder under the SQL
warehouse. A stage is keyed by the input tables it derives from (their paths,
sizes and modification times) and by the code version, so a stage computed
once is reused by every later query of the same inputs, and a changed input
gets a new stage. Writing a stage also cuts the lineage of what reads it.

Stages are never deleted or overwritten: each write goes to a fresh
``run-*`` folder and the first committed one (with ``_SUCCESS``) wins.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Bump when a stage's logic changes, so old stage tables are not reused.
CODE_VERSION = "6"

PROJECT_TABLES = ("roll_lines", "roll_layout", "sale_rows", "boroughs", "lot_requests", "trial_ledger")


def _jvm_fs(spark: SparkSession, path: str):
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(sc._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _jvm_fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _jvm_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(jpath) if s.isDirectory())


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _jvm_fs(spark, path)
    return bool(fs.getFileStatus(jpath).isFile())


def work_root(spark: SparkSession) -> str:
    """The shared work folder: the cluster's checkpoint folder, else one under the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/peerval"
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root + "/checkpoints")
    return root.rstrip("/")


def input_signature(spark: SparkSession, tables_dir: str, names: tuple[str, ...] = PROJECT_TABLES) -> str:
    """Hash of the input tables' paths, sizes and modification times, plus the code version."""
    parts = [CODE_VERSION]
    for name in names:
        path = f"{tables_dir.rstrip('/')}/{name}.parquet"
        fs, jpath = _jvm_fs(spark, path)
        if not fs.exists(jpath):
            parts.append(f"{name}:absent")
            continue
        qualified = fs.makeQualified(jpath).toString()
        total, latest = 0, 0
        files = fs.listFiles(jpath, True)  # with those in partition folders
        while files.hasNext():
            status = files.next()
            total += int(status.getLen())
            latest = max(latest, int(status.getModificationTime()))
        parts.append(f"{qualified}:{total}:{latest}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def stage_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Stage folder of ``name``; ``peerval.stages.namespace`` separates independent runs over the same inputs."""
    namespace = spark.conf.get("peerval.stages.namespace", "shared")
    return f"{work_root(spark)}/stages/{namespace}/{input_signature(spark, tables_dir)}/{name}"


def reuse_enabled(spark: SparkSession) -> bool:
    return spark.conf.get("peerval.stages.reuse", "true").lower() == "true"


def committed(spark: SparkSession, base: str) -> str | None:
    """The first committed run folder of a stage, if any."""
    for d in list_dirs(spark, base):
        if d.rsplit("/", 1)[-1].startswith("run-") and exists(spark, d + "/_SUCCESS"):
            return d
    return None


def materialize(spark: SparkSession, base: str, build: Callable[[], DataFrame], partition_by: str | None = None) -> DataFrame:
    """Read the committed stage under ``base``, or build, write and read it."""
    if reuse_enabled(spark):
        done = committed(spark, base)
        if done is not None:
            return spark.read.parquet(done)
    out = f"{base}/run-{uuid.uuid4().hex[:12]}"
    writer = build().write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(out)
    return spark.read.parquet(out)


def stage(spark: SparkSession, tables_dir: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """A named stage of the tables under ``tables_dir``."""
    return materialize(spark, stage_dir(spark, tables_dir, name), build)


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work root for one run's outputs."""
    return f"{work_root(spark)}/runs/{purpose}-{uuid.uuid4().hex[:12]}"
