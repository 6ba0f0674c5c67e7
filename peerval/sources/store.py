"""Yearly table store with a write ledger.

Each fiscal year is its own stored table, written by a partitioned Parquet
write (``partitionBy('fiscal_year')``). A small ledger table records, after
each committed write, which folder holds which year. Readers read only the
folders the ledger names, so

- a year in the ledger is finished and is skipped by later runs;
- a year whose write was interrupted is not in the ledger and is written
  again, whole, into a new folder (the interrupted folder is never read);
- rerunning when every year is finished writes nothing.

Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peerval.plans.stages import exists

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("fiscal_year", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)


def ledger(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/_ledger"
    if not exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def written_years(spark: SparkSession, root: str) -> dict[str, str]:
    """fiscal_year -> folder of its first committed write (the ledger is one row per write)."""
    rows = (
        ledger(spark, root)
        .groupBy("fiscal_year")
        .agg(F.min_by("path", "written_at").alias("path"))
        .collect()
    )
    return {r["fiscal_year"]: r["path"] for r in rows}


def write_years(df: DataFrame, root: str, years: list[str]) -> None:
    """Write ``df`` (holding only ``years``) partitioned by fiscal_year, then record the years."""
    if not years:
        return
    spark = df.sparkSession
    batch = f"{root}/batch-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").partitionBy("fiscal_year").parquet(batch)
    record_years(spark, root, batch, years)


def record_years(spark: SparkSession, root: str, batch: str, years: list[str]) -> None:
    """Append ledger rows for the years a committed batch folder holds."""
    present = [y for y in years if exists(spark, f"{batch}/fiscal_year={y}")]
    if not present:
        return
    rows = spark.createDataFrame([(y, f"{batch}/fiscal_year={y}") for y in present], "fiscal_year string, path string")
    rows.withColumn("written_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{root}/_ledger")


def read_years(spark: SparkSession, root: str, columns: list[str]) -> DataFrame | None:
    """Every finished year, as one DataFrame with ``columns`` in order."""
    done = written_years(spark, root)
    if not done:
        return None
    parts = []
    for year in sorted(done):
        path = done[year]
        base = path.rsplit("/", 1)[0]
        parts.append(spark.read.option("basePath", base).parquet(path).select(*columns))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
