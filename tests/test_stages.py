"""Stage keys follow every input file; streams read tables stored as one file or as a folder."""

from __future__ import annotations

import os
import threading

import pytest
from peerval.plans import model_jobs, stages
from peerval.streaming import jobs


def test_signature_sees_files_in_partition_folders(spark, scratch):
    table = f"{scratch}/boroughs.parquet"
    spark.range(4).selectExpr("id", "id % 2 as part").write.partitionBy("part").parquet(table)
    before = stages.input_signature(spark, scratch, ("boroughs",))
    spark.range(9).write.mode("append").parquet(f"{table}/part=1")
    assert stages.input_signature(spark, scratch, ("boroughs",)) != before


@pytest.mark.parametrize("folder", [True, False])
def test_stream_reads_folder_and_file(spark, scratch, folder):
    table = f"{scratch}/{'lines' if folder else 'written'}.parquet"
    spark.range(6).repartition(3 if folder else 1).write.parquet(table)
    if not folder:
        part = next(name for name in os.listdir(table) if name.startswith("part-"))
        os.makedirs(f"{scratch}/tables")
        with open(f"{table}/{part}", "rb") as source, open(f"{scratch}/tables/lines.parquet", "wb") as target:
            target.write(source.read())
    seen = []
    stream = jobs.table_stream(spark, scratch if folder else f"{scratch}/tables", "lines")
    jobs.run_available(stream, f"{scratch}/state", lambda batch, _: seen.extend(row.id for row in batch.collect()))
    assert sorted(seen) == list(range(6))


def test_jobs_run_side_by_side(spark):
    both = threading.Barrier(2, timeout=20)

    def job(name):
        return lambda session, folder: (both.wait(), (name, folder))[1]

    spark.conf.set("peerval.stages.reuse", "false")
    try:
        assert model_jobs.side_by_side(spark, "tables", job("a"), job("b")) == [("a", "tables"), ("b", "tables")]
    finally:
        spark.conf.unset("peerval.stages.reuse")
