"""Streaming jobs end equal to their batch versions, whatever the arrival order, batching or restarts."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from peerval import config
from peerval.operators import reports, sales_stats
from peerval.sources import roll as roll_source
from peerval.sources import sales as sales_source
from peerval.streaming import jobs as streams


def split_into_files(df, folder, parts, seed=7):
    """Write the rows in a shuffled order as ``parts`` files, one folder each (one file per micro-batch)."""
    shuffled = df.withColumn("_k", F.xxhash64(F.lit(seed), *df.columns)).withColumn("_p", F.abs(F.col("_k")) % parts)
    for p in range(parts):
        shuffled.where(F.col("_p") == p).drop("_k", "_p").coalesce(1).write.parquet(f"{folder}/arrival-{p:02d}")


def stream_of(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


def test_roll_stream_equals_batch_with_restart(spark, small_dir, scratch):
    lines = spark.read.parquet(f"{small_dir}/roll_lines.parquet")
    layout = spark.read.parquet(f"{small_dir}/roll_layout.parquet")
    batch = Counter(tuple(r) for r in roll_source.ingest_roll(lines, layout, f"{scratch}/batch").collect())
    split_into_files(lines, f"{scratch}/staging", 4)
    # The first half of the arrivals, a stop, then the rest with the same progress folder.
    for p in range(2):
        spark.read.parquet(f"{scratch}/staging/arrival-{p:02d}").write.parquet(f"{scratch}/in/a{p}")
    streams.roll_stream_ingest(spark, stream_of(spark, f"{scratch}/in", lines.schema), layout, f"{scratch}/state")
    for p in range(2, 4):
        spark.read.parquet(f"{scratch}/staging/arrival-{p:02d}").write.parquet(f"{scratch}/in/a{p}")
    out = streams.roll_stream_ingest(spark, stream_of(spark, f"{scratch}/in", lines.schema), layout, f"{scratch}/state")
    assert Counter(tuple(r) for r in out.collect()) == batch


def roll_line(boro, lot, width):
    """A made-up roll record: record type, borough, block and lot, filled up to ``width`` fields."""
    return ("\t".join(["1", str(boro), "7", str(lot)] + ["9"] * (width - 4))).encode("latin-1")


def test_roll_stream_parses_a_line_once(spark, small_dir, scratch, monkeypatch):
    """Late first lines, late class files and repeats count, though no batch sees another batch's lines."""
    names = ["RECTYPE", "BORO", "BLOCK", "LOT", *(n for n in sorted(set(config.ROLL_FIELDS.values())) if n not in ("BORO", "BLOCK", "LOT"))]
    layout = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "field_name string, field_index int")
    size = len(names)
    arrivals = [
        # The wide line fits or not only once the first line of its file is known.
        [("fy2021_tc1_001.txt", 2, roll_line(1, 5, size + 21)), ("fy2021_tc1_001.txt", 3, roll_line(1, 6, size))],
        [("fy2021_tc1_001.txt", 1, roll_line(1, 4, size)), ("fy2022_tc1_001.txt", 1, roll_line(1, 4, size))],
        [("fy2021_tc234_001.txt", 1, roll_line(1, 6, size)), ("fy2021_tc234_001.txt", 2, roll_line(2, 8, size)), (None, 1, None)],
    ]
    seen = []
    parse = roll_source.parsed_records
    monkeypatch.setattr(roll_source, "parsed_records", lambda lines, lay: (seen.append(lines.count()), parse(lines, lay))[1])
    schema, everything = "source_file string, line_no long, line binary", []
    for i, rows in enumerate(arrivals):
        everything += rows
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/in/a{i}")
        out = streams.roll_stream_ingest(spark, stream_of(spark, f"{scratch}/in", spark.createDataFrame([], schema).schema), layout, f"{scratch}/state")
        lines = spark.createDataFrame(everything, schema)
        batch = roll_source.distinct_roll(roll_source.clean_roll(lines, layout))
        assert Counter(tuple(r) for r in out.collect()) == Counter(tuple(r) for r in batch.collect())
    assert seen == [2, 2, 3]
    assert sorted(r["bbl"] for r in out.collect()) == ["1000070004", "1000070006", "2000070008"]


def test_sale_stream_equals_batch(spark, small_dir, scratch):
    rows = spark.read.parquet(f"{small_dir}/sale_rows.parquet")
    batch = {tuple(r) for r in sales_stats.sale_aggregates(sales_source.clean_sales(rows)).drop("sale_price_trend").collect()}
    split_into_files(rows, f"{scratch}/in", 5)
    out = streams.sale_stream_aggregates(spark, stream_of(spark, f"{scratch}/in", rows.schema), f"{scratch}/state")
    assert {tuple(r) for r in out.collect()} == batch


def test_lookup_stream_equals_batch(spark, small_dir, scratch):
    from peerval.plans import pipeline

    req = spark.read.parquet(f"{small_dir}/lot_requests.parquet")
    boroughs = spark.read.parquet(f"{small_dir}/boroughs.parquet")
    labelled = pipeline.labelled_panel(spark, small_dir)
    batch = Counter(tuple(r) for r in reports.lot_lookup(req, labelled, boroughs).collect())
    split_into_files(req, f"{scratch}/in", 3)
    out = streams.lot_lookup_stream(spark, stream_of(spark, f"{scratch}/in", req.schema), labelled, boroughs, f"{scratch}/state")
    assert Counter(tuple(r) for r in out.collect()) == batch
    again = streams.lot_lookup_stream(spark, stream_of(spark, f"{scratch}/in", req.schema), labelled, boroughs, f"{scratch}/state")
    assert again.count() == out.count()


def test_lookup_activity_counts_late_and_repeated_requests_once(spark, scratch):
    """Requests made up for the test arrive in three batches, out of order, with a restart before the last."""
    labelled = spark.createDataFrame([("1000010001",), ("1000010001",), ("1000010002",), (None,)], "bbl string")
    arrivals = [
        [(1, "2026-01-05 10:00:00", " 1000010001\t"), (2, "2026-01-06 00:00:00", "1000010001"), (3, "2026-01-05 23:59:59", None)],
        [(4, "2026-01-05 11:00:00", "1000010001"), (5, "2026-01-05 12:00:00", "1000010002"), (6, "2026-01-07 09:00:00", "")],
        [(7, "2026-01-06 08:00:00", "9-00001-0001"), (8, None, "1000010001")],
    ]
    schema = "request_id long, requested_at string, bbl_text string"
    for i, rows in enumerate(arrivals):
        batch = spark.createDataFrame(rows, schema).withColumn("requested_at", F.col("requested_at").cast("timestamp_ntz"))
        batch.coalesce(1).write.parquet(f"{scratch}/in/a{i}")
        if i:
            out = streams.lookup_activity(spark, stream_of(spark, f"{scratch}/in", batch.schema), labelled, f"{scratch}/state")
    expected = {("2026-01-05", 4, 3, 2), ("2026-01-06", 2, 1, 1), ("2026-01-07", 1, 0, 0)}
    assert {(str(r["day"]), r["requests"], r["found"], r["lots"]) for r in out.collect()} == expected
