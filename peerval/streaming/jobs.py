"""Structured Streaming versions of the roll ingest, the sale aggregates and the lot lookup.

The lookup is a stream-static left join appended to a Parquet sink; the
sink's log and the query checkpoint give exactly-once answers across restarts.

The roll ingest parses each line once, in the micro-batch (``foreachBatch``) that
brings it, and never reads it again as text. What depends on lines of other batches
(a file's width, a year's second class file, repeats) is settled when the arrived lines
are used up: the fiscal years touched since then are put together from the parsed
records and written as new versions.

The sale aggregates need rows that may arrive in later batches (a book's header row), so
each micro-batch lands its rows and recomputes, from every landed row of the books it
touched, the lots in them.

A ledger, written last, records each write. The current result is, per key, its latest
recorded version. A batch that is replayed after a failure writes a new folder, of which
the first recorded one counts, so the final state always equals the batch job over all
rows. Nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peerval import config
from peerval.plans import stages

LEDGER = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A Parquet table of ``tables_dir`` read as a file stream (new files are new data)."""
    schema = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").schema
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if stages.is_file(spark, path):  # a stream reads folders only: this file in its own
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)


def ledger(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/_ledger"
    if not stages.exists(spark, path):
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).parquet(path)


def record(spark: SparkSession, root: str, batch_id: int, kind: str, path: str) -> None:
    spark.createDataFrame([(batch_id, kind, path)], "batch_id long, kind string, path string").withColumn(
        "written_at", F.current_timestamp()
    ).coalesce(1).write.mode("append").parquet(f"{root}/_ledger")


def recorded_paths(spark: SparkSession, root: str, kind: str) -> list[tuple[int, str]]:
    """(batch_id, path) of each batch's first recorded write of ``kind``."""
    rows = (
        ledger(spark, root)
        .where(F.col("kind") == kind)
        .groupBy("batch_id")
        .agg(F.min_by("path", "written_at").alias("path"))
        .orderBy("batch_id")
        .collect()
    )
    return [(int(r["batch_id"]), r["path"]) for r in rows]


def read_all(spark: SparkSession, root: str, kind: str) -> DataFrame | None:
    """All recorded writes of ``kind`` as one scan, each row with the ``_batch`` that wrote it."""
    paths = [p for _, p in recorded_paths(spark, root, kind)]
    if not paths:
        return None
    batch = F.regexp_extract(F.col("_metadata.file_path"), "/b([0-9]{10})-[0-9a-f]{8}/[^/]*$", 1).cast("long")
    return spark.read.parquet(*paths).withColumn("_batch", batch)


def write_batch(df: DataFrame, root: str, batch_id: int, kind: str) -> str:
    spark = df.sparkSession
    path = f"{root}/{kind}/b{batch_id:010d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    record(spark, root, batch_id, kind, path)
    return path


def latest_versions(versions: DataFrame, key: list[str]) -> DataFrame:
    """Rows of each key's latest batch (a key's version holds all its rows)."""
    latest = versions.groupBy(*key).agg(F.max("_batch").alias("_latest"))
    return versions.join(latest, key).where(F.col("_batch") == F.col("_latest")).drop("_latest")


def run_available(stream: DataFrame, root: str, handler) -> None:
    """Process every available row in micro-batches, with progress in ``root/_checkpoint``."""
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


# ── Roll ingest as a stream ────────────────────────────────────────────────────


def roll_stream_ingest(spark: SparkSession, lines: DataFrame, layout: DataFrame, root: str) -> DataFrame:
    """Ingest a stream of roll lines; the current clean roll (per fiscal year, latest version) is returned.

    A batch parses its own lines and notes which files they belong to. Once no
    more lines wait, ``publish_years`` writes the touched fiscal years anew.
    """
    from peerval.sources import roll as roll_source

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Sorted by year, so that a year's records are read without most of the others.
        write_batch(roll_source.parsed_records(batch, layout).sortWithinPartitions("fiscal_year"), root, batch_id, "records")
        write_batch(roll_source.file_marks(batch), root, batch_id, "marks")

    run_available(lines, root, handle)
    publish_years(spark, root)
    return current_roll(spark, root)


def publish_years(spark: SparkSession, root: str) -> None:
    """Write new versions of the fiscal years that batches have touched since the last time."""
    from peerval.sources import roll as roll_source

    marks = read_all(spark, root, "marks")
    if marks is None:
        return
    newest = recorded_paths(spark, root, "marks")[-1][0]
    published = max((b for b, _ in recorded_paths(spark, root, "years")), default=-1)
    if newest <= published:
        return
    touched = [r["fy"] for r in marks.where((F.col("_batch") > published) & F.col("fy").isNotNull()).select("fy").distinct().collect()]
    years = [f"FY{y}" for y in touched]
    records = read_all(spark, root, "records").where(F.col("fiscal_year").isin(years))
    write_batch(roll_source.roll_of_records(records, marks.where(F.col("fy").isin(touched))), root, newest, "roll")
    # Written last: until then readers see the years' earlier versions. A year that is not yet complete has no rows.
    write_batch(spark.createDataFrame([(y,) for y in years], "fiscal_year string"), root, newest, "years")


def current_roll(spark: SparkSession, root: str) -> DataFrame:
    """The published rows of every fiscal year, each from its latest version."""
    from peerval.sources import roll as roll_source

    names = [n for n, _ in config.ROLL_COLUMNS]
    years = read_all(spark, root, "years")
    if years is None:
        return spark.createDataFrame([], roll_source.roll_schema())
    latest = years.groupBy("fiscal_year").agg(F.max("_batch").alias("_batch"))
    return read_all(spark, root, "roll").join(latest, ["fiscal_year", "_batch"]).select(*names)


# ── Sale aggregates as a stream ────────────────────────────────────────────────


def sale_stream_aggregates(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Maintain per-lot sale aggregates over a stream of workbook rows; returns the current table.

    Each batch lands its rows, re-cleans the books it touched from all their
    landed rows (a late header row re-aligns the whole book), and recomputes
    the aggregates of every lot those books hold now or held before.
    """
    from peerval.operators import sales_stats
    from peerval.sources import sales as sales_source

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        write_batch(batch, root, batch_id, "landed")
        landed = read_all(spark, root, "landed").drop("_batch")
        books = batch.select("source_file").distinct()
        book_rows = landed.join(books, "source_file", "left_semi")
        clean = sales_source.clean_sales(book_rows)
        previous = read_all(spark, root, "clean")
        write_batch(clean, root, batch_id, "clean")
        write_batch(books, root, batch_id, "books")
        current = current_clean(spark, root)
        lots = clean.select("bbl")
        if previous is not None:
            lots = lots.unionByName(latest_versions(previous, ["source_file"]).join(books, "source_file", "left_semi").select("bbl"))
        lots = lots.distinct()
        aggs = sales_stats.sale_aggregates(current.join(lots, "bbl", "left_semi"))
        # Lots whose qualifying sales all disappeared get a removal marker.
        state = lots.join(aggs, "bbl", "left").withColumn("_present", F.col("n_sales").isNotNull())
        write_batch(state, root, batch_id, "aggs")

    run_available(rows, root, handle)
    return current_aggregates(spark, root)


def current_clean(spark: SparkSession, root: str) -> DataFrame:
    """Clean sales of every book, each from the batch that last re-cleaned it."""
    clean = read_all(spark, root, "clean")
    books = read_all(spark, root, "books")
    latest = books.groupBy("source_file").agg(F.max("_batch").alias("_batch"))
    return clean.join(latest, ["source_file", "_batch"]).drop("_batch")


def current_aggregates(spark: SparkSession, root: str) -> DataFrame:
    aggs = read_all(spark, root, "aggs")
    cols = ["bbl", "n_sales", "max_sale_price", "median_sale_price", "last_sale_price", "last_sale_year"]
    if aggs is None:
        return spark.createDataFrame(
            [], "bbl string, n_sales bigint, max_sale_price double, median_sale_price double, last_sale_price double, last_sale_year int"
        )
    w = Window.partitionBy("bbl").orderBy(F.col("_batch").desc())
    latest = aggs.withColumn("_r", F.row_number().over(w)).where((F.col("_r") == 1) & F.col("_present"))
    return latest.select(*cols)


# ── Lot lookups as a stream ────────────────────────────────────────────────────


def lot_lookup_stream(spark: SparkSession, requests: DataFrame, labelled: DataFrame, boroughs: DataFrame, root: str) -> DataFrame:
    """Answer a stream of lookups against the fixed labelled table; answers are appended to ``root/answers``."""
    from peerval.operators import reports

    answers = reports.lot_lookup(requests, labelled, boroughs)
    q = (
        answers.writeStream.format("parquet")
        .option("path", f"{root}/answers")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(f"{root}/answers")


# ── Lookup usage as a stream ───────────────────────────────────────────────────


def lookup_activity(spark: SparkSession, requests: DataFrame, labelled: DataFrame, root: str) -> DataFrame:
    """Daily usage of the lot lookup over a stream of requests: how many were made, how many found a lot, how many lots.

    Each batch adds up its own requests by day and lot and writes new figures for
    the days it touched, so a late request counts on its day. A request without a
    time belongs to no day and is left out.
    """
    from peerval.functions.expr import strip_ws

    def handle(batch: DataFrame, batch_id: int) -> None:
        dated = batch.select(F.to_date("requested_at").alias("day"), strip_ws("bbl_text").alias("lot")).where("day is not null")
        typed = dated.groupBy("day", "lot").agg(F.count(F.lit(1)).alias("n"))
        # A lot may have several records: it is found once.
        found = labelled.select(F.col("bbl").alias("lot")).join(typed, "lot").dropDuplicates(["day", "lot"])
        totals = typed.groupBy("day").agg(F.lit(None).cast("string").alias("lot"), F.sum("n").alias("requests"), F.lit(0).cast("long").alias("found"))
        visits = totals.unionByName(found.select("day", "lot", F.lit(0).cast("long").alias("requests"), F.col("n").alias("found")))
        write_batch(visits.sortWithinPartitions("day"), root, batch_id, "visits")
        days = typed.select("day").distinct()
        write_batch(daily_figures(read_all(spark, root, "visits").join(days, "day", "left_semi")), root, batch_id, "figures")

    run_available(requests, root, handle)
    figures = read_all(spark, root, "figures")
    if figures is None:
        return spark.createDataFrame([], "day date, requests long, found long, lots long")
    return latest_versions(figures, ["day"]).drop("_batch")


def daily_figures(visits: DataFrame) -> DataFrame:
    """One row per day of the requests, the found ones and the different lots among them."""
    return visits.groupBy("day").agg(F.sum("requests").alias("requests"), F.sum("found").alias("found"), F.count_distinct("lot").alias("lots"))
