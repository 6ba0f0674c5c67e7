"""Assessment roll ingest.

A roll arrives as text files, one record per line: headerless, tab-separated,
Latin-1, no quoting. Field positions come from a layout table. Each fiscal
year has a class-1 file and a class-2-4 file; a year is processed only when
both are present.

The line table holds one row per line (``source_file``, ``line_no``, ``line``
bytes). Everything below is a single scan-side projection plus one shuffle
for the repeat removal, so it scales with the number of lines.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerval import config
from peerval.functions.expr import strip_ws, to_double, to_long

# File names: fy{YYYY}_{tc1|tc234}_{NNN}.txt
YEAR_PATTERN = "fy([0-9]{4})"
CLASS_PATTERN = "_(tc1|tc234)_"


def layout_positions(layout: DataFrame) -> dict[str, int]:
    """Field name -> 0-based position, from the layout table (a fixed, small schema table)."""
    return {r["field_name"]: int(r["field_index"]) for r in layout.select("field_name", "field_index").collect()}


def with_file_names(lines: DataFrame) -> DataFrame:
    """Adds the fiscal year and class file named by each line's source file."""
    return lines.withColumn("fy", F.regexp_extract("source_file", YEAR_PATTERN, 1).try_cast("int")).withColumn(
        "class_file", F.nullif(F.regexp_extract("source_file", CLASS_PATTERN, 1), F.lit(""))
    )


def with_file_facts(lines: DataFrame) -> DataFrame:
    """Adds fiscal year, class file, decoded fields and their count to each line."""
    text = F.decode(F.col("line"), "ISO-8859-1")
    # As a generated column, the fields are split once a line; a filter on plain ones would split the line anew for each that it tests.
    fields = F.explode(F.array(F.split(text, "\t", -1))).alias("fields")
    return with_file_names(lines).select("*", fields).withColumn("n_fields", F.size("fields"))


def file_widths(decoded: DataFrame) -> DataFrame:
    """Width of each file: the field count of its line 1."""
    return decoded.where(F.col("line_no") == 1).groupBy("source_file").agg(F.max("n_fields").alias("width"))


def processable_years(decoded: DataFrame) -> DataFrame:
    """Fiscal years having both a class-1 and a class-2-4 file (one row per fiscal year)."""
    return (
        decoded.groupBy("fy")
        .agg(
            F.max(F.when(F.col("class_file") == "tc1", 1).otherwise(0)).alias("has_tc1"),
            F.max(F.when(F.col("class_file") == "tc234", 1).otherwise(0)).alias("has_tc234"),
        )
        .select("fy", ((F.col("has_tc1") == 1) & (F.col("has_tc234") == 1)).alias("processed"))
    )


def years_of_files(lines: DataFrame) -> DataFrame:
    """``processable_years`` of raw lines; each file name is read once, not for every line."""
    return processable_years(with_file_names(lines.select("source_file").distinct()))


def field(pos: dict[str, int], name: str) -> Column:
    """The named field as text; missing and empty fields are NULL."""
    return F.nullif(F.try_element_at(F.col("fields"), F.lit(pos[name] + 1)), F.lit(""))


def classify_lines(lines: DataFrame, layout: DataFrame) -> DataFrame:
    """Every line with its first failed rule (``reason``; NULL when it passes) and its fields."""
    pos = layout_positions(layout)
    decoded = with_file_facts(lines)
    widths = file_widths(decoded)
    years = years_of_files(lines)
    rectype = strip_ws(field(pos, config.RECTYPE_FIELD))
    key_ok = (
        to_long(field(pos, "BORO")).isNotNull()
        & to_long(field(pos, "BLOCK")).isNotNull()
        & to_long(field(pos, "LOT")).isNotNull()
    )
    reason = (
        F.when(~F.coalesce(F.col("processed"), F.lit(False)), F.lit("year_incomplete"))
        .when(F.col("n_fields") > F.col("width") + config.MAX_EXTRA_FIELDS, F.lit("too_wide"))
        .when(F.coalesce(rectype != config.PROPERTY_RECTYPE, F.lit(True)), F.lit("not_property"))
        .when(~key_ok, F.lit("bad_key"))
    )
    # Both tables have a row per file or year: the lines stay where they are, however many a file holds.
    return (
        decoded.join(F.broadcast(widths), "source_file", "left")
        .join(F.broadcast(years), "fy", "left")
        .withColumn("reason", reason)
    )


def is_property(pos: dict[str, int]) -> Column:
    """Whether a line is a property record with a complete lot key, whatever its width and year."""
    rectype = strip_ws(field(pos, config.RECTYPE_FIELD))
    keys = [to_long(field(pos, name)).isNotNull() for name in ("BORO", "BLOCK", "LOT")]
    return F.coalesce(rectype == config.PROPERTY_RECTYPE, F.lit(False)) & keys[0] & keys[1] & keys[2]


def lot_key(boro: Column, block: Column, lot: Column) -> Column:
    """The lot's key: borough, five-digit block and four-digit lot."""
    usual = boro.between(1, 9) & block.between(0, 99999) & lot.between(0, 9999)
    # Formatting text takes far longer than putting the digits in their places, which is right for usual numbers only.
    return F.when(usual, (boro * 1000000000 + block * 10000 + lot).cast("string")).otherwise(F.format_string("%d%05d%04d", boro, block, lot))


def cleaned(lines: DataFrame, pos: dict[str, int], *also: str) -> DataFrame:
    """The 27 clean roll columns of passing lines (``with_file_facts``), and the columns named in ``also``."""
    types = dict(config.ROLL_COLUMNS)
    # Each field is taken out of its line once, before it is parsed.
    raw = lines.select("fy", *also, *[field(pos, layout_name).alias(name) for name, layout_name in config.ROLL_FIELDS.items()])
    keys = raw.withColumns({name: to_long(name) for name in ("boro", "block", "lot")})
    y = F.col("fy")
    out = {name: to_double(name) if types[name] == "double" else F.col(name) for name in config.ROLL_FIELDS}
    out["bbl"] = lot_key(F.col("boro"), F.col("block"), F.col("lot"))
    out["fiscal_year"] = F.concat(F.lit("FY"), y.cast("string"))
    out["tax_year"] = F.concat((y - 1).cast("string"), F.lit("/"), F.lpad((y % 100).cast("string"), 2, "0"))
    return keys.select(*[out[name].cast(t).alias(name) for name, t in config.ROLL_COLUMNS], *also)


def clean_roll(lines: DataFrame, layout: DataFrame) -> DataFrame:
    """Clean yearly roll rows: property records of processable years, key built, numbers parsed.

    Repeats are not removed here (see ``distinct_roll``).
    """
    pos = layout_positions(layout)
    return cleaned(classify_lines(lines, layout).where(F.col("reason").isNull()), pos)


def parsed_records(lines: DataFrame, layout: DataFrame) -> DataFrame:
    """Property records of ``lines`` as clean roll columns, with their file and field count.

    The rules that need other lines (a file's width, a year's second class
    file, repeats) are left to ``roll_of_records``, so lines can be parsed
    once, as they arrive.
    """
    pos = layout_positions(layout)
    return cleaned(with_file_facts(lines).where(is_property(pos)), pos, "source_file", "n_fields")


def file_marks(lines: DataFrame) -> DataFrame:
    """Per file that ``lines`` touch: fiscal year, class file, and its width if its first line is among them."""
    width = F.when(F.col("line_no") == 1, F.size(F.split(F.decode(F.col("line"), "ISO-8859-1"), "\t", -1)))
    return with_file_names(lines).groupBy("source_file", "fy", "class_file").agg(F.max(width).alias("width"))


def roll_of_records(records: DataFrame, marks: DataFrame) -> DataFrame:
    """The clean roll of parsed records: those of processable years, no wider than their file allows, without repeats.

    ``marks`` may hold several rows a file, one for each time that lines of it arrived.
    """
    widths = marks.groupBy("source_file", "fy").agg(F.max("width").alias("width"))
    allowed = widths.join(processable_years(marks).where("processed"), "fy").select("source_file", "width")
    fits = F.coalesce(F.col("n_fields") <= F.col("width") + config.MAX_EXTRA_FIELDS, F.lit(True))
    return distinct_roll(records.join(F.broadcast(allowed), "source_file").where(fits).select(*[n for n, _ in config.ROLL_COLUMNS]))


def distinct_roll(clean: DataFrame) -> DataFrame:
    """Distinct rows, sorted by (fiscal_year, bbl) within each partition.

    Repeats are removed by one hash aggregation over all columns: partial
    aggregation drops repeats within each input split before the shuffle, and
    the shuffle hashes whole rows, so no year or lot makes a hot partition.
    (A range partitioning would need a sampling pass that decodes and parses
    every line a second time.) The local sort keeps each written file in lot
    order, so Parquet row-group statistics let lot lookups skip most of it.
    """
    return clean.dropDuplicates().sortWithinPartitions("fiscal_year", "bbl")


def roll_rejects(lines: DataFrame, layout: DataFrame) -> DataFrame:
    """Quarantine: lines yielding no clean row, with the first failed rule."""
    return (
        classify_lines(lines, layout)
        .where(F.col("reason").isNotNull())
        .select("source_file", "line_no", "reason")
    )


def roll_inventory(lines: DataFrame, layout: DataFrame) -> DataFrame:
    """Per roll file: year, class file, width, line count, records kept before repeat removal, processed.

    ``property_records`` counts lines passing the width, record-type and key
    tests, whether or not their year is processed.
    """
    pos = layout_positions(layout)
    classified = classify_lines(lines, layout)
    record_ok = ~F.coalesce(F.col("n_fields") > F.col("width") + config.MAX_EXTRA_FIELDS, F.lit(False)) & is_property(pos)
    return classified.groupBy("source_file").agg(
        F.first("fy", ignorenulls=True).alias("fiscal_year"),
        F.first("class_file", ignorenulls=True).alias("class_file"),
        F.max("width").cast("int").alias("width"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(record_ok).alias("property_records"),
        F.coalesce(F.max("processed"), F.lit(False)).alias("processed"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def roll_schema() -> str:
    return ", ".join(f"{n} {t}" for n, t in config.ROLL_COLUMNS)


def lines_of_other_years(lines: DataFrame, done_years: list[int]) -> DataFrame:
    """Lines whose file names a fiscal year that is not among ``done_years``.

    Each year's files lie in a range of names, which Parquet can skip row groups
    by, unlike the year inside the name. File names are read first, alone.
    """
    other = ~F.col("fy").isin(done_years)
    years = with_file_names(lines.select("source_file")).where(other).groupBy("fy").agg(F.min("source_file").alias("first"), F.max("source_file").alias("last"))
    ranges = [F.col("source_file").between(r["first"], r["last"]) for r in years.collect()]
    return with_file_names(lines.where(reduce(or_, ranges, F.lit(False)))).where(other).select(*lines.columns)


def ingest_roll(lines: DataFrame, layout: DataFrame, root: str) -> DataFrame:
    """Ingest the roll into one stored table per fiscal year under ``root``; return the stored roll.

    Years already written (by the ledger of ``root``) are neither read nor
    rewritten; a year whose earlier write was interrupted is written again,
    whole. Running it twice changes nothing.
    """
    from peerval.sources import store

    spark = lines.sparkSession
    done = store.written_years(spark, root)
    done_years = [int(y[2:]) for y in done]
    pending = lines_of_other_years(lines, done_years) if done_years else lines
    clean = distinct_roll(clean_roll(pending, layout))
    todo = [
        f"FY{r['fy']}"
        for r in years_of_files(pending)
        .where("processed")
        .select("fy")
        .collect()
    ]
    store.write_years(clean, root, todo)
    names = [n for n, _ in config.ROLL_COLUMNS]
    stored = store.read_years(spark, root, names)
    if stored is None:
        return spark.createDataFrame([], roll_schema())
    return stored


def _roll_tests_sql() -> str:
    """CTEs over roll_lines and roll_layout ending in ``tested``: each line with its file facts and rule results."""
    from peerval.sources.sales import WS_CLASS_SQL

    def strip(x: str) -> str:
        return f"regexp_replace({x}, '^{WS_CLASS_SQL}+|{WS_CLASS_SQL}+$', '', 'g')"

    def field(name: str) -> str:
        return f"nullif(d.fields[(SELECT min(field_index) FROM roll_layout WHERE field_name = '{name}') + 1], '')"

    def number(name: str) -> str:
        t = strip(field(name))
        return (
            f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') "
            f"THEN TRY_CAST(TRY_CAST({t} AS DOUBLE) AS BIGINT) END"
        )

    return f"""
decoded AS (
  -- Latin-1: each byte is the character with that code point.
  SELECT source_file, line_no,
         string_split(array_to_string(list_transform(regexp_extract_all(hex(line), '[0-9A-F]{{2}}'),
                                                     lambda b: chr(('0x' || b)::INTEGER)), ''), chr(9)) AS fields
  FROM roll_lines
),
files AS (
  SELECT source_file,
         TRY_CAST(regexp_extract(source_file, 'fy([0-9]{{4}})', 1) AS INTEGER) AS fiscal_year,
         nullif(regexp_extract(source_file, '_(tc1|tc234)_', 1), '') AS class_file
  FROM (SELECT DISTINCT source_file FROM roll_lines)
),
widths AS (SELECT source_file, max(len(fields)) AS width FROM decoded WHERE line_no = 1 GROUP BY source_file),
years AS (
  SELECT fiscal_year, bool_or(class_file = 'tc1') AND bool_or(class_file = 'tc234') AS processed
  FROM files GROUP BY fiscal_year
),
tested AS (
  SELECT d.source_file, d.line_no, f.fiscal_year, f.class_file, w.width,
         coalesce(y.processed, false) AS processed,
         coalesce(len(d.fields) > w.width + {config.MAX_EXTRA_FIELDS}, false) AS too_wide,
         NOT coalesce({strip(field(config.RECTYPE_FIELD))} = '{config.PROPERTY_RECTYPE}', false) AS not_property,
         ({number("BORO")} IS NULL OR {number("BLOCK")} IS NULL OR {number("LOT")} IS NULL) AS bad_key
  FROM decoded d
  JOIN files f USING (source_file)
  LEFT JOIN widths w USING (source_file)
  LEFT JOIN years y ON y.fiscal_year = f.fiscal_year
)"""


# Reference SQL (DuckDB, over roll_lines and roll_layout) of the per-file roll inventory and of the
# rejected lines with their first failed rule, written from the ingest rules.
ROLL_FILE_INVENTORY_SQL = f"""
WITH {_roll_tests_sql()}
SELECT source_file, fiscal_year, class_file, CAST(width AS INTEGER) AS width, count(*) AS line_count,
       count(*) FILTER (WHERE NOT too_wide AND NOT not_property AND NOT bad_key) AS property_records,
       bool_or(processed) AS processed
FROM tested GROUP BY source_file, fiscal_year, class_file, width
"""

ROLL_LINE_REJECTS_SQL = f"""
WITH {_roll_tests_sql()}
SELECT source_file, line_no,
       CASE WHEN NOT processed THEN 'year_incomplete' WHEN too_wide THEN 'too_wide'
            WHEN not_property THEN 'not_property' WHEN bad_key THEN 'bad_key' END AS reason
FROM tested
WHERE NOT processed OR too_wide OR not_property OR bad_key
"""
