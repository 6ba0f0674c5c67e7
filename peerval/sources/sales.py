"""Sales workbook ingest.

Input: one row per worksheet row (``source_file``, ``sheet_no``, ``row_no``,
``cells``). Books are files named ``20…`` ending ``.xlsx`` or ``.xls``; only
sheet 0 holds sales. Each book has a preamble, then a header row (the first of
rows 0-9 naming both BOROUGH and BLOCK, else row 4), then data rows whose
cells map to the normalised header names by position.

The header of each book is found by one aggregation per file and joined back
(one row per book; AQE broadcasts it when small). Everything else is a
projection of each row, then one distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerval import config
from peerval.functions.expr import INTEGER_PATTERN, WHITE_SPACE, strip_ws, to_double

# Spreadsheet serial day numbers count days after this date.
SERIAL_EPOCH = "1899-12-30"
# Largest serial day number that still is a date (9999-12-31).
# Serial days of 0001-01-01 and 9999-12-31, the dates that can be stored.
MIN_SERIAL_DAY, MAX_SERIAL_DAY = -693593, 2958465


def is_book(name: Column) -> Column:
    return name.startswith("20") & (name.endswith(".xlsx") | name.endswith(".xls"))


def normalize_name(c: Column) -> Column:
    """Header text: newlines become spaces, trimmed, upper-cased, white-space runs collapsed."""
    t = F.regexp_replace(c, "[\\r\\n]", " ")
    t = F.upper(strip_ws(t))
    return F.regexp_replace(t, f"[{WHITE_SPACE}]+", " ")


def header_rows(rows: DataFrame) -> DataFrame:
    """Per book: the 0-based header row and the normalised header names."""
    sheet0 = rows.where(is_book(F.col("source_file")) & (F.col("sheet_no") == 0))
    text = F.upper(F.array_join(F.col("cells"), " "))
    match = (F.col("row_no") < config.HEADER_SCAN_ROWS) & F.reduce(
        F.array(*[F.lit(t) for t in config.HEADER_TOKENS]),
        F.lit(True),
        lambda acc, tok: acc & F.instr(text, tok).__gt__(0),
    )
    found = sheet0.groupBy("source_file").agg(F.min(F.when(match, F.col("row_no"))).alias("found"))
    headers = found.select(
        "source_file", F.coalesce("found", F.lit(config.HEADER_FALLBACK_ROW)).cast("int").alias("header_row")
    )
    cells = sheet0.select("source_file", F.col("row_no").alias("header_row"), "cells")
    return headers.join(cells, ["source_file", "header_row"], "left").select(
        "source_file", "header_row", F.transform(F.coalesce("cells", F.array()), normalize_name).alias("names")
    )


def cell(name: str) -> Column:
    """The data cell under the header named ``name``; NULL when the book lacks that column."""
    idx = F.array_position(F.col("names"), F.lit(name))
    return F.when(idx > 0, F.try_element_at(F.col("cells"), idx.cast("int")))


def whole_number(c: Column) -> Column:
    """Cell as a whole number, else NULL (a decimal number with no fraction counts)."""
    d = to_double(c)
    t = strip_ws(c)
    return F.when(t.rlike(INTEGER_PATTERN) | (d == F.floor(d)), d.try_cast("bigint"))


def sale_date(c: Column) -> Column:
    """'YYYY-MM-DD' text, or a serial day number after 1899-12-30, as timestamp_ntz; else NULL."""
    t = strip_ws(c)
    as_text = F.when(
        t.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd")).cast("date").cast("timestamp_ntz"),
    )
    n = to_double(c)
    days = F.floor(n)
    secs = F.round((n - days) * 86400).cast("int")
    serial = F.when(
        n.between(MIN_SERIAL_DAY, MAX_SERIAL_DAY),
        (
            F.date_add(F.lit(SERIAL_EPOCH).cast("date"), days.cast("int")).cast("timestamp_ntz")
            + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)
        ).cast("timestamp_ntz"),
    )
    return F.coalesce(as_text, serial)


def clean_sales(rows: DataFrame, price_floor: float = config.NOMINAL_PRICE_FLOOR) -> DataFrame:
    """Clean sales: header-aligned, market price filter, parsed values, lot key, repeats removed."""
    headers = header_rows(rows)
    data = (
        rows.where(is_book(F.col("source_file")) & (F.col("sheet_no") == 0))
        .join(headers, "source_file")
        .where(F.col("row_no") > F.col("header_row"))
    )
    raw = {h: cell(h) for h, _, _ in config.SALE_COLUMNS}
    out: dict[str, Column] = {}
    for header, name, kind in config.SALE_COLUMNS:
        c = raw[header]
        if name in ("borough", "block", "lot"):
            out[name] = whole_number(c)
        elif name == "apartment_number":
            out[name] = F.coalesce(strip_ws(c), F.lit(""))
        elif name == "sale_date":
            out[name] = sale_date(c)
        elif kind == "double":
            out[name] = to_double(c)
        else:
            out[name] = c
    present = (
        raw["BOROUGH"].isNotNull() & raw["BLOCK"].isNotNull() & raw["LOT"].isNotNull() & raw["SALE PRICE"].isNotNull()
    )
    parsed = data.where(present).select(
        *[out[name].cast(kind).alias(name) for _, name, kind in config.SALE_COLUMNS],
        "source_file",
        F.substring("source_file", 1, 4).try_cast("int").alias("sale_year"),
    )
    kept = parsed.where(
        (F.col("sale_price") > F.lit(price_floor))
        & F.col("borough").isNotNull()
        & F.col("block").isNotNull()
        & F.col("lot").isNotNull()
    )
    return kept.withColumn("bbl", F.format_string("%d%05d%04d", "borough", "block", "lot")).distinct()


def workbook_inventory(rows: DataFrame) -> DataFrame:
    """Per file: is it a book, its header row, its data rows and the wanted columns its header lacks."""
    wanted = sorted(h for h, _, _ in config.SALE_COLUMNS)
    files = rows.groupBy("source_file").agg(F.lit(1).alias("_one")).select("source_file")
    headers = header_rows(rows)
    data_rows = (
        rows.where(F.col("sheet_no") == 0)
        .join(headers.select("source_file", "header_row"), "source_file")
        .where(F.col("row_no") > F.col("header_row"))
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("data_rows"))
    )
    missing = F.array_sort(F.array_except(F.array(*[F.lit(w) for w in wanted]), F.col("names")))
    return (
        files.join(headers, "source_file", "left")
        .join(data_rows, "source_file", "left")
        .select(
            "source_file",
            is_book(F.col("source_file")).alias("is_book"),
            F.when(is_book(F.col("source_file")), F.col("header_row")).cast("int").alias("header_row"),
            F.when(is_book(F.col("source_file")), F.coalesce("data_rows", F.lit(0))).cast("bigint").alias("data_rows"),
            F.when(is_book(F.col("source_file")), missing).alias("missing_columns"),
        )
    )


def load_report(inventory: DataFrame, rows: DataFrame, clean: DataFrame) -> DataFrame:
    """One row per book, with its clean sales, and per wanted column, with the read books that have it.

    A book without any row on its first sheet is unreadable; no book has a
    column that all of them lack.
    """
    first = rows.where("sheet_no = 0").select("source_file").distinct().withColumn("_read", F.lit(True))
    kept = clean.groupBy("source_file").agg(F.count(F.lit(1)).alias("_kept"))
    books = inventory.where("is_book").join(first, "source_file", "left").join(kept, "source_file", "left")
    per_book = books.select(
        F.lit("book").alias("kind"), F.col("source_file").alias("item"),
        F.when(F.col("_read"), "read").otherwise("unreadable").alias("status"), F.coalesce("_kept", F.lit(0)).cast("bigint").alias("total"),
    )
    wanted = sorted(h for h, _, _ in config.SALE_COLUMNS)
    has = [F.count_if(F.col("_read") & ~F.array_contains("missing_columns", name)) for name in wanted]
    totals = books.agg(F.array(*[F.struct(F.lit(name).alias("item"), n.alias("total")) for name, n in zip(wanted, has)]).alias("_all"))
    per_column = totals.select(F.inline("_all")).select(
        F.lit("column").alias("kind"), "item", F.when(F.col("total") > 0, "present").otherwise("absent").alias("status"), F.col("total").cast("bigint").alias("total")
    )
    return per_book.unionByName(per_column)


def sales_schema() -> str:
    cols = [f"{name} {kind}" for _, name, kind in config.SALE_COLUMNS]
    return ", ".join([*cols, "source_file string", "sale_year int", "bbl string"])


# Reference SQL (DuckDB, over the sale_rows table) of the clean sales and of the workbook
# inventory, written from the ingest rules alone; the tests compare the jobs with it.
# White space as an RE2 character class: the same characters as WHITE_SPACE_CHARS.
WS_CLASS_SQL = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

_HEADERS_SQL = f"""
books AS (
  SELECT * FROM sale_rows
  WHERE sheet_no = 0 AND source_file LIKE '20%' AND (source_file LIKE '%.xlsx' OR source_file LIKE '%.xls')
),
found AS (
  SELECT source_file,
         coalesce(min(row_no) FILTER (WHERE row_no < 10
                  AND strpos(upper(array_to_string(cells, ' ')), 'BOROUGH') > 0
                  AND strpos(upper(array_to_string(cells, ' ')), 'BLOCK') > 0), 4) AS header_row
  FROM books GROUP BY source_file
),
headers AS (
  SELECT f.source_file, f.header_row,
         list_transform(coalesce(b.cells, []), lambda x: regexp_replace(
             upper(regexp_replace(regexp_replace(x, '[\\r\\n]', ' ', 'g'), '^{WS_CLASS_SQL}+|{WS_CLASS_SQL}+$', '', 'g')),
             '{WS_CLASS_SQL}+', ' ', 'g')) AS names
  FROM found f LEFT JOIN books b ON b.source_file = f.source_file AND b.row_no = f.header_row
)"""

CLEAN_SALES_SQL = f"""
WITH {_HEADERS_SQL},
cells AS (
  SELECT d.source_file, d.cells, h.names FROM books d JOIN headers h USING (source_file)
  WHERE d.row_no > h.header_row
),
raw AS (
  SELECT source_file,
""" + ",\n".join(
    f"    CASE WHEN coalesce(list_position(names, '{h}'), 0) > 0 THEN cells[list_position(names, '{h}')] END AS \"{h}\""
    for h, _, _ in config.SALE_COLUMNS
) + f"""
  FROM cells
),
trimmed AS (
  SELECT *, """ + ",\n    ".join(
    f"regexp_replace(\"{h}\", '^{WS_CLASS_SQL}+|{WS_CLASS_SQL}+$', '', 'g') AS \"t_{h}\"" for h, _, _ in config.SALE_COLUMNS
) + f"""
  FROM raw
  WHERE "BOROUGH" IS NOT NULL AND "BLOCK" IS NOT NULL AND "LOT" IS NOT NULL AND "SALE PRICE" IS NOT NULL
),
numbers AS (
  SELECT *, """ + ",\n    ".join(
    f"CASE WHEN regexp_matches(\"t_{h}\", '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') "
    f"THEN TRY_CAST(\"t_{h}\" AS DOUBLE) END AS \"d_{h}\""
    for h, _, _ in config.SALE_COLUMNS
) + f"""
  FROM trimmed
),
parsed AS (
  SELECT
""" + ",\n".join(
    (
        f"    CASE WHEN regexp_matches(\"t_{h}\", '^[+-]?[0-9]+$') OR \"d_{h}\" = floor(\"d_{h}\") "
        f"THEN TRY_CAST(\"d_{h}\" AS BIGINT) END AS {n}"
    )
    if n in ("borough", "block", "lot")
    else f"    coalesce(\"t_{h}\", '') AS {n}"
    if n == "apartment_number"
    else (
        f"    coalesce(CASE WHEN regexp_matches(\"t_{h}\", '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
        f"THEN CAST(CAST(TRY_STRPTIME(\"t_{h}\", '%Y-%m-%d') AS DATE) AS TIMESTAMP) END, "
        f"CASE WHEN \"d_{h}\" >= 0 AND \"d_{h}\" <= 2958465 THEN CAST(DATE '1899-12-30' + CAST(floor(\"d_{h}\") AS INTEGER) AS TIMESTAMP) "
        f"+ to_seconds(CAST(round((\"d_{h}\" - floor(\"d_{h}\")) * 86400) AS BIGINT)) END) AS {n}"
    )
    if n == "sale_date"
    else f"    \"d_{h}\" AS {n}"
    if k == "double"
    else f"    \"{h}\" AS {n}"
    for h, n, k in config.SALE_COLUMNS
) + """,
    source_file,
    TRY_CAST(substr(source_file, 1, 4) AS INTEGER) AS sale_year
  FROM numbers
)
SELECT DISTINCT *, format('{:d}{:05d}{:04d}', borough, block, lot) AS bbl
FROM parsed
WHERE sale_price > 10000 AND borough IS NOT NULL AND block IS NOT NULL AND lot IS NOT NULL
"""

WORKBOOK_INVENTORY_SQL = f"""
WITH {_HEADERS_SQL},
files AS (SELECT DISTINCT source_file FROM sale_rows),
data AS (
  SELECT r.source_file, count(*) AS data_rows
  FROM sale_rows r JOIN headers h USING (source_file)
  WHERE r.sheet_no = 0 AND r.row_no > h.header_row
  GROUP BY r.source_file
),
wanted AS (SELECT [""" + ", ".join(f"'{h}'" for h, _, _ in config.SALE_COLUMNS) + """] AS w)
SELECT f.source_file,
       (f.source_file LIKE '20%' AND (f.source_file LIKE '%.xlsx' OR f.source_file LIKE '%.xls')) AS is_book,
       CAST(h.header_row AS INTEGER) AS header_row,
       CASE WHEN h.source_file IS NOT NULL THEN coalesce(d.data_rows, 0) END AS data_rows,
       CASE WHEN h.source_file IS NOT NULL
            THEN list_sort(list_filter((SELECT w FROM wanted), lambda x: NOT list_contains(h.names, x))) END AS missing_columns
FROM files f
LEFT JOIN headers h USING (source_file)
LEFT JOIN data d USING (source_file)
"""

# Reference SQL (DuckDB, over sale_rows) of the clean-sales profile.
SALES_PROFILE_SQL = f"""
WITH s AS ({CLEAN_SALES_SQL})
SELECT 'rows_by_year' AS measure, CAST(sale_year AS VARCHAR) AS item, count(*) AS value FROM s GROUP BY sale_year
UNION ALL
SELECT 'key_length', CAST(length(bbl) AS VARCHAR), count(*) FROM s GROUP BY length(bbl)
UNION ALL
SELECT measure, item, value FROM (
""" + "\nUNION ALL\n".join(
    f"  SELECT 'nulls' AS measure, '{c}' AS item, count(*) FILTER (WHERE \"{c}\" IS NULL) AS value FROM s"
    for c in [n for _, n, _ in config.SALE_COLUMNS] + ["source_file", "sale_year", "bbl"]
) + """
) WHERE value > 0
"""
