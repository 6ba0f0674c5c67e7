"""Roll ingest: parsing rules on hand-built lines, a brute-force check on the real table, resume."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from peerval import config
from peerval.sources import roll as roll_source
from peerval.sources import store

WIDTH = 140


# Layout positions of the fields the ingest reads; other positions get placeholder names.
POSITIONS = {
    "BORO": 1, "BLOCK": 2, "LOT": 3, "EASE": 4, "RECTYPE": 6, "PYACTLAND": 14, "PYACTTOT": 15, "FINMKTTOT": 46,
    "FINACTLAND": 47, "FINACTTOT": 48, "FINTAXCLASS": 55, "BLDG_CLASS": 71, "OWNER": 72, "ZONING": 73,
    "STREET_NAME": 76, "ZIP_CODE": 77, "LOT_FRT": 80, "LOT_DEP": 81, "LOT_IRREG": 82, "BLD_STORY": 86,
    "LAND_AREA": 88, "NUM_BLDGS": 89, "YRBUILT": 90, "COOP_APTS": 97, "UNITS": 98, "GROSS_SQFT": 121,
    "RESIDENTIAL_AREA_GROSS": 124,
}


def layout_df(spark):
    names = {i: f"F{i}" for i in range(WIDTH)}
    names.update({i: n for n, i in POSITIONS.items()})
    return spark.createDataFrame(sorted(names.items()), "field_index int, field_name string")


def make_line(boro="1", block="23", lot="4", rectype="1", tot="1000", street="MAIN ST", width=WIDTH, owner="X"):
    f = [""] * max(width, WIDTH)
    f[1], f[2], f[3], f[6], f[48], f[76], f[72], f[121] = boro, block, lot, rectype, tot, street, owner, "900"
    return "\t".join(f[:width]).encode("latin-1")


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "source_file string, line_no long, line binary")


def test_parsing_rules(spark, scratch):
    a, b = "fy2026_tc1_000.txt", "fy2026_tc234_000.txt"
    rows = [
        (a, 1, make_line()),
        (a, 2, make_line(block="123456", owner="caf\xe9", street="RUE \xc9")),  # Latin-1 bytes
        (a, 3, make_line(rectype=" 1", street='O"BRIEN')),  # stray quote kept as text
        (a, 4, make_line(rectype="2")),
        (a, 5, make_line(block="BLK")),
        (a, 6, make_line(width=WIDTH + 21)),  # too wide
        (a, 7, make_line(width=WIDTH + 20, lot="9")),  # exactly 20 extra: kept
        (a, 8, make_line(width=60, lot="8")),  # short line: padded with NULL
        (a, 9, make_line()),  # exact repeat of line 1
        (b, 1, make_line(boro="2")),
        ("fy2019_tc1_000.txt", 1, make_line(boro="3")),  # year lacking its tc234 file
    ]
    lines = lines_df(spark, rows)
    layout = layout_df(spark)
    out = roll_source.ingest_roll(lines, layout, f"{scratch}/roll")
    got = {(r["bbl"], r["street_name"]) for r in out.collect()}
    assert ("1000230004", "MAIN ST") in got
    assert ("11234560004", "RUE \xc9") in got
    assert ("1000230004", 'O"BRIEN') in got
    assert ("1000230009", "MAIN ST") in got
    assert ("2000230004", "MAIN ST") in got
    assert out.count() == 6  # line 9 repeats line 1; the short line 8 has no gross area but is kept
    short = out.where(F.col("lot") == 8).first()
    assert short["gross_sqft"] is None and short["fiscal_year"] == "FY2026" and short["tax_year"] == "2025/26"
    rejects = {(r["source_file"], r["line_no"]): r["reason"] for r in roll_source.roll_rejects(lines, layout).collect()}
    assert rejects == {
        (a, 4): "not_property",
        (a, 5): "bad_key",
        (a, 6): "too_wide",
        ("fy2019_tc1_000.txt", 1): "year_incomplete",
    }
    inv = {r["source_file"]: r for r in roll_source.roll_inventory(lines, layout).collect()}
    assert inv[a]["line_count"] == 9 and inv[a]["property_records"] == 6 and inv[a]["width"] == WIDTH
    assert inv["fy2019_tc1_000.txt"]["processed"] is False and inv["fy2019_tc1_000.txt"]["property_records"] == 1


def brute_force_ingest(lines, layout):
    """Plain-Python ingest of the rules, row by row, for comparison."""
    pos = {r["field_name"]: r["field_index"] for r in layout}
    files = {}
    for r in lines:
        files.setdefault(r["source_file"], []).append(r)
    years = {}
    for name in files:
        m = re.search(r"fy(\d{4})", name)
        c = re.search(r"_(tc1|tc234)_", name)
        years.setdefault(int(m.group(1)), set()).add(c.group(1) if c else None)
    ok_years = {y for y, cs in years.items() if {"tc1", "tc234"} <= cs}
    num = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")

    def as_num(t):
        if t is None:
            return None
        t = t.strip()
        return float(t) if num.match(t) else None

    out = Counter()
    types = dict(config.ROLL_COLUMNS)
    for name, rows in files.items():
        y = int(re.search(r"fy(\d{4})", name).group(1))
        if y not in ok_years:
            continue
        first = [r for r in rows if r["line_no"] == 1]
        width = len(bytes(first[0]["line"]).decode("latin-1").split("\t")) if first else None
        for r in rows:
            f = bytes(r["line"]).decode("latin-1").split("\t")
            if width is not None and len(f) > width + 20:
                continue

            def get(n):
                i = pos[n]
                v = f[i] if i < len(f) else None
                return v if v != "" else None

            rt = get("RECTYPE")
            if rt is None or rt.strip() != "1":
                continue
            parts = [as_num(get(k)) for k in ("BORO", "BLOCK", "LOT")]
            if any(p is None for p in parts):
                continue
            b, bl, lt = (int(p) for p in parts)
            rec = {"bbl": f"{b}{bl:05d}{lt:04d}", "boro": b, "block": bl, "lot": lt,
                   "fiscal_year": f"FY{y}", "tax_year": f"{y - 1}/{y % 100:02d}"}
            for col, lname in config.ROLL_FIELDS.items():
                if col in rec:
                    continue
                rec[col] = as_num(get(lname)) if types[col] == "double" else get(lname)
            out[tuple(rec[c] for c, _ in config.ROLL_COLUMNS)] = 1
    return out


def test_ingest_matches_brute_force(spark, small_dir, scratch):
    lines = spark.read.parquet(f"{small_dir}/roll_lines.parquet")
    layout = spark.read.parquet(f"{small_dir}/roll_layout.parquet")
    out = roll_source.ingest_roll(lines, layout, f"{scratch}/roll")
    got = Counter(tuple(r) for r in out.collect())
    want = brute_force_ingest(lines.collect(), layout.collect())
    assert got == want


def test_resume_writes_only_missing_years_and_is_idempotent(spark, small_dir, scratch):
    lines = spark.read.parquet(f"{small_dir}/roll_lines.parquet")
    layout = spark.read.parquet(f"{small_dir}/roll_layout.parquet")
    full = Counter(tuple(r) for r in roll_source.ingest_roll(lines, layout, f"{scratch}/full").collect())
    root = f"{scratch}/resumed"
    fy = F.regexp_extract("source_file", roll_source.YEAR_PATTERN, 1).try_cast("int")
    roll_source.ingest_roll(lines.where(fy.isin([2020, 2021])), layout, root)
    before = store.written_years(spark, root)
    assert set(before) == {"FY2020", "FY2021"}
    # An interrupted write of FY2022: files on disk, no ledger entry.
    part = roll_source.distinct_roll(roll_source.clean_roll(lines.where(fy == 2022), layout)).limit(5)
    part.write.partitionBy("fiscal_year").parquet(f"{root}/batch-interrupted")
    resumed = Counter(tuple(r) for r in roll_source.ingest_roll(lines, layout, root).collect())
    after = store.written_years(spark, root)
    assert after["FY2020"] == before["FY2020"] and after["FY2021"] == before["FY2021"]
    assert resumed == full
    again = Counter(tuple(r) for r in roll_source.ingest_roll(lines, layout, root).collect())
    assert again == full and store.written_years(spark, root) == after


def test_roll_profile_counts_nulls_per_year_and_column(spark, small_dir):
    from peerval.plans import queries

    roll = queries.roll_ingest(spark, small_dir).toPandas()
    want = {}
    for fy, rows in roll.groupby("fiscal_year"):
        for c in roll.columns:
            nulls = int(rows[c].isna().sum())
            if nulls:
                want[(fy, c)] = (nulls, len(rows))
    got = {(r["fiscal_year"], r["column_name"]): (r["null_count"], r["row_count"]) for r in queries.roll_profile(spark, small_dir).collect()}
    assert got == want


def test_finished_years_are_skipped_by_file_name(spark, scratch):
    rows = [(f"fy{y}_{c}_001.txt", i, b"x") for y in (2020, 2021, 2022) for c in ("tc1", "tc234") for i in range(3)] + [("notes.txt", 1, b"x"), (None, 1, b"x")]
    spark.createDataFrame(rows, "source_file string, line_no long, line binary").write.parquet(f"{scratch}/lines")
    left = roll_source.lines_of_other_years(spark.read.parquet(f"{scratch}/lines"), [2020, 2022])
    assert {r["source_file"] for r in left.collect()} == {"fy2021_tc1_001.txt", "fy2021_tc234_001.txt"} and left.count() == 6
    assert "GreaterThanOrEqual(source_file,fy2021_tc1_001.txt)" in left._jdf.queryExecution().toString()
    assert roll_source.lines_of_other_years(spark.read.parquet(f"{scratch}/lines"), [2020, 2021, 2022]).isEmpty()


def test_lines_of_a_file_are_not_gathered(spark, scratch):
    """However many lines a file has, they are not sent to one task to learn the file's width."""
    names = ("fy2026_tc1_000.txt", "fy2026_tc234_000.txt")
    lines_df(spark, [(n, i, make_line(lot=str(i))) for n in names for i in range(1, 4)]).write.parquet(f"{scratch}/lines")
    lines = spark.read.parquet(f"{scratch}/lines")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        layout = layout_df(spark)
        batch = roll_source.roll_of_records(roll_source.parsed_records(lines, layout), roll_source.file_marks(lines))
        for rows in (roll_source.clean_roll(lines, layout), batch):
            plan = rows._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan and "hashpartitioning(source_file" not in plan.split("BroadcastExchange")[0]
            assert rows.distinct().count() == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_lines_are_split_once(spark):
    lines = lines_df(spark, [("fy2026_tc1_000.txt", 1, make_line())])
    plan = roll_source.parsed_records(lines, layout_df(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_lot_keys_of_unusual_numbers(spark):
    rows = [(1, 23, 4), (5, 99999, 9999), (1, 123456, 4), (12, 3, 4), (0, 3, 4), (1, -3, 4), (1, 3, 10000)]
    keys = spark.createDataFrame(rows, "boro long, block long, lot long").select(roll_source.lot_key(F.col("boro"), F.col("block"), F.col("lot")))
    assert [r[0] for r in keys.collect()] == ["%d%05d%04d" % r for r in rows]


def test_years_are_read_from_file_names_once_a_file(spark):
    files = ["fy2026_tc1_000.txt", "fy2026_tc234_000.txt", "fy2019_tc1_000.txt", "notes.txt"]
    years = roll_source.years_of_files(lines_df(spark, [(f, n, b"") for f in files for n in (1, 2)]))
    assert {tuple(r) for r in years.collect()} == {(2026, True), (2019, False), (None, False)}
