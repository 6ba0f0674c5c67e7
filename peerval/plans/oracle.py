"""Reference SQL of the jobs, for DuckDB over the same input tables.

Each statement states what one job returns, written from the job's rules
independently of its Spark code, and lives beside that code as a named
constant. The tests run it in DuckDB (with the input tables registered as
views under their names) and compare the rows with the job's.
"""

from __future__ import annotations


def all_sql() -> dict[str, str]:
    from peerval.operators import sales_stats
    from peerval.sources import roll, sales

    return {
        "sales_ingest": sales.CLEAN_SALES_SQL,
        "workbook_inventory": sales.WORKBOOK_INVENTORY_SQL,
        "sale_aggregates": sales_stats.SALE_AGGREGATES_SQL,
        "sale_price_trend": sales_stats.SALE_PRICE_TREND_SQL,
        "sale_price_index": sales_stats.SALE_PRICE_INDEX_SQL,
        "sales_profile": sales.SALES_PROFILE_SQL,
        "roll_file_inventory": roll.ROLL_FILE_INVENTORY_SQL,
        "roll_line_rejects": roll.ROLL_LINE_REJECTS_SQL,
    }
