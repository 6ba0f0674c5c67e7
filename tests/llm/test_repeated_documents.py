"""Deduplication of tables with repeated rows and null or shared ids."""

from __future__ import annotations

from peerval.llm import near_duplicates


def test_repeated_rows_and_null_or_shared_ids(spark):
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(30)) for name in "abcd")
    rows = [(1, one, "x")] * 5 + [(2, one, "x"), (None, one, "x"), (None, two, "x"), (None, two, "x"), (None, two, "y"), (None, None, "x")]
    rows += [(3, three, "x"), (3, four, "x"), (4, four + " end", "x"), (5, None, "x"), (5, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = near_duplicates.deduplicated(docs)
    assert found.columns == docs.columns
    kept = sorted(((row.doc_id or 0, row.text or "") for row in found.collect()))
    assert kept == sorted([(1, one), (0, two), (0, ""), (3, three), (4, four + " end"), (5, "")])
