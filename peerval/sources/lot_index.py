"""A table of lots from which a few are read without reading the rest.

Rows are stored in order of their lot key, so most row groups are skipped by the
range of keys they hold, and Bloom filters rule out nearly all others: Parquet
checks both before it reads a column.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Up to so many keys are tested one by one against each row group; for more, join the table instead.
MOST_KEYS = 200


def write_index(lots: DataFrame, path: str, row_group_bytes: int = 16 << 20) -> None:
    """Write ``lots`` in order of ``bbl``, with Bloom filters on it. Lots with a NULL key are kept."""
    ordered = lots.repartitionByRange("bbl").sortWithinPartitions("bbl")
    ordered.write.option("parquet.bloom.filter.enabled#bbl", "true").option("parquet.block.size", row_group_bytes).parquet(path)


def read_lots(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The rows of the given lot keys, at most ``MOST_KEYS``. Unknown keys and None have no rows; repeated keys count once."""
    wanted = sorted({k for k in keys if k is not None})
    if len(wanted) > MOST_KEYS:
        raise ValueError(f"{len(wanted)} keys; join the table for more than {MOST_KEYS}")
    # Separate equalities, since a long IN list is checked by its range alone.
    return spark.read.parquet(path).where(reduce(or_, [F.col("bbl") == k for k in wanted], F.lit(False)))
