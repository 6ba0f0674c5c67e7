"""Keeping peer labels up to date when single records change.

A changed value alters the median of its peer group, and a group that gains or
loses members may pass the least size either way: then all its records leave
or enter the next, coarser level. Everything else stays as it is. So the
cascade is followed level by level with only the records whose part in that
level has changed (``moved``), and the groups that hold them are the only ones
measured again. All others keep their stored labels.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerval import config
from peerval.functions.expr import label_of
from peerval.operators.peers import has_keys, usable_levels, written
from peerval.operators.quantiles import with_group_quantiles

RESULT = ("status", "peer_level", "peer_size", "peer_median")


def _waits_at(level: int):
    """Whether a stored record took part in ``level``: it has a value and no finer level resolved it."""
    return F.col("v").isNotNull() & (F.col("peer_level").isNull() | (F.col("peer_level") >= level))


def relabelled(
    labels: DataFrame,
    changes: DataFrame,
    ids: tuple[str, ...] = ("bbl", "seq"),
    levels=config.PEER_LEVELS,
    threshold: float = config.THRESHOLD,
    min_size: int = config.MIN_GROUP_SIZE,
) -> DataFrame:
    """Records whose peer group was measured again: ``ids``, the value ``v`` and the new label columns.

    ``labels`` is a result of ``classify_peers`` for one year, one row per id,
    and stored: it is read once per level. ``changes`` holds one row per
    changed record, its ids and ``new_v`` (NULL: no value any more); ids that
    ``labels`` lacks are ignored. The other records of ``labels`` keep their
    labels; together they are what labelling everything anew would give.
    """
    ids = list(ids)
    level_keys = usable_levels(labels.columns, levels)
    keys_used = level_keys[0]
    columns = [*ids, *keys_used, "v", "peer_level"]
    # moved: old value and level, the new value, and whether a level still has to resolve the record.
    moved = labels.select(*columns).join(changes.select(*ids, "new_v"), ids).where(~F.col("v").eqNullSafe(F.col("new_v")))
    moved = written(moved.withColumn("waits", F.col("new_v").isNotNull()))
    without_value = moved.where(~F.col("waits"))
    results = [_unknown(without_value, ids)]
    for level, keys in enumerate(level_keys):
        touched = moved.where(has_keys(keys)).select(*keys).distinct()
        others = (
            labels.select(*columns)
            .where(_waits_at(level) & has_keys(keys))
            .join(touched, keys, "left_semi")
            .join(moved.select(*ids), ids, "left_anti")
            .withColumns({"new_v": F.col("v"), "waits": F.lit(True)})
        )
        members = others.unionByName(moved.where(F.col("waits") & has_keys(keys)))
        sized = written(with_group_quantiles(members, keys, "new_v", [0.5], ["peer_median"]).withColumnRenamed("n", "peer_size"))
        resolved = F.col("peer_size") >= min_size
        results.append(
            sized.where(resolved).select(
                *ids,
                F.col("new_v").alias("v"),
                label_of(F.col("new_v"), F.col("peer_median"), threshold).alias("status"),
                F.lit(level).alias("peer_level"),
                "peer_size",
                "peer_median",
            )
        )
        # The next level sees a difference where a record now waits and did not, or the reverse, or waits with another value.
        after = sized.withColumn("waits", ~resolved).select(*moved.columns).unionByName(
            moved.where(~(F.col("waits") & has_keys(keys)))
        )
        waited = _waits_at(level + 1)
        same = (F.col("waits") == waited) & (~F.col("waits") | F.col("v").eqNullSafe(F.col("new_v")))
        moved = written(after.where(~same))
    results.append(_unknown(moved.where("waits"), ids))
    return reduce(lambda a, b: a.unionByName(b), results)


def _unknown(rows: DataFrame, ids: list[str]) -> DataFrame:
    """``rows`` as records that no peer group resolves."""
    return rows.select(
        *ids,
        F.col("new_v").alias("v"),
        F.lit(config.UNKNOWN).alias("status"),
        F.lit(None).cast("int").alias("peer_level"),
        F.lit(None).cast("bigint").alias("peer_size"),
        F.lit(None).cast("double").alias("peer_median"),
    )


def refreshed(labels: DataFrame, renewed: DataFrame, ids: tuple[str, ...] = ("bbl", "seq")) -> DataFrame:
    """``labels`` with the values and label columns of ``renewed``, and the earlier label columns as ``old_*``."""
    new = renewed.select(*ids, F.lit(True).alias("_hit"), *[F.col(c).alias(f"_{c}") for c in ("v", *RESULT)])
    current = {c: F.when(F.col("_hit"), F.col(f"_{c}")).otherwise(F.col(c)) for c in ("v", *RESULT)}
    return labels.join(new, list(ids), "left").select(
        *[current[c].alias(c) if c in current else F.col(c) for c in labels.columns],
        *[F.col(c).alias(f"old_{c}") for c in RESULT],
    )


def label_changes(table: DataFrame) -> DataFrame:
    """Rows of a ``refreshed`` table whose label, level, group size or median is another than before."""
    return table.where(~reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in RESULT]))
