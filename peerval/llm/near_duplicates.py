"""Groups of near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

1. Each document gets 128 minima of its word shingles' hashes. Bands of four
   minima give 32 candidate keys; of the minima themselves only four bits each
   are kept, 64 bytes a document. Documents with equal sets are one from here on.
2. Documents that share a key are compared by counting equal bits, corrected for
   chance. Those that may reach the threshold are linked into families.
3. Within a family the full sets decide which documents are linked, and the
   linked ones form a group.

Two documents at the threshold share no key once in twenty million times (0.59
to the power 32). Keys or families of many documents are split into blocks and
every two blocks are compared in a task of their own; a task gives one row per
document at most, not one per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerval.llm.text import byte_table, mixed, reliable_checkpoint, runs, slices, utf8, words

SHINGLE_WORDS = 5
PERCENT = 80  # least share of common shingles, in percent
BANDS, ROWS, BITS = 32, 4, 4
MARGIN = 4.0  # standard errors by which an estimate may miss the threshold
BLOCK = 1024  # documents of one key or family compared with as many others in a task
SPACES = byte_table(b" \t\n\r\x0b\x0c")
_NIBBLES = np.uint64(0x1111111111111111)
_random = np.random.default_rng(20)
_FLIPS = _random.integers(0, 1 << 32, (BANDS * ROWS, 1), np.uint32)
_FACTORS = _random.integers(0, 1 << 31, (BANDS * ROWS, 1), np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its word shingles; fewer words than ``size`` are one shingle."""
    found = words(*utf8(column), SPACES)
    n_words = np.diff(found.first)
    counts = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
    at, stop = runs(found.first[:-1], counts), np.repeat(found.first[1:], counts)
    padded, hashes = np.append(found.hashes, np.zeros(size, np.uint64)), np.zeros(len(at), np.uint64)
    for i in range(size):
        hashes = mixed(hashes + np.where(at + i < stop, padded[at + i], np.uint64(0)) + np.uint64(i + 1))
    ends = np.cumsum(counts).tolist()
    return (np.unique(hashes[a:b]) for a, b in zip([0, *ends], ends))


def signature(shingles: np.ndarray) -> tuple[np.ndarray, bytes]:
    """The band keys of a non-empty set and the packed low bits of its minima."""
    minima = (((shingles >> np.uint64(32)).astype(np.uint32) ^ _FLIPS) * _FACTORS).min(1)
    bands = minima.reshape(BANDS, ROWS).astype(np.uint64)
    keys = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        keys = mixed(keys + bands[:, i])
    low = (minima & np.uint32((1 << BITS) - 1)).astype(np.uint8)
    return keys.view(np.int64), (low[::2] | low[1::2] << 4).tobytes()


def similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated set similarity of packed signatures, corrected for bits that are equal by chance."""
    bits = one ^ others
    bits |= bits >> np.uint64(1)
    bits |= bits >> np.uint64(2)
    equal = 1 - np.bitwise_count(bits & _NIBBLES).sum(-1) / (BANDS * ROWS)
    return (equal - 2**-BITS) / (1 - 2**-BITS)


def stars(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For members 0 to n-1 the lowest member each is connected with; ``linked(i, others)`` tells which are linked to i."""
    lowest, left = np.arange(n), np.arange(n)
    while len(left) > 1:
        first, queue, left = left[0], [left[0]], left[1:]
        while queue and len(left):
            hit = linked(queue.pop(), left)
            lowest[left[hit]] = first
            queue += left[hit].tolist()
            left = left[~hit]
    return lowest


def _whole_groups(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by ``names`` in tables that end with a group, and where each group starts, with the end."""
    kept = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if kept and any(kept[-1].column(name)[-1] != batch.column(name)[0] for name in names):
            yield _with_starts(kept, names)
            kept = []
        changes = np.flatnonzero(np.any([np.diff(batch.column(name).to_numpy()) != 0 for name in names], axis=0))
        if len(changes):
            last = int(changes[-1]) + 1
            yield _with_starts([*kept, batch.slice(0, last)], names)
            kept = [batch.slice(last)]
        else:
            kept.append(batch)
    if kept:
        yield _with_starts(kept, names)


def _with_starts(parts: list[pa.RecordBatch], names: list[str]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(parts).combine_chunks()
    changes = np.any([np.diff(table[name].to_numpy()) != 0 for name in names], axis=0)
    return table, np.concatenate(([0], np.flatnonzero(changes) + 1, [table.num_rows]))


def _edges(ids: np.ndarray, lowest: np.ndarray) -> pa.RecordBatch:
    moved = ids != lowest
    return pa.record_batch({"node": pa.array(ids[moved]), "low": pa.array(lowest[moved])})


def _in_blocks(members: DataFrame, key: str) -> DataFrame:
    """Members of each key with at least two, once for every pair of blocks that the member's block is in."""
    sizes = members.groupBy(key).agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.least(own, other) * 65536 + F.greatest(own, other))
    return members.join(sizes, key).select(*members.columns, F.explode(pairs).alias("block"))


def components(edges: DataFrame) -> DataFrame:
    """Lowest node that each node is connected with, for all nodes but the lowest ones: ``node``, ``low``.

    Alternates between linking each node's higher neighbours and its lower ones
    to the lowest neighbour, until only stars are left.
    """
    def state(of: DataFrame) -> tuple:
        return tuple(of.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())

    edges = reliable_checkpoint(edges.distinct())
    before, now = None, state(edges)
    while before != now and now[0]:
        both = edges.union(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("lowest"))
        higher = both.join(lowest, "node").where("low > node").select(F.col("low").alias("node"), F.col("lowest").alias("low")).distinct()
        lowest = higher.groupBy("node").agg(F.min("low").alias("lowest"))
        lower = higher.join(lowest, "node").select(F.explode(F.array(F.struct(F.col("low").alias("node"), "lowest"), F.struct("node", "lowest"))).alias("edge"))
        edges = reliable_checkpoint(lower.select("edge.node", F.col("edge.lowest").alias("low")).where("node <> low").distinct())
        before, now = now, state(edges)
    return edges


def groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """For each document its id, ``n_shingles`` and ``component_id``, the lowest id of its near-duplicate group.

    Two documents are linked if at least ``percent`` percent of all their
    distinct shingles are common to both; groups are what links connect. Words
    are lower-case (A-Z) runs without ASCII white space. Null texts and texts
    without words have no shingles and stand alone. Ids are integers, not null.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    least = percent / 100 - MARGIN * (percent * (100 - percent) / 1e4 / (BANDS * ROWS)) ** 0.5 / (1 - 2**-BITS)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sizes, digests, keys, packed = [], [], [], []
            for found in shingle_sets(batch.column("text"), shingle_words):
                key, bits = signature(found) if len(found) else (None, None)
                sizes.append(len(found))
                digests.append(blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                keys.append(key)
                packed.append(bits)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()), "digest": pa.array(digests, pa.binary()),
                "keys": pa.array(keys, pa.list_(pa.int64())), "bits": pa.array(packed, pa.binary()),
            })

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in _whole_groups(batches, ["key", "block"]):
            ids = table["doc_id"].to_numpy()
            bits = np.frombuffer(utf8(table["bits"].combine_chunks())[0], np.uint64).reshape(len(ids), -1)
            lowest, sizes = ids.copy(), np.diff(starts)
            pair = starts[:-1][sizes == 2]
            near = pair[similarity(bits[pair], bits[pair + 1]) >= least]
            lowest[near + 1] = ids[near]
            for a, b in zip(starts[:-1][sizes > 2].tolist(), starts[1:][sizes > 2].tolist()):
                own = bits[a:b]
                lowest[a:b] = ids[a + stars(b - a, lambda i, others: similarity(own[i], own[others]) >= least)]
            yield _edges(ids, lowest)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [s.tobytes() for s in shingle_sets(batch.column("text"), shingle_words)]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "family": batch.column("family"), "shingles": pa.array(found, pa.binary())})

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in _whole_groups(batches, ["family", "block"]):
            ids = table["doc_id"].to_numpy()
            lowest = ids.copy()
            data, offsets = utf8(table["shingles"].combine_chunks())
            shingles, offsets = data.view(np.uint64), offsets // 8
            for a, b in zip(starts.tolist(), starts[1:].tolist()):
                lowest[a:b] = ids[a + _linked_by_sets(shingles[offsets[a] : offsets[b]], np.diff(offsets[a : b + 1]), percent)]
            yield _edges(ids, lowest)

    signatures = reliable_checkpoint(docs.mapInArrow(signed, "doc_id long, n_shingles long, digest binary, keys array<long>, bits binary"))
    equal = signatures.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    single = signatures.join(equal.select("doc_id"), "doc_id", "left_semi")
    keyed = _in_blocks(single.select(F.explode("keys").alias("key"), "doc_id"), "key").join(single.select("doc_id", "bits"), "doc_id")
    keyed = keyed.select("key", "block", "doc_id", "bits").repartition("key", "block").sortWithinPartitions("key", "block", "doc_id")
    families = components(keyed.mapInArrow(candidates, "node long, low long"))
    members = families.select(F.col("node").alias("doc_id"), F.col("low").alias("family")).union(families.select("low", "low").distinct())
    filled = docs.join(members, "doc_id").select("doc_id", "text", "family").mapInArrow(sets, "doc_id long, family long, shingles binary")
    blocks = _in_blocks(members, "family").select("doc_id", "block")
    filled = filled.join(blocks, "doc_id").repartition("family", "block").sortWithinPartitions("family", "block", "doc_id")
    linked = components(filled.select("family", "block", "doc_id", "shingles").mapInArrow(confirmed, "node long, low long"))
    group = equal.join(linked, equal["doc_id"] == linked["node"], "left").select("digest", F.coalesce("low", "doc_id").alias("component_id"))
    return signatures.select("doc_id", "n_shingles", "digest").join(group, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _linked_by_sets(shingles: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set the lowest one it is connected with by links of at least ``percent`` percent."""
    values, column, shared = np.unique(shingles, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    common = shared[column] > 1  # a shingle of one set alone is in no intersection
    places = np.cumsum(shared > 1) - 1
    owner, column = owner[common], places[column[common]]
    held = np.zeros((len(sizes), int((shared > 1).sum())), np.uint8)
    held[owner, column] = 1
    bounds = np.searchsorted(owner, np.arange(len(sizes) + 1))

    def linked(i: int, others: np.ndarray) -> np.ndarray:
        both = held[others][:, column[bounds[i] : bounds[i + 1]]].sum(1, dtype=np.int64)
        return 100 * both >= percent * (sizes[i] + sizes[others] - both)

    return stars(len(sizes), linked)


def _told_apart(docs: DataFrame) -> DataFrame:
    """The distinct rows with a number each in ``_node``: the id, or a hash of the row where ids are null or shared.

    Such hashes are above 2^62, so that rows with an id of their own rank before them.
    """
    row = F.xxhash64(*docs.columns).bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    docs = docs.withColumn("_row", row)
    shared = docs.groupBy("doc_id").agg(F.min("_row").alias("low"), F.max("_row").alias("high")).where("low <> high")
    docs = docs.join(shared.select("doc_id", F.lit(True).alias("_shared")), "doc_id", "left")
    node = F.when(F.col("doc_id").isNull() | F.col("_shared"), F.col("_row")).otherwise(F.col("doc_id").cast("long"))
    return reliable_checkpoint(docs.withColumn("_node", node).drop("_row", "_shared").dropDuplicates(["_node"]))


def deduplicated(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The documents of lowest id in their near-duplicate groups, with their own columns.

    Of repeated rows one stays. Rows without an id, and different rows that share
    one, are documents too; in a group they rank behind those with their own id.
    """
    ids = docs.groupBy("doc_id").agg(F.count("*").alias("n"))
    if ids.where("doc_id is null or n > 1").isEmpty():
        found = groups(docs, shingle_words, percent)
        return docs.join(found.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
    apart = _told_apart(docs)
    found = groups(apart, shingle_words, percent, doc_id="_node").where("doc_id = component_id")
    return apart.join(found.select(F.col("doc_id").alias("_node")), "_node", "left_semi").select(*docs.columns)
