"""Near-duplicate documents by SimHash fingerprints and a binary-trie self-join.

A document's 64-bit fingerprint sums up its word shingles, so near copies
differ in few bits.  Fingerprints within ``distance`` bits link, and linked
documents form groups.

All pairs are never compared.  Two fingerprints that differ in at most d bits
agree on all but d of the pieces the 64 bits are cut into, so Spark shuffles
each distinct fingerprint once per choice of agreeing pieces.  Inside such a
bucket the sorted fingerprints are a binary trie; the join walks pairs of trie
nodes together from the root, adds up the bits in which they differ and drops
a pair as soon as the error budget is spent.  Pairs of nodes whose leaves are
already linked are dropped too, so a dense cluster of near copies costs about
its size, not its square, and only a star of links leaves each bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clickwise.llm.components import connected_components
from clickwise.llm.frames import LOWER_ASCII, annotate, column, free_name
from clickwise.sources.sinks import persist_table

SHINGLE_WORDS = 4
DISTANCE = 4
HASH_SEED = 42
BITS = 64

# A bucket with more distinct fingerprints than this is cut into parts, and
# every pair of parts is joined by its own task.
BUCKET_ROWS = 20_000
# Expected distinct fingerprints in a bucket; more pieces make smaller buckets.
USUAL_BUCKET = 64
# Rows joined at once in a task, and node pairs followed at once.
ROWS_AT_ONCE = 200_000
PAIRS_AT_ONCE = 500_000


def fingerprint(text: bytes | None, shingle: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a UTF-8 text; 0 if it has no words.

    A bit is set when over half of the shingles' hashes have it; repeated
    shingles count each time, and a text shorter than a shingle is one.
    """
    words = text.translate(LOWER_ASCII).split() if text else []
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    firsts = (ends - lengths)[:len(words) - size + 1].tolist()
    lasts = ends[size - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(firsts, lasts)),
                         np.uint64, len(firsts)).astype(">u8")
    ones = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 65_536):
        block = hashes[part:part + 65_536]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, keep: list[str], name: str, text: str = "text",
                      shingle: int = SHINGLE_WORDS) -> DataFrame:
    """The ``keep`` columns and the struct column ``name`` with the signed fingerprint."""
    def start():
        def run(texts: list[bytes | None]) -> dict[str, list]:
            values = np.array([fingerprint(t, shingle) for t in texts], np.uint64)
            return {"bits": values.view(np.int64)}
        return run
    return annotate(docs, text, keep, name, StructType([StructField("bits", LongType())]), start)


def _agreeing_masks(pieces: int, distance: int) -> list[int]:
    """Bit masks of every choice of ``pieces - distance`` pieces of the 64 bits."""
    edges = [BITS * i // pieces for i in range(pieces + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    chosen = [sum(c) for c in combinations(masks, pieces - distance)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in chosen]


def _pieces(count: int, distance: int) -> int:
    """The fewest pieces whose buckets hold about USUAL_BUCKET of ``count``."""
    pieces = distance + 1
    while (count >> (BITS * (pieces - distance) // pieces)) > USUAL_BUCKET and pieces < 2 * distance:
        pieces += 1
    return pieces


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give the two ends of each link, and all joined to them, one label."""
    while True:
        la, lb = label[a], label[b]
        apart = la != lb
        if not apart.any():
            return label
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        parent = np.arange(len(label))
        np.minimum.at(parent, np.maximum(la, lb), np.minimum(la, lb))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        label = parent[label]


def trie_links(bucket: np.ndarray, bits: np.ndarray, distance: int = DISTANCE) -> np.ndarray:
    """For rows sorted by (bucket, unsigned bits), the smallest row index each
    row is linked to, directly or through others, within its bucket."""
    rows = len(bits)
    near = (bucket[1:] == bucket[:-1]) & (np.bitwise_count(bits[1:] ^ bits[:-1]) <= distance)
    label = np.concatenate([[0], np.where(near, 0, np.arange(1, rows))])
    label = np.maximum.accumulate(label)  # runs of linked neighbours
    edges = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]]))
    ones: dict[int, np.ndarray] = {}

    def changes() -> np.ndarray:
        return np.concatenate([[0], np.cumsum(label[1:] != label[:-1])])

    # A node is a range of rows with a common prefix; the stack holds node
    # pairs [from, to) x [from, to), the bits they differ in, and their depth.
    roots = np.stack([edges[:-1], edges[1:], edges[:-1], edges[1:], np.zeros_like(edges[1:])])
    stack = [(BITS - 1, roots)]
    changed = changes()
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE:
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        a, a_end, b, b_end, _ = pairs
        joined = ((changed[a] == changed[a_end - 1]) & (changed[b] == changed[b_end - 1])
                  & (label[a] == label[b]))
        pairs = pairs[:, ~joined]
        a, a_end, b, b_end, differing = pairs
        leaves = ((a_end - a == 1) & (b_end - b == 1)) | (bit < 0)  # below: equal rows
        if leaves.any():
            x, y = a[leaves], b[leaves]
            linked = np.bitwise_count(bits[x] ^ bits[y]) <= distance
            if linked.any():
                label = _merge(label, x[linked], y[linked])
                changed = changes()
            a, a_end, b, b_end, differing = pairs[:, ~leaves]
        if not len(a):
            continue
        if bit not in ones:
            ones[bit] = np.concatenate([[0], np.cumsum((bits >> np.uint64(bit)) & np.uint64(1),
                                                       dtype=np.int64)])
        count = ones[bit]
        a_mid = a_end - (count[a_end] - count[a])
        b_mid = b_end - (count[b_end] - count[b])
        other = a != b  # the pair (1, 0) of a node with itself repeats (0, 1)
        children = np.concatenate([
            np.stack([a, a_mid, b, b_mid, differing]),
            np.stack([a_mid, a_end, b_mid, b_end, differing]),
            np.stack([a, a_mid, b_mid, b_end, differing + 1]),
            np.stack([a_mid, a_end, b, b_mid, differing + 1])[:, other]], axis=1)
        a, a_end, b, b_end, differing = children
        stack.append((bit - 1, children[:, (a < a_end) & (b < b_end) & (differing <= distance)]))
    return label


def _bucket_links(distance: int):
    """Arrow batches of (bucket, bits, id), sorted by bucket, to (a, b) links."""
    def links(rows: list[np.ndarray]) -> pa.RecordBatch:
        bucket, bits, ids = rows
        bits = bits.view(np.uint64)
        order = np.lexsort((bits, bucket))
        bucket, bits, ids = bucket[order], bits[order], ids[order]
        label = trie_links(bucket, bits, distance)
        moved = np.flatnonzero(label != np.arange(len(label)))
        return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[label[moved]])],
                                          names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            if sum(len(h[0]) for h in held) < ROWS_AT_ONCE:
                continue
            rows = [np.concatenate(c) for c in zip(*held)]
            cut = int(np.argmax(rows[0] == rows[0][-1]))  # the last bucket may go on
            if cut:
                yield links([c[:cut] for c in rows])
            held = [[c[cut:] for c in rows]]
        if held:
            yield links([np.concatenate(c) for c in zip(*held)])
    return run


def near_links(nodes: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) between the ids of distinct fingerprints (``bits``, ``id``)
    that connect every two fingerprints within ``distance`` bits, if not
    directly then through other links."""
    masks = _agreeing_masks(_pieces(nodes.count(), distance), distance)
    choices = F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)]))
    rows = nodes.select(choices.alias("bucket"), "bits", "id")
    crowded = (rows.groupBy("bucket").count().filter(F.col("count") > BUCKET_ROWS)
               .select("bucket", F.ceil(F.col("count") * 2 / BUCKET_ROWS).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    partners = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: other != part)
    pair = F.transform(partners, lambda other: F.xxhash64(
        "bucket", F.least(part, other), F.greatest(part, other)))
    spread = rows.join(crowded, "bucket", "left").select(
        F.explode(F.when(F.col("parts").isNull(), F.array("bucket")).otherwise(pair))
        .alias("bucket"), "bits", "id")
    return (spread.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(_bucket_links(distance), "a bigint, b bigint"))


def near_duplicate_groups(docs: DataFrame, distance: int = DISTANCE,
                          shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Per document: its fingerprint as 16 hex digits and its group.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document itself included.  Equal texts have equal fingerprints, and texts
    without words (null, empty) all have fingerprint zero; they link like any
    other.  Rows with a null ``doc_id`` link nothing and get a null group;
    repeated rows are returned each time.
    """
    spark = docs.sparkSession
    hashed = with_fingerprints(docs, ["doc_id"], "simhash", shingle=shingle)
    prints = persist_table(spark, "simhash",
                           hashed.select("doc_id", F.col("simhash.bits").alias("bits")))
    nodes = persist_table(spark, "simhash", prints.filter(F.col("doc_id").isNotNull())
                          .groupBy("bits").agg(F.min("doc_id").alias("id"),
                                               F.max("doc_id").alias("last")))
    groups = connected_components(spark, near_links(nodes.select("bits", "id"), distance))
    # Only copies and linked fingerprints need a look-up; the rest stand alone.
    moved = persist_table(spark, "simhash", nodes.join(groups, F.col("id") == F.col("node"), "left")
                          .filter((F.col("id") != F.col("last")) | F.col("node").isNotNull())
                          .select("bits", F.coalesce("component", "id").alias("component")))
    return prints.join(moved, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
        .alias("component_id"))


def keep_one_per_group(docs: DataFrame, distance: int = DISTANCE,
                       shingle: int = SHINGLE_WORDS) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    Of repeated rows with one ``doc_id`` one stays.  Rows without an id cannot
    be told apart and all stay.
    """
    groups = near_duplicate_groups(docs, distance, shingle)
    name = free_name(docs, "kept_id")
    kept = groups.filter(F.col("doc_id") == F.col("component_id")).select(
        F.col("doc_id").alias(name)).distinct()
    first = docs.join(kept, column("doc_id") == column(name), "left_semi")
    return first.dropDuplicates(["doc_id"]).union(docs.filter(column("doc_id").isNull()))
