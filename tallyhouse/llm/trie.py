"""The prefix trie of conversations, to train shared openings only once.

Conversations are sorted by their turns, so all that begin alike stand next to
each other.  How many turns each has in common with the one before it (LCP)
goes into a sparse table of minima over runs of 1, 2, 4 ... rows.  With it every
prefix searches by halving steps how far to the left and to the right the rows
begin with it: its members.  No prefix waits for another one.

That happens in blocks of sorted rows.  A prefix whose members reach the edge
of a block may go on in the next one; those, two paths for each block, are put
together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common import bounded_side, saved
from tallyhouse.session import shuffle_partitions

WORD = r"[^\x20\x09-\x0D]+"
TURN = 16  # bytes that stand for a turn
IDS_AT_ONCE = 4096
PARTS = """path binary, parent binary, depth long, words long, conv_id long, parent_conv_id long,
    n_convs long, n_children long, n_leaves long, saved_tokens long, ends string, first_end long"""
EMPTY = hashlib.sha256(b"").hexdigest()


def sparse_table(values: np.ndarray) -> list[np.ndarray]:
    """Row k holds the minimum of the 2^k values from each place on."""
    rows = [values]
    while 2 ** len(rows) <= len(values):
        last, half = rows[-1], 2 ** (len(rows) - 1)
        rows.append(np.minimum(last[:-half], last[half:]))
    return rows


def range_minimum(table: list[np.ndarray], low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The least value from ``low`` to ``high``, both included, from two runs that overlap."""
    level = np.frexp((high - low + 1).astype(float))[1] - 1
    out = np.empty(len(low), table[0].dtype)
    for k in np.unique(level):
        at = level == k
        out[at] = np.minimum(table[k][low[at]], table[k][high[at] - 2**k + 1])
    return out


def extents(shared: np.ndarray, row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and last row that begin with the same ``depth`` turns as ``row``.

    ``shared`` has for each row the turns in common with the row before it.
    """
    table, low, high = sparse_table(shared), row.copy(), row.copy()
    for k in range(len(table) - 1, -1, -1):
        step, runs = 2**k, table[k]
        start = np.maximum(low - step + 1, 0)
        low = np.where((low >= step) & (runs[start] >= depth), low - step, low)
        start = np.minimum(high + 1, len(runs) - 1)
        high = np.where((high + step < len(shared)) & (runs[start] >= depth), high + step, high)
    return low, high


def joined_ids(ids: np.ndarray) -> str:
    return ",".join(map(str, ids.tolist()))


def block_nodes(conv_id: np.ndarray, turns: list[bytes], words: np.ndarray) -> pa.Table:
    """The nodes (see ``PARTS``) of sorted conversations; ``words`` has the word counts of all their turns.

    Nodes that may go on outside the block have a ``path``.  Their counts leave
    out other such nodes, and their ends are the ids themselves, in pieces.
    """
    length = np.array([len(t) // TURN for t in turns])
    offset = np.concatenate([[0], np.cumsum(length)])
    code = np.frombuffer(b"".join(turns), np.uint64).reshape(-1, 2)
    row, depth = np.repeat(np.arange(len(turns)), length), np.arange(offset[-1]) - np.repeat(offset[:-1], length)
    before = np.maximum(row - 1, 0)
    same = (row > 0) & (depth < length[before])
    same[same] = (code[same] == code[(offset[before] + depth)[same]]).all(1)
    differs = np.append(np.flatnonzero(~same), len(same))
    first = differs[np.searchsorted(differs, offset[:-1])]
    shared = np.minimum(first - offset[:-1], length)

    # Every prefix of every row is a candidate; from depth 0, the root.
    many = length + 1
    start = np.concatenate([[0], np.cumsum(many)])
    row = np.repeat(np.arange(len(turns)), many)
    depth = np.arange(start[-1]) - np.repeat(start[:-1], many)
    low, high = extents(shared, row, depth)
    own = low == row  # the others were found from an earlier row as well
    node = (np.cumsum(own) - 1)[start[low] + depth]
    row, depth, high, parent = row[own], depth[own], high[own], np.where(depth > 0, np.roll(node, 1), -1)[own]
    last_words = np.where(depth > 0, words[np.minimum(offset[row] + depth - 1, max(len(words) - 1, 0))] if len(words) else 0, 0)
    members = high - row + 1
    least = range_minimum(sparse_table(conv_id), row, high)
    edge = (row == 0) | (high == len(turns) - 1)
    ends = np.bincount(node[start[1:] - 1], minlength=len(row))

    # Rows are sorted, so a node's subtree are the nodes from itself to the last one that begins in its rows.
    until = np.searchsorted(row, high, side="right")
    children = np.bincount(parent[(parent >= 0) & ~edge], minlength=len(row))
    leaf = (until == np.arange(len(row)) + 1) & ~edge
    saving = np.where(edge, 0, (members - 1) * last_words)
    leaves, saving = (np.concatenate([[0], np.cumsum(x)]) for x in (leaf, saving))
    leaves, saving = leaves[until] - leaves[:-1], saving[until] - saving[:-1]

    # An edge node counts only what hangs below it without another edge node in between.
    for total in (leaves, saving):
        inner = edge & (parent >= 0)
        np.subtract.at(total, parent[inner], total[inner].copy())
    path: dict[int, bytes] = {-1: b""}
    for i in np.flatnonzero(edge):
        at = offset[row[i]] + depth[i] - 1
        path[i] = hashlib.blake2b(path[parent[i]] + (code[at].tobytes() if depth[i] else b""), digest_size=16).digest()
    above = parent.clip(0)
    ids = [conv_id[r : r + n] for r, n in zip(row, ends)]
    digests = [EMPTY if not n else None if e else hashlib.sha256(joined_ids(i).encode()).hexdigest() for i, n, e in zip(ids, ends, edge)]
    nodes = pa.table({
        "path": pa.array([path.get(i) for i in range(len(row))], pa.binary()),
        "parent": pa.array([path.get(p) if p >= 0 else None for p in parent], pa.binary()),
        "depth": depth, "words": last_words, "conv_id": least,
        "parent_conv_id": pa.array(least[above], mask=(parent < 0) | edge[above]),
        "n_convs": members, "n_children": children, "n_leaves": leaves, "saved_tokens": saving,
        "ends": pa.array(digests, pa.string()), "first_end": pa.nulls(len(row), pa.int64()),
    })
    pieces = [(path[i], part) for i in np.flatnonzero(edge) for part in np.split(ids[i], range(IDS_AT_ONCE, len(ids[i]), IDS_AT_ONCE)) if len(part)]
    rest = {"path": pa.array([p for p, _ in pieces], pa.binary()), "ends": pa.array([joined_ids(i) for _, i in pieces], pa.string()), "first_end": pa.array([i[0] for _, i in pieces], pa.int64())}
    return pa.concat_tables([nodes, pa.table(rest)], promote_options="default")


def hashed_ends(pieces: DataFrame) -> DataFrame:
    """(path, ends): the digest of each path's ids, read in order and never held together."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for now, ids in zip(batch["path"].to_pylist(), batch["ends"].to_pylist()):
                if now != path:
                    done.append((path, state.hexdigest()))
                    path, state = now, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(ids.encode())
            done = [d for d in done if d[0] is not None]
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.binary()), pa.array([h for _, h in done], pa.string())], ["path", "ends"])
        if path is not None:
            yield pa.RecordBatch.from_arrays([pa.array([path], pa.binary()), pa.array([state.hexdigest()])], ["path", "ends"])

    ordered = pieces.repartition("path").sortWithinPartitions("path", "first_end")
    return ordered.select("path", "ends").mapInArrow(digest, "path binary, ends string")


def whole_edges(parts: DataFrame) -> DataFrame:
    """The nodes that reach over block edges, put together from their ``parts``."""
    counted = parts.where("path IS NOT NULL AND first_end IS NULL").groupBy("path").agg(
        *[F.first(c).alias(c) for c in ("parent", "depth", "words")], F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
    )
    counted = saved(counted, "edges")
    inner = counted.where("parent IS NOT NULL").groupBy(F.col("parent").alias("path")).agg(F.count(F.lit(1)).alias("_inner"))
    edges = counted.join(inner, "path", "left").withColumn("n_children", F.col("n_children") + F.coalesce("_inner", F.lit(0))).drop("_inner")
    edges = edges.withColumn("n_leaves", F.col("n_leaves") + (F.col("n_children") == 0).cast("long"))
    edges = saved(edges.withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")).withColumn("_up", F.col("parent")), "edges")
    while not edges.where("_up IS NOT NULL").isEmpty():
        # Sums reach 1, 2, 4 ... levels up: each node hands its own to the node that many levels above it.
        gained = edges.where("_up IS NOT NULL").groupBy(F.col("_up").alias("path")).agg(F.sum("n_leaves").alias("_leaves"), F.sum("saved_tokens").alias("_saved"))
        further = edges.select(F.col("path").alias("_up"), F.col("_up").alias("_next"))
        edges = edges.join(gained, "path", "left").join(further, "_up", "left").select(
            "path", "parent", "depth", "words", "conv_id", "n_convs", "n_children",
            (F.col("n_leaves") + F.coalesce("_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("saved_tokens") + F.coalesce("_saved", F.lit(0))).alias("saved_tokens"), F.col("_next").alias("_up"),
        )
        edges = saved(edges, "edges")
    return edges.drop("_up")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every distinct opening of the ``conversations`` (conv_id, turns: array of role and text), one row each.

    Returns conv_id (the smallest of its members, the conversations that begin
    with it), depth (its turns; the root has none), parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens (words that need not be read again if
    each opening in its subtree is trained once) and ends_sha256 (digest of the
    ids, ascending and joined by commas, of the conversations that end here).
    Missing turns, roles and texts count as empty; rows without conv_id are left
    out, and repeated ones count each time.
    """
    turns = F.transform(F.coalesce("turns", F.array()), lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    code = F.transform("turns", lambda t: F.md5(F.concat(F.length(t["role"]).cast("string"), F.lit(" "), t["role"], t["text"]).cast("binary")))
    slim = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), turns.alias("turns")).select(
        "conv_id", F.unhex(F.array_join(code, "")).alias("key"), F.transform("turns", lambda t: F.regexp_count(t["text"], F.lit(WORD)).cast("long")).alias("words")
    )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = block_nodes(batch["conv_id"].to_numpy(), batch["key"].to_pylist(), batch["words"].flatten().to_numpy())
                yield from found.combine_chunks().to_batches()

    ranged = saved(slim, "openings").repartitionByRange(shuffle_partitions(conversations.sparkSession), "key", "conv_id").sortWithinPartitions("key", "conv_id")
    parts = saved(ranged.mapInArrow(blocks, PARTS), "nodes")
    edges = saved(whole_edges(parts), "edges")
    names = bounded_side(edges.select(F.col("path").alias("parent"), F.col("conv_id").alias("_above")))
    edges = edges.join(hashed_ends(parts.where("first_end IS NOT NULL").select("path", "ends", "first_end")), "path", "left")
    columns = ["parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]
    nodes = parts.where("path IS NULL").select(columns).unionByName(edges.withColumn("parent_conv_id", F.lit(None).cast("long")).select(columns))
    return nodes.join(names, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "_above").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", F.lit(EMPTY)).alias("ends_sha256"),
    )
