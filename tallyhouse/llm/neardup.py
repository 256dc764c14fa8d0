"""Near-duplicate documents by an LSH forest.

Documents are compared by their sets of word shingles.  Each distinct set gets
MinHash values, which make up several sorted orders of all sets.  In an order,
the sets with the longest common prefix stand next to each other, so a set's
candidates are its neighbours: in a crowded region those share a deep prefix,
in a sparse one a shallow prefix is enough.  Candidates are confirmed on the
full sets, and confirmed links are joined to groups.

Confirming takes two rounds.  The first links each set to its closest neighbour
in every order.  The second looks at all neighbours again, but only at pairs
that the first round has left in different groups.  It compares them by longer
signatures, so that few pairs just below the limit reach the full comparison.

Where more sets share a prefix than a set has neighbours, its neighbours are
not all its candidates.  There all signatures of similar sizes are compared, in
blocks spread over the tasks.  Sets that resemble one of another group are then
compared in full, and only the links that join groups leave a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common import bounded_side, saved
from tallyhouse.llm.words import mix, shingles, word_hashes
from tallyhouse.session import shuffle_partitions

ORDERS, DEPTH = 12, 8
NEAR = 32
SHARED = 2  # values of an order that all sets of a crowd have in common
BLOCK_SETS, BLOCK_SHINGLES, BLOCK_SIGNATURES = 512, 1 << 20, 4096
SHORT, LONG = ORDERS * DEPTH, 3 * ORDERS * DEPTH  # values of a signature in the first and in the second round
MASKS = mix(np.arange(1, LONG + 1, dtype=np.uint64)).astype(np.uint32)
PROFILE = "doc_id long, n_shingles long, set_key binary, signature binary"


def shingle_set(text: str | None, k: int) -> np.ndarray:
    return np.unique(shingles(word_hashes(text), k))


def signature(members: np.ndarray, values: int = SHORT) -> bytes:
    """Sixteen bits of the MinHash value under each of ``values`` hash functions; an order's values stand together."""
    masks = MASKS[:values, None]
    x = (members >> np.uint64(32)).astype(np.uint32)
    low = np.full(values, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(x), 4096):
        y = (x[at : at + 4096] ^ masks) * np.uint32(0x9E3779B1)
        y = (y ^ (y >> np.uint32(15))) * np.uint32(0x85EBCA77)
        np.minimum(low, y.min(1), out=low)
    low = low * np.uint32(0xC2B2AE3D)  # the smallest values differ in their low bits only
    return (low >> np.uint32(16)).astype(">u2").tobytes()


def profile_documents(docs: DataFrame, k: int) -> DataFrame:
    """Size, key and signature of each document's shingle set; key and signature are null for empty sets."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signatures = [], [], []
            for text in batch.column(1):
                members = shingle_set(text.as_py(), k)
                sizes.append(len(members))
                keys.append(hashlib.blake2b(members.tobytes(), digest_size=16).digest() if len(members) else None)
                signatures.append(signature(members) if len(members) else None)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(profile, PROFILE)


def long_signatures(texts: DataFrame, k: int) -> DataFrame:
    """(id, signature) of ``texts`` (id, text) with ``LONG`` values each, once per id."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = [signature(shingle_set(text.as_py(), k), LONG) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signatures, pa.binary())], ["id", "signature"])

    return texts.select("id", "text").mapInArrow(sign, "id long, signature binary").groupBy("id").agg(F.min("signature").alias("signature"))


def least_alike(percent: int, values: int) -> float:
    """The limit less five times what an estimate from ``values`` values strays by."""
    share = percent / 100
    return share - 5 * (share * (1 - share) / values) ** 0.5


def neighbours(sets: DataFrame, least: float, apart: bool) -> DataFrame:
    """Candidate pairs (a, b) among ``sets`` (id, signature, group), from every sorted order.

    Signatures must agree in a share of at least ``least``.  With ``apart``,
    all such pairs of different groups among the ``NEAR`` next rows of an order
    count; without it, only each set's best one.  The rows at the edge of a
    partition miss neighbours in that order, but the edges of the other orders
    lie elsewhere.
    """
    width = 2 * DEPTH

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []
        for batch in batches:
            n = len(batch)
            if not n:
                continue
            order, ids, group = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1, 2))
            signs = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint16).reshape(n, -1)
            now = [order, ids, group, signs]
            old = len(kept[0]) if kept else 0
            if old:
                now = [np.concatenate(pair) for pair in zip(kept, now)]
            order, ids, group, signs = now
            best, partner = np.zeros(len(ids)), np.full(len(ids), -1)
            found_a, found_b = [], []
            for step in range(1, min(NEAR, len(ids) - 1) + 1):
                lead = max(old - step, 0)  # pairs of two kept rows were seen with the batch before
                a = np.arange(lead, len(ids) - step)
                fits = (order[a] == order[a + step]) & (signs[a, 0] == signs[a + step, 0]) & (ids[a] != ids[a + step])
                a = a[fits & (group[a] != group[a + step])] if apart else a[fits]
                alike = (signs[a] == signs[a + step]).mean(1)
                a, alike = a[alike >= least], alike[alike >= least]
                if apart:
                    found_a.append(ids[a])
                    found_b.append(ids[a + step])
                else:
                    for one, two in ((a, a + step), (a + step, a)):
                        better = alike > best[one]
                        best[one[better]], partner[one[better]] = alike[better], two[better]
            if not apart:
                at = np.flatnonzero(partner >= 0)
                found_a, found_b = [ids[at]], [ids[partner[at]]]
            if found_a:
                a, b = np.concatenate(found_a), np.concatenate(found_b)
                pairs = np.unique(np.column_stack([np.minimum(a, b), np.maximum(a, b)]), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
            kept = [x[-NEAR:] for x in now]

    # In order o the signature starts with the values of order o.
    turned = [F.concat(F.substring("signature", o * width + 1, 2 * LONG), F.substring("signature", 1, o * width)) for o in range(ORDERS)]
    rows = sets.select("id", "group", F.posexplode(F.array(*turned)).alias("place", "signature"))
    ranged = rows.repartitionByRange(shuffle_partitions(sets.sparkSession), "place", "signature", "id")
    scanned = ranged.sortWithinPartitions("place", "signature", "id").select("place", "id", "group", "signature")
    return scanned.mapInArrow(scan, "a long, b long").distinct()


def confirm(pairs: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets have at least ``percent`` of their union in common."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, np.ndarray] = {}
        for batch in batches:
            good = []
            for one, two in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                if one not in known:  # the pairs of a document mostly follow one another
                    known = {one: shingle_set(one, k)}
                a, b = known[one], shingle_set(two, k)
                if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
                    good.append(False)
                    continue
                common = len(np.intersect1d(a, b, assume_unique=True))
                good.append(100 * common >= percent * (len(a) + len(b) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(good, pa.bool_()))

    left = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    both = left.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def in_blocks(rows: DataFrame, keys: list[str], blocks: Column, wanted: str) -> DataFrame:
    """The ``rows`` of each crowd, those with equal ``keys``, dealt to pairs of blocks (one, two) that are compared on their own.

    ``blocks`` is an aggregate that says how many blocks a crowd needs, and
    ``wanted`` a condition on its count n and its lowest and highest group.
    """
    crowds = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("group").alias("low"), F.max("group").alias("high"), F.ceil(blocks).cast("int").alias("blocks"))
    crowds = bounded_side(saved(crowds.where(f"low < high AND {wanted}").select(*keys, "blocks"), "crowds"))
    dealt = rows.join(crowds, keys).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.withColumns({"one": F.least("block", "_other"), "two": F.greatest("block", "_other")}).drop("_other", "blocks")


def look_alikes(rows: DataFrame, percent: int) -> DataFrame:
    """The ``rows`` (place, start, id, group, size, signature, crowds) of crowds whose signature resembles that of another group's set.

    Sets that are alike differ little in size, so only sets of the same or the
    next band of sizes are compared.  ``crowds`` has a bit for each order in which
    the set is in a crowd: two sets that meet in several orders count in the first.
    """
    least = least_alike(percent, SHORT)

    def compare(table: pa.Table) -> pa.Table:
        group = table.column("group").to_numpy()
        signs = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(len(group), -1)
        seen = np.zeros(len(group), bool)
        crowds, place = table.column("crowds").to_numpy(), table.column("place")[0].as_py()
        starts = signs[:, : ORDERS * DEPTH].reshape(len(group), ORDERS, DEPTH)[:, :place, :SHARED]
        earlier = (crowds[:, None] >> np.arange(place)) & 1 > 0
        for a in range(len(group) - 1):
            alike = np.flatnonzero(group[a + 1 :] != group[a]) + a + 1
            alike = alike[np.count_nonzero(signs[alike] == signs[a], axis=1) >= least * SHORT]
            if place and len(alike):
                alike = alike[~((starts[alike] == starts[a]).all(2) & earlier[a]).any(1)]
            seen[alike] = True
            seen[a] |= len(alike) > 0
        return table.select(["place", "start", "id"]).filter(pa.array(seen))

    band = F.floor(F.log("size") / -np.log(percent / 100)).cast("int")
    banded = rows.withColumn("band", F.explode(F.array(band, band + 1)))
    dealt = in_blocks(banded, ["place", "start", "band"], F.count(F.lit(1)) / BLOCK_SIGNATURES, "n > 1")
    found = dealt.select("place", "start", "band", "one", "two", "id", "group", "signature", "crowds").groupBy("place", "start", "band", "one", "two")
    return found.applyInArrow(compare, "place int, start binary, id long").distinct()


def crowded_links(sets: DataFrame, docs: DataFrame, k: int, percent: int) -> DataFrame:
    """Links (a, b) that join different groups within crowds.

    ``sets`` is (id, group, size, signature).  A crowd is a run of more than
    ``NEAR`` sets that begin alike in one order.  All its signatures are compared
    with one another; only the sets that resemble one of another group meet
    in full.
    """
    least = least_alike(percent, SHORT)

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        ids, group, block = (table.column(c).to_numpy() for c in ("id", "group", "block"))
        signs = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(len(ids), -1)
        sets = [shingle_set(text.as_py(), k) for text in table.column("text")]
        size = np.array([len(s) for s in sets])
        start = np.concatenate([[0], np.cumsum(size)])
        known, member = np.unique(np.concatenate(sets), return_inverse=True)
        second = int(np.searchsorted(block, block[0], side="right"))
        within = second == len(ids)
        found_a, found_b = [], []
        for a in range(second):
            first = a + 1 if within else second
            fits = group[first:] != group[a]
            if fits.any():
                fits[fits] = np.count_nonzero(signs[first:][fits] == signs[a], axis=1) >= least * SHORT
            if not fits.any():
                continue
            own = np.zeros(len(known), np.int64)
            own[member[start[a] : start[a + 1]]] = 1
            common = np.add.reduceat(own[member[start[first] :]], start[first:-1] - start[first])
            fits &= 100 * common >= percent * (size[a] + size[first:] - common)
            for b in first + np.flatnonzero(fits):
                if group[b] != group[a]:  # not joined by an earlier link of this task
                    found_a.append(ids[a])
                    found_b.append(ids[b])
                    group = np.where(group == group[b], group[a], group)
        return pa.table({"a": pa.array(found_a, pa.int64()), "b": pa.array(found_b, pa.int64())})

    starts = F.array(*[F.substring("signature", o * 2 * DEPTH + 1, 2 * SHARED) for o in range(ORDERS)])
    rows = sets.select("id", "group", F.posexplode(starts).alias("place", "start"))
    large = rows.groupBy("place", "start").agg(F.count(F.lit(1)).alias("n"), F.min("group").alias("low"), F.max("group").alias("high"))
    large = bounded_side(saved(large.where((F.col("n") > NEAR) & (F.col("low") < F.col("high"))).select("place", "start"), "large"))
    crowded = saved(rows.select("id", "place", "start").join(large, ["place", "start"]), "crowded")
    places = crowded.groupBy("id").agg(F.bit_or(F.expr("1 << place")).alias("crowds"))
    alike = saved(look_alikes(crowded.join(sets.join(places, "id"), "id"), percent), "alike")
    involved = bounded_side(saved(alike.select("id").distinct(), "alike-ids"))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(involved, "id")
    rows = alike.join(sets.join(involved, "id"), "id")
    blocks = F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("size") / BLOCK_SHINGLES)
    full = in_blocks(rows, ["place", "start"], blocks, "n > 1").join(texts, "id")
    full = full.select("place", "start", "one", "two", "block", "id", "group", "signature", "text")
    return full.groupBy("place", "start", "one", "two").applyInArrow(compare, "a long, b long").distinct()


def connected(links: DataFrame) -> DataFrame:
    """The group of every id that occurs in ``links`` (a, b): (id, group), the group being its smallest id.

    Each turn links all neighbours of an id to the smallest of them, first the
    larger and then the smaller ones, until only stars around the smallest ids
    are left.
    """

    def relink(edges: DataFrame, larger: bool) -> DataFrame:
        lowest = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        moved = edges.join(lowest, "a")
        if larger:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(lowest.select("a", F.col("m").alias("b"))).where("a <> b")

    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = saved(relink(relink(both, True).distinct(), False).distinct(), "links")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("group")).union(edges.select(F.col("b").alias("id"), F.col("b").alias("group")).distinct())


def near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicates among ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Two documents are linked when their sets of ``k``-word shingles have at
    least ``percent`` of their union in common; component_id is the smallest
    doc_id that links lead to.  Equal sets are handled as one.  Documents without
    words are linked with nothing; rows without doc_id come back with nulls.
    """
    profiles = saved(profile_documents(docs, k), "profiles")
    keyed = profiles.where("doc_id IS NOT NULL AND set_key IS NOT NULL")
    first = keyed.groupBy("set_key").agg(F.min(F.struct("doc_id", "signature", "n_shingles")).alias("first"))
    classes = saved(
        first.select("set_key", F.col("first.doc_id").alias("id"), F.col("first.signature").alias("signature"), F.col("first.n_shingles").alias("size")), "classes"
    )
    sets = classes.select("id", F.col("id").alias("group"), "signature")
    closest = saved(neighbours(sets, least_alike(percent, SHORT), apart=False), "closest")
    involved = bounded_side(saved(closest.select(F.col("a").alias("id")).union(closest.select("b")).distinct(), "involved"))
    texts = saved(docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(involved, "id"), "texts")
    links = saved(confirm(closest, texts, k, percent), "confirmed")
    grouped = saved(connected(links), "groups")
    placed = long_signatures(texts, k).join(grouped, "id", "left").withColumn("group", F.coalesce("group", "id")).select("id", "group", "signature")
    across = saved(neighbours(placed, least_alike(percent, LONG), apart=True), "across")
    stars = grouped.where("id <> group").select(F.col("id").alias("a"), F.col("group").alias("b"))
    placed = classes.join(grouped, "id", "left").select("id", F.coalesce("group", "id").alias("group"), "size", "signature")
    crowded = crowded_links(placed, docs, k, percent)
    links = stars.union(confirm(across, texts, k, percent)).union(crowded)  # one link per set stands for all that the first round found
    groups = classes.join(connected(links), "id", "left").select("set_key", F.coalesce("group", "id").alias("component_id"))
    found = profiles.select("doc_id", "n_shingles", "set_key").join(groups, "set_key", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id")
    )
