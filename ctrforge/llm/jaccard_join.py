"""Exact Jaccard self-join of documents on word shingles, by PartEnum signatures.

Documents become sets of hashed word shingles (Arasu, Ganti and Kaushik,
"Efficient Exact Set-Similarity Joins"). Within a band of set sizes, a Jaccard
bound caps the number of elements k in which two linked sets differ. The hash
domain is cut into groups of three partitions; with more than k/2 groups, two
linked sets differ in at most one partition of some group, so one pair of its
partitions is equal in both. Every set emits a signature for each pair of
partitions in each group, and sets that share none cannot be linked.

Signatures only find clusters of sets that may be linked. Large clusters are first
split by short sketches of the sets, which rule out most links without the texts.
Inside a cluster the sets themselves are compared, in blocks of bounded size, and
connected components of the true links give the classes. Equal sets are one node from the
start, so exact copies cost nothing after the first scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrforge.llm.bloom import flag_possible
from ctrforge.llm.components import components
from ctrforge.llm.tables import row_keys, salted_lookup, text_steps
from ctrforge.llm.wordhash import mix, shingle_sets
from ctrforge.sources.store import stage

#: Upper over lower end of a band of set sizes.
BAND_RATIO = 1.25
#: Groups made beyond those needed, as a share of them.
SPARE_GROUPS = 0.1
#: Documents from which frequent shingles are counted, and the share of them that makes one frequent.
FREQUENT_SAMPLE, FREQUENT_SHARE = 5000, 0.001
#: Signatures that one task packs, and that one part of their domain holds, about.
PART_SIGNATURES = 1 << 18
#: Set elements per block of sets that one task compares with another block.
BLOCK_ELEMENTS = 1 << 19
#: Sketches per block that one task compares with another block.
BLOCK_SKETCHES = 1 << 14

_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F))


def _band_start(band: int) -> int:
    """Smallest set size of a band: 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, ..."""
    return _starts(band + 1)[band]


@cache
def _starts(count: int) -> list[int]:
    starts = [1]
    while len(starts) < count:
        starts.append(max(starts[-1] + 1, int(starts[-1] * BAND_RATIO)))
    return starts


def _band_of(size: int) -> int:
    band = 0
    while _band_start(band + 1) <= size:
        band += 1
    return band


@cache
def _layout(band: int, percent: int) -> tuple[int, int, np.ndarray]:
    """(groups that must be checked, groups made, inner partition bounds) of a band."""
    top = _band_start(band + 1) - 1
    differ = (top + top * 100 // percent) * (100 - percent) // (100 + percent)
    if differ == 0:
        return 0, 0, np.empty(0, dtype=np.uint64)
    needed = differ // 2 + 1
    groups = needed + int(needed * SPARE_GROUPS)
    return needed, groups, np.array([(i << 64) // (3 * groups) for i in range(1, 3 * groups)], dtype=np.uint64)


@cache
def _bands(size: int, percent: int) -> tuple[int, ...]:
    """The bands a set joins: its own, and lower ones that hold smaller partners."""
    band = _band_of(size)
    joined = [band]
    while band > 0 and size * percent <= (_band_start(band) - 1) * 100:
        band -= 1
        joined.append(band)
    return tuple(joined)


def signatures(elements: np.ndarray, percent: int, frequent: np.ndarray = np.empty(0, dtype=np.uint64)) -> np.ndarray:
    """PartEnum signatures of one sorted set of 64-bit hashes; none for an empty set.

    Two different sets with 100 * intersection >= percent * union share one at
    least. Elements in `frequent` (sorted) do not count towards a signature's
    weight. Each set leaves out signatures lighter than `least`, the largest
    weight that every signature of enough groups reaches. Of two linked sets, the
    one with the larger `least` has an equal signature in one of those groups,
    and the other set emits it too.
    """
    if len(elements) == 0:
        return np.empty(0, dtype=np.uint64)
    running = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(elements ^ _B), dtype=np.uint64)])
    rare = np.ones(len(elements), dtype=np.int64)
    if len(frequent):
        rare -= frequent[np.minimum(np.searchsorted(frequent, elements), len(frequent) - 1)] == elements
    weight = np.concatenate([[0], np.cumsum(rare)])
    found = []
    for band in _bands(len(elements), percent):
        needed, groups, bounds = _layout(band, percent)
        if not groups:
            continue
        cuts = np.concatenate([[0], np.searchsorted(elements, bounds), [len(elements)]])
        count = np.diff(weight[cuts]).reshape(groups, 3)
        part = np.diff(running[cuts]).reshape(groups, 3) * np.array([_A, _B, _C])
        tag = mix(np.uint64(band * 1_000_003) + np.arange(groups * 3, dtype=np.uint64)).reshape(groups, 3)
        pairs = mix(part + np.roll(part, 1, axis=1) + tag)
        covered = count + np.roll(count, 1, axis=1)
        least = np.sort(covered.min(axis=1))[groups - needed]
        found.append(pairs[covered >= least])
    return np.concatenate(found) if found else np.empty(0, dtype=np.uint64)


def _set_keys(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One 64-bit name per set, from all its elements."""
    running = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(values ^ _C), dtype=np.uint64)])
    return mix(np.diff(running[offsets]) + np.diff(offsets).astype(np.uint64))


def _set_names(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches, "text"):
            values, offsets = shingle_sets(batch.column("text"), words)
            keys, sizes = _set_keys(values, offsets), np.diff(offsets)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "id_key", "text_key")), pa.array(sizes, pa.int64()),
                 pa.array(keys.view(np.int64), pa.int64(), mask=sizes == 0)],
                ["id", "id_key", "text_key", "n_shingles", "node"])
    return run


def _packed(node: np.ndarray, signature: np.ndarray, parts: int) -> pa.RecordBatch:
    """One row per part that holds signatures: their upper 48 bits, and whose they are.

    Sets that share a signature here meet under a signature of their own, and
    only the smallest goes on under the shared one, so a group of near copies
    adds one entry per batch to it.
    """
    order = np.lexsort((node, signature))
    node, signature = node[order], signature[order]
    first = np.ones(len(signature), dtype=bool)
    first[1:] = signature[1:] != signature[:-1]
    shared = ~first
    shared[:-1] |= ~first[1:]
    own = mix(signature[shared] ^ np.uint64(int(node.min()) & (2 ** 64 - 1)))
    node, signature = np.concatenate([node[first], node[shared]]), np.concatenate([signature[first], own])
    part = (signature % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.concatenate([[True], np.diff(part[order]) != 0, [True]]))
    rows = []
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        chosen = order[lo:hi]
        nodes, owner = np.unique(node[chosen], return_inverse=True)
        upper = signature[chosen].astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:]
        rows.append({"part": int(part[chosen[0]]), "signatures": upper.tobytes(),
                     "owners": owner.astype("<u2").tobytes(), "nodes": nodes.astype("<i8").tobytes()})
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema(
        [("part", pa.int64()), ("signatures", pa.binary()), ("owners", pa.binary()), ("nodes", pa.binary())]))


def _signature_blocks(words: int, percent: int, parts: int, frequent: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = {}, 0

        def packed() -> pa.RecordBatch:
            node = np.array(list(found), dtype=np.uint64).view(np.int64)
            return _packed(np.repeat(node, [len(x) for x in found.values()]), np.concatenate(list(found.values())), parts)
        for batch in text_steps(batches, "text"):
            values, offsets = shingle_sets(batch.column("text"), words)
            for key, lo, hi in zip(_set_keys(values, offsets).tolist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                if hi > lo and key not in found:
                    found[key] = signatures(values[lo:hi], percent, frequent)
                    total += len(found[key])
                    if total >= PART_SIGNATURES or len(found) == 1 << 16:
                        if total:
                            yield packed()
                        found, total = {}, 0
        if total:
            yield packed()
    return run


def _candidates(table: pa.Table) -> pa.Table:
    """Pairs (a, b) of each set and the smallest one with an equal signature, in one part."""
    signature, node = [], []
    for upper, owner, nodes in zip(*(table[c].to_pylist() for c in ("signatures", "owners", "nodes"))):
        whole = np.zeros((len(upper) // 6, 8), dtype=np.uint8)
        whole[:, 2:] = np.frombuffer(upper, dtype=np.uint8).reshape(-1, 6)
        signature.append(whole.view("<u8").ravel())
        node.append(np.frombuffer(nodes, dtype="<i8")[np.frombuffer(owner, dtype="<u2")])
    signature, node = np.concatenate(signature), np.concatenate(node)
    order = np.lexsort((node, signature))
    signature, node = signature[order], node[order]
    starts = np.flatnonzero(np.concatenate([[True], signature[1:] != signature[:-1]]))
    smallest = np.repeat(node[starts], np.diff(np.append(starts, len(node))))
    pairs = np.unique(np.stack([node, smallest], axis=1)[node != smallest], axis=0)
    return pa.table({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})


def _shingle_rows(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches, "text"):
            values, _ = shingle_sets(batch.column("text"), words)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64))], names=["shingle"])
    return run


def _frequent_shingles(rows: DataFrame, total: int, words: int) -> np.ndarray:
    """Shingles of passages that many texts share, from a bounded sample; any answer keeps the join exact."""
    draw = F.pmod(F.xxhash64("text_key"), F.lit(1 << 30)) / float(1 << 30)
    found = (rows.where(draw < FREQUENT_SAMPLE / max(total, 1)).select("text")
             .mapInArrow(_shingle_rows(words), "shingle long").groupBy("shingle").count()
             .where(F.col("count") > max(2, FREQUENT_SHARE * min(total, FREQUENT_SAMPLE))).select("shingle").toPandas())
    return np.sort(found["shingle"].to_numpy(np.int64).view(np.uint64))


def _sketch(elements: np.ndarray) -> np.ndarray:
    """4096 bits, each the parity of a set's elements in one part of the hash domain, as 64 words.

    Two sketches cannot differ in more places than their sets do.
    """
    count = np.bincount((elements >> np.uint64(52)).astype(np.int64), minlength=4096)
    return np.packbits(count.astype(np.uint8) & 1).view(np.uint64)


def _sketch_rows(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches, "text"):
            values, offsets = shingle_sets(batch.column("text"), words)
            keys = _set_keys(values, offsets).view(np.int64)
            sketches = [_sketch(values[lo:hi]).tobytes() for lo, hi in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(sketches, pa.binary())], ["node", "sketch"])
    return run


def _near_sketches(percent: int):
    """Links that connect all sets of a group whose sketches allow a link, each looked for from the smaller set.

    Only sets marked `lower` look for partners, and only across sides where `low` and `high` differ.
    """
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "ascending"), ("node", "ascending")]).combine_chunks()
        node, size, side, lower = (table[c].to_numpy() for c in ("node", "size", "side", "lower"))
        across = table["low"][0].as_py() != table["high"][0].as_py()
        fine = np.frombuffer(b"".join(table["sketch"].to_pylist()), dtype=np.uint64).reshape(-1, 64)
        # parities of eight parts together, which rule out most pairs at an eighth of the cost
        coarse = np.bitwise_xor.reduce(fine.reshape(-1, 8, 8), axis=1)
        ends = np.searchsorted(size, size * 100 // percent, side="right")
        label, links = np.arange(len(node)), []
        for i in np.flatnonzero(lower).tolist():
            near = np.arange(i + 1, ends[i])
            for sketch in (coarse, fine):
                others = sketch[i + 1:ends[i]] if sketch is coarse else sketch[near]
                differ = np.bitwise_count(others ^ sketch[i]).sum(axis=1, dtype=np.int64)
                near = near[differ * (100 + percent) <= (size[near] + size[i]) * (100 - percent)]
                near = near[(label[near] != label[i]) & ((side[near] != side[i]) | (not across))]
            if len(near):
                joined, first = np.unique(label[near], return_index=True)
                links.append(np.stack([np.full(len(first), node[i]), node[near[first]]]))
                label[np.isin(label, joined)] = label[i]
        a, b = np.concatenate(links, axis=1) if links else np.empty((2, 0), dtype=np.int64)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def _split_clusters(rows: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """`sets` with every cluster of more than one block split into those that sketches leave connected.

    Sets that no sketch allows a link with leave the table. A set meets only sets
    of its own range of sizes and the next one, as others are too large for a
    link, and what is shuffled for it are 512 bytes, not its text.
    """
    totals = stage(sets.groupBy("cluster").agg(F.sum("size").alias("total")).where(F.col("total") > BLOCK_ELEMENTS))
    large = stage(sets.join(totals.select("cluster"), "cluster").select(*sets.columns))
    if large.isEmpty():
        return sets
    keys = ["id_key", "text_key"]
    sketches = (flag_possible(rows.select(*keys, "text"), large, keys).where("possible").select("text")
                .mapInArrow(_sketch_rows(words), "node long, sketch binary").dropDuplicates(["node"]))
    # a little wider than the largest ratio of linked sizes, so that rounding cannot part linked sets
    width = float(np.log(100 / percent) * 1.001)
    band = F.floor(F.log(F.col("size").cast("double")) / width).cast("int")
    ranged = large.select("node", "cluster", "size", F.explode(F.array(band, band - 1)).alias("range"),
                          band.alias("band"))
    blocks = F.ceil(F.col("members") / BLOCK_SKETCHES).cast("int")
    counts = ranged.groupBy("cluster", "range").agg(F.count("*").alias("members"))
    places = (ranged.join(counts, ["cluster", "range"]).withColumn("blocks", blocks)
              .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    links = (places.join(sketches, "node")
             .select("cluster", "range", "node", "size", "sketch", (F.col("band") == F.col("range")).alias("lower"),
                     F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), F.col("own").alias("side"))
             .groupBy("cluster", "range", "low", "high").applyInArrow(_near_sketches(percent), "a long, b long"))
    finer = components(links).withColumnRenamed("component", "cluster")
    return stage(sets.join(totals, "cluster", "left_anti").select(*sets.columns)
                 .union(large.drop("cluster").join(finer, "node").select(*sets.columns)))


def _forest(nodes: list[int], side: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect what all links among `nodes` connect; only across sides if there are two.

    Sets are ordered by size, so possible partners are neighbours. Sketches rule
    out most pairs; the rest are compared element by element.
    """
    order = sorted(range(len(nodes)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    parity = np.stack([_sketch(sets[i]) for i in order])
    sides = np.array(side)[order]
    across = sides[0] != sides[-1] or len(np.unique(sides)) > 1
    label, links = np.arange(len(order)), []
    for i in range(len(order)):
        end = int(np.searchsorted(sizes, sizes[i] * 100 // percent, side="right"))
        near = np.arange(i + 1, end)
        near = near[(label[near] != label[i]) & ((sides[near] != sides[i]) if across else True)]
        differ = np.bitwise_count(parity[near] ^ parity[i]).sum(axis=1, dtype=np.int64)
        near = near[differ * (100 + percent) <= (sizes[near] + sizes[i]) * (100 - percent)]
        own = sets[order[i]]
        for j in near.tolist():
            if label[i] == label[j]:
                continue
            other = sets[order[j]]
            common = int((own[np.minimum(np.searchsorted(own, other), len(own) - 1)] == other).sum())
            if 100 * common >= percent * (len(own) + len(other) - common):
                links.append((nodes[order[i]], nodes[order[j]]))
                label[label == label[j]] = label[i]
    return links


def _compare(words: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cluster", "ascending"), ("node", "ascending")]).combine_chunks()
        cluster, node = table["cluster"].to_numpy(), table["node"].to_numpy()
        once = np.concatenate([[True], (node[1:] != node[:-1]) | (cluster[1:] != cluster[:-1])])
        table, cluster, node = table.filter(pa.array(once)).combine_chunks(), cluster[once], node[once].tolist()
        values, offsets = shingle_sets(pa.concat_arrays(table["text"].chunks), words)
        sets, side = np.split(values, offsets[1:-1]), table["side"].to_pylist()
        starts = np.flatnonzero(np.concatenate([[True], cluster[1:] != cluster[:-1]])).tolist() + [len(cluster)]
        links = [link for lo, hi in zip(starts[:-1], starts[1:]) if hi - lo > 1
                 for link in _forest(node[lo:hi], side[lo:hi], sets[lo:hi], percent)]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})
    return run


def _true_links(rows: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) among the sets (cluster, node, size, id_key, text_key) of each cluster.

    Clusters are packed into groups of about BLOCK_ELEMENTS; larger clusters are
    cut into blocks, and each pair of blocks is a group of its own. The texts of
    a group are fetched from `rows`.
    """
    sizes = stage(sets.groupBy("cluster").agg(F.sum("size").alias("total")))
    bins = int((sizes.agg(F.sum("total")).first()[0] or 0) // BLOCK_ELEMENTS) + 1
    places = (sets.join(sizes, "cluster")
              .withColumn("blocks", F.ceil(F.col("total") / BLOCK_ELEMENTS).cast("int"))
              .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("bin", F.when(F.col("blocks") > 1, F.col("cluster"))
                          .otherwise(F.pmod(F.xxhash64("cluster"), F.lit(bins))))
              .select("id_key", "text_key", "cluster", "node", "blocks", "own", "bin"))
    # most texts are in no cluster and stay where they are
    texts = flag_possible(rows.select("id_key", "text_key", "text"), sets, ["id_key", "text_key"]).where("possible").drop("possible")
    return (texts.join(places, ["id_key", "text_key"])
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("cluster", "node", "text", "bin", "blocks", F.least("own", "other").alias("low"),
                    F.greatest("own", "other").alias("high"), (F.col("own") > F.col("other")).cast("int").alias("side"))
            .groupBy("bin", "blocks", "low", "high").applyInArrow(_compare(words, percent), "a long, b long"))


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = 3, percent: int = 90) -> DataFrame:
    """(id, text_key, n_shingles, component_id, class) for every row of `docs`.

    Two rows link when 100 * intersection >= percent * union of their sets of
    distinct shingles of `shingle_words` words; component_id is the smallest id
    reachable by links. A text with fewer words is one shingle, its whole word
    sequence. Null, empty and word-free texts have no shingle and link with
    nothing. Repeated ids stay separate rows; rows with a null id take part and
    get the smallest id of their component, null if it has none. `class` names
    the component, null for a row without shingles, and `text_key` hashes the text.
    """
    rows = docs.select(F.col(id_col).alias("id"), *row_keys(id_col, text_col),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    named = stage(rows.select("id", "id_key", "text_key", "text").mapInArrow(
        _set_names(shingle_words), f"id {id_type}, id_key long, text_key long, n_shingles long, node long"))

    total, elements = named.agg(F.count("*"), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    frequent = _frequent_shingles(rows, total, shingle_words)
    parts = int(elements * 3.7 * (100 - percent) / percent / PART_SIGNATURES) + 1
    candidates = (rows.select("text")
                  .mapInArrow(_signature_blocks(shingle_words, percent, parts, frequent),
                              "part long, signatures binary, owners binary, nodes binary")
                  .groupBy("part").applyInArrow(_candidates, "a long, b long"))
    clusters = stage(components(candidates).select("node", F.col("component").alias("cluster")))

    nodes = stage(named.where("node is not null").groupBy("node")
                  .agg(F.min(F.struct("id_key", "text_key")).alias("one"), F.min("id").alias("low"),
                       F.first("n_shingles").alias("size"), F.count("*").alias("copies")))
    sets = stage(nodes.join(clusters, "node").select("node", "cluster", "size", "one.*"))
    linked = components(_true_links(rows, _split_clusters(rows, sets, shingle_words, percent), shingle_words, percent))

    joined = stage(nodes.select("node", "low", "copies").join(linked, "node", "left")
                   .withColumn("component", F.coalesce("component", "node")))
    lowest = joined.groupBy("component").agg(F.min("low").alias("component_id"), F.sum("copies").alias("members"))
    shared = (joined.select("node", "component").join(lowest.where("members > 1"), "component")
              .select("node", "component", F.struct("component_id").alias("lowest")))
    lowest_id = F.when(F.col("lowest").isNull(), F.col("id")).otherwise(F.col("lowest.component_id"))
    return (salted_lookup(named, shared, "node", F.col("id"))
            .select("id", "text_key", "n_shingles", lowest_id.alias("component_id"),
                    F.coalesce("component", "node").alias("class")))


def keep_one_per_component(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of `docs` with all their columns, one of each component of linked texts.

    The smallest id stays, a null id only without any other. Rows without
    shingles stay.
    """
    found = stage(jaccard_components(docs, id_col, text_col, shingle_words, percent).where("class is not null")
                  .select("class", "id", "text_key").distinct()
                  .withColumn("row", F.struct(F.col("id").isNull().alias("unknown"), "id", "text_key")))
    lowest = found.groupBy("class").agg(F.min("row").alias("low"), F.count("*").alias("members")).where("members > 1")
    keys = [key.alias(f"_{name}") for key, name in zip(row_keys(id_col, text_col), ("id_key", "text_key"))]
    dropped = stage(salted_lookup(found, lowest, "class", F.col("text_key")).where("row != low")
                    .select(F.xxhash64("id").alias("_id_key"), F.col("text_key").alias("_text_key")))
    # few rows may have to go, and only these are shuffled with their texts
    flagged = flag_possible(docs.select("*", *keys), dropped, ["_id_key", "_text_key"], "_possible")
    return (flagged.where("not _possible").union(flagged.where("_possible").join(dropped, ["_id_key", "_text_key"], "left_anti")
                                                 .select(*flagged.columns)).select(*docs.columns))
