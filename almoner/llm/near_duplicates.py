"""Groups of texts whose word shingles overlap by a Jaccard similarity of 0.8 or more.

The join is exact: no link is missed and none is guessed. Four facts keep it small:

* Texts with equal shingle sets are one set, however many copies there are.
* Different sets of which one has up to three shingles overlap by less than 80 %.
* Linked sets share at least 80 % of their shingles, so a set of which more than 20 % occur
  nowhere else has no link. This settles almost all texts.
* Put the shingles of the others in order from rare to common: two linked sets share one among
  the first 20 %. Sets that do so, directly or through others, form a neighbourhood, and only
  inside of one are sets compared, by a token-group matrix.

Two things keep hot groups out of single tasks. Shingles that very many sets have (a licence, a
cookie notice) are known beforehand from a sample: they need no counting, so they never meet. And
in a large neighbourhood every set is first compared with a few representatives; the sets this
joins, near copies of one text as a rule, need no comparison with each other.

Counts of shingles go back to their sets in packed rows, one for each bucket of shingles and share
of the sets, so texts that have much in common don't give a row for every set and bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almoner.llm.sampling import bounded_sample, small_batches
from almoner.llm.shingles import set_id, shingle_sets
from almoner.operators.graph import connected_components, shared_key_edges
from almoner.sources.sinks import staged

PERCENT = 80
LEAST_SHINGLES = 4  # the smallest set that can be linked with a different one
SHINGLES_PER_BUCKET = 1_000_000
SHINGLES_PER_CUT = 200_000
SHINGLES_PER_WRITE = 2_000_000
BLOCK_SETS = 4096
REPRESENTATIVES = 16  # of a large neighbourhood, on average
COMMON_SAMPLE = 20_000  # sets looked at to find common shingles
COMMON_SETS = 20  # a shingle is common if so many of them have it
COMMON_COUNT = np.iinfo(np.int32).max
COMMON_MARK = 1 << 62


@F.arrow_udf(T.StructType().add("n_shingles", "long").add("set_id", "long"))
def _measure(texts: pa.Array) -> pa.Array:
    sets = list(shingle_sets(texts.to_pylist()))
    return pa.StructArray.from_arrays([pa.array([len(s) for s in sets], pa.int64()),
                                       pa.array([set_id(s) if len(s) else None for s in sets], pa.int64())],
                                      ["n_shingles", "set_id"])


def _least_common(sizes):
    """How many shingles a set of this size shares with any set it is linked with, at least."""
    return -(-PERCENT * sizes // 100)


def _list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shingles in shingle_sets(batch["text"].to_pylist()):
            yield pa.record_batch({"shingle": pa.array(shingles.view(np.int64))})


def common_shingles(documents: DataFrame, sets: DataFrame) -> np.ndarray:
    """The sorted shingles that at least ``COMMON_SETS`` of about ``COMMON_SAMPLE`` sets have.

    Their number is bounded by the sample, not by the documents. Results don't depend on them:
    any fixed order from rare to common finds all links, and these come last in it.
    """
    sample = bounded_sample(sets, "set_id", COMMON_SAMPLE).select(F.col("first_doc").alias("doc_id"))
    found = (documents.join(F.broadcast(sample), "doc_id").select("text").mapInArrow(_list_shingles, "shingle long")
             .groupBy("shingle").count().filter(F.col("count") >= COMMON_SETS).select("shingle").toArrow())
    return np.sort(np.array(found["shingle"], np.int64).view(np.uint64))


def _packed(group: np.ndarray, owner: np.ndarray, keys: np.ndarray, **values: np.ndarray) -> dict[str, pa.Array]:
    """One row for each group of shingles: the sets they belong to, how many each has there, and the values of all.

    ``owner`` is the place of a shingle's set in ``keys`` and never falls from one shingle to the next.
    """
    order = np.argsort(group, kind="stable")
    group, owner = group[order], owner[order]
    cuts = np.flatnonzero(np.concatenate([np.ones(min(1, len(group)), bool), group[1:] != group[:-1]]))
    first = np.concatenate([np.ones(min(1, len(owner)), bool), owner[1:] != owner[:-1]])
    first[cuts] = True
    runs = np.flatnonzero(first)
    rows = lambda of, ends: pa.array([of[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())
    ends, at = np.append(cuts, len(owner)), np.append(np.searchsorted(runs, cuts), len(runs))
    return {"group": pa.array(group[cuts].astype(np.int32)), "sets": rows(keys[owner[runs]], at),
            "lengths": rows(np.diff(runs, append=len(owner)).astype(np.int32), at),
            **{name: rows(of[order], ends) for name, of in values.items()}}


def _unpacked(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def _by_bucket(bits: int, common: Broadcast):
    """Cut shingles into 2^bits buckets by their leading bits; each task sends every distinct set once.

    Common shingles go to as many buckets more, by their set instead, as places in the list of them.
    """
    def cut(held: list[np.ndarray], ids: list[int]) -> tuple[np.ndarray, np.ndarray]:
        shingles = np.concatenate(held)
        bucket = (shingles >> np.uint64(64 - bits)).astype(np.uint16 if bits < 16 else np.uint32)
        low = shingles.astype(np.uint32)
        if len(common.value):
            place = np.minimum(np.searchsorted(common.value, shingles), len(common.value) - 1)
            known = np.flatnonzero(common.value[place] == shingles)
            owner = np.repeat(np.array(ids, np.int64), [len(s) for s in held])[known]
            bucket[known] = (1 << bits) + owner % (1 << bits)
            low[known] = place[known]
        return bucket, low

    def write(parts: list[tuple[np.ndarray, np.ndarray]], ids: list[int], lengths: list[int]) -> pa.RecordBatch:
        bucket, low = (np.concatenate(x) for x in zip(*parts, strict=True))
        owner = np.repeat(np.arange(len(ids), dtype=np.int32), lengths)
        rows = _packed(bucket, owner, np.array(ids, np.int64), shingles=low)
        return pa.record_batch({"bucket": rows["group"], **{c: rows[c] for c in ("shingles", "sets", "lengths")}})

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held, parts, ids, lengths, size, total = set(), [], [], [], [], 0, 0
        for batch in batches:
            for shingles in shingle_sets(batch["text"].to_pylist()):
                if len(shingles) >= LEAST_SHINGLES and (key := set_id(shingles)) not in seen:
                    seen.add(key)
                    held.append(shingles)
                    ids.append(key)
                    lengths.append(len(shingles))
                    size += len(shingles)
                if size >= SHINGLES_PER_CUT:
                    parts.append(cut(held, ids[-len(held):]))
                    held, size, total = [], 0, total + size
                if total >= SHINGLES_PER_WRITE:
                    yield write(parts, ids, lengths)
                    parts, ids, lengths, total = [], [], [], 0
        if held:
            parts.append(cut(held, ids[-len(held):]))
        if parts:
            yield write(parts, ids, lengths)

    return split


def _shares(bits: int) -> int:
    """Into how many shares the sets are dealt by their id, to bring together what the buckets found."""
    return 1 << bits - 2


def _repeated(table: pa.Table, bits: int) -> pa.Table:
    """Of one bucket: the shingles that several sets have, and how many have them; one row for each share of the sets."""
    shingles, sets, lengths = (_unpacked(table, *x) for x in (("shingles", np.uint32), ("sets", np.int64), ("lengths", np.int32)))
    first = np.zeros(len(sets), bool)
    first[np.unique(sets, return_index=True)[1]] = True  # a set that several tasks sent counts once
    shingles, sets, lengths = shingles[np.repeat(first, lengths)], sets[first], lengths[first]
    bucket = table["bucket"][0].as_py()
    if bucket >> bits:  # common shingles
        count = np.full(len(shingles), COMMON_COUNT, np.int32)
    else:
        _, which, count = np.unique(shingles, return_inverse=True, return_counts=True)
        count = count.astype(np.int32)[which]
    shared = count > 1
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), lengths)[shared]
    rows = _packed((sets % _shares(bits)).astype(np.int32)[owner], owner, sets, shingles=shingles[shared], counts=count[shared])
    return pa.table({"share": rows.pop("group"), "bucket": pa.array([bucket] * len(rows["sets"]), pa.int32()), **rows})


def _candidates(sizes: pa.Table, found: pa.Table, bits: int) -> pa.Table:
    """Of one share of the sets: those with enough repeated shingles to have a link.

    ``shingles`` are the repeated ones, ``rare`` those of them among the set's first 20 % from rare to common.
    """
    ids, lengths = _unpacked(found, "sets", np.int64), _unpacked(found, "lengths", np.int32)
    known, size = np.array(sizes["set_id"], np.int64), np.array(sizes["n_shingles"], np.int64)
    order = np.argsort(known)
    known, size = known[order], size[order]
    which = np.searchsorted(known, ids)
    shared = np.bincount(which, lengths, len(known)).astype(np.int64)
    kept = (shared > 0) & (shared * 100 >= PERCENT * size)
    take = np.repeat(kept[which], lengths)
    owner = np.repeat((np.cumsum(kept) - 1)[which].astype(np.int32), lengths)[take]
    known, size, shared = known[kept], size[kept], shared[kept]
    marks = np.array([COMMON_MARK if b >> bits else b << 32 for b in found["bucket"].to_pylist()], np.int64)
    shingles = np.repeat(marks, [len(x) // 4 for x in found["shingles"].to_pylist()])[take]
    shingles |= _unpacked(found, "shingles", np.uint32)[take]
    ends = np.concatenate([[0], np.cumsum(shared)])
    by_count = np.lexsort((shingles, _unpacked(found, "counts", np.int32)[take], owner))
    least = shared - _least_common(size) + 1
    rare = shingles[by_count][np.arange(len(owner)) - np.repeat(ends[:-1], shared) < np.repeat(least, shared)]
    shingles = shingles[np.lexsort((shingles, owner))]
    return pa.table({"set_id": pa.array(known), "n_shingles": pa.array(size),
                     "shingles": pa.array([shingles[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary()),
                     "rare": pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(least)]).astype(np.int32), pa.array(rare))})


def linked_sets(sizes: np.ndarray, shingles: list[np.ndarray], side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that join all linked sets (a spanning forest of them), found with a token-group matrix.

    Similar sets stand next to each other and form groups; each group keeps the union of its
    members' shingles. A set's overlap with that union bounds its overlap with every member, so
    only groups that the bound lets pass are opened and compared member by member. Sets that are
    already joined are not compared again. With ``side``, only sets of different sides are compared.
    """
    count = len(sizes)
    tokens, flat = np.unique(np.concatenate(shingles), return_inverse=True)
    own = np.split(flat, np.cumsum([len(s) for s in shingles])[:-1])
    starts = np.cumsum([0, *(len(s) for s in own[:-1])])
    root, links = np.arange(count), []
    order = np.lexsort((sizes, [s[0] for s in own]))
    width = max(4, math.isqrt(count))
    in_union = np.zeros(len(tokens), bool)

    def linked(overlap, a, b):
        return 100 * overlap >= PERCENT * (a + b - overlap)

    for at in range(0, count, width):
        group = order[at:at + width]
        union = np.concatenate([own[i] for i in group])
        in_union[union] = True
        bound = np.add.reduceat(in_union[flat], starts, dtype=np.int64)
        in_union[union] = False
        queries = np.flatnonzero(linked(bound, sizes, sizes[group].min()))
        for member in group:
            near = queries[(root[queries] != root[member]) & (sizes[queries] * 100 >= PERCENT * sizes[member])
                           & (sizes[member] * 100 >= PERCENT * sizes[queries])]
            if side is not None:
                near = near[side[near] != side[member]]
            if not len(near):
                continue
            in_union[own[member]] = True
            lengths = np.array([len(own[i]) for i in near])
            overlap = np.add.reduceat(in_union[np.concatenate([own[i] for i in near])],
                                      np.cumsum(lengths) - lengths, dtype=np.int64)
            in_union[own[member]] = False
            for other in near[linked(overlap, sizes[near], sizes[member])]:
                if root[other] != root[member]:
                    links.append((int(member), int(other)))
                    root[root == root[other]] = root[member]
    return links


def _links(table: pa.Table) -> pa.Table:
    ids = np.array(table["set_id"])
    block = np.array(table["block"])
    shingles = [np.frombuffer(s, np.int64) for s in table["shingles"].to_pylist()]
    found = linked_sets(np.array(table["n_shingles"]), shingles, block if len(np.unique(block)) > 1 else None)
    ends = np.array(found, np.int64).reshape(-1, 2)
    return pa.table({"src": ids[ends[:, 0]], "dst": ids[ends[:, 1]]})


def _compare(sets: DataFrame) -> DataFrame:
    """Links between the sets of every two blocks that meet; each set has its ``block`` and the ``others`` it meets."""
    return (sets.withColumn("other", F.explode("others"))
            .select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    "block", "set_id", "n_shingles", "shingles")
            .groupBy("component", "low", "high").applyInArrow(
                lambda key, table: _links(table.select(["set_id", "block", "n_shingles", "shingles"])),
                "src long, dst long"))


def _large_links(large: DataFrame, block_sets: int) -> DataFrame:
    """Links that join the sets of neighbourhoods too large for one task.

    First every set meets a few representatives. The largest class that this joins is settled: only
    the rest of the neighbourhood is compared, with all of it, every two blocks in a task of their
    own. So the rows sent grow with the copies where all are copies of one text. A set's block is
    decided by its id, not its shingles: near copies share those and would all fall into one.
    """
    blocks = F.ceil(F.col("n") / block_sets).cast("int")
    everyone = large.withColumn("block", 1 + F.pmod(F.hash("set_id"), blocks)).withColumn("others", F.array(F.lit(0)))
    chosen = (large.filter(F.pmod(F.xxhash64("set_id"), F.col("n")) < REPRESENTATIVES)
              .withColumn("block", F.lit(0)).withColumn("others", F.sequence(F.lit(1), blocks)))
    first = staged(_compare(everyone.unionByName(chosen)), "links-to-representatives")
    classes = connected_components(first).select(F.col("node").alias("set_id"), F.col("component").alias("class"))
    classed = staged(large.select("component", "set_id").join(classes, "set_id", "left")
                     .withColumn("class", F.coalesce("class", "set_id")), "classes")
    counted = classed.groupBy("component", "class").agg(F.count(F.lit(1)).alias("n"))
    settled = staged(counted.groupBy("component").agg(F.max(F.struct("n", "class")).alias("top"), F.sum("n").alias("n"))
                     .select("component", F.col("top.class").alias("settled"), F.ceil(F.col("top.n") / block_sets).cast("int").alias("own"),
                             F.ceil((F.col("n") - F.col("top.n")) / block_sets).cast("int").alias("rest")).filter("rest > 0"), "settled-classes")
    apart = (large.join(classed.select("set_id", "class"), "set_id").join(settled, "component")
             .withColumn("block", F.expr("if(class = settled, pmod(hash(set_id), own), own + pmod(hash(set_id), rest))"))
             .withColumn("others", F.expr("sequence(if(class = settled, own, 0), own + rest - 1)")))
    return first.unionAll(_compare(apart))


def _set_links(documents: DataFrame, sets: DataFrame, block_sets: int) -> DataFrame:
    """``(src, dst)`` pairs of linked sets that join all sets linked directly or through others."""
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    bits = max(6, math.ceil(math.log2(max(1, total / SHINGLES_PER_BUCKET))))
    common = documents.sparkSession.sparkContext.broadcast(common_shingles(documents, sets))
    repeated = (documents.select("text")
                .mapInArrow(_by_bucket(bits, common), "bucket int, shingles binary, sets binary, lengths binary")
                .groupBy("bucket").applyInArrow(lambda table: _repeated(table, bits), "share int, bucket int, sets binary, "
                                                "lengths binary, shingles binary, counts binary"))
    sizes = sets.select("set_id", "n_shingles", F.pmod("set_id", F.lit(_shares(bits))).cast("int").alias("share"))
    candidates = staged(sizes.groupBy("share").cogroup(repeated.groupBy("share")).applyInArrow(
        lambda own, found: _candidates(own, found, bits),
        "set_id long, n_shingles long, shingles binary, rare array<long>"), "candidate-sets")
    near = staged(connected_components(shared_key_edges(
        candidates.select("set_id", F.explode("rare").alias("shingle")), "set_id", "shingle")), "neighbourhoods")
    sizes = staged(near.groupBy("component").agg(F.count(F.lit(1)).alias("n")), "neighbourhood-sizes")
    placed = (candidates.drop("rare").join(near.withColumnRenamed("node", "set_id"), "set_id").join(sizes, "component"))
    links = _compare(placed.filter(F.col("n") <= block_sets).withColumn("block", F.lit(0)).withColumn("others", F.array(F.lit(0))))
    if sizes.filter(F.col("n") > block_sets).isEmpty():
        return links
    return links.unionAll(_large_links(staged(placed.filter(F.col("n") > block_sets), "large-neighbourhoods"), block_sets))


def group_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text",
                          block_sets: int = BLOCK_SETS) -> DataFrame:
    """``(key, n_shingles, component_id)`` for every document.

    ``component_id`` is the smallest key among all texts reachable through links, the text itself
    included. Texts without words, NULL or empty, have no shingles and stand alone.
    """
    small_batches(documents.sparkSession)
    documents = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    members = staged(documents.select("doc_id", _measure("text").alias("m")).select("doc_id", "m.*"), "set-members")
    sets = staged(members.filter("set_id is not null").groupBy("set_id")
                  .agg(F.first("n_shingles").alias("n_shingles"), F.min("doc_id").alias("first_doc")), "sets")
    joined = connected_components(_set_links(documents, sets, block_sets)).withColumnRenamed("node", "set_id")
    joined = staged(joined.join(sets, "set_id").select("set_id", "component", "first_doc"), "joined-sets")
    lowest = joined.groupBy("component").agg(F.min("first_doc").alias("lowest"))
    named = staged(sets.join(joined.select("set_id", "component").join(lowest, "component"), "set_id", "left")
                   .select("set_id", F.coalesce("lowest", "first_doc").alias("component_id")), "named-sets")
    return members.join(named, "set_id", "left").select(
        F.col("doc_id").alias(key), "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_per_group(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Of every group of near duplicates only the document with the smallest key; columns stay as they are."""
    groups = group_near_duplicates(documents, key, text)
    repeats = staged(groups.filter(F.col(key) != F.col("component_id")).select(key), "repeats")
    return documents.join(repeats, key, "left_anti")
