"""Exact Jaccard self-join of documents on word shingles, as groups of linked documents.

The join is size-aware.  Sets up to a boundary size list every subset of the size that two linked
sets must share, so that equal subsets prove a link; larger sets look through the inverted lists of
their rarest shingles.  The boundary is where listing subsets starts to cost more than scanning.

Three things keep hot groups cheap without losing a link between different sets:

* equal sets are one set from the start;
* shingles are ordered by how often the whole collection holds them (from a count sketch of fixed
  size), so a passage that many documents share sits at the far end of their lists;
* each inverted list only names one leader with its members; the members of a leader are cut where
  their sizes are too far apart to be linked, and compared with one another in blocks of bounded
  size, which return a spanning forest of the links.

Blocks first see a short profile of each set: how many of its shingles fall in each of a few buckets.
Sets differ in at least as many shingles as their profiles do, so most pairs that merely share a rare
shingle are ruled out, without losing a link, before any whole set is sent.
"""

from __future__ import annotations

import math
from itertools import chain, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldbook.llm import words as W
from fieldbook.llm.components import components
from fieldbook.llm.frames import id_and_text, long_lists, map_texts, read, record_batch, summed_vector, written

PERCENT = 80
SKETCH = 1 << 20
BUCKETS = 1 << 20
BLOCK_SETS = 128
BLOCK_SHINGLES = 1 << 20


def needed_overlap(n: int, m: int, percent: int) -> int:
    """Shingles that sets of n and m shingles must share to be linked."""
    return -(-percent * (n + m) // (100 + percent))


def prefix_length(n: int, percent: int) -> int:
    """Two linked sets share one of their first so many shingles, in any common order."""
    return n - -(-percent * n // 100) + 1


def partner_sizes(n: int, percent: int) -> range:
    return range(-(-percent * n // 100), 100 * n // percent + 1)


def subset_count(n: int, percent: int) -> int:
    """Subsets that a set of n shingles lists for all partners up to its own size and beyond."""
    return sum(math.comb(n, needed_overlap(n, m, percent)) for m in partner_sizes(n, percent)
               if m != n or needed_overlap(n, n, percent) < n)


def boundary(sketch: np.ndarray, percent: int) -> int:
    """The largest size whose sets are cheaper to enumerate than to look up.

    Looking up costs a row for each prefix shingle and a visit to its list, whose mean length
    follows from the sketch: the sum of squared counts over the sum, less what chance adds.
    """
    total = float(sketch.sum())
    length = max(1.0, float((sketch.astype(np.float64) ** 2).sum()) / total - total / len(sketch)) if total else 1.0
    n = 1
    while subset_count(n + 1, percent) <= prefix_length(n + 1, percent) * (1 + length):
        n += 1
    return n


def document_sets(texts: list[bytes]):
    """The sorted distinct shingles of each text."""
    for first, last in W.slices(texts):
        hashed, begins = W.hashed_words(texts[first:last])
        for i in range(last - first):
            yield np.unique(W.shingles(hashed[begins[i] : begins[i + 1]]))


def set_key(shingle_set: np.ndarray) -> int:
    """One number for a whole set, equal for equal sets."""
    parts = np.array([len(shingle_set), W.mix(shingle_set).sum(dtype=np.uint64), np.bitwise_xor.reduce(shingle_set, initial=0)], np.uint64)
    return int(W.mix(W.mix(parts[0] + parts[1]) + parts[2]).view(np.int64))


def profile(one: np.ndarray) -> bytes:
    """How many shingles of a set fall in each bucket; there are about as many buckets as a sixth of the set, in a power of two."""
    buckets = 1 << max(5, len(one).bit_length() - 3)
    return np.bincount((one % np.uint64(buckets)).astype(np.int64), minlength=buckets).clip(max=255).astype(np.uint8).tobytes()


def shingle_sketch(docs: DataFrame) -> np.ndarray:
    """How many sets hold each shingle, added up in a fixed number of counters (an upper bound for each)."""

    def count(batches):
        counts = np.zeros(SKETCH, np.int64)
        for batch in batches:
            for one in document_sets(batch.column(1).to_pylist()):
                np.add.at(counts, (one % np.uint64(SKETCH)).astype(np.int64), 1)
        return counts

    counts = summed_vector(id_and_text(docs), count)
    return np.zeros(SKETCH, np.int64) if counts is None else counts


def lookup_keys(one: np.ndarray, counts: np.ndarray, light: int, percent: int) -> np.ndarray:
    """The keys under which a set finds every partner: subsets of small sets, rare shingles of large ones."""
    n, keys = len(one), []
    if n <= light:
        spread = W.mix(one)
        total = spread.sum(dtype=np.uint64)
        for m in partner_sizes(n, percent):
            shared = needed_overlap(n, m, percent)
            if m <= light and not (m == n and shared == n):
                left_out = np.array(list(combinations(range(n), n - shared)), np.int64).reshape(math.comb(n, shared), n - shared)
                tag = np.uint64(min(n, m) * 1_000_003 + max(n, m))
                keys.append(W.mix(W.mix(total - spread[left_out].sum(axis=1, dtype=np.uint64)) + tag))
    if partner_sizes(n, percent)[-1] > light:
        order = np.lexsort((one, counts))
        keys.append(one[order[: prefix_length(n, percent)]])
    return np.concatenate(keys) if keys else one[:0]


def signatures(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per document its set's size and key, how common its shingles are, and the set's lookup keys."""
    ship = docs.sparkSession.sparkContext.broadcast(shingle_sketch(docs).clip(max=2**31 - 1).astype(np.int32))
    light = boundary(ship.value, percent)

    def make(ids: pa.Array, texts: list[bytes]):
        sketch = ship.value
        n, key, common, keys, profiles = [], [], [], [], []
        for one in document_sets(texts):
            counts = sketch[(one % np.uint64(SKETCH)).astype(np.int64)]
            n.append(len(one))
            key.append(set_key(one))
            common.append(float(counts.mean()) if len(one) else 0.0)
            keys.append(lookup_keys(one, counts, light, percent) if len(one) else one)
            profiles.append(profile(one))
        yield {"doc_id": ids, "n": n, "set_key": key, "common": common, "lookup": long_lists(keys), "profile": profiles}

    return map_texts(docs, make, "doc_id long, n int, set_key long, common float, lookup array<long>, profile binary")


def leaders(signed: DataFrame) -> DataFrame:
    """``leader, set_key, n``: every set beside the leader of each lookup key it shares with another set.

    Rows of one lookup key arrive in a stream, the set with the most common shingles first; it leads.
    """
    rows = (signed.where("n > 0").select("set_key", "n", "common", F.explode("lookup").alias("token"))
            .repartition("token").sortWithinPartitions("token", F.desc("common"), "set_key"))
    schema = StructType.fromDDL("leader long, leader_n int, set_key long, n int")

    def pairs(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        fields, last, lead, lead_n = to_arrow_schema(schema), None, 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            key, n, token = (batch.column(batch.schema.get_field_index(c)).to_numpy(zero_copy_only=False) for c in ("set_key", "n", "token"))
            new = np.concatenate([[token[0] != last], token[1:] != token[:-1]])
            first = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
            leader, leader_n = np.where(first < 0, lead, key[first]), np.where(first < 0, lead_n, n[first])
            last, lead, lead_n = token[-1], leader[-1], leader_n[-1]
            met = np.flatnonzero(leader != key)
            found = pd.DataFrame({"leader": leader[met], "leader_n": leader_n[met], "set_key": key[met], "n": n[met]}).drop_duplicates()
            yield record_batch({c: found[c].to_numpy() for c in found}, fields)

    found = rows.mapInArrow(pairs, schema).distinct()
    return found.select("leader", F.explode(F.array(F.struct("set_key", "n"), F.struct(F.col("leader").alias("set_key"), F.col("leader_n").alias("n")))).alias("x")) \
        .select("leader", "x.*").distinct()


def first_of_component(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row of its component."""
    label = np.arange(len(linked))
    while True:
        new = np.where(linked, label[None, :], len(linked)).min(axis=1)
        if (new == label).all():
            return label
        label = new


def possibly_linked(sizes: np.ndarray, profiles: list[bytes], percent: int) -> np.ndarray:
    """For each set, the first one that links may lead to, as far as profiles tell; sets of different values share no link."""
    linked, widths = np.eye(len(sizes), dtype=bool), np.array([len(p) for p in profiles])
    for width in np.unique(widths):
        held = np.flatnonzero(widths >= width)  # wider profiles are folded to this width
        counts = np.stack([np.frombuffer(profiles[i], np.uint8).reshape(-1, width).sum(axis=0, dtype=np.int32) for i in held]).clip(max=255)
        for i in np.flatnonzero(widths[held] == width):
            differ = np.abs(counts - counts[i]).sum(axis=1)
            near = held[(100 + percent) * differ <= (100 - percent) * (sizes[held] + sizes[held[i]])]
            linked[held[i], near] = linked[near, held[i]] = True
    return first_of_component(linked)


def possible_groups(dealt: DataFrame, percent: int) -> DataFrame:
    """``part, set_key``: the sets of ``dealt(block, set_key, n, profile)`` that may have a link in their block, in groups.

    A group is known by its members, so what several blocks find is there once.
    """
    schema = StructType.fromDDL("part long, set_key long")

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        fields, rest = to_arrow_schema(schema), []
        for batch in chain(batches, [None]):
            rows = pa.Table.from_batches(rest + ([batch] if batch is not None else [])) if rest or batch is not None else None
            if rows is None or not len(rows):
                continue
            block, key, size = (rows[c].to_numpy() for c in ("block", "set_key", "n"))
            edges = [0, *(np.flatnonzero(block[1:] != block[:-1]) + 1).tolist(), len(block)]
            if batch is not None:  # the last block may go on in the next batch
                rest = rows.slice(edges[-2]).to_batches()
                edges.pop()
            profiles, found = rows["profile"].slice(0, edges[-1]).to_pylist(), [np.zeros((2, 0), np.int64)]
            mixed = W.mix(key.view(np.uint64))
            for a, b in zip(edges, edges[1:]):
                root = possibly_linked(size[a:b].astype(np.int64), profiles[a:b], percent)
                chosen = np.bincount(root, minlength=b - a)[root] > 1
                members = np.zeros(b - a, np.uint64)
                np.add.at(members, root, mixed[a:b])
                found.append(np.stack([members[root].view(np.int64), key[a:b]])[:, chosen])
            found = np.concatenate(found, axis=1)
            yield record_batch(dict(zip(schema.names, found)), fields)

    return dealt.repartition("block").sortWithinPartitions("block").mapInArrow(run, schema).distinct()


def linked_in_block(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set of its component within the block; all overlaps come from one product."""
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, shingle, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(count > 1) - 1
    held = count[shingle] > 1
    owner, shingle = owner[held], shared[shingle[held]]
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    overlap, step = np.zeros((len(sets), len(sets))), max(1, (1 << 22) // len(sets))
    for start in range(0, int(shared[-1]) + 1, step):
        a, b = np.searchsorted(shingle, (start, start + step))
        has = np.zeros((len(sets), step), np.float32)
        has[owner[a:b], shingle[a:b] - start] = 1
        overlap += has @ has.T
    linked = (100 + percent) * overlap >= percent * (size[:, None] + size[None, :])
    np.fill_diagonal(linked, True)
    return first_of_component(linked)


def set_links(docs: DataFrame, signed: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links ``a, b`` between the keys of different sets that span every component of the exact join."""
    by_size = Window.partitionBy("leader").orderBy("n", "set_key")
    too_large = F.coalesce(percent * F.col("n") > 100 * F.lag("n").over(by_size), F.lit(False)).cast("int")
    near = (leaders(signed).withColumn("gap", too_large)
            .withColumn("size_run", F.sum("gap").over(by_size.rowsBetween(Window.unboundedPreceding, 0))))
    near = written(near.select("leader", "size_run", "set_key", "n"), "leaders")
    group = ["leader", "size_run"]
    blocks = near.groupBy(group).agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"),
        F.count("*").alias("members")).where("members > 1")
    own = F.pmod(F.xxhash64("set_key", "leader"), F.col("blocks")).cast("int")
    near = written(near.join(blocks, group).select(*group, "set_key", "blocks", own.alias("own")), "members")
    dealt = (near.select(*group, "set_key", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select(F.xxhash64(*group, F.least("own", "other"), F.greatest("own", "other")).alias("block"), "set_key"))
    profiles = signed.where("n > 0").groupBy("set_key").agg(F.first("n").alias("n"), F.first("profile").alias("profile"))
    near = written(possible_groups(dealt.join(profiles, "set_key"), percent), "possible")
    # Only texts whose id falls in a bucket with a wanted one are read again; the rest need no shuffle.
    bucket = F.pmod(F.coalesce("doc_id", F.lit(0)), F.lit(BUCKETS))
    wanted = signed.join(near.select("set_key").distinct(), "set_key", "left_semi").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    asked = np.zeros(BUCKETS, bool)
    asked[wanted.select(bucket.alias("b")).distinct().toArrow()["b"].to_numpy()] = True  # BUCKETS rows at most
    shared = docs.sparkSession.sparkContext.broadcast(asked)

    def make(ids: pa.Array, texts: list[bytes]):
        use = shared.value[ids.fill_null(0).to_numpy() % BUCKETS]
        sets = list(document_sets([t for t, u in zip(texts, use) if u]))
        yield {"set_key": [set_key(s) for s in sets], "shingles": long_lists(sets)}

    sets = map_texts(docs, make, "set_key long, shingles array<long>")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("set_key")  # equal texts may have been read more than once
        keys = block["set_key"].to_numpy()
        root = linked_in_block([np.asarray(s, np.int64) for s in block["shingles"]], percent)
        apart = root != np.arange(len(root))
        return pd.DataFrame({"a": keys[apart], "b": keys[root[apart]]})

    return near.join(sets, "set_key").groupBy("part").applyInPandas(compare, "a long, b long")


def similar_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs(doc_id, text)``.

    Two documents are linked when their sets of five-word shingles have a Jaccard similarity of
    ``percent`` or more; ``component_id`` is the smallest ``doc_id`` reachable over links.  A text of
    fewer than five words counts as one shingle.  A null or blank text has no shingles and stays
    alone.  Repeated rows are linked with each other; a null ``doc_id`` keeps its row and takes its
    component's id.  Other columns are ignored; an empty table gives an empty result.
    """
    signed = written(signatures(docs, percent), "signatures")
    roots = components(set_links(docs, signed, percent))
    placed = (signed.where("n > 0").select("doc_id", "n", "set_key").join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
              .select("doc_id", "n", F.coalesce("root", "set_key").alias("root")))
    least = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, "root").select("doc_id", F.col("n").cast("long").alias("n_shingles"), "component_id").unionByName(
        signed.where("n = 0").select("doc_id", F.lit(0).cast("long").alias("n_shingles"), F.col("doc_id").alias("component_id")))


def near_duplicate_documents(spark, root: str) -> DataFrame:
    """Every document of the collection under ``root`` with the group of near duplicates it belongs to."""
    return similar_documents(read(spark, root, "documents"))
