"""Near-copies by b-bit MinHash, with links confirmed on the full shingle sets.

Documents with equal sets collapse into one representative first. Bands of minima bring candidates
together, and packed low bits of the minima estimate their similarity by counting bits. Large groups
never turn into all their pairs:

* Each candidate is first compared with one leader, the most typical document that it shares a band
  with. In a group of copies nearly all links go to the original.
* A shingle that no other candidate has can't be part of an intersection. This bounds the similarity of
  any further link. Few documents outside the main component of their bands can have one. These meet
  the full sets of all others in blocks, which give back one link for each component.

So components are those of all links, while the number of compared pairs follows the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.ranges import key_and_text, original_id
from sparkwright.llm.storage import stored
from sparkwright.llm.words import hashed_words, mixed
from sparkwright.workspace import checkpoint_root

BANDS, ROWS = 20, 4
MINIMA = BANDS * ROWS
#: Odd factors permute the 64-bit numbers; each gives a minimum of its own.
PERMUTATIONS = mixed(np.arange(1001, 1001 + MINIMA, dtype=np.uint64)) | np.uint64(1)
BITS = 2
PACKED = 3
#: Six standard deviations of the estimate at the threshold.
SLACK = 0.28
SHINGLE_WORDS = 3
BLOCK_DOCUMENTS = 500


def shingle_sets(texts: list[str], words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text. Fewer words than a shingle count as one."""
    hashes, ends, _ = hashed_words(texts)
    for start, end in zip(np.append(0, ends[:-1]), ends):
        own = hashes[start:end]
        size = max(1, min(words, len(own)))
        count = len(own) - size + 1 if len(own) else 0
        total = np.full(count, size, np.uint64)
        for n in range(size if count else 0):
            total = total * np.uint64(0x9E3779B97F4A7C15) + own[n : n + count]
        yield np.unique(mixed(total))


def signed(x: np.ndarray) -> list[int]:
    return x.view(np.int64).tolist()


def signatures(keyed: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets), ``bands`` and ``bits``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sizes, keys, bands, bits = [], [], [], []
                for own in shingle_sets(part.column(1).to_pylist(), words):
                    sizes.append(len(own))
                    keys.append(own.sum().tobytes() + np.bitwise_xor.reduce(mixed(own), initial=0).tobytes())
                    if not len(own):
                        bands.append([])
                        bits.append([0] * PACKED)
                        continue
                    minima = mixed(np.array([(own * p).min() for p in PERMUTATIONS]))
                    rows = minima.reshape(BANDS, ROWS)
                    bands.append(signed(mixed(rows @ PERMUTATIONS[:ROWS] + np.arange(BANDS, dtype=np.uint64))))
                    low = np.zeros(PACKED * 64 // BITS, np.uint64)
                    low[:MINIMA] = minima & np.uint64(2**BITS - 1)
                    places = np.arange(0, 64, BITS, dtype=np.uint64)
                    bits.append(signed((low.reshape(PACKED, -1) << places).sum(axis=1, dtype=np.uint64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                     pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_key", "bands", "bits"],
                )

    schema = "doc_id long, n_shingles long, set_key binary, bands array<long>, bits array<long>"
    return keyed.mapInArrow(sign, schema)


def estimated_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity from packed signatures, corrected for low bits that agree by chance."""
    low = F.lit(0x5555555555555555)
    off = sum(
        F.bit_count((a[n].bitwiseXOR(b[n])).bitwiseOR(F.shiftrightunsigned(a[n].bitwiseXOR(b[n]), 1)).bitwiseAND(low))
        for n in range(PACKED)
    )
    chance = 1 / 2**BITS
    return (1 - off / MINIMA - chance) / (1 - chance)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets have a Jaccard similarity of ``percent`` or more."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    enough = 100 * both >= percent * (F.size("of_a") + F.size("of_b") - both)
    return pairs.join(one, "a").join(two, "b").where(enough).select("a", "b").distinct()


def components(links: DataFrame, most_rounds: int = 100) -> DataFrame:
    """``node`` and ``component``, the smallest node that links reach, for all nodes with a link.

    In every round a node takes the smallest label around it, and then that label's own label.
    """
    checkpoint_root(links.sparkSession)
    edges = links.union(links.select("b", "a")).toDF("node", "other").distinct().checkpoint()
    labels = edges.groupBy("node").agg(F.least("node", F.min("other")).alias("component")).checkpoint()
    for _ in range(most_rounds):
        near = edges.join(labels.toDF("other", "label"), "other").groupBy("node").agg(F.min("label").alias("near"))
        taken = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("label"))
        jump = labels.toDF("label", "further")
        new = taken.join(jump, "label", "left").select(
            "node", F.coalesce("further", "label").alias("new"), (F.coalesce("further", "label") != F.col("component")).alias("moved")
        ).checkpoint()
        labels = new.select("node", F.col("new").alias("component"))
        if not new.where("moved").take(1):
            return labels
    raise RuntimeError(f"components did not settle in {most_rounds} rounds")


def link_near_copies(docs: DataFrame, percent: int = 85, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents that links of ``percent`` Jaccard similarity or more connect.

    Returns per row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` of its group) and
    ``kept`` (whether it is that document). Null texts and texts without words are linked with nothing.
    Rows that share an id count as one document: what either is linked with belongs to its group.
    A pair at the very threshold shares a band with a probability above 0.9999996 at 85%, and 0.99997 at 80%.
    """
    keyed = key_and_text(docs)
    signed_docs = stored(signatures(keyed, shingle_words), "signatures")
    nonempty = signed_docs.where("n_shingles > 0")
    classes = nonempty.groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"),
        F.first("bits").alias("bits"),
    )
    rows = classes.select("doc_id", "n", "bits", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").count().where("count > 1").select("band")
    candidates = stored(rows.join(shared, "band"), "candidates")
    sets = stored(_full_sets(keyed, candidates.select("doc_id").distinct(), shingle_words), "shingle-sets")

    # Shingles of one document only can't be in any intersection.
    owners = sets.select("doc_id", F.explode("shingles").alias("shingle")).groupBy("shingle")
    alone = owners.agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")).where("doc_id = last")
    common = sets.select("doc_id", F.size("shingles").alias("size")).groupBy("doc_id").agg(F.max("size").alias("size"))
    common = common.join(alone.groupBy("doc_id").count(), "doc_id", "left")
    common = common.select("doc_id", (F.col("size") - F.coalesce("count", F.lit(0))).alias("common"))
    able = candidates.join(common, "doc_id").where(100 * F.col("common") >= percent * F.col("n"))
    able = stored(able, "linkable")

    typical = F.struct((F.col("n") - F.col("common")).alias("own"), "doc_id", "bits", "n", "common")
    leaders = able.groupBy("band").agg(F.min(typical).alias("leader"))
    first = able.join(leaders, "band").where("doc_id != leader.doc_id").where(_may_link(F.col("leader"), percent))
    first = first.groupBy(F.col("doc_id").alias("a")).agg(F.min("leader").alias("leader")).select("a", "leader.doc_id")
    links = stored(confirmed(first.toDF("a", "b"), sets, percent), "leader-links")

    grouped = able.join(components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left")
    grouped = stored(grouped.withColumn("component", F.coalesce("component", "doc_id")), "grouped")
    # In every band, what is outside its largest component meets the rest.
    largest = grouped.groupBy("band", "component").count().groupBy("band").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"), F.count(F.lit(1)).alias("parts")
    )
    mixed_bands = grouped.join(largest.where("parts > 1"), "band")
    links = links.union(_links_across(mixed_bands, sets, percent))

    groups = components(links)
    by_set = classes.select("set_key", F.col("doc_id").alias("node")).join(groups, "node", "left")
    by_set = by_set.select("set_key", F.coalesce("component", "node").alias("component"))
    found = signed_docs.join(by_set, "set_key", "left").withColumn("component", F.coalesce("component", "doc_id"))
    return found.select(
        original_id(F.col("doc_id")).alias("doc_id"), "n_shingles",
        original_id(F.col("component")).alias("component_id"), (F.col("doc_id") == F.col("component")).alias("kept"),
    )


def _may_link(other: Column, percent: int) -> Column:
    """Whether sizes, common shingles and signatures allow a link of this row with ``other``."""
    most = F.least(F.col("common"), other["common"])
    bound = 100 * most >= percent * (F.col("n") + other["n"] - most)
    return bound & (estimated_similarity(F.col("bits"), other["bits"]) >= percent / 100 - SLACK)


def _links_across(bands: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between what is outside the largest component of a band and all others of the band.

    Bands with the same largest component are taken together. Their documents are dealt out to blocks,
    and every outsider goes to each of them.
    """
    members = bands.select("doc_id", "component", F.col("largest").alias("group")).distinct()
    blocks = members.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS).cast("int").alias("blocks"))
    members = stored(members.join(blocks, "group"), "band-members")
    sets = sets.select("doc_id", "shingles")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    names = ["group", "block", "doc_id", "component", "shingles"]
    dealt = members.withColumn("block", block).join(sets, "doc_id").select(names).toDF(*names)
    outside = members.where("component != group").join(sets, "doc_id").withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)")))
    outside = outside.select(names).toDF(*names)

    def compare(others: pa.Table, outsiders: pa.Table) -> pa.Table:
        pairs: list[tuple[int, int]] = []
        if others.num_rows and outsiders.num_rows:
            shingles = others["shingles"].combine_chunks()
            joined, sizes = shingles.flatten().to_numpy(), shingles.value_lengths().to_numpy()
            starts = np.cumsum(sizes) - sizes
            ids, component = others["doc_id"].to_numpy(), others["component"].to_numpy()
            columns = (outsiders[c].to_pylist() for c in ("doc_id", "component"))
            for doc_id, home, own in zip(*columns, outsiders["shingles"]):
                own = own.values.to_numpy()
                place = np.minimum(np.searchsorted(own, joined), len(own) - 1)
                both = np.add.reduceat((own[place] == joined).astype(np.int64), starts)
                linked = np.flatnonzero((100 * both >= percent * (sizes + len(own) - both)) & (component != home))
                _, first = np.unique(component[linked], return_index=True)
                pairs += [(doc_id, other) for other in ids[linked[first]].tolist()]
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})

    return dealt.groupBy("group", "block").cogroup(outside.groupBy("group", "block")).applyInArrow(compare, "a long, b long")


def _full_sets(keyed: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = [np.sort(s.view(np.int64)) for s in shingle_sets(part.column(1).to_pylist(), words)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"]
                )

    return keyed.join(wanted, "doc_id", "left_semi").mapInArrow(collect_sets, "doc_id long, shingles array<long>")
