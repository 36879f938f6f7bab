"""Near-duplicate documents by BagMinHash over multisets of word shingles.

Every shingle drives Poisson processes over its weight (how often the text repeats it),
one for each dyadic range of weights, so rare repeats cost no more than single ones.  A
signature component keeps the earliest point that falls to it below the weight; two
texts agree in a component with a probability equal to their weighted Jaccard
similarity.  Points are drawn in order of time and a process ends once it is later than
every component, which keeps the work near one point per shingle.

Bands of components then meet in buckets.  Members are paired with the smallest one of
their bucket, and with no more once they are in one class.  Three members are compared in
full.  A larger bucket mostly holds texts made from one template, where near copies differ
from the rest by their rare shingles: its members are paired with all that share one of
these, as similar texts always do.  Each pair is verified on the exact multisets.  Where a
crowd shares such a shingle, its multisets are compared block by block and only links leave
a task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from busdrift.llm import texts as T
from busdrift.llm.components import components
from busdrift.llm.storage import read, stored

BANDS, ROWS = 24, 5  # a pair at 0.8 is missed by all bands once in ten thousand times
CROWD = 50  # more texts that share a rare shingle are compared in blocks, not as single pairs
BLOCK_VALUES, LEAST_VALUES = 1 << 16, 128  # shingles in a block, and how many each text counts for at least
COLUMNS = 1 << 12  # shingles compared at once within two blocks
SLICE_BYTES = 1 << 19  # of text sketched at once
DRAWN = 1 << 14  # points drawn at once when few processes are left
U64 = np.uint64


def bag_signatures(ids: np.ndarray, weights: np.ndarray, owner: np.ndarray, n: int, size: int) -> np.ndarray:
    """BagMinHash signatures (``n`` by ``size`` point times) of ``n`` weighted sets.

    Element k belongs to set ``owner[k]``, has the identity ``ids[k]`` and a whole
    weight of one or more.  Empty sets keep infinite times.
    """
    levels = np.ceil(np.log2(weights)).astype(np.int64) + 1
    element = np.repeat(np.arange(len(ids)), levels)
    level = np.arange(len(element)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level == 0, 0.0, 2.0 ** (level - 1))
    span = np.where(level == 0, 1.0, low)
    seed = T.keyed(ids[element].astype(U64) * U64(64) + level.astype(U64), 1)
    weight, owner = weights[element], owner[element]
    time = np.zeros(len(element))
    signature = np.full(n * size, np.inf)
    draw = 0
    while len(seed):
        # Short texts need many points: the fewer processes are left, the more are drawn at once.
        several = min(max(DRAWN // len(seed), 1), 64)
        point = T.keyed(seed[:, None], np.arange(draw + 1, draw + several + 1))
        draw += several
        times = -np.log(T.unit(point)) / span[:, None]
        times[:, 0] += time
        np.cumsum(times, 1, out=times)
        other = T.mix(point)
        hit = np.nonzero(low[:, None] + span[:, None] * T.unit(other) < weight[:, None])
        slot = owner[hit[0]] * size + (T.mix(other[hit]) % U64(size)).astype(np.int64)
        np.minimum.at(signature, slot, times[hit])
        time = times[:, -1]
        left = np.flatnonzero(time < signature.reshape(n, size).max(1)[owner])
        seed, time, low, span, weight, owner = (x[left] for x in (seed, time, low, span, weight, owner))
    return signature.reshape(n, size)


def _changes(owner: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Where a new value or a new owner begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])
    return begins


def _told_apart(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Half of the hash of every element of some multisets, repeats told apart by their number.

    It is enough to compare two texts.  Among many texts a few halves meet by chance, which
    gives more pairs to look at and loses none.
    """
    at = np.arange(len(values))
    repeat = at - np.maximum.accumulate(np.where(begins, at, 0))
    return (np.where(repeat > 0, T.mix(values + repeat.astype(U64) * U64(T.BASE)), values) >> U64(32)).astype(np.uint32)


def _sketches(bands: int, rows: int, words: int):
    def run(batches):
        for batch in batches:
            for part, column in T.slices(batch, size=SLICE_BYTES):
                texts = T.Texts(pc.utf8_lower(column))
                n = len(texts)
                hashed, owner, _ = T.word_shingles(texts, words)
                shingles = hashed[np.lexsort((hashed, owner))]  # owners ascend already
                counts = np.bincount(owner, minlength=n)
                begins = _changes(owner, shingles)
                first = np.flatnonzero(begins)
                weights = np.diff(first, append=len(shingles))
                signature = bag_signatures(shingles[first], weights, owner[first], n, bands * rows).view(U64).reshape(n, bands, rows)
                last = np.packbits((T.mix(signature.reshape(n, -1)) & U64(1)).astype(np.uint8), axis=1)
                bits = np.zeros((n, -(-last.shape[1] // 8) * 8), np.uint8)
                bits[:, : last.shape[1]] = last
                bits = bits.view(np.int64)
                band = np.zeros((n, bands), U64) + np.arange(bands, dtype=U64)
                for k in range(rows):
                    band = T.mix(band * U64(T.BASE) + signature[:, :, k])
                total = np.concatenate([np.zeros(1, U64), np.cumsum(T.keyed(shingles, 2))])
                ends = np.cumsum(counts)
                node = T.mix(total[ends] - total[ends - counts] + counts.astype(U64))
                full = np.repeat(counts > 0, bands)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), part.column("text_key"), pa.array(node.view(np.int64)),
                    pa.array(counts.astype(np.int32)),
                    T.list_column(band.view(np.int64).ravel()[full], bands * (counts > 0), pa.int64()),
                    T.list_column(_told_apart(shingles, begins).view(np.int32), counts, pa.int32()),
                    T.list_column(bits.ravel(), np.full(n, bits.shape[1]), pa.int64()),
                ], ["doc_id", "text_key", "node", "size", "bands", "shingles", "bits"])
    return run


def _common(owner: np.ndarray, element: np.ndarray, left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """How many elements each of the ``left`` sets has in common with each of the ``right`` ones."""
    sides = []
    for side in (left, right):
        place = np.full(n, -1)
        place[side] = np.arange(len(side))
        here = place[owner] >= 0
        sides.append((place[owner[here]], element[here]))
    shared = np.intersect1d(sides[0][1], sides[1][1])
    common = np.zeros((len(left), len(right)), np.float32)
    for k in range(0, len(shared), COLUMNS):
        part, held = shared[k: k + COLUMNS], []
        for side, (row, values) in zip((left, right), sides):
            at = np.minimum(np.searchsorted(part, values), len(part) - 1)
            found = part[at] == values
            held.append(np.zeros((len(side), len(part)), np.float32))
            held[-1][row[found], at[found]] = 1
        common += held[0] @ held[1].T
    return common


def _linked_blocks(threshold: float):
    """Compare two blocks of multisets, each of one with each of the other, and link all
    that similar pairs connect, with no more links than multisets."""
    def run(blocks: pa.Table) -> pa.Table:
        blocks = blocks.combine_chunks()
        node, size, root, block = (blocks[c].to_numpy() for c in ("node", "size", "root", "block"))
        left, right = (np.flatnonzero(block == blocks[c][0].as_py()) for c in ("one", "two"))
        column = pa.concat_arrays(blocks["shingles"].chunks)
        owner = np.repeat(np.arange(len(node)), pc.list_value_length(column).to_numpy(zero_copy_only=False))
        common = _common(owner, column.flatten().to_numpy(zero_copy_only=False), left, right, len(node))
        near = common / (size[left][:, None] + size[right] - common) >= threshold
        label, before = np.arange(len(node)), None
        while before is None or (label != before).any():
            before = label.copy()
            label[left] = np.minimum(label[left], np.where(near, label[right], len(node)).min(1))
            label[right] = np.minimum(label[right], np.where(near, label[left][:, None], len(node)).min(0))
        new = root != root[label]
        return pa.table({"a": node[new], "b": node[label][new]})
    return run


def _crowd_links(first: DataFrame, crowds: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links ``a, b`` between all similar multisets that share the shingle of a crowd.

    A crowd is cut into blocks in order of its parts, and two blocks are compared in one
    task unless both lie in the same part.  Work grows with the square of a crowd, as each
    pair has to be looked at; memory does not, and tasks share it.
    """
    ordered = Window.partitionBy("element").orderBy("root", "node")
    members = first.join(crowds, "element").select("element", "node", "size", "root", F.floor(
        F.sum(F.greatest("size", F.lit(LEAST_VALUES))).over(ordered) / BLOCK_VALUES).cast("int").alias("block"))
    members = stored(members, "crowd_members")
    blocks = members.groupBy("element", "block").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    one = blocks.select("element", F.col("block").alias("one"), "low")
    two = blocks.select("element", F.col("block").alias("two"), "high")
    pairs = one.join(two, "element").where("one <= two AND low < high").select(
        "element", "one", "two", F.explode(F.array_distinct(F.array("one", "two"))).alias("block"))
    # Two blocks are little data but much work: a number of partitions that is given is not reduced.
    tasks = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (members.join(pairs, ["element", "block"]).join(sets.select("node", "shingles"), "node")
            .select("element", "one", "two", "block", "node", "size", "root", "shingles")
            .repartition(tasks, "element", "one", "two").groupBy("element", "one", "two").applyInArrow(_linked_blocks(threshold), "a long, b long"))


def _rare_partners(sets: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Pairs ``node, size, root, l`` of multisets that share one of their rarest shingles,
    and verified links ``a, b`` for the shingles that a crowd shares.

    Similar multisets lack so few of each other's shingles that, in any common order, the
    first ones of both must meet: a ninth of the smaller and a fifth of the larger one at
    0.8.  In order of frequency these are rare, unless the text is a near copy of many.
    """
    elements = sets.select("node", "size", F.explode("shingles").alias("element"))
    # Shingles of one text alone come first in that order and lead nowhere: they are only counted.
    shared = elements.groupBy("element").agg(F.count("*").alias("n")).where("n > 1")
    here = Window.partitionBy("node")
    ranked = elements.join(shared, "element").withColumn(
        "place", F.col("size") - F.count("*").over(here) + F.row_number().over(here.orderBy("n", "element")))
    least = lambda share: F.col("size") - F.ceil(F.col("size") * share - 1e-6) + 1
    first = stored(ranked.where(F.col("place") <= least(threshold)).join(sets.select("node", "root"), "node").select(
        "element", "node", "size", "root", (F.col("place") <= least(2 * threshold / (1 + threshold))).alias("short")), "rare_shingles")
    crowds = stored(first.groupBy("element").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("members"), (F.min("root") != F.max("root")).alias("open"))
        .where(F.col("n") > CROWD), "crowds")
    few = first.where("short").join(crowds, "element", "left_anti").select("element", F.struct("node", "size", "root").alias("l"))
    # Shingles with the same texts are one crowd.
    distinct = crowds.where("open").groupBy("n", "members").agg(F.min("element").alias("element")).select("element")
    return first.join(few, "element").select("node", "size", "root", "l"), _crowd_links(first, distinct, sets, threshold)


def sketch(docs: DataFrame, words: int = 5, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Signature bands, the last bit of every component, and shingle multiset of every document.

    The elements of a multiset are distinct: repeats of a shingle are hashed with their number.

    ``node`` identifies the multiset, so exact copies share it.  ``doc_id`` and
    ``text_key`` (a hash of the raw text) tell rows apart.
    """
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        _sketches(bands, rows, words),
        "doc_id long, text_key long, node long, size int, bands array<long>, shingles array<int>, bits array<long>")


def _most_differing(threshold: float) -> int:
    """In how many components' last bits a pair at the threshold may differ: six standard
    deviations over the mean, which such a pair exceeds about once in a million times."""
    n, chance = BANDS * ROWS, (1 - threshold) / 2
    return math.ceil(n * chance + 6 * math.sqrt(n * chance * (1 - chance)))


def _verified(candidates: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``node, size, l`` that are similar, as links ``a, b, similarity``.

    Pairs whose signatures clearly disagree go before their shingles are brought together.
    """
    near = (candidates.where(f"node != l.node and least(size, l.size) >= {threshold} * greatest(size, l.size)").select(
        F.least("node", "l.node").alias("a"), F.greatest("node", "l.node").alias("b")).distinct())
    bits = sketches.groupBy("node").agg(F.any_value("bits").alias("bits"))
    near = near.join(bits.select(F.col("node").alias("a"), F.col("bits").alias("one")), "a").join(
        bits.select(F.col("node").alias("b"), F.col("bits").alias("two")), "b")
    differing = F.aggregate(F.zip_with("one", "two", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    near = stored(near.where(differing <= _most_differing(threshold)).select("a", "b"), "near_pairs")
    # stored, so that Spark knows its size and need not shuffle the shingles of all texts
    needed = stored(near.select(F.col("a").alias("node")).unionByName(near.select(F.col("b").alias("node"))).distinct(), "needed")
    sets = sketches.select("node", "shingles").join(needed, "node", "left_semi").groupBy("node").agg(
        F.any_value("shingles").alias("shingles"))
    pairs = (near.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("one")), "a")
             .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("two")), "b"))
    # Compared in the JVM: batches of so many shingles would take most of an executor's other memory.
    common = F.size(F.array_intersect("one", "two"))
    compared = stored(pairs.select("a", "b", (common / (F.size("one") + F.size("two") - common)).alias("similarity")), "compared")
    return compared.where(F.col("similarity") >= threshold)


def similar_pairs(sketches: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Links ``a, b`` that connect all multisets which verified similarities connect.

    First the members of each bucket are paired with its smallest node, which joins most
    copies of a text, however many there are.  Only buckets that are still in several parts
    are looked at again: the other two of three members are paired, and members of larger
    buckets meet by their rare shingles, which no two similar ones lack, so that near copies
    find each other among many texts that are only alike.  Pairs within a part are left out,
    as they would connect nothing.
    """
    distinct = sketches.groupBy("node").agg(F.any_value("size").alias("size"), F.any_value("bands").alias("bands"))
    members = distinct.select("node", "size", F.explode("bands").alias("bucket"))
    bucket = Window.partitionBy("bucket")  # members outnumber texts by far and are shuffled once
    shared = stored(members.select("*", F.count("*").over(bucket).alias("n"), F.min(F.struct("node", "size")).over(bucket).alias("l"))
                    .where("n > 1"), "shared_buckets")
    links = _verified(shared.select("node", "size", "l"), sketches, threshold)

    parts = components(links)
    placed = stored(shared.select("bucket", "node", "size").join(parts, "node", "left").withColumn("root", F.coalesce("root", "node")), "parts")
    buckets = placed.groupBy("bucket").agg(F.count("*").alias("n"), F.min("node").alias("least"), F.max(F.struct("node", "size", "root")).alias("l"),
                                           (F.min("root") != F.max("root")).alias("open")).where("open AND n > 2")
    open_ = stored(placed.join(buckets, "bucket"), "open_buckets")
    # Of three members, only the two larger nodes have not been compared yet.
    last = open_.where("n = 3 AND node > least").select("node", "size", "root", "l")
    crowded = stored(open_.where("n > 3").select("node", "root").distinct(), "crowded_nodes")
    alike = stored(sketches.join(crowded, "node").groupBy("node").agg(
        F.any_value("size").alias("size"), F.any_value("root").alias("root"), F.any_value("shingles").alias("shingles")), "crowded")
    partners, crowd_links = _rare_partners(alike, threshold)
    between = last.unionByName(partners).where("root != l.root")
    return (parts.select(F.col("node").alias("a"), F.col("root").alias("b"))
            .unionByName(_verified(between, sketches, threshold).select("a", "b")).unionByName(crowd_links))


def near_duplicates(docs: DataFrame, threshold: float = 0.8, words: int = 5) -> DataFrame:
    """One row per document: ``doc_id, text_key, class_id, class_size``.

    Documents are linked when the multisets of their ``words``-word shingles (case
    ignored) have a weighted Jaccard similarity of ``threshold`` or more; a class is all
    that links connect, named by its smallest doc_id.  Null texts count as empty, texts
    without words are copies of each other, and shorter texts are one shingle.  Repeated
    rows stay repeated.  A null doc_id names a class only if it has no other.
    """
    sketches = stored(sketch(docs, words), "sketches")
    roots = components(similar_pairs(sketches, threshold))
    rows = (sketches.select("doc_id", "text_key", "node").join(roots, "node", "left")
            .select("doc_id", "text_key", F.coalesce("root", "node").alias("root")))
    classes = rows.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return rows.join(classes, "root").select("doc_id", "text_key", "class_id", "class_size")


def without_near_duplicates(docs: DataFrame, threshold: float = 0.8, words: int = 5) -> DataFrame:
    """The documents, one of each near-duplicate class: the one with the smallest doc_id."""
    sketches = stored(sketch(docs, words), "sketches")
    roots = components(similar_pairs(sketches, threshold))
    keep = (sketches.select("doc_id", "text_key", "node").join(roots, "node", "left")
            .groupBy(F.coalesce("root", "node").alias("root"))
            .agg(F.min_by(F.struct("doc_id", "text_key"), F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("kept"))
            .select("kept.*"))
    keep = stored(keep, "kept").withColumnsRenamed({"doc_id": "kept_id", "text_key": "kept_key"})
    marked = docs.withColumn("__row", F.xxhash64("text"))
    return (marked.join(keep, marked["doc_id"].eqNullSafe(keep["kept_id"]) & (marked["__row"] == keep["kept_key"]), "left_semi")
            .dropDuplicates(["doc_id", "__row"]).drop("__row"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document of ``documents``."""
    return near_duplicates(read(spark, tables_dir, "documents")).drop("text_key")
