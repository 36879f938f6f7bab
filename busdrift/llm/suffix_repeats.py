"""Removing every long byte string that the corpus holds more than once.

A suffix matters here only through its first ``length`` bytes, and equal suffixes must
meet.  Each suffix goes to the bucket of its anchor, the anchor being the byte string
with the smallest hash in those first bytes: equal suffixes have equal anchors, and
neighbouring suffixes mostly share one, so runs of suffixes travel as one row.

Most runs are settled without looking at single suffixes: an anchor that occurs once has
no repeated suffix, and where two runs are equal as a whole, all their suffixes are.
Only the text of the remaining runs is sent to its bucket.  Buckets are sorted one at a
time, which bounds memory; those of very frequent anchors are counted by suffix instead.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busdrift.llm import texts as T
from busdrift.llm.storage import read, stored

LENGTH, ANCHOR = 400, 120
BUCKET_RUNS, HOT_RUNS = 5_000, 2_000
U64 = np.uint64
LOW = U64(2**32 - 1)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values, by blocks of that width."""
    blocks = np.concatenate([values, np.full(-len(values) % width, U64(2**64 - 1))]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    last = len(values) - width + 1
    return np.minimum(behind[:last], ahead[width - 1: width - 1 + last])


def suffix_runs(texts: T.Texts, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of suffixes with at least ``length`` bytes that share an anchor.

    Returns their first and last suffix and hashes of the anchor and of the whole run,
    from its first byte to the end of its last suffix's ``length`` bytes.
    """
    if len(texts.data) < length:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, U64),) * 2
    at = np.arange(len(texts.data) - anchor + 1)
    hashed = texts.hashes(at, at + anchor)
    # Equal hashes go to the leftmost place, which is the same for equal suffixes.
    best = (sliding_minimum((hashed & ~LOW) | at.astype(U64), length - anchor + 1) & LOW).astype(np.int64)
    begin, end = texts.bounds[:-1], texts.bounds[1:] - 1
    long = end - begin >= length
    step = np.zeros(len(best) + 1, np.int64)
    step[begin[long]] += 1
    step[end[long] - length + 1] -= 1
    whole = np.cumsum(step)[:-1] > 0
    same = (best[1:] == best[:-1]) & whole[1:] & whole[:-1]
    first = np.flatnonzero(whole & ~np.concatenate([[False], same]))
    last = np.flatnonzero(whole & ~np.concatenate([same, [False]]))
    place = (best[first] - first).astype(U64)
    return first, last, hashed[best[first]], T.mix(texts.hashes(first, last + length) + place * U64(T.BASE))


def _runs(length: int, anchor: int):
    def run(batches):
        for batch in batches:
            for part, column in T.slices(batch):
                texts = T.Texts(column)
                first, last, key, whole = suffix_runs(texts, length, anchor)
                owner = texts.owner(first)
                yield pa.RecordBatch.from_arrays([
                    part.column("text_key").take(pa.array(owner)), pa.array((first - texts.bounds[owner]).astype(np.int32)),
                    pa.array((last - first + 1).astype(np.int32)), pa.array(key.view(np.int64)), pa.array(whole.view(np.int64))],
                    ["text_key", "start", "n", "anchor", "whole"])
    return run


def _cut_out(length: int):
    """The text of every wanted run, or the hashes of its suffixes if its anchor is hot."""
    def run(batches):
        for batch in batches:
            for part, column in T.slices(batch):
                rows = []
                for text, key, runs in zip(column, part.column("text_key").to_pylist(), part.column("runs").to_pylist()):
                    data = text.as_buffer().to_pybytes() if text.as_buffer() else b""
                    hashes = None
                    for r in runs:
                        bytes_, suffixes = data[r["start"]: r["start"] + r["n"] + length - 1], None
                        if r["hot"]:
                            hashes = hashes or T.Texts(pa.array([text.as_py()]))
                            at = np.arange(r["start"], r["start"] + r["n"])
                            bytes_, suffixes = None, hashes.hashes(at, at + length).view(np.int64)
                        rows.append((key, r["start"], r["anchor"], bytes_, suffixes))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.list_(pa.int64()))
                columns = zip(*rows) if rows else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)],
                                                 ["text_key", "start", "anchor", "bytes", "suffixes"])
    return run


def _sort_bucket(length: int):
    """Sort a bucket's suffixes and return the runs of those that are not alone."""
    def run(bucket: pa.Table) -> pa.Table:
        texts = T.Texts(bucket["bytes"].combine_chunks())
        sizes = np.diff(texts.bounds) - length
        owner = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        at = texts.bounds[owner] + place
        hashed = texts.hashes(at, at + length)
        order = np.argsort(hashed)
        tie = hashed[order][1:] == hashed[order][:-1]
        twice = np.zeros(len(at), bool)
        twice[order[1:][tie]] = twice[order[:-1][tie]] = True
        joined = twice[1:] & twice[:-1] & (owner[1:] == owner[:-1])
        first = np.flatnonzero(twice & ~np.concatenate([[False], joined]))
        last = np.flatnonzero(twice & ~np.concatenate([joined, [False]]))
        start = bucket["start"].to_numpy()[owner[first]] + place[first]
        return pa.table({"text_key": bucket["text_key"].to_numpy()[owner[first]], "start": start.astype(np.int32),
                         "n": (last - first + 1).astype(np.int32)})
    return run


def repeated_suffixes(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """Runs ``text_key, start, n`` of bytes at which a string of ``length`` bytes starts
    that also starts elsewhere in the corpus, in the same text or another."""
    named = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    runs = stored(named.select("text_key", "text").where(F.octet_length("text") >= length).mapInArrow(
        _runs(length, anchor), "text_key long, start int, n int, anchor long, whole long"), "all_runs")
    # Stored before the join, so that Spark can split the runs of a frequent anchor over several tasks.
    repeated = stored(runs.groupBy("anchor").agg(F.count("*").alias("runs"), (F.min("whole") == F.max("whole")).alias("equal"))
                      .where("runs > 1").select("anchor", "equal"), "repeated_anchors")
    met = stored(runs.join(repeated, "anchor"), "suffix_runs")

    mixed = met.where("NOT equal").groupBy("anchor", "whole").agg(
        F.count("*").alias("copies"), F.min(F.struct("text_key", "start", "n")).alias("at"))
    mixed = stored(mixed, "mixed_runs")
    settled = met.where("equal").select("text_key", "start", "n").unionByName(
        met.where("NOT equal").join(mixed.where("copies > 1").select("anchor", "whole"), ["anchor", "whole"], "left_semi")
        .select("text_key", "start", "n"))

    hot = mixed.groupBy("anchor").count().where(F.col("count") > HOT_RUNS).select("anchor", F.lit(True).alias("hot"))
    wanted = (mixed.join(hot, "anchor", "left").select("at.*", "anchor", F.coalesce("hot", F.lit(False)).alias("hot"))
              .groupBy("text_key").agg(F.collect_list(F.struct("start", "n", "anchor", "hot")).alias("runs")))
    one = named.groupBy("text_key").agg(F.min("doc_id").alias("one_id"))  # one row speaks for all copies of a text
    wanted = stored(wanted.join(one, "text_key"), "wanted_runs").withColumnRenamed("text_key", "wanted_key")
    texts = named.join(wanted, (F.col("text_key") == F.col("wanted_key")) & F.col("doc_id").eqNullSafe(F.col("one_id")))
    cut = stored(texts.select("text_key", "text", "runs").mapInArrow(
        _cut_out(length), "text_key long, start int, anchor long, bytes binary, suffixes array<long>"), "run_texts")

    buckets = mixed.count() // BUCKET_RUNS + 1
    sorted_ = (cut.where("bytes IS NOT NULL").groupBy(F.pmod("anchor", F.lit(buckets)).alias("bucket"))
               .applyInArrow(_sort_bucket(length), "text_key long, start int, n int"))
    single = cut.where("suffixes IS NOT NULL").select("text_key", "start", F.posexplode("suffixes").alias("k", "suffix"))
    counted = single.groupBy("suffix").count().where("count > 1").select("suffix")
    frequent = single.join(counted, "suffix", "left_semi").select("text_key", (F.col("start") + F.col("k")).alias("start"), F.lit(1).alias("n"))
    return settled.unionByName(sorted_).unionByName(frequent)


def _remove(length: int):
    def run(batches):
        for batch in batches:
            for part, column in T.slices(batch):
                size = pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
                removed, spans, digests = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64), []
                starts, lengths = (part.column(c) for c in ("starts", "lengths"))
                for i, text in enumerate(column):
                    data = memoryview(text.as_buffer() or b"")
                    digest, done = hashlib.sha256(), 0
                    if starts[i].is_valid:
                        start = starts[i].values.to_numpy()
                        order = np.argsort(start, kind="stable")
                        start, stop = start[order].astype(np.int64), (start + lengths[i].values.to_numpy())[order] + length - 1
                        reach = np.maximum.accumulate(stop)
                        new = np.flatnonzero(np.concatenate([[True], start[1:] > reach[:-1]]))
                        for a, b in zip(start[new].tolist(), reach[np.append(new[1:], len(start)) - 1].tolist()):
                            digest.update(data[done:a])
                            removed[i], spans[i], done = removed[i] + b - a, spans[i] + 1, b
                    digest.update(data[done:])
                    digests.append(digest.hexdigest())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(size), pa.array(removed), pa.array(spans), pa.array(digests)],
                                                 ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])
    return run


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What is left of every document once each byte is removed that lies in a string of
    ``length`` bytes found more than once in the corpus.

    Columns doc_id, n_bytes, n_removed, n_spans (removed runs) and kept_sha256, the digest
    of the bytes left.  Texts are UTF-8 bytes, null ones empty; matches never cross texts;
    repeated rows are repeats of each other.
    """
    # every copy of a text gives its runs; each counts once
    runs = stored(repeated_suffixes(docs, length), "repeats").groupBy("text_key").agg(
        F.collect_set(F.struct("start", "n")).alias("r")).select(F.col("text_key").alias("run_key"), F.col("r.start").alias("starts"), F.col("r.n").alias("lengths"))
    joined = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).join(runs, F.col("text_key") == F.col("run_key"), "left")
    return joined.select("doc_id", "text", "starts", "lengths").mapInArrow(
        _remove(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def repeat_free_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All of ``documents`` without the strings of 400 bytes that occur more than once."""
    return without_repeats(read(spark, tables_dir, "documents"))
