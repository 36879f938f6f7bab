"""Passages that later documents repeat from earlier ones, found by aligning their lines.

For each of its shortest passages, a document is compared with the first that has it.
Longer passages are made up of these, so none is missed, and pairs grow with the input and
not with the square of a passage's popularity.  A patience diff aligns the passages of each pair: those
that are unique in both and in the same order anchor the alignment, and the gaps between
them are aligned in turn.  Aligned blocks are deleted from the later document; the earliest copy always stays.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busdrift.llm import texts as T
from busdrift.llm.storage import read, stored

MIN_WORDS = 10
LAST = 2**63 - 1
HASH_BASE, HASH_PRIME = 0x1E3779B97F4A7C15, 2**61 - 1


def longest_increasing(values: list[int]) -> list[int]:
    """Indexes of a longest increasing subsequence of distinct values (patience sort)."""
    tops, piles, before = [], [], []
    for i, v in enumerate(values):
        k = bisect_left(tops, v)
        before.append(piles[k - 1] if k else -1)
        if k == len(tops):
            tops.append(v)
            piles.append(i)
        else:
            tops[k], piles[k] = v, i
    out, i = [], piles[-1] if piles else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def _anchors(later: list[int], earlier: list[int], i0: int, i1: int, j0: int, j1: int) -> list[tuple[int, int]]:
    """Pairs of equal lines inside two ranges, ascending in both: the lines that are
    unique in each, or else the first common line."""
    def unique(lines, start, stop):
        seen: dict[int, int] = {}
        for k in range(start, stop):
            seen[lines[k]] = -1 if lines[k] in seen else k
        return seen

    there = unique(earlier, j0, j1)
    common = [(i, there[line]) for line, i in unique(later, i0, i1).items() if i >= 0 and there.get(line, -1) >= 0]
    if common:
        return [common[k] for k in longest_increasing([j for _, j in common])]
    first = next((i for i in range(i0, i1) if later[i] in there), None)
    return [] if first is None else [(first, earlier.index(later[first], j0, j1))]


def aligned_blocks(later: list[int], earlier: list[int]) -> list[tuple[int, int]]:
    """Ranges ``start, stop`` of ``later`` that a patience diff aligns with consecutive
    lines of ``earlier``."""
    pairs = []
    ranges = [(0, len(later), 0, len(earlier))]
    while ranges:
        i0, i1, j0, j1 = ranges.pop()
        while i0 < i1 and j0 < j1 and later[i0] == earlier[j0]:
            pairs.append((i0, j0))
            i0, j0 = i0 + 1, j0 + 1
        while i0 < i1 and j0 < j1 and later[i1 - 1] == earlier[j1 - 1]:
            i1, j1 = i1 - 1, j1 - 1
            pairs.append((i1, j1))
        if i0 < i1 and j0 < j1:
            anchors = _anchors(later, earlier, i0, i1, j0, j1)
            for i, j in anchors:
                pairs.append((i, j))
                ranges.append((i0, i, j0, j))
                i0, j0 = i + 1, j + 1
            if anchors:
                ranges.append((i0, i1, j0, j1))
    pairs.sort()
    blocks: list[list[int]] = []
    for k, (i, j) in enumerate(pairs):
        if k and pairs[k - 1] == (i - 1, j - 1):
            blocks[-1][1] = i + 1
        else:
            blocks.append([i, i + 1])
    return [(start, stop) for start, stop in blocks]


def _passages(lines: list[int], words: list[int], min_words: int) -> list[list[tuple[int, int, int]]]:
    """The shortest passages of at least ``min_words`` words that start at each line, and
    those that end at each line: ``start, stop`` and a hash of the lines."""
    n = len(lines)
    prefix = list(accumulate(lines, lambda total, line: ((total + 1) * HASH_BASE + line) % HASH_PRIME, initial=0))
    power = list(accumulate(range(n), lambda total, _: total * HASH_BASE % HASH_PRIME, initial=1))
    sums = list(accumulate(words, initial=0))
    heads, tails = [], []
    stop = start = 0
    for i in range(n):
        stop = max(stop, i + 1)
        while stop < n and sums[stop] - sums[i] < min_words:
            stop += 1
        if sums[stop] - sums[i] >= min_words:
            heads.append((i, stop))
        while start < i and sums[i + 1] - sums[start + 1] >= min_words:
            start += 1
        if sums[i + 1] - sums[start] >= min_words:
            tails.append((start, i + 1))
    return [[(i, k, (prefix[k] - prefix[i] * power[k - i]) % HASH_PRIME) for i, k in some] for some in (heads, tails)]


def repeated_ranges(later: list[int], earlier: list[int], words: list[int], min_words: int) -> list[tuple[int, int]]:
    """Ranges of ``later`` that cover every run of lines with at least ``min_words`` words
    that ``earlier`` has as well.

    Passages are aligned, not single lines, so a short common line never hides a long
    passage.  What is left is aligned again until no passage is common, so passages that
    moved are found as well.
    """
    size = dict(zip(later, words))
    found: list[tuple[int, int]] = []
    for here, there in zip(_passages(later, words, min_words),
                           _passages(earlier, [size.get(line, min_words) for line in earlier], min_words)):
        there = [key for _, _, key in there]
        common = {key for _, _, key in here}.intersection(there)
        while common:
            left = [key if key in common else None for _, _, key in here]
            blocks = aligned_blocks(left, there)
            found += [(here[a][0], here[b - 1][1]) for a, b in blocks]
            aligned = {key for a, b in blocks for key in left[a: b]}
            found += [(start, stop) for start, stop, key in here if key in aligned]
            common -= aligned
    ranges: list[tuple[int, int]] = []
    for start, stop in sorted(found, key=lambda r: (r[0], -r[1])):
        if ranges and start < ranges[-1][1]:
            ranges[-1] = (ranges[-1][0], max(stop, ranges[-1][1]))
        else:
            ranges.append((start, stop))
    return ranges


def _lines(min_words: int):
    """The lines of every document, their numbers of words, and the hashes of its
    shortest passages of at least ``min_words`` words."""
    def run(batches):
        for batch in batches:
            for part, column in T.slices(batch):
                texts = T.Texts(column)
                ends = np.flatnonzero(texts.data == 10)
                starts = np.concatenate([[0], ends[:-1] + 1])
                words = np.searchsorted(texts.pieces(T.SPACE)[0], np.append(starts, len(texts.data)))
                owner, line = texts.owner(starts), np.arange(len(starts))
                counts = np.bincount(owner, minlength=len(texts))
                close = np.cumsum(counts)[owner]
                last = np.maximum(np.searchsorted(words, words[:-1] + min_words) - 1, line)
                first = np.minimum(np.searchsorted(words, words[1:] - min_words, side="right") - 1, line)
                heads, tails = np.flatnonzero(last < close), np.flatnonzero(first >= (close - counts[owner]))
                passages = texts.hashes(np.append(starts[heads], starts[first[tails]]), np.append(ends[last[heads]], ends[tails]))
                holder = np.append(owner[heads], owner[tails])
                order = np.lexsort((passages, holder))
                passages, holder = passages[order], holder[order]
                new = np.append(True, (passages[1:] != passages[:-1]) | (holder[1:] != holder[:-1]))[: len(order)]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc"), T.list_column(texts.hashes(starts, ends).view(np.int64), counts, pa.int64()),
                    T.list_column(np.diff(words).astype(np.int32), counts, pa.int32()),
                    T.list_column(passages[new].view(np.int64), np.bincount(holder[new], minlength=len(texts)), pa.int64())],
                    ["doc", "lines", "words", "passages"])
    return run


def _align(min_words: int):
    schema = pa.schema([("doc", pa.struct([("id", pa.int64()), ("key", pa.int64())])), ("start", pa.int32()), ("stop", pa.int32())])

    def run(batches):
        for batch in batches:
            found = []
            for row in range(batch.num_rows):
                blocks = repeated_ranges(*(batch.column(c)[row].as_py() for c in ("later", "earlier", "words")), min_words)
                if blocks:
                    doc = batch.column("doc")[row].as_py()
                    found += [{"doc": doc, "start": start, "stop": stop} for start, stop in blocks]
            yield pa.RecordBatch.from_pylist(found, schema)
    return run


def _document():
    """Documents in order of age: by doc_id, null last, then by a hash of the text."""
    return F.struct(F.coalesce("doc_id", F.lit(LAST)).alias("id"), F.xxhash64("text").alias("key"))


def repeated_blocks(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Blocks of lines to delete: ``doc`` (id and text hash) and its ``blocks``, an array
    of ``start, stop`` line numbers, for each document that repeats earlier ones."""
    lines = stored(docs.select(_document().alias("doc"), "text").mapInArrow(
        _lines(min_words), "doc struct<id:long,key:long>, lines array<long>, words array<int>, passages array<long>").dropDuplicates(["doc"]), "lines")
    there = lines.select("doc", F.explode("passages").alias("passage"))
    shared = there.groupBy("passage").agg(F.count("*").alias("n"), F.min("doc").alias("source")).where("n > 1")
    pairs = there.join(shared, "passage").where("source < doc").select("doc", "source").distinct()
    both = (pairs.join(lines.select("doc", F.col("lines").alias("later"), "words"), "doc")
            .join(lines.select(F.col("doc").alias("source"), F.col("lines").alias("earlier")), "source"))
    blocks = both.select("doc", "later", "words", "earlier").mapInArrow(_align(min_words), "doc struct<id:long,key:long>, start int, stop int")
    return blocks.groupBy("doc").agg(F.collect_set(F.struct("start", "stop")).alias("blocks"))


def without_repeated_blocks(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents with ``text`` less the aligned blocks of at least ``min_words`` words
    that an earlier document has, and with ``removed_lines``, their number of lines, in
    place of any column of that name.

    Lines are compared exactly.  Null texts stay null, blank lines only go inside a
    block, and rows that repeat both doc_id and text are treated alike.
    """
    blocks = stored(repeated_blocks(docs, min_words), "repeated_blocks").withColumnsRenamed({"doc": "__doc", "blocks": "__blocks"})
    joined = docs.withColumn("__own", _document()).join(blocks, F.col("__own") == F.col("__doc"), "left")
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.exists("__blocks", lambda b: (i >= b["start"]) & (i < b["stop"])))
    lines = F.size(F.split("text", "\n"))
    return (joined.withColumn("__kept", F.when(F.col("__blocks").isNotNull(), kept))
            .withColumn("removed_lines", F.when(F.col("__blocks").isNotNull(), lines - F.size("__kept")).otherwise(0))
            .withColumn("text", F.when(F.col("__blocks").isNotNull(), F.array_join("__kept", "\n")).otherwise(F.col("text")))
            .drop("__own", "__doc", "__blocks", "__kept"))


def line_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All of ``documents``: doc_id, removed_lines and the text that is left."""
    return without_repeated_blocks(read(spark, tables_dir, "documents")).select("doc_id", "removed_lines", "text")
