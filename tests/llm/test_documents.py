"""The document operators against brute force, on rows made up for the tests."""

import hashlib
import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from busdrift.llm import (bag_minhash, decontamination, line_alignment, packing, quality,
                          suffix_repeats, tokens)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLASHING = ["row", "node", "text_key", "bucket", "batch", "n_tokens", "learn", "removed_lines", "anchor", "line"]


def prose(seed: int, words: int) -> str:
    """Made-up words, about ten to a line."""
    pick = random.Random(seed)
    made = ["".join(pick.choices("abcdeilmnorst", k=pick.randint(2, 9))) for _ in range(words)]
    return "\n".join(" ".join(made[k: k + 10]) for k in range(0, words, 10))


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null ids and texts, empty, blank and long texts, repeated rows, and extra columns."""
    texts = [None, "", " \n ", "one", "one two three four five", prose(1, 60), prose(1, 60), "x" * 3000, prose(2, 30_000)]
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, prose(3, 40), "en", "web", 1), (None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("x") for c in CLASHING}).repartition(3)


def test_filters_and_packing_on_odd_and_empty_tables(odd):
    empty = odd.where("doc_id < 0")
    items = odd.select(F.col("doc_id").alias("item_id"), "text")
    kept = bag_minhash.without_near_duplicates(odd)
    assert kept.columns == odd.columns and kept.count() == 7  # one wordless text, "one", five words, x, three of prose
    assert decontamination.contained_items(odd, items).where("doc_id = 5").count() == 2
    assert decontamination.without_benchmark(odd, items.where("item_id < 0")).count() == odd.count()
    assert quality.accepted(odd, None).count() == odd.count()
    packed = packing.packed(odd)
    assert packed.where("batch IS NULL").count() == 3  # the null texts and the empty one
    for nothing in (bag_minhash.without_near_duplicates(empty), decontamination.contained_items(empty, items), packing.packed(empty)):
        assert nothing.collect() == []


def test_near_duplicates_match_exact_multiset_similarity(spark):
    pick, texts = random.Random(4), []
    for seed in range(25):
        words = prose(seed, 150).split()
        for edits in (0, 0, 1, 2, 6, 12):
            copy = list(words)
            for _ in range(edits):
                copy[pick.randrange(len(copy))] = f"new{pick.random()}"
            texts.append(" ".join(copy))
    texts += ["a b " * 40, "a b " * 50, "a b " * 90]  # the same set of shingles, other counts
    bags = [Counter(tuple(w[k: k + 5]) for k in range(len(w) - 4)) for w in map(str.split, texts)]
    root = list(range(len(texts)))

    def top(i):
        return i if root[i] == i else top(root[i])
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sum((bags[a] & bags[b]).values()) >= 0.8 * sum((bags[a] | bags[b]).values()):
            root[max(top(a), top(b))] = min(top(a), top(b))
    found = {r.doc_id: r.class_id for r in bag_minhash.near_duplicates(docs(spark, texts)).collect()}
    assert found == {i: top(i) for i in range(len(texts))}


def test_near_copies_are_found_among_thousands_of_texts_from_one_template(spark):
    template = prose(1, 244).split()  # two texts share three quarters of their shingles
    own = [prose(seed + 10, 40).split() for seed in range(2000)]
    own += [own[k][:12] + prose(k + 5000, 28).split() for k in range(0, 2000, 5)]  # near copies, at 0.82
    found = {r.doc_id: r.class_id for r in bag_minhash.near_duplicates(docs(spark, [" ".join(template + words) for words in own])).collect()}
    assert found == {i: i if i < 2000 else (i - 2000) * 5 for i in range(len(own))}


def test_sketches_hold_every_repeat_of_a_shingle_as_a_short_element_of_its_own(spark):
    sketched = bag_minhash.sketch(docs(spark, ["a b " * 40, "a b " * 50]))
    assert dict(sketched.dtypes)["shingles"] == "array<int>"  # these are most of what is stored and shuffled
    one, two = (set(r.shingles) for r in sketched.orderBy("doc_id").collect())
    assert (len(one), len(two), len(one & two)) == (76, 96, 76)


def test_all_members_of_small_buckets_are_compared(spark):
    rows = []  # made up: one bucket for every three multisets, of which only the larger two nodes are similar
    for k in range(60):
        for node in range(3):
            values = [1000 * k + 500 * (node > 0) + v for v in range(40)] + [1000 * k + 900 + node]
            rows.append((3 * k + node, len(values), [k], [v << 32 for v in values], [0, 0]))
    sketches = spark.createDataFrame(rows, "node long, size int, bands array<long>, shingles array<long>, bits array<long>")
    links = bag_minhash.similar_pairs(sketches)
    found = {r.node: r.root for r in bag_minhash.components(links).collect()}
    assert found == {3 * k + node: 3 * k + 1 for k in range(60) for node in (1, 2)}


def test_crowds_around_every_rare_shingle_are_compared_in_full(spark, monkeypatch):
    monkeypatch.setattr(bag_minhash, "BLOCK_VALUES", 4000)  # several blocks
    pick = random.Random(9)
    bags = [set(pick.sample(range(200), 60)) for _ in range(300)]  # made up: about 90 bags or more hold each shingle
    for k in range(0, 300, 3):  # near copies, and every second one of these again
        for old in [k, *[len(bags)] * (k % 2)]:
            bags.append({*pick.sample(sorted(bags[old]), 55), *pick.sample(sorted({*range(200)} - bags[old]), 5)})
    sets = spark.createDataFrame([(k, 60, k, sorted(b)) for k, b in enumerate(bags)], "node long, size int, root long, shingles array<long>")
    partners, links = bag_minhash._rare_partners(sets, 0.8)
    similar = lambda a, b: len(bags[a] & bags[b]) >= 0.8 * len(bags[a] | bags[b])
    pairs = {(r.node, r.l.node) for r in partners.collect()}
    links = links.unionByName(spark.createDataFrame([p for p in pairs if similar(*p)], "a long, b long"))
    root = list(range(len(bags)))
    for a, b in itertools.combinations(range(len(bags)), 2):
        if similar(a, b):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    found = {r.node: r.root for r in bag_minhash.components(links).collect()}
    assert len(found) > 190 and [found.get(k, k) for k in range(len(bags))] == root


def test_signatures_estimate_weighted_jaccard():
    ids, one, two = np.arange(60), np.repeat([1, 2, 7], 20), np.repeat([2, 2, 4], 20)
    sketch = lambda w: bag_minhash.bag_signatures(ids, w, np.zeros(60, int), 1, 4000)[0]
    want = np.minimum(one, two).sum() / np.maximum(one, two).sum()
    assert abs((sketch(one) == sketch(two)).mean() - want) < 0.03


def test_contained_items_match_exact_shingles(spark):
    items = [prose(100 + k, n).replace("\n", " ") for k, n in enumerate((5, 9, 14, 40, 60))] + ["too short"]
    texts = [prose(k, 3000) + "\n" + items[k % 5].upper() + ", " + prose(k + 50, 500) for k in range(10)]
    texts += [prose(70, 800) + " " + " ".join(items[4].split()[:n]) for n in (40, 56)] + [prose(80, 5000)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contained_items(docs(spark, texts), bench).collect()}
    assert found == {(k, k % 5) for k in range(10)} | {(11, 4)}


def test_later_copies_of_passages_are_cut(spark):
    passage, own = prose(1, 60), [prose(k, 50) for k in range(2, 8)]
    texts = [f"{own[0]}\n{passage}", f"{passage}\n{own[1]}", own[2], f"{own[3]}\nshort line", f"short line\n{own[4]}", own[2]]
    left = {r.doc_id: r.text for r in line_alignment.without_repeated_blocks(docs(spark, texts)).collect()}
    assert left == {0: texts[0], 1: own[1], 2: own[2], 3: texts[3], 4: texts[4], 5: ""}


def test_passages_of_frequent_lines_are_cut(spark):
    pick = random.Random(6)
    lines = ["", "one", "two words", "three short words", "and four short words", "\t", "a line of as many as ten words in all"]
    made = [[pick.choice(lines) for _ in range(pick.randrange(1, 16))] for _ in range(60)]
    left, seen = {}, set()
    for k, text in enumerate(made):
        runs = [(i, n) for i in range(len(text)) for n in range(i + 1, len(text) + 1) if len(" ".join(text[i:n]).split()) >= 10]
        cut = {line for i, n in runs if tuple(text[i:n]) in seen for line in range(i, n)}
        seen |= {tuple(text[i:n]) for i, n in runs}
        left[k] = "\n".join(line for i, line in enumerate(text) if i not in cut)
    found = line_alignment.without_repeated_blocks(docs(spark, ["\n".join(text) for text in made])).collect()
    assert {r.doc_id: r.text for r in found} == left


def test_moved_and_repeated_lines_align():
    assert line_alignment.aligned_blocks([1, 2, 3, 9, 4, 5], [7, 1, 2, 3, 4, 5]) == [(0, 3), (4, 6)]
    assert line_alignment.aligned_blocks([1, 1, 1], [1, 1, 1]) == [(0, 3)]
    assert sorted(line_alignment.repeated_ranges([4, 5, 1, 2], [1, 2, 4, 5], [9] * 4, 10)) == [(0, 2), (2, 4)]
    assert line_alignment.aligned_blocks([], [1]) == [] == line_alignment.aligned_blocks([1, 3], [2])


def test_short_common_lines_never_hide_a_passage():
    assert line_alignment.repeated_ranges([1, 9, 2, 3, 4], [5, 3, 6, 9, 7], [4, 30, 4, 2, 4], 10) == [(1, 2)]
    pick = random.Random(5)
    for _ in range(3000):
        size = [pick.choice((0, 1, 3, 6, 12)) for _ in range(7)]
        later, earlier = ([pick.randrange(7) for _ in range(pick.randrange(14))] for _ in range(2))
        runs = {tuple(earlier[i:k]) for i in range(len(earlier)) for k in range(i + 1, len(earlier) + 1)}
        want = {line for i in range(len(later)) for k in range(i + 1, len(later) + 1)
                if tuple(later[i:k]) in runs and sum(size[x] for x in later[i:k]) >= 10 for line in range(i, k)}
        found = line_alignment.repeated_ranges(later, earlier, [size[x] for x in later], 10)
        assert {line for start, stop in found for line in range(start, stop)} == want


@pytest.mark.parametrize("hot", [0, 2000])
def test_repeated_strings_match_brute_force(spark, monkeypatch, hot):
    monkeypatch.setattr(suffix_repeats, "HOT_RUNS", hot)
    base = [prose(k, 300) for k in range(6)]
    texts = base[:3] + [base[0][100:900] + base[3], base[4] + "é" + base[4], base[0][400:799] + "!", "ab" * 500, base[1],
                        base[5][:700] + "#" + base[5][701:], base[5], None, base[2][-450:] + base[0][:401]]
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i: i + 400] for d in data for i in range(len(d) - 399))
    want = {}
    for k, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 399):
            if seen[d[i: i + 400]] > 1:
                gone[i: i + 400] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        want[k] = (len(d), int(gone.sum()), spans, hashlib.sha256(np.frombuffer(d, np.uint8)[~gone].tobytes()).hexdigest())
    assert {r[0]: tuple(r)[1:] for r in suffix_repeats.without_repeats(docs(spark, texts)).collect()} == want


def test_quality_learns_from_positives_alone(spark):
    good = [prose(k, 80) for k in range(300)]
    bad = [" ".join(f"{w.upper()}!!" for w in prose(k, 80).split()) for k in range(300, 400)]
    table = docs(spark, good + bad)
    trusted = table.where("doc_id < 150").select("doc_id", F.lit(True).alias("good"))
    found = {r.doc_id: r.score for r in quality.scored(table, quality.train(table, trusted)).collect()}
    assert np.mean([found[i] >= 0.3 for i in range(150, 300)]) > 0.95
    assert np.mean([found[i] < 0.3 for i in range(300, 400)]) > 0.95


def test_quality_learns_when_every_text_is_labelled(spark):
    texts = [prose(k, 80) if k % 2 else " ".join(f"{w.upper()}!!" for w in prose(k, 80).split()) for k in range(400)]
    table = docs(spark, texts)
    labels = table.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    rows = quality.scored(table, quality.train_on_labels(table, labels)).where(quality.held_out()).collect()
    assert len(rows) > 50
    assert np.mean([(r.score >= 0.3) == (r.doc_id % 2 == 1) for r in rows]) > 0.95


def test_token_counts_equal_the_encoder():
    texts = ["", " ", " a", "a ", "a  b", "a \n b", "a\tb c", "I'm it's  ok", "é  x", prose(1, 50)]
    encode = tokens.encoding(tokens.ENGLISH).encode_ordinary
    assert tokens.TokenCounter(tokens.ENGLISH).counts(pa.array(texts)).tolist() == [len(encode(t)) for t in texts]


def test_bucket_boundaries_are_the_best_ones():
    lengths, counts = np.array([1, 3, 4, 9, 10, 30, 31]), np.array([5, 2, 8, 1, 7, 3, 1])
    padded = lambda bounds: sum(c * min(b for b in bounds if b >= n) for n, c in zip(lengths, counts))
    for buckets in range(1, 9):
        best = min(padded((*inner, 31)) for k in range(min(buckets, 7)) for inner in itertools.combinations(lengths[:-1], k))
        found = packing.best_boundaries(lengths, counts, buckets)
        assert len(found) <= buckets and padded(found) == best


def test_batches_keep_the_budget_and_every_token(spark):
    lengths = spark.range(5000).select("id", (F.col("id") * 37 % 900 + F.when(F.col("id") % 3 == 0, 0).otherwise(5)).alias("n_tokens"))
    rows = packing.pack(packing.cut(lengths, 512), buckets=4, batch_tokens=4096).collect()
    assert sum(r.n_tokens for r in rows) == lengths.agg(F.sum("n_tokens")).first()[0]
    full = Counter()
    for r in rows:
        if r.n_tokens:
            assert r.n_tokens <= r.bucket <= 512
            full[r.batch] += r.bucket
    assert max(full.values()) <= 4096 and len(full) <= sum(full.values()) / 3500 + 4
