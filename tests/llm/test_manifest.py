"""The Merkle manifest against a plain construction of the same trees."""

import hashlib
import random

from pyspark.sql import functions as F

from busdrift.llm import manifest


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """The root over some digests, and each one's siblings on every level."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [list(range(i, min(i + 8, len(nodes)))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in owners[i]:
                    paths[leaf].append(("".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i)))
        owners = [sum((owners[i] for i in run), []) for run in runs]
        nodes = [H(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


def _check(spark, sizes):
    # made-up rows: groups of given sizes, among them null and one that sorts by bytes
    rows = [(i * 7 % 1009, lang, f"text {i} é" if i % 5 else None) for i, lang in enumerate(l for l, n in sizes.items() for _ in range(n))]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("path", F.lit("clash")).repartition(5)
    leaves = docs.select("doc_id", "lang", manifest.leaf_digest(F.col("doc_id"), F.col("text")).alias("leaf"))
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for doc_id, lang, text in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(lang, []).append((doc_id, H(field(doc_id), field(text))))
    order = sorted(groups, key=lambda l: (l is not None, (l or "").encode()))
    built = {lang: _tree([d for _, d in groups[lang]]) for lang in order}
    root, upper = _tree([built[lang][0] for lang in order])
    want = {doc_id: (leaf, built[lang][0], root, path + upper[order.index(lang)])
            for lang in order for (doc_id, leaf), path in zip(groups[lang], built[lang][1])}
    found = manifest.manifest(leaves, "lang", "doc_id").select(
        "*", manifest.folded(F.col("leaf"), F.col("path")).alias("again"), manifest.proof_digest(F.col("path")).alias("proof")).collect()
    assert len(found) == len(rows)
    for r in found:
        leaf, subroot, top, path = want[r.doc_id]
        assert (r.leaf, r.subroot, r.root, [tuple(p) for p in r.path]) == (leaf, subroot, top, path)
        assert r.again == root and r.proof == H(*(left + right for left, right in path))


def test_manifest_matches_plain_trees(spark):
    _check(spark, {"en": 530, None: 65, "é": 8, "z": 9, "de": 1, "": 3})
    _check(spark, {f"l{i}": 1 + i % 3 for i in range(10)})
    _check(spark, {"en": 1})


def test_repeated_rows_and_no_rows(spark):
    leaves = spark.createDataFrame([(1, "en", "a"), (1, "en", "a"), (None, "en", "b"), (1, None, "c")], "doc_id long, lang string, leaf string")
    found = manifest.manifest(leaves, "lang", "doc_id")
    assert {r.root for r in found.collect()} == {H("c", H("b", "a", "a"))}
    assert found.count() == 4
    assert manifest.manifest(leaves.limit(0), "lang", "doc_id").collect() == []
