"""Text quality from positive and unlabelled examples.

Trusted good documents are compared with unlabelled web text, of which an unknown share
is good as well.  That share is estimated first; a small network then minimises the
non-negative unbiased risk, which subtracts the good part of the unlabelled text from its
loss and never lets the rest fall below zero.

The features describe how a text is written, not what it is about: shares of kinds of
bytes, lengths of words and lines, and repetition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busdrift.llm import texts as T
from busdrift.llm.storage import read

SAMPLE = 20_000  # documents at most of each kind, positive and unlabelled, to learn from
KEEP_AT = 0.3


def _kinds() -> np.ndarray:
    """The kind of every byte: a number below 12."""
    kind = np.full(256, 11, np.uint8)
    kind[128:] = 10
    for k, chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n",
                               b".,;:", b"!?", b"'\"()-", b"|/\\_<>[]{}=~", b"#$%&*@^+`")):
        kind[list(chars)] = k
    return kind


KINDS = _kinds()


def features(column: pa.Array) -> np.ndarray:
    """One row of numbers between 0 and about 3 for every text."""
    texts = T.Texts(column)
    n, size = len(texts), np.maximum(np.diff(texts.bounds) - 1, 1)
    kind = KINDS[texts.data]
    shares = []
    for k in range(12):
        upto = np.concatenate([[0], np.cumsum(kind == k, dtype=np.int64)])
        shares.append((upto[texts.bounds[1:]] - upto[texts.bounds[:-1]] - (k == 4)) / size)
    starts, ends = texts.pieces(T.SPACE)
    owner = texts.owner(starts)
    per_text = lambda weights=None: np.bincount(owner, weights, n)
    words = np.maximum(per_text(), 1)
    hashed = texts.hashes(starts, ends)
    again = np.zeros(len(starts), bool)
    again[1:] = (hashed[1:] == hashed[:-1]) & (owner[1:] == owner[:-1])
    distinct = np.unique(T.mix(hashed) ^ T.keyed(owner.astype(np.uint64), 3), return_index=True)[1]
    head, tail = KINDS[texts.data[starts]], KINDS[texts.data[ends - 1]]
    length = ends - starts
    lines, line_ends = texts.pieces(T.LINE)
    line_owner = texts.owner(lines)
    line_count = np.maximum(np.bincount(line_owner, minlength=n), 1)
    line_hash = T.mix(texts.hashes(lines, line_ends)) ^ T.keyed(line_owner.astype(np.uint64), 4)
    distinct_lines = np.unique(line_hash, return_index=True)[1]
    columns = shares + [
        per_text(again) / words, np.bincount(owner[distinct], minlength=n) / words,
        per_text(head == 1) / words, per_text(tail == 9) / words, per_text(tail == 6) / words, per_text(length == 1) / words,
        np.log1p(per_text(length) / words) / 2, np.log1p(words) / 4, np.log1p(words / line_count) / 3,
        np.bincount(line_owner[distinct_lines], minlength=n) / line_count]
    return np.stack(columns, 1).astype(np.float32)


def _apply(model: dict, x: np.ndarray) -> np.ndarray:
    hidden = np.tanh(((x - model["mean"]) / model["scale"]) @ model["w1"] + model["b1"])
    return hidden @ model["w2"] + model["b2"]


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 16, steps: int = 400, rate: float = 0.02) -> dict:
    """Minimise ``prior * E_p[l(+)] + max(0, E_u[l(-)] - prior * E_p[l(-)])`` with the
    logistic loss l, so that scores are estimates of the chance to be good.  When the
    second part is negative, the step goes against it instead, as the method prescribes."""
    x = np.concatenate([positive, unlabelled]).astype(np.float64)
    p, u = slice(0, len(positive)), slice(len(positive), None)
    rng = np.random.default_rng(7)
    model = {"mean": x.mean(0), "scale": x.std(0) + 1e-3, "w1": rng.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], hidden)),
             "b1": np.zeros(hidden), "w2": rng.normal(0, 0.1, hidden), "b2": np.zeros(1)}
    scaled = (x - model["mean"]) / model["scale"]
    moments = {k: [0.0, 0.0] for k in ("w1", "b1", "w2", "b2")}
    for step in range(1, steps + 1):
        h = np.tanh(scaled @ model["w1"] + model["b1"])
        z = h @ model["w2"] + model["b2"]
        up = _sigmoid(z)
        rest = np.logaddexp(0, z[u]).mean() - prior * np.logaddexp(0, z[p]).mean()
        slope = np.zeros(len(x))
        if rest >= 0:
            slope[p] = -prior * (1 - up[p]) / len(positive)
        sign = 1 if rest >= 0 else -1
        slope[u] += sign * up[u] / len(unlabelled)
        slope[p] -= sign * prior * up[p] / len(positive)
        back = slope[:, None] * model["w2"] * (1 - h ** 2)
        grads = {"w2": h.T @ slope, "b2": slope.sum(keepdims=True), "w1": scaled.T @ back, "b1": back.sum(0)}
        for k, g in grads.items():
            g = g + 1e-4 * model[k]
            moments[k] = [0.9 * moments[k][0] + 0.1 * g, 0.99 * moments[k][1] + 0.01 * g * g]
            first, second = moments[k][0] / (1 - 0.9 ** step), moments[k][1] / (1 - 0.99 ** step)
            model[k] = model[k] - rate * first / (np.sqrt(second) + 1e-8)
    return model


def estimated_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled ones.

    Any region holds at least prior times the positives' share of it among the
    unlabelled, so the smallest ratio over the regions that a first classifier ranks
    highest bounds the prior.  Half of the positives fit that classifier and the other half measure.
    """
    first = fit(positive[::2], unlabelled[::2], 0.5, steps=150)
    good, mixed = np.sort(_apply(first, positive[1::2])), np.sort(_apply(first, unlabelled[1::2]))
    cuts = np.quantile(good, np.linspace(0.02, 0.7, 35))
    above = lambda x: 1 - np.searchsorted(x, cuts) / len(x)
    return float(np.clip((above(mixed) / above(good)).min(), 0.05, 0.98))


def _featured(batches):
    for batch in batches:
        for part, column in T.slices(batch):
            x = features(column)
            yield pa.RecordBatch.from_arrays([part.column("positive"), T.list_column(x.ravel(), np.full(len(x), x.shape[1]), pa.float32())], ["positive", "x"])


def train(docs: DataFrame, trusted: DataFrame, sample: int = SAMPLE, unlabelled: DataFrame | None = None) -> dict | None:
    """Fit the classifier on documents whose doc_id is in ``trusted`` (good ones) and
    ``labelled`` ones left out of the unlabelled text.

    ``trusted`` has doc_id and the boolean ``good``: true marks trusted positives, false
    documents that must not be learned from at all.  Of each kind at most ``sample``
    documents count, those with the smallest hashes.  ``unlabelled`` names the unlabelled
    documents by doc_id; by default they are those that ``trusted`` lacks.  Without any of
    one kind there is no model.
    """
    marks = trusted.groupBy("doc_id").agg(F.min("good").alias("good"))
    ids = docs.select("doc_id").where("doc_id IS NOT NULL").distinct().join(marks, "doc_id", "left")
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    mixed = ids.where("good IS NULL") if unlabelled is None else unlabelled.select("doc_id").where("doc_id IS NOT NULL").distinct()
    chosen = [rows.orderBy(*order).limit(sample).select("doc_id", F.lit(positive).alias("positive"))
              for rows, positive in ((ids.where("good"), True), (mixed, False))]
    small = F.broadcast(chosen[0].unionByName(chosen[1]))  # two bounded samples of ids
    rows = docs.join(small, "doc_id").select("positive", "text").mapInArrow(_featured, "positive boolean, x array<float>").toArrow()
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1) if rows.num_rows else np.zeros((0, 1))
    good = rows["positive"].to_numpy().astype(bool)
    order = np.lexsort(x.T) if len(x) else np.zeros(0, int)  # rows arrive in any order
    x, good = x[order], good[order]
    rng = np.random.default_rng(11).permutation(len(x))
    x, good = x[rng], good[rng]
    if good.sum() < 2 or (~good).sum() < 2:
        return None
    return fit(x[good], x[~good], estimated_prior(x[good], x[~good]))


def scores(model: dict | None, column: pa.Array) -> np.ndarray:
    """The chance of each text to be good; one half without a model."""
    return np.full(len(column), 0.5) if model is None else _sigmoid(_apply(model, features(column)))


def scored(docs: DataFrame, model: dict | None) -> DataFrame:
    """``doc_id, score`` for every row; null texts are scored as empty ones."""
    def run(batches):
        for batch in batches:
            for part, column in T.slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores(model, column))], ["doc_id", "score"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def accepted(docs: DataFrame, model: dict | None, keep_at: float = KEEP_AT) -> DataFrame:
    """The documents that score ``keep_at`` or more, with all their columns."""
    def run(batches):
        for batch in batches:
            for part, column in T.slices(batch):
                yield part.filter(pa.array(scores(model, column) >= keep_at))
    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of documents whose labels are never learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def train_on_labels(docs: DataFrame, labels: DataFrame) -> dict | None:
    """Learn from the labels outside the held-out fifth: good documents are the trusted
    positives; those labelled otherwise and held-out ones are not learned from.

    Where labels leave no text unlabelled, all texts outside the held-out fifth take its
    place, whatever their labels say.
    """
    known = labels.select("doc_id", ((F.col("quality") == 1) & ~held_out()).alias("good")).where("doc_id IS NOT NULL AND good IS NOT NULL")
    return train(docs, known) or train(docs, known, unlabelled=docs.where(~held_out()))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score and predicted (1 at 0.3 or more)."""
    docs = read(spark, tables_dir, "documents")
    rows = scored(docs, train_on_labels(docs, read(spark, tables_dir, "labels")))
    return rows.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_AT).cast("int").alias("predicted"))
