"""Exact token counts of texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busdrift.llm import texts as T

#: How these vocabularies split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ENGLISH, MULTILINGUAL = "byte_bpe_50k", "byte_bpe_multi_50k"
REMEMBERED = 500_000


@lru_cache(maxsize=4)
def encoding(tokenizer: str, folder: str | None = None) -> tiktoken.Encoding:
    """The vocabulary ``tokenizer``.tiktoken of ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{tokenizer}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(tokenizer, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


class TokenCounter:
    """Counts tokens, encoding each distinct word of a batch once.

    The split pattern never joins what a single space parts, so a text's count is the
    sum over its words, each with its space.  Texts where a space touches other white
    space are encoded whole.
    """

    def __init__(self, tokenizer: str, folder: str | None = None):
        self.encode = encoding(tokenizer, folder).encode_ordinary
        self.known: dict[str, int] = {}

    def _count(self, pieces: list[str]) -> np.ndarray:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, encode = self.known, self.encode
        found = np.empty(len(pieces), np.int64)
        for i, piece in enumerate(pieces):
            n = known.get(piece)
            if n is None:
                n = known[piece] = len(encode(piece))
            found[i] = n
        return found

    def counts(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        odd = pc.match_substring_regex(texts, r"[\s\x0B\x1C-\x1F\x{85}\p{Z}] | [\s\x0B\x1C-\x1F\x{85}\p{Z}]").to_numpy(zero_copy_only=False)
        plain = pc.if_else(pa.array(odd), "", texts)
        split = pc.split_pattern(plain, " ")
        sizes = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        words = split.flatten().dictionary_encode()
        total = np.concatenate([[0], np.cumsum(
            self._count([f" {w}" for w in words.dictionary.to_pylist()])[words.indices.to_numpy()])])
        first = words.take(pa.array(ends - sizes))
        first = first.dictionary.take(first.indices).to_pylist()
        out = total[ends] - total[ends - sizes + 1] + self._count(first)
        for i in np.flatnonzero(odd):
            out[i] = len(self.encode(texts[int(i)].as_py()))
        return out


def _counting(tokenizer: str, folder: str | None):
    def run(batches):
        counter = TokenCounter(tokenizer, folder)
        for batch in batches:
            for part, column in T.slices(batch):
                rest = part.drop_columns(["text"])
                yield rest.append_column("n_tokens", pa.array(counter.counts(column)))
    return run


def token_lengths(docs: DataFrame, columns: list[str], tokenizer: str = ENGLISH, folder: str | None = None) -> DataFrame:
    """``columns`` of every document with a hash of its text and its number of tokens."""
    rows = docs.select(*columns, F.xxhash64("text").alias("text_key"), "text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    return rows.mapInArrow(_counting(tokenizer, folder), schema + ", n_tokens long")
