"""Pieces, spans and decoded texts against the sentencepiece library."""

import os

import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from busdrift.llm import pieces
from tests.conftest import data_dir

ODD = ["", " ", "   ", "a", " a  b ", "a\nb\t c\r\n", "\x00x", "<s> </s> <unk> <0x0A>", "▁x ▁▁y", "日本語 かﾞ", "a\xa0b　c",
       "\U0001f600﻿​", "12345 6.7", "é ﬁ ½ Ａ①", "x" * 5000, " " * 100 + "z", "word " * 3000]


def test_pieces_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], f"{pieces.MODEL}.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select(F.col("doc_id"), "text")
    odd = spark.createDataFrame([(-1 - i, t) for i, t in enumerate([None, *ODD, *ODD[:3]])], "doc_id long, text string")
    rows = docs.unionByName(odd).withColumns({"ids": F.lit("clash"), "decoded": F.lit("clash")})
    found = pieces.decoded(pieces.encoded(rows, ["doc_id"]))
    texts = dict(rows.select("doc_id", "text").collect())
    seen = 0
    for r in found.collect():
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode(text), r.doc_id
        assert r.decoded == library.decode(r.ids), r.doc_id
        assert all(a <= b for a, b in zip(r.begins, r.ends)) and r.begins[1:] == r.ends[:-1]
        assert not r.ids or (r.begins[0], r.ends[-1]) == (0, len(text.encode()))
        seen += 1
    assert seen == len(texts)
    both = pieces.encoded(rows, ["doc_id"], decode=True)
    assert both.exceptAll(found).isEmpty() and found.exceptAll(both).isEmpty()
    assert pieces.encoded(rows.limit(0), ["doc_id"]).collect() == []


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc", "nmt_nfkc_cf"])
@pytest.mark.parametrize("trim", [True, False])
def test_normalisation_equals_the_library(rule, trim):
    library = sentencepiece.SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=False, escape_whitespaces=False, remove_extra_whitespaces=trim)
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(library.serialized_model_proto())
    own = pieces.Normaliser(proto.normalizer_spec)
    for text in ODD[:-3] + ["Ａ　 Ｂ", "かﾞが!", "각 ①②", "  Å  ﬃ "]:
        got, align = own(text)
        want = library.normalize(text)
        if pieces.BLANK not in text:
            assert got == want, text
        if align is not None:
            source = text.encode()
            assert len(align) == len(got.encode()) + 1 and (align[1:] >= align[:-1]).all() and align[-1] <= len(source)
