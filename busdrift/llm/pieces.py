"""SentencePiece encoding that knows where every piece came from, and decoding.

A text is first normalised.  The model's compiled character map is searched for the
longest entry at each place; what it writes instead, and every other change, keeps a
record of the source bytes.  The normalised text is then split where no piece can reach
across, each distinct part is segmented once by the model, and the pieces are projected
back to byte spans of the original text.

Only models whose pieces never reach over the start of a word are supported, which is how
BPE models are trained by default.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from busdrift.llm import texts as T
from busdrift.llm.storage import read

MODEL = "piece_bpe_32k"
BLANK = "▁"  # how pieces write a space
REMEMBERED = 100_000
_PART = re.compile(r" *[^ ]+| +\Z")


def character_map(compiled: bytes) -> dict[str, str]:
    """The entries of a compiled character map: a double-array trie whose leaves point to
    the texts, each closed by a zero byte, that follow it."""
    if not compiled:
        return {}
    size = struct.unpack_from("<I", compiled)[0]
    units, blob = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64), compiled[4 + size:]
    offset = lambda unit: (unit >> 10) << ((unit & 0x200) >> 6)
    labels, found, waiting = np.arange(1, 256), {}, [(0, b"")]
    while waiting:
        node, prefix = waiting.pop()
        unit = int(units[node])
        base = node ^ offset(unit)
        if unit & 0x100:  # has a value, kept where a zero byte would lead
            start = int(units[base]) & 0x7FFFFFFF
            found[prefix.decode()] = blob[start: blob.index(b"\0", start)].decode()
        for byte in labels[units[base ^ labels] & 0x800000FF == labels].tolist():
            waiting.append((base ^ byte, prefix + bytes([byte])))
    return found


class Normaliser:
    """Normalises texts as a model's specification says and keeps their alignment."""

    def __init__(self, spec):
        self.map = character_map(spec.precompiled_charsmap)
        self.longest = max(map(len, self.map), default=0)
        self.trim, self.prefix = spec.remove_extra_whitespaces, spec.add_dummy_prefix
        firsts = "".join(re.escape(c) for c in sorted({key[0] for key in self.map} | {BLANK}))
        self.candidate = re.compile(f"[{firsts}]")

    def __call__(self, text: str) -> tuple[str, np.ndarray | None]:
        """The normalised text, spaces as spaces, and for each of its bytes the source byte
        it starts from (one more for the end); None where they are the same."""
        if not text or not (self.trim or self.candidate.search(text)):
            return text, None
        out, sizes, sources, at, source = [], [], [], 0, 0

        def put(new: str, old: str):
            nonlocal source
            n = len(new.encode())
            if new == old:  # unchanged: byte for byte
                sources.append(np.arange(source, source + n))
            else:
                sources.append(np.full(n, source))
            out.append(new)
            source += len(old.encode())

        while match := self.candidate.search(text, at):
            start = match.start()
            if start > at:
                put(text[at:start], text[at:start])
            for length in range(min(self.longest, len(text) - start), 0, -1):
                key = text[start: start + length]
                if key in self.map:
                    put(self.map[key].replace(BLANK, " "), key)
                    break
            else:
                key = text[start]
                put(" " if key == BLANK else key, key)
            at = start + len(key)
        put(text[at:], text[at:])
        new, align = "".join(out), np.concatenate([*sources, [source]])
        return self._trimmed(new, align) if self.trim else (new, align)

    @staticmethod
    def _trimmed(text: str, align: np.ndarray) -> tuple[str, np.ndarray]:
        """Without spaces at both ends and with single ones between words."""
        data = np.frombuffer(text.encode(), np.uint8)
        space = data == 32
        keep = ~(space & np.concatenate([[True], space[:-1]]))
        if len(data) and space[-1] and keep.any():
            keep[np.flatnonzero(keep)[-1]] &= not space[np.flatnonzero(keep)[-1]]
        ends = align[1:][keep]
        return data[keep].tobytes().decode(), np.concatenate([align[:-1][keep], ends[-1:] if len(ends) else align[:1]])


class Pieces:
    """A model's normaliser, its pieces and the segmentation of normalised texts."""

    def __init__(self, path: str):
        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            proto.ParseFromString(file.read())
        if any(BLANK in p.piece.lstrip(BLANK) for p in proto.pieces):
            raise ValueError(f"{path} has pieces that reach over the start of a word")
        self.normalise = Normaliser(proto.normalizer_spec)
        surfaces = [self._surface(p) for p in proto.pieces]
        self.sizes, self.surfaces = np.array([len(s) for s in surfaces]), pa.array(surfaces, pa.binary())
        spec = proto.normalizer_spec
        spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces = b"", False, False
        self.model = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.end = self.model.eos_id()
        self._forget()

    def _forget(self):
        """Start anew with the parts that were segmented: each one's number, all their ids
        laid end to end, and where each one's ids start."""
        self.known: dict[str, int] = {}
        self.ids, self.starts = array("i"), array("q", [0])

    @staticmethod
    def _surface(piece) -> bytes:
        if piece.type == piece.CONTROL:
            return b""
        if piece.type == piece.BYTE:
            return bytes([int(piece.piece[1:-1], 16)])
        return piece.piece.replace(BLANK, " ").encode()

    def _codes(self, parts: list[str]) -> np.ndarray:
        """Each part's number among the parts that were segmented so far."""
        if len(self.known) > REMEMBERED:
            self._forget()
        new = [p for p in dict.fromkeys(parts) if p not in self.known]
        if new:
            for part, ids in zip(new, self.model.encode(new, num_threads=1)):
                self.known[part] = len(self.known)
                self.ids.extend(ids)
                self.starts.append(len(self.ids))
        return np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Piece ids of all texts laid end to end, their spans in bytes of each text, and how
        many pieces each text has."""
        parts, counts, aligned = [], [], {}
        for i, text in enumerate(texts):
            normal, align = self.normalise(text)
            if align is not None:
                aligned[i] = align
            mine = _PART.findall(" " + normal if self.normalise.prefix else normal) if normal else []
            parts += mine
            counts.append(len(mine))
        codes = self._codes(parts)
        starts = np.array(self.starts)
        lengths = starts[codes + 1] - starts[codes]
        ends = np.cumsum(lengths)
        ids = np.array(self.ids)[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[codes] - (ends - lengths), lengths)]
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)]
        n_pieces = np.diff(bounds)
        stops = np.cumsum(self.sizes[ids])
        before = np.concatenate([[0], stops])[bounds[:-1]] + int(self.normalise.prefix)
        stops = stops - np.repeat(before, n_pieces)
        begins = np.maximum(stops - self.sizes[ids], 0)
        stops = np.maximum(stops, 0)
        for i, align in aligned.items():
            mine = slice(bounds[i], bounds[i + 1])
            begins[mine], stops[mine] = align[begins[mine]], align[stops[mine]]
        return ids, begins, stops, n_pieces

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts that lists of pieces write, without the space put before each text.
        Bytes that are not UTF-8 become replacement characters."""
        taken = pa.ListArray.from_arrays(ids.offsets, self.surfaces.take(ids.values))
        data = [t or b"" for t in pc.binary_join(taken, b"").to_pylist()]
        return pa.array([t.removeprefix(b" " if self.normalise.prefix else b"").decode(errors="replace") for t in data], pa.string())


@lru_cache(maxsize=2)
def pieces(model: str = MODEL, folder: str | None = None) -> Pieces:
    """The model ``model``.model of ``folder`` (default: TOKENIZER_DIR)."""
    return Pieces(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{model}.model"))


def encoded(docs: DataFrame, columns: list[str], model: str = MODEL, folder: str | None = None, decode: bool = False) -> DataFrame:
    """``columns`` of every document with its pieces: ``ids``, and the bytes of the text that
    each one covers, from ``begins`` to before ``ends``.

    Ids are those that the sentencepiece library gives, without sampling and without start
    or end ids.  A null text is an empty one and has no pieces.  A piece for the space put
    before a text covers nothing.  With ``decode``, ``decoded`` has what the pieces write.
    """
    rows = docs.select(*columns, "text")

    def run(batches):
        model_pieces = pieces(model, folder)
        for batch in batches:
            for part, column in T.slices(batch):
                ids, begins, ends, counts = model_pieces.encode(column.to_pylist())
                rest = part.drop_columns(["text"])
                for name, values in (("ids", ids), ("begins", begins), ("ends", ends)):
                    rest = rest.append_column(name, T.list_column(values, counts, pa.int32()))
                yield rest.append_column("decoded", model_pieces.decode(rest.column("ids"))) if decode else rest

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    return rows.mapInArrow(run, schema + ", ids array<int>, begins array<int>, ends array<int>" + ", decoded string" * decode)


def decoded(rows: DataFrame, model: str = MODEL, folder: str | None = None) -> DataFrame:
    """All columns of ``rows``, with the text that ``ids`` decode to in ``decoded``."""
    kept = [c for c in rows.columns if c != "decoded"]

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                ids = pa.concat_arrays([part.column("ids").fill_null([])])
                yield part.append_column("decoded", pieces(model, folder).decode(ids))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*kept).schema)
    return rows.select(*kept).mapInArrow(run, schema + ", decoded string")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the pieces of every document, with an end id, and of what they decode to."""
    found = encoded(read(spark, tables_dir, "documents"), ["doc_id"], decode=True)
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"), F.lit(str(pieces().end)))
    return found.select("doc_id", (F.size("ids") + 1).cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
