"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is empty, or an optional system turn followed by pairs of a user's and
an assistant's turn.  A grammar in Chomsky normal form derives it from damaged turns: the
symbol (p, q) stands for turns that take a conversation from state p to state q, and
derives either one turn with an edit, or (p, r) followed by (r, q).  Inserted turns are
closed over in every symbol of a single turn.  A cell holds, for a span of turns and each
symbol, the cheapest edits, and of equally cheap ones the first in ASCII order.  Cells are
combined bottom-up: neighbouring spans of one turn, then of two, four and so on.  As
every span has a cell for every pair of states, it does not matter where a span is split.

Turns are sorted by range, each task combines what it holds of a conversation, and those few
cells are combined last.  So no task sees a whole conversation until it is a single cell.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from busdrift.llm.storage import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
EMPTY, SYSTEM, USER, ASSISTANT = range(4)  # what a conversation so far ends with
ROLES = {USER: "user", ASSISTANT: "assistant"}
STATE = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
LEGAL_NEIGHBOURS = {"su", "ua", "au"}
MUST_GO = "x"

Cell = dict[tuple[int, int], tuple[int, str]]


def follows(state: int, turn: int) -> bool:
    """Whether a turn of a role may come after a state."""
    return {SYSTEM: state == EMPTY, USER: state != USER, ASSISTANT: state == USER}[turn]


def following(state: int) -> int:
    """The role that has to come next, unless the system speaks first."""
    return ASSISTANT if state == USER else USER


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    out: Cell = {}
    for (p, r), (cost, audit) in left.items():
        for (s, q), (more, rest) in right.items():
            if r == s:
                total = cost + more
                best = out.get((p, q))
                if best is None or total < best[0] or (total == best[0] and audit + rest < best[1]):
                    out[p, q] = total, audit + rest
    return out


def _insertions() -> Cell:
    """The closure: what inserted turns alone can do."""
    cell: Cell = {(p, p): (0, "") for p in range(4)}
    for p in range(4):
        state, n = p, 0
        while (p, following(state)) not in cell:
            state, n = following(state), n + 1
            cell[p, state] = n * INSERT_COST, INSERT * n
    return cell


@lru_cache(maxsize=None)
def _turn(kind: str) -> Cell:
    """The cell of one turn: its role's initial, upper case if it is cut off."""
    cell: Cell = {(p, p): (DELETE_COST, DELETE) for p in range(4)}
    if kind != MUST_GO:
        extra = TRUNCATED_COST if kind.isupper() else 0
        options = [(q, extra + REROLE_COST, REROLE) for q in ROLES]
        if kind.lower() in STATE:
            options.append((STATE[kind.lower()], extra, KEEP))
        for q, cost, audit in options:
            for p in range(4):
                if follows(p, q) and (cost, audit) < cell.get((p, q), (99, "")):
                    cell[p, q] = cost, audit
    return combine(combine(_insertions(), cell), _insertions())


@lru_cache(maxsize=100_000)
def _short(kinds: str) -> Cell:
    if len(kinds) == 1:
        return _turn(kinds)
    half = 1 << (len(kinds) - 1).bit_length() - 1
    return combine(_short(kinds[:half]), _short(kinds[half:]))


def merged(cells: list[Cell]) -> Cell:
    """The cell of neighbouring spans, combined by length."""
    while len(cells) > 1:
        cells = [combine(*cells[i: i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0]


def parse(kinds: str) -> Cell:
    """The cell of a span of turns; spans of up to eight turns are remembered."""
    return merged([_short(kinds[i: i + 8]) for i in range(0, len(kinds), 8)])


def cheapest(cell: Cell) -> tuple[int, str]:
    """Cost and edits of a whole conversation: none left, or the assistant speaks last."""
    return min(cell[EMPTY, q] for q in (EMPTY, ASSISTANT) if (EMPTY, q) in cell)


def _text_key(rows: DataFrame) -> DataFrame:
    """Rows with the key that they are sorted and compared by; null role and text are a space."""
    return rows.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")).withColumn(
        "key", F.xxhash64("text"))


ORDER = ["conv_id", "turn", "role", "key"]  # nulls come first


def judged(rows: DataFrame) -> DataFrame:
    """Distinct turns with their number of copies, and the first fault of the first copy.

    Further copies are always duplicates, so a turn repeated very often is one row here.
    """
    text = F.col("text")
    last = F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    turns = _text_key(rows).select("conv_id", "turn", "role", "key", last.alias("last")).groupBy("conv_id", "turn", "role", "key").agg(
        F.first("last").alias("last"), F.count("*").alias("copies"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "key").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = F.when(F.col("last") == "", "blank").when(earlier, "duplicate").when(~F.col("last").isin(".", "!", "?"), "truncated")
    return turns.withColumn("fault", fault)


def counts(turns: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers and rows by fault."""
    n, fault = F.col("copies"), F.col("fault")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    blank = fault.eqNullSafe("blank")
    return turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        total(F.when(blank, n)).alias("blank"), total(F.when(fault == "duplicate", n).when(~blank, n - 1)).alias("duplicate"),
        total(F.when(fault == "truncated", 1)).alias("truncated"))


def _kinds(row: dict) -> str:
    copies = row["copies"]
    if row["fault"] in ("blank", "duplicate"):
        return MUST_GO * copies
    initial = row["role"][:1]
    kind = initial if initial in STATE else "o"
    return (kind.upper() if row["fault"] else kind) + MUST_GO * (copies - 1)


def _rows(batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            yield from batch.slice(start, 1000).to_pylist()


def _illegal(pairs) -> int:
    return sum(a + b not in LEGAL_NEIGHBOURS for a, b in pairs)


_CELL = pa.list_(pa.struct([("p", pa.int32()), ("q", pa.int32()), ("cost", pa.int64()), ("audit", pa.large_string())]))


def _partial(batches):
    """One row for what a task holds of each conversation."""
    for conv, rows in groupby(_rows(batches), lambda r: r["conv_id"]):
        cells, kinds, illegal, place, first, last = [], "", 0, None, None, None
        for row in rows:
            initial = row["role"][:1]
            illegal += _illegal([(last, initial)] if last is not None else []) + (row["copies"] - 1) * _illegal([(initial, initial)])
            if first is None:
                first, place = initial, row["place"]
            last, kinds = initial, kinds + _kinds(row)
            if len(kinds) >= 1024:
                cells, kinds = [*cells, parse(kinds)], ""
        yield conv, place, first, last, illegal, merged([*cells, *([parse(kinds)] if kinds else [])])


def _packed(found, schema: pa.Schema):
    """Arrow batches of bounded size from an iterator of rows."""
    rows, size = [], 0
    for row in found:
        rows.append(row)
        size += 100 + sum(len(v) for v in row.values() if isinstance(v, str))
        if size > 1 << 20:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def repairs(rows: DataFrame) -> DataFrame:
    """The faults of every conversation and its cheapest repair.

    ``rows`` has conv_id, turn, role and text; other columns are ignored.  A conversation's
    rows are taken by turn, null first, and rows of one turn by role and a hash of the text.
    A null conv_id is a conversation of its own.  ``gaps`` counts the numbers missing between
    the first and the last turn, ``illegal`` the neighbours that a sound conversation does
    not have.  ``audit`` has a letter for each edit, in order: K keep, R change the role, D
    delete, I insert an empty turn.
    """
    turns = stored(judged(rows), "judged_turns")
    id_type = pa.int64() if turns.schema["conv_id"].dataType.simpleString() == "bigint" else pa.string()
    part = pa.schema([("conv_id", id_type), ("place", pa.int64()), ("first", pa.string()), ("last", pa.string()), ("illegal", pa.int64()), ("cell", _CELL)])
    whole = pa.schema([("conv_id", id_type), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.large_string())])
    id_name = turns.schema["conv_id"].dataType.simpleString()

    def begin(batches):
        yield from _packed(({"conv_id": conv, "place": place, "first": first, "last": last, "illegal": illegal,
                             "cell": [{"p": p, "q": q, "cost": c, "audit": a} for (p, q), (c, a) in cell.items()]}
                            for conv, place, first, last, illegal, cell in _partial(batches)), part)

    def finish(batches):
        def found():
            for conv, parts in groupby(_rows(batches), lambda r: r["conv_id"]):
                parts = list(parts)
                cost, audit = cheapest(merged([{(c["p"], c["q"]): (c["cost"], c["audit"]) for c in p["cell"]} for p in parts]))
                illegal = sum(p["illegal"] for p in parts) + _illegal((a["last"], b["first"]) for a, b in zip(parts, parts[1:]))
                yield {"conv_id": conv, "illegal": illegal, "cost": cost, "audit": audit}
        yield from _packed(found(), whole)

    ordered = turns.select("conv_id", "turn", "role", "key", "copies", "fault").repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    partial = ordered.select("conv_id", "role", "copies", "fault", F.monotonically_increasing_id().alias("place")).mapInArrow(
        begin, f"conv_id {id_name}, place long, first string, last string, illegal long, cell array<struct<p: int, q: int, cost: long, audit: string>>")
    edits = partial.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(
        finish, f"conv_id {id_name}, illegal long, cost long, audit string").withColumnRenamed("conv_id", "_id")
    found = counts(turns)
    return stored(found.join(edits, found["conv_id"].eqNullSafe(edits["_id"])).drop("_id"), "repairs")


def _edited(row_stream: Iterator[dict]) -> Iterator[dict]:
    """Each conversation's turns after its edits; the edits come before its rows."""
    def inserts(audit, at, state):
        while audit[at: at + 1] == INSERT:
            state, at = following(state), at + 1
            yield state, at

    for conv, rows in groupby(row_stream, lambda r: r["conv_id"]):
        audit, at, state, place = next(rows)["audit"], 0, EMPTY, 0
        for row in rows:
            for state, at in inserts(audit, at, state):
                yield {"conv_id": conv, "place": place, "role": ROLES[state], "text": ""}
                place += 1
            edit, at = audit[at], at + 1
            if edit == DELETE:
                continue
            state = STATE[row["role"][0]] if edit == KEEP else following(state)
            yield {"conv_id": conv, "place": place, "role": row["role"] if edit == KEEP else ROLES[state], "text": row["text"]}
            place += 1
        for state, at in inserts(audit, at, state):
            yield {"conv_id": conv, "place": place, "role": ROLES[state], "text": ""}
            place += 1


def repaired(rows: DataFrame, found: DataFrame) -> DataFrame:
    """The turns of every conversation after the repairs ``found``: conv_id, place from 0,
    role and text.

    Each task reads its conversations turn by turn, so long ones need little memory.  The
    turns of a conversation lie together and in order.
    """
    edits = found.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"),
                         F.lit(0).cast("long").alias("key"), "audit")
    turns = _text_key(rows).select("conv_id", F.lit(1).alias("kind"), F.col("turn").cast("long").alias("turn"), "role", "text", "key",
                                   F.lit(None).cast("string").alias("audit"))
    both = edits.unionByName(turns).repartition("conv_id").sortWithinPartitions("conv_id", "kind", *ORDER[1:])
    id_name = found.schema["conv_id"].dataType.simpleString()
    schema = pa.schema([("conv_id", pa.int64() if id_name == "bigint" else pa.string()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    return both.select("conv_id", "role", "text", "audit").mapInArrow(
        lambda batches: _packed(_edited(_rows(batches)), schema), f"conv_id {id_name}, place long, role string, text string")


def digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's turns as ``role:text``, joined by line feeds.

    ``turns`` must come straight from ``repaired``.  A conversation without turns has no row.
    """
    id_name = turns.schema["conv_id"].dataType.simpleString()
    schema = pa.schema([("conv_id", pa.int64() if id_name == "bigint" else pa.string()), ("repaired_sha256", pa.string())])

    def hashed(batches):
        for conv, rows in groupby(_rows(batches), lambda r: r["conv_id"]):
            total = hashlib.sha256()
            for i, row in enumerate(rows):
                total.update(f"{chr(10) if i else ''}{row['role']}:{row['text']}".encode())
            yield {"conv_id": conv, "repaired_sha256": total.hexdigest()}

    return turns.mapInArrow(lambda batches: _packed(hashed(batches), schema), f"conv_id {id_name}, repaired_sha256 string")
