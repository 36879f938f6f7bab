"""Conversation repair against all possible edits, on conversations made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from busdrift.llm import conversations as c

SOUND = re.compile(r"(s?(ua)+)?")


def _every_repair(kinds):
    """The cheapest edits by trying all of them, with up to three insertions in each place."""
    best = {}
    options = []
    for kind in kinds:
        one = [("D", 4, "")]
        if kind != "x":
            extra = 3 if kind.isupper() else 0
            one += [("R", 3 + extra, "u"), ("R", 3 + extra, "a")] + ([("K", extra, kind.lower())] if kind.lower() in "sua" else [])
        options.append(one)
    fills = ["", "u", "a", "ua", "au"]
    for chosen in itertools.product(*options):
        for between in itertools.product(fills, repeat=len(kinds) + 1):
            roles, audit, cost = "", "", 0
            for fill, edit in itertools.zip_longest(between, chosen):
                roles, audit, cost = roles + fill, audit + "I" * len(fill), cost + 3 * len(fill)
                if edit:
                    roles, audit, cost = roles + edit[2], audit + edit[0], cost + edit[1]
            if SOUND.fullmatch(roles):
                best[cost, audit] = roles
    return min(best)


@pytest.mark.parametrize("length", [1, 2, 3])
def test_cheapest_edits_equal_brute_force(length):
    for kinds in itertools.product("suaoSUAx", repeat=length):
        assert c.cheapest(c.parse("".join(kinds))) == _every_repair(kinds), kinds


def test_long_spans_do_not_depend_on_the_split():
    rng = random.Random(4)
    for n in (9, 40, 700):
        kinds = "".join(rng.choice("suuaaoUAx") for _ in range(n))
        whole = c.parse(kinds)
        one_by_one = c.parse(kinds[0])
        for kind in kinds[1:]:
            one_by_one = c.combine(one_by_one, c.parse(kind))
        assert whole == one_by_one


def _plain(rows):
    """Faults and repaired turns of one conversation, directly."""
    rows = sorted(((t, r or " ", x if x is not None else " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0))
    seen, kinds, faults = set(), "", []
    for _, role, text in rows:
        shown = text.strip(" \t\n\v\f\r")
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None
        seen.add((role, text))
        kind = role[0] if role[0] in "sua" else "o"
        kinds += "x" if fault in ("blank", "duplicate") else kind.upper() if fault else kind
        faults.append(fault)
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit = c.cheapest(c.parse(kinds))
    out, left = [], iter(rows)
    for edit in audit:
        after = "" if not out else out[-1][0][0]
        if edit == "I":
            out.append(("assistant" if after == "u" else "user", ""))
            continue
        _, role, text = next(left)
        if edit != "D":
            out.append((role if edit == "K" else "assistant" if after == "u" else "user", text))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit), out


def test_repairs_equal_a_direct_walk(spark):
    rng, rows = random.Random(7), []
    texts = ["Yes.", "No!", "Well", "", " \n", None, "Why? ", "é…", "a\x0b", "\xa0"]
    for conv in [*range(40), None]:
        for turn in rng.sample([None, *range(12)], rng.randint(1, 9)):
            row = (conv, turn, rng.choice(["user", "assistant", "system", "tool", None, "user"]), rng.choice(texts))
            rows += [row] * rng.choice([1, 1, 1, 2])
    rows += [(99, t, ("user", "assistant")[t % 2], f"turn {t}." if t % 7 else "same.") for t in range(5000)]  # one that spans tasks
    rows += [(99, 78, "user", "turn 78.")] * 300
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "'x' AS audit", "0 AS place").repartition(7)
    found = c.repairs(table)
    turns = {}
    for r in sorted(c.repaired(table, found).collect(), key=lambda r: r.place):
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    got = {r.conv_id: tuple(r)[1:] for r in found.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit").collect()}
    hashes = dict(c.digests(c.repaired(table, found)).collect())
    assert hashes == {k: hashlib.sha256("\n".join(f"{role}:{text}" for role, text in v).encode()).hexdigest() for k, v in turns.items()}
    by_conv = {}
    for conv, *row in rows:
        by_conv.setdefault(conv, []).append(tuple(row))
    assert set(got) == set(by_conv)
    for conv, mine in by_conv.items():
        want, out = _plain(mine)
        assert got[conv] == want, conv
        assert turns.get(conv, []) == out, conv
        assert SOUND.fullmatch("".join(role[0] for role, _ in out))
    assert c.repairs(table.limit(0)).collect() == [] and c.repaired(table.limit(0), found.limit(0)).collect() == []
