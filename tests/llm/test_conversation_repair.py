"""Repair of conversations against an exhaustive search over edits."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from bazaar.llm import conversation_repair as repair

SOUND = re.compile(r"(s?(ua)+)?")
BLANKS = " \t\n\x0b\f\r"


def cheapest(turns):
    """The least (cost, audit) over all edits, with the roles and texts it leaves; few turns only."""
    seen, ways = set(), []
    for role, text in turns:
        bare = text.strip(BLANKS)
        must_go = not bare or (role, text) in seen
        cut = 3 * (bare[-1:] not in tuple(".!?"))
        seen.add((role, text))
        options = [(4, "D", None)]
        if not must_go:
            options += [(cut, "K", (role, text)), (3 + cut, "R", ("user", text)), (3 + cut, "R", ("assistant", text))]
        ways.append(options)
    inserts = [[], *([(3, "I", (r, ""))] for r in ("user", "assistant")), [(3, "I", ("user", "")), (3, "I", ("assistant", ""))]]
    best = None
    for edits in itertools.product(*ways):
        for extra in itertools.product(inserts, repeat=len(turns) + 1):
            steps = [*extra[0], *itertools.chain.from_iterable([edit, *more] for edit, more in zip(edits, extra[1:], strict=True))]
            left = [turn for _, _, turn in steps if turn]
            if SOUND.fullmatch("".join(role[:1] or "x" for role, _ in left)):
                found = (sum(cost for cost, _, _ in steps), "".join(edit for _, edit, _ in steps))
                if best is None or found < best[:2]:
                    best = (*found, left)
    return best


def code(role, text, gone):
    initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
    return repair.GONE if gone else initial if text.strip(BLANKS)[-1:] in tuple(".!?") else initial.upper()


@pytest.mark.parametrize("codes", ["", "u", "A", "ua", "au", "uu", "x", "-", "sU", "aas", "-u-", "Uax", "suS", "aSu", "xXu"])
def test_cells_are_the_cheapest_edits(codes):
    roles = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}
    turns = [("user", "") if c == "-" else (roles[c.lower()], f"{i}" + "." * c.islower()) for i, c in enumerate(codes)]
    cells = repair.parse(codes)
    assert min(cells[end] for end in repair.ENDS if cells[end]) == cheapest(turns)[:2]


def test_every_split_of_a_span_gives_the_same_cells():
    draw = random.Random(7)
    codes = "".join(draw.choice("suaxSUA-") for _ in range(90))
    whole = repair.parse(codes)
    for at in (1, 17, 40, 89):
        assert repair.join_cells(repair.parse(codes[:at]), repair.parse(codes[at:])) == whole


# Made-up chat turns for the test: with nulls, ties, repeats and an unknown role.
TURNS = [
    (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"), (1, 4, "user", "Bye"),
    (2, 1, "assistant", "One."), (2, 2, "assistant", "One."), (2, 2, "assistant", "One."),
    (3, None, None, None), (3, None, "system", "Be kind."), (3, 7, "user", "Why?  "),
    (4, 3, "tool", "42."), (4, 3, "assistant", "Yes."), (4, 5, "user", " \n"),
    (None, 1, "user", "Who?"), (None, 2, "user", "Me."),
    (5, None, "user", None),
]


def expected(rows):
    order = lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).hexdigest())
    rows = sorted(((turn, role or " ", text or " ") for turn, role, text in rows), key=order)
    known = {turn for turn, _, _ in rows if turn is not None}
    kinds, seen = [], set()
    for _, role, text in rows:
        bare = text.strip(BLANKS)
        kinds.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    initials = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    cost, audit, left = cheapest([(role, text) for _, role, text in rows])
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    return (gaps, *map(kinds.count, ("blank", "duplicate", "truncated")), illegal, cost, audit), left


def test_conversations_are_mended(spark):
    turns = spark.createDataFrame([(*row, "x") for row in TURNS], "conv_id long, turn int, role string, text string, place string").repartition(3)
    repairs = repair.find_repairs(turns)
    found = {row.conv_id: tuple(row)[1:] for row in repairs.collect()}
    mended = repair.mend(turns, repairs)
    left = {}
    for row in sorted(mended.collect(), key=lambda r: r.place):
        left.setdefault(row.conv_id, []).append((row.role, row.text))
    digests = {row.conv_id: row.sha256 for row in repair.transcript_digests(mended).collect()}
    for conv_id in {row[0] for row in TURNS}:
        counts, texts = expected([row[1:] for row in TURNS if row[0] == conv_id])
        assert found[conv_id] == counts and left.get(conv_id, []) == texts
        if texts:
            assert digests[conv_id] == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in texts).encode()).hexdigest()
    assert repair.find_repairs(turns.where("false")).count() == 0


def test_a_long_conversation_is_parsed_in_parts(spark):
    # made-up turns: every third one repeats an earlier text
    rows = [(1, i, ("user", "assistant")[i % 2], f"text {i if i % 3 else i % 6}.") for i in range(900)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    kept = "".join(repair.GONE if i % 3 == 0 and i > 3 else "ua"[i % 2] for i in range(900))
    cells = repair.parse(kept)
    best = min(cells[end] for end in repair.ENDS if cells[end])
    (row,) = repair.find_repairs(turns).collect()
    assert (row.cost, row.audit) == best and (row.duplicate, row.gaps, row.illegal) == (298, 0, 0)
