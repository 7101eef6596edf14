"""Repair of conversations whose turns were lost, repeated, cut off or mislabelled.

A sound conversation is empty or an optional system turn followed by pairs of a
user and an assistant turn.  The cheapest edits that make a conversation sound
are found by weighted interval parsing (CYK).  The repair grammar is in Chomsky
normal form: a symbol names what stood before a span and what stands at its end,
so its rules are ``[p, q] -> [p, r] [r, q]``, and a single turn is kept, given
another role or deleted.  Turns may be inserted before and after each one (the
closure of a cell).  A cell holds the least (cost, audit), the audit being the
initials of the edits.

Spans are combined bottom-up by length.  As symbols join at every place of a span,
each way to split it gives the same best cells, and one split per span is enough:
spans double in length, and a conversation of n turns takes n steps.

Turns are sorted by conversation and turn in ranges, so a very long conversation
is parsed by many tasks, each of which returns the cells of its part.  Only then
do the texts follow: they are shuffled once, and pass in order beside their edits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from bazaar.llm.columns import share_code

WHITE_SPACE = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, CUT_COST = 3, 4, 3, 3
#: What may follow: at the start, after a system, a user and an assistant turn.
NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
ENDS = (0, 3)
#: Spans of up to so many turns are parsed once for all conversations that hold them.
KNOWN_SPAN = 16
#: Code of a turn that must go; others have the initial of their role, a capital if cut off.
GONE = "-"
ROWS_AT_ONCE, BYTES_AT_ONCE = 1000, 1 << 20

Cells = tuple[tuple[int, str] | None, ...]


def join_cells(left: Cells, right: Cells) -> Cells:
    """The best cells of a span from those of its two parts."""
    joined = []
    for p in range(4):
        for q in range(4):
            ways = [(a[0] + b[0], a[1] + b[1]) for r in range(4) if (a := left[4 * p + r]) and (b := right[4 * r + q])]
            joined.append(min(ways, default=None))
    return tuple(joined)


def _cells(steps: Iterable[tuple[int, int, int, str]]) -> Cells:
    best: dict[int, tuple[int, str]] = {}
    for before, after, cost, edit in steps:
        best[4 * before + after] = min((cost, edit), best.get(4 * before + after, (cost, edit)))
    return tuple(best.get(i) for i in range(16))


ONE_INSERTED = _cells([(p, p, 0, "") for p in NEXT] + [(p, q, INSERT_COST, INSERT) for p, to in NEXT.items() for x, q in to.items() if x != "s"])
INSERTED = join_cells(ONE_INSERTED, ONE_INSERTED)


@lru_cache(1 << 16)
def span_cells(codes: str) -> Cells:
    """The cells of a span of turns, given by their codes."""
    if not codes:
        return INSERTED
    if len(codes) > 1:
        half = len(codes) // 2
        return join_cells(span_cells(codes[:half]), span_cells(codes[half:]))
    steps = [(p, p, DELETE_COST, DELETE) for p in NEXT]
    extra = CUT_COST if codes.isupper() else 0
    for p, to in NEXT.items() if codes != GONE else ():
        steps += [(p, to[x], extra, KEEP) for x in to if x == codes.lower()]
        steps += [(p, q, REROLE_COST + extra, REROLE) for x, q in to.items() if x != "s"]
    return join_cells(join_cells(INSERTED, _cells(steps)), INSERTED)


def parse(codes: str) -> Cells:
    """The cells of a conversation or a part of it, of any length."""
    spans = [span_cells(codes[i : i + KNOWN_SPAN]) for i in range(0, len(codes), KNOWN_SPAN)] or [INSERTED]
    while len(spans) > 1:
        odd = spans[-1:] if len(spans) % 2 else []
        spans = [join_cells(a, b) for a, b in zip(spans[::2], spans[1::2], strict=False)] + odd
    return spans[0]


@dataclass(frozen=True)
class Part:
    """What is known of a conversation, or of the part of it that one task has seen."""

    initials: str
    n_turns: int
    low: int | None
    high: int | None
    blank: int
    duplicate: int
    truncated: int
    illegal: int
    cells: Cells

    def __add__(self, after: Part) -> Part:
        met = self.high is not None and self.high == after.low
        lows, highs = ([x for x in pair if x is not None] for pair in ((self.low, after.low), (self.high, after.high)))
        return Part(
            self.initials[:1] + after.initials[-1:],
            self.n_turns + after.n_turns - met,
            min(lows, default=None),
            max(highs, default=None),
            self.blank + after.blank,
            self.duplicate + after.duplicate,
            self.truncated + after.truncated,
            self.illegal + after.illegal + illegal_pairs(self.initials[-1:] + after.initials[:1]),
            join_cells(self.cells, after.cells),
        )


PART = "initials string, n_turns long, low long, high long, blank long, duplicate long, truncated long, illegal long, costs array<long>, audits array<string>"


def illegal_pairs(initials: str) -> int:
    return max(0, len(initials) - 1) - sum(map(initials.count, ("su", "ua", "au")))


def part_of(rows: Iterable[dict]) -> Part:
    """Faults and cells of turns in order.  The first fault of a turn counts."""
    codes, initials, last, blank, duplicate, truncated = [], [], None, 0, 0, 0
    low = high = None
    n_turns = 0
    for row in rows:
        own = (row["turn"], row["role"], row["digest"])
        if row["turn"] is not None and row["turn"] != high:
            low, high, n_turns = row["turn"] if low is None else low, row["turn"], n_turns + 1
        initial = row["role"][:1] if row["role"][:1] in ("s", "u", "a") else "x"
        code = initial
        if row["blank"]:
            blank, code = blank + 1, GONE
        elif row["again"] or own == last:
            duplicate, code = duplicate + 1, GONE
        elif row["cut"]:
            truncated, code = truncated + 1, initial.upper()
        codes.append(code)
        initials.append(initial)
        last = own
    text = "".join(initials)
    return Part(text[:1] + text[-1:], n_turns, low, high, blank, duplicate, truncated, illegal_pairs(text), parse("".join(codes)))


def rows_in_order(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield from batch.slice(start, ROWS_AT_ONCE).to_pylist()


def _batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row.get("text") or "") + len(row.get("audit") or "")
        if len(held) == ROWS_AT_ONCE or size > BYTES_AT_ONCE:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _over_conversations(df: DataFrame, schema: StructType, work) -> DataFrame:
    """Apply ``work`` to each run of rows of one conversation, as they pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        groups = groupby(rows_in_order(batches), lambda row: row["conv_id"])
        return _batches((made for conv_id, rows in groups for made in work(conv_id, rows)), to_arrow_schema(schema))

    share_code(df.sparkSession)
    return df.mapInArrow(run, schema)


def _partial(conv_id, rows: Iterator[dict]) -> Iterator[dict]:
    first = next(rows)
    part = part_of(_again_first(first, rows))
    cells = [cell or (None, None) for cell in part.cells]
    made = {name: getattr(part, name) for name in Part.__dataclass_fields__ if name != "cells"}
    yield {"conv_id": conv_id, **{x: first[x] for x in ("turn", "role", "digest")}, **made,
           "costs": [cost for cost, _ in cells], "audits": [audit for _, audit in cells]}


def _again_first(first: dict, rows: Iterator[dict]) -> Iterator[dict]:
    yield first
    yield from rows


def _whole(conv_id, rows: Iterator[dict]) -> Iterator[dict]:
    parts = (
        Part(
            **{name: row[name] for name in Part.__dataclass_fields__ if name != "cells"},
            cells=tuple(None if cost is None else (cost, audit) for cost, audit in zip(row["costs"], row["audits"], strict=True)),
        )
        for row in rows
    )
    whole = reduce(Part.__add__, parts)
    cost, audit = min(whole.cells[end] for end in ENDS if whole.cells[end])
    gaps = 0 if whole.low is None else whole.high - whole.low + 1 - whole.n_turns
    yield {"conv_id": conv_id, "gaps": gaps, "blank": whole.blank, "duplicate": whole.duplicate,
           "truncated": whole.truncated, "illegal": whole.illegal, "cost": cost, "audit": audit}


def _typed(df: DataFrame, fields: str) -> StructType:
    return StructType([StructField("conv_id", df.schema["conv_id"].dataType), *StructType.fromDDL(fields).fields])


def _rows(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(x), F.lit(" ")).alias(x) for x in ("role", "text"))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text).withColumn("digest", F.sha2("text", 256))


ORDER = ("conv_id", "turn", "role", "digest")


def find_repairs(turns: DataFrame) -> DataFrame:
    """Faults of each conversation of ``turns`` and the cheapest edits that mend it.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored,
    and a null role or text counts as one space.  Turns are taken by number, nulls
    first; equal numbers by role and a digest of the text.

    Returns ``conv_id``, ``gaps`` (numbers missing between the first and the last
    turn), the turns whose first fault is to be ``blank``, a ``duplicate`` of an
    earlier one or ``truncated``, the ``illegal`` neighbours, and the ``cost`` and
    ``audit`` of the repair: K keeps a turn, R gives it another role, D deletes it,
    I inserts an empty one.  Among equal costs the first audit in ASCII order counts.
    """
    trimmed = F.rtrim("text", F.lit(WHITE_SPACE))
    rows = _rows(turns).select(*ORDER, (trimmed == "").alias("blank"), (~F.substring(trimmed, -1, 1).isin(".", "!", "?")).alias("cut"))
    place = F.struct(F.col("turn").isNotNull(), "turn")
    same = [F.col(name).alias(f"same_{name}") for name in ("conv_id", "role", "digest")]
    repeated = rows.groupBy(*same).agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    met = reduce(lambda a, b: a & b, [F.col(name).eqNullSafe(F.col(f"same_{name}")) for name in ("conv_id", "role", "digest")])
    marked = rows.join(repeated, met, "left").select(*rows.columns, F.coalesce(place > F.col("first"), F.lit(False)).alias("again"))
    in_order = marked.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    parts = _over_conversations(in_order, _typed(turns, f"turn long, role string, digest string, {PART}"), _partial)
    joined = parts.repartition("conv_id").sortWithinPartitions(*ORDER)
    found = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    return _over_conversations(joined, _typed(turns, found), _whole)


def _mended(conv_id, rows: Iterator[dict]) -> Iterator[dict]:
    """The turns of a conversation after its edits, which come in the first row."""
    edits, place, last = iter(next(rows)["text"]), 0, ""
    for edit in edits:
        row = {"role": "", "text": ""} if edit == INSERT else next(rows)
        if edit == DELETE:
            continue
        role = row["role"] if edit == KEEP else "assistant" if last == "u" else "user"
        yield {"conv_id": conv_id, "place": place, "role": role, "text": row["text"]}
        place, last = place + 1, role[:1]


def mend(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns after the edits of ``find_repairs``: ``conv_id``, ``place`` (from 0), ``role`` and ``text``.

    The turns of a conversation follow each other in one partition; they pass one
    by one, so that memory doesn't depend on their number.
    """
    edits = repairs.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                           F.lit("").alias("digest"), F.col("audit").alias("text"))
    rows = _rows(turns).select("conv_id", F.lit(1).alias("kind"), "turn", "role", "digest", "text")
    both = edits.union(rows).repartition("conv_id").sortWithinPartitions("conv_id", "kind", *ORDER[1:])
    return _over_conversations(both, _typed(turns, "place long, role string, text string"), _mended)


def _digest(conv_id, rows: Iterator[dict]) -> Iterator[dict]:
    digest = sha256()
    for at, row in enumerate(rows):
        digest.update(("\n" * (at > 0) + row["role"] + ":" + row["text"]).encode())
    yield {"conv_id": conv_id, "sha256": digest.hexdigest()}


def transcript_digests(mended: DataFrame) -> DataFrame:
    """``conv_id`` and the ``sha256`` of its ``role:text`` lines, for the turns that ``mend`` returned.

    Reads them in the order in which ``mend`` left them.  A conversation without
    turns has no row.
    """
    return _over_conversations(mended, _typed(mended, "sha256 string"), _digest)
