"""Repair conversations at the least cost, so that they start with at most one system turn and then alternate.

A row's fault is the first that holds: blank (only white space), duplicate
(role and text seen earlier in the conversation) or truncated (its last
character that isn't white space ends no sentence). The repaired roles are
nothing, or an optional system turn and then pairs of user and assistant.

Edits and costs: Keep 0, Rerole to user or assistant 3, Delete 4, Insert an
empty user or assistant turn 3. Blank and duplicate rows have to go; a
truncated row that stays costs 3 more. Of equally cheap repairs, the one
whose initials (the audit) come first in ASCII order is taken.

What a row does to the cost depends only on its role and fault. So a row
becomes one symbol, and a conversation a short string. Per batch of
conversations, the pair of neighbouring symbols that is most frequent becomes
a rule (a symbol of its own), again and again. Each rule has one matrix: the
cheapest edits from each state before it to each state behind it, built
from the matrices of its two parts. All conversations of the batch use them.

Two sorted passes read the texts row by row, first for the faults and then
for the repaired text, so a task holds no conversation's texts, only its
symbols and edits, about one character for each of its rows.

Turns are ordered by ``turn`` (NULL first), ties by role, then text. NULL
roles and texts count as one space. Each conv_id with a row gives a result;
an empty table gives none. Other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gazetteer.llm.common import stored
from gazetteer.session import ship_package

SPACE = r"\x20\x09-\x0D"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# States: nothing yet, behind a system turn, behind a user turn, behind an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
NEXT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
INSERTED = {NOTHING: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
# Symbols: role initials s, u, a and o for any other; in capitals if the row is truncated; x if it has to go.
GONE = "x"
FIRST_RULE = 0x100  # code points from here on name rules
LEAST_USES = 4  # a rarer pair is not worth a rule
FAULTS = "conv_id {0}, symbols string, gaps long, blank long, duplicate long, truncated long, illegal long"


class Edits(NamedTuple):
    """A cost and its audit, a rope: the parts of a concatenation that is not written out."""
    cost: int
    audit: str | tuple


Matrix = dict[tuple[int, int], Edits]


def spelled(rope: str | tuple) -> str:
    parts, waiting = [], [rope]
    while waiting:
        rope = waiting.pop()
        if isinstance(rope, str):
            parts.append(rope)
        else:
            waiting += rope[::-1]
    return "".join(parts)


def cheaper(a: Edits | None, b: Edits) -> Edits:
    if a is None or b.cost < a.cost:
        return b
    return b if a.cost == b.cost and spelled(b.audit) < spelled(a.audit) else a


def times(x: Matrix, y: Matrix) -> Matrix:
    """The edits of ``x``, then those of ``y``."""
    out: Matrix = {}
    for (start, middle), a in x.items():
        for end in STATES:
            b = y.get((middle, end))
            if b is not None:
                out[start, end] = cheaper(out.get((start, end)), Edits(a.cost + b.cost, (a.audit, b.audit)))
    return out


def insertions() -> Matrix:
    """The fewest inserted turns that lead from one state to another."""
    out: Matrix = {(s, s): Edits(0, "") for s in STATES}
    for start in STATES:
        state, n = start, 0
        while (state := NEXT[state, INSERTED[state][0]]) and (start, state) not in out:
            n += 1
            out[start, state] = Edits(n * INSERT, "I" * n)
    return out


INSERTIONS = insertions()


def row_matrix(symbol: str) -> Matrix:
    """Insertions before a row, then one edit of the row."""
    edits: Matrix = {(s, s): Edits(DELETE, "D") for s in STATES}
    if symbol != GONE:
        extra = TRUNCATED if symbol.isupper() else 0
        for (start, role), end in NEXT.items():
            if role == symbol.lower():
                edits[start, end] = Edits(extra, "K")
            elif role != "s":
                edits[start, end] = Edits(REROLE + extra, "R")
    return times(INSERTIONS, edits)


def compressed(sequences: list[str]) -> tuple[list[str], dict[str, str]]:
    """The sequences with frequent pairs replaced, and the rules: symbol to pair, in the order in which they were made."""
    text, rules = "\n".join(sequences), {}
    while True:
        pairs = Counter(map(str.__add__, text, text[1:]))
        pair, uses = max(((p, n) for p, n in pairs.items() if "\n" not in p), key=lambda x: (x[1], x[0]), default=("", 0))
        if uses < LEAST_USES:
            return text.split("\n"), rules
        symbol = chr(FIRST_RULE + len(rules))
        text, rules[symbol] = text.replace(pair, symbol), pair


def cheapest_repairs(sequences: list[str]) -> dict[str, tuple[int, str]]:
    """Cost and audit of each distinct sequence of symbols."""
    sequences = sorted(set(sequences))
    short, rules = compressed(sequences)
    matrices = {s: row_matrix(s) for s in "suaoSUAO" + GONE}
    for symbol, (left, right) in rules.items():
        matrices[symbol] = times(matrices[left], matrices[right])
    repairs = {}
    for sequence, symbols in zip(sequences, short):
        parts = [matrices[s] for s in symbols] or [{(NOTHING, NOTHING): Edits(0, "")}]
        while len(parts) > 1:
            parts = [times(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        best = None
        for state, end in product(STATES, (NOTHING, ASSISTANT)):
            if (NOTHING, state) in parts[0] and (state, end) in INSERTIONS:
                before, after = parts[0][NOTHING, state], INSERTIONS[state, end]
                best = cheaper(best, Edits(before.cost + after.cost, (before.audit, after.audit)))
        repairs[sequence] = best.cost, spelled(best.audit)
    return repairs


def repaired_lines(edits: Iterator[str], rows: Iterator[tuple[str, str]]) -> Iterator[str]:
    """``role:text`` of each turn that the edits leave or add."""
    state = NOTHING
    for edit in edits:
        role, text = (INSERTED[state], "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit == "R":
            role = INSERTED[state]
        state = NEXT[state, role[0]]
        yield f"{role}:{text}"


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[dict]]]:
    """Each conv_id with an iterator over its rows; unread rows are skipped."""
    rows = (row for batch in batches for row in batch.to_pylist())
    row = next(rows, None)
    while row is not None:
        key = row["conv_id"]

        def own() -> Iterator[dict]:
            nonlocal row
            while row is not None and row["conv_id"] == key:
                current, row = row, next(rows, None)
                yield current

        mine = own()
        yield key, mine
        for _ in mine:
            pass


def _sorted(rows: DataFrame, *order: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def turn_faults(turns: DataFrame) -> DataFrame:
    """``turns`` with its nulls filled, and each row's fault: 'blank', 'duplicate', 'truncated' or ''."""
    space = lambda name: F.coalesce(name, F.lit(" ")).alias(name)
    rows = turns.select("conv_id", "turn", space("role"), space("text"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank").when(earlier, "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "truncated").otherwise(""))
    return rows.withColumn("fault", fault)


def _fault_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for key, rows in _conversations(batches):
        symbols, faults, illegal, before, numbers, first, last = [], Counter(), 0, "", 0, None, None
        for row in rows:
            role, fault, turn = row["role"][:1], row["fault"], row["turn"]
            faults[fault] += 1
            illegal += bool(symbols) and before + role not in ("su", "ua", "au")
            before = role
            symbol = role if role and role in "sua" else "o"
            symbols.append(GONE if fault in ("blank", "duplicate") else symbol.upper() if fault else symbol)
            if turn is not None and turn != last:
                first, last, numbers = turn if first is None else first, turn, numbers + 1
        gaps = last - first + 1 - numbers if numbers else 0
        yield [key, "".join(symbols), gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal]


def _batched(rows: Iterator[list], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    waiting = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting), schema.types)], schema=schema)
            waiting = []
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting), schema.types)], schema=schema)


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its gaps and faults, and the cost, audit and repaired_sha256 of its repair.

    gaps counts missing turn numbers between the smallest and the largest;
    illegal counts neighbours in an order that no conversation has.
    """
    ship_package(turns.sparkSession)
    kind = dict(turns.dtypes)["conv_id"]
    conv_id = pa.string() if kind == "string" else pa.int64()
    counts = [pa.field(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal")]
    read = pa.schema([pa.field("conv_id", conv_id), pa.field("symbols", pa.string()), *counts])
    done = pa.schema([pa.field("conv_id", conv_id), pa.field("repaired_sha256", pa.string())])

    def faults(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batched(_fault_counts(batches), read)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequences = batch.column("symbols").to_pylist()
            repairs = cheapest_repairs(sequences)
            cost, audit = zip(*(repairs[s] for s in sequences)) if sequences else ((), ())
            yield batch.append_column("cost", pa.array(cost, pa.int64())).append_column("audit", pa.array(audit, pa.string()))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[list]:
            for key, mine in _conversations(batches):
                digest, between = sha256(), b""
                audit = next(mine)["audit"]  # its row stands before the turns
                for line in repaired_lines(iter(audit), ((r["role"], r["text"]) for r in mine)):
                    digest.update(between + line.encode())
                    between = b"\n"
                yield [key, digest.hexdigest()]

        yield from _batched(rows(), done)

    rows = turn_faults(turns)
    repairs = stored(_sorted(rows, "turn", "role", "text").mapInArrow(faults, FAULTS.format(kind))
                     .mapInArrow(repair, FAULTS.format(kind) + ", cost long, audit string"), "repairs")
    texts = rows.select("conv_id", F.lit(True).alias("is_turn"), "turn", "role", "text", F.lit(None).cast("string").alias("audit"))
    audits = repairs.select("conv_id", F.lit(False).alias("is_turn"), F.lit(None).cast("long").alias("turn"),
                            F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"), "audit")
    hashed = _sorted(texts.unionByName(audits), "is_turn", "turn", "role", "text").mapInArrow(
        digests, f"conv_id {kind}, repaired_sha256 string")
    return repairs.drop("symbols").join(hashed, "conv_id")
