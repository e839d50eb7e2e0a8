"""Repair the structure of conversations with the cheapest edits.

A sound conversation has an optional system turn and then pairs of a user and an
assistant turn. Each turn is kept (K), given another role (R) or deleted (D), and
empty turns may be inserted (I). Turns that are blank or repeat an earlier one
must go; turns that break off cost a little when they stay. Of equally cheap
repairs, the one whose letters come first in ASCII is taken.

The cheapest way on from a place depends only on what the conversation has so far
(nothing, a system turn, a user turn, a full pair) and on the turns still to come.
So the turns to come count as a vector of four costs, less their minimum, and few
such vectors exist. A table made once holds, for every block of BLOCK turns and
every vector behind it, the vector in front of it (the Four-Russians method). One
pass from each conversation's end looks up whole blocks; a second pass in reading
order expands each block backward into the vectors behind its turns, which tell at
every turn which letters are still optimal.

A conversation lies in one partition and streams through both passes, sorted
there and back, so a task never holds more than a block of its turns.

Defined cases: turns are ordered by turn, null first, then by role and text; null
roles and texts count as empty; a role that begins with none of the letters s, u
and a has to be changed or deleted; rows without a conversation id form one
conversation; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cultivar.llm.fill_in_middle import arrow_rows, chain_first, in_batches

BLANKS = " \t\n\x0b\x0c\r"
BLOCK = 4
REROLE, DELETE, INSERT, BROKEN_OFF = 2, 3, 2, 1

# What a conversation has so far, and what a turn with the initial s, u or a makes of it.
START, SYSTEM, USER, PAIR = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): PAIR, (PAIR, "u"): USER}
NEEDED = {START: "u", SYSTEM: "u", USER: "a", PAIR: "u"}  # the turn that can be inserted or made by a new role
NAMES = {"u": "user", "a": "assistant"}
AT_END = (0, 2 * INSERT, INSERT, 0)  # cost of ending there, with inserted turns where needed
INITIALS = "sua?"
MUST_GO = 2 * len(INITIALS)  # the symbol of a turn that has to be deleted; others are 2 * initial + broken off
MEETS = {"su", "ua", "au"}


class Edit(NamedTuple):
    """One letter of a repair: its cost, the initial it gives, and what the conversation has then."""

    letter: str
    cost: int
    initial: str | None
    then: int


def turn_edits(state: int, symbol: int) -> list[Edit]:
    """What can be done with a turn, cheapest letters in ASCII order."""
    edits = [Edit("D", DELETE, None, state)]
    if symbol != MUST_GO:
        initial, extra = INITIALS[symbol // 2], BROKEN_OFF * (symbol % 2)
        if (state, initial) in FOLLOWS:
            edits.append(Edit("K", extra, initial, FOLLOWS[state, initial]))
        edits.append(Edit("R", REROLE + extra, NEEDED[state], FOLLOWS[state, NEEDED[state]]))
    return edits


def insertion(state: int) -> Edit:
    return Edit("I", INSERT, NEEDED[state], FOLLOWS[state, NEEDED[state]])


def costs_before(symbol: int, behind: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to the end in front of a turn, from those behind it."""
    costs = [min(e.cost + behind[e.then] for e in turn_edits(state, symbol)) for state in range(4)]
    for _ in range(3):  # inserted turns lead on to other states
        costs = [min(c, INSERT + costs[insertion(state).then]) for state, c in enumerate(costs)]
    return tuple(costs)


class RepairTables:
    """All cost vectors, the steps between them, and the steps over whole blocks."""

    def __init__(self, block: int = BLOCK):
        self.block, self.vectors = block, [AT_END]
        ids, steps = {AT_END: 0}, []
        for vector in self.vectors:  # grows while new vectors turn up
            row = []
            for symbol in range(MUST_GO + 1):
                costs = costs_before(symbol, vector)
                costs = tuple(c - min(costs) for c in costs)
                if costs not in ids:
                    ids[costs] = len(self.vectors)
                    self.vectors.append(costs)
                row.append(ids[costs])
            steps.append(row)
        self.step = np.array(steps).T  # by symbol and vector behind
        over = np.arange(len(self.vectors))[None, :]
        for _ in range(block):
            over = self.step[:, over].reshape(-1, len(self.vectors))
        self.over_block = over.tolist()  # by the block's symbols as digits and the vector behind it
        self.step = self.step.tolist()
        self.choices: dict[tuple[int, int, int], list[Edit]] = {}

    def edits(self, state: int, symbol: int, behind: int) -> list[Edit]:
        """The letters up to and with the one for a turn: at each, the first in ASCII that stays optimal."""
        key = state, symbol, behind
        if key not in self.choices:
            after, out = self.vectors[behind], []
            before = costs_before(symbol, after)
            while not out or out[-1].letter == "I":
                options = [(e, e.cost + after[e.then]) for e in turn_edits(state, symbol)]
                more = insertion(state)
                options.append((more, more.cost + before[more.then]))
                best = min((e for e, cost in options if cost == before[state]), key=lambda e: e.letter)
                out.append(best)
                state = best.then
            self.choices[key] = out
        return self.choices[key]


def marked_turns(rows: DataFrame) -> DataFrame:
    """Turns with their place in the conversation, first fault and symbol; conversations lie in one partition each."""
    rows = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    rows = rows.repartition("conv_id").withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")))
    rows = rows.withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text", "copy")).cast("long"))
    said = F.rtrim("text", F.lit(BLANKS))
    fault = F.when(F.length(said) == 0, "blank").when(F.col("copy") > 1, "duplicate").when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated")
    initial = F.instr(F.lit(INITIALS[:3]), F.substring("role", 1, 1)) - 1
    initial = F.when((F.length("role") == 0) | (initial < 0), 3).otherwise(initial)
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).otherwise(2 * initial + F.when(F.col("fault") == "truncated", 1).otherwise(0))
    return rows.withColumn("fault", fault).withColumn("symbol", symbol.cast("int")).select("conv_id", "place", "turn", "role", "text", "fault", "symbol")


def repair(rows: DataFrame, block: int = BLOCK) -> DataFrame:
    """The edited turns of all conversations, each conversation whole and in order.

    conv_id, edit, role, text; for turns that were there before also turn,
    old_role and fault. Deleted turns are listed with their text.
    """
    id_type = dict(rows.dtypes)["conv_id"]
    tables = RepairTables(block)

    def from_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number the blocks and note the cost vector behind each; turns come last first."""
        current, vector = object(), 0
        for batch in batches:
            numbers, behind = [], []
            for conversation, symbol in zip(batch["conv_id"].to_pylist(), batch["symbol"].to_pylist()):
                if conversation != current:
                    current, vector, seen, code = conversation, 0, 0, 0
                numbers.append(seen // block)
                behind.append(vector)
                code += symbol * (MUST_GO + 1) ** (seen % block)
                seen += 1
                if seen % block == 0:
                    vector, code = tables.over_block[code][vector], 0
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers, pa.int64()), pa.array(behind, pa.int32())], [*batch.schema.names, "block", "behind"])

    def in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        strings = [pa.field(c, pa.string()) for c in ("edit", "role", "text")]
        schema = pa.schema([("conv_id", first["conv_id"].type), *strings, ("turn", pa.int64()), ("old_role", pa.string()), ("fault", pa.string())])

        def edited() -> Iterator[tuple]:
            for conversation, turns in groupby(arrow_rows(chain_first(first, batches)), itemgetter(0)):
                state = START
                for _, some in groupby(turns, itemgetter(7)):
                    some = list(some)
                    vectors = [some[0][8]]
                    for turn in reversed(some[1:]):
                        vectors.append(tables.step[turn[6]][vectors[-1]])
                    for (_, _, turn, role, text, fault, symbol, *_), behind in zip(some, reversed(vectors)):
                        for edit in tables.edits(state, symbol, behind):
                            if edit.letter == "I":
                                yield conversation, "I", NAMES[edit.initial], "", None, None, None
                            else:
                                yield conversation, edit.letter, NAMES[edit.initial] if edit.letter == "R" else role, text, turn, role, fault
                        state = edit.then
                while AT_END[state]:
                    edit = insertion(state)
                    yield conversation, "I", NAMES[edit.initial], "", None, None, None
                    state = edit.then

        yield from in_batches(edited(), schema, lambda row: len(row[3]))

    turns = marked_turns(rows).sortWithinPartitions("conv_id", F.desc("place"))
    names = f"conv_id {id_type}, place long, turn long, role string, text string, fault string, symbol int"
    turns = turns.mapInArrow(from_end, f"{names}, block long, behind int").sortWithinPartitions("conv_id", "place")
    return turns.mapInArrow(in_order, f"conv_id {id_type}, edit string, role string, text string, turn long, old_role string, fault string")


def summaries(edited: DataFrame) -> DataFrame:
    """One row per conversation from the rows of repair, as they come from it: faults, cost, letters, digest.

    gaps counts the missing turn numbers, illegal the neighbours whose roles may not follow each other.
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conv_id", first["conv_id"].type), *[(c, pa.int64()) for c in counts], ("audit", pa.string()), ("repaired_sha256", pa.string())])

        def results() -> Iterator[tuple]:
            for conversation, rows in groupby(arrow_rows(chain_first(first, batches)), itemgetter(0)):
                found, letters, digest = dict.fromkeys(counts, 0), bytearray(), hashlib.sha256()
                last = before = None
                line = ""
                for _, edit, role, text, turn, old_role, fault in rows:
                    letters += edit.encode()
                    found["cost"] += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
                    if edit != "D":
                        digest.update(f"{line}{role}:{text}".encode())
                        line = "\n"
                        found["cost"] += BROKEN_OFF * (fault == "truncated")
                    if edit == "I":
                        continue
                    if fault:
                        found[fault] += 1
                    if before is not None:
                        found["illegal"] += before[:1] + old_role[:1] not in MEETS
                    before = old_role
                    if turn is not None:
                        if last is not None and turn != last:
                            found["gaps"] += turn - last - 1
                        last = turn
                yield conversation, *found.values(), letters.decode(), digest.hexdigest()

        yield from in_batches(results(), schema, lambda row: len(row[7]))

    fields = ", ".join(f"{c} long" for c in counts)
    return edited.mapInArrow(summed, f"conv_id {dict(edited.dtypes)['conv_id']}, {fields}, audit string, repaired_sha256 string")
