"""Format conversations for training, writing turns that several share only once.

Conversations that begin with the same turns form a tree. A pack holds part of
that tree depth first: every turn is a run of tokens that appears once, however
many conversations go through it. Each token has the position it has in its own
conversation, and each turn lists the intervals of the pack that it may attend
to, which are the turns before it in that conversation. So a pack trains like the
separate conversations would.

Conversations are sorted by the hashes of their turns, which brings those with
common beginnings together, and dealt out in ranges; a beginning that very many
share is repeated once per pack, and no task has to hold all of them. A single
conversation travels as one row.

The template puts ``<|im_start|>role`` and ``<|im_end|>`` around a text. Where a
text or role itself holds ``<|``, a backslash is put between (and one more where
backslashes are already there), so control strings cannot be forged and every text
comes back as it was. Tokens are bytes of UTF-8.

Defined cases: a null text or role counts as empty; turns are ordered by turn,
null first, then by role and text; repeated rows are turns of their own; rows
without a conversation id form one conversation; an empty table gives no packs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)
PACK_BYTES = 1 << 20
PACK_SCHEMA = (
    "tokens binary, positions array<int>, "
    "turns array<struct<start:int,end:int,loss_start:int,loss_end:int,attends:array<struct<start:int,end:int>>>>, "
    "conversations array<struct<conv_id:{id},last_turn:int>>"
)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role stands on one line, so its line ends are written as \\n."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class Pack:
    """A part of the tree, depth first."""

    def __init__(self) -> None:
        self.tokens = bytearray()
        self.positions: list[np.ndarray] = []
        self.turns: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []

    def add(self, conv_id: int, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            before = self.turns[self.path[-1][1]] if self.path else None
            attends, position = [], 0
            if before:
                attends = before["attends"] + [{"start": before["start"], "end": before["end"]}]
                if len(attends) > 1 and attends[-2]["end"] == attends[-1]["start"]:
                    attends[-2:] = [{"start": attends[-2]["start"], "end": attends[-1]["end"]}]
                position = sum(a["end"] - a["start"] for a in attends)
            head, body = f"{START}{escape_role(role)}\n".encode(), escape(text).encode()
            start, learned = len(self.tokens), len(body) if role == "assistant" else 0
            self.tokens += head + body + END.encode()
            self.positions.append(np.arange(position, position + len(self.tokens) - start, dtype=np.int32))
            self.path.append(((role, text), len(self.turns)))
            self.turns.append({"start": start, "end": len(self.tokens), "loss_start": start + len(head), "loss_end": start + len(head) + learned, "attends": attends})
        self.conversations.append({"conv_id": conv_id, "last_turn": self.path[-1][1]})

    def row(self) -> dict:
        return {"tokens": bytes(self.tokens), "positions": np.concatenate(self.positions), "turns": self.turns, "conversations": self.conversations}


def pack_conversations(rows: DataFrame, pack_bytes: int = PACK_BYTES) -> DataFrame:
    """Packs of about pack_bytes tokens from rows (conv_id, turn, role, text)."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    whole = whole.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
    whole = whole.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    kind = dict(rows.dtypes)["conv_id"]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, pack = None, Pack()
        for batch in batches:
            id_type = batch["conv_id"].type
            if schema is None:
                interval = pa.struct([("start", pa.int32()), ("end", pa.int32())])
                turn_type = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("loss_start", pa.int32()), ("loss_end", pa.int32()), ("attends", pa.list_(interval))])
                schema = pa.schema([("tokens", pa.binary()), ("positions", pa.list_(pa.int32())), ("turns", pa.list_(turn_type)), ("conversations", pa.list_(pa.struct([("conv_id", id_type), ("last_turn", pa.int32())])))])
            for conv_id, turns in zip(batch["conv_id"], batch["turns"]):
                pack.add(conv_id.as_py(), [(t["role"], t["text"]) for t in turns.as_py()])
                if len(pack.tokens) >= pack_bytes:
                    yield pa.RecordBatch.from_pylist([pack.row()], schema)
                    pack = Pack()
        if pack.conversations:
            yield pa.RecordBatch.from_pylist([pack.row()], schema)

    return whole.select("conv_id", "turns").mapInArrow(packed, PACK_SCHEMA.format(id=kind))


def unpack_conversations(packs: DataFrame) -> DataFrame:
    """Each conversation as a trained model sees it, read from the packs.

    conv_id; turns, the roles and texts; learned, all text under the loss mask; and
    formatted_chars, the length of the formatted conversation.
    """
    kind = re.search(r"conv_id:(\w+)", dict(packs.dtypes)["conversations"])[1]

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            id_type = batch["conversations"].type.value_type.field("conv_id").type
            turn_type = pa.struct([("role", pa.string()), ("text", pa.string())])
            schema = pa.schema([("conv_id", id_type), ("turns", pa.list_(turn_type)), ("learned", pa.string()), ("formatted_chars", pa.int64())])
            for tokens, turns, conversations in zip(batch["tokens"], batch["turns"], batch["conversations"]):
                tokens, turns = tokens.as_py(), turns.as_py()
                by_start = {t["start"]: t for t in turns}
                rows = []
                for conversation in conversations.as_py():
                    last = turns[conversation["last_turn"]]
                    seen = [*last["attends"], last]
                    text = b"".join(tokens[s["start"] : s["end"]] for s in seen).decode()
                    learned = []
                    for span in seen:
                        at = span["start"]
                        while at < span["end"]:
                            turn = by_start[at]
                            learned.append(unescape(tokens[turn["loss_start"] : turn["loss_end"]].decode()))
                            at = turn["end"]
                    parts = [{"role": unescape_role(role), "text": unescape(body)} for role, body in TURN.findall(text)]
                    rows.append({"conv_id": conversation["conv_id"], "turns": parts, "learned": "".join(learned), "formatted_chars": len(text)})
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return packs.select("tokens", "turns", "conversations").mapInArrow(unpacked, f"conv_id {kind}, turns array<struct<role:string,text:string>>, learned string, formatted_chars long")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format all conversations, read them back, and return size and SHA-256 of each and of its learned text."""
    sha = lambda text: F.sha2(text.cast("binary"), 256)
    found = unpack_conversations(pack_conversations(rows))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select("conv_id", F.size("turns").cast("long").alias("n_turns"), sha(said).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"), sha(F.col("learned")).alias("loss_sha256"), "formatted_chars")
