"""Token counts of a byte-level BPE model, for whole batches of texts at once.

A text is cut into pre-tokens by the model's split pattern, worked out from the
classes of neighbouring characters. Pre-tokens that a task has not met before are
laid end to end as arrays of byte symbols. In each round, every pre-token joins
the symbols of its own lowest-ranked pair, all of them at once; what is left when
no pair can be joined are its tokens. Counts are those of the tokenizers library.

Texts are worked through in stretches of about a megabyte. A longer text is cut
at a space between two letters or digits, where a pre-token begins in any case,
so memory follows the stretch and not the text. A text without such a place is
one stretch.

Defined cases: a null text counts as empty and has no tokens; rows that repeat an
id are counted each; the string of a special token inside a text is one token, as
the library reads it by default; an empty table gives an empty result.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cultivar.llm.piece_encoding import SortedKeys, ragged
from cultivar.llm.textblock import TextBlock, mix, row_sums, span_hashes

MODEL_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
STRETCH_BYTES = 1 << 20
REMEMBERED = 1_000_000
NEVER = np.iinfo(np.int64).max
SAFE_CUT = re.compile(rb"[0-9A-Za-z](?= [0-9A-Za-z])")

OTHER, LETTER, NUMBER, BLANK, NONE = range(5)


def character_classes() -> np.ndarray:
    """The class of every code point, as the split pattern tells them apart."""
    classes = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BLANK, r"\s+")):
        for run in regex.finditer(pattern, every):
            classes[[ord(c) for c in run[0]]] = kind
    return classes


def pretoken_starts(points: np.ndarray, begins: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Which code points begin a pre-token; begins marks those that begin a text.

    A pre-token is a contraction ('s 't 'm 'd 're 've 'll), or a run of letters,
    of numbers or of other characters with the space before it, or white space.
    The last white space before a word stands apart from the rest of its run.
    """
    kind = classes[points]
    before = np.concatenate([[NONE], kind[:-1]])
    before[begins] = NONE
    after = np.concatenate([np.where(begins[1:], NONE, kind[1:]), [NONE]])
    after_space = np.concatenate([[False], points[:-1] == 32]) & ~begins
    blank = kind == BLANK
    starts = np.where(blank, (before != BLANK) | (after < BLANK), (kind != before) & ~after_space)

    quote = np.flatnonzero((points == ord("'")) & starts & (after == LETTER))
    if len(quote):
        ends = np.append(begins, [True] * 3)
        wide = np.append(points, [0] * 3)
        one, two = wide[quote + 1], np.where(ends[quote + 2], 0, wide[quote + 2])
        single = np.isin(one, [ord(c) for c in "stmd"])
        double = np.zeros(len(quote), bool)
        for a, b in ("re", "ve", "ll"):
            double |= (one == ord(a)) & (two == ord(b))
        quote, size = quote[single | double], np.where(single, 2, 3)[single | double]
        starts[quote + 1] = False
        rest = quote + size
        starts[rest[rest < len(starts)]] = True
    return starts


class ByteModel:
    """A byte-level BPE model as arrays, read from a tokenizers file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        # The file writes printable bytes as themselves and the others as characters from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        odd = [b for b in range(256) if b not in plain]
        spelled = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(odd)}
        vocabulary = parts["model"]["vocab"]
        self.byte_symbols = np.zeros(256, np.int64)
        self.byte_symbols[list(spelled.values())] = [vocabulary[c] for c in spelled]
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in parts["model"]["merges"]]
        left, right = (np.array([vocabulary[pair[side]] for pair in pairs]) for side in (0, 1))
        self.joined = np.array([vocabulary[a + b] for a, b in pairs])
        self.ranks = SortedKeys(self.pair_keys(left, right), np.arange(len(pairs)))
        self.neighbours = np.zeros((256, 256), bool)  # bytes that stand side by side in some token
        for token in vocabulary:
            known = [spelled[c] for c in token if c in spelled]
            self.neighbours[known[:-1], known[1:]] = True
        self.special = [token["content"].encode() for token in parts["added_tokens"]]
        self.classes = character_classes()

    @staticmethod
    def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return mix(((left << 32) + right).astype(np.uint64))

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        out = np.full(len(left), NEVER)
        known, rank = self.ranks.find(self.pair_keys(left, right))
        out[known] = rank
        return out

    def surviving(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """How many symbols of each sequence are left after all merges; sequences lie end to end."""
        counts = np.zeros(len(lengths), np.int64)
        owner = np.repeat(np.arange(len(lengths)), lengths)
        rank = np.full(len(symbols), NEVER)  # of the pair that begins at each symbol
        inner = np.flatnonzero(owner[:-1] == owner[1:])
        rank[inner] = self.pair_ranks(symbols[inner], symbols[inner + 1])
        while len(symbols):
            begins = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            size = np.diff(np.append(begins, len(owner)))
            lowest = np.minimum.reduceat(rank, begins)
            done = lowest == NEVER
            counts[owner[begins[done]]] = size[done]
            open_ = np.repeat(~done, size)
            symbols, owner, rank = symbols[open_], owner[open_], rank[open_]
            lowest = np.repeat(lowest[~done], size[~done])
            at = np.flatnonzero(rank == lowest)
            # In a run such as "aaa" the pairs overlap: every other one is joined, from the left.
            fresh = np.concatenate([[True], np.diff(at) > 1])[: len(at)]
            at = at[(at - np.maximum.accumulate(np.where(fresh, at, 0))) % 2 == 0]
            symbols[at] = self.joined[rank[at]]
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            symbols, owner, rank = symbols[kept], owner[kept], rank[kept]
            at -= np.arange(len(at))
            stale = np.unique(np.concatenate([at, at[at > 0] - 1]))
            rank[stale] = NEVER
            stale = stale[stale + 1 < len(owner)]
            stale = stale[owner[stale] == owner[stale + 1]]
            rank[stale] = self.pair_ranks(symbols[stale], symbols[stale + 1])
        return counts

    def word_sizes(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Tokens of each word; words are given as bytes end to end.

        No token reaches across two bytes that never stand side by side in one,
        so words are merged in the parts between such places.
        """
        word_ends = np.cumsum(lengths)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = ~self.neighbours[data[:-1], data[1:]]
        cut[0] = True
        cut[word_ends] = True
        edges = np.flatnonzero(cut)
        counts = self.surviving(self.byte_symbols[data], np.diff(edges))
        return row_sums(counts, np.searchsorted(edges, np.concatenate([[0], word_ends])))


class KnownSizes:
    """Token counts of the words that a task has met, by hash. It starts anew when it is full."""

    def __init__(self, special: list[bytes]):
        self.special = special
        self.begin()

    def begin(self) -> None:
        whole = np.frombuffer(b"".join(self.special), np.uint8)
        ends = np.cumsum([len(s) for s in self.special]).astype(np.int64)
        hashes = span_hashes(whole, np.concatenate([[0], ends[:-1]]).astype(np.int64), ends) if self.special else np.zeros(0, np.uint64)
        self.hashes, self.sizes = np.sort(hashes), np.ones(len(hashes), np.int64)

    def missing(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of the hashes (in order, distinct) that are not known."""
        if len(self.hashes) > REMEMBERED:
            self.begin()
        at = np.searchsorted(self.hashes, hashes)
        return np.flatnonzero(np.append(self.hashes, np.uint64(0))[at] != hashes) if len(self.hashes) else np.arange(len(hashes))

    def add(self, hashes: np.ndarray, sizes: np.ndarray) -> None:
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.sizes = np.insert(self.hashes, at, hashes), np.insert(self.sizes, at, sizes)


def stretches(block: TextBlock, size: int) -> Iterator[tuple[int, int]]:
    """The block in stretches of at least size bytes, which end where a text or surely a pre-token does."""
    whole, start = block.data.tobytes(), 0
    while start < len(whole):
        if start + size >= len(whole):
            end = len(whole)
        else:
            end = int(block.starts[np.searchsorted(block.starts, start + size)])
            if found := SAFE_CUT.search(whole, start + size, end):
                end = found.end()
        yield start, end
        start = end


def count_tokens(block: TextBlock, model: ByteModel, known: KnownSizes, size: int = STRETCH_BYTES) -> np.ndarray:
    """Number of tokens of each text."""
    counts = np.zeros(len(block), np.int64)
    for start, end in stretches(block, size):
        data = block.data[start:end]
        whole = data.tobytes()
        lead = np.flatnonzero((data & 0xC0) != 0x80)
        points = np.frombuffer(whole.decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32)
        inside = np.unique(block.starts[(block.starts >= start) & (block.starts < end)]) - start
        begins = np.zeros(len(points), bool)
        begins[np.searchsorted(lead, inside)] = True
        begins[0] = True
        special = []
        for text in model.special:
            for found in re.finditer(re.escape(text), whole):
                if not np.any((inside > found.start()) & (inside < found.end())):
                    special.append(np.searchsorted(lead, found.span()))
        for a, b in special:
            begins[a] = True
            begins[b : b + 1] = True
        starts = pretoken_starts(points, begins, model.classes)
        for a, b in special:
            starts[a + 1 : b] = False
        first = lead[starts]
        last = np.append(first[1:], len(data))
        hashes, example, word = np.unique(span_hashes(data, first, last), return_index=True, return_inverse=True)
        new = known.missing(hashes)
        if len(new):
            length = (last - first)[example[new]]
            known.add(hashes[new], model.word_sizes(data[ragged(first[example[new]], length)], length))
        sizes = known.sizes[np.searchsorted(known.hashes, hashes)][word]
        owner = np.searchsorted(block.starts, first + start, side="right") - 1
        counts += np.bincount(owner, sizes, len(block)).astype(np.int64)
    return counts


def model_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def count_document_tokens(docs: DataFrame, model_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, n_bytes and n_tokens of each document, and over_limit: does it have more than limit tokens?"""
    model = docs.sparkSession.sparkContext.broadcast(ByteModel(model_file))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownSizes(model.value.special)
        for batch in batches:
            block = TextBlock.of(batch["text"])
            n_tokens = count_tokens(block, model.value, known)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(block.starts)), pa.array(n_tokens), pa.array(n_tokens > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(counted, f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, n_tokens long, over_limit boolean")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens every document has."""
    return count_document_tokens(spark.read.parquet(f"{folder}/documents.parquet"), model_path())
