"""Token ids of a SentencePiece BPE model, for whole batches of words at once.

The pieces of such a model never reach across a space, so a text is encoded
word by word, and a word that occurs often only once per batch. Words of equal
length advance together: for each end position, the hashes of all substrings
that end there are looked up among the sorted piece keys, and the best piece is
stored with its length as the way back (a Viterbi pass). Long words, as in
scripts written without spaces, are cut first wherever no piece holds both
characters side by side; no piece can reach across such a place either.

What makes a piece the best one follows from how BPE merges: a row of pieces is
the encoding of a text exactly if no two neighbours would have been merged
across their border. So at each position one piece fits the piece before it,
and all others score below it. The ids are those of the sentencepiece library.

Defined cases: a null text is encoded as an empty one, to no ids; white space is
kept as it is; characters the model lacks become its byte pieces; the character
U+2581, which the model writes for a space, comes back as a space.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cultivar.llm.textblock import BASE, TextBlock, mix, row_sums, slices, span_hashes

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
UNKNOWN = -1
BLOCKS_TOGETHER = 6  # of 1 MB of text, whose new words are encoded at once
NEVER = np.int64(1) << 40
LONG_WORD = 24  # bytes from which a word is cut into parts
INNER = np.uint64(0x5851F42D4C957F2D)  # sets the hash of a part within a word apart from that of a word


def character_values(points: np.ndarray) -> np.ndarray:
    return mix((points.astype(np.uint64) + np.uint64(1)) * BASE)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes starts[i] .. starts[i] + lengths[i] - 1 of all i, in order."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


class SortedKeys:
    """Distinct 64-bit hashes in order, with the place where each run of equal first bits begins."""

    BITS = np.uint64(44)

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = np.append(keys[order], np.uint64(0)), values[order]
        self.begins = np.searchsorted(keys[order], np.arange((1 << 20) + 1, dtype=np.uint64) << self.BITS).astype(np.int32)
        self.begins[-1] = len(keys)
        self.filled = np.diff(self.begins) > 0
        self.deepest = int(np.diff(self.begins).max(initial=0))

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the wanted hashes are keys, and their values."""
        first_bits = wanted >> self.BITS
        may = np.flatnonzero(self.filled[first_bits])
        wanted, at = wanted[may], self.begins[first_bits[may]]
        same = self.keys[at] == wanted
        for _ in range(1, self.deepest):
            at = at + ~same
            same = self.keys[np.minimum(at, len(self.keys) - 1)] == wanted
        return may[same], self.values[at[same]]


class WordMemory:
    """Words encoded so far in a task, by hash. It starts anew when it is full."""

    LIMIT = 1_000_000

    def __init__(self) -> None:
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.begins = self.counts = np.zeros(0, np.int64)

    def missing(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.arange(len(hashes))
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.flatnonzero(self.hashes[at] != hashes)

    def add(self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        """Take in new words; their hashes are in order."""
        at = np.searchsorted(self.hashes, hashes)
        self.begins = np.insert(self.begins, at, len(self.ids) + np.cumsum(counts) - counts)
        self.counts = np.insert(self.counts, at, counts)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])


class PieceModel:
    """A SentencePiece BPE model as arrays."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        text = {i: model.id_to_piece(i) for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        by_text = {piece: i for i, piece in text.items()}
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.space_runs = sorted(((len(p), i) for i, p in text.items() if not p.strip(SPACE)), reverse=True)
        self.bare_space = by_text[SPACE]

        within = {i: p for i, p in text.items() if p == SPACE or p.strip(SPACE)}
        order = sorted((i for i in within if len(within[i]) > 1), key=lambda i: (-model.get_score(i), i))
        self.rank = np.full(len(ids), -1, np.int64)
        self.rank[order] = np.arange(len(order))
        self.left, self.right = np.full(len(ids), UNKNOWN), np.full(len(ids), UNKNOWN)
        pairs: dict[tuple[int, int], int] = {}
        for i in order:
            for cut in range(1, len(within[i])):
                pair = by_text.get(within[i][:cut]), by_text.get(within[i][cut:])
                if None not in pair:
                    pairs[pair] = int(self.rank[i])
        for i in order:
            parts = [by_text.get(c) for c in within[i]]
            while len(parts) > 2:
                best = min(range(len(parts) - 1), key=lambda k: pairs.get((parts[k], parts[k + 1]), NEVER))
                if (parts[best], parts[best + 1]) not in pairs:
                    break
                parts[best : best + 2] = [order[pairs[parts[best], parts[best + 1]]]]
            if len(parts) == 2 and pairs.get(tuple(parts)) == self.rank[i]:
                self.left[i], self.right[i] = parts
            else:  # merging never ends in this piece
                del within[i]
        beside = {(ord(a), ord(b)) for piece in text.values() for a, b in zip(piece, piece[1:])}
        self.beside = SortedKeys(self._pair_hash(*np.array(sorted(beside)).T), np.ones(len(beside), bool))
        self.merges = SortedKeys(self._pair_hash(*np.array(list(pairs)).T), np.array(list(pairs.values())))
        self.longest = max(map(len, within.values()))
        self.pieces = SortedKeys(np.array([self._hash(p) for p in within.values()], np.uint64), np.array(list(within)))
        self.width = np.ones(len(ids) + 1, np.int64)  # the last is for UNKNOWN
        self.width[list(text)] = [len(p) for p in text.values()]

        spelled = [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else text.get(i, "").replace(SPACE, " ").encode() for i in ids]
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelled_length = np.array([len(b) for b in spelled])
        self.spelled_start = np.cumsum(self.spelled_length) - self.spelled_length

    @staticmethod
    def _hash(piece: str) -> int:
        total = 0
        for value in reversed(character_values(np.array([ord(c) for c in piece])).tolist()):
            total = (total * int(BASE) + value) & 0xFFFFFFFFFFFFFFFF
        return total

    @staticmethod
    def _pair_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return ((left << 32) + right + 1).astype(np.uint64) * BASE

    def fits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Would merging the text of both pieces end in just these two?

        The merges that made them are undone from the last one back. The pieces
        at the border then stood side by side until the merge undone last, and
        must not have been merged with each other before it.
        """
        out = np.ones(len(left), bool)
        open_, before = np.arange(len(left)), np.full(len(left), NEVER)
        while len(open_):
            known, merged_rank = self.merges.find(self._pair_hash(left, right))
            crossed = np.zeros(len(left), bool)
            crossed[known] = merged_rank < before[known]
            out[open_[crossed]] = False
            left_rank, right_rank = self.rank[left], self.rank[right]
            more = ~crossed & ((left_rank >= 0) | (right_rank >= 0))
            open_, left, right, left_rank, right_rank = (x[more] for x in (open_, left, right, left_rank, right_rank))
            undo_left = left_rank > right_rank
            before = np.where(undo_left, left_rank, right_rank + 1)
            left, right = np.where(undo_left, self.right[left], left), np.where(undo_left, right, self.left[right])
        return out

    def _encode_equal(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of words given as rows of code points: their ids from the last to the first, and how many."""
        n, length = points.shape
        values = character_values(points)
        last = np.full((length + 1, n), UNKNOWN)
        for end in range(1, length + 1):
            hashed = np.zeros(n, np.uint64)
            for width in range(1, min(end, self.longest) + 1):
                hashed = hashed * BASE + values[:, end - width]
                hit, piece = self.pieces.find(hashed)
                before = last[end - width, hit]
                good = before == UNKNOWN  # the word's start or a character that no piece holds
                check = np.flatnonzero(~good)
                good[check] = self.fits(before[check], piece[check])
                last[end, hit[good]] = piece[good]
        back, count, place = np.full((n, length), UNKNOWN - 1), np.zeros(n, np.int64), np.full(n, length)
        while (open_ := np.flatnonzero(place > 0)).size:
            piece = last[place[open_], open_]
            back[open_, count[open_]] = np.where(piece == UNKNOWN, -2 - points[open_, place[open_] - 1].astype(np.int64), piece)
            count[open_] += 1
            place[open_] -= self.width[piece]
        return back, count

    def encode_words(self, points: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words laid end to end as code points, and the number of ids of each word."""
        begins, counts, found = np.cumsum(lengths) - lengths, np.zeros(len(lengths), np.int64), []
        for length in np.unique(lengths):
            words = np.flatnonzero(lengths == length)
            back, count = self._encode_equal(points[begins[words][:, None] + np.arange(length)])
            row = np.repeat(np.arange(len(words)), count)
            found.append((words[row], back[row, np.repeat(count, count) - 1 - ragged(np.zeros(len(count), np.int64), count)]))
            counts[words] = count
        word, ids = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
        order = np.argsort(word, kind="stable")
        word, ids = word[order], ids[order]
        strange = np.flatnonzero(ids < 0)
        if len(strange):  # spell them in bytes
            spelled = [self.byte_ids[list(chr(-2 - x).encode())] for x in ids[strange].tolist()]
            size = np.ones(len(ids), np.int64)
            size[strange] = [len(x) for x in spelled]
            wide = np.repeat(ids, size)
            wide[ragged((np.cumsum(size) - size)[strange], size[strange])] = np.concatenate(spelled)
            ids, counts = wide, np.bincount(np.repeat(word, size), minlength=len(lengths))
        return ids, counts

    def space_ids(self, n: int) -> list[int]:
        """Pieces of a run of n spaces: the longest first."""
        out = []
        while n:
            width, piece = next(x for x in self.space_runs if x[0] <= n)
            out += [piece] * (n // width)
            n %= width
        return out

    def word_cuts(self, data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Places inside long words between characters that no piece holds side by side."""
        long = last - first > LONG_WORD
        first, size = first[long], (last - first)[long]
        at = ragged(first, size)
        if not len(at):
            return at
        at = at[(data[at] & 0xC0) != 0x80]
        points = np.frombuffer(data[ragged(first, size)].tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.int64)
        apart = np.ones(len(at) - 1, bool)
        apart[self.beside.find(self._pair_hash(points[:-1], points[1:]))[0]] = False
        return np.setdiff1d(at[1:][apart], first)

    def split(self, block: TextBlock) -> tuple[TextBlock, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The texts; start, end and hash of their words, which are all that is not a space, or of
        the parts of long ones; and which parts continue a word."""
        if SPACE.encode() in block.data.tobytes():
            texts = (block.data[a:b].tobytes().decode().replace(SPACE, " ") for a, b in zip(block.starts, block.starts[1:]))
            block = TextBlock.of(pa.array(texts, pa.large_string()))
        filled = np.concatenate([[False], block.data != 32, [False]])
        cuts = np.zeros(len(block.data) + 1, bool)
        cuts[block.starts] = True
        first = np.flatnonzero(filled[1:-1] & (~filled[:-2] | cuts[:-1]))
        last = np.flatnonzero(filled[1:-1] & (~filled[2:] | cuts[1:])) + 1
        cuts = self.word_cuts(block.data, first, last)
        place = np.searchsorted(first, cuts)
        inner = np.insert(np.zeros(len(first), bool), place, True)
        first, last = np.insert(first, place, cuts), np.sort(np.concatenate([last, cuts]))
        return block, first, last, span_hashes(block.data, first, last) ^ np.where(inner, INNER, np.uint64(0)), inner

    def encode(self, blocks: list[TextBlock], memory: WordMemory) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each block, the ids of all its texts, end to end, and the number of ids of each text.

        New words of all blocks are encoded together.
        """
        parts = [self.split(block) for block in blocks]
        if len(memory.hashes) > memory.LIMIT:
            memory.__init__()
        new_hashes, new_bytes, new_sizes, new_inner = [], [], [], []
        for block, first, last, hashes, inner in parts:
            hashes, example = np.unique(hashes, return_index=True)
            new = memory.missing(hashes)
            size = (last - first)[example[new]]
            new_hashes.append(hashes[new])
            new_sizes.append(size)
            new_inner.append(inner[example[new]])
            new_bytes.append(block.data[ragged(first[example[new]], size)])
        hashes, example = np.unique(np.concatenate(new_hashes), return_index=True)
        size = np.concatenate(new_sizes)
        bytes_ = np.concatenate(new_bytes)[ragged((np.cumsum(size) - size)[example], size[example])]
        points = np.frombuffer(bytes_.tobytes().decode().encode("utf-32-le"), np.uint32)
        lengths = row_sums((bytes_ & 0xC0) != 0x80, np.concatenate([[0], np.cumsum(size[example])]))
        padded = lengths + ~np.concatenate(new_inner)[example]
        with_space = np.full(padded.sum(), ord(SPACE), np.uint32)
        with_space[ragged(np.cumsum(padded) - lengths, lengths)] = points
        memory.add(hashes, *self.encode_words(with_space, padded))
        for part in parts:
            yield self._assemble(*part, memory)

    def _assemble(self, block: TextBlock, first: np.ndarray, last: np.ndarray, hashes: np.ndarray, inner: np.ndarray, memory: WordMemory) -> tuple[np.ndarray, np.ndarray]:
        """Put the ids of known words and of the spaces between them together."""
        starts = block.starts
        row = np.searchsorted(starts, first, side="right") - 1
        hashes, word = np.unique(hashes, return_inverse=True)
        at = np.searchsorted(memory.hashes, hashes)
        ids, begins, counts = memory.ids, memory.begins[at], memory.counts[at]
        bare = ids[begins] == self.bare_space if len(begins) else np.zeros(0, bool)
        begins, counts = begins + bare, counts - bare

        # The spaces before each word, but for the one that its first piece holds; one more stands before each text.
        previous = np.where(np.concatenate([[-1], row[:-1]]) == row, np.concatenate([[0], last[:-1]]), starts[row] - 1) if len(row) else first
        gap = np.where(inner, 0, first - previous - 1 + bare[word])
        ends = np.zeros(len(block), np.int64)
        ends[:] = starts[:-1] - 1
        ends[row] = last
        tail = np.where(np.diff(starts) > 0, starts[1:] - ends, 0)
        runs = np.unique(np.concatenate([gap, tail, [0]]))
        run_ids = [self.space_ids(int(n)) for n in runs]
        run_counts = np.array([len(x) for x in run_ids])
        pool = np.concatenate([ids, *(np.array(x, np.int32) for x in run_ids)])
        run_begins = len(ids) + np.cumsum(run_counts) - run_counts

        # Every text is a row of units: gap, word, gap, word, ..., tail.
        owner = np.concatenate([np.repeat(row, 2), np.arange(len(block))])
        at = np.argsort(owner, kind="stable")
        gap_run, tail_run = np.searchsorted(runs, gap), np.searchsorted(runs, tail)
        unit_begins = np.concatenate([np.column_stack([run_begins[gap_run], begins[word]]).ravel(), run_begins[tail_run]])[at]
        unit_counts = np.concatenate([np.column_stack([run_counts[gap_run], counts[word]]).ravel(), run_counts[tail_run]])[at]
        return pool[ragged(unit_begins, unit_counts)].astype(np.int32), np.bincount(owner[at], unit_counts, len(block)).astype(np.int64)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of all texts, end to end, and the number of bytes of each text."""
        length = self.spelled_length[ids]
        data = self.spelled[ragged(self.spelled_start[ids], length)]
        ends = np.concatenate([[0], np.cumsum(length)])[np.concatenate([[0], np.cumsum(counts)])]
        keep = np.ones(len(data), bool)
        begins = ends[:-1][np.diff(ends) > 0]
        keep[begins[data[begins] == 32]] = False  # the space that encoding put before the text
        kept = np.concatenate([[0], np.cumsum(keep)])
        return data[keep], np.diff(kept[ends])

    def restores(self, block: TextBlock, ids: np.ndarray, counts: np.ndarray, start: int, end: int) -> np.ndarray:
        """Do the ids of texts start to end decode to the same texts?"""
        begin = int(counts[:start].sum())
        counts, starts = counts[start:end], block.starts[start : end + 1]
        data, sizes = self.decode(ids[begin : begin + int(counts.sum())], counts)
        ends = np.cumsum(sizes)
        return np.array([np.array_equal(data[e - n : e], block.data[a:b]) for e, n, a, b in zip(ends, sizes, starts, starts[1:])], bool)


def model_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, token_ids, n_tokens of each document, and restored: do the ids decode to the same text?"""
    model = docs.sparkSession.sparkContext.broadcast(PieceModel(model_file))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordMemory()
        for batch in batches:
            parts = slices(batch, "text")
            while some := list(islice(parts, BLOCKS_TOGETHER)):
                for (rows, block), (ids, counts) in zip(some, model.value.encode([block for _, block in some], memory)):
                    same = np.concatenate([model.value.restores(block, ids, counts, i, i + 200) for i in range(0, len(block), 200)])
                    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)), pa.array(counts), pa.array(same)], ["doc_id", "token_ids", "n_tokens", "restored"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(encoded, f"doc_id {dict(docs.dtypes)['doc_id']}, token_ids array<int>, n_tokens long, restored boolean")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, checked by decoding them again."""
    return encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), model_path())
