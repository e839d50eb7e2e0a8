"""Reject documents by simple counts and by n-gram perplexity.

Perplexity comes from a model of each language over pairs of words and single words,
smoothed by Dirichlet priors. Its table grows with the corpus and stays dealt out by
hash: texts send their n-grams there and get counts back. A text is judged by all
others, so what it says itself is taken off the counts first; otherwise noise would
explain itself. A word that no other text has is spelled: a modified Kneser-Ney model
over runs of three bytes, of which there are at most 2^24, gives its letters.

Each language gets its own band of log perplexity per byte. Text above it is noise or
out of order. Text below it is filler, judged by its letters alone: sound texts of which
there are near copies are easy to foretell by words, and to drop those is not the task
here. A band reaches a number of median deviations from the language's median, so
ordinary text stays inside. A short text says little about itself, so its distance from
the median counts in part only: n / (n + EVIDENCE) for n bytes.

Models and bands rest on different texts: copies count once, so that a text of
which there are many does not decide what is ordinary. A language with few
different texts says little about its own spread and has at least that of all
languages together.

Defined cases: a null text has no words and fails the base rules; a null
language is a language of its own; rows that repeat an id are judged one by
one, and go together if one is rejected; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cultivar.llm.id_marks import marked, without_ids
from cultivar.llm.key_sums import with_key_sums
from cultivar.llm.storage import stored
from cultivar.llm.textblock import BASE, TextBlock, mix, row_sums, slices, span_hashes, window_hashes

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
REPEAT_WINDOW = 8
# Median deviations below and above the median at which a language's band ends.
BAND = (5.0, 4.0)
# Bytes of text at which half of its distance from the median counts.
EVIDENCE = 1000
# Different texts from which a language's own median deviation counts alone.
ENOUGH_TEXTS = 30
# The least median deviation; that of ordinary text is larger in every language.
LEAST_SPREAD = 0.01
# Places of a word that its general frequency counts for, beside those after the word before it.
PRIOR = 20
# Chance of a word that is spelled, where the word before it says nothing.
SPELLED = 0.05
# Text that is looked up at a time.
PIECE_BYTES = 4 << 20
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def grams(block: TextBlock) -> np.ndarray:
    """The run of three bytes that ends at each byte, as one number; zeros stand before a text."""
    before = np.zeros((2, len(block.data)), np.uint32)
    begins = block.starts[:-1][np.diff(block.starts) > 0]
    before[0, 1:] = block.data[:-1]
    before[0, begins] = 0
    before[1, 1:] = before[0, :-1]
    before[1, begins] = 0
    return before[1] << np.uint32(16) | before[0] << np.uint32(8) | block.data


def with_copies(docs: DataFrame) -> DataFrame:
    """doc_id, lang, digest, text and copies, the number of rows with that text. Only texts that may have copies are shuffled."""
    text, lang = F.col("text").cast("string"), F.col("lang").cast("string")
    texts = docs.select("doc_id", lang.alias("lang"), F.xxhash64(text).alias("digest"), text.alias("text"))
    repeated = stored(texts.groupBy("digest").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1"), "repeated-texts")
    texts = marked(texts, "digest", repeated.select("digest"))
    single = texts.where("not may_match").withColumn("copies", F.lit(1).cast("long"))
    several = texts.where("may_match").join(repeated, "digest", "left").withColumn("copies", F.coalesce("copies", F.lit(1)))
    return single.unionByName(several).drop("may_match")


def count_grams(texts: DataFrame) -> DataFrame:
    """How often each run of three bytes occurs in all different texts: gram, n."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in slices(batch, "text", 2 << 20):
                gram, n = np.unique(grams(block), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(gram.astype(np.int32)), pa.array(n.astype(np.int64))], ["gram", "n"])

    different = texts.where("copies = 1").unionByName(texts.where("copies > 1").dropDuplicates(["digest"])).select("text")
    return different.mapInArrow(counted, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def discounts(counts: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discount for counts 0, 1, 2 and 3 or more."""
    n = np.bincount(np.minimum(counts, 5), minlength=5).astype(float)
    if not n[1:5].all():  # too few rare n-grams to estimate from
        return np.array([0.0, 0.5, 0.75, 0.9])
    y = n[1] / (n[1] + 2 * n[2])
    return np.clip([0.0, 1 - 2 * y * n[2] / n[1], 2 - 3 * y * n[3] / n[2], 3 - 4 * y * n[4] / n[3]], 0.0, [0.0, 1.0, 2.0, 3.0])


class GramModel:
    """Log probability of a byte after the two before it."""

    def __init__(self, gram: np.ndarray, n: np.ndarray):
        order = np.argsort(gram)
        self.keys, counts = gram[order].astype(np.int64), n[order]
        self.pairs, seen_before = np.unique(self.keys & 0xFFFF, return_counts=True)
        last, pair_kinds = np.unique(self.pairs & 0xFF, return_counts=True)
        single = np.zeros(256)
        single[last] = pair_kinds
        d = discounts(pair_kinds)[1:].max(initial=0.5)
        single = (np.maximum(single - d, 0) + d * len(last) / 256) / max(single.sum(), 1)
        self.single = np.log(np.maximum(single, 1e-12))
        self.pair_context, self.pair_rest, pair_share = self._level(self.pairs, seen_before)
        self.pair_logs = np.log(pair_share + self._rest(self.pair_context, self.pair_rest, self.pairs >> 8) * np.exp(self.single[self.pairs & 0xFF]))
        self.context, self.rest, share = self._level(self.keys, counts)
        self.logs = np.log(share + self._rest(self.context, self.rest, self.keys >> 8) * np.exp(self._pair(self.keys & 0xFFFF))).astype(np.float32)

    @staticmethod
    def _level(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Contexts, the weight each leaves to the shorter n-gram, and each n-gram's discounted share."""
        context, at = np.unique(keys >> 8, return_inverse=True)
        total = np.bincount(at, counts, len(context))
        taken = discounts(counts)[np.minimum(counts, 3)]
        return context, np.bincount(at, taken, len(context)) / total, np.maximum(counts - taken, 0) / total[at]

    @staticmethod
    def _rest(contexts: np.ndarray, rests: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(contexts, wanted), len(contexts) - 1)
        return np.where(contexts[at] == wanted, rests[at], 1.0)

    def _pair(self, pair: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        shorter = np.log(self._rest(self.pair_context, self.pair_rest, pair >> 8)) + self.single[pair & 0xFF]
        return np.where(self.pairs[at] == pair, self.pair_logs[at], shorter)

    def score(self, gram: np.ndarray) -> np.ndarray:
        """Log probability of the last byte of each run of three."""
        if not len(self.keys):
            return np.full(len(gram), -np.log(256))
        at = np.minimum(np.searchsorted(self.keys, gram), len(self.keys) - 1)
        out = self.logs[at]
        new = np.flatnonzero(self.keys[at] != gram)
        if len(new):
            unseen = gram[new].astype(np.int64)
            out[new] = np.log(self._rest(self.context, self.rest, unseen >> 8)) + self._pair(unseen & 0xFFFF)
        return out


def fit_spelling(texts: DataFrame) -> GramModel:
    """The model of all different texts. Its table has at most 2^24 rows, which bounds what the driver reads."""
    table = count_grams(texts).toArrow()
    return GramModel(table["gram"].to_numpy(), table["n"].to_numpy())


def text_counts(block: TextBlock) -> dict[str, np.ndarray]:
    """The counts of COUNTS for each text."""
    first, last, n_words = block.words()
    rows = np.concatenate([[0], np.cumsum(n_words)])
    points = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    line_end = block.data == 10
    line_first = np.union1d(block.starts[:-1], np.flatnonzero(line_end) + 1)
    has_word = np.searchsorted(first, np.append(line_first[1:], len(block.data))) > np.searchsorted(first, line_first)
    line_first = line_first[: len(has_word)][has_word]
    stops = np.union1d(block.starts[1:], np.flatnonzero(line_end))
    line_last = stops[np.searchsorted(stops, line_first, side="right")] if len(line_first) else line_first
    line_row = np.searchsorted(block.starts, line_first, side="right") - 1
    lines = mix(span_hashes(block.data, line_first, line_last) ^ mix(line_row.astype(np.uint64) * BASE))
    _, kept = np.unique(lines, return_index=True)
    return {
        "n_words": n_words,
        "word_chars": row_sums(points[last] - points[first], rows),
        "n_symbols": row_sums(SYMBOLS[block.data], block.starts),
        "n_dup_lines": np.bincount(line_row, minlength=len(block)) - np.bincount(line_row[kept], minlength=len(block)),
        "n_repeat_words": row_sums(in_repeated_window(span_hashes(block.data, first, last), rows), rows),
    }


def in_repeated_window(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Is each word in a window of REPEAT_WINDOW words that its text holds twice or more?"""
    covered = np.zeros(len(words) + 1, np.int64)
    windows = window_hashes(words, REPEAT_WINDOW)
    at = np.arange(len(windows))
    row = np.searchsorted(rows, at, side="right") - 1
    whole = at + REPEAT_WINDOW <= rows[np.minimum(row + 1, len(rows) - 1)]
    at = at[whole]
    _, group, n = np.unique(mix(windows[whole] ^ mix(row[whole].astype(np.uint64) * BASE)), return_inverse=True, return_counts=True)
    at = at[n[group] > 1]
    covered[at] += 1
    covered[at + REPEAT_WINDOW] -= 1
    return np.cumsum(covered)[:-1] > 0


def text_pieces(texts: DataFrame) -> RDD:
    """The rows as Arrow batches of about PIECE_BYTES of text."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _ in slices(batch, "text", PIECE_BYTES):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rows.schema) as out:
                    out.write_batch(rows)
                yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["piece"])

    rows = texts.withColumn("lang_key", F.xxhash64("lang"))
    return rows.mapInArrow(pack, "piece binary").rdd


def opened(row: Row) -> pa.RecordBatch:
    return pa.ipc.open_stream(pa.py_buffer(row.piece)).read_next_batch()


class Words:
    """The words of a piece, hashed together with their language, and their pairs with the word before."""

    def __init__(self, rows: pa.RecordBatch):
        hashes, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, block in slices(rows, "text"):
            first, last, n_words = block.words()
            hashes.append(span_hashes(block.data, first, last))
            sizes.append(n_words)
        n_words = np.concatenate(sizes)
        self.starts = np.concatenate([[0], np.cumsum(n_words)])
        self.row = np.repeat(np.arange(len(n_words)), n_words)
        self.first = self.starts[:-1][n_words > 0]
        self.languages = mix(rows["lang_key"].to_numpy().view(np.uint64) + BASE)
        self.word = mix(np.concatenate(hashes) ^ self.languages[self.row])
        self.begin = mix(self.languages)  # stands before each text
        self.share = 1 / rows["copies"].to_numpy()[self.row]  # of the different text that a row stands for

    def before(self, word: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """What belongs to the word before each, from values for the words and for the beginnings of texts."""
        out = np.concatenate([word[:1], word[:-1]])
        out[self.first] = begin[self.row[self.first]]
        return out

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The different pairs, and which of them ends at each word."""
        return np.unique(mix(self.before(self.word, self.begin) * BASE + self.word), return_inverse=True)

    @cached_property
    def names(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The different words and languages, and which of them is each word, the one before it and its language."""
        keys, at = np.unique(np.concatenate([self.word, self.begin, self.languages]), return_inverse=True)
        word, begin, language = np.split(at, [len(self.word), len(self.word) + len(self.begin)])
        return keys, word, self.before(word, begin), language[self.row]

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Words, beginnings of texts and languages with the places that they have, then pairs with theirs."""
        (pairs, pair), (names, word, before, language) = self.pairs, self.names
        places = sum(np.bincount(at, share, len(names)) for at, share in ((word, self.share), (language, self.share), (before[self.first], self.share[self.first])))
        keys = np.concatenate([names >> np.uint64(1), pairs >> np.uint64(1) | np.uint64(1 << 63)])
        return keys, np.concatenate([places, np.bincount(pair, self.share, len(pairs))])[None]

    def log_probabilities(self, counts: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        """Of each word after the one before it, by all texts but its own; ``spelled`` holds those by letters.

        The end of a text counts as what follows its last word.
        """
        (pairs, pair), (names, word, before, language) = self.pairs, self.names
        places = counts[0].astype(np.float64)

        def own(of: np.ndarray, kinds: int) -> np.ndarray:
            at = np.unique(self.row * kinds + of, return_inverse=True)[1]
            return np.bincount(at)[at]

        own_word = own(word, len(names))
        own_before = self.before(own_word, np.ones(len(self.begin), np.int64))
        total = places[language] - np.diff(self.starts)[self.row]
        with np.errstate(divide="ignore", invalid="ignore"):
            known = np.log((1 - SPELLED) * (places[word] - own_word) / total)
            single = np.where(total > 0, np.logaddexp(known, np.log(SPELLED) + spelled), spelled)
            both = np.logaddexp(np.log(places[len(names) + pair] - own(pair, len(pairs))), np.log(PRIOR) + single)
        return both - np.log(places[before] - own_before + PRIOR)


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, lang, digest, n_bytes, the counts of COUNTS and two log perplexities of each document.

    log_perplexity is that of its words and letter_perplexity that of their letters alone; both are null without words.
    """
    texts = with_copies(docs)
    spelling = docs.sparkSession.sparkContext.broadcast(fit_spelling(texts))
    counted = with_key_sums(text_pieces(texts), 1, lambda piece: Words(opened(piece)).counts())

    def measured(item: tuple) -> Iterator[tuple]:
        rows, counts, found, spelled = opened(item[0]), item[1], [], [np.zeros(0)]
        for _, block in slices(rows, "text"):
            found.append([np.diff(block.starts), *text_counts(block).values()])
            letters = np.concatenate([[0.0], np.cumsum(spelling.value.score(grams(block)), dtype=np.float64)])
            first, last, n_words = block.words()
            begins = np.concatenate([[0], last[:-1]])[: len(last)]  # white space belongs to the word after it
            texts = (np.cumsum(n_words) - n_words)[n_words > 0]
            begins[texts] = block.starts[:-1][n_words > 0]
            spelled.append(letters[last] - letters[begins])
        words = Words(rows)
        n_bytes, *numbers = (np.concatenate(c) for c in zip(*found))
        letters = np.concatenate(spelled)
        logs = [-row_sums(v, words.starts) / np.maximum(n_bytes, 1) for v in (words.log_probabilities(counts, letters), letters)]
        surprise = [[s if n else None for s, n in zip(v.tolist(), np.diff(words.starts))] for v in logs]
        yield from zip(*(rows[c].to_pylist() for c in ("doc_id", "lang", "digest")), *(c.tolist() for c in (n_bytes, *numbers)), *surprise)

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, lang string, digest long, n_bytes long, {', '.join(f'{c} long' for c in COUNTS)}, log_perplexity double, letter_perplexity double"
    return docs.sparkSession.createDataFrame(counted.flatMap(measured), schema, verifySchema=False)


def median(value: Column) -> Column:
    """The middle value, or halfway between the two middle ones."""
    return (F.percentile_approx(value, 0.5, 10_000) - F.percentile_approx(-value, 0.5, 10_000)) / 2


def bands(sound: DataFrame, measure: str) -> DataFrame:
    """band_lang, middle and spread: the median of a measure over each language's different texts and their median deviation."""
    texts = sound.groupBy("lang", "digest").agg(F.min(measure).alias("value"))
    middle = texts.groupBy(F.col("lang").alias("band_lang")).agg(median(F.col("value")).alias("middle"))
    away = texts.join(middle, F.col("lang").eqNullSafe(F.col("band_lang"))).select("band_lang", "middle", F.abs(F.col("value") - F.col("middle")).alias("away"))
    own = away.groupBy("band_lang", "middle").agg(median(F.col("away")).alias("own"), F.count(F.lit(1)).alias("n_texts"))
    both = own.crossJoin(F.broadcast(away.agg(median(F.col("away")).alias("overall"))))
    least = F.when((F.col("n_texts") < ENOUGH_TEXTS) | (F.col("own") == 0), F.col("overall"))
    return both.select("band_lang", "middle", F.greatest("own", least, F.lit(LEAST_SPREAD)).alias("spread"))


def judge(docs: DataFrame, band: tuple[float, float] = BAND) -> DataFrame:
    """One row per document: its counts, log perplexities, base_failed and kept."""
    found = stored(measure(docs), "quality")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    found = found.withColumn("base_failed", failed)
    sound, judged = found.where(~F.col("base_failed")), found
    for measured in ("letter_perplexity", "log_perplexity"):
        limits = bands(sound, measured).select("band_lang", F.col("middle").alias(f"median_{measured}"), F.col("spread").alias(f"spread_{measured}"))
        judged = judged.join(limits, F.col("lang").eqNullSafe(F.col("band_lang")), "left").drop("band_lang")

    def away(measured: str) -> Column:
        """Median deviations from the median, less for short texts."""
        return (F.col(measured) - F.col(f"median_{measured}")) / F.col(f"spread_{measured}") * F.col("n_bytes") / (F.col("n_bytes") + EVIDENCE)

    fits = (away("letter_perplexity") >= -band[0]) & (away("log_perplexity") <= band[1])
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(fits, F.lit(False))).drop("digest")


def keep_sound(docs: DataFrame, band: tuple[float, float] = BAND) -> DataFrame:
    """The documents that pass, with all their columns."""
    return without_ids(docs, "doc_id", stored(judge(docs, band).where(~F.col("kept")).select("doc_id"), "gone"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the quality rules keep, with the counts they rest on."""
    return judge(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", *COUNTS, "base_failed", "kept", "lang", "log_perplexity", "median_log_perplexity", F.col("spread_log_perplexity").alias("median_deviation"))
