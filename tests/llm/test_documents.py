"""Document operators against plain Python versions, on made-up and odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cultivar.llm import exact_dedup, near_duplicates, piece_encoding, quality_rules, repeated_passages, source_mixing
from cultivar.llm.key_sums import with_key_sums

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies with small edits, repeated passages, odd characters; size clashes with a column of the mix."""
    draw = random.Random(5)
    bases = [[draw.choice("abcdefghijklmnop") + str(draw.randint(0, 99)) for _ in range(draw.choice([3, 6, 20, 100, 300]))] for _ in range(30)]
    rows = []
    for i in range(600):
        words = list(draw.choice(bases))
        for _ in range(draw.choice([0, 0, 1, 2, 4, 8]) * len(words) // 150):
            words[draw.randrange(len(words))] = str(draw.random())
        text = draw.choice([" ", "  ", "\n"]).join(words)
        rows.append((i, text.upper() if i % 7 == 0 else text, draw.choice(["en", "de", None]), draw.choice(["b", "a", "é", None]), "x"))
    odd = [None, "", " \n\t", "é" * 400, "\0" * 300, "ab" * 300, "😀 ▁ <s> \\", "one", " ".join(["same words again and again in this line"] * 40)]
    rows += [(1000 + i, text, "en", "a", None) for i, text in enumerate(odd)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def test_exact_repeats(docs, empty):
    digest = {i: hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t).encode()).digest() for i, t in texts(docs).items()}
    groups = defaultdict(list)
    for i, d in digest.items():
        groups[d].append(i)
    for r in exact_dedup.find_repeats(docs).collect():
        same = groups[digest[r.doc_id]]
        assert (bytes(r.digest), r.keep_id, r.group_size, r.kept) == (digest[r.doc_id], min(same), len(same), r.doc_id == min(same))
    assert {r.doc_id for r in exact_dedup.drop_repeats(docs).collect()} == {min(g) for g in groups.values()}
    assert exact_dedup.find_repeats(empty).count() == 0


def test_repeats_of_an_earlier_delivery(docs):
    old, new = docs.where("doc_id < 300"), docs.where("doc_id >= 300")
    digests = old.select("doc_id", exact_dedup.text_digest(old.text).alias("digest"))
    found = exact_dedup.find_repeats(new, exact_dedup.digest_groups(digests)).collect()
    whole = {r.doc_id: r.keep_id for r in exact_dedup.find_repeats(docs).collect()}
    assert len(found) == new.count() and all(r.keep_id == whole[r.doc_id] for r in found)


def test_quality_counts(docs, empty):
    def counts(text):
        words = WORD.findall(text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)

    known = texts(docs)
    for r in quality_rules.judge(docs).collect():
        want = counts(known[r.doc_id])
        assert tuple(r[c] for c in quality_rules.COUNTS) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0]) and not (r.kept and r.base_failed)
    assert quality_rules.judge(empty).count() == 0 and quality_rules.keep_sound(docs).columns == docs.columns


def test_perplexity_tells_noise_from_prose(spark):
    draw = random.Random(2)
    words = ["the", "river", "runs", "along", "a", "green", "valley", "and", "people", "walk", "there", "every", "morning"]
    prose = [(i, " ".join(draw.choice(words) for _ in range(400)), "en") for i in range(200)]
    noise = [(1000 + i, " ".join("".join(draw.choice("#QZ%9*XJ&7") for _ in range(6)) for _ in range(400)), "en") for i in range(5)]
    kept = {r.doc_id for r in quality_rules.judge(spark.createDataFrame(prose + noise, "doc_id long, text string, lang string")).where("kept").collect()}
    assert kept == set(range(200))


def test_copies_do_not_decide_what_is_ordinary(spark):
    draw = random.Random(3)
    words = ["the", "river", "runs", "along", "a", "green", "valley", "and", "people", "walk", "there", "every", "morning"]
    prose = [" ".join(draw.choice(words) for _ in range(400)) for _ in range(102)]
    rows = [(i, text, "en") for i, text in enumerate(prose[:100])] + [(1000 + i, prose[0], "en") for i in range(300)]
    rows += [(2000, prose[100], "de"), (2001, prose[101], "de")]  # a language with just two texts
    judged = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5))
    assert {r.doc_id for r in judged.where("not kept").collect()} == set()


def test_perplexity_tells_word_order(spark):
    """Made-up texts in which each word has three successors. All words begin and end alike, so only pairs of words show their order."""
    draw = random.Random(4)
    words = [f"o{a}{b}o" for a in "bdfgk" for b in "aeiu"]
    follows = {w: draw.sample(words, 3) for w in words}

    def text():
        out = [draw.choice(words)]
        while len(out) < 500:
            out.append(draw.choice(follows[out[-1]]))
        return out

    rows = [(i, " ".join(text()), "en") for i in range(200)]
    rows += [(1000 + i, " ".join(draw.sample(t, len(t))), "en") for i, t in enumerate(text() for _ in range(5))]
    judged = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5))
    assert {r.doc_id for r in judged.where("not kept").collect()} == set(range(1000, 1005))


def test_word_probabilities_are_those_of_all_other_texts(spark):
    """Against a plain version; the third text stands there twice and counts once."""
    import math

    import numpy as np

    known = ["a b a c", "b a c a b", "a c b d", "a c b d", "", "c a b a"]
    rows = spark.createDataFrame(list(enumerate(known)), "doc_id long, text string").withColumn("lang", F.lit("en"))
    pieces = quality_rules.text_pieces(quality_rules.with_copies(rows.repartition(3, "doc_id").cache()))
    look = lambda piece: quality_rules.Words(quality_rules.opened(piece))
    found = with_key_sums(pieces, 1, lambda piece: look(piece).counts()).collect()
    seen = {}
    for piece, counts in found:
        words = look(piece)
        logs = words.log_probabilities(counts, np.full(len(words.word), math.log(0.01)))
        for i, doc in enumerate(quality_rules.opened(piece)["doc_id"].to_pylist()):
            seen[doc] = np.exp(logs[words.starts[i] : words.starts[i + 1]])
    assert sorted(seen) == list(range(6))
    for doc, text in enumerate(known):
        others = [t.split() for t in set(known) - {text}]
        pairs = Counter(p for t in others for p in zip(["^", *t], t))
        words = Counter(w for t in others for w in t)
        places = words + Counter({"^": sum(map(bool, others))})
        for (a, b), p in zip(zip(["^", *text.split()], text.split()), seen[doc]):
            single = 0.95 * words[b] / sum(words.values()) + 0.05 * 0.01
            want = (pairs[a, b] + quality_rules.PRIOR * single) / (places[a] + quality_rules.PRIOR)
            assert p == pytest.approx(want)


def test_model_probabilities_sum_to_one():
    import numpy as np

    draw = np.random.default_rng(1)
    gram, n = np.unique(draw.integers(97, 101, (5000, 3)) @ np.array([65536, 256, 1]), return_counts=True)
    model = quality_rules.GramModel(gram, n)
    for before in (97 << 16 | 98 << 8, 97 << 16 | 5 << 8, 7 << 16 | 8 << 8):
        assert np.exp(model.score(before + np.arange(256)).astype(float)).sum() == pytest.approx(1, abs=1e-4)


def test_repeated_passages(docs, empty):
    seen, want = set(), {}
    for i, text in sorted(texts(docs).items()):
        data = text.encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 99):
            if data[s : s + 100] in seen:
                gone[s : s + 100] = b"\1" * 100
            seen.add(data[s : s + 100])
        want[i] = len(data), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(data, gone) if not g)
    found = repeated_passages.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == want
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_a_common_phrase_is_dealt_to_many_buckets(spark):
    """Made-up texts with one phrase in different surroundings: few of its runs meet in a task."""
    draw = random.Random(9)
    noise = lambda n: "".join(draw.choice("abcdefghij ") for _ in range(n))
    phrase = noise(60)
    rows = spark.createDataFrame([(i, noise(200) + phrase + noise(200)) for i in range(300)], "doc long, text string")
    marked = repeated_passages.compare_runs(repeated_passages.list_runs(rows))
    assert marked.where("open").groupBy("bucket").count().agg(F.max("count")).first()[0] > 250
    parts = repeated_passages.read_open_runs(rows, marked)
    assert parts.groupBy("bucket").count().agg(F.max("count")).first()[0] < 30


def test_near_duplicates(docs, empty):
    sets, parent = {}, {}
    for i, text in texts(docs).items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i], parent[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))}, i

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    found = near_duplicates.group_near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), root(i)) for i, s in sets.items()}
    assert {r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()} == {root(i) for i in sets}
    assert near_duplicates.group_near_duplicates(empty).count() == 0


def test_pages_with_one_template_are_no_candidates(spark):
    """Made-up pages share 60% of their text: less alike than a link needs, and not even compared."""
    draw = random.Random(8)
    words = lambda n: [f"w{draw.randint(0, 9999)}" for _ in range(n)]
    template, article = words(250), words(400)
    pages = [(i, " ".join(template + words(160))) for i in range(400)]
    copies = [(1000 + i, " ".join(article[:i] + ["changed"] + article[i + 1 :])) for i in range(100)]
    rows = spark.createDataFrame(pages + copies, "doc long, text string")
    edges = near_duplicates.candidate_edges(near_duplicates.sign(rows, near_duplicates.popularity(rows))).collect()
    assert sum(e.b < 1000 for e in edges) < 40 and len({e.a for e in edges if e.b >= 1000}) == 99
    found = near_duplicates.group_near_duplicates(rows.withColumnRenamed("doc", "doc_id")).collect()
    assert {r.doc_id for r in found if r.component_id == r.doc_id} == {*range(400), 1000}


def test_large_groups_are_compared_in_parts(docs, monkeypatch):
    want = {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(docs).collect()}
    whole = near_duplicates.compare_groups

    def small_groups(texts, groups):
        size = texts.join(groups, texts.doc == groups.node).groupBy("component").agg(F.sum(F.octet_length("text")).alias("size"))
        assert size.where("size > 5000").count() == 0
        return whole(texts, groups)

    monkeypatch.setattr(near_duplicates, "compare_groups", small_groups)
    monkeypatch.setattr(near_duplicates, "GROUP_BYTES", 5000, raising=False)
    monkeypatch.setattr(near_duplicates, "ROUND_DOCS", 60, raising=False)
    assert {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(docs).collect()} == want


def test_source_targets(spark, docs, empty):
    found = {r.source: r for r in source_mixing.source_targets(spark.createDataFrame([("a", 10), ("b", 100), ("c", 1000), (None, 0)], "source string, size long")).collect()}
    # a and b stop at three times their size; c takes what they leave.
    assert [found[s].target for s in ("a", "b", "c", None)] == pytest.approx([30, 300, 780, 0])
    plan = source_mixing.repetition_plan(docs).collect()
    assert sum({r.document.source: r.target for r in plan}.values()) == pytest.approx(sum(r.size for r in plan))
    assert all(r.size == len(WORD.findall(r.document.text or "")) and 0 <= r.copies <= 3 for r in plan)
    mixed = Counter(r.doc_id for r in source_mixing.mix_sources(docs).collect())
    assert mixed == Counter({r.document.doc_id: r.copies for r in plan if r.copies})
    assert source_mixing.mix_sources(empty).count() == 0


def test_small_sources_come_near_their_targets(spark):
    """Made-up sources of few documents with sizes from 1 to 2000 words."""
    draw = random.Random(4)
    rows = [(i, "w " * int(2000 ** draw.random()), f"s{i % 7}") for i in range(7 * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in range(2):
        sources = defaultdict(list)
        for r in source_mixing.repetition_plan(docs, seed=seed).collect():
            sources[r.document.source].append(r)
        for plan in sources.values():
            rate = plan[0].target / plan[0].source_size
            assert abs(sum(r.size * r.copies for r in plan) - plan[0].target) <= 1.25 * max(r.size for r in plan)
            assert abs(sum(r.copies for r in plan) - rate * len(plan)) < 1 + 1e-6


def test_piece_ids_without_spaces():
    """Made-up texts in scripts written without spaces, and very long words."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    import pyarrow as pa
    import sentencepiece

    from cultivar.llm.textblock import TextBlock

    draw = random.Random(6)
    spans = [(0x4E00, 0x9FFF), (0x4E00, 0x4E60), (0x3041, 0x30FF), (0xE01, 0xE3A)]
    known = ["".join(chr(draw.randint(*span)) for _ in range(1000)) for span in spans for _ in range(20)]
    known += [" ".join(draw.choice(["中文", "日本語の", "", "http://a.example/long/path?x=1", "😀", "กขค", "-" * 30]) for _ in range(60)) for _ in range(50)] + ["ab" * 500]
    path = piece_encoding.model_path()
    (ids, counts), = piece_encoding.PieceModel(path).encode([TextBlock.of(pa.array(known))], piece_encoding.WordMemory())
    want = sentencepiece.SentencePieceProcessor(model_file=path).encode(known)
    assert counts.tolist() == [len(w) for w in want] and ids.tolist() == sum(want, [])


def test_piece_ids_equal_the_library(docs, empty):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    import sentencepiece

    path = piece_encoding.model_path()
    known = texts(docs)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in piece_encoding.encode_documents(docs, path).collect():
        assert r.token_ids == library.encode(known[r.doc_id]) and r.restored == ("▁" not in known[r.doc_id])
    assert piece_encoding.encode_documents(empty, path).count() == 0
