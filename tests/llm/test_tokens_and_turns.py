"""Token counts, fill-in-middle and turn repair against plain versions, on made-up rows."""

from __future__ import annotations

import hashlib
import os
import random

import pyarrow as pa
import pytest

from cultivar.llm import fill_in_middle, token_counts, turn_repair
from cultivar.llm.textblock import TextBlock


@pytest.fixture(scope="module")
def byte_model():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return token_counts.ByteModel(token_counts.model_path())


def library_counts(texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(token_counts.model_path())
    return [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def mixed_texts(seed, n, longest):
    parts = ["'", " ", "  ", "\n", "\t", "s", "re", "ve", "'ll", "d", "1", "²", "!", "<|endoftext|>", "<|", "é", "世", "　", "\xa0", "́", "😀", "aaa", "\r\n"]
    draw = random.Random(seed)
    return ["".join(draw.choice(parts) for _ in range(draw.randint(0, longest))) for _ in range(n)]


@pytest.mark.parametrize("stretch", [200, 1 << 20])
def test_token_counts_equal_the_library(byte_model, stretch):
    texts = [None, "", " ", "'s", "''s", "a 's", "a\n's", "'re'll", "a \n b  ", "word " * 3000, "a" * 10_000, *mixed_texts(1, 3000, 40), *mixed_texts(2, 20, 2000)]
    got = token_counts.count_tokens(TextBlock.of(pa.array(texts, pa.string())), byte_model, token_counts.KnownSizes(byte_model.special), stretch)
    assert got.tolist() == library_counts(texts)


def test_token_counts_without_spaces(byte_model):
    draw = random.Random(3)
    texts = ["".join(chr(draw.randint(*span)) for _ in range(2000)) for span in ((0x4E00, 0x9FFF), (0x3041, 0x30FF), (0xE01, 0xE3A), (97, 122))]
    got = token_counts.count_tokens(TextBlock.of(pa.array(texts)), byte_model, token_counts.KnownSizes(byte_model.special))
    assert got.tolist() == library_counts(texts)


def test_count_document_tokens(spark, byte_model):
    rows = [(1, "two words", 7), (1, "two words", 7), (None, "x", 7), (2, None, 7), (3, "é " * 600, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    found = token_counts.count_document_tokens(docs, token_counts.model_path())
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens, r.over_limit) for r in found.collect()) == [(0, 1, 1, False), (1, 9, 2, False), (1, 9, 2, False), (2, 0, 0, False), (3, 1800, *library_counts(["é " * 600]), True)]
    assert token_counts.count_document_tokens(docs.limit(0), token_counts.model_path()).count() == 0


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def rearranged(doc_id, text):
    """The plain version: (facts with digests, output)."""
    text = text or ""
    digest = sha(f"1:{'null' if doc_id is None else doc_id}")
    h1, h2, h3, h4 = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return (doc_id, len(text), "plain", None, None, sha(text), sha(text)), (doc_id, "plain", text)
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    form = "spm" if h4 % 100 < 20 else "psm"
    output = f"<P>{prefix}<S>{suffix}<M>{middle}" if form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}"
    return (doc_id, len(text), form, a, b - a, sha(output), sha(text)), (doc_id, form, output)


@pytest.mark.parametrize("piece_chars", [1, 7, 1 << 16])
def test_fill_in_middle(spark, piece_chars):
    rows = [(1, "aé😀b" * 9), (1, "aé😀b" * 9), (1, "other"), (None, "x<Py"), (None, None), (2, ""), (3, "<P>x")]
    rows += [(i, "héllo wörld <S " * (i % 7)) for i in range(5, 60)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, form string")
    pieces = fill_in_middle.output_pieces(docs, piece_chars)
    as_text = lambda found: sorted(map(str, found))
    assert as_text(map(tuple, fill_in_middle.check_restoration(pieces).collect())) == as_text(rearranged(*r)[0] for r in rows)
    assert as_text(map(tuple, fill_in_middle.output_texts(pieces).collect())) == as_text(rearranged(*r)[1] for r in rows)


def test_fill_in_middle_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle.check_restoration(fill_in_middle.output_pieces(docs)).count() == 0


def cheapest_repair(turns):
    """The least (cost, letters, repaired turns) over all edits, for turns (role, text) in order."""
    seen, faults = set(), []
    for role, text in turns:
        said = text.strip(turn_repair.BLANKS)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    may_follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}
    best = {"": (0, "", ()), "s": (4, "II", (("user", ""), ("assistant", ""))), "u": (2, "I", (("assistant", ""),)), "a": (0, "", ())}
    for (role, text), fault in zip(reversed(turns), reversed(faults)):
        before = {}
        for last in may_follow:
            options = [(3, "D", (), last)]
            if fault not in ("blank", "duplicate"):
                broken = int(fault == "truncated")
                if role and role[0] in may_follow[last]:
                    options.append((broken, "K", ((role, text),), role[0]))
                options += [(2 + broken, "R", ((names[k], text),), k) for k in names if k in may_follow[last]]
            before[last] = min((cost + best[k][0], letter + best[k][1], out + best[k][2]) for cost, letter, out, k in options)
        for _ in range(4):
            for last in before:
                options = [(2 + before[k][0], "I" + before[k][1], ((names[k], ""), *before[k][2])) for k in names if k in may_follow[last]]
                before[last] = min(before[last], *options)
        best = before
    return [faults.count(f) for f in ("blank", "duplicate", "truncated")], best[""]


@pytest.mark.parametrize("block", [1, 4])
def test_repair_is_the_cheapest(spark, block):
    draw = random.Random(block)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", "", None], ["Hi.", "x", " ", "", "No!", "a?", "b.", "d.\n", None]
    rows = [(c, draw.choice([None, *range(12)]), draw.choice(roles), draw.choice(texts)) for c in range(400) for _ in range(draw.randint(1, 14))]
    rows += [(None, 1, "user", "x."), (None, 2, "assistant", "x.")] + [(-1, i, "user", f"{i}.") for i in range(2000)]
    conversations = {}
    for conversation, turn, role, text in rows:
        conversations.setdefault(conversation, []).append((turn is not None, turn or 0, role or "", text or ""))
    edited = turn_repair.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), block)
    found = {r.conv_id: r for r in turn_repair.summaries(edited).collect()}
    assert len(found) == len(conversations)
    for conversation, turns in conversations.items():
        turns = sorted(turns)
        numbers = {number for known, number, *_ in turns if known}
        faults, (cost, letters, repaired) = cheapest_repair([t[2:] for t in turns])
        r = found[conversation]
        assert [r.blank, r.duplicate, r.truncated] == faults and (r.cost, r.audit) == (cost, letters)
        assert r.repaired_sha256 == sha("\n".join(f"{role}:{text}" for role, text in repaired))
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r.illegal == sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))


def test_repair_of_nothing(spark):
    rows = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turn_repair.summaries(turn_repair.repair(rows)).count() == 0
