"""Measures of repetition against a plain version."""

import random
import re
from collections import Counter

from tagpulse.llm import repetition


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside), failed


def coverage(text, n):
    words, seen, inside = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set(), set()
    for i in range(len(words) - n + 1):
        if (w := tuple(words[i : i + n])) in seen:
            inside.update(range(i, i + n))
        seen.add(w)
    return sum(len(words[i]) for i in inside) / max(1, sum(map(len, words)))


def test_measures_equal_a_plain_version(documents, odd_texts):
    draw = random.Random(6)
    texts = odd_texts + ["".join(draw.choice(["a", "bé", "<c>", "d#", "漢"]) + draw.choice([" ", " ", "\n", "\t", "\n\n"]) for _ in range(draw.randrange(150))) for _ in range(200)]
    texts += ["line one\n" * 40, " ".join(map(str, range(400)))]
    rows = {r.doc_id: r for r in repetition.repetition(documents(texts)).collect()}
    for i, text in enumerate(texts, 1):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain(text), text
        assert abs(r.ngram_coverage - max(coverage(text, n) / most for n, most in repetition.NGRAM_LIMITS.items())) < 1e-9
        assert not (r.kept and r.base_failed)
    assert rows[len(texts)].kept and not rows[len(texts) - 1].kept
    assert repetition.repetition(documents([])).count() == 0


def test_a_repeated_passage_alone_rejects_a_text(documents):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words + words[50:50 + n]) for n in (30, 70)]
    rows = repetition.repetition(documents(texts)).orderBy("doc_id").collect()
    assert [(r.base_failed, r.kept) for r in rows] == [(False, True), (False, False)]
