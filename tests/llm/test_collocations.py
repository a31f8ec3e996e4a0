import re
from collections import Counter, defaultdict

import pytest

from tagpulse.llm import collocations as module
from tagpulse.llm.collocations import collocations

COLUMNS = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_hand(rows, longest=3, least=2, part_of=50, top=2000):
    """All counts in dictionaries, with Python's whole numbers."""
    found, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            ws = re.findall(r"[^ \t]+", piece)
            words[lang or "und"] += len(ws)
            for size in range(1, longest + 1):
                found[lang or "und"].update(tuple(ws[i : i + size]) for i in range(len(ws) - size + 1))
    out = []
    for lang, f in found.items():
        chosen = []
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in often.items():
            around = [n for q, n in often.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if any(100 * n >= part_of * a for n in around):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            chosen.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(chosen)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def table(spark, rows):
    return spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, n int, phrase string")


@pytest.fixture(scope="module")
def rows():
    # Made-up sentences of few words, so that phrases repeat; one word is far more common than the rest.
    words = ["the", "new", "york", "times", "a", "Big", "apple", "é", "b.c", "x\ty", "no\x00de"]
    texts = [" ".join(words[(i * i + j * (i % 5 + 1) * (j % 3)) % len(words)] for j in range(i % 23)) for i in range(200)]
    return [(("en", "de", None)[i % 3], t + ("!" if i % 2 else " the end")) for i, t in enumerate(texts)]


def got(df):
    return sorted(tuple(r) for r in df.select(*COLUMNS).collect())


def test_equals_counts_by_hand(spark, rows):
    assert got(collocations(table(spark, rows), least_count=2)) == by_hand(rows)


def test_longer_phrases_small_blocks_and_no_common_words(spark, rows, monkeypatch):
    monkeypatch.setattr(module, "common_words", lambda *a: [])
    found = collocations(table(spark, rows), longest=4, least_count=3, part_of=80, top=7)
    assert got(found) == by_hand(rows, 4, 3, 80, 7)


def test_blocks_are_cut_between_parts_of_sentences(monkeypatch):
    monkeypatch.setattr(module, "BLOCK_BYTES", 5)
    assert list(module._blocks(b"a b c d\ne f\ngh ij kl")) == [b"a b c d", b"e f\ngh ij kl"]


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    big = 3_037_000_501_123
    counts = spark.createDataFrame(
        [("en", "a b", 2, big), ("en", "a", 1, big + 7), ("en", "b", 1, big * 3), ("en", "", 0, big * 9)], "lang string, phrase string, size int, f long"
    )
    monkeypatch.setattr(module, "phrase_counts", lambda *a: counts)
    found = got(collocations(table(spark, [])))
    assert found == [("en", 1, "a b", big, big + 7, big * 3, big * 9, 10**6 * big * big // ((big + 7) * big * 3))]


def test_odd_texts(spark, odd_texts):
    rows = [(None, t) for t in odd_texts * 2]
    assert got(collocations(table(spark, rows), least_count=2)) == by_hand(rows)
    assert collocations(table(spark, [])).count() == 0
    assert collocations(table(spark, [("en", None), ("en", " . ")])).count() == 0
