"""Passages of a benchmark in documents, against a comparison of every window."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from tagpulse.llm import decontamination, text


def shingles(words):
    words = [w.lower() for w in words]
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def best_share(doc, item):
    size, want, best = len(item), shingles(item), 0.0
    for i in range(max(1, len(doc) - size + 1)):
        window = shingles(doc[i : i + size])
        both = sum((window & want).values())
        best = max(best, both / (sum(window.values()) + sum(want.values()) - both))
    return best


def cut(item, at, n):
    return item[:at] + item[at + n :]


@pytest.fixture(scope="module")
def corpus(spark, documents):
    draw = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    items = [draw.choices(words, k=draw.choice([8, 20, 40, 80])) for _ in range(30)]
    texts = []
    for _ in range(150):
        doc = draw.choices(words, k=draw.randrange(5, 200))
        if draw.random() < 0.7:
            passage = [w.upper() for w in draw.choice(items)]
            for _ in range(draw.randrange(3)):
                passage[draw.randrange(len(passage))] = draw.choice(words)
            at = draw.randrange(len(doc))
            doc[at:at] = passage
        texts.append(doc)
    for item in items:
        texts += [cut(item, len(item) - 4, 4), cut(item, 0, 1), cut(item, len(item) // 2, 1)]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(98, None), (99, " ")], "item_id long, text string")
    return items, texts, benchmark


def test_matches_equal_a_comparison_of_every_window(corpus, documents):
    items, texts, benchmark = corpus
    docs = documents([" ".join(x) for x in texts])
    found = {(r.doc_id, r.item_id): r.similarity for r in decontamination.contaminated(docs, benchmark).collect()}
    want = {(d, i): s for d, doc in enumerate(texts, 1) for i, item in enumerate(items) if (s := best_share(doc, item)) >= 0.8}
    assert len(want) > 40
    assert set(found) == set(want)
    assert found == pytest.approx(want)
    kept = {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()}
    assert kept == set(range(1, len(texts) + 1)) - {d for d, _ in want}


def test_an_item_that_lacks_words_is_found_on_its_own(spark, documents):
    item = [f"w{i}" for i in range(104)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    docs = documents([" ".join(x) for x in (cut(item, 99, 5), cut(item, 50, 3), cut(item, 0, 20), cut(item, 0, 21))])
    found = {r.doc_id: r.similarity for r in decontamination.contaminated(docs, benchmark).collect()}
    assert found == pytest.approx({1: 0.95, 2: 93 / 104, 3: 0.8})
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()] == [4]


def test_no_passage_at_the_wanted_similarity_is_missed():
    """Many items of 50 shingles, of which one changed word leaves just enough, and items that repeat themselves."""
    draw = random.Random(3)
    items = [[f"w{draw.randrange(10**6)}" for _ in range(54)] for _ in range(1500)] + [draw.choices("abc", k=draw.randrange(5, 40)) for _ in range(100)]
    docs = [[*"xyz", *item[:25], "changed", *item[26:], *"xyz"] for item in items[:1500]] + [draw.choices("abc", k=draw.randrange(5, 60)) for _ in range(60)]
    index = decontamination._Index(pa.table({"item": range(len(items)), "text": [" ".join(x) for x in items]}))
    found = {(d, i): share for d, i, share, _ in index.matches(*text.texts(pa.array([" ".join(x) for x in docs])), 0.8)}
    want = {(d, d): best_share(docs[d], items[d]) for d in range(1500)}
    want |= {(d, i): s for d in range(1500, 1560) for i in range(1500, 1600) if (s := best_share(docs[d], items[i])) >= 0.8}
    assert min(want.values()) >= 0.8
    assert found == pytest.approx(want)


def test_odd_rows_and_empty_tables(spark, corpus, documents, odd_texts):
    _, _, benchmark = corpus
    assert decontamination.contaminated(documents(odd_texts), benchmark).count() == 0
    assert decontamination.drop_contaminated(documents(odd_texts), benchmark).count() == len(odd_texts)
    none = benchmark.where("false")
    assert decontamination.contaminated(documents(["a"]), none).count() == 0
    assert decontamination.drop_contaminated(documents(["a"]), none).count() == 1
    short = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    assert decontamination.contaminated(documents(odd_texts), short).count() == 2
