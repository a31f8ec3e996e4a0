"""Fingerprints against a plain version, and groups against a comparison of all pairs."""

import random
import re

import numpy as np
import xxhash

from tagpulse.llm import simhash
from tagpulse.llm.components import components


def plain(text, shingle=3):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not words:
        return 0
    of = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in of]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def groups(prints):
    """Smallest index reachable over links of at most three bits."""
    least = list(range(len(prints)))
    while True:
        new = [min(least[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
        if new == least:
            return least
        least = new


def test_documents_are_grouped_as_by_comparing_all_pairs(documents, odd_texts):
    draw = random.Random(2)
    words = ["Alpha", "beta", "gamma", "delta", "é", "omega", "x,"]
    texts = list(odd_texts)
    for _ in range(40):
        whole = draw.choices(words, k=draw.randrange(1, 200))
        texts.append(" ".join(whole))
        for _ in range(draw.randrange(4)):
            copy = whole.copy()
            copy[draw.randrange(len(copy))] = "changed"
            texts.append("\n".join(copy))
    rows = simhash.near_duplicates(documents(texts)).collect()
    prints = [plain(t) for t in texts]
    found = {r.doc_id: r for r in rows}
    assert len(rows) == len(texts)
    assert [found[i + 1].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [found[i + 1].component_id for i in range(len(texts))] == [g + 1 for g in groups(prints)]
    kept = simhash.drop_near_duplicates(documents(texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({g + 1 for g in groups(prints)})
    assert kept.columns == documents([]).columns


def test_crowded_balls_link_as_by_comparing_all_pairs(spark):
    draw = random.Random(4)
    prints = {0, (1 << 64) - 1}
    for _ in range(20):
        middle = draw.getrandbits(64)
        for _ in range(30):
            prints.add(middle ^ sum(1 << k for k in draw.sample(range(0, 64, draw.choice([1, 8])), draw.randrange(5))))
    prints = sorted(prints, key=lambda p: np.uint64(p).view(np.int64))
    signed = [int(np.uint64(p).view(np.int64)) for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    found = {r.node: r.component for r in components(simhash.near_pairs(table, 3)).collect()}
    assert [found.get(p, p) for p in signed] == [signed[g] for g in groups(prints)]


def test_empty_tables_and_missing_ids(spark, documents):
    assert simhash.near_duplicates(documents([])).count() == 0
    rows = spark.createDataFrame([(None, "a b c"), (5, "a b c"), (5, "a b c"), (None, None)], "doc_id long, text string")
    assert sorted(map(tuple, simhash.near_duplicates(rows).select("doc_id", "component_id").collect()), key=str) == [(5, 5), (5, 5), (None, 5), (None, None)]
    assert simhash.drop_near_duplicates(rows).where("doc_id is not null").count() == 1


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    one, two, three, four = (" ".join(f"{c}{i}" for i in range(60)) for c in "abcd")
    rows = [(1, one), (7, one), (7, two), (7, three), (7, three), (None, three), (None, four), (None, four), (None, one), (9, two), (8, "e"), (None, "f")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, one), (7, two), (7, three), (None, four), (8, "e"), (None, "f")], key=str)
