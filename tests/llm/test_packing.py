"""Token ids against the tokenizer itself, an exact round trip, and how full the sequences are."""

import random
import struct
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tagpulse.llm import packing, text


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(packing.default_tokenizer())


def test_ids_of_cut_texts_equal_those_of_whole_texts(tokenizer, odd_texts):
    signs = list("abcXYZ019 '\"!?.,-_\n\t\r\x0b\x0c<|>") + ["'s", "'ll", "é", "e\u0301", "ß", "漢", "\u00a0", "\u0085", "\u3000", "😀", "İ", "Σ", "ǅ", "½", "٣", "\u200d", "<|endoftext|>", "<|", "<|ENDoftext|>"]
    draw = random.Random(5)
    texts = [t for t in odd_texts if t is not None] + ["".join(draw.choices(signs, k=draw.randrange(40))) for _ in range(4000)]
    ids, bounds = packing.WordIds(packing.default_tokenizer())(*text.texts(pa.array(texts)))
    for i, one in enumerate(texts):
        assert ids[bounds[i] : bounds[i + 1]].tolist() == tokenizer.encode(one, add_special_tokens=False).ids, repr(one)


def test_texts_with_more_words_than_a_task_remembers(tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "CACHE_WORDS", 8)
    find = packing.WordIds(packing.default_tokenizer())
    for texts in (["one two"], ["a b c d e f g"], [" ".join(chr(97 + i % 26) * (i // 26 + 1) for i in range(90)), "one"], ["two"]):
        ids, _ = find(*text.texts(pa.array(texts)))
        assert ids.tolist() == [i for t in texts for i in tokenizer.encode(t, add_special_tokens=False).ids]


def test_packed_pieces_give_back_every_document(documents, tokenizer, odd_texts):
    draw = random.Random(3)
    texts = odd_texts + [" ".join(draw.choices(["red", "green", "blue!", "don't"], k=draw.choice([3, 40, 700, 1500, 2047, 2048, 5000]))) for _ in range(60)]
    rows = packing.layout(documents(texts)).collect()
    of, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        of[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(of) == set(range(1, len(texts) + 1))
    for doc_id, found in of.items():
        ids = [*tokenizer.encode(texts[doc_id - 1] or "", add_special_tokens=False).ids, 0]
        found.sort(key=lambda r: r.piece)
        assert [r.piece for r in found] == list(range(-(-len(ids) // 2048)))
        for r in found:
            part = ids[2048 * r.piece : 2048 * (r.piece + 1)]
            assert (r.start, r.length) == (2048 * r.piece, len(part))
            assert r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(part)}I", *part))
    for found in sequences.values():
        end = 0
        for r in sorted(found, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 2048
    alone = sum(r.length > 1024 for r in rows)
    assert len(sequences) <= max(alone, 1.02 * sum(r.length for r in rows) / 2048) + 1


def test_sum_of_squares_places_each_piece_where_it_grows_least():
    lengths = np.array(random.Random(1).choices(range(1, 20), k=80))
    sequence, offset, used = packing.place(lengths, 20)
    gaps = np.zeros(21, int)
    left = {}
    for i in np.argsort(-lengths, kind="stable"):
        size, mine = lengths[i], left.get(sequence[i], 20)

        def total(gap):
            after = gaps.copy()
            after[gap] -= gap < 20
            after[gap - size] += gap > size
            return (after**2).sum()

        options = [g for g in range(size, 20) if gaps[g]] + [20]
        assert offset[i] == 20 - mine
        assert total(mine) == min(map(total, options))
        gaps[mine] -= mine < 20
        gaps[mine - size] += mine > size
        left[sequence[i]] = mine - size
    assert used.tolist() == [20 - left[k] for k in range(len(used))]


def test_many_groups_lose_nothing_and_an_empty_table_gives_no_rows(spark, documents):
    parts = spark.range(3000).selectExpr("id", "id % 700 + 1 as length")
    rows = packing.pack(parts, 1000, group_pieces=100).collect()
    assert sorted(r.id for r in rows) == list(range(3000))
    assert len({(r.sequence_id, r.offset) for r in rows}) == 3000
    assert len({r.sequence_id for r in rows}) <= 1.03 * sum(r.length for r in rows) / 1000
    assert packing.layout(documents([])).count() == 0


def test_equal_rows_fill_several_groups(spark, monkeypatch):
    parts = spark.range(6000).selectExpr("cast(null as long) as id", "3L as length")
    rows = packing.pack(parts, 100, group_pieces=1000).collect()
    assert len(rows) == 6000 == len({(r.sequence_id, r.offset) for r in rows})
    numbers = {}
    for r in rows:
        numbers[r.sequence_id >> 24] = numbers.get(r.sequence_id >> 24, 0) + 1
    assert len(numbers) > 1 and max(numbers.values()) < 2000


def test_sequences_join_their_pieces_in_order(documents):
    packed = packing.pack(packing.pieces(documents(["one two", None, "three"])))
    (row,) = packing.sequences(packed).collect()
    in_order = sorted(packed.collect(), key=lambda r: r.offset)
    assert bytes(row.ids) == b"".join(bytes(r.ids) for r in in_order)
