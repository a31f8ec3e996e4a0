"""Packing documents into sequences of a fixed number of tokens, by sums of squares.

Open sequences are counted by the tokens they still take.  A piece goes where
the sum of the squares of these counts becomes smallest, which keeps gaps of all
sizes at hand and so leaves few unfilled.  Full pieces need no place.

Pieces are dealt into groups of a bounded size, each packed by one task.  The
sequences that a group leaves open are dissolved and their pieces packed again
in fewer, larger-mixed groups, until one group is left.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tagpulse.llm import text
from tagpulse.llm.spark import find_package, map_batches, unused
from tagpulse.session import cut_lineage

CAPACITY = 2048
GROUP_PIECES = 8192
SEPARATOR = 0
#: Words whose ids a task remembers; beyond that it starts anew, with room for all words of the texts at hand.
CACHE_WORDS = 500_000


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordIds:
    """Ids of whole texts, for a tokenizer that drops white space and ignores case.

    Such a tokenizer never joins what white space parts, nor an ASCII letter and
    an ASCII sign other than an apostrophe.  So texts are cut there, and each
    distinct part is put through the tokenizer once.  Only added tokens, such as
    one for the end of a text, reach over these places: texts that hold the name
    of one go through the tokenizer whole.

    A run of ASCII letters is one word to it, so its merges alone give the ids.
    Where they mark the end of a word, many words are merged in one call.
    """

    _sign = ~text.LETTER & (np.arange(256) != ord("'"))
    _ascii = text.LETTER & (np.arange(256) < 0x80)

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content.lower().encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.tokenizer.encode_special_tokens = True  # parts hold no such name, and needn't be searched for one
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.merges = None
        if suffix:
            self.merges = Tokenizer(self.tokenizer.model)
            self.merges.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
            known = self.merges.get_vocab()
            self.last = np.zeros(max(known.values()) + 1, bool)
            self.last[[i for token, i in known.items() if token.endswith(suffix)]] = True
        self._forget()

    def _forget(self, words: int = 0) -> None:
        size = 1 << (2 * max(words, CACHE_WORDS)).bit_length()
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)
        self.keys, self.places = np.zeros(size, np.uint64), np.full(size, -1)

    def _find(self, h: np.ndarray) -> np.ndarray:
        """The place of each hash among the known words, or -1: a table with open addressing."""
        mask = np.uint64(len(self.keys) - 1)
        slot = h & mask
        out = self.places[slot]
        wrong = np.flatnonzero((self.keys[slot] != h) & (out >= 0))
        while len(wrong):
            slot[wrong] = slot[wrong] + np.uint64(1) & mask
            out[wrong] = self.places[slot[wrong]]
            wrong = wrong[(self.keys[slot[wrong]] != h[wrong]) & (out[wrong] >= 0)]
        return out

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each row's begin and end."""
        ids, at = self._by_parts(data, bounds)
        whole = self._with_added_tokens(data, bounds)
        if not whole:
            return ids, at
        rows = np.split(ids, at[1:-1])
        self.tokenizer.encode_special_tokens = False
        for i in whole:
            value = data[bounds[i] : bounds[i + 1]].tobytes().decode("utf-8", "replace")
            rows[i] = np.array(self.tokenizer.encode(value, add_special_tokens=False).ids, np.uint32)
        self.tokenizer.encode_special_tokens = True
        return np.concatenate(rows), np.concatenate(([0], np.cumsum([len(r) for r in rows])))

    def _with_added_tokens(self, data: np.ndarray, bounds: np.ndarray) -> list[int]:
        """The rows that hold the name of an added token, in upper or lower case."""
        low, found = text.LOWER[data].tobytes(), set()
        for name in self.added:
            at = low.find(name)
            while at >= 0:
                row = int(np.searchsorted(bounds, at, "right")) - 1
                found.add(row)
                at = low.find(name, max(at + 1, int(bounds[row + 1]) - len(name) + 1))
        return sorted(found)

    def _by_parts(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(bounds) - 1
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(n + 1, np.int64)
        starts, ends, rows = self._parts(data, bounds)
        h = text.span_hashes(text.LOWER[data], starts, ends)
        place = self._find(h)
        if (place < 0).any():
            new, first = np.unique(h[place < 0], return_index=True)
            if len(self.starts) + len(new) > len(self.keys) // 2:
                self._forget(len(np.unique(h)))
                return self._by_parts(data, bounds)
            first = np.flatnonzero(place < 0)[first]
            whole = data.tobytes()
            words = [whole[a:b].decode("utf-8", "replace") for a, b in zip(starts[first].tolist(), ends[first].tolist())]
            self._learn(new, words)
            place = self._find(h)
        length = self.starts[place + 1] - self.starts[place]
        total = np.concatenate(([0], np.cumsum(length)))
        take = np.arange(total[-1]) + np.repeat(self.starts[place] - total[:-1], length)
        return self.ids[take], total[np.searchsorted(rows, np.arange(n + 1))]

    def _parts(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts, ends, _ = text.runs(text.WORD[data], bounds)
        letter, sign = self._ascii[data], self._sign[data] & text.WORD[data]
        edge = np.flatnonzero((letter[:-1] & sign[1:]) | (sign[:-1] & letter[1:])) + 1
        edge = edge[~np.isin(edge, bounds)]
        starts, ends = np.sort(np.concatenate((starts, edge))), np.sort(np.concatenate((ends, edge)))
        return starts, ends, np.searchsorted(bounds, starts, "right") - 1

    def _merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of words of ASCII letters, and how many each has."""
        if not words:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        ids = np.array(self.merges.encode_batch_fast([" ".join(words).lower()])[0].ids, np.uint32)
        return ids, np.diff(np.flatnonzero(self.last[ids]), prepend=-1)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        letters = np.array([self.merges is not None and w.isascii() and w.isalpha() for w in words])
        hashes = np.concatenate((hashes[letters], hashes[~letters]))
        ids, lengths = self._merge(list(compress(words, letters)))
        found = [e.ids for e in self.tokenizer.encode_batch_fast(list(compress(words, ~letters)), add_special_tokens=False)]
        lengths = np.concatenate((lengths, np.fromiter(map(len, found), np.int64)))
        places = np.arange(len(lengths)) + len(self.starts) - 1
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(lengths)))
        self.ids = np.concatenate((self.ids, ids, np.fromiter(chain.from_iterable(found), np.uint32)))
        mask = np.uint64(len(self.keys) - 1)
        slot, todo = hashes & mask, np.arange(len(hashes))
        while len(todo):
            free = todo[self.places[slot[todo]] < 0]
            _, first = np.unique(slot[free], return_index=True)
            put = free[first]
            self.keys[slot[put]], self.places[slot[put]] = hashes[put], places[put]
            todo = todo[self.keys[slot[todo]] != hashes[todo]]
            todo_slot = self.places[slot[todo]] >= 0
            slot[todo[todo_slot]] = slot[todo[todo_slot]] + np.uint64(1) & mask


_tokenizers: dict[str, WordIds] = {}


def pieces(
    docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY
) -> DataFrame:
    """The documents as pieces of at most ``capacity`` tokens, a separator after each document.

    Columns: ``id_col``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length`` and ``ids`` (unsigned little-endian 32-bit ids as
    bytes).  Only documents longer than a sequence are cut.  A null or empty
    text is one piece of one separator.  ``tokenizer`` is the file of a
    tokenizer that drops white space and ignores case, readable on every
    executor.
    """
    path = tokenizer or default_tokenizer()
    chosen = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _tokenizers:
            _tokenizers[path] = WordIds(path)
        for batch in text.slices(batches, "text"):
            ids, bounds = _tokenizers[path](*text.texts(batch.column("text")))
            ids = np.insert(ids, bounds[1:], SEPARATOR).astype("<u4")
            bounds = bounds + np.arange(len(bounds))
            size = np.diff(bounds)
            count = -(-size // capacity)
            row = np.repeat(np.arange(len(size)), count)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            begin = piece * capacity
            length = np.minimum(capacity, size[row] - begin)
            at = 4 * np.append(bounds[row] + begin, bounds[-1]).astype(np.int64)
            yield pa.RecordBatch.from_pydict({
                id_col: batch.column("id").take(pa.array(row)),
                "piece": pa.array(piece, pa.int32()),
                "start": begin,
                "length": length,
                "ids": pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(at), pa.py_buffer(ids)]).cast(pa.binary()),
            })

    return chosen.transform(map_batches, run, f"`{id_col}` {kind}, piece int, start long, length long, ids binary")


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, and the tokens used of each sequence.

    Long pieces go first.  Of equally good gaps the smallest is taken.
    """
    gaps = np.zeros(capacity + 1, np.int64)  # open sequences by tokens left
    open_by_gap: dict[int, list[int]] = defaultdict(list)
    sequence, offset, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        # What the sum of squares grows by, halved, if a sequence with this gap takes the piece; a new one is last.
        growth = gaps[: capacity + 1 - size] - gaps[size:] + 1.0
        growth[0] = 0.5 - gaps[size]
        growth[gaps[size:] == 0] = np.inf
        growth[-1] = gaps[capacity - size] + 0.5 if size < capacity else 0
        gap = int(np.argmin(growth)) + size
        if gap == capacity:
            used.append(0)
            bin_ = len(used) - 1
        else:
            bin_ = open_by_gap[gap].pop()
            gaps[gap] -= 1
        sequence[i], offset[i] = bin_, used[bin_]
        used[bin_] += size
        if gap > size:
            gaps[gap - size] += 1
            open_by_gap[gap - size].append(bin_)
    return sequence, offset, np.array(used, np.int64)


def pack(parts: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``parts`` with the columns ``sequence_id`` and ``offset``: where each piece of ``length`` tokens lies.

    A sequence holds at most ``capacity`` tokens without gaps from offset 0.
    All rows and other columns stay.  An empty table gives no rows.
    """
    find_package(parts.sparkSession)
    # Pieces are dealt by a number of their own, so that equal rows go to different groups.
    names, row = parts.columns, unused(parts, "row")
    parts = cut_lineage(parts.withColumn(row, F.monotonically_increasing_id()))
    left = parts.where(F.col("length") < capacity)
    whole = parts.where(F.col("length") >= capacity)
    done = [whole.select(*names, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))]
    count, step = left.count(), 0
    while count:
        groups = -(-count // group_pieces)
        dealt = left.withColumn("sequence_id", F.pmod(F.xxhash64(F.lit(step), row), F.lit(groups)))
        packed = cut_lineage(dealt.groupBy("sequence_id").applyInArrow(_pack_group(step, capacity), _schema(parts)))
        if groups == 1:
            done.append(packed.drop("open", row))
            break
        done.append(packed.where("not open").drop("open", row))
        left, before = packed.where("open").select(*names, row), count
        count, step = left.count(), step + 1
        if count > before // 2:  # hardly anything fits together: leave it as it lies
            done.append(packed.where("open").drop("open", row))
            break
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out


def layout(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of ``docs`` lies, with a checksum ``ids_crc32`` in place of its ids, which needn't be moved for that."""
    parts = pieces(docs, tokenizer, id_col, text_col, capacity)
    packed = pack(parts.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)
    return packed.select(id_col, "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def _schema(parts: DataFrame) -> str:
    own = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in parts.schema)
    return f"{own}, sequence_id long, offset long, open boolean"


def _pack_group(step: int, capacity: int):
    def run(group: pa.Table) -> pa.Table:
        sequence, offset, used = place(group.column("length").to_numpy(), capacity)
        # Numbers of a step and group of their own: at most 2^6 steps, 2^33 groups and 2^24 sequences in each.
        base = (step << 57) + (group.column("sequence_id")[0].as_py() << 24)
        return (
            group.drop_columns("sequence_id")
            .append_column("sequence_id", pa.array(base + sequence))
            .append_column("offset", pa.array(offset))
            .append_column("open", pa.array(used[sequence] < capacity))
        )

    return run


def sequences(packed: DataFrame, ids_col: str = "ids") -> DataFrame:
    """The token ids of each sequence as bytes, put together from its packed pieces."""
    in_order = F.array_sort(F.collect_list(F.struct("offset", ids_col)))
    ids = F.aggregate(in_order, F.lit(b""), lambda all_, x: F.concat(all_, x[ids_col]))
    return packed.groupBy("sequence_id").agg(ids.alias(ids_col))
