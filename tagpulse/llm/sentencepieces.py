"""Token ids of merge-type SentencePiece models, without merging whole texts.

Merging joins neighbours by score until none is left to join.  Its result is the
one way to cut a text into pieces of which every two neighbours would be cut the
same way if they stood alone.  So pieces are tried from the left, the longest
first, and each is held against the one before it.  Where none fits, the piece
before is taken back and the place marked as failed, so no place is tried twice.
The time grows with the text's length, even for one endless word.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tagpulse.llm import text
from tagpulse.llm.spark import map_batches

SPACE = "▁"
#: Words and pairs of pieces whose results a task remembers; beyond that it starts anew.
CACHE = 500_000
#: Longer words are rarely met again.
CACHED_LENGTH = 64


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class _Known(dict):
    """Words and their ids, found when they are first asked for."""

    def __init__(self, find: Callable[[str], tuple[int, ...]]):
        super().__init__()
        self.find = find

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.find(word)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHE:
                self.clear()
            self[word] = ids
        return ids


class Encoder:
    """Encodes texts by the model file at ``path``, with an end id after each."""

    def __init__(self, path: str):
        self.library = lib = SentencePieceProcessor(model_file=path)
        every = range(lib.get_piece_size())
        plain = [i for i in every if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i))]
        self.pieces = {i: lib.id_to_piece(i) for i in plain}
        self.ids = {piece: i for i, piece in self.pieces.items()}
        self.scores = {piece: lib.get_score(i) for piece, i in self.ids.items()}
        self.characters = {piece for piece in self.ids if len(piece) == 1}
        if any(lib.is_unused(i) for i in plain) or not self.characters.issuperset("".join(self.ids)):
            raise ValueError(f"{path} has pieces that merging does not make from single characters")
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if lib.unk_id() in self.bytes:
            self.bytes = None
        self.end = lib.eos_id()
        # Where no piece reaches from a word into the next one, words are encoded one by one.
        apart = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids)
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else "(?s).+").findall
        # Read backwards, all pieces that end at a place are those that begin there.  Single characters need no search.
        self.endings = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if len(piece) > 1:
                self.endings.add_word(piece[::-1], i)
        self.endings.make_automaton()
        self.sizes = [len(self.pieces.get(i, "")) for i in every]
        self.shorter = {i: shorter for piece, i in self.ids.items() if (shorter := self._shorter(piece)) is not None}
        self.known = _Known(self._word)
        self.fitting: dict[tuple[int | None, int], bool] = {}

    def _shorter(self, piece: str) -> int | None:
        """The longest other piece that ``piece`` begins with."""
        return next((self.ids[piece[:n]] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.ids), None)

    def __call__(self, value: str) -> list[int]:
        words = self.words(self.library.normalize(value))
        return [*chain.from_iterable(map(self.known.__getitem__, words)), self.end]

    def _word(self, word: str) -> tuple[int, ...]:
        if self.characters.issuperset(word):
            return tuple(self._known_characters(word))
        out: list[int] = []
        start = 0
        for at, character in enumerate(word):
            if character not in self.characters:  # no piece has it, so it parts what stands around it
                out += self._known_characters(word[start:at])
                out += [self.bytes[b] for b in character.encode()] if self.bytes else [self.library.unk_id()]
                start = at + 1
        return tuple(out + self._known_characters(word[start:]))

    def _known_characters(self, word: str) -> list[int]:
        if word in self.ids and self._fits(None, self.ids[word]):
            return [self.ids[word]]
        size, shorter, fitting, last = self.sizes, self.shorter, self.fitting, len(word) - 1
        longest = [*map(self.ids.__getitem__, word), None]
        for end, piece in self.endings.iter(word[::-1]):
            if size[piece] > size[longest[last - end]]:
                longest[last - end] = piece
        failed = bytearray(len(word) // 8 + 1)  # a bit for each place
        out: list[int] = []
        at, piece, before = 0, longest[0], None
        while at <= last:
            end = at + size[piece]
            fits = not failed[end >> 3] >> (end & 7) & 1
            if fits:
                fits = fitting.get((before, piece))
                if fits is None:
                    fits = self._fits(before, piece)
            if fits:
                out.append(piece)
                at, before, piece = end, piece, longest[end]
            elif piece in shorter:
                piece = shorter[piece]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = out.pop()
                before = out[-1] if out else None
                at -= size[piece]
        return out

    def _fits(self, left: int | None, right: int) -> bool:
        """Whether merging the text of both pieces gives these two again."""
        both = [self.pieces[i] for i in (left, right) if i is not None]
        if len(self.fitting) >= CACHE:
            self.fitting.clear()
        found = self.fitting[left, right] = self.merge("".join(both)) == both
        return found

    def merge(self, word: str) -> list[str]:
        """``word`` by plain merging: the neighbours of the best score first, of equal ones the leftmost."""
        parts, score, none = list(word), self.scores.get, float("-inf")
        joined = [score(a + b, none) for a, b in zip(parts, parts[1:])]
        while joined and (best := max(joined)) > none:
            i = joined.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del joined[i]
            if i < len(joined):
                joined[i] = score(parts[i] + parts[i + 1], none)
            if i:
                joined[i - 1] = score(parts[i - 1] + parts[i], none)
        return parts


_encoders: dict[str, Encoder] = {}


def encode(docs: DataFrame, model: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``ids`` (array of int, the end id last) and ``decoded``, the text that these ids stand for.

    A null text counts as empty and has the end id alone.  Every row gives a row.
    ``model`` is the file of a merge-type model, readable on every executor.
    """
    path = model or default_model()
    chosen = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _encoders:
            _encoders[path] = Encoder(path)
        encoder = _encoders[path]
        for batch in text.slices(batches, "text"):
            ids = [encoder(value or "") for value in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                id_col: batch.column("id"),
                "ids": pa.array(ids, pa.list_(pa.int32())),
                "decoded": pa.array([encoder.library.decode(x) for x in ids], pa.string()),
            })

    return chosen.transform(map_batches, run, f"`{id_col}` {kind}, ids array<int>, decoded string")
