"""Quality rules on repetition: how much of a text lies in repeated word sequences and lines.

For several lengths n, rolling hashes find the sequences of n words that the
text had before; the characters inside them, over all characters in words, are
the text's coverage at n.  Repeated lines are measured alike.  A text fails if a
coverage is above its limit.  One pass without a shuffle; each text is judged by
itself, so the result doesn't depend on how the table is split.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tagpulse.llm import text
from tagpulse.llm.spark import map_batches

#: The largest share of characters that may lie in word sequences of each length seen before, and in repeated lines:
#: the limits published for the MassiveText corpus (Rae et al., 2021, table A1).
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.20
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ngram_coverage double, line_coverage double, base_failed boolean, kept boolean"
)


def repetition(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    ngram_limits: dict[int, float] = NGRAM_LIMITS,
    line_limit: float = LINE_LIMIT,
) -> DataFrame:
    """One row of measures and the verdict ``kept`` for each row of ``docs``.

    ``n_repeat_words`` counts words inside three-word windows found more than
    once, the first occurrence included.  ``base_failed`` marks texts under
    MIN_WORDS words or with more than half of their words in such windows.
    ``ngram_coverage`` is the largest coverage relative to its limit, so above 1
    the text fails.  Null and empty texts have no words and fail; repeated rows
    and null ids give a row each; other columns of ``docs`` are not read.
    """
    chosen = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches, "text"):
            found = measures(*text.texts(batch.column("text")), ngram_limits, line_limit)
            yield pa.RecordBatch.from_pydict({id_col: batch.column("id"), **found})

    return chosen.transform(map_batches, run, f"`{id_col}` {kind}, {MEASURES}")


def measures(data: np.ndarray, bounds: np.ndarray, ngram_limits: dict[int, float], line_limit: float) -> dict[str, np.ndarray]:
    n = len(bounds) - 1
    inside = text.WORD[data]
    starts, ends, rows = text.runs(inside, bounds)
    chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    in_words = np.concatenate(([0], np.cumsum(((data & 0xC0) != 0x80) & inside)))
    width = chars[ends] - chars[starts]
    symbols = np.concatenate(([0], np.cumsum(np.isin(data, list(SYMBOLS)))))
    word_chars = text.row_sums(width, rows, n)
    all_chars = np.maximum(word_chars, 1)

    salt = text.mix(np.arange(1, n + 1, dtype=np.uint64))  # keeps equal words of different rows apart
    words = text.span_hashes(data, starts, ends)
    worst = np.zeros(n)
    repeat_words = np.zeros(n, np.int64)
    for length, h, whole in text.ngram_hashes(words, rows, {3, *ngram_limits}):
        at = np.flatnonzero(whole)
        later, more = text.repeats(h[at] ^ salt[rows[at]])
        if length == 3:
            repeat_words = text.row_sums(_covered(at[more], length, len(words)), rows, n)
        if length in ngram_limits:
            covered = text.row_sums(width * _covered(at[later], length, len(words)), rows, n)
            worst = np.maximum(worst, covered / all_chars / ngram_limits[length])

    begin, end, line_rows = text.runs(text.NOT_NEWLINE[data], bounds)
    filled = in_words[end] > in_words[begin]
    begin, end, line_rows = begin[filled], end[filled], line_rows[filled]
    later, _ = text.repeats(text.span_hashes(data, begin, end) ^ salt[line_rows])
    lines = text.row_sums((in_words[end] - in_words[begin]) * later, line_rows, n) / all_chars

    n_words = np.bincount(rows, minlength=n)
    failed = (n_words < MIN_WORDS) | (100 * repeat_words > MAX_REPEAT_PERCENT * n_words)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": symbols[bounds[1:]] - symbols[bounds[:-1]],
        "n_dup_lines": text.row_sums(later, line_rows, n),
        "n_repeat_words": repeat_words,
        "ngram_coverage": worst,
        "line_coverage": lines,
        "base_failed": failed,
        "kept": ~failed & (worst <= 1) & (lines <= line_limit),
    }


def _covered(at: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of n words lie in a window of ``length`` words that begins at one of ``at``."""
    step = np.zeros(n + 1, np.int64)
    np.add.at(step, at, 1)
    np.add.at(step, at + length, -1)
    return np.cumsum(step[:-1]) > 0
