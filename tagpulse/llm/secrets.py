"""Secret scans: credentials in texts, found through an index of trigrams.

From each rule's regular expression follows which trigrams a match must hold:
for ``api_?key`` all of ``api pi_ i_k _ke key`` or all of ``api pik ike key``.
The index lists, for each such trigram, the texts that hold it.  Texts listed
under all trigrams of an alternative are candidates of the rule, and only those
run its expression.  Rules without such trigrams scan every text.  Texts are
indexed by their hash, so copies are listed once, and all work on them is done
by Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import product
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.spark import lookup, unused


@dataclass(frozen=True)
class Rule:
    """Matches of ``regex`` are secrets if ``group`` has at least ``least`` characters."""

    kind: str
    regex: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: Formats that providers publish for their tokens.
TOKEN_RULES = (
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + TOKEN_RULES

_MOST_ALTERNATIVES = 64
#: Texts are redacted in pieces of so many characters, as finding a place in a string means counting up to it.
PIECE = 1024


def trigram_query(regex: str) -> list[set[str]]:
    """Sets of lower-case trigrams, all of one of which every match holds; an empty list if there are none."""
    found = []
    for pieces in _literals(_parser.parse(regex)):
        grams = {piece[i : i + 3].lower() for piece in pieces for i in range(len(piece) - 2)}
        if not grams:
            return []
        found.append(grams)
    return found


def _literals(tree) -> list[list[str]]:
    """The alternatives of an expression, each as the literal pieces between its gaps."""
    found = [[""]]
    for op, arg in tree:
        name, gap = str(op), [["", ""]]
        if name == "LITERAL":
            here = [[chr(arg)]]
        elif name == "SUBPATTERN":
            here = _literals(arg[3])
        elif name == "BRANCH":
            here = [x for branch in arg[1] for x in _literals(branch)]
        elif name == "MAX_REPEAT" and arg[0] == 0 and arg[1] == 1 and str(arg[2][0][0]) == "LITERAL":
            here = [[""], *_literals(arg[2])]
        elif name == "MAX_REPEAT" and arg[0] >= 1:
            here = [[*x, ""] for x in _literals(arg[2])]
        else:
            here = gap
        if len(found) * len(here) > _MOST_ALTERNATIVES:
            here = gap
        found = [[*a[:-1], a[-1] + b[0], *b[1:]] for a, b in product(found, here)]
    return found


def candidates(docs: DataFrame, rules: tuple[Rule, ...], text_col: str = "text") -> DataFrame | None:
    """``digest`` of each text that may match, with the ``kinds`` of those rules; None if all rules scan fully."""
    needs = [(r.kind, i, gram, len(grams)) for r in rules for i, grams in enumerate(trigram_query(r.regex)) for gram in sorted(grams)]
    if not needs:
        return None
    grams = sorted({need[2] for need in needs})
    present = [F.when(F.contains("low", F.lit(gram)), F.lit(gram)) for gram in grams]
    low = docs.select(F.xxhash64(text_col).alias("digest"), F.lower(text_col).alias("low"))
    postings = low.select(F.explode(F.array_compact(F.array(*present))).alias("gram"), "digest").distinct()
    rows = [F.struct(*[F.lit(x).alias(n) for x, n in zip(need, ("kind", "option", "gram", "size"))]) for need in needs]
    query = docs.sparkSession.range(1).select(F.inline(F.array(*rows)))
    met = postings.join(F.broadcast(query), "gram").groupBy("digest", "kind", "option").agg(F.count("*").alias("n"), F.first("size").alias("size"))
    return met.where("n = size").groupBy("digest").agg(F.collect_set("kind").alias("kinds"))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """An array in which each entry is joined with all before it.

    Each step joins entries twice as far apart as the last one, so an array of n
    entries takes log n steps over it.
    """

    def all_before(own: Column) -> Column:
        steps = F.filter(F.array(*[F.lit(1 << k) for k in range(31)]), lambda step: step < F.size(own))
        wider = lambda done, step: F.transform(done, lambda x, i: F.when(i < step, x).otherwise(join(x, F.get(done, i - step))))
        return F.aggregate(steps, own, wider)

    return let(values, all_before)


def spans(text: Column, rule: Rule) -> Column:
    """Start, end (exclusive, in code points) and whether it is a secret, of each match of a rule, from the left.

    Splitting a text at the matches gives what lies between them, and so where they are.
    """
    pattern = F.lit(rule.regex)
    match = F.regexp_extract_all(text, pattern, F.lit(0))
    value = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else F.array().cast("array<string>")
    each = F.arrays_zip(F.split(text, rule.regex, -1).alias("between"), match.alias("match"), value.alias("value"))

    def placed(each: Column) -> Column:
        ends = running(F.transform(each, lambda x: F.length(x["between"]) + F.length(x["match"])), lambda x, before: x + before)
        secret = lambda x: F.length(x["value"] if rule.group else x["match"]) >= rule.least
        one = lambda end, x: F.struct((end - F.length(x["match"])).alias("start"), end.alias("end"), secret(x).alias("ok"))
        # What follows the last match has none, and so no end.
        return F.filter(let(ends, lambda ends: F.zip_with(ends, each, one)), lambda x: x["ok"])

    return let(each, placed)


def scan(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text", name: str = "secrets") -> DataFrame:
    """``docs`` with the column ``name``: an array of (``start``, ``end``, ``kind``), by start, then in the order of the rules.

    Positions are code points, ends exclusive; spans of different rules may
    overlap.  Null and empty texts have none.  All rows and columns stay; an
    own column of that name is replaced.
    """
    docs = docs.drop(name)
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = candidates(docs, rules, text_col)
    digest, kinds = unused(docs, "digest"), unused(docs, "kinds")
    marked = docs.withColumn(digest, F.xxhash64(text_col))
    if found is not None:
        marked = marked.join(lookup(found.select(F.col("digest").alias(digest), F.col("kinds").alias(kinds))), digest, "left")
    every = []
    for order, rule in enumerate(rules):
        here = F.transform(spans(text, rule), lambda x: F.struct(
            x["start"].alias("start"), F.lit(order).alias("order"), x["end"].alias("end"), F.lit(rule.kind).alias("kind")
        ))
        none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
        likely = F.array_contains(kinds, rule.kind) if trigram_query(rule.regex) else F.lit(True)
        here = F.when(likely & text.rlike(rule.regex), here).otherwise(none)
        every.append(here)
    ordered = F.array_sort(F.concat(*every))
    plain = F.transform(ordered, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind")))
    return marked.withColumn(name, plain).select(*docs.columns, name)


def redact(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with each secret replaced by ``mark``; secrets that overlap become one mark."""
    text, secrets = F.col(text_col), unused(docs, "secrets")

    def between(pieces: Column, start: Column, end: Column) -> Column:
        """The text from ``start`` to ``end``, put together from the few pieces that hold it."""
        first = F.floor(start / PIECE).cast("int")

        def part(piece: Column, i: Column) -> Column:
            low = F.greatest(start - (first + i) * PIECE, F.lit(0))
            return F.substring(piece, low + 1, end - (first + i) * PIECE - low)

        count = F.floor(end / PIECE).cast("int") - first + 1
        return F.when(end > start, F.array_join(F.transform(F.slice(pieces, first + 1, count), part), "")).otherwise(F.lit(""))

    def clean(pieces: Column) -> Column:
        reached = running(F.transform(secrets, lambda x: x["end"]), F.greatest)

        def parts(reached: Column) -> Column:
            def before(x: Column, i: Column) -> Column:
                done = F.when(i == 0, F.lit(0)).otherwise(F.get(reached, i - 1))
                return F.when(x["start"] < done, F.lit("")).otherwise(F.concat(between(pieces, done, x["start"]), F.lit(mark)))

            return F.concat(F.transform(secrets, before), F.array(between(pieces, F.element_at(reached, -1), F.length(text))))

        return F.array_join(let(reached, parts), "")

    whole = let(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0)), clean)
    out = scan(docs, rules, text_col, secrets)
    return out.withColumn(text_col, F.when(F.size(secrets) > 0, whole).otherwise(text)).select(*docs.columns)


def digest(found: Column, kinds: tuple[str, ...] | None = None) -> Column:
    """Spans as ``kind:start:end``, joined by commas; only those of ``kinds`` if given."""
    if kinds:
        found = F.filter(found, lambda x: x["kind"].isin(*kinds))
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
