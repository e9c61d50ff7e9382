"""Secrets in texts, with built-in functions only.

Assignments to secret-sounding names, access keys and long hexadecimal strings have formats
of their own. Other keys are found by their randomness: a token's encoding is inferred from
its characters, and if it was drawn at random from that alphabet, its character counts are
even (chi-squared), it changes often between the alphabet's halves (runs), and neighbours
don't depend on each other (serial correlation). Letters alone must also lack the pairs that
words are made of. Tokens that the combined tests reject are
ordinary names. How much is rejected follows from all tokens of similar length: at least what the
Benjamini-Hochberg procedure rejects, more readily where short tokens give the tests little to see, and
as much more as it takes until few of the reported tokens can be ordinary ones. Tokens without digits,
most of them words, have levels of their own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardstream.llm.storage import saved


@dataclass(frozen=True)
class Format:
    """A pattern, and the least length of what its group ``group`` holds."""

    kind: str
    pattern: str
    group: int
    least: int


FORMATS = (
    Format("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    # longer matches only, as each of these takes a whole run of its characters
    Format("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    Format("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: Takes the place of characters that a format covers. It is no character of Unicode.
_COVERED = "\uffff"
#: A token of 16 characters or more that no format touches.
TOKENS = Format("random", rf"(?<![A-Za-z0-9+/_{_COVERED}-])[A-Za-z0-9+/_-]{{16,}}+(?!{_COVERED})", 0, 16)

#: Letters by how common they are in words. In this order the runs and the serial correlation tell
#: words, which keep to its first half, from random letters.
_COMMON_FIRST = "etaoinsrhldcumfpgwybvkxjqz"
#: Pairs of letters that words are mostly made of.
_PAIRS = """th he in er an re nd at on nt ha es st en ed to it ou ea hi is or ti as te et ng of al de se le sa si ar ve ra ld ur me ne ic ri ro
io co ma ce li ch ll be ec om el ns ca ta la ho us il tr pe di no na ac ul so un lo ge em id ut ss ee po pr ly wi wh we ct ad ot im ir
ai ie ke ts ay ow mo tu ni ol am ev ig""".split()
#: Encodings by what their tokens look like, the narrowest first.
ALPHABETS = (
    ("^[0-9a-f]+$", "0123456789abcdef"),
    ("^[0-9A-F]+$", "0123456789ABCDEF"),
    ("^[a-z]+$", _COMMON_FIRST),
    ("^[A-Z]+$", _COMMON_FIRST.upper()),
    ("^[A-Za-z]+$", "".join(c + c.upper() for c in _COMMON_FIRST)),
    ("^[A-Z2-7]+$", "234567ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("^[0-9A-Za-z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    ("", "+-/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz"),
)
#: Share of truly random tokens that may be among the rejected, by least length; first for tokens with a digit, then for those without.
LEVELS = ((16, 0.3), (24, 0.1), (40, 0.01), (16, 0.05), (24, 0.03), (40, 0.01))
#: Share of ordinary tokens among the reported ones up to which no more are rejected.
ORDINARY = 0.05
#: Chances that random tokens stay below, and the share of them that does, as measured for all alphabets and lengths.
_CHANCES, _SHARES = (0, 0.001, 0.016, 0.045, 0.16, 0.37, 0.58, 0.725, 1), (0, 0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 1)
_MEDIAN = 0.37
#: Bins of chances per factor of ten, and matches that are placed together.
_BINS, _TOGETHER = 50, 200


_SPANS = "array<struct<start: int, end: int, value: string>>"


def _found(text: Column, form: Format) -> Column:
    """All matches in order: what lies before each, the match, and what its group holds."""
    pattern = F.lit(form.pattern)
    return F.arrays_zip(F.split(text, form.pattern, -1).alias("between"), F.regexp_extract_all(text, pattern, 0).alias("hit"), F.regexp_extract_all(text, pattern, form.group).alias("value"))


def matches(text: Column, form: Format) -> Column:
    """Leftmost, non-overlapping matches as an array of (start, end, value), counted in characters; matches too short are dropped.

    Positions add up the lengths before them. A list grows by copying, so matches are placed some hundred
    at a time and these lists joined at the end.
    """
    # the last piece between matches has no match after it
    hits = F.filter(_found(text, form), lambda m: m["hit"].isNotNull())

    def place(done: Column, m: Column) -> Column:
        start = done["at"] + F.length(m["between"])
        end = start + F.length(m["hit"])
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(F.struct(start.alias("start"), end.alias("end"), m["value"].alias("value")))).alias("spans"))

    def place_some(hits: Column) -> Column:
        def some(done: Column, i: Column) -> Column:
            start = F.struct(done["at"].alias("at"), F.expr(f"cast(array() as {_SPANS})").alias("spans"))
            join = lambda placed: F.struct(placed["at"].alias("at"), F.concat(done["spans"], F.array(placed["spans"])).alias("spans"))
            return F.aggregate(F.slice(hits, i * _TOGETHER + 1, F.lit(_TOGETHER)), start, place, join)

        none = F.expr(f"named_struct('at', 0, 'spans', cast(array() as array<{_SPANS}>))")
        return F.aggregate(F.sequence(F.lit(0), F.floor((F.size(hits) - 1) / _TOGETHER).cast("int")), none, some, lambda done: F.flatten(done["spans"]))

    # a list of one, so that the matches are computed once
    spans = F.flatten(F.transform(F.array(hits), place_some))
    return F.when(text.rlike(form.pattern), F.filter(spans, lambda s: F.length(s["value"]) >= form.least)).otherwise(F.expr(f"cast(array() as {_SPANS})"))


def uncovered(text: Column, form: Format) -> Column:
    """The text with each match covered, all else in its place."""
    cover = lambda m: F.when(F.length(m["value"]) >= form.least, F.repeat(F.lit(_COVERED), F.length(m["hit"]))).otherwise(m["hit"])
    pieces = F.transform(_found(text, form), lambda m: F.concat(m["between"], F.coalesce(cover(m), F.lit(""))))
    return F.when(text.rlike(form.pattern), F.array_join(pieces, "")).otherwise(text)


def _normal_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z``, to three digits."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def randomness(token: Column) -> Column:
    """Chance that a token drawn at random from its alphabet looks as ordered as this one."""

    def under(alphabet: str) -> Column:
        k, n, half = len(alphabet), F.length(token), len(alphabet) // 2
        characters = F.split(token, "")
        squares = F.aggregate(F.array_distinct(characters), F.lit(0.0), lambda total, c: total + F.pow(n - F.length(F.replace(token, c, F.lit(""))), F.lit(2)))
        even = (squares - n - n * (n - 1) / k) / F.sqrt(2 * n * (n - 1) / k * (1 - 1 / k))
        halves = F.translate(token, alphabet, "0" * half + "1" * (k - half))
        changes = F.length(F.regexp_replace(halves, r"(.)\1+", "$1")) - 1
        runs = ((n - 1) / 2 - changes) / F.sqrt((n - 1) / 4)
        places = F.transform(characters, lambda c: F.instr(F.lit(alphabet), c) - (k + 1) / 2)
        following = F.zip_with(F.slice(places, F.lit(1), n - 1), F.slice(places, F.lit(2), n - 1), lambda a, b: a * b)
        serial = F.abs(F.aggregate(following, F.lit(0.0), lambda total, x: total + x)) / ((k * k - 1) / 12) / F.sqrt(n - 1)
        if not alphabet.isalpha():
            return _normal_tail((even + runs + serial) / 3**0.5)
        share = len(_PAIRS) / len(_COMMON_FIRST) ** 2
        common = n - F.length(F.regexp_replace(F.lower(token), f"(?={'|'.join(_PAIRS)})[a-z]", ""))
        pairs = (common - (n - 1) * share) / F.sqrt((n - 1) * share * (1 - share))
        return _normal_tail((even + runs + serial + pairs) / 2)

    out = under(ALPHABETS[-1][1])
    for looks, alphabet in reversed(ALPHABETS[:-1]):
        out = F.when(token.rlike(looks), under(alphabet)).otherwise(out)
    return out


def _class(token: Column) -> Column:
    """The token's place in LEVELS."""
    half = len(LEVELS) // 2
    return sum((F.length(token) >= least).cast("int") for least, _ in LEVELS[1:half]) + F.when(token.rlike("[0-9]"), 0).otherwise(half)


def _cut(counts: dict[int, int], level: float) -> float:
    """The chance up to which tokens are rejected, from how many there are in each bin."""
    upper = lambda b: 10 ** ((b + 1) / _BINS)
    total, seen, cut, after = sum(counts.values()), 0, 0.0, {}
    for b in sorted(counts):
        seen += counts[b]
        after[upper(b)] = total - seen
        if upper(b) <= level * seen / total:
            cut = upper(b)
    # half of all random tokens lie above the median, where hardly any others do
    random = 2 * sum(n for b, n in counts.items() if upper(b) > _MEDIAN)
    for edge, reported in after.items():
        # beyond what may be chance
        ordinary = reported - random * (1 - float(np.interp(edge, _CHANCES, _SHARES))) - 3 * random**0.5
        if edge > cut and edge <= _MEDIAN and ordinary > ORDINARY * reported:
            cut = edge
    return cut


def rejection_levels(chances: DataFrame) -> list[float]:
    """For each class of LEVELS, the chance up to which tokens are rejected as not random.

    ``chances(class, chance)`` has one row per token. Only counts per class and bin leave the executors.
    """
    # far below any level all chances are alike
    bin_of = F.floor(_BINS * F.log10(F.greatest("chance", F.lit(1e-20)))).cast("int")
    counts: list[dict[int, int]] = [{} for _ in LEVELS]
    for row in chances.groupBy("class", bin_of.alias("bin")).count().collect():
        counts[row["class"]][row["bin"]] = row["count"]
    return [_cut(own, level) for (_, level), own in zip(LEVELS, counts, strict=True)]


def _ranked(spans: Column, rank: int, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def _once(rows: DataFrame, *columns: Column) -> DataFrame:
    """``id`` and ``columns``, each computed once a row: Spark doesn't copy what comes out of
    ``explode`` into the later expressions that use it, such as those run for every token."""
    return rows.select("id", F.explode(F.array(F.struct(*columns))).alias("row")).select("id", "row.*")


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, spans) per row of ``docs``; spans is an array of (start, rank, kind, end) in that order.

    Rank follows the order of FORMATS; ``random`` comes last and leaves out what
    another kind covers. Null and empty texts have no spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    base = [_ranked(matches(text, f), i, f.kind) for i, f in enumerate(FORMATS)]
    found = _once(rows, F.array_sort(F.concat(*base)).alias("base"), text.alias("text"))
    for form in FORMATS:
        found = _once(found, F.col("base"), uncovered(F.col("text"), form).alias("text"))
    found = _once(found, F.col("base"), matches(F.col("text"), TOKENS).alias("tokens"))
    tested = F.transform("tokens", lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), _class(t["value"]).alias("class"), randomness(t["value"]).alias("chance")))
    found = saved(found.select("id", "base", F.when(F.size("tokens") > 0, tested).alias("tokens")), "secrets")
    each = found.select(F.explode("tokens").alias("t")).select("t.class", "t.chance")
    levels = F.array(*[F.lit(x) for x in rejection_levels(each)])
    random = F.filter("tokens", lambda t: t["chance"] > F.element_at(levels, t["class"] + 1))
    more = _ranked(random, len(FORMATS), TOKENS.kind)
    return found.select("id", F.when(F.col("tokens").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", more))).alias("spans"))
