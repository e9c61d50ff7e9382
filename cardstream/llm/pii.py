"""Personal data in texts: fixed formats, and identifiers that their contexts give away.

E-mail addresses, IP addresses, card and phone numbers have formats of their own. They
are also the seeds for the rest: the words around them become patterns, and patterns are
scored by how much of what stands in their place anywhere in the texts is known. Whatever
else stands where trusted patterns point is then personal data too, of any form. Its other
contexts become patterns in turn, for a few rounds.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardstream.llm.storage import saved
from cardstream.llm.text import slices

ROUNDS = 3
#: Share of a pattern's identifiers that must be known, and how many different ones at least.
MIN_CONFIDENCE = 0.8
MIN_KNOWN = 5

#: Digits, and what may stand between those of one number.
_NUMBERS = re.compile(r"\+?[0-9][\x20().0-9-]*+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_EMAIL_HERE = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL_HERE.pattern)
_DIGIT = re.compile("[0-9]")
_WORD = re.compile(r"\S*\w\S*")
_GROUP = r"[A-Z]{0,4}[0-9][A-Z0-9]{0,5}"
#: A token, or an identifier written in groups with digits, between which one of four capitals may stand.
_UNIT = re.compile(rf"""["'(\[{{<]*{_GROUP}(?:\x20(?:[A-Z]{{4}}\x20)?{_GROUP})+(?=["')\]}}>.,;:!?]*(?:\s|$))|\S+""")
#: Longest identifier, and how far around it its context is read.
_LONGEST, _AROUND = 64, 200

SCAN = "base array<struct<kind: string, start: int, end: int>>, others array<struct<value: string, patterns: array<string>, known: boolean>>"


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    at = 0
    while text.find("@", at) >= 0 and (found := _EMAIL_HERE.match(text, at) or _EMAIL.search(text, at)):
        yield found.span()
        at = found.end()


def formats(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[int, int]]]:
    """Spans of known formats by kind and start, and all stretches that look like numbers."""
    found: dict[str, list] = {"email": list(emails(text)), "ip": [], "card": [], "phone": []}
    numbers = [m.span() for m in _NUMBERS.finditer(text)]
    for start, end in numbers:
        if end - start < 7:
            continue  # shorter than any of the three
        for m in _IP.finditer(text, start, end):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                found["ip"].append(m.span())
        for m in _CARD.finditer(text, start, end):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                found["card"].append(m.span())
        if text[start] == "+" and (m := _PHONE.match(text, start, end)) and 8 <= len(_DIGIT.findall(m[0])) <= 15:
            found["phone"].append(m.span())
    return [(kind, *span) for kind, spans in found.items() for span in spans], numbers


def _patterns(text: str, start: int, end: int) -> list[str]:
    """Lexical contexts of a span: the word before, the two before, and the word after; ``*`` is the span."""
    before = text[max(0, start - _AROUND) : start].split()
    before = [t for t in before[-6:] if _WORD.match(t)][-2:]
    after = _WORD.search(text, end, end + _AROUND)
    clean = lambda words: " ".join(words).lower()
    return [*([f"{clean(before[-1:])} *"] if before else []), *([f"{clean(before)} *"] if len(before) == 2 else []), *([f"* {clean([after[0]])}"] if after else [])]


def units(text: str, known: list[tuple[int, int]], start: int = 0, end: int | None = None) -> Iterator[tuple[int, int]]:
    """What can be an identifier, in order: the spans ``known``, and tokens and groups of tokens between them, without punctuation around."""
    at, end = start, len(text) if end is None else end
    for s, e in [*known, (end, end)]:
        for m in _UNIT.finditer(text, at, min(s, end)):
            bare = m[0].rstrip("\"')]}>.,;:!?")
            left = len(bare) - len(bare.lstrip("\"'([{<"))
            if _WORD.match(bare):
                yield m.start() + left, m.start() + len(bare)
        if s < e:
            yield s, e
        at = max(at, e)


def scan_text(text: str) -> tuple[list[dict], list[dict]]:
    """Spans of known formats, each also among the others with its contexts, and further identifiers with five digits or more."""
    base, numbers = formats(text)
    taken = sorted({(s, e) for _, s, e in base})
    others = set(taken)
    for start, end in numbers:
        left, right = max(0, start - _LONGEST), end + _LONGEST
        near = taken[bisect_left(taken, (left - _AROUND, 0)) : bisect_left(taken, (right, 0))]
        for s, e in units(text, near, left, min(right, len(text))):
            if e > start and s < end and 5 <= e - s <= _LONGEST and len(_DIGIT.findall(text, s, e)) >= 5:
                others.add((s, e))
    known = set(taken)
    return [{"kind": k, "start": s, "end": e} for k, s, e in base], [{"value": text[s:e], "patterns": _patterns(text, s, e), "known": (s, e) in known} for s, e in sorted(others)]


class Slots:
    """Finds what stands where patterns point."""

    def __init__(self, patterns: Iterable[str]):
        self.patterns = set(patterns)
        self.near = Counter(map(self._next_word, self.patterns))

    @staticmethod
    def _next_word(pattern: str) -> str:
        return pattern[2:] if pattern.startswith("* ") else pattern[:-2].rsplit(" ", 1)[-1]

    def drop(self, pattern: str) -> None:
        self.patterns.discard(pattern)
        word = self._next_word(pattern)
        self.near[word] -= 1
        if not self.near[word]:
            del self.near[word]

    def find(self, text: str) -> Iterator[tuple[int, int, list[str], list[str]]]:
        """Start, end, the patterns that point there, and all contexts."""
        if self.near.keys().isdisjoint(text.lower().split()):
            return
        found = list(units(text, sorted({(s, e) for _, s, e in formats(text)[0]})))
        for i, (s, e) in enumerate(found):
            around = text[max(0, s - _LONGEST) : s].split()[-3:] + text[e : e + _LONGEST].split()[:3]
            if any(w.lower() in self.near for w in around):
                contexts = _patterns(text, s, e)
                if pointing := [p for p in contexts if p in self.patterns]:
                    yield s, e, pointing, contexts


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, base, others) per row; positions count characters, ends are exclusive."""

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [scan_text(t or "") for t in batch.column("text").to_pylist()]
            found = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *found], ["id", "base", "others"])

    span = [("start", pa.int32()), ("end", pa.int32())]
    kinds = pa.list_(pa.struct([("kind", pa.string()), *span])), pa.list_(pa.struct([("value", pa.string()), ("patterns", pa.list_(pa.string())), ("known", pa.bool_())]))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(each, f"id {rows.schema['id'].dataType.simpleString()}, {SCAN}")


def _fillers(texts: DataFrame, known: dict[str, float], min_confidence: float) -> DataFrame:
    """(pattern, value, contexts) for the different values where the patterns point; a pattern with too many
    for ``min_confidence``, given the summed score of those ``known``, has a null among them."""
    sent = texts.sparkSession.sparkContext.broadcast(known)
    schema = pa.schema([("pattern", pa.string()), ("value", pa.string()), ("contexts", pa.list_(pa.string()))])

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, values = Slots(sent.value), {p: {} for p in sent.value}
        for batch in batches:
            for text in batch.column("text").to_pylist():
                for s, e, pointing, contexts in slots.find(text or ""):
                    for p in pointing:
                        if p in slots.patterns:
                            values[p].setdefault(text[s:e], set()).update(contexts)
                            if len(values[p]) * min_confidence > sent.value[p] + 1e-6:
                                slots.drop(p)
                                values[p] = {None: ()}
        rows = [{"pattern": p, "value": v, "contexts": sorted(c)} for p, found in values.items() for v, c in found.items()]
        yield pa.RecordBatch.from_pylist(rows, schema)

    return texts.mapInArrow(each, "pattern string, value string, contexts array<string>")


class _Search:
    """Finds what stands where patterns point in ``texts``. It keeps what it found and reads
    the texts again only for patterns that it doesn't know or whose new score can change the result."""

    def __init__(self, texts: DataFrame, min_confidence: float):
        self.texts, self.min_confidence = texts, min_confidence
        self.found: list[DataFrame] = []
        #: Per pattern: the number of its latest search, the score it had then, and whether it had too many values.
        self.last: dict[str, tuple[int, float, bool]] = {}

    def _settled(self, pattern: str, score: float) -> bool:
        _, before, many = self.last.get(pattern, (0, float("inf"), False))
        return score == before or (score > before and not many)

    def fillers(self, known: dict[str, float]) -> DataFrame:
        """``_fillers`` of the patterns ``known``."""
        if new := {p: score for p, score in known.items() if not self._settled(p, score)}:
            n = len(self.found)
            rows = saved(_fillers(self.texts, new, self.min_confidence).withColumn("search", F.lit(n)), "fillers")
            many = {r["pattern"] for r in rows.filter("value IS NULL").select("pattern").distinct().collect()}
            self.last |= {p: (n, score, p in many) for p, score in new.items()}
            self.found.append(rows)
        latest = pa.table({"pattern": pa.array(list(known), pa.string()), "search": pa.array([self.last[p][0] for p in known], pa.int32())})
        rows = reduce(DataFrame.union, self.found)
        return rows.join(self.texts.sparkSession.createDataFrame(latest), ["pattern", "search"], "left_semi").select("pattern", "value", "contexts")


def trusted_patterns(texts: DataFrame, scanned: DataFrame, rounds: int = ROUNDS, min_confidence: float = MIN_CONFIDENCE, min_known: int = MIN_KNOWN) -> list[str]:
    """Patterns learned from ``texts`` and ``scan``'s rows of them.

    The graph joins patterns with the different values they point at, so a value
    repeated in many copies counts once. A round scores each pattern by the mean
    score of all that stands in its place and each value by the mean of its trusted
    patterns, of which it needs two; seeds keep the score 1.
    """
    mentions = scanned.select(F.explode("others").alias("other")).select(F.explode("other.patterns").alias("pattern"), F.col("other.value").alias("value"), F.col("other.known").cast("double").alias("score"))
    edges = saved(mentions.groupBy("pattern", "value").agg(F.max("score").alias("score")), "contexts")
    scored, trusted, search = edges, [], _Search(texts, min_confidence)
    for i in range(rounds):
        # what the scan came across alone rules most patterns out
        likely = scored.groupBy("pattern").agg(F.sum("score").alias("known"), F.avg("score").alias("share")).filter((F.col("share") >= min_confidence) & (F.col("known") >= min_known))
        known = {r["pattern"]: r["known"] for r in likely.collect()}
        if not known:
            return []
        fillers = search.fillers(known)
        score = fillers.join(scored, ["pattern", "value"], "left").groupBy("pattern", "value").agg(F.max(F.coalesce("score", F.lit(0.0))).alias("score"))
        patterns = score.groupBy("pattern").agg(F.avg("score").alias("confidence"), F.sum("score").alias("known"), F.max(F.col("value").isNull()).alias("many"))
        patterns = saved(patterns.filter((F.col("confidence") >= min_confidence) & (F.col("known") >= min_known) & ~F.col("many")).select("pattern", "confidence"), "patterns")
        trusted = [r["pattern"] for r in patterns.collect()]
        if i < rounds - 1:
            seeds = edges.filter("score = 1")
            pointed = fillers.select("pattern", "value").distinct().join(patterns, "pattern").join(seeds.select("value").distinct(), "value", "left_anti")
            found = pointed.groupBy("value").agg(F.avg("confidence").alias("found"), F.count("*").alias("n")).filter("n > 1").select("value", "found")
            contexts = fillers.select(F.explode("contexts").alias("pattern"), "value").union(edges.select("pattern", "value")).distinct()
            every = contexts.join(found, "value", "left").join(seeds, ["pattern", "value"], "left")
            scored = saved(every.select("pattern", "value", F.coalesce("score", "found", F.lit(0.0)).alias("score")), "scores")
    return trusted


def _finder(docs: DataFrame, id_column: str, text_column: str) -> Callable[[], Callable[[str | None], list[tuple[str, int, int]]]]:
    """Learns the patterns of ``docs``; what it returns makes, in a task, a function from texts to spans by kind and start."""
    learned = trusted_patterns(docs.select(F.col(text_column).alias("text")), saved(scan(docs, id_column, text_column), "scanned"))
    trusted = docs.sparkSession.sparkContext.broadcast(learned)

    def finder() -> Callable[[str | None], list[tuple[str, int, int]]]:
        slots = Slots(trusted.value)

        def spans(text: str | None) -> list[tuple[str, int, int]]:
            base = formats(text or "")[0]
            taken = {(s, e) for _, s, e in base}
            return base + [("context", s, e) for s, e, pointing, _ in slots.find(text or "") if len(pointing) > 1 and (s, e) not in taken]

        return spans

    return finder


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, spans) per row of ``docs``, spans as an array of (kind, start, end) by kind and start.

    Kinds are email, ip, card and phone, then ``context`` for whatever else
    at least two trusted patterns point at. Null and empty texts have no spans.
    Repeated rows each get theirs.
    """
    finder = _finder(docs, id_column, text_column)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = finder()
        for batch in slices(batches):
            found = [[{"kind": k, "start": s, "end": e} for k, s, e in spans(text)] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, kind)], ["id", "spans"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(each, f"id {rows.schema['id'].dataType.simpleString()}, spans array<struct<kind: string, start: int, end: int>>")


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one, named after the first."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with the personal data in the texts masked, in the pass that finds it. All else stays."""
    finder, place = _finder(docs, id_column, text_column), docs.columns.index(text_column)

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = finder()
        for batch in slices(batches, text_column):
            texts = [text and masked(text, spans(text)) for text in batch.column(place).to_pylist()]
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return docs.mapInArrow(each, docs.schema)
