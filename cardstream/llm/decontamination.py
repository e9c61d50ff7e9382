"""Benchmark questions in documents, also where their numbers, names or units were changed.

A question's numbers, units and names are slots: a number stands for any number, a unit for any
unit and a name for any word that can be one, however the document writes it. Case and
punctuation don't matter. Some of a question's windows are looked up in the documents, and where
they are found, the whole question is laid over the text. It counts as leaked if at least
``min_share`` of its windows fit there and the slots agree: the same value in the question
always became the same value in the document. Each such place is judged by itself.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardstream.llm.text import Words, slices, within

WINDOW_WORDS = 5
MIN_SHARE = 0.8
#: Benchmark items, and bytes of their texts, that are sent to the tasks at once; a larger benchmark takes several passes.
ITEMS_AT_ONCE, BYTES_AT_ONCE = 50_000, 16 << 20

#: Units of measurement and money that a template replaces.
UNITS = frozenset(
    """mm cm m km in ft yd mi inch inches foot feet yard yards mile miles metre metres meter meters kilometre kilometres kilometer
    kilometers centimetre centimetres centimeter centimeters mg g kg t oz lb lbs gram grams kilogram kilograms ton tons tonne tonnes
    ounce ounces pound pounds ml cl l litre litres liter liters gallon gallons pint pints s sec min h hr hrs second seconds minute
    minutes hour hours day days week weeks month months year years cent cents dollar dollars euro euros usd eur gbp percent mph kmh
    degree degrees celsius fahrenheit watt watts volt volts""".split()
)
#: Words that are never names, also where a capital letter begins a sentence.
NEVER_NAMES = frozenset(
    """a an the this that these those i you he she it we they me him her us them my your his its our their mine yours hers ours theirs
    who whom whose which what when where why how if then than and or but nor so yet for of in on at by to from with without into onto
    over under after before between through during about against as is are was were be been being am do does did have has had can could
    would should shall might must not no yes there here all any each every both some many much more most few fewer less least other
    another such only also too very just while until since because although though whether once again now one two three four five six
    seven eight nine ten""".split()
)
_NUMBER = regex.compile(r"[-+]?[$€£]?\p{N}[\p{N}.,:/]*%?")
_EDGES = regex.compile(r"^[^\p{L}\p{N}+-]+|[^\p{L}\p{N}%]+$")
_WORD, _NUM, _UNIT, _NAME = range(4)
_PLACEHOLDERS = np.array([0, *[xxhash.xxh64_intdigest(f"<{kind}>") for kind in ("number", "unit")]], np.uint64)


@dataclass
class Template:
    """Words of several texts in a row: kind, hash of the word, hash with numbers and units as placeholders,
    whether it can be a name and whether it is written like one; and the first word of each text."""

    kind: np.ndarray
    values: np.ndarray
    hashes: np.ndarray
    nameable: np.ndarray
    capital: np.ndarray
    starts: np.ndarray


def template(texts: pa.Array) -> Template:
    """The texts' words; tokens without letters or digits are left out."""
    words = Words(texts)
    rows = []
    for word in words.distinct.to_pylist():
        bare = _EDGES.sub("", word)
        low = bare.lower()
        kind = _NUM if _NUMBER.fullmatch(bare) else _UNIT if low in UNITS else _WORD
        rows.append((kind, xxhash.xxh64_intdigest(low), bool(low.strip("+-")), kind != _NUM and low not in NEVER_NAMES, bare[:1].isupper() and not bare.isupper()))
    kind, value, full, nameable, capital = (np.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * 5, (np.int8, np.uint64, bool, bool, bool), strict=True))
    kept = full[words.codes]
    starts, codes = np.concatenate(([0], np.cumsum(kept)))[words.starts], words.codes[kept]
    return Template(kind[codes], value[codes], np.where(kind == _WORD, value, _PLACEHOLDERS[kind])[codes], nameable[codes], capital[codes], starts)


def _short(t: Template, n: int) -> list[int]:
    """Texts with words, but fewer than ``n``."""
    words = np.diff(t.starts)
    return np.flatnonzero((words > 0) & (words < n)).tolist()


class _Sums:
    """Hashes of all windows of ``n`` words, with any of their places left out."""

    def __init__(self, hashes: np.ndarray, n: int):
        size = max(0, len(hashes) - n + 1)
        self.parts = [hashes[i : i + size] * np.uint64(xxhash.xxh64_intdigest(str(i)) | 1) for i in range(n)]

    def without(self, places: int) -> np.ndarray:
        """``places`` has a bit for each one left out."""
        out = np.zeros_like(self.parts[0])
        for i, part in enumerate(self.parts):
            if not places >> i & 1:
                out += part
        return out


class _Table:
    """Rows by hash."""

    def __init__(self, hashes: np.ndarray, rows: np.ndarray):
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.rows = hashes[order], rows[order]
        self.low = np.uint64((1 << min(24, max(16, len(rows).bit_length() + 4))) - 1)
        self.maybe = np.zeros(int(self.low) + 1, bool)
        self.maybe[(hashes & self.low).view(np.int64)] = True

    def find(self, hashes: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each place in ``hashes`` with each row of its hash."""
        at = np.flatnonzero(self.maybe[(hashes & self.low).view(np.int64)])
        at = at[allowed[at]]
        first = np.searchsorted(self.hashes, hashes[at])
        times = np.searchsorted(self.hashes, hashes[at], "right") - first
        of = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
        return np.repeat(at, times), self.rows[of]


class Benchmark:
    """A block of benchmark items, and hash tables of the windows by which they are looked for."""

    def __init__(self, ids: list, texts: pa.Array, n: int, min_share: float):
        self.n, self.min_share, self.ids, self.template = n, min_share, ids, template(texts)
        t = self.template
        t.kind[(t.kind == _WORD) & t.capital & t.nameable] = _NAME
        self.size = np.maximum(np.diff(t.starts) - n + 1, 0)
        #: items too short for a window, by all their words
        self.short: dict[bytes, list[int]] = {}
        for i in _short(t, n):
            self.short.setdefault(t.values[t.starts[i] : t.starts[i + 1]].tobytes(), []).append(i)
        at = np.flatnonzero(within(t.starts, n))
        inside = at[:, None] + np.arange(n)
        names = t.kind[inside] == _NAME
        #: windows of slots alone, which have to be the same word for word, as such slots say nothing
        self.blank = np.zeros(len(t.kind), bool)
        self.blank[at] = (t.kind[inside] != _WORD).all(axis=1)
        places = np.where(self.blank[at], -1, names @ (1 << np.arange(n)))
        free = np.where(self.blank[at], 0, names.sum(axis=1))
        hashes, typed, literal = np.zeros(len(at), np.uint64), _Sums(t.hashes, n), _Sums(t.values, n)
        for p in np.unique(places).tolist():
            own = places == p
            hashes[own] = (literal.without(0) if p < 0 else typed.without(p))[at[own]]
        item = np.searchsorted(t.starts, at, "right") - 1
        once = np.sort(np.unique(np.stack((item.astype(np.uint64), places.astype(np.uint64), hashes)), axis=1, return_index=True)[1]) if len(at) else at
        # windows with few names are rare in other texts; of each item so many are taken that a leak can't lack all of them
        once = once[np.lexsort((free[once], item[once]))]
        rank = np.arange(len(once)) - np.searchsorted(item[once], item[once])
        once = once[(2 * free[once] < n) | (rank <= (1 - min_share) * self.size[item[once]] + 1e-9)]
        self.at, self.item = at[once], item[once]
        self.others = self.size - np.bincount(self.item, minlength=len(ids))
        self.tables = {p: _Table(hashes[once[own]], own) for p in np.unique(places[once]).tolist() for own in [np.flatnonzero(places[once] == p)]}

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        """For each text, the items found in it."""
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        doc = template(texts)
        for i in _short(doc, self.n) if self.short else []:
            same = self.short.get(doc.values[doc.starts[i] : doc.starts[i + 1]].tobytes(), [])
            out[i] += [{"item_id": self.ids[item], "share": 1.0, "changed_slots": 0} for item in same]
        allowed = within(doc.starts, self.n)
        if not self.tables or not len(allowed):
            return out
        typed = _Sums(doc.hashes, self.n)
        hits = [table.find(_Sums(doc.values, self.n).without(0) if p < 0 else typed.without(p), allowed) for p, table in self.tables.items()]
        place, window = (np.concatenate(x) for x in zip(*hits, strict=True))
        text, item = np.searchsorted(doc.starts, place, "right") - 1, self.item[window]
        shift = place - (self.at[window] - self.template.starts[item])
        order = np.lexsort((shift, item, text))
        text, item, shift, window = text[order], item[order], shift[order], window[order]
        heads = np.flatnonzero(np.concatenate(([True], (text[1:] != text[:-1]) | (item[1:] != item[:-1])))) if len(text) else order
        ends = np.append(heads[1:], len(text))
        enough = ends - heads + self.others[item[heads]] >= self.min_share * self.size[item[heads]]
        for i, j in zip(heads[enough].tolist(), ends[enough].tolist(), strict=True):
            if leak := self._check(doc, int(text[i]), int(item[i]), shift[i:j].tolist(), window[i:j].tolist()):
                out[text[i]].append(leak)
        return out

    def _check(self, doc: Template, text: int, item: int, shifts: list[int], found: list[int]) -> dict | None:
        """The item at the place where most of it fits; ``shifts`` has, in order, where it would begin by each of the windows ``found``."""
        size, reach = int(self.size[item]), int(self.size[item] + self.n - 1) // 2
        hits, places, start = Counter(), set(), 0
        inside: Counter[int] = Counter()
        for end, (shift, window) in enumerate(zip(shifts, found, strict=True)):
            hits[shift] += 1
            inside[window] += 1
            while shift - shifts[start] > reach:
                inside[found[start]] -= 1
                if not inside[found[start]]:
                    del inside[found[start]]
                start += 1
            last = end + 1 == len(shifts) or shifts[end + 1] - shifts[start] > reach
            if last and len(inside) + self.others[item] >= self.min_share * size:
                places.add(Counter(shifts[start : end + 1]).most_common(1)[0][0])
        best = None
        for place in sorted(places):
            near = sorted((s for s in range(place - reach, place + reach + 1) if s in hits), key=lambda s: (s != place, -hits[s]))
            fits, slots = np.zeros(size, bool), {}
            for shift in near:  # words put in or left out move the rest of the question
                more = self._fits(doc, text, item, shift) & ~fits
                values = self._slots(doc, item, shift, more)
                if values is not None and all(slots.get(slot, value) == value for slot, value in values.items()):
                    fits |= more
                    slots |= values
                elif shift == place:
                    break
                if fits.all():
                    break
            rank = int(fits.sum()), -sum(value != became for (_, value), became in slots.items())
            if rank[0] >= self.min_share * size and (best is None or rank > best):
                best = rank
        return best and {"item_id": self.ids[item], "share": best[0] / size, "changed_slots": -best[1]}

    def _fits(self, doc: Template, text: int, item: int, shift: int) -> np.ndarray:
        """Which of the item's windows fit if it begins at the document's word ``shift``."""
        q, begin, end = self.template, int(self.template.starts[item]), int(self.template.starts[item + 1])
        i, j = max(0, int(doc.starts[text]) - shift), min(end - begin, int(doc.starts[text + 1]) - shift)
        own, other = slice(begin + i, begin + j), slice(shift + i, shift + j)
        kind, same = q.kind[own], np.zeros((2, end - begin), bool)
        same[0, i:j] = q.values[own] == doc.values[other]
        same[1, i:j] = same[0, i:j] | np.where(kind == _NAME, doc.nameable[other], (kind != _WORD) & (kind == doc.kind[other]))
        literal, typed = np.lib.stride_tricks.sliding_window_view(same, self.n, axis=1).all(axis=2)
        return np.where(self.blank[begin : begin + len(typed)], literal, typed)

    def _slots(self, doc: Template, item: int, shift: int, fits: np.ndarray) -> dict[tuple[int, int], int] | None:
        """What the slots in the windows that fit became; None if one became two things."""
        begin = int(self.template.starts[item])
        words = np.unique(np.flatnonzero(fits)[:, None] + np.arange(self.n))
        words = words[self.template.kind[begin + words] != _WORD]
        out: dict[tuple[int, int], int] = {}
        for kind, value, became in zip(self.template.kind[begin + words].tolist(), self.template.values[begin + words].tolist(), doc.values[shift + words].tolist(), strict=True):
            if out.setdefault((kind, value), became) != became:
                return None
        return out


@dataclass
class _Block:
    """Benchmark items as they are sent to workers; each worker builds their tables once for all its tasks."""

    ids: list
    texts: list
    window_words: int
    min_share: float

    @cached_property
    def index(self) -> Benchmark:
        return Benchmark(self.ids, pa.array(self.texts, pa.string()), self.window_words, self.min_share)


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_id: str = "item_id", item_text: str = "text", window_words: int = WINDOW_WORDS, min_share: float = MIN_SHARE, leaks_column: str = "leaks") -> DataFrame:
    """``docs`` with the items found in each text in ``leaks_column``, which replaces one of that name.

    Each leak has ``item_id``, ``share`` of the item's windows and the number of
    ``changed_slots``. Null and empty texts have none. Items of fewer than
    ``window_words`` words also occur in other texts by chance, so they are found only
    in texts that hold the same words and nothing else.
    An empty benchmark gives empty lists.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text")).filter("text is not null")
    n, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(-(-n // ITEMS_AT_ONCE), -(-size // BYTES_AT_ONCE))
    kept = [c for c in docs.columns if c.lower() != leaks_column.lower()]
    found = docs.select(*[docs[c] for c in kept], F.expr("cast(array() as array<struct<item_id: bigint, share: double, changed_slots: int>>)").alias(leaks_column))
    schema = found.schema
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("share", pa.float64()), ("changed_slots", pa.int32())]))
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow()
        sent = spark.sparkContext.broadcast(_Block(rows["id"].to_pylist(), rows["text"].to_pylist(), window_words, min_share))

        def each(batches: Iterable[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            index = sent.value.index
            for batch in slices(batches, text_column):
                leaks = index.leaks(batch.column(text_column))
                before = batch.column(leaks_column).to_pylist()
                both = pa.array([a + b for a, b in zip(before, leaks, strict=True)], kind)
                yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], both], [*kept, leaks_column])

        found = found.mapInArrow(each, schema)
    return found
