"""Cleans texts line by line, and rejects those of which too little is left.

A line is judged alone: prose ends its sentences and has few other marks, a navigation bar
is made of short pieces between separators, and boilerplate is a short line with one of the
phrases that sites put under their pages. Lines that fail go. A document that loses more
than ``MAX_LOST`` of its characters with them was mostly not prose, and is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardstream.llm.text import Words, mix, slices, windows, within

#: Share of a document's characters that may be in failing lines.
MAX_LOST = 0.5
#: Documents of fewer words, or with more than this percentage of words in repeated windows, fail whatever their lines are like.
MIN_WORDS, WINDOW, MAX_REPEATED = 20, 8, 30

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: The end of a sentence, closing quotes and brackets included.
SENTENCE_END = r"[.!?…。！？][\"'”’»)\]]*([\x20\x09-\x0D]|$)"
#: Marks in a row, as no sentence has them, and the share of a line's words from which there are too many.
MARKS, MAX_MARKS = r"[!?#*$%&=~^_+]{2,}", 0.25
SEPARATOR, MAX_SEPARATORS = r"[\x20\x09][|»›>•·/][\x20\x09]", 2
BOILERPLATE = (
    r"(?i)all rights reserved|copyright|©|licen[sc]ed under|released under|(terms of (use|service)|privacy policy|cookies?)\b"
    r"|enable javascript|subscribe|sign (in|up)\b|log ?in\b|click here|read more|share this|lorem ipsum"
)
#: Words up to which a line with such a phrase counts as boilerplate.
BOILERPLATE_WORDS = 25

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def passing(lines: pa.Array) -> np.ndarray:
    """Which lines are prose. Lines without words pass, as they only separate others."""
    count = lambda pattern: pc.count_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
    has = lambda pattern: pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
    words = count(WORD)
    punctuated = has(SENTENCE_END) & (count(MARKS) <= MAX_MARKS * words)
    navigation = count(SEPARATOR) > MAX_SEPARATORS
    boilerplate = has(BOILERPLATE) & (words <= BOILERPLATE_WORDS)
    return (words == 0) | (punctuated & ~navigation & ~boilerplate)


def _per_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[starts[1:]] - total[starts[:-1]]


def _repeated_words(words: Words) -> np.ndarray:
    """For each word, whether a window over it occurs again in its text."""
    change = np.zeros(len(words.codes) + 1, np.int64)
    at = np.flatnonzero(within(words.starts, WINDOW))
    if len(at):
        text = np.searchsorted(words.starts, at, "right").astype(np.uint64)
        key = windows(mix(words.codes.astype(np.uint64) + np.uint64(1)), WINDOW)[at] ^ mix(text)
        _, which, times = np.unique(key, return_inverse=True, return_counts=True)
        at = at[times[which] > 1]
        np.add.at(change, at, 1)
        np.add.at(change, at + WINDOW, -1)
    return np.cumsum(change[:-1]) > 0


def judge(texts: pa.Array) -> dict[str, pa.Array]:
    """The counts of each text, its share of characters in failing lines, and the text without these lines."""
    texts = pc.fill_null(texts, "")
    words = Words(texts)
    split = pc.split_pattern(texts, "\n")
    lines, of = pc.list_flatten(split), pc.list_parent_indices(split).to_numpy()
    starts = np.searchsorted(of, np.arange(len(texts) + 1))
    code = lines.dictionary_encode().indices.to_numpy().astype(np.int64)
    again = np.ones(len(lines), bool)
    again[np.unique(of * (len(lines) + 1) + code, return_index=True)[1]] = False
    good, size = passing(lines), pc.utf8_length(lines).to_numpy().astype(np.int64)
    n_good = np.concatenate(([0], np.cumsum(_per_text(good, starts))))
    cleaned = pa.ListArray.from_arrays(pa.array(n_good, pa.int32()), lines.filter(pa.array(good)))
    length = pc.utf8_length(words.distinct).to_numpy().astype(np.int64)
    return {
        "n_words": pa.array(np.diff(words.starts)),
        "word_chars": pa.array(_per_text(length[words.codes], words.starts)),
        "n_symbols": pc.count_substring_regex(texts, SYMBOLS).cast(pa.int64()),
        "n_dup_lines": pa.array(_per_text(again & pc.match_substring_regex(lines, WORD).to_numpy(zero_copy_only=False), starts)),
        "n_repeat_words": pa.array(_per_text(_repeated_words(words), words.starts)),
        "lost": pa.array(_per_text(size * ~good, starts) / np.maximum(_per_text(size, starts), 1)),
        "cleaned": pc.binary_join(cleaned, "\n"),
    }


def clean(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, counts, base_failed, lost, kept, cleaned) per row of ``docs``.

    ``cleaned`` is the text without the lines that fail, for rejected documents too. A null
    text counts as empty; empty texts fail for their few words. Repeated rows and rows
    without an id each get their result.
    """

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), **judge(batch.column("text"))})

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    counts = ", ".join(f"{c} long" for c in COUNTS)
    judged = rows.mapInArrow(each, f"id {rows.schema['id'].dataType.simpleString()}, {counts}, lost double, cleaned string")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return judged.select("id", *COUNTS, failed.alias("base_failed"), "lost", (~failed & (F.col("lost") <= MAX_LOST)).alias("kept"), "cleaned")
