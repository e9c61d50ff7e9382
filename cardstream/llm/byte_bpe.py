"""Byte-level BPE over Arrow batches with the tokenizers library.

Ids are packed as little-endian unsigned 32-bit integers in a binary column,
which is compact, sorts and hashes natively and reads as ``numpy.uint32``.

Byte-level BPE never merges across a space that follows a word, so a text can be
cut there and each distinct piece encoded once: most words repeat, and encoding
them again would be most of the work.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardstream.llm.text import slices

#: White space as Unicode defines it; Python's \s also has the four separators U+001C to U+001F.
_WHITE = r"[^\S\x1c-\x1f]"
#: A space after a word, where a text can be cut. In most texts every space is one.
_CUT = re.compile(f"(?<!{_WHITE})(?<!^) ")
_OTHER_SPACE = r"[\t-\r \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}] "
#: Distinct pieces that a worker remembers, and how many it encodes at once.
_REMEMBERED, _AT_ONCE = 300_000, 20_000
#: Bytes of text in a call. The more, the fewer times a common piece is looked up.
_SLICE = 8 << 20


def vocabulary_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default that in ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_of_character() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes of Latin-1 stand for themselves; the others, in order, are
    written as the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class _Ragged:
    """Rows of different lengths in one growing array."""

    def __init__(self, kind: type):
        self.flat, self.starts = np.zeros(0, kind), np.zeros(1, np.int64)

    def add(self, flat: np.ndarray, lengths: np.ndarray) -> None:
        self.flat = np.concatenate((self.flat, flat.astype(self.flat.dtype)))
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(lengths)))

    def take(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows ``at``, joined, and where each ends."""
        lengths = self.starts[at + 1] - self.starts[at]
        ends = np.cumsum(lengths)
        return self.flat[np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(self.starts[at] - ends + lengths, lengths)], ends


class Encoder:
    """Encodes texts to ids, remembering the pieces it has seen."""

    def __init__(self, file: str):
        self.library = Tokenizer.from_file(file)
        self.library.encode_special_tokens = True  # their names in a text are ordinary text
        names = self.library.get_vocab()
        self.bytes = np.zeros(max(names.values()) + 1, np.int64)
        for name, i in names.items():
            self.bytes[i] = len(name)  # one character a byte
        #: Numbers of pieces that follow a space, which they are kept without, and of all others.
        self.after_space, self.others = {}, {}
        self.ids = _Ragged(np.uint32)
        #: By number, in how many calls a piece occurred.
        self.calls = np.zeros(0, np.int64)

    def _forget(self) -> None:
        """Forgets pieces that occurred in one call only, or all if most recur."""
        kept = np.flatnonzero(self.calls > 1)
        kept = kept[: len(kept) if len(kept) < _REMEMBERED * 2 // 3 else 0]
        number = np.full(len(self.calls), -1)
        number[kept] = np.arange(len(kept))
        number = number.tolist()
        self.after_space = {p: number[n] for p, n in self.after_space.items() if number[n] >= 0}
        self.others = {p: number[n] for p, n in self.others.items() if number[n] >= 0}
        flat, ends = self.ids.take(kept)
        self.ids, self.calls = _Ragged(np.uint32), np.ones(len(kept), np.int64)
        self.ids.add(flat, np.diff(ends, prepend=0))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, joined, and where each text's begin and the last ends."""
        if len(self.after_space) + len(self.others) > _REMEMBERED:
            self._forget()
        texts = pc.fill_null(texts, "")
        pieces = pc.split_pattern(texts, " ")
        if other := np.flatnonzero(pc.match_substring_regex(texts, _OTHER_SPACE)).tolist():
            cut = pa.array([_CUT.split(texts[i].as_py()) for i in other], pieces.type)
            order = np.arange(len(texts))
            order[other] = len(texts) + np.arange(len(other))
            pieces = pa.concat_arrays([pieces, cut]).take(pa.array(order))
        starts = np.concatenate(([0], np.cumsum(pc.list_value_length(pieces).to_numpy())))
        flat = pc.list_flatten(pieces)
        first = starts[:-1]
        coded = flat.dictionary_encode()
        at = self._numbers(coded.dictionary)[coded.indices.to_numpy()]
        at[first] = self._alone(flat.take(pa.array(first)).to_pylist())
        self.calls = np.concatenate((self.calls, np.zeros(len(self.after_space) + len(self.others) - len(self.calls), np.int64)))
        self.calls[at] += 1  # once, however often a piece occurs
        ids, ends = self.ids.take(at)
        return ids, np.concatenate(([0], ends))[starts]

    def _alone(self, pieces: list[str]) -> list[int]:
        """Numbers of pieces, each encoded as a text of its own."""
        new = [p for p in dict.fromkeys(pieces) if p not in self.others]
        ids = [e.ids for e in self.library.encode_batch_fast(new, add_special_tokens=False)]
        for piece in new:
            self.others[piece] = len(self.after_space) + len(self.others)
        self.ids.add(np.fromiter(chain.from_iterable(ids), np.int64), np.fromiter(map(len, ids), np.int64, len(ids)))
        return [self.others[p] for p in pieces]

    def _numbers(self, pieces: pa.Array) -> np.ndarray:
        """Numbers of distinct pieces that follow a space. New ones share a text: each id's bytes tell whose it is."""
        listed = pieces.to_pylist()
        numbers = np.array([self.after_space.get(p, -1) for p in listed], np.int64)
        new = np.flatnonzero(numbers < 0)
        # white space at a piece's end would run into the next piece
        apart = np.array([not listed[i] or listed[i][-1].isspace() for i in new.tolist()], bool)
        numbers[new[apart]] = self._alone([" " + listed[i] for i in new[apart].tolist()])
        new = new[~apart]
        sizes = pc.binary_length(pieces).to_numpy()[new] + 1
        for i in range(0, len(new), _AT_ONCE):
            own = [listed[j] for j in new[i : i + _AT_ONCE].tolist()]
            texts = [" " + " ".join(own[j : j + 200]) for j in range(0, len(own), 200)]
            ids = [e.ids for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]
            flat = np.fromiter(chain.from_iterable(ids), np.int64, sum(map(len, ids)))
            ends = np.searchsorted(np.cumsum(self.bytes[flat]), np.cumsum(sizes[i : i + _AT_ONCE]), "right")
            begin = len(self.after_space) + len(self.others)
            self.after_space.update(zip(own, range(begin, begin + len(own)), strict=True))
            numbers[new[i : i + _AT_ONCE]] = np.arange(begin, begin + len(own))
            self.ids.add(flat, np.diff(ends, prepend=0))
        return numbers


@cache
def _encoder(file: str) -> Encoder:
    """A worker's encoder, which its later tasks use too."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks fill the cores
    return Encoder(file)


def packed(ids: np.ndarray, starts: np.ndarray) -> pa.Array:
    """One binary value of little-endian 32-bit ids for each text."""
    return pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer((starts * 4).astype(np.int64)), pa.py_buffer(ids.astype("<u4"))]).cast(pa.binary())


def encode(docs: DataFrame, file: str, text_column: str = "text", ids_column: str = "ids") -> DataFrame:
    """``docs`` with its texts' ids in the binary column ``ids_column``.

    Null and empty texts get an empty value. A column of that name is replaced.
    Texts are encoded whole and without special tokens.
    """

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(file)
        for batch in slices(batches, text_column, _SLICE):
            ids = packed(*encoder.encode(batch.column(text_column)))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], ids], [*kept, ids_column])

    kept = [c for c in docs.columns if c.lower() != ids_column.lower()]
    if text_column not in kept:
        raise ValueError(f"{ids_column} can't replace the texts")
    schema = docs.select(*[F.col(f"`{c}`") for c in kept]).schema.add(ids_column, "binary")
    return docs.mapInArrow(each, schema)


class Decoder:
    """Turns ids back into bytes, and finds each id's characters."""

    def __init__(self, file: str):
        names = Tokenizer.from_file(file).get_vocab()
        table = byte_of_character()
        rows = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            rows[i] = bytes(table[c] for c in name) if all(c in table for c in name) else name.encode()
        self.bytes = _Ragged(np.uint8)
        self.bytes.add(np.frombuffer(b"".join(rows), np.uint8), np.array([len(r) for r in rows]))

    def decode(self, ids: np.ndarray) -> bytes:
        """Exact bytes; a character split over several ids comes out whole."""
        return self.bytes.take(ids.astype(np.int64))[0].tobytes()

    def offsets(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First character of each id, and the one after its last. Ids that share a split character both cover it."""
        flat, ends = self.bytes.take(ids.astype(np.int64))
        begun = np.concatenate(([0], np.cumsum((flat & 0xC0) != 0x80)))  # characters begun before each byte
        starts = np.concatenate(([0], ends))[:-1]
        inside = np.append((flat & 0xC0) == 0x80, False)
        return begun[starts] - inside[starts], begun[ends]


def decode(encoded: DataFrame, file: str, ids_column: str = "ids", bytes_column: str = "decoded") -> DataFrame:
    """``encoded`` with the UTF-8 bytes of its ids in the binary column ``bytes_column``, which replaces one of that name. Null ids give no bytes."""

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(file)
        for batch in slices(batches, ids_column):
            texts = [decoder.decode(np.frombuffer(x or b"", "<u4")) for x in batch.column(ids_column).to_pylist()]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(texts, pa.binary())], [*kept, bytes_column])

    kept = [c for c in encoded.columns if c.lower() != bytes_column.lower()]
    schema = encoded.select(*[F.col(f"`{c}`") for c in kept]).schema.add(bytes_column, "binary")
    return encoded.mapInArrow(each, schema)
