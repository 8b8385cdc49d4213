"""SentencePiece encoding and decoding of text columns, sharing work between words' prefixes."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hivewatch.llm.columns import by_bytes

MODEL = "piece_bpe_32k.model"
SPACE = "▁"    # stands for a space inside pieces
_COLUMN_CHARS = 4 << 20
_REMEMBERED = 16 << 20  # characters of words kept with their ids by each Python worker
_PAIRS = 200_000        # neighbouring pieces whose merging is kept


def model_file(name: str = MODEL, folder: str | None = None) -> bytes:
    """The content of a model file in ``folder``, or else in that named by TOKENIZER_DIR."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


class PieceCoder:
    """Encodes marked words with a merge (BPE) model with byte fallback.

    Merging makes a row of pieces exactly if it makes each two neighbours from their own text.
    So the last piece of every prefix of a word follows from those of shorter prefixes, and
    words that begin alike share them.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        loaded = SentencePieceProcessor(model_proto=model)
        size = loaded.get_piece_size()
        names = [loaded.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (loaded.is_byte(i) or loaded.is_control(i) or loaded.is_unknown(i))]
        self._ids = {names[i]: i for i in plain}
        self._scores = {names[i]: loaded.get_score(i) for i in plain}
        self._first_byte = loaded.piece_to_id("<0x00>")
        self._bytes = [b""] * size
        for i in plain:
            self._bytes[i] = names[i].replace(SPACE, " ").encode()
        for value in range(256):
            self._bytes[self._first_byte + value] = bytes([value])
        self._marked = re.compile(self._marked_words([p for p in self._ids if len(p) > 1]))
        self._pairs: dict[tuple[str, str], bool] = {}
        self._known: dict[str, bytes] = {}
        self._known_chars = 0

    @staticmethod
    def _marked_words(pieces: list[str]) -> str:
        """A pattern for the parts of a text that are encoded by themselves, as no piece reaches across them.

        Besides marked spaces, these are runs of letters and runs of characters that never
        share a piece with one, such as punctuation, digits and line breaks.
        """
        beside: dict[str, set[str]] = {}
        for piece in pieces:
            for a, b in zip(piece, piece[1:]):
                if SPACE not in (a, b):
                    beside.setdefault(a, set()).add(b)
                    beside.setdefault(b, set()).add(a)
        letters, waiting = {"e"}, ["e"]
        while waiting:
            found = beside.get(waiting.pop(), set()) - letters
            letters |= found
            waiting += found
        apart = re.escape("".join(sorted((set(map(chr, range(128))) | set(beside)) - letters)))
        return f"{SPACE}*(?:[^{SPACE}{apart}]+|[{apart}]+)|{SPACE}+"

    @functools.cached_property
    def _made(self) -> set[str]:
        """The pieces that can occur: merging makes them from their own text."""
        return {p for p in self._ids if self._merged(p) == [p]}

    @functools.cached_property
    def _lengths(self) -> dict[str, tuple[int, ...]]:
        """The lengths of the pieces that end in three given characters, the longest first."""
        lengths: dict[str, set[int]] = {}
        for piece in self._made:
            if len(piece) > 2:
                lengths.setdefault(piece[-3:], {2, 1}).add(len(piece))
        return {end: tuple(sorted(found, reverse=True)) for end, found in lengths.items()}

    def _merged(self, text: str) -> list[str]:
        """The pieces of a short text, by merging neighbours, the best-scored first."""
        parts = list(text)
        while True:
            options = [(self._scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self._scores]
            if not options:
                return parts
            at = -max(options)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _fits(self, left: str, right: str) -> bool:
        fits = self._pairs.get((left, right))
        if fits is None:
            if len(self._pairs) > _PAIRS:
                self._pairs.clear()
            fits = self._pairs[left, right] = self._merged(left + right) == [left, right]
        return fits

    def words(self, distinct: Iterable[str]) -> dict[str, bytes]:
        """The ids of each word as little-endian 32-bit numbers."""
        result, before, last = {}, "", [""]
        made, lengths, pairs = self._made, self._lengths, self._pairs
        for word in sorted(distinct):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for length in lengths.get(word[max(end - 3, 0):end], (2, 1)):
                    start = end - length
                    if start < 0:
                        continue
                    piece = word[start:end]
                    if piece in made or length == 1:
                        fits = pairs.get((last[start], piece)) if start else True
                        if fits or fits is None and self._fits(last[start], piece):
                            break
                last.append(piece)
            end, ids = len(word), []
            while end:
                piece = last[end]
                end -= len(piece)
                known = self._ids.get(piece)
                ids += [known] if known is not None else [self._first_byte + b for b in reversed(piece.encode())]
            result[word] = np.array(ids[::-1], "<u4").tobytes()
            before = word
        return result

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        marked = [self._marked.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        distinct = set().union(*marked)
        if self._known_chars > _REMEMBERED:
            self._known = {w: self._known[w] for w in distinct.intersection(self._known)}
            self._known_chars = sum(map(len, self._known))
        new = distinct.difference(self._known)
        self._known.update(self.words(new))
        self._known_chars += sum(map(len, new))
        return [np.frombuffer(b"".join(map(self._known.__getitem__, words)), "<u4") for words in marked]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


_coders: dict[int, PieceCoder] = {}


def _coder(model: bytes) -> PieceCoder:
    key = hash(model)
    if key not in _coders:
        _coders[key] = PieceCoder(model)
    return _coders[key]


_ARROW = {"array<int>": pa.list_(pa.int32()), "string": pa.string()}


def _added(df: DataFrame, source: str, *steps: tuple[str, str, Callable[[pa.Array], pa.Array]]) -> DataFrame:
    """``df`` with a column for each step (name, type, conversion), made from the one before it.

    All steps run in one Python worker per task, on a bounded number of characters or ids at a time.
    """
    names = [name for name, _, _ in steps]
    others = [c for c in df.columns if c not in names]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, _COLUMN_CHARS):
                made = [part.column(part.num_columns - 1)]
                for _, kind, convert in steps:
                    made.append(convert(made[-1]).cast(_ARROW[kind]))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *made[1:]], [*others, *names])

    kept = [F.col(f"`{c}`") for c in others]
    schema = df.select(*kept, *[F.lit(None).cast(kind).alias(name) for name, kind, _ in steps]).schema
    return df.select(*kept, F.col(f"`{source}`").alias("_source")).mapInArrow(run, schema)


def _encoding(model: bytes) -> Callable[[pa.Array], pa.Array]:
    def convert(column: pa.Array) -> pa.Array:
        result = _coder(model).encode([t or "" for t in column.to_pylist()])
        ends = np.cumsum([0, *map(len, result)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, "<u4"), *result]).view("<i4"))
    return convert


def _decoding(model: bytes) -> Callable[[pa.Array], pa.Array]:
    def convert(column: pa.Array) -> pa.Array:
        values = column.flatten().fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False))
        return pa.array([_coder(model).decode(values[a:b].tolist()) for a, b in zip([0, *ends], ends)], pa.string())
    return convert


def encode_pieces(docs: DataFrame, model: bytes, text: str = "text", ids: str = "ids",
                  decoded: str | None = None) -> DataFrame:
    """``docs`` with the ids of each text's pieces; none for null or empty texts.

    With ``decoded``, a column of that name holds the text made from the ids again.
    """
    again = [(decoded, "string", _decoding(model))] if decoded else []
    return _added(docs, text, (ids, "array<int>", _encoding(model)), *again)


def decode_pieces(encoded: DataFrame, model: bytes, ids: str = "ids", text: str = "text") -> DataFrame:
    """``encoded`` with the text its ids stand for; empty for null.  Null ids stand for nothing."""
    return _added(encoded, ids, (text, "string", _decoding(model)))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's piece ids, and whether decoding them gives its text again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return encode_pieces(docs, model_file(), decoded="decoded").select(
        "doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))
