"""Byte-pair encoding by dynamic programming over prefixes, and its decoding.

The merge rules fix one encoding for every prefix of a word, hence one last
token. Two adjacent tokens can stand in an encoding exactly if their joined
text encodes to those two again. So a left-to-right pass over the tokens that
end at each position (found by a suffix automaton) needs only that pair test
against the last token of the shorter prefix; back-pointers then give the ids.

Words repeat, so each task keeps a bounded table of encoded words.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache
from unicodedata import is_normalized, normalize

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD_END = "</w>"
MAX_CACHED_WORDS = 150_000
ROWS_AT_ONCE = 500


def _byte_letters() -> dict[str, int]:
    """The printable letter that vocabulary files use for each byte, as letter -> byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordEncoder(dict):
    """word -> packed ids (little-endian uint32), computed when first asked for."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]]):
        super().__init__()
        self._letters = _byte_letters()
        self._rank = {(self._symbols(a), self._symbols(b)): i for i, (a, b) in enumerate(merges)}
        self._pairs: dict[tuple[str, str], bool] = {}
        self._tokens = ahocorasick.Automaton()
        self._ids: dict[str, int] = {}
        for token, number in vocab.items():
            symbols = self._symbols(token)
            if self._merged(symbols) == [symbols]:  # others never come out of the merge rules
                self._tokens.add_word(symbols, symbols)
                self._ids[symbols] = number
        self._tokens.make_automaton()

    def _symbols(self, token: str) -> str:
        """One character per byte; the byte that ends a word counts as another symbol (256 higher)."""
        ends = token.endswith(WORD_END)
        codes = [self._letters[c] for c in (token[: -len(WORD_END)] if ends else token)]
        if ends:
            codes[-1] += 256
        return "".join(map(chr, codes))

    def _merged(self, symbols: str) -> list[str]:
        """The merge rules applied literally; only ever used on one or two tokens."""
        parts = list(symbols)
        while len(parts) > 1:
            rank, at = min((self._rank.get(pair, len(self._rank)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self._rank):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _adjacent(self, left: str, right: str) -> bool:
        if len(self._pairs) >= MAX_CACHED_WORDS:
            self._pairs.clear()
        fits = self._pairs[left, right] = self._merged(left + right) == [left, right]
        return fits

    def __missing__(self, word: str) -> bytes:
        raw = word.encode()
        symbols = raw[:-1].decode("latin-1") + chr(256 + raw[-1])
        last: list[str | None] = [None] * len(symbols)  # no token reaches past an end without one
        known = self._pairs.get
        for end, token in self._tokens.iter(symbols):
            if last[end] is None:
                before = end - len(token)
                if before < 0:
                    last[end] = token
                elif left := last[before]:
                    fits = known((left, token))
                    if fits or fits is None and self._adjacent(left, token):
                        last[end] = token
        ids, at = [], len(symbols) - 1
        while at >= 0:
            ids.append(self._ids[last[at]])
            at -= len(last[at])
        packed = np.array(ids[::-1], "<u4").tobytes()
        if len(raw) <= 64:
            if len(self) >= MAX_CACHED_WORDS:
                self.clear()
            self[word] = packed
        return packed


class Codec:
    """Encoder and decoder of one vocabulary file with word ends and lower-cased text."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        self.words = WordEncoder(model["vocab"], [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]])
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split = regex.compile(split)
        self.special = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in spec["added_tokens"]}
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        names = model["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = [""] * (max(names.values()) + 1)
        for name, number in names.items():
            self.names[number] = name

    def _plain(self, text: str) -> bytes:
        if not text.isascii():
            if not is_normalized("NFC", text):
                text = normalize("NFC", text)
            text = text.replace("Σ", "σ")  # letters are lower-cased one by one, whatever follows them
        return b"".join(map(self.words.__getitem__, self.split.findall(text.lower())))

    def encode(self, text: str) -> bytes:
        if self.at_special is None or "<" not in text:
            return self._plain(text)
        return b"".join(self.special.get(part) or self._plain(part) for part in self.at_special.split(text))

    def decode(self, packed: bytes) -> str:
        return " ".join(map(self.names.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@cache
def _codec(vocabulary: str) -> Codec:
    return Codec(vocabulary)


_MAKES = {"encode": ("", T.BinaryType(), pa.binary()), "decode": (b"", T.StringType(), pa.string())}


def _with_steps(docs: DataFrame, column: str, steps: dict[str, str], vocabulary: str) -> DataFrame:
    """``docs`` with a last column for each step: what a codec's method makes of the step before, or of ``column``.

    All steps run in one pass, so each text enters and each task holds the codec once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kept = [c for c in docs.columns if c not in steps]
    others = F.struct(F.lit(True), *[F.col(f"`{c}`") for c in kept if c != column])
    packed = docs.select(others.alias("row"), F.col(f"`{column}`").alias("value"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                columns = part.columns
                for method in steps.values():
                    empty, _, kind = _MAKES[method]
                    call = getattr(codec, method)
                    columns.append(pa.array([call(x.as_py() or empty) for x in columns[-1]], kind))
                yield pa.RecordBatch.from_arrays(columns, names=["row", "value", *steps])

    made = [T.StructField(name, _MAKES[method][1]) for name, method in steps.items()]
    rows = packed.mapInArrow(run, T.StructType([*packed.schema.fields, *made]))
    return rows.select(*[(F.col("value") if c == column else F.col(f"row.`{c}`")).alias(c) for c in kept], *steps)


def read_vocabulary(path: str) -> str:
    """The text of a vocabulary file (a few MB) on the machine that plans the job."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the packed token ids of ``text`` (little-endian uint32) in a last column ``ids``.

    A null text counts as empty and gives an empty value. A column of that name
    in ``docs`` is replaced. Repeated rows are encoded row by row.
    """
    return _with_steps(docs, text, {ids: "encode"}, vocabulary)


def decode(docs: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text of its packed token ids in a last column ``text``; null ids give an empty text."""
    return _with_steps(docs, ids, {text: "decode"}, vocabulary)


def round_trip(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with what :func:`encode` and then :func:`decode` add, in one pass."""
    return _with_steps(docs, text, {ids: "encode", decoded: "decode"}, vocabulary)


def digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: token count and SHA-256 digests of its ids and of the text decoded from them."""
    return round_trip(docs.select("doc_id", "text"), vocabulary).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
