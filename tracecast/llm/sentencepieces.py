"""Encode texts with a SentencePiece BPE model, and decode them again.

Such a model merges neighbouring symbols, the best-scored pair first.  The result is the
only sequence of pieces in which any two neighbours, merged anew on their own, come out
as they are.  So a text can be encoded from left to right: take the longest piece that
fits (an Aho-Corasick automaton finds it for every position), go to shorter ones while it
doesn't get on with the piece before, and step back where none does.  A bit field notes
positions that led nowhere, which keeps the work in proportion to the text.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tracecast.llm.columns import add_columns, map_rows, quoted
from tracecast.llm.textscan import text_bytes, text_runs

SPACE = "▁"  # stands for a blank inside pieces
CACHED_LENGTH = 64  # characters of a stretch of text whose pieces are remembered, at most
CACHED_STRETCHES = 250_000
CACHED_PAIRS = 500_000


def _replace_each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("each-byte", _replace_each_byte)


class PieceCodec:
    """Encoder and decoder for a BPE model with byte fallback, without begin or end marks.

    Characters that no piece has are ids below -1 (their code point, negated, less two)
    until they are written as bytes.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in ids]
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(model.is_byte, self.byte_ids)):
            raise ValueError("the model has no piece for some bytes")
        marks = {i for i in ids if model.is_control(i) or model.is_unknown(i)}
        usable = [i for i in ids if i not in marks and not model.is_byte(i) and not model.is_unused(i)]
        self.id_of = {self.pieces[i]: i for i in usable}
        self.score = {self.pieces[i]: model.get_score(i) for i in usable}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.id_of.items():
            self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        self.longest_piece = max(map(len, self.id_of))
        self.stretches = self._independent_stretches().findall
        self.known: dict[str, bytes] = {}
        self.fitting: dict[int, bool] = {}
        self.surface = [piece.replace(SPACE, " ").encode() for piece in self.pieces]
        for b, i in enumerate(self.byte_ids):
            self.surface[i] = bytes([b])
        for i in marks:
            self.surface[i] = " ⁇ ".encode() if model.is_unknown(i) else b""
        self.controls = {i for i in marks if model.is_control(i)}

    def _independent_stretches(self) -> re.Pattern[str]:
        """Stretches of a text that no merge can cross, so that each has its own pieces wherever it stands.

        They end before blanks if no piece has a blank after another character, and
        between letters and other characters as far as no piece holds both.
        """
        if any(SPACE in piece.lstrip(SPACE) for piece in self.id_of):
            return re.compile("(?s).+")
        beside: dict[str, set[str]] = {}
        for piece in self.id_of:
            for a, b in zip(piece.lstrip(SPACE), piece.lstrip(SPACE)[1:]):
                beside.setdefault(a, set()).add(b)
                beside.setdefault(b, set()).add(a)
        letters, found = {"e"}, ["e"]
        while found:
            fresh = beside.get(found.pop(), set()) - letters
            letters |= fresh
            found += fresh
        own = "".join(map(re.escape, sorted(letters)))
        return re.compile(f"{SPACE}*[{own}]+|{SPACE}*[^{own}{SPACE}]+|{SPACE}+")

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by merging: the best-scored pair first, of equal ones the leftmost."""
        parts = list(text)
        while True:
            scored = [(-self.score[a + b], at) for at, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score]
            if not scored:
                return parts
            at = min(scored)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _text(self, token: int) -> str:
        return self.pieces[token] if token >= 0 else "" if token == -1 else chr(-token - 2)

    def fits(self, before: int, token: int) -> bool:
        """True if merging the characters of both tokens gives the two again; -1 is the start of the text."""
        if len(self.fitting) >= CACHED_PAIRS:
            self.fitting.clear()
        both = [self._text(t) for t in (before, token) if t != -1]
        fit = self.fitting[before << 32 | token & 0xFFFFFFFF] = self.merge("".join(both)) == both
        return fit

    def _longest(self, text: str, at: int) -> tuple[int, int]:
        """The longest token at a position, as (length, id)."""
        for end, found in self.automaton.iter_long(text[at : at + self.longest_piece]):
            if end + 1 == found[0]:
                return found
            break
        return 1, -2 - ord(text[at])

    def _shorter(self, text: str, at: int, length: int) -> tuple[int, int] | None:
        """The next shorter token at a position, as (length, id)."""
        for n in range(length - 1, 0, -1):
            token = self.id_of.get(text[at : at + n])
            if token is not None:
                return n, token
        return (1, -2 - ord(text[at])) if length > 1 and text[at] not in self.id_of else None

    def backtrack(self, text: str) -> list[int]:
        """Tokens of a text of any length."""
        end_of_text = len(text)
        failed: bytearray | None = None  # a bit for each position that no tokens lead on from
        tokens, lengths, at, last = [], [], 0, -1
        known_fit = self.fitting.get
        while True:
            length, token = self._longest(text, at)
            while True:
                end = at + length
                if not (failed and failed[end >> 3] >> (end & 7) & 1):
                    fit = known_fit(last << 32 | token & 0xFFFFFFFF)
                    if fit or fit is None and self.fits(last, token):
                        break
                shorter = self._shorter(text, at, length)
                while shorter is None:
                    failed = failed or bytearray(end_of_text // 8 + 1)
                    failed[at >> 3] |= 1 << (at & 7)
                    length = lengths.pop()
                    tokens.pop()
                    at -= length
                    last = tokens[-1] if tokens else -1
                    shorter = self._shorter(text, at, length)
                length, token = shorter
            tokens.append(token)
            lengths.append(length)
            if end == end_of_text:
                return tokens
            at, last = end, token

    def _stretch_ids(self, stretch: str) -> bytes:
        ids: list[int] = []
        for token in self.backtrack(stretch):
            ids.extend([token] if token >= 0 else [self.byte_ids[b] for b in chr(-token - 2).encode()])
        packed = array("i", ids).tobytes()
        if len(stretch) <= CACHED_LENGTH:
            if len(self.known) >= CACHED_STRETCHES:
                self.known.clear()
            self.known[stretch] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of a text as 32-bit integers, with a blank in front as the library has it; an empty text has none."""
        if not text:
            return b""
        known = self.known.get
        return b"".join([known(s) or self._stretch_ids(s) for s in self.stretches(SPACE + text.replace(" ", SPACE))])

    def decode(self, ids: Iterable[int]) -> str:
        """The text of some ids, without the blank in front.  Each byte that is no UTF-8 becomes U+FFFD."""
        ids = list(ids)
        if not self.controls.isdisjoint(ids):
            return self._decode_around_marks(ids)
        return self._surface(ids)[bool(ids) and self.pieces[ids[0]].startswith(SPACE) :]

    def _surface(self, ids: list[int]) -> str:
        return b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "each-byte")

    def _decode_around_marks(self, ids: list[int]) -> str:
        """Begin and end marks have no text; bytes on both sides of one are no character together."""
        parts: list[list[int]] = [[]]
        for i in ids:
            parts.append([]) if i in self.controls else parts[-1].append(i)
        parts = [part for part in parts if part]
        return "".join(map(self._surface, parts))[bool(parts) and self.pieces[parts[0][0]].startswith(SPACE) :]


def id_lists(packed: list[bytes]) -> pa.Array:
    """An Arrow column of lists of ids from 32-bit integers."""
    offsets = np.concatenate([[0], np.cumsum([len(ids) // 4 for ids in packed], dtype=np.int64)])
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(np.frombuffer(b"".join(packed), dtype=np.int32)))


def encode_pieces(rows: DataFrame, model_file: str, decoded: bool = False) -> DataFrame:
    """Add ``piece_ids``, the ids of every row's whole ``text``; null and empty texts have none.

    With ``decoded`` the text that those ids give is added too, which saves a second pass.
    All other columns and repeated rows pass through; columns with the names of the added
    ones are replaced.  ``model_file`` must be readable on every executor.
    """
    added = {"piece_ids": "array<int>"} | ({"decoded": "string"} if decoded else {})
    kept = [c for c in rows.columns if c not in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        codec = PieceCodec(model_file)
        for batch in batches:
            _, bounds = text_bytes(batch.column("text"))
            for lo, hi in text_runs(bounds):
                part = batch.slice(lo, hi - lo)
                ids = [codec.encode(text or "") for text in part.column("text").to_pylist()]
                texts = [pa.array([codec.decode(memoryview(own).cast("i")) for own in ids], pa.string())] if decoded else []
                yield [*[part.column(c) for c in kept], id_lists(ids), *texts]

    return map_rows(rows.select(*[quoted(c) for c in kept]), kept, added, run)


def decode_pieces(rows: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text of the ids in ``piece_ids``; a null or empty list gives an empty text."""

    def start():
        codec = PieceCodec(model_file)

        def decode(batch: pa.RecordBatch) -> list[pa.Array]:
            column = batch.column("piece_ids")
            flat, offsets = column.flatten().tolist(), np.concatenate([[0], np.cumsum(column.value_lengths().fill_null(0).to_numpy())]).tolist()
            return [pa.array([codec.decode(flat[a:b]) for a, b in zip(offsets, offsets[1:])], pa.string())]

        return decode

    return add_columns(rows, {"decoded": "string"}, start)
