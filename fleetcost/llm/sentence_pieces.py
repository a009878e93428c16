"""Encoding texts with merge-type sentencepiece vocabularies, and decoding ids again.

A text is a row of characters at first. An agenda holds every adjacent pair of
symbols that together form a piece; the pair with the highest score is merged,
of equal scores the leftmost, and the new symbol's pairs join the agenda, until
it is empty. Characters without a piece become their UTF-8 bytes.

No piece runs from another character into a space, and hardly any from a word
into a punctuation mark. Texts are therefore cut there, and every distinct
segment goes through the agenda once per worker. The sentencepiece library
encodes each batch of new segments as well, and a difference stops the job.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetcost.llm.words import byte_batches

SPACE = "▁"
#: A word with the spaces or marks before it, and a word up to the next space.
_SEGMENT, _SPACED = re.compile(f"(?:{SPACE}+[^\\w{SPACE}]*|[^\\w{SPACE}]+)\\w*"), re.compile(f"{SPACE}+[^{SPACE}]*")
_WORD_INTO_MARK = re.compile(f"\\w(?=([^\\w{SPACE}]))")
#: Segments remembered per worker, about 200 MB; a full memory is emptied, which changes no result.
REMEMBERED = 800_000
BATCH_BYTES = 1 << 20


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}i", *ids)


class PieceEncoder:
    """Token ids of texts, for vocabularies that leave texts as they are and put a space before them."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self._library = model = SentencePieceProcessor(model_file=model_file)
        usual = [k for k in range(len(model)) if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k))]
        self._ids = {model.id_to_piece(k): k for k in usual}
        self._ranks = {piece: -model.get_score(k) for piece, k in self._ids.items()}
        #: Where a piece does run from a word into a mark, a text is cut at spaces only.
        joined = {m[0] + m[1] for piece in self._ids for m in _WORD_INTO_MARK.finditer(piece)}
        self._joined = re.compile("|".join(map(re.escape, sorted(joined))) or "(?!)")
        self._bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if model.encode("a  b ") != self._encode_whole(f"{SPACE}a{SPACE}{SPACE}b{SPACE}") or any(SPACE in piece.lstrip(SPACE) for piece in self._ids):
            raise ValueError(f"{model_file} is not a merge-type vocabulary with byte pieces and spaces kept at the start of words")
        self._seen: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian signed 32-bit integers."""
        if len(self._seen) > REMEMBERED:
            self._seen.clear()
        parts = [self._segments(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        self._learn(list({segment for segments in parts for segment in segments if segment not in self._seen}))
        return [b"".join(map(self._seen.__getitem__, segments)) for segments in parts]

    def _segments(self, text: str) -> list[str]:
        return (_SPACED if self._joined.search(text) else _SEGMENT).findall(text)

    def _learn(self, segments: list[str]) -> None:
        # The library begins every text with a space of its own, so each segment follows a word here.
        before = self._encode_whole(f"{SPACE}a")
        for segment, expected in zip(segments, self._library.encode(["a" + s for s in segments], num_threads=1), strict=True):
            ids = self._encode_whole(segment)
            if before + ids != expected:
                raise ValueError(f"the sentencepiece library encodes {segment!r} as {expected[len(before) :]}, not as {ids}")
            self._seen[segment] = _pack(ids)

    def _encode_whole(self, text: str) -> list[int]:
        ids = []
        for symbol in self._merge(text):
            known = self._ids.get(symbol)
            ids.extend([self._bytes[b] for b in symbol.encode()] if known is None else [known])
        return ids

    def _merge(self, text: str) -> list[str]:
        """The pieces of ``text``; a symbol stands where its first character stood, and merged ones leave gaps."""
        ranks, symbols, end = self._ranks, list(text), len(text)
        following, previous = list(range(1, end + 1)), list(range(-1, end))
        agenda = [(ranks[pair], k, pair) for k in range(end - 1) if (pair := text[k : k + 2]) in ranks]
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            right = following[left]
            if not symbols[left] or right == end or symbols[left] + symbols[right] != pair:
                continue  # one of the two has been merged with another symbol since
            symbols[left], symbols[right] = pair, ""
            after = following[left] = following[right]
            previous[after] = left
            if after < end and (wider := pair + symbols[after]) in ranks:
                heappush(agenda, (ranks[wider], left, wider))
            before = previous[left]
            if before >= 0 and (wider := symbols[before] + pair) in ranks:
                heappush(agenda, (ranks[wider], before, wider))
        return [symbol for symbol in symbols if symbol]


@lru_cache(maxsize=2)
def _encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


def _encode(texts: pa.Array, model_file: str) -> pa.Array:
    texts, encoder = texts.fill_null(""), _encoder(model_file)
    rows = [row for lo, hi in byte_batches(texts, BATCH_BYTES) for row in encoder.encode(texts.slice(lo, hi - lo).to_pylist())]
    ends = np.cumsum([0] + [len(row) // 4 for row in rows])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), "<i4")))


@lru_cache(maxsize=2)
def _surfaces(model_file: str) -> pa.Array:
    """The bytes that each id stands for, spaces still marked."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)

    def surface(k: int) -> bytes:
        if model.is_control(k):
            return b""
        if model.is_unknown(k):
            return model.decode([k]).encode()
        piece = model.id_to_piece(k)
        return bytes([int(piece[3:-1], 16)]) if model.is_byte(k) else piece.encode()

    return pa.array([surface(k) for k in range(len(model))], pa.large_binary())


def _readable(text: bytes) -> str:
    """UTF-8 text in which every byte that belongs to no character is marked."""
    out, at = [], 0
    while at < len(text):
        try:
            out.append(text[at:].decode())
            break
        except UnicodeDecodeError as error:
            out.append(text[at : at + error.start].decode() + "�" * (error.end - error.start))
            at += error.end
    return "".join(out)


def _decode(rows: pa.Array, model_file: str) -> pa.Array:
    pieces = pa.LargeListArray.from_arrays(pc.cast(rows.offsets, pa.int64()), _surfaces(model_file).take(rows.values), mask=rows.is_null() if rows.null_count else None)
    whole = pc.binary_join(pieces, pa.scalar(b"", pa.large_binary()))
    whole = pc.replace_substring_regex(whole, r"\A\xE2\x96\x81", "", max_replacements=1)
    whole = pc.replace_substring(whole, SPACE.encode(), b" ")
    try:
        return whole.cast(pa.large_string()).cast(pa.string())
    except pa.ArrowInvalid:  # bytes that form no character
        return pa.array([None if row is None else _readable(row) for row in whole.to_pylist()], pa.string())


def encode(text: Column | str, model_file: str) -> Column:
    """Token ids of a text, without begin and end ids; null and empty texts have none."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _encode(texts, model_file)

    return ids(text)


def decode(ids: Column | str, model_file: str) -> Column:
    """The text that token ids stand for, without the space that encoding puts before it; null has no text."""

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            yield _decode(rows, model_file)

    return text(ids)


def round_trip(text: Column | str, model_file: str) -> Column:
    """``ids`` of a text and the text ``decoded`` from them, in one pass through the worker."""

    @F.arrow_udf("ids array<int>, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            done = []
            for lo, hi in byte_batches(texts) if len(texts) else [(0, 0)]:
                ids = _encode(texts.slice(lo, hi - lo), model_file)
                done.append(pa.StructArray.from_arrays([ids, _decode(ids, model_file)], ["ids", "decoded"]))
            yield pa.concat_arrays(done)

    return both(text)
