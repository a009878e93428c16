"""Token counts and token ids of whole texts, by the tokenizers and sentencepiece libraries.

Byte-pair encoders spend most of their time on words they have already seen.
Texts are therefore split at boundaries where no token can cross, each
distinct segment is encoded once per worker, and counts or ids are put
together from the segments.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcost.llm.words import byte_batches

#: Characters that tokenizer patterns treat as white space.
_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space starts a new token after anything else, so a text can be cut before it.
_SEGMENT = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_CUT = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")
#: A Latin letter and ASCII punctuation after it never share a token. Apostrophes can open one with letters ('s).
_WORD_AND_MARKS = re.compile(f"([{_SPACE}]*[^\\W\\d_]*[A-Za-zÀ-ÖØ-öø-ÿ])([!-&(-/:-@\\[-`{{-~]+)")
#: Characters that str.split() takes for white space, but tokenizer patterns do not.
_SEPARATORS = re.compile("[\x1c-\x1f]")
LONG_TEXT = 1 << 20
BATCH_BYTES = 1 << 16
#: Segments remembered per worker, about 200 MB; a full memory is emptied, which changes no result.
REMEMBERED = 800_000


class SegmentEncoder:
    """Encodes texts from remembered segments.

    For tokenizers whose pattern separates letters, digits, punctuation and
    white space, as byte-level and word-end vocabularies do. ``value`` makes
    what is kept of an encoding, ``join`` puts a text's values together.
    """

    def __init__(self, path: str, value: Callable, join: Callable):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        #: Where white space gives no tokens, segments are the words between it; where case is ignored, words differ by more than case.
        self._words_only = not self._tokenizer.encode("a\n a", add_special_tokens=False).ids[2:]
        self._ignores_case = self._tokenizer.normalizer is not None and self._tokenizer.normalizer.normalize_str("AZ") == "az"
        self._value, self._join, self._seen = value, join, {}

    def encode(self, texts: list[str]) -> list:
        if len(self._seen) > REMEMBERED:
            self._seen.clear()
        parts = [text.split() if self._words_only and not _SEPARATORS.search(text) else _SEGMENT.findall(text) for text in texts]
        self._learn({s for segments in parts for s in segments if s not in self._seen})
        return [self._join(map(self._seen.__getitem__, segments)) for segments in parts]

    def _learn(self, new: set[str]) -> None:
        lowered = {s: low for s in new if s.isascii() and (low := s.lower()) != s} if self._ignores_case else {}
        self._learn_spelled((new - lowered.keys()).union(low for low in lowered.values() if low not in self._seen))
        for segment, low in lowered.items():
            self._seen[segment] = self._seen[low]

    def _learn_spelled(self, new: set[str]) -> None:
        split = {s: m.groups() for s in new if (m := _WORD_AND_MARKS.fullmatch(s))}
        whole = new - split.keys()
        whole.update(p for pair in split.values() for p in pair if p not in self._seen)
        batch, size = [], 0
        for segment in whole:
            batch.append(segment)
            size += len(segment)
            if size >= BATCH_BYTES:
                self._encode_batch(batch)
                batch, size = [], 0
        self._encode_batch(batch)
        for segment, pair in split.items():
            self._seen[segment] = self._join(map(self._seen.__getitem__, pair))

    def _encode_batch(self, batch: list[str]) -> None:
        for segment, encoding in zip(batch, self._tokenizer.encode_batch_fast(batch, add_special_tokens=False), strict=True):
            self._seen[segment] = self._value(encoding)


def pieces(text: str, limit: int = LONG_TEXT) -> Iterator[str]:
    """``text`` in parts of about ``limit`` characters, cut only where no token can cross."""
    start = 0
    while len(text) - start > limit and (cut := _CUT.search(text, start + limit)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


@lru_cache(maxsize=4)
def _counter(path: str) -> Callable[[list[str]], list[int]]:
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)]
    encoder = SegmentEncoder(path, len, sum)

    def count(texts: list[str]) -> list[int]:
        parts = [(k, part) for k, text in enumerate(texts) for part in pieces(text)]
        totals = np.zeros(len(texts), np.int64)
        np.add.at(totals, [k for k, _ in parts], encoder.encode([part for _, part in parts]))
        return totals.tolist()

    return count


@lru_cache(maxsize=4)
def id_encoder(path: str) -> SegmentEncoder:
    """An encoder giving each text's token ids as little-endian unsigned 32-bit bytes."""
    return SegmentEncoder(path, lambda e: np.array(e.ids, "<u4").tobytes(), b"".join)


def token_count(text: Column | str, tokenizer_file: str) -> Column:
    """Number of tokens of a text, without begin, end or added tokens; null counts as empty."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _counter(tokenizer_file)
        for texts in batches:
            texts = texts.fill_null("")
            counts = [n for lo, hi in byte_batches(texts) for n in encode(texts.slice(lo, hi - lo).to_pylist())]
            yield pa.array(counts, pa.int64())

    return count(text)


def count_tokens(documents: DataFrame, tokenizer_file: str, limit: int = 1024, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Byte and token counts of every text, and whether it is over ``limit`` tokens.

    Null and empty texts have no bytes and no tokens. Repeated rows give
    repeated results; other columns are not read.
    """
    text = F.coalesce(text_column, F.lit(""))
    counted = documents.select(id_column, F.octet_length(text).cast("long").alias("n_bytes"), token_count(text, tokenizer_file).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
