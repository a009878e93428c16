"""Finding benchmark passages in documents, also edited ones.

Texts are compared as lower-case words with single blanks between them. Runs of
a few bytes that a document shares with an item are counted per alignment of
the two. Where enough of them agree, a lower bound of the edit distance is
computed for many places at once, and what is left is confirmed by the exact
edit distance to the whole item. Byte runs need no word boundaries, so scripts
without blanks are searched in the same way.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcost.llm.words import byte_batches

#: Items with fewer words and fewer bytes are everyday phrases, a few edits away from many others: only exact copies count.
MIN_EDITED_WORDS, MIN_EDITED_BYTES = 8, 40
MAX_EDITS = 0.2
#: Share of the copies with ``MAX_EDITS`` edits at random places that have to be found.
RECALL = 0.99
GRAM_SIZES = (7, 6, 5, 4, 3, 2, 1)
#: Alignments of a text and an item are counted together in bands of so many bytes.
BAND = 32
ITEMS_PER_BLOCK = 2000
_CELLS = 1 << 22
_SLOT_BITS = 20
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_ID_TYPES = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string()}
#: Combining marks belong to the letter before them, as the vowel signs of Thai and Hindi do.
_MARKS = "".join(c for c in map(chr, range(0x300, 0xFE00)) if unicodedata.category(c)[0] == "M")
#: Gaps other than a single blank.
_GAPS = re.compile(rf"[^\w {_MARKS}][^\w{_MARKS}]*| [^\w{_MARKS}]+")
#: A character of a script that puts blanks between words: not Thai, Lao, Burmese, Khmer, Japanese or Chinese.
_SPACED = "[^ \u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]"


def plain(text: str) -> str:
    """Lower-case words with single blanks between them."""
    return _GAPS.sub(" ", text.lower().replace("_", " ")).strip()


def allows_edits(item: str) -> bool:
    """Whether edited copies of a plain item show a leak."""
    return item.count(" ") + 1 >= MIN_EDITED_WORDS or len(item.encode()) >= MIN_EDITED_BYTES


def whole_words(item: str) -> re.Pattern:
    """Finds a plain item where it does not begin or end inside a word."""
    before, after = (rf"(?<!{_SPACED})", rf"(?!{_SPACED})")
    return re.compile((before if re.match(_SPACED, item[0]) else "") + re.escape(item) + (after if re.match(_SPACED, item[-1]) else ""))


@lru_cache(maxsize=4096)
def _intact_grams(n_chars: int, quarter_bytes: int) -> tuple[int, int]:
    edits = int(MAX_EDITS * n_chars)
    places = np.sort(np.random.default_rng(n_chars).random((4000, n_chars)).argsort(axis=1)[:, :edits], axis=1)
    gaps = np.diff(places, axis=1, prepend=-1, append=n_chars) - 1
    for size in GRAM_SIZES:
        intact = np.maximum(gaps * quarter_bytes // 4 - size + 1, 0).sum(axis=1)
        least = int(np.quantile(intact, 1 - RECALL, method="lower"))
        if least:
            break
    return size, max(1, least)


def gram_rule(item: str) -> tuple[int, int]:
    """The longest byte runs, and how many of them, that ``RECALL`` of the edited copies still share with an item."""
    # Lengths are rounded down to a few steps, which asks for fewer runs than the item would allow.
    n = min(len(item), 2048)
    step = max(0, n.bit_length() - 5)
    return _intact_grams(n >> step << step, 4 * len(item.encode()) // len(item))


def _grams(data: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` bytes from each byte on, as one number."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray((len(data),), "<u8", padded, strides=(1,)) & np.uint64((1 << 8 * size) - 1)


class GramTable(NamedTuple):
    """Byte runs of items by hash slot: the item and the place in it of each."""

    size: int
    first: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, size: int, runs: list[tuple[int, np.ndarray]]) -> GramTable:
        slots = np.concatenate([cls.slots(grams) for _, grams in runs])
        item = np.repeat([i for i, _ in runs], [len(grams) for _, grams in runs])
        place = np.concatenate([np.arange(len(grams)) for _, grams in runs])
        order = np.argsort(slots, kind="stable")
        return cls(size, np.searchsorted(slots[order], np.arange((1 << _SLOT_BITS) + 1)).astype(np.int32), item[order], place[order])

    @staticmethod
    def slots(grams: np.ndarray) -> np.ndarray:
        return ((grams * _SPREAD) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)

    def hits(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte in ``data`` and entry of this table, for every run that both have."""
        slots = self.slots(_grams(data, self.size))
        count = self.first[slots + 1] - self.first[slots]
        at = np.flatnonzero(count)
        count, entry = count[at], self.first[slots[at]]
        return np.repeat(at, count), np.arange(count.sum()) + np.repeat(entry - np.cumsum(count) + count, count)


class Index(NamedTuple):
    """Plain items and what is needed to find them."""

    items: list[str]
    least: np.ndarray
    edited: list[GramTable]
    exact: list[GramTable]
    #: Per 64 characters of an item, the places of each character, told apart by their lowest eight bits.
    masks: np.ndarray
    first_mask: np.ndarray


@lru_cache(maxsize=2)
def _index(texts: tuple[str, ...]) -> Index:
    items = [plain(t) for t in texts]
    least = np.ones(len(items), np.int64)
    edited: dict[int, list] = {}
    exact: dict[int, list] = {}
    masks, first_mask = [np.zeros(256, np.uint64)], np.zeros(len(items), np.int64)
    for k, item in enumerate(items):
        data = np.frombuffer(item.encode(), np.uint8)
        if allows_edits(item):
            size, least[k] = gram_rule(item)
            edited.setdefault(size, []).append((k, _grams(data, size)[: len(data) - size + 1]))
            first_mask[k] = len(masks)
            codes = _low_bytes(item)
            for lo in range(0, len(item), 64):
                masks.append(np.zeros(256, np.uint64))
                np.bitwise_or.at(masks[-1], codes[lo : lo + 64], np.uint64(1) << np.arange(len(codes[lo : lo + 64]), dtype=np.uint64))
        elif item:
            size = min(8, len(data))
            exact.setdefault(size, []).append((k, _grams(data, size)[:1]))
    tables = ([GramTable.of(size, runs) for size, runs in by_size.items()] for by_size in (edited, exact))
    return Index(items, least, *tables, np.array(masks).ravel(), first_mask)


def _low_bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint8)


def edits_inside(pattern: str, text: str) -> int:
    """Fewest edits that turn ``pattern`` into some part of ``text``, by bit-parallel dynamic programming."""
    rows = {}
    for i, c in enumerate(pattern):
        rows[c] = rows.get(c, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, score = full, 0, len(pattern)
    best = score
    for c in text:
        equal = rows.get(c, 0)
        vertical = equal | down
        horizontal = (((equal & up) + up) ^ up) | equal
        more, less = down | ~(horizontal | up) & full, up & horizontal
        score += bool(more & top) - bool(less & top)
        more, less = more << 1, less << 1
        up, down = (less | ~(vertical | more)) & full, more & vertical & full
        best = min(best, score)
    return best


def _fewest_edits(masks: np.ndarray, row: np.ndarray, length: np.ndarray, codes: np.ndarray, at: np.ndarray, steps: int) -> np.ndarray:
    """``edits_inside`` for many patterns of up to 64 characters, each in the ``steps`` characters from ``at`` on."""
    up, down = np.full(len(at), ~np.uint64(0)), np.zeros(len(at), np.uint64)
    last, one = (length - 1).astype(np.uint64), np.uint64(1)
    score = length.copy()
    best = score.copy()
    for step in range(steps):
        equal = masks[row + codes[at + step]]
        vertical = equal | down
        horizontal = (((equal & up) + up) ^ up) | equal
        more, less = down | ~(horizontal | up), up & horizontal
        score += ((more >> last) & one).astype(np.int64) - ((less >> last) & one).astype(np.int64)
        more, less = more << one, less << one
        up, down = less | ~(vertical | more), more & vertical
        np.minimum(best, score, out=best)
    return best


def _near(index: Index, codes: np.ndarray, item: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Which places may hold their item: the parts of an item never need more edits than the whole."""
    keep = np.ones(len(item), bool)
    size = np.array([len(i) for i in index.items])
    order = np.argsort(size[item], kind="stable")
    for lo in range(0, len(order), 4096):
        left = order[lo : lo + 4096]
        total = np.zeros(len(left), np.int64)
        part = 0
        while len(left):
            n = size[item[left]]
            spare = int(MAX_EDITS * n.max())
            steps = 64 + 2 * BAND + 2 * spare
            at = np.clip(begin[left] - spare + 64 * part, 0, max(0, len(codes) - steps))
            length = np.minimum(64, n - 64 * part)
            total += _fewest_edits(index.masks, 256 * (index.first_mask[item[left]] + part), length, codes, at, min(steps, len(codes)))
            far = total > MAX_EDITS * n
            keep[left[far]] = False
            part += 1
            go_on = ~far & (n > 64 * part)
            left, total = left[go_on], total[go_on]
    return keep


def _alignments(index: Index, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Items, and the first byte of the two bands where each would begin, with enough shared byte runs."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for table in index.edited:
        names, local = np.unique(table.item, return_inverse=True)
        longest = int(table.place.max()) + table.size
        reach = longest + int(2 * MAX_EDITS * longest) + 2 * BAND
        step = max(reach, _CELLS * BAND // len(names) // 4)
        shift = -(-longest // BAND) * BAND
        for lo in range(0, len(data), step):
            piece = data[lo : lo + step + reach]
            at, entry = table.hits(piece)
            bands = (len(piece) + shift) // BAND + 2
            count = np.bincount(local[entry] * bands + (at - table.place[entry] + shift) // BAND, minlength=len(names) * bands).reshape(len(names), bands)
            count[:, :-1] += count[:, 1:].copy()
            item, band = np.nonzero(count >= index.least[names][:, None])
            found.append((names[item], lo + band * BAND - shift))
    item, begin = (np.concatenate(column) for column in zip(*found, strict=True))
    return item, begin


def leaks_in(texts: list[str], index: Index) -> dict[tuple[int, int], int]:
    """Fewest edits by text and item, for every item that a text contains."""
    texts = [plain(t) for t in texts]
    joined = " ".join(texts) + " "
    data = np.frombuffer(joined.encode(), np.uint8)
    first = np.cumsum([0, *(len(t) + 1 for t in texts)])
    char = np.cumsum((data & 0xC0) != 0x80, dtype=np.int32) - 1
    best: dict[tuple[int, int], int] = {}
    for table in index.exact:
        at, entry = table.hits(data)
        pairs = np.unique((np.searchsorted(first, char[at], side="right") - 1) * len(index.items) + table.item[entry])
        for text, item in zip(*(column.tolist() for column in np.divmod(pairs, len(index.items))), strict=True):
            if index.items[item] in texts[text] and whole_words(index.items[item]).search(texts[text]):
                best[text, item] = 0
    item, begin = _alignments(index, data)
    begin = np.where(begin < 0, begin, char[np.clip(begin, 0, len(char) - 1)])
    near = _near(index, _low_bytes(joined), item, begin)
    for k, at in zip(item[near].tolist(), begin[near].tolist(), strict=True):
        pattern = index.items[k]
        allowed = int(MAX_EDITS * len(pattern))
        lo, hi = at - allowed, at + len(pattern) + 2 * BAND + allowed
        for text in range(max(0, int(np.searchsorted(first, lo, side="right")) - 1), min(len(texts), int(np.searchsorted(first, hi)))):
            if len(texts[text]) >= len(pattern) - allowed and best.get((text, k)) != 0:
                edits = edits_inside(pattern, texts[text][max(0, lo - int(first[text])) : max(0, hi - int(first[text]))])
                if edits <= allowed:
                    best[text, k] = min(edits, best.get((text, k), edits))
    return best


def find_leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document and benchmark item that the document contains: ``item_id`` and the number of ``edits``.

    An item counts as contained when at most a fifth of its characters have to
    be edited to find it, whatever the case, punctuation and white space. Of
    copies with that many edits at random places, ``RECALL`` are found, and
    more of those with fewer edits. Items under eight words and 40 bytes have
    to occur exactly, as whole words. Null texts and items without letters or
    digits match nothing. The benchmark is read in blocks of bounded size, each
    searched for in all documents.
    """
    items = benchmark.filter(F.length("text") > 0).select("item_id", "text").distinct()
    blocks = max(1, -(-items.count() // ITEMS_PER_BLOCK))
    dealt = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    found = [_find_block(documents, dealt.filter(F.col("block") == b).orderBy("item_id", "text").collect(), benchmark, id_column, text_column) for b in range(blocks)]
    leaks = found[0]
    for more in found[1:]:
        leaks = leaks.union(more)
    return leaks


def _find_block(documents: DataFrame, rows: list, benchmark: DataFrame, id_column: str, text_column: str) -> DataFrame:
    ids, texts = [r["item_id"] for r in rows], tuple(r["text"] for r in rows)
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"{id_column} {documents.schema[id_column].dataType.simpleString()}, item_id {item_type}, edits int"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _index(texts)
        for batch in batches:
            for lo, hi in byte_batches(batch.column(1)):
                best = leaks_in([t or "" for t in batch.column(1).slice(lo, hi - lo).to_pylist()], index)
                if best:
                    keys = batch.column(0).take(pa.array([lo + text for text, _ in best]))
                    yield pa.RecordBatch.from_arrays([keys, pa.array([ids[item] for _, item in best], _ID_TYPES.get(item_type)), pa.array(list(best.values()), pa.int32())], [id_column, "item_id", "edits"])

    return documents.select(id_column, text_column).mapInArrow(search, schema)
