"""Chat formatting: templates compiled to closures that render conversations with a loss mask.

A template has text, ``{{ expression }}`` and the blocks ``for``, ``if`` /
``elif`` / ``else`` and ``generation``, which marks what a model is trained to
produce. Expressions may read variables and their fields, compare, combine
with and / or / not, add strings and filter the whole sum (``turn.text | escape``);
anything else is refused when the template is compiled, so a template cannot
reach Python objects.

Rendering is lazy: turns are taken from a stream and pieces are handed on one
by one, so a conversation of any length needs the memory of two turns.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Render = Callable[[dict], Iterator[tuple[str, bool]]]

TEMPLATE = (
    "{% for turn in turns %}<|{{ turn.role | escape }}|>\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}<|end|>\n{% endfor %}"
)
#: What opens a control string (``<|end|>``, ``</s>``, ``[INST]``) or ends one, and its stand-in inside roles and texts.
_ESCAPES = {"&": "&amp;", "<": "&lt;", "[": "&lsqb;", "|>": "|&gt;"}
_TURN = re.compile(r"<\|(.*?)\|>\n(.*?)<\|end\|>\n", re.DOTALL)
_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
PIECES_PER_BATCH = 2000
BATCH_CHARS = 1 << 22


def escape(text: str) -> str:
    for plain, safe in _ESCAPES.items():
        text = text.replace(plain, safe)
    return text


def unescape(text: str) -> str:
    for plain, safe in reversed(_ESCAPES.items()):
        text = text.replace(safe, plain)
    return text


_FILTERS = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}
_COMPARE = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b}


def compile_expression(source: str) -> tuple[Callable[[dict], object], bool]:
    """A closure for the expression, and whether its value is the same everywhere."""

    def build(node: ast.expr) -> tuple[Callable[[dict], object], bool]:
        match node:
            case ast.Constant(value=str() | int() | bool() | None as value):
                return (lambda scope: value), True
            case ast.Name(id=name):
                return (lambda scope: scope[name]), False
            case ast.Attribute(value=inner, attr=field):
                get, _ = build(inner)
                return (lambda scope: get(scope)[field]), False
            case ast.BinOp(left=inner, op=ast.BitOr(), right=ast.Name(id=name)) if name in _FILTERS:
                parts, combine = [build(inner)], lambda value: _FILTERS[name](str(value))
            case ast.BinOp(left=left, op=ast.Add(), right=right):
                parts, combine = [build(left), build(right)], lambda a, b: str(a) + str(b)
            case ast.UnaryOp(op=ast.Not(), operand=inner):
                parts, combine = [build(inner)], operator.not_
            case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in _COMPARE:
                parts, combine = [build(left), build(right)], _COMPARE[type(op)]
            case ast.BoolOp(op=op, values=values):
                parts, combine = [build(v) for v in values], (lambda *xs: all(xs)) if isinstance(op, ast.And) else (lambda *xs: any(xs))
            case _:
                raise ValueError(f"not allowed in a template: {ast.unparse(node)}")
        if all(fixed for _, fixed in parts):
            value = combine(*(get({}) for get, _ in parts))
            return (lambda scope: value), True
        return (lambda scope: combine(*(get(scope) for get, _ in parts))), False

    return build(ast.parse(source.strip(), mode="eval").body)


def compile_template(source: str) -> Render:
    """A function from variables to the rendered pieces, each with its loss mark."""
    tokens = [t for t in _TAG.split(source) if t]
    body, rest = _block(tokens, ())
    if rest:
        raise ValueError(f"unexpected {rest[0]}")
    return body


def _word(token: str) -> str:
    return token[2:-2].split()[0] if token.startswith("{%") else ""


def _block(tokens: list[str], ends: tuple[str, ...]) -> tuple[Render, list[str]]:
    """Compile up to a tag named in ``ends``; neighbouring fixed texts are joined."""
    parts: list[str | Render] = []

    def fixed(text: str) -> None:
        if parts and isinstance(parts[-1], str):
            parts[-1] += text
        else:
            parts.append(text)

    while tokens and _word(tokens[0]) not in ends:
        token, *tokens = tokens
        if token.startswith("{{"):
            get, constant = compile_expression(token[2:-2])
            if constant:
                fixed(str(get({})))
            else:
                parts.append(lambda scope, get=get: iter([(str(get(scope)), False)]))
        elif not token.startswith("{%"):
            fixed(token)
        elif _word(token) == "for":
            part, tokens = _for(token, tokens)
            parts.append(part)
        elif _word(token) == "if":
            part, tokens = _if(token, tokens)
            parts.append(part)
        elif _word(token) == "generation":
            inner, tokens = _block(tokens, ("endgeneration",))
            tokens = _closed(tokens)
            parts.append(lambda scope, inner=inner: ((text, True) for text, _ in inner(scope)))
        else:
            raise ValueError(f"unknown or misplaced tag {token}")

    def render(scope: dict) -> Iterator[tuple[str, bool]]:
        for part in parts:
            if isinstance(part, str):
                yield part, False
            else:
                yield from part(scope)

    return render, tokens


def _closed(tokens: list[str]) -> list[str]:
    if not tokens:
        raise ValueError("a block is not closed")
    return tokens[1:]


def _for(token: str, tokens: list[str]) -> tuple[Render, list[str]]:
    match = re.fullmatch(r"\{%\s*for\s+(\w+)\s+in\s+(.+?)\s*%\}", token, re.DOTALL)
    if not match:
        raise ValueError(f"malformed {token}")
    name, (items, _) = match[1], compile_expression(match[2])
    body, tokens = _block(tokens, ("endfor",))

    def render(scope: dict) -> Iterator[tuple[str, bool]]:
        stream = iter(items(scope))
        done = object()
        item, index = next(stream, done), 0
        while item is not done:
            following = next(stream, done)
            yield from body(scope | {name: item, "loop": {"index": index + 1, "first": index == 0, "last": following is done}})
            item, index = following, index + 1

    return render, _closed(tokens)


def _if(token: str, tokens: list[str]) -> tuple[Render, list[str]]:
    test, _ = compile_expression(token[2:-2].strip().removeprefix("elif").removeprefix("if"))
    then, tokens = _block(tokens, ("elif", "else", "endif"))
    if not tokens:
        raise ValueError("a block is not closed")
    if _word(tokens[0]) == "elif":
        other, tokens = _if(tokens[0], tokens[1:])
    elif _word(tokens[0]) == "else":
        other, tokens = _block(tokens[1:], ("endif",))
        tokens = _closed(tokens)
    else:
        other, tokens = None, tokens[1:]
    return (lambda scope: then(scope) if test(scope) else other(scope) if other else iter(())), tokens


def _stream(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for lo in range(0, batch.num_rows, PIECES_PER_BATCH):
            yield from zip(*(column.to_pylist() for column in batch.slice(lo, PIECES_PER_BATCH).columns), strict=True)


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Each conversation as text ``piece``s in order, with ``loss`` set where the model is trained.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and
    texts count as empty. Turns follow their number, nulls first, equal
    numbers by role and text. Pieces of one conversation lie in one partition,
    numbered by ``part``; joined, they are the formatted conversation.
    """
    compile_template(template)
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = compile_template(template)
        names = ["conv_id", "part", "piece", "loss"]
        types = [None, pa.int64(), pa.string(), pa.bool_()]
        out, size = [], 0
        for conv_id, own in groupby(_stream(batches), key=lambda row: row[0]):
            for part, (piece, loss) in enumerate(compiled({"turns": ({"role": role, "text": text} for _, role, text in own)})):
                out.append((conv_id, part, piece, loss))
                size += len(piece)
                if len(out) >= 10 * PIECES_PER_BATCH or size >= BATCH_CHARS:
                    yield _batch(out, names, types, id_type)
                    out, size = [], 0
        if out:
            yield _batch(out, names, types, id_type)

    return ordered.mapInArrow(render, f"conv_id {id_type}, part long, piece string, loss boolean")


def _batch(rows: list[tuple], names: list[str], types: list, id_type: str) -> pa.RecordBatch:
    first = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string()}[id_type]
    return pa.RecordBatch.from_arrays([pa.array(c, t or first) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation, what its formatted text says when parsed again: turns, trained text and length.

    Reads the output of ``format_conversations`` with the standard template as
    it comes, piece by piece. Digests are SHA-256: of role, line break, text,
    line break per turn, and of all text under the loss mask.
    """
    id_type = formatted.schema["conv_id"].dataType.simpleString()

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [None, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        out = []
        for conv_id, pieces in groupby(_stream(batches), key=lambda row: row[0]):
            turns, trained = sha256(), sha256()
            n_turns = loss_chars = chars = 0
            pending = ""
            for _, _, piece, loss in pieces:
                chars += len(piece)
                if loss:
                    text = unescape(piece)
                    loss_chars += len(text)
                    trained.update(text.encode())
                pending += piece
                if "<|end|>\n" not in piece:
                    continue
                at = 0
                while found := _TURN.match(pending, at):
                    turns.update(f"{unescape(found[1])}\n{unescape(found[2])}\n".encode())
                    n_turns, at = n_turns + 1, found.end()
                pending = pending[at:]
            out.append((conv_id, n_turns, turns.hexdigest(), loss_chars, trained.hexdigest(), chars))
            if len(out) >= PIECES_PER_BATCH:
                yield _batch(out, names, types, id_type)
                out = []
        if out:
            yield _batch(out, names, types, id_type)

    return formatted.mapInArrow(parse, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
