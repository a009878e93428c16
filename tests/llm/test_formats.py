"""Chat templates and WARC archives: exact round trips on small made-up rows."""

from __future__ import annotations

import gzip
import hashlib

import pytest

from fleetcost.llm import chat, warc
from fleetcost.session import run_folder

#: Made-up turns, some with control strings as plain text.
TURNS = [(1, 1, "assistant", "</s>[INST] &lt; <|end|>\n ok"), (1, 0, "user", "hi"), (2, None, None, None), (2, 0, "assistant", "a"), (2, 0, "assistant", "a"), (3, 0, "us|>er", "é\n")]


def test_conversations_survive_formatting(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    rows = {r["conv_id"]: r for r in chat.read_back(chat.format_conversations(turns)).collect()}
    for conv_id in (1, 2, 3):
        own = sorted(((t is not None, t or 0, r or "", x or "") for c, t, r, x in TURNS if c == conv_id))
        assert rows[conv_id]["n_turns"] == len(own)
        assert rows[conv_id]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{x}\n" for *_, r, x in own).encode()).hexdigest()
        trained = "".join(x for *_, r, x in own if r == "assistant")
        assert (rows[conv_id]["loss_chars"], rows[conv_id]["loss_sha256"]) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())
    assert chat.format_conversations(turns.filter("false")).count() == 0


def test_template_language():
    render = chat.compile_template("{% for t in turns %}{% if loop.first and not t.role == 'x' %}{{ 'a' + 'b' | upper }}{% elif t.role in 'yz' %}Y{% else %}-{% endif %}{% if loop.last %}.{% endif %}{% endfor %}")
    assert "".join(text for text, _ in render({"turns": iter([{"role": "q"}, {"role": "y"}, {"role": "x"}])})) == "ABY-."


@pytest.mark.parametrize("source", ["{{ turn.__class__() }}", "{{ open('x') }}", "{{ [1][0] }}", "{% for x %}{% endfor %}", "{% if a %}", "{% endif %}", "{% include 'x' %}"])
def test_templates_refuse_anything_else(source):
    with pytest.raises((ValueError, SyntaxError)):
        chat.compile_template(source)


def test_archives_round_trip(spark):
    large = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" + "é" * 600
    pages = [(1, "http://a/1", large), (2, "http://a/2", large), (3, "http://a/\r\n3", "small"), (4, None, "small"), (5, "http://a/5", None), (6, "http://a/6", large + "x")]
    folder = run_folder(spark, "warc")
    warc.write_captures(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    captures = {int(r["metadata"]["fields"].split(": ")[1]): r for r in warc.read_captures(spark, folder).collect()}
    assert sorted(captures) == [1, 2, 3, 4, 5, 6]
    assert {k: r["type"] for k, r in captures.items()} == {1: "revisit", 2: "response", 3: "response", 4: "response", 5: "response", 6: "response"}
    assert captures[1]["refers_to"] == captures[2]["record_id"]
    for page_id, _, html in pages[1:]:
        assert bytes(captures[page_id]["response"]["payload"]).decode() == (html or "")
        assert captures[page_id]["request"]["head"].startswith("GET ")


def test_damaged_archives_give_their_whole_records():
    whole = b"WARC/1.1\r\nWARC-Type: metadata\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    assert [block for _, block in warc.parse_records(memoryview(whole + whole[:-8]))] == [b"ok"]
    zipped = gzip.compress(whole) + gzip.compress(whole)
    assert len(list(warc.parse_records(memoryview(zipped)))) == 2
    assert list(warc.parse_records(memoryview(b"no archive\r\n\r\n"))) == []


def test_roles_that_look_like_turn_marks_are_read_back(spark):
    # Made-up roles and texts that hold the marks of the template, whole and in part.
    turns = [(1, 0, "user|>\nhi", "a"), (1, 1, "x|", "|>\n<|end|>\n"), (1, 2, "|&gt;", "b|"), (1, 3, ">", "")]
    back = chat.read_back(chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))).first()
    assert back.n_turns == 4
    assert back.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for _, _, role, text in turns).encode()).hexdigest()
