"""Workbook preparation against a plain Python version, workbook by workbook."""

from __future__ import annotations

import datetime
import math
import os
import random

import pyarrow.parquet as pq
import pytest

from fleetcost.operators.keyword_index import first_matches
from fleetcost.operators.labels import KeywordRules, apply_keyword_rules

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
COSTS = ["Job Reason Description", "Labor Cost", "Part Cost", "Other Cost"]


def day(text):
    if text is None:
        return None
    try:
        return datetime.date(1899, 12, 30) + datetime.timedelta(int(float(text)))
    except ValueError:
        try:
            return datetime.date.fromisoformat(text[:10])
        except ValueError:
            return None


def number(text):
    return None if text is None else float(text)


def _sorted(rows):
    return sorted(rows, key=lambda r: [(v is not None, v) for v in r])


def test_first_match_among_very_many_rules(spark):
    rng = random.Random(2)
    rules = [(k, "".join(rng.choices("abcé -*", k=rng.choice([1, 2, 3, 6, 7, 8, 9])))) for k in range(50_000)] + [(-1, None), (-2, "")]
    rules = [(k, needle) for k, needle in rules if not needle or len(needle) > 5 or k % 1000 == 0]
    texts = ["".join(rng.choices("abcdé -*\n", k=rng.randint(0, 40))) for _ in range(300)]
    found = first_matches(spark.createDataFrame([(t,) for t in texts], "text string"), spark.createDataFrame(rules, "rule_order int, needle string"))
    expected = {t: min((k for k, needle in rules if needle and needle in t), default=None) for t in texts}
    assert {r["text"]: r["rule_order"] for r in found.collect()} == {t: k for t, k in expected.items() if k is not None}


def test_long_rule_sheets_label_like_compiled_ones(spark):
    rules = spark.createDataFrame([(1, " Brake ", "Brakes", "Chassis"), (2, "brake pad", "Pads", "Chassis"), (3, "door", None, None), (4, None, "x", "y"), (5, "r", "R", "r")], "rule_order int, keyword string, subsystem string, system string")
    orders = spark.createDataFrame([(k, t) for k, t in enumerate(["BRAKE PAD worn", "\tDoor\n", "radio", "light", None, "BRAKE PAD worn"])], "id int, job_description string")
    compiled, joined = (apply_keyword_rules(orders, KeywordRules(rules, limit)) for limit in (10, 2))
    assert joined.columns == compiled.columns
    assert sorted(map(str, joined.collect())) == sorted(map(str, compiled.collect()))
