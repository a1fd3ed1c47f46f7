"""Nearest registered codes, compared with the distance to every code of the register."""

from __future__ import annotations

import random

from dailyseries.operators.audit import suggested_unit_codes
from dailyseries.operators.matching import nearest_codes


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_codes_equal_brute_force(spark):
    # Made-up codes over few characters, so that many are near each other.
    draw = random.Random(5)
    code = lambda: "".join(draw.choice("012") for _ in range(draw.randint(0, 8)))
    register, given = {code() for _ in range(60)}, {code() for _ in range(300)} | {" 012 ", "çã", "x" * 40}
    found = nearest_codes(spark.createDataFrame([(c,) for c in [*register, None]], "unit_code string"),
                          spark.createDataFrame([(c,) for c in register], "unit_code string"))
    assert {r.unit_code: (r.nearest, r.distance) for r in found.collect()} == {c: (c, 0) for c in register}
    found = nearest_codes(spark.createDataFrame([(c,) for c in [*given, *given, None]], "unit_code string"),
                          spark.createDataFrame([(c,) for c in [*register, None]], "unit_code string")).collect()
    want = {}
    for c in given:
        distance, nearest = min((edits(c.strip(" "), r), r) for r in register)
        want[c] = (nearest, distance) if distance <= 2 else (None, None)
    assert len(found) == len(given) and {r.unit_code: (r.nearest, r.distance) for r in found} == want


def test_suggestions_count_the_lines_of_each_feed(spark):
    feed = lambda *codes: spark.createDataFrame([(c,) for c in codes], "unit_code string")
    got = suggested_unit_codes(feed("1234", "1243", "1243", None), feed("IGNORADO", "1243"), feed("1234", "9999"))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("casos", "1243", 2, "1234", 2), ("doses", "1243", 1, "1234", 2), ("doses", "IGNORADO", 1, None, None)]
