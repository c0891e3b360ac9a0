"""Personal data in texts made up for the tests."""

import random
import re
import time

import pytest

from tripscore.llm.personal_data import KINDS, merge, pattern_spans

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_check(kind: str, text: str) -> bool:
    digits = [int(d) for d in text if d in "0123456789"]
    if kind == "ip":
        return max(map(int, text.split("."))) <= 255
    if kind == "card":
        return 12 <= len(digits) <= 19 and sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_spans_equal_those_of_the_plain_patterns():
    rng, pieces = random.Random(4), ["@", "@", ".", ".", " ", "-", "+", "(", "1", "25", "256", "4111111111111111", "10.0.0.1", "007", "a", "b.c", "x@y.z", "é", "\n", "_%"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        wanted = [(kind, m.start(), m.end()) for kind in KINDS for m in re.finditer(PLAIN[kind], text) if plain_check(kind, m.group())]
        assert pattern_spans(text) == sorted(wanted, key=lambda s: (s[1], KINDS.index(s[0]), s[2])), text


@pytest.mark.parametrize("text", ["7" * 1_000_000 + ".1.2.3", "a" * 1_000_000 + " @", "@" * 300_000, "a.b@" * 200_000, "1." * 400_000, "+1 " * 300_000, "x@y.z " * 100_000])
def test_long_unbroken_texts_take_little_time(text):
    start = time.monotonic()
    pattern_spans(text)
    assert time.monotonic() - start < 10


def test_leading_zeros_count_for_nothing():
    assert pattern_spans("0" * 5000 + "255.1.2.3")[0][0] == "ip"


def test_merged_spans_overlap_none_of_the_base():
    rng = random.Random(5)
    for _ in range(2000):
        base, more = ([("ip", a, a + rng.randint(1, 9)) for a in rng.sample(range(60), 5)] for _ in "ab")
        wanted = [s for s in more if all(s[2] <= start or s[1] >= end for _, start, end in base)]
        assert sorted(merge(base, more)) == sorted(base + wanted)
