"""Glob matching on random patterns and texts against a Python translation."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from runlog.functions.globs import first_match, matches_any

CHARS = ["a", "B", "*", "?", ".", "[", "]", "(", ")", "\\", "%", "_", "-", " ", "$", "^", "+",
         "{", "}", "|", "é", "★", "\n"]


def py_match(text, pattern, question, fold):
    if fold:
        text, pattern = text.lower(), pattern.lower()
    rx = "".join(".*" if c == "*" else "." if (c == "?" and question) else re.escape(c)
                 for c in pattern)
    return re.fullmatch(rx, text, re.S) is not None


words = st.lists(st.sampled_from(CHARS), min_size=0, max_size=6).map("".join)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(words, words), min_size=20, max_size=40), st.booleans(), st.booleans())
def test_globs_match_python(spark, pairs, question, fold):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(pairs)], "i INT, t STRING")
    for i, (_, pattern) in enumerate(pairs[:5]):
        got = {r["i"]: r["m"] for r in df.select(
            "i", matches_any(F.col("t"), [pattern], single_char_wildcard=question,
                             ignore_case=fold).alias("m")).collect()}
        for j, (text, _) in enumerate(pairs):
            assert got[j] == py_match(text, pattern, question, fold), (text, pattern, question, fold)


@pytest.mark.parametrize("question", [True, False])
def test_first_of_ten_thousand_globs(spark, question):
    rnd = random.Random(7)
    words = ["gcc", "make", "ls", "é★", "go", "😀😀", "a", "test", "\n", "\x02", "build", "-o", "?", "lint"]
    patterns = ["".join(rnd.choice(["", " ", "*"]) + rnd.choice(words) for _ in range(rnd.randint(1, 3))) + str(k % 4000)
                for k in range(9_950)]
    patterns += ["", "ls", "a?", "*😀", "g*", "*é★*", "?", *[f"{w} *{w}" for w in words], *["*make*lint*"] * 20]
    texts = [rnd.choice(patterns).replace("*", rnd.choice(words)).replace("?", rnd.choice("?x")) for _ in range(250)]
    texts += ["", "ls", "ax", "a?", "x😀", "x" * 40 + "make" + "y" * 40 + "lint", "nothing fits", *words]
    df = spark.createDataFrame([*enumerate(texts), (-1, None)], "i INT, t STRING")
    got = dict(df.select("i", first_match(F.col("t"), patterns, question)).collect())
    regexes = [re.compile("".join(".*" if c == "*" else "." if c == "?" and question else re.escape(c) for c in p), re.S)
               for p in patterns]
    expected = {i: next((k for k, r in enumerate(regexes) if r.fullmatch(t)), None) for i, t in enumerate(texts)}
    assert got == {**expected, -1: None}
    assert len(set(got.values())) > 150
