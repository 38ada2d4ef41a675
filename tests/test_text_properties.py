"""Payload text on random bytes: escape stripping, UTF-8 repair and line
slicing in Spark against the Python standard library."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from runlog.functions import text as T

ANSI = re.compile(rb"(?s)\x1b\[[^\x40-\x7e]*[\x40-\x7e]?|\x1b\].*?(?:\x07|\x1b\\|\Z)")

# Byte pieces of terminal output, including deliberately broken ones made up
# for the test (invalid UTF-8, cut escapes).
PIECES = [b"\x1b[", b"31m", b"0m", b"1;32", b"\x1b]", b"0;title", b"\x07", b"\x1b\\", b"\x1b",
          b"\r\n", b"\n", b"\r", b"\xff", b"\xe2\x82", b"\xac", b"a", b"ok ", "é".encode(),
          "★".encode(), b"\x00", b"[", b"]"]


def py_clean(data):
    return ANSI.sub(b"", data).decode("utf-8", "replace")


def py_head_tail(text, head, tail):
    t = text.replace("\r\n", "\n")
    if t == "":
        return "", ""
    body = t[:-1] if t.endswith("\n") else t
    lines = body.split("\n")
    end = "\n" if t.endswith("\n") else ""
    return "\n".join(lines[:head]) + end, "\n".join(lines[-tail:]) + end


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), min_size=0, max_size=16).map(b"".join),
                min_size=20, max_size=40))
def test_clean_text_and_lines_match_python(spark, payloads):
    df = spark.createDataFrame([(i, bytearray(p)) for i, p in enumerate(payloads)], "i INT, b BINARY")
    text = T.clean_text(F.col("b"))
    rows = df.select("i", text.alias("t"), T.head_lines(text, 3).alias("h"),
                     T.tail_lines(text, 2).alias("tl")).collect()
    for r in rows:
        data = payloads[r["i"]]
        want = py_clean(data)
        assert r["t"] == want, (data, r["t"], want)
        assert (r["h"], r["tl"]) == py_head_tail(want, 3, 2), data


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), min_size=0, max_size=12).map(b"".join),
                min_size=10, max_size=30))
def test_inline_round_trip(spark, payloads):
    df = spark.createDataFrame([(i, bytearray(p)) for i, p in enumerate(payloads)], "i INT, b BINARY")
    back = df.select("i", T.inline_payload(T.inline_ref(F.col("b"))).alias("r")).collect()
    for r in back:
        assert bytes(r["r"]) == payloads[r["i"]]
