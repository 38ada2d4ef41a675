"""Small corpora made up for the tests, with odd rows among them."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int, letters: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Null, empty and blank texts, one word, white space of all kinds, a long text and a text twice."""
    base = prose(1, 120)
    edited = base.split(" ")
    edited[60] = "changed"
    return [None, "", " \n\t ", "one", "Two\x0bwords\r\n", "é ü ß 中文  x", base, base, base.upper(), " ".join(edited),
            base + " " + prose(2, 30), prose(3, 40) + " " + base, prose(4, 5000), "a " * 300, "line\nline\nline\n\nother"]


def documents(spark, texts: list[str | None]):
    rows = [(k, t, "en", ["s1", "s2", None][k % 3], None if t is None else len(t)) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)
