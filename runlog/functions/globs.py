"""Shell-style globs as Java regular expressions.

A glob matches the whole string.  ``*`` matches any text (newlines
included); ``?`` matches exactly one character only where the caller asks
for it, otherwise it is a literal like every other character.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter

from pyspark.sql import Column
from pyspark.sql import functions as F


def glob_regex(pattern: str, single_char_wildcard: bool = True) -> str:
    """Translate a glob into an anchored Java regex."""
    out = ["(?s)^"]
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?" and single_char_wildcard:
            out.append(".")
        elif ch.isalnum():
            out.append(ch)
        else:
            # A backslash before a non-alphanumeric character is always a literal.
            out.append("\\" + ch)
    out.append(r"\z")
    return "".join(out)


def matches_any(text: Column, patterns: list[str], single_char_wildcard: bool = True,
                ignore_case: bool = False) -> Column:
    """True when ``text`` matches at least one glob as a whole; false for NULL."""
    if not patterns:
        return F.lit(False)
    subject = F.lower(text) if ignore_case else text
    alternatives = [glob_regex(p.lower() if ignore_case else p, single_char_wildcard)
                    for p in patterns]
    combined = "|".join(f"(?:{a})" for a in alternatives)
    return F.coalesce(subject.rlike(combined), F.lit(False))


def matches(text: Column, pattern: str, single_char_wildcard: bool = True) -> Column:
    """True when ``text`` matches the glob as a whole, case-sensitively."""
    return F.coalesce(text.rlike(glob_regex(pattern, single_char_wildcard)), F.lit(False))


# From this many patterns on, an index costs less than trying one after the other.
INDEXED_FROM = 200
# Stand for the start and the end of a text, so that short words at its ends are long enough for the index.
START, END = "\x02", "\x03"
GRAM = 3


def constant_array(values: list, element_type: str) -> Column:
    """An array constant of any length, made by one expression that is evaluated while planning."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def first_match(text: Column, patterns: list[str], single_char_wildcard: bool = True) -> Column:
    """Position (from 0) of the first glob that matches ``text`` as a whole; NULL if none does or for NULL.

    Few patterns are tried in turn.  Of many, a text is tried only on those
    that share a rare piece of three characters with it, and on those that have no such piece.
    """
    first = {}
    for k, pattern in enumerate(patterns):
        first.setdefault(pattern, k)
    if len(first) < INDEXED_FROM:
        return _first_in_turn(text, first, single_char_wildcard)
    slots, unindexed = _pattern_index(first, single_char_wildcard)
    slot_of = constant_array(slots, "array<int>")
    regexes = constant_array([glob_regex(p, single_char_wildcard) for p in patterns], "string")
    # The lookahead takes no characters, so the pieces overlap.
    grams = F.regexp_extract_all(F.concat(F.lit(START), text, F.lit(END)), F.lit("(?s)(?=(%s))" % ("." * GRAM)), 1)
    candidates = F.array_distinct(F.flatten(F.transform(
        F.array_distinct(grams), lambda g: F.get(slot_of, F.crc32(g).bitwiseAND(len(slots) - 1).cast("int")))))
    matching = F.filter(candidates, lambda k: F.rlike(text, F.get(regexes, k)))
    return F.least(F.array_min(matching), _first_in_turn(text, unindexed, single_char_wildcard))


def _first_in_turn(text: Column, patterns: dict[str, int], single_char_wildcard: bool) -> Column:
    """Position of the first matching pattern: one flat CASE, however many there are."""
    found = F.when(F.lit(False), F.lit(-1))
    for pattern, k in patterns.items():
        found = found.when(text.rlike(glob_regex(pattern, single_char_wildcard)), F.lit(k))
    return found


def _pattern_index(patterns: dict[str, int], single_char_wildcard: bool) -> tuple[list, dict]:
    """Patterns' positions in slots by the hash of one literal piece each, and the patterns without such a piece.

    A pattern is filed under the piece that the fewest patterns have.
    """
    wildcard = "[*?]" if single_char_wildcard else "[*]"
    grams = {p: {part[i:i + GRAM] for part in re.split(wildcard, START + p + END) for i in range(len(part) - GRAM + 1)}
             for p in patterns}
    uses = Counter(g for found in grams.values() for g in found)
    slots = [[] for _ in range(1 << (2 * len(patterns)).bit_length())]
    for pattern, found in grams.items():
        if found:
            gram = min(found, key=lambda g: (uses[g], g))
            slots[zlib.crc32(gram.encode()) & (len(slots) - 1)].append(patterns[pattern])
    return slots, {p: k for p, k in patterns.items() if not grams[p]}
