"""Column expressions over captured output: payload decoding, escapes, lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inline payloads are stored as data URIs with this prefix.
DATA_URI_PREFIX = "data:application/octet-stream;base64,"
# Blob payloads are referenced by this path pattern inside the store.
BLOB_REF_PREFIX = "file://recent/blobs/content/"
# Payloads at or above this many bytes go to the blob pool.
INLINE_LIMIT = 4096

# Terminal escapes: CSI (ESC '[' ... final byte 0x40-0x7E) and OSC
# (ESC ']' ... BEL or ESC '\'); an unterminated one runs to the end.
ANSI_PATTERN = r"(?s)\x1b\[[^\x40-\x7e]*[\x40-\x7e]?|\x1b\].*?(?:\x07|\x1b\\|\z)"


def inline_payload(storage_ref: Column) -> Column:
    """Bytes of a ``data:`` URI (base64 after the first comma); NULL otherwise."""
    is_data = storage_ref.startswith("data:")
    return F.when(is_data, F.unbase64(F.substring_index(storage_ref, ",", -1)))


def inline_ref(content: Column) -> Column:
    """A ``data:`` URI holding ``content`` (base64 without line breaks)."""
    return F.concat(F.lit(DATA_URI_PREFIX), F.regexp_replace(F.base64(content), r"[\r\n]", ""))


def blob_ref(content_hash: Column) -> Column:
    """The pool path of a blob: two-character fan-out folder, then the hash."""
    return F.concat(F.lit(BLOB_REF_PREFIX), F.substring(content_hash, 1, 2), F.lit("/"),
                    content_hash, F.lit(".bin"))


def sha256_hex(content: Column) -> Column:
    """Lower-case hex SHA-256 of a binary column."""
    return F.sha2(content, 256)


def strip_ansi_bytes(content: Column) -> Column:
    """Remove CSI and OSC escape sequences from raw bytes.

    The bytes are mapped one-to-one onto Latin-1 characters, so the pattern
    sees bytes, not decoded text, and invalid UTF-8 cannot hide an escape.
    """
    latin = F.decode(content, "ISO-8859-1")
    return F.encode(F.regexp_replace(latin, ANSI_PATTERN, ""), "ISO-8859-1")


def to_text(content: Column) -> Column:
    """Decode bytes as UTF-8, each invalid sequence becoming U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def clean_text(content: Column) -> Column:
    """Escapes removed, then decoded: the readable text of an output."""
    return to_text(strip_ansi_bytes(content))


def contains_bytes(content: Column, needle: bytes) -> Column:
    """True when raw ``content`` holds the byte string ``needle``."""
    return F.coalesce(F.contains(content, F.lit(bytearray(needle))), F.lit(False))


def lines_of(text: Column) -> Column:
    """Lines of a text: CRLF counts as LF; a final LF does not start a line."""
    t = F.regexp_replace(text, "\r\n", "\n")
    body = F.when(t.endswith("\n"), t.substr(F.lit(1), F.length(t) - 1)).otherwise(t)
    return F.split(body, "\n", -1)


def head_lines(text: Column, n: int) -> Column:
    """The first ``n`` lines joined by LF, plus a final LF when the text has one."""
    t = F.regexp_replace(text, "\r\n", "\n")
    joined = F.array_join(F.slice(lines_of(text), 1, n), "\n")
    return F.when(t == "", F.lit("")).when(t.endswith("\n"), F.concat(joined, F.lit("\n"))).otherwise(joined)


def tail_lines(text: Column, n: int) -> Column:
    """The last ``n`` lines joined by LF, plus a final LF when the text has one."""
    t = F.regexp_replace(text, "\r\n", "\n")
    lines = lines_of(text)
    start = F.greatest(F.size(lines) - F.lit(n - 1), F.lit(1))
    joined = F.array_join(F.slice(lines, start, n), "\n")
    return F.when(t == "", F.lit("")).when(t.endswith("\n"), F.concat(joined, F.lit("\n"))).otherwise(joined)
