"""Find secrets in documents by patterns, through an inverted index of trigrams."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlog.llm.frames import let

#: Alternatives that the query of one pattern may have; beyond, a part of it counts as unknown text.
MOST_ALTERNATIVES = 64
#: Matches of a text that are located together.
BLOCK = 256


@dataclass(frozen=True)
class Rule:
    """A kind of secret. `group` is the part of a match that must have `least` characters; 0: all of it."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Assigned values, cloud access keys and long hexadecimal runs.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
)
#: Tokens and keys with a fixed start.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("hosting_token", r"gh[opsu]_[A-Za-z0-9]+", 0, 40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
)
RULES = BASE_RULES + MORE_RULES


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams: a text that matches the pattern holds all trigrams of one of them.

    Follows the parsed pattern: literals, small character sets, groups, branches and
    optional parts multiply out to the strings that a match can hold; all else is
    unknown text (a NUL here) that ends a string. An alternative without any trigram
    makes the whole query empty: the pattern must then be tried on every text.
    """
    gap = "\0"

    def strings(parsed) -> list[str]:
        found = [""]
        for op, value in parsed:
            name = str(op)
            if name == "LITERAL":
                options = [chr(value).lower()]
            elif name == "IN" and len(value) <= 8 and all(str(o) == "LITERAL" for o, _ in value):
                options = [chr(v).lower() for _, v in value]
            elif name == "SUBPATTERN":
                options = strings(value[-1])
            elif name == "BRANCH":
                options = [s for branch in value[1] for s in strings(branch)]
            elif name == "MAX_REPEAT" and value[:2] == (0, 1):
                options = ["", *strings(value[2])]
            elif name == "MAX_REPEAT" and value[0] >= 1:
                options = [s + gap for s in strings(value[2])]
            elif name == "AT":
                options = [""]
            else:
                options = [gap]
            if len(found) * len(options) > MOST_ALTERNATIVES:
                options = [gap]
            found = list(dict.fromkeys(a + b for a, b in product(found, options)))
        return found

    alternatives = {frozenset(run[i : i + 3] for run in s.split(gap) for i in range(len(run) - 2)) for s in strings(_parser.parse(pattern))}
    if frozenset() in alternatives:
        return []
    return sorted((a for a in alternatives if not any(b < a for b in alternatives)), key=sorted)


def candidates(docs: DataFrame, rules: tuple[Rule, ...], doc_id: str, text: str) -> DataFrame:
    """doc_id and the kinds whose trigram query the document's text meets.

    The index has a posting (trigram, document) for each trigram that a query names.
    Alternatives are intersected by counting their postings per document, and united
    by kind. Postings of one trigram are never gathered in one place.
    """
    spark = docs.sparkSession
    queries = [(r.kind, k, t, len(a)) for r in rules for k, a in enumerate(trigram_query(r.pattern)) for t in sorted(a)]
    wanted = spark.createDataFrame(queries, "kind string, alternative int, trigram string, needed int")
    all_trigrams = F.array(*(F.lit(t) for t in sorted({q[2] for q in queries})))
    held = let(F.lower(text), lambda low: F.filter(all_trigrams, lambda t: F.contains(low, t)))
    postings = docs.select(F.col(doc_id).alias("_id"), F.explode(F.array_distinct(held)).alias("trigram")).distinct()
    return (postings.join(F.broadcast(wanted), "trigram").groupBy("_id", "kind", "alternative", "needed").count()
            .filter(F.col("count") == F.col("needed")).groupBy("_id").agg(F.collect_set("kind").alias("_kinds")))


def matches(text: Column, rule: Rule, number: int) -> Column:
    """Spans of one rule's leftmost non-overlapping matches: start, number, end, kind, in code points.

    Cutting the text at the matches gives the text between them, and with it where
    each match starts.
    """
    pattern, none = F.lit(rule.pattern), F.array().cast("array<struct<start:int,number:int,end:int,kind:string>>")

    def spans(found: Column) -> Column:
        parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), found.alias("hit"),
                             (F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else found).alias("part"))

        def step(state: Column, p: Column) -> Column:
            first = state["at"] + F.length(p["gap"])
            end = first + F.coalesce(F.length(p["hit"]), F.lit(0))
            span = F.struct(first.alias("start"), F.lit(number).alias("number"), end.alias("end"), F.lit(rule.kind).alias("kind"))
            keep = F.coalesce(F.length(p["part"]) >= rule.least, F.lit(False))
            return F.struct(end.alias("at"), F.when(keep, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

        def add_block(state: Column, block: Column) -> Column:
            return let(F.aggregate(block, F.struct(state["at"].alias("at"), none.alias("spans")), step),
                       lambda done: F.struct(done["at"].alias("at"), F.concat(state["blocks"], F.array(done["spans"])).alias("blocks")))

        # Each step copies the spans of its block only, so many matches take time in proportion.
        blocks = let(parts, lambda p: F.transform(F.sequence(F.lit(1), F.size(p), F.lit(BLOCK)), lambda first: F.slice(p, first, BLOCK)))
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start:int,number:int,end:int,kind:string>>>").alias("blocks"))
        return F.aggregate(blocks, start, add_block, lambda s: F.flatten(s["blocks"]))

    return let(F.regexp_extract_all(text, pattern, F.lit(0)),
               lambda found: F.when(F.exists(found, lambda hit: F.length(hit) >= rule.least), spans(found)).otherwise(none))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add `secrets`: all spans of all rules, by start and then in the order of the rules.

    Rules with a trigram query are verified on the documents that the index names,
    rules without one on every document. Null and empty texts have no spans. Rows with
    the same doc_id, null included, share their postings and are verified each by
    itself. A column of docs named secrets is replaced.
    """
    found = candidates(docs, rules, doc_id, text)
    joined = docs.drop("secrets").join(found, F.col(doc_id).eqNullSafe(F.col("_id")), "left")
    value, none = F.coalesce(F.col(text), F.lit("")), F.array().cast("array<struct<start:int,number:int,end:int,kind:string>>")
    spans = [matches(value, r, k) if not trigram_query(r.pattern)
             else F.when(F.array_contains("_kinds", r.kind), matches(value, r, k)).otherwise(none) for k, r in enumerate(rules)]
    return joined.withColumn("secrets", F.array_sort(F.concat(*spans))).drop("_id", "_kinds")


def as_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with [kind] in place of each span; of overlapping spans, the first gives the name."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, s: Column) -> Column:
        new = s["start"] >= state["at"]
        parts = F.array(F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.concat(F.lit("["), s["kind"], F.lit("]")))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(new, F.concat(state["parts"], parts)).otherwise(state["parts"]).alias("parts"))

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(text)


def mask_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n_chars: str = "n_chars") -> DataFrame:
    """The same documents with each secret replaced by its kind in brackets; a null text stays null."""
    found = find_secrets(docs.select(F.struct(*docs.columns).alias("_row"), F.col(doc_id).alias("_key"), F.col(text).alias("_text")),
                         doc_id="_key", text="_text").withColumn("_text", masked(F.col("_text"), F.col("secrets")))
    changed = F.size("secrets") > 0
    new = {text: F.col("_text"), n_chars: F.when(changed, F.length("_text").cast("long")).otherwise(F.col(f"_row.{n_chars}")) if n_chars in docs.columns else None}
    return found.select(*(new.get(c, F.col(f"_row.`{c}`")).alias(c) for c in docs.columns))


def document_secrets(spark: SparkSession, path: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the base kinds' spans, and all spans."""
    found = find_secrets(spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text")).select("doc_id", "secrets")
    kinds = [r.kind for r in BASE_RULES]
    base = F.filter("secrets", lambda s: s["number"] < len(kinds))
    counts = [(F.size("secrets") - F.size(F.array_remove("secrets.kind", k))).cast("long").alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, F.sha2(as_text(base), 256).alias("base_sha256"), as_text(F.col("secrets")).alias("spans"))
