"""Find passages that documents share although words in them differ."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlog.llm.frames import broadcast_if_small, saved, stored
from runlog.llm.hashing import U64, mix, ngrams, text_buffer, words
from runlog.llm.repeated_text import dealt, groups_of

#: Words in a seed. All seeds are kept: 50 words with every fourth one changed still share 12.
SEED = 3
#: Equal words in a chain below which they are taken for chance.
LEAST_CHAIN = 5
#: Words from one seed to another that is joined with it where different documents have them first. Of 50 words or more,
#: three quarters of them in their places, some are 5 in a row, or 3 and 3 with one word or four between.
APART = 2, 4, 7
#: Cost of each word that a chain skips in either document, and words looked at beyond its ends.
GAP_COST, FLANK = 0.25, 24
#: Bytes of text in one group of documents.
GROUP_BYTES = 1 << 22
#: Chains that ask for the words of one document in one group; a document asked for more often is in several groups.
ASKED = 10_000


class Fenwick:
    """Largest value, with its owner, among the places up to a given one."""

    def __init__(self, size: int):
        self.best = [(0.0, -1)] * (size + 1)

    def put(self, place: int, value: tuple[float, int]) -> None:
        place += 1
        while place < len(self.best):
            if value > self.best[place]:
                self.best[place] = value
            place += place & -place

    def up_to(self, place: int) -> tuple[float, int]:
        found = (0.0, -1)
        while place:
            found = max(found, self.best[place])
            place -= place & -place
        return found


def planes(values: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second ones and so on, compressed."""
    data = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return np.int64(len(data)).tobytes() + pa.compress(data, codec="zstd", asbytes=True)


def unpacked(data: pa.Buffer) -> pa.Buffer:
    return pa.decompress(data[8:], int(np.frombuffer(data, np.int64, 1)[0]), codec="zstd")


def numbers(column: pa.ChunkedArray, kind) -> list[np.ndarray]:
    """What planes() made bytes of, row by row."""
    size = np.dtype(kind).itemsize
    return [np.frombuffer(unpacked(x.as_buffer()), np.uint8).reshape(size, -1).T.copy().view(kind).ravel() for x in column]


def steps(keys: np.ndarray) -> bytes:
    """Sorted keys, each as its distance from the one before, which takes fewer bytes. Keys of one bucket are equal if their quotients by the number of buckets are."""
    return planes(np.diff(keys, prepend=U64(0)))


def rising(column: pa.ChunkedArray) -> list[np.ndarray]:
    """What steps() made bytes of, row by row."""
    return [np.cumsum(x, dtype=np.uint64) for x in numbers(column, np.uint64)]


def first_seeds(texts: pa.Table) -> tuple[np.ndarray, ...]:
    """Of each seed in a group of texts: document and place; its number among the distinct seeds; these, and where each is first."""
    texts = texts.select(["doc_id", "text"]).sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
    hashes, _, _, starts = words(texts["text"].chunk(0))
    grams, size = ngrams(hashes, SEED) >> U64(24), np.diff(starts)
    text = np.repeat(np.arange(len(size)), size)[: len(grams)]
    place = np.arange(len(grams)) - starts[text]
    whole = place + SEED <= size[text]
    seeds, first, number = np.unique(grams[whole], return_index=True, return_inverse=True)
    return texts["doc_id"].to_numpy()[text[whole]], place[whole].astype(np.int32), number, seeds, first


def first_rows(keys: np.ndarray, docs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the row of the smallest document with the same key; and how many rows have that key."""
    order = np.lexsort((places, docs, keys))
    first = groups_of(keys[order])
    size = np.diff(np.r_[first, len(order)])
    owner, many = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
    owner[order], many[order] = np.repeat(order[first], size), np.repeat(size, size)
    return owner, many


def seed_pairs(docs: np.ndarray, place: np.ndarray, number: np.ndarray, seeds: np.ndarray, shared: np.ndarray, other: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pairs of shared seeds that no single document is the first to have: key, document, and 8 * place + distance.

    The first document with both seeds of any other pair has them side by side, so
    matching its seeds finds the pair already. Which pairs are left depends on their
    words alone, so all documents with a pair agree.
    """
    out = []
    for apart in APART:
        a, b = number[:-apart], number[apart:]
        near = (docs[:-apart] == docs[apart:]) & (place[apart:] - place[:-apart] == apart) & shared[a] & shared[b]
        k = np.flatnonzero(near & ((other[a] != other[b]) | (there[b] - there[a] != apart)))
        out.append((mix(seeds[a[k]] * U64(0xD6E8FEB86659FD93) + seeds[b[k]] + U64(apart)) >> U64(24), docs[k], place[k] * 8 + apart))
    keys, docs, places = (np.concatenate(c) for c in zip(*out))
    order = np.argsort(keys)
    return keys[order], docs[order], places[order].astype(np.int32)


def joined(group: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join matches of one group that overlap on one diagonal: group, starts in both documents and length, by group and x."""
    order = np.lexsort((x, x - y, group))
    group, x, y = group[order], x[order], y[order]
    first = np.flatnonzero(np.r_[True, (np.diff(group) != 0) | (np.diff(x - y) != 0) | (np.diff(x) > SEED)][: len(x)])
    last = np.r_[first[1:], len(x)][: len(first)] - 1
    order = np.lexsort((x[first], group[first]))
    return group[first][order], x[first][order], y[first][order], (x[last] - x[first] + SEED)[order]


def runs(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join matches of two documents: starts in both and length, in the order of x."""
    return joined(np.zeros(len(x), int), x, y)[1:]


def chains(x: np.ndarray, y: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """Chain matches of two documents: see linked()."""
    return linked(*(a.tolist() for a in runs(x, y)))


def linked(x: list[int], y: list[int], n: list[int]) -> list[list[tuple[int, int, int]]]:
    """Chain runs of two documents: lists of runs (start, start, length) that rise in both, best chains first.

    The score of a run is its length, plus that of the best chain that ends before it in
    both documents, less GAP_COST for each word between. What a chain's end is worth
    does not depend on the run that follows but for a constant, so a Fenwick tree over
    the second document's places finds the best one as runs come in the order of the
    first. Each run belongs to one chain.
    """
    ends = sorted({b + c for b, c in zip(y, n)})
    tree, score, before = Fenwick(len(ends)), [0.0] * len(x), [-1] * len(x)
    waiting = sorted(range(len(x)), key=lambda i: x[i] + n[i])
    ready = 0
    for i in range(len(x)):
        while ready < len(x) and x[waiting[ready]] + n[waiting[ready]] <= x[i]:
            j = waiting[ready]
            tree.put(bisect_left(ends, y[j] + n[j]), (score[j] + GAP_COST * (x[j] + y[j] + 2 * n[j]), j))
            ready += 1
        value, j = tree.up_to(bisect_left(ends, y[i] + 1))
        gained = value - GAP_COST * (x[i] + y[i])
        score[i], before[i] = (n[i] + gained, j) if j >= 0 and gained > 0 else (n[i], -1)
    used, out = [False] * len(x), []
    for i in sorted(range(len(x)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append((x[i], y[i], n[i]))
            i = before[i]
        if chain:
            out.append(chain[::-1])
    return out


def lists(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    """One list for each start; the last entry of starts is the end of all."""
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values, pa.int32()))


def chained(doc: np.ndarray, other: np.ndarray, x: np.ndarray, y: np.ndarray) -> pa.Table:
    """Chains of matches: document, earlier document, starts of the runs in both, and their lengths."""
    order = np.lexsort((other, doc))
    doc, other, x, y = doc[order], other[order], x[order], y[order]
    pair = groups_of(doc, other) if len(doc) else order
    group, x, y, n = joined(np.repeat(np.arange(len(pair)), np.diff(np.r_[pair, len(doc)])), x, y)
    first = groups_of(group) if len(group) else group
    size = np.diff(np.r_[first, len(group)])
    # Most pairs of documents have one run, or two, which are one chain if the words between them cost less than either.
    a, b = first[size == 2], first[size == 2] + 1
    dx, dy = x[b] - x[a] - n[a], y[b] - y[a] - n[a]
    near = (np.minimum(dx, dy) >= 0) & (GAP_COST * (dx + dy) < np.minimum(n[a], n[b])) & (n[a] + n[b] >= LEAST_CHAIN)
    one = np.r_[first[size == 1], a[~near], b[~near]]
    one, two = one[n[one] >= LEAST_CHAIN], a[near]
    both = (two[:, None] + [0, 1]).ravel()
    of, out = [], []
    for k in np.flatnonzero(size > 2):
        part = slice(first[k], first[k] + size[k])
        for found in linked(x[part].tolist(), y[part].tolist(), n[part].tolist()):
            if sum(r[2] for r in found) >= LEAST_CHAIN:
                of.append(group[first[k]])
                out.append(found)
    more = np.array([r for c in out for r in c], np.int32).reshape(-1, 3).T
    starts = np.cumsum(np.r_[0, np.ones(len(one), int), np.full(len(two), 2), np.array([len(c) for c in out], int)])
    pair = pair[np.r_[group[one], group[two], np.array(of, int)]]
    return pa.table({"doc_id": doc[pair], "other": other[pair], **{k: lists(np.r_[v[one], v[both], m], starts) for k, v, m in zip("xyn", (x, y, n), more)}})


def common_row(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Words in the best alignment (longest common subsequence) of a with each beginning of b."""
    row = np.zeros(len(b) + 1, np.int64)
    for word in a if len(b) else ():
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], np.where(b == word, row[:-1] + 1, 0)))
    return row


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Words in the best alignment of two word sequences."""
    return int(common_row(a, b)[-1])


def aligned(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which words of a the best alignment with b finds again (Hirschberg's halving, so that memory stays linear)."""
    if len(a) < 2 or not len(b):
        return np.isin(a, b)
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[:short] != b[:short])
    if same := int(differ[0]) if len(differ) else short:
        return np.r_[np.ones(same, bool), aligned(a[same:], b[same:])]
    half = len(a) // 2
    cut = int((common_row(a[:half], b) + common_row(a[half:][::-1], b[::-1])[::-1]).argmax())
    return np.r_[aligned(a[:half], b[:cut]), aligned(a[half:], b[cut:])]


def passages(found: np.ndarray, least_words: int, percent: int) -> list[tuple[int, int]]:
    """Stretches of least_words words or more of which at least percent are found, in order.

    An equal word gains 100 - percent and another one costs percent, so a stretch is
    similar enough if its sum is not negative. Text is cut where the sum falls by more
    than the shortest passage may lose. What is too short by itself can still be part
    of a passage across such a cut: the longest ones are taken from what is left.
    """
    edge = np.flatnonzero(np.diff(np.r_[False, found, False]))
    total = np.r_[0, np.cumsum(np.where(found, 100 - percent, -percent))]
    deep, legs = least_words * (100 - percent) // 100 * percent, []
    for a, b in zip(edge[::2].tolist(), edge[1::2].tolist()):
        if not legs or total[legs[-1][1]] - total[a] > deep:
            legs.append((a, b))
        elif total[a] < total[legs[-1][0]]:
            legs[-1] = (a, b)
        elif total[b] >= total[legs[-1][1]]:
            legs[-1] = (legs[-1][0], b)
    out = [(a, b) for a, b in legs if b - a >= least_words]
    left = list(zip([0, *(b for _, b in out)], [*(a for a, _ in out), len(found)]))
    while left:
        lo, hi = left.pop()
        begin = lo + np.flatnonzero(found[lo:hi])
        if 100 * len(begin) < percent * least_words:
            continue
        highest = np.maximum.accumulate(total[begin + 1][::-1])[::-1]
        last = begin[np.searchsorted(-highest, -total[begin], "right") - 1] + 1
        k = int((last - begin).argmax())
        a, b = int(begin[k]), int(last[k])
        if b - a >= least_words:
            out.append((a, b))
            left += [(lo, a), (b, hi)]
    return sorted(out)


def word_codes(texts: pa.Table) -> tuple[np.ndarray, ...]:
    """32-bit codes of all words; the documents in order; and where the words of each begin and end. Of rows with the same doc_id, the longest counts."""
    if not texts.num_rows:
        return np.zeros(0, "<u4"), *[np.zeros(0, np.int64)] * 3
    texts = texts.combine_chunks()
    hashes, _, _, starts = words(texts["text"].chunk(0))
    ids = texts["doc_id"].to_numpy()
    order = np.lexsort((np.diff(starts), ids))
    order = order[np.r_[groups_of(ids[order])[1:], len(order)] - 1]
    return (hashes >> U64(32)).astype("<u4"), ids[order], starts[order], starts[order + 1]


def flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists on end, and where each list starts (one more entry for the end)."""
    column = column.combine_chunks()
    size = column.value_lengths().to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy().astype(np.int64), np.r_[0, np.cumsum(size, dtype=np.int64)]


def spread(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of each stretch, on end."""
    end = np.cumsum(size)
    return np.arange(end[-1] if len(end) else 0) + np.repeat(start - end + size, size)


def around(codes: np.ndarray, low: np.ndarray, high: np.ndarray, at: np.ndarray, n: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words before, between and after the runs of each chain, and how many each chain has.

    low and high are the ends of the chain's document in codes, at and n the runs in it.
    """
    first, last, chains = starts[:-1], starts[1:] - 1, np.arange(len(low))
    begin, end = low + np.maximum(at[first] - FLANK, 0), low + at[last] + n[last]
    chain = np.repeat(chains, np.diff(starts))
    # One stretch before each run, and one behind the last of each chain.
    stop = low[chain] + at
    since = np.r_[0, (stop + n)[:-1]] if len(at) else stop
    since[first] = begin
    where = starts[1:]
    since, stop = np.insert(since, where, end), np.insert(stop, where, np.minimum(end + FLANK, high))
    return codes[spread(since, stop - since)], np.add.reduceat(stop - since, starts[:-1] + chains) if len(low) else low


def extensions(own: np.ndarray, a: np.ndarray, its: np.ndarray, b: np.ndarray, size: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Equal words as far as pairs of sequences go on alike, a different word costing two equal ones: pair and distance.

    The sequences start at a in own and b in its, go up or down by step, and are at most FLANK words long.
    """
    out = []
    for k in range(0, len(a), 1 << 15):
        part = slice(k, k + (1 << 15))
        inside = np.arange(FLANK) < size[part, None]
        away = np.where(inside, np.arange(FLANK), 0) * step
        inside &= own[np.where(inside, a[part, None] + away, 0)] == its[np.where(inside, b[part, None] + away, 0)]
        total = np.cumsum(np.where(inside, 1, -2).astype(np.int8), axis=1, dtype=np.int8)
        best = np.where(total.max(axis=1) > 0, total.argmax(axis=1) + 1, 0)
        pair, far = np.nonzero(inside & (np.arange(FLANK) < best[:, None]))
        out.append((pair + k, far))
    return tuple(np.concatenate(c) for c in zip(*out)) if out else (a, a)


def common_in_gaps(a: np.ndarray, at: np.ndarray, own: np.ndarray, b: np.ndarray, there: np.ndarray, other: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words that the best alignment of each gap finds again: gap, and place in it. Gaps have own words from at in a, and other words from there in b."""
    size = own * other
    short = np.flatnonzero((size > 0) & (size <= 1024))
    for gaps in np.split(short, np.flatnonzero(np.diff(np.cumsum(size[short]) >> 20)) + 1):
        gap, k = np.repeat(gaps, size[gaps]), spread(np.zeros(len(gaps), np.int64), size[gaps])
        x, y = k // other[gap], k % other[gap]
        equal = a[at[gap] + x] == b[there[gap] + y]
        gap, x, y = gap[equal], x[equal], y[equal]
        # Most gaps have few words in common, in the same order, so that all are in the alignment.
        crossed = gap[1:][(gap[1:] == gap[:-1]) & ((x[1:] == x[:-1]) | (y[1:] <= y[:-1]))]
        plain = ~np.isin(gap, crossed)
        yield gap[plain], x[plain]
        for g in np.unique(crossed):
            same = np.flatnonzero(aligned(a[at[g] : at[g] + own[g]], b[there[g] : there[g] + other[g]]))
            yield np.full(len(same), g), same
    for g in np.flatnonzero(size > 1024):
        same = np.flatnonzero(aligned(a[at[g] : at[g] + own[g]], b[there[g] : there[g] + other[g]]))
        yield np.full(len(same), g), same


def found_again(codes: np.ndarray, low: np.ndarray, high: np.ndarray, its: np.ndarray, begin: np.ndarray, x: np.ndarray, y: np.ndarray, n: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words that the alignments of chains find again: chain, and place in codes.

    its holds what around() took of the earlier documents; begin tells where each chain's words start in it.
    """
    if not len(low):
        return low, low
    first, last = starts[:-1], starts[1:] - 1
    chain = np.repeat(np.arange(len(low)), np.diff(starts))
    before = np.minimum(y[first], FLANK)
    left, far = extensions(codes, low + x[first] - 1, its, begin[:-1] + before - 1, np.minimum(before, x[first]), -1)
    out = [(left, (low + x[first] - 1)[left] - far), (np.repeat(chain, n), spread(low[chain] + x, n))]
    gap = np.setdiff1d(np.arange(len(x)), last, assume_unique=True)
    own, other = x[gap + 1] - x[gap] - n[gap], y[gap + 1] - y[gap] - n[gap]
    passed = np.zeros(len(x), np.int64)
    passed[gap] = other
    total = np.r_[0, np.cumsum(passed)]
    end = begin[:-1] + before + total[last] - total[first]
    right, far = extensions(codes, low + x[last] + n[last], its, end, np.minimum(begin[1:] - end, high - low - x[last] - n[last]), 1)
    out.append((right, (low + x[last] + n[last])[right] + far))
    at, there = low[chain[gap]] + x[gap] + n[gap], (begin[:-1] + before - total[first])[chain[gap]] + total[gap]
    out += [(chain[gap[g]], at[g] + k) for g, k in common_in_gaps(codes, at, own, its, there, other)]
    return tuple(np.concatenate(c) for c in zip(*out))


def fuzzy_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = 50, percent: int = 75) -> DataFrame:
    """Passages of documents that earlier documents have too, nearly word for word.

    One row per passage: doc_id, start_word, end_word (exclusive), n_words, similarity
    (share of its words that any of the alignments finds again) and other_ids, the earlier
    documents it was aligned with, sorted. Only passages of least_words words or more
    and a similarity of at least percent are returned.

    Each seed is matched with the first document that has it, so a passage in n documents
    gives n - 1 matches per seed and not one for each pair. Common seeds of one passage may
    so lead to many documents that share nothing else; pairs of such seeds are matched with
    the first document that has the pair. Groups of documents send each
    seed once, however often they have it. Chains of matches are aligned
    where words differ; of the earlier document, only those words travel. Neighbouring chains with different
    documents make one passage, so one that is pieced together from several is found.
    Text of the documents' own between two passages parts them.

    A passage can be missed if its longer runs of equal words are first found in other
    documents than the one that has all of it: the single equal words and pairs of words
    between those runs are then aligned with none.

    Null and empty texts, and texts under SEED words, have no passages. Rows with the same
    doc_id are not compared with each other; rows with a null doc_id are left out.
    """
    rows = (docs.filter(F.col(doc_id).isNotNull())
            .select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("string").alias("text")))
    parts = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES + 1
    part = F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int")

    by_part = rows.withColumn("part", part).groupBy("part")

    def send_seeds(texts: pa.Table) -> pa.Table:
        """The distinct seeds of a group of texts, by bucket, with the first document and place of each."""
        docs, place, _, seeds, first = first_seeds(texts)
        order, bucket, cut = dealt(seeds, parts)
        own = [order[a:b] for a, b in zip(cut, cut[1:])]
        return pa.table({"bucket": pa.array(bucket, pa.int32()), "part": pa.array([texts["part"][0].as_py()] * len(bucket), pa.int32()),
                         "seeds": pa.array([steps(seeds[k] // U64(parts)) for k in own], pa.binary()),
                         "docs": pa.array([planes(docs[first[k]]) for k in own], pa.binary()),
                         "places": pa.array([planes(place[first[k]]) for k in own], pa.binary())})

    def find_first(table: pa.Table) -> pa.Table:
        """Which seeds of each group an earlier document of another group has, and where; and which any other group has."""
        seeds = rising(table["seeds"])
        cut, every = np.cumsum([len(x) for x in seeds])[:-1], np.concatenate(seeds)
        docs, places = np.concatenate(numbers(table["docs"], np.int64)), np.concatenate(numbers(table["places"], np.int32))
        owner, many = first_rows(every, docs, places)
        out = [(planes(np.packbits(f)), planes(np.packbits(m)), planes(docs[k[f]]), planes(places[k[f]]))
               for k, f, m in zip(np.split(owner, cut), np.split(docs[owner] < docs, cut), np.split(many > 1, cut))]
        return pa.table({"part": table["part"], "bucket": table["bucket"], **{n: pa.array(c, pa.binary()) for n, c in zip(("flags", "shared", "docs", "places"), zip(*out))}})

    def chain(texts: pa.Table, firsts: pa.Table) -> pa.Table:
        """Chains of a group's seeds with the first documents that have them; and, by bucket, the pairs of seeds that are left."""
        docs, place, number, seeds, first = first_seeds(texts)
        other, there, shared = docs[first], place[first], np.zeros(len(seeds), bool)
        shared[number[docs != other[number]]] = True
        order, bucket, cut = dealt(seeds, parts)
        at = {k: order[a:b] for k, a, b in zip(bucket.tolist(), cut, cut[1:])}
        for k, flags, many, ids, places in zip(firsts["bucket"].to_pylist(), *(numbers(firsts[c], t) for c, t in (("flags", np.uint8), ("shared", np.uint8), ("docs", np.int64), ("places", np.int32)))):
            earlier = at[k][np.unpackbits(flags, count=len(at[k])).astype(bool)]
            other[earlier], there[earlier] = ids, places
            shared[at[k][np.unpackbits(many, count=len(at[k])).astype(bool)]] = True
        keys, *pairs = seed_pairs(docs, place, number, seeds, shared, other, there)
        other, there = other[number], there[number]
        match = np.flatnonzero(other != docs)
        out = chained(docs[match], other[match], place[match], there[match])
        order, bucket, cut = dealt(keys, parts)
        own = [order[a:b] for a, b in zip(cut, cut[1:])]
        left = pa.table({"bucket": pa.array(bucket, pa.int32()), "pairs": pa.array([steps(keys[k] // U64(parts)) for k in own], pa.binary()),
                         **{n: pa.array([planes(c[k]) for k in own], pa.binary()) for n, c in zip(("docs", "places"), pairs)}})
        table = pa.concat_tables([out, left], promote_options="default")
        return table.add_column(0, "part", pa.array([texts["part"][0].as_py()] * len(table), pa.int32()))

    def match_pairs(table: pa.Table) -> pa.Table:
        """The pairs of each group that an earlier document has: both documents, and the places in them."""
        pairs = rising(table["pairs"])
        cut = np.cumsum([len(x) for x in pairs])[:-1]
        docs, places = np.concatenate(numbers(table["docs"], np.int64)), np.concatenate(numbers(table["places"], np.int32))
        owner, _ = first_rows(np.concatenate(pairs), docs, places)
        # Keys of pairs with different distances can collide.
        earlier = (docs[owner] < docs) & (places[owner] % 8 == places % 8)
        found = [k[earlier[k]] for k in np.split(np.arange(len(docs)), cut)]
        return pa.table({"part": table["part"], **{n: pa.array([planes(c[k]) for k in found], pa.binary())
                                                   for n, c in (("docs", docs), ("others", docs[owner]), ("places", places), ("there", places[owner]))}})

    def chain_pairs(table: pa.Table) -> pa.Table:
        doc, other, x, y = (np.concatenate(numbers(table[c], t)) for c, t in (("docs", np.int64), ("others", np.int64), ("places", np.int32), ("there", np.int32)))
        apart, x, y = x % 8, x // 8, y // 8
        out = chained(np.r_[doc, doc], np.r_[other, other], np.r_[x, x + apart], np.r_[y, y + apart])
        return out.add_column(0, "part", pa.array([table["part"][0].as_py()] * len(out), pa.int32()))

    seeds = by_part.applyInArrow(send_seeds, "bucket int, part int, seeds binary, docs binary, places binary")
    firsts = seeds.groupBy("bucket").applyInArrow(find_first, "part int, bucket int, flags binary, shared binary, docs binary, places binary")
    matches = by_part.cogroup(firsts.groupBy("part"))
    chain_type = "part int, doc_id long, other long, x array<int>, y array<int>, n array<int>"
    first_found = stored(matches.applyInArrow(chain, f"{chain_type}, bucket int, pairs binary, docs binary, places binary"), "chains")
    pairs = (first_found.filter("bucket IS NOT NULL").select("bucket", "part", "pairs", "docs", "places").groupBy("bucket")
             .applyInArrow(match_pairs, "part int, docs binary, others binary, places binary, there binary"))
    more = stored(pairs.groupBy("part").applyInArrow(chain_pairs, chain_type), "chains")
    found = first_found.filter("bucket IS NULL").select(*more.columns).unionByName(more)
    often = broadcast_if_small(saved(found.groupBy("other").agg(F.ceil(F.count("*") / ASKED).cast("int").alias("groups")).filter("groups > 1")))

    def home(doc: str, copy: str) -> Column:
        """Group that holds a copy of a document's text; copy 0 is the one in the document's own part."""
        return F.when(F.col(copy) > 0, parts + F.pmod(F.xxhash64(doc, copy), F.lit(parts))).otherwise(F.pmod(F.xxhash64(doc), F.lit(parts))).cast("int")

    def pick(texts: pa.Table, asked: pa.Table) -> pa.Table:
        """The earlier document's words around the runs of each chain."""
        codes, ids, begin, end = word_codes(texts)
        (at, starts), (n, _), of = flat(asked["y"]), flat(asked["n"]), np.searchsorted(ids, asked["other"].to_numpy())
        there, size = around(codes, begin[of], end[of], at, n, starts) if len(of) else (codes[:0], of)
        ends = pa.array(np.r_[0, np.cumsum(size * 4)], pa.int32())
        return asked.select(["part", "doc_id", "other", "x", "y", "n"]).append_column("there", pa.Array.from_buffers(pa.binary(), len(of), [None, ends.buffers()[1], pa.py_buffer(there.tobytes())]))

    copies = rows.join(often, F.col("doc_id") == F.col("other")).select("doc_id", "text", F.explode(F.sequence(F.lit(1), F.col("groups") - 1)).alias("copy"))
    by_text = rows.withColumn("copy", F.lit(0)).unionByName(copies).select(home("doc_id", "copy").alias("home"), "doc_id", "text").groupBy("home")
    asked = (found.join(often, "other", "left").withColumn("copy", F.coalesce(F.pmod(F.xxhash64("doc_id"), "groups"), F.lit(0)).cast("int"))
             .select(home("other", "copy").alias("home"), *found.columns))
    picked = by_text.cogroup(asked.groupBy("home")).applyInArrow(pick, f"{chain_type}, there binary")

    def align(texts: pa.Table, table: pa.Table) -> pa.Table:
        codes, ids, begin, end = word_codes(texts)
        (x, starts), (y, _), (n, _), of = *(flat(table[c]) for c in "xyn"), np.searchsorted(ids, table["doc_id"].to_numpy())
        its, starts_there = text_buffer(table["there"].combine_chunks())
        chain, place = found_again(codes, begin[of], end[of], its.view("<u4"), starts_there // 4, x, y, n, starts)
        every, owner, out = np.zeros(len(codes), bool), np.full(len(codes), -1), []
        every[place] = True
        for k in np.unique(of):
            for s, e in passages(every[begin[k] : end[k]], least_words, percent):
                owner[begin[k] + s : begin[k] + e] = len(out)
                out.append((ids[k], s, e, e - s, float(every[begin[k] + s : begin[k] + e].mean()), []))
        others, number = np.unique(table["other"].to_numpy(), return_inverse=True)
        inside = owner[place] >= 0
        met = owner[place[inside]] * len(others) + number[chain[inside]]
        for k in np.unique(met[np.r_[True, met[1:] != met[:-1]][: len(met)]]).tolist():
            out[k // len(others)][-1].append(int(others[k % len(others)]))
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.float64(), pa.list_(pa.int64()))
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 6, kinds)],
                                    ["doc_id", "start_word", "end_word", "n_words", "similarity", "other_ids"])

    return by_text.cogroup(picked.groupBy("part")).applyInArrow(align, "doc_id long, start_word int, end_word int, n_words int, similarity double, other_ids array<long>")


def shared_passages(spark: SparkSession, path: str) -> DataFrame:
    """Passages of 50 words or more that documents share with earlier ones."""
    return fuzzy_passages(spark.read.parquet(f"{path}/documents.parquet"))
