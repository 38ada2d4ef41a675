"""Cut out every passage of a document that an earlier document already has, to the byte."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlog.llm.hashing import BASE, BYTES, INVERSE, U64, mix, powers, text_buffer

#: Bytes of a string whose hash can stand for the longer string around it, and bytes hashed at a time.
GRAM, PIECE = 16, 1 << 20
#: Bytes of text in one group of documents; there are as many buckets of strings as groups.
GROUP_BYTES = 1 << 22
#: Depth to which all strings are sorted, in bytes; deeper ones are ordered by tries.
SHALLOW = 16
LAST_ID = np.iinfo(np.int64).max


def grams(data: np.ndarray) -> np.ndarray:
    """Hash of the GRAM bytes that start at each byte."""
    size = len(data) - GRAM + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTES[data] * powers(BASE, len(data)), out=sums[1:])
    return mix((sums[GRAM:] - sums[:-GRAM]) * powers(INVERSE, len(data))[:size])


def regions(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring `length`-byte strings that share the gram with the smallest hash.

    Per run: the gram's hash, the first string's start, the number of strings (at most
    length - GRAM + 1), the number of the text and a hash of all the run's bytes. Equal strings have the same gram in
    the same place, so strings can only be equal if their runs have equal hashes.
    """
    span, found = length - GRAM + 1, []
    for text, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
        for lo in range(a, b - length + 1, PIECE):
            own = data[lo : min(b, lo + PIECE + length - 1)]
            hashes = grams(own)
            least, wide = (hashes & ~U64((1 << 21) - 1)) | np.arange(len(hashes), dtype=np.uint64), 1
            while 2 * wide <= span:
                least, wide = np.minimum(least[:-wide], least[wide:]), 2 * wide
            if span > wide:
                least = np.minimum(least[: wide - span], least[span - wide :])
            first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
            chosen = hashes[(least[first] & U64((1 << 21) - 1)).astype(np.int64)]
            count = np.diff(np.r_[first, len(least)])
            sums = np.r_[U64(0), np.cumsum(BYTES[own] * powers(BASE, len(own)))]
            whole = mix((sums[first + count + length - 1] - sums[first]) * powers(INVERSE, len(own))[first] + count.astype(np.uint64))
            found.append((chosen, lo + first, count, np.full(len(first), text), whole))
    if not found:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3)), np.zeros(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


def eight_bytes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The 8 bytes at each start as one number that sorts like them."""
    return np.lib.stride_tricks.sliding_window_view(data, 8)[starts].copy().view(">u8").ravel().astype(np.uint64)


def groups_of(*keys: np.ndarray) -> np.ndarray:
    """Where sorted rows begin a new key."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new)


def seen_earlier(data: np.ndarray, starts: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """Of each `length`-byte string, whether an equal one starts in a document with a smaller id.

    Deep-shallow suffix sorting. Multikey quicksort with characters of 8 bytes orders
    the strings to the depth SHALLOW. What is equal until there goes to blind tries,
    one for each group, all built a level at a time: a node branches at the first byte
    in which its strings differ, and no other byte is looked at to part them. Groups
    with strings of one document only are left as they are.
    """
    out = np.zeros(len(starts), bool)
    rows, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)

    def shared(rows: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the groups that hold more than one document, and the number of the group."""
        if not len(rows):
            return rows, rows
        own = docs[rows]
        keep = np.minimum.reduceat(own, first) != np.maximum.reduceat(own, first)
        size = np.diff(np.r_[first, len(rows)])
        return rows[np.repeat(keep, size)], np.repeat(np.arange(keep.sum()), size[keep])

    for depth in range(0, SHALLOW, 8):
        key = eight_bytes(data, starts[rows] + depth)
        order = np.lexsort((key, group)) if depth else np.argsort(key, kind="stable")
        rows, group = shared(rows[order], groups_of(key[order], group[order]))
    while len(rows):
        first = groups_of(group)
        size = np.diff(np.r_[first, len(rows)])
        branch = np.full(len(first), length)
        head = np.repeat(starts[rows[first]], size)
        for at in range(SHALLOW, length):
            here = np.flatnonzero(data[starts[rows] + at] != data[head + at])
            np.minimum.at(branch, group[here], at)
        same = np.repeat(branch == length, size)
        if same.any():
            equal = rows[same]
            begin = groups_of(group[same])
            least = np.minimum.reduceat(docs[equal], begin)
            out[equal] = docs[equal] > np.repeat(least, np.diff(np.r_[begin, len(equal)]))
        rows, group, branch = rows[~same], group[~same], np.repeat(branch, size)[~same]
        if len(rows):
            key = data[starts[rows] + branch]
            order = np.lexsort((key, group))
            rows, group = shared(rows[order], groups_of(key[order], group[order]))
    return out


def in_order(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of a group's documents (null: the largest), their bytes on end, and where each starts; the same order every time."""
    table = table.select(["doc_id", "text"]).sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
    ids = table["doc_id"].fill_null(LAST_ID).to_numpy()
    return ids, *text_buffer(table["text"].chunk(0) if table.num_rows else pa.array([], pa.binary()))


def dealt(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of rows by bucket, the buckets that have rows, and where each begins and ends."""
    bucket = (hashes % U64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    first = groups_of(bucket[order]) if len(order) else order
    return order, bucket[order][first], np.r_[first, len(order)]


def shared_runs(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, elsewhere: dict[int, np.ndarray], buckets: int, length: int) -> tuple:
    """The runs whose gram several documents have, and their distinct ones by bucket.

    elsewhere tells, by bucket, which of the group's distinct grams other groups have.
    Returned are start, number of strings and document of each run; the number of its
    distinct run; for each of these, the run with the smallest document; and their
    dealing to buckets.
    """
    hashes, start, count, text, whole = regions(data, offsets, length)
    docs = ids[text]
    order = np.argsort(hashes, kind="stable")
    first = groups_of(hashes[order])
    many = np.minimum.reduceat(docs[order], first) != np.maximum.reduceat(docs[order], first) if len(first) else np.zeros(0, bool)
    by_bucket, bucket, cut = dealt(hashes[order][first], buckets)
    for k, a, b in zip(bucket.tolist(), cut, cut[1:]):
        many[by_bucket[a:b]] |= elsewhere[k]
    keep = order[np.repeat(many, np.diff(np.r_[first, len(order)]))]
    hashes, start, count, docs, whole = (x[keep] for x in (hashes, start, count, docs, whole))
    order = np.lexsort((docs, whole))
    first = groups_of(whole[order])
    run = np.empty(len(order), np.int64)
    run[order] = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(order)]))
    return start, count, docs, run, order[first], dealt(hashes[order[first]], buckets)


def arrays(table: pa.Table, column: str, kind) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), kind) for x in table[column]]


def cut_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256, and kept, the bytes that stay.

    Removed is each byte of a `length`-byte string that also starts in a document with a
    smaller id. Documents stay in groups of a few megabytes. Groups send the hash of one
    gram per run of strings to buckets, which tell the runs whose gram other documents
    have too. Only those runs are sent in full, and once from each group however many of
    its documents have them; copies of a run count as one; the rest is suffix-sorted
    bucket by bucket, and each group cuts its own documents.

    Null texts are empty. Texts shorter than `length` stay whole. Rows with the same
    doc_id don't cut each other, and a null doc_id counts as the largest one.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // GROUP_BYTES + 1
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int"))

    def send_hashes(table: pa.Table) -> pa.Table:
        _, data, offsets = in_order(table)
        hashes = np.unique(regions(data, offsets, length)[0])
        order, bucket, cut = dealt(hashes, parts)
        return pa.table({"bucket": pa.array(bucket, pa.int32()), "part": pa.array([table["part"][0].as_py()] * len(bucket), pa.int32()),
                         "hashes": pa.array([hashes[order[a:b]].tobytes() for a, b in zip(cut, cut[1:])], pa.binary())})

    def mark_shared(table: pa.Table) -> pa.Table:
        hashes = arrays(table, "hashes", np.uint64)
        size, every = np.cumsum([len(x) for x in hashes])[:-1], np.concatenate(hashes)
        order = np.argsort(every, kind="stable")
        groups = np.diff(np.r_[groups_of(every[order]), len(every)])
        flags = np.empty(len(every), bool)
        flags[order] = np.repeat(groups > 1, groups)
        return pa.table({"part": table["part"], "bucket": table["bucket"], "flags": pa.array([x.tobytes() for x in np.split(flags, size)], pa.binary())})

    def chosen(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, flags: pa.Table) -> tuple:
        return shared_runs(data, offsets, ids, dict(zip(flags["bucket"].to_pylist(), arrays(flags, "flags", bool))), parts, length)

    def send_regions(table: pa.Table, flags: pa.Table) -> pa.Table:
        ids, data, offsets = in_order(table)
        starts, counts, docs, _, one, (order, buckets, cut) = chosen(data, offsets, ids, flags)
        out = []
        for bucket, a, b in zip(buckets.tolist(), cut, cut[1:]):
            own = one[order[a:b]]
            start, count = starts[own], counts[own]
            size = count + length - 1
            at = np.repeat(start - np.r_[0, np.cumsum(size)[:-1]], size) + np.arange(size.sum())
            out.append((bucket, table["part"][0].as_py(), data[at].tobytes(), count.astype(np.uint8).tobytes(), docs[own].tobytes()))
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 5, (pa.int32(), pa.int32(), *[pa.binary()] * 3))],
                                    ["bucket", "part", "bytes", "counts", "docs"])

    def sort_regions(table: pa.Table) -> pa.Table:
        counts = arrays(table, "counts", np.uint8)
        ends, count = np.cumsum([len(x) for x in counts])[:-1], np.concatenate(counts).astype(np.int64)
        data, ids = np.concatenate(arrays(table, "bytes", np.uint8)), np.concatenate(arrays(table, "docs", np.int64))
        size = count + length - 1
        start = np.r_[0, np.cumsum(size)[:-1]]
        place = np.arange(len(data)) - np.repeat(start, size)
        whole = mix(np.add.reduceat(BYTES[data] * powers(BASE, 256)[place], start) + count.astype(np.uint64))
        order = np.lexsort((ids, whole))
        first = groups_of(whole[order])
        member = np.diff(np.r_[first, len(order)])
        rep = np.empty(len(order), np.int64)
        rep[order] = np.repeat(order[first], member)
        one = order[first]
        strings = np.repeat(start[one] - np.r_[0, np.cumsum(count[one])[:-1]], count[one]) + np.arange(count[one].sum())
        found = seen_earlier(data, strings, np.repeat(ids[one], count[one]), length)
        place = strings - np.repeat(start[one], count[one])
        masks = np.zeros(len(order), np.uint64)
        masks[one] = np.add.reduceat(found.astype(np.uint64) << place.astype(np.uint64), np.r_[0, np.cumsum(count[one])[:-1]])
        full = (U64(1) << count.astype(np.uint64)) - U64(1)
        masks = np.where(ids > ids[rep], full, masks[rep])
        return pa.table({"part": table["part"], "bucket": table["bucket"], "masks": pa.array([x.tobytes() for x in np.split(masks, ends)], pa.binary())})

    def cut(table: pa.Table, flags: pa.Table) -> pa.Table:
        ids, data, offsets = in_order(table)
        masks = flags.filter(pa.compute.is_valid(flags["masks"]))
        mine = dict(zip(masks["bucket"].to_pylist(), arrays(masks, "masks", np.uint64)))
        change = np.zeros(len(data) + 1, np.int32)
        marked = flags.filter(pa.compute.is_valid(flags["flags"]))
        start, count, docs, run, one, (order, buckets, ends) = chosen(data, offsets, ids, marked)
        seen = np.zeros(len(one), np.uint64)
        for bucket, a, b in zip(buckets.tolist(), ends, ends[1:]):
            seen[order[a:b]] = mine[bucket]
        full = (U64(1) << count.astype(np.uint64)) - U64(1)
        seen = np.where(docs > docs[one][run], full, seen[run])
        for k in range(int(count.max(initial=0))):
            hit = start[(seen >> U64(k)) & U64(1) == 1] + k
            np.add.at(change, hit, 1)
            np.add.at(change, hit + length, -1)
        gone, out = np.cumsum(change[:-1]) > 0, []
        for key, a, b in zip(ids, offsets, offsets[1:]):
            own = gone[a:b]
            left = data[a:b][~own].tobytes()
            spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
            out.append((None if key == LAST_ID else int(key), int(b - a), int(own.sum()), spans, hashlib.sha256(left).hexdigest(), left))
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 6, (*[pa.int64()] * 4, pa.string(), pa.binary()))],
                                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    by_part = rows.groupBy("part")
    hashes = by_part.applyInArrow(send_hashes, "bucket int, part int, hashes binary")
    flags = hashes.groupBy("bucket").applyInArrow(mark_shared, "part int, bucket int, flags binary")
    runs = by_part.cogroup(flags.groupBy("part")).applyInArrow(send_regions, "bucket int, part int, bytes binary, counts binary, docs binary")
    masks = runs.groupBy("bucket").applyInArrow(sort_regions, "part int, bucket int, masks binary")
    both = flags.withColumn("masks", F.lit(None).cast("binary")).unionByName(masks, allowMissingColumns=True)
    return by_part.cogroup(both.groupBy("part")).applyInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def documents_without_repeats(spark: SparkSession, path: str) -> DataFrame:
    """What remains of every document without the passages of 50 bytes that earlier documents have."""
    return cut_repeats(spark.read.parquet(f"{path}/documents.parquet")).drop("kept")
