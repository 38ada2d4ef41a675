"""Pack tokenized documents into full sequences that take about the same time to train on."""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlog.llm.packing import BATCH_IDS, token_ids

#: Tokens whose sequences are balanced together, and the part of them kept to fill rooms with.
WINDOW, KEPT = 1 << 22, 8

#: Key, tokens of the whole document, where the piece starts there, and its ids (4 bytes each).
Piece = tuple[object, int, int, memoryview]


def attention_cost(length: int, width: int = 1024) -> float:
    """Work for a piece in units of one token's dense layers.

    Each token passes dense layers of about 12 * width**2 weights and attends to its own
    piece only, half of it on average, with 2 * width products for each token met.
    """
    return length + length**2 / (12 * width)


def fill(pieces: list[Piece], n: int, capacity: int, cost: Callable[[int], float] = attention_cost) -> tuple[list[list[Piece]], list[Piece]]:
    """n full sequences, and the pieces left over. The pieces hold n * capacity tokens or more.

    Pieces that fit in n sequences are taken in their given order. Longest first, each goes
    to the sequence of the lowest cost that has room for it. Rooms left then take the
    starts of pieces that fit nowhere or were not taken, in turn, so that few are cut twice.
    """
    taken, spare, left = [], deque(), n * capacity
    for piece in pieces:
        length = len(piece[3]) // 4
        (taken if length <= left else spare).append(piece)
        left -= length if length <= left else 0
    sequences: list[list[Piece]] = [[] for _ in range(n)]
    # Sequences by cost; those without room for the pieces at hand wait, by room, for shorter ones.
    cheapest, waiting = [(0.0, number, capacity) for number in range(n)], []
    for piece in sorted(taken, key=lambda p: -len(p[3])):
        length = len(piece[3]) // 4
        while waiting and -waiting[0][0] >= length:
            room, price, number = heappop(waiting)
            heappush(cheapest, (price, number, -room))
        while cheapest and cheapest[0][2] < length:
            price, number, room = heappop(cheapest)
            heappush(waiting, (-room, price, number))
        if not cheapest:
            spare.append(piece)
            continue
        price, number, room = heappop(cheapest)
        sequences[number].append(piece)
        heappush(cheapest, (price + cost(length), number, room - length))
    rooms = [(price, number, room) for price, number, room in cheapest] + [(price, number, -room) for room, price, number in waiting]
    heapify(rooms)
    while rooms:
        _, number, room = heappop(rooms)
        while room:
            key, total, start, ids = spare.popleft()
            length = min(room, len(ids) // 4)
            sequences[number].append((key, total, start, ids[: 4 * length]))
            room -= length
            if len(ids) > 4 * length:
                spare.append((key, total, start + length, ids[4 * length :]))
    return sequences, list(spare)


def balanced_sequences(documents: Iterator[tuple[object, bytes]], capacity: int, longest: int) -> Iterator[list[Piece]]:
    """Sequences of exactly `capacity` tokens, then at most one for each smaller power of two."""
    pieces: list[Piece] = []
    held = 0
    for key, ids in documents:
        total = len(ids) // 4
        size = -(-total // -(-total // longest))  # equal parts
        pieces += [(key, total, start, memoryview(ids)[4 * start : 4 * (start + size)]) for start in range(0, total, size)]
        held += total
        if held >= max(WINDOW, capacity):
            sequences, pieces = fill(pieces, max(1, (held - held // KEPT) // capacity), capacity)
            held -= len(sequences) * capacity
            yield from sequences
    while held:
        size = capacity if held >= capacity else 1 << (held.bit_length() - 1)
        sequences, pieces = fill(pieces, max(1, (held - held // KEPT) // size), size)
        held -= len(sequences) * size
        yield from sequences


def pack_balanced(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", capacity: int = 2048, end_id: int = 1,
                  longest: int | None = None, with_ids: bool = False) -> DataFrame:
    """Pieces of documents and their places: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset and, if asked for, ids.

    A document is its token ids and end_id. One of more than `longest` tokens, by default
    half of the capacity, is cut into equal parts: a longer one would cost more by itself
    than other sequences do. Documents are dealt evenly to tasks, whatever
    their sources and lengths, so that each task balances a sample of the whole corpus.
    All sequences are full, but for a few of each task, which are as long as a power of
    two; so none needs padding where such lengths are trained on as they are. A task
    holds the ids of about WINDOW tokens and of one document more.

    A null or empty text is a single end_id. Equal rows and rows without an id are packed
    each; an empty table gives no rows. `tokenizer` is a file that every executor can read.
    """
    kind = next(f.dataType.simpleString() for f in docs.schema if f.name == doc_id)
    key_type = "bigint" if kind == "bigint" else "string"
    ddl = f"doc_id {key_type}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint" + ", ids binary" * with_ids
    out = pa.schema([("doc_id", pa.int64() if key_type == "bigint" else pa.string()), *((c, pa.int64()) for c in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"))]
                    + [("ids", pa.binary())] * with_ids)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), out)], schema=out)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held, first = [], 0, TaskContext.get().partitionId() << 36
        for number, pieces in enumerate(balanced_sequences(token_ids(batches, tokenizer, end_id), capacity, longest or capacity // 2)):
            offset = 0
            for key, total, start, ids in pieces:
                rows.append((key, start, len(ids) // 4, zlib.crc32(ids), total, first + number, offset) + (bytes(ids),) * with_ids)
                offset += len(ids) // 4
            held += offset
            if held >= BATCH_IDS or len(rows) >= 10_000:
                yield batch(rows)
                rows, held = [], 0
        if rows:
            yield batch(rows)

    dealt = docs.select(F.col(doc_id).cast(key_type).alias("doc_id"), F.col(text).cast("string").alias("text")).hint("rebalance")
    # In a fixed order, so that a task that runs again packs alike.
    return dealt.sortWithinPartitions(F.xxhash64("doc_id", "text")).mapInArrow(packed, ddl)


def balanced_documents(spark: SparkSession, path: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's places in sequences of 2,048 tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_balanced(spark.read.parquet(f"{path}/documents.parquet"), tokenizer)
