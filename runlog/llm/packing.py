"""Pack tokenized documents into as few fixed-length sequences as best fit can."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlog.llm.frames import running_sum, saved

#: Characters tokenized at a time, and words whose ids a Python worker remembers.
SLICE, REMEMBERED = 1 << 19, 700_000
#: Characters of short texts whose new words are looked up together, and words in one text for the tokenizer, which is fastest on short ones.
TOGETHER, AT_ONCE = 1 << 21, 400
#: Token ids returned at a time.
BATCH_IDS = 1 << 20

_encoders: dict[str, "Encoder"] = {}


class Encoder:
    """Token ids of whole texts by a byte-level BPE file, each distinct word tokenized once.

    Byte-level BPE never joins a character with a following space, so a text that has
    single spaces only is the sum of its space-led words. Other texts are tokenized whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        #: Ids of words met lately, and of those met before them: words that come again stay, others are forgotten.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        #: Of each id, whether its token starts with a space (in byte-level BPE files: Ġ).
        self.led = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, bool)
        self.led[[i for token, i in self.tokenizer.get_vocab().items() if token[0] == "Ġ"]] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of each word with a space before it. No word holds a space, so ids that start with one part the words."""
        ids = np.frombuffer(b"".join(self._encode([" " + " ".join(words[k : k + AT_ONCE]) for k in range(0, len(words), AT_ONCE)])), "<u4")
        cuts = [*(4 * np.flatnonzero(self.led[ids])).tolist(), 4 * len(ids)]
        ids = ids.tobytes()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def _slices(self, text: str) -> Iterator[str]:
        """Cut a long text before single spaces between words."""
        at = 0
        while len(text) - at > SLICE:
            cut = text.find(" ", at + SLICE)
            while cut > 0 and (text[cut - 1].isspace() or text[cut + 1 : cut + 2].isspace()):
                cut = text.find(" ", cut + 1)
            if cut < 0:
                break
            yield text[at:cut]
            at = cut
        yield text[at:]

    def _join(self, texts: list[str]) -> list[bytes]:
        """Ids of texts that are short together. Arrow parts and numbers the words; each distinct one is looked up once."""
        split = pc.split_pattern(pa.array(texts, pa.string()), " ")
        ends, numbered = split.offsets.to_numpy(), split.values.dictionary_encode()
        word, names = numbered.indices.to_numpy().copy(), numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        missing = [x for x in names if x and x not in self.known]
        if len(self.known) + len(missing) > REMEMBERED // 2:
            self.known, self.older, missing = {}, self.known, [x for x in names if x]
        self.known.update((x, self.older[x]) for x in missing if x in self.older)
        if missing := [x for x in missing if x not in self.known]:
            self.known.update(zip(missing, self._words(missing), strict=True))
        # Spaces in a row go together, so a text with an empty word after its first one is tokenized whole.
        blank = np.flatnonzero(word == names.index("")) if "" in names else np.empty(0, np.int64)
        whole = np.zeros(len(texts), bool)
        whole[np.searchsorted(ends, np.setdiff1d(blank, ends), side="right") - 1] = True
        firsts = self._encode([x if w else x.partition(" ")[0] for x, w in zip(texts, whole)])
        entries = [*map(self.known.get, names, repeat(b"")), *firsts, b""]
        word[np.repeat(whole, np.diff(ends))] = len(entries) - 1
        word[ends[:-1]] = len(names) + np.arange(len(texts))
        sizes = np.fromiter(map(len, entries), np.int64, len(entries)) // 4
        n = sizes[word]
        at = np.r_[0, np.cumsum(n)]
        ids = np.frombuffer(b"".join(entries), "<u4")[np.repeat((np.cumsum(sizes) - sizes)[word] - at[:-1], n) + np.arange(at[-1])]
        return [ids[i:j].tobytes() for i, j in zip(at[ends[:-1]], at[ends[1:]])]

    def ids(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        own: list[list[bytes]] = [[] for _ in texts]
        held, numbers, chars = [], [], 0

        def flush() -> None:
            for number, ids in zip(numbers, self._join(held)):
                own[number].append(ids)

        for number, text in enumerate(texts):
            for part in self._slices(text):
                held.append(part)
                numbers.append(number)
                chars += len(part)
                if chars >= TOGETHER:
                    flush()
                    held, numbers, chars = [], [], 0
        if held:
            flush()
        return [b"".join(x) for x in own]


def encoder(path: str) -> Encoder:
    """The encoder of this Python worker, kept from task to task."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def token_ids(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[tuple[object, bytes]]:
    """Key and ids of each row of (key, text), each text's ids followed by end_id. A null text is empty."""
    end = np.array([end_id], "<u4").tobytes()
    encode, keys, texts, chars = encoder(tokenizer).ids, [], [], 0
    for key, value in ((k.as_py(), v.as_py() or "") for b in batches for k, v in zip(*b.columns)):
        keys.append(key)
        texts.append(value)
        chars += len(value)
        if chars >= TOGETHER:
            yield from ((k, x + end) for k, x in zip(keys, encode(texts)))
            keys, texts, chars = [], [], 0
    yield from ((k, x + end) for k, x in zip(keys, encode(texts)))


def pieces(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", capacity: int = 1024,
           end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Token pieces of each document: doc_id, piece, start, length, ids_crc32 and, if asked for, the ids.

    A document is its token ids and end_id. One longer than capacity is cut into
    pieces of capacity tokens, of which the first takes what is left over. A null or
    empty text is a single end_id. `tokenizer` is a file that every executor can read.
    """
    kind = next(f.dataType.simpleString() for f in docs.schema if f.name == doc_id)
    out = pa.schema([("doc_id", pa.int64() if kind == "bigint" else pa.string()), ("piece", pa.int32()), ("start", pa.int64()),
                     ("length", pa.int64()), ("ids_crc32", pa.int64())] + [("ids", pa.binary())] * with_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for key, ids in token_ids(batches, tokenizer, end_id):
            total = len(ids) // 4
            start, stop, piece = 0, (total - 1) % capacity + 1, 0
            while start < total:
                own = ids[4 * start : 4 * stop]
                rows.append((key, piece, start, stop - start, zlib.crc32(own)) + (own,) * with_ids)
                held += stop - start
                start, stop, piece = stop, stop + capacity, piece + 1
                if held >= BATCH_IDS or len(rows) >= 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), out)], schema=out)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), out)], schema=out)

    key = F.col(doc_id) if kind == "bigint" else F.col(doc_id).cast("string")
    schema = f"doc_id {'bigint' if kind == 'bigint' else 'string'}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * with_ids
    return docs.select(key.alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(cut, schema)


def best_fit_plan(counts: dict[int, int], capacity: int = 1024) -> list[tuple[int, int, int, int, int]]:
    """Slots for all pieces, from their number by length: (length, first rank, end rank, sequence of the first, offset).

    Longest first, each length goes to the sequences with the least room that still
    holds it, and to new sequences when there are none. Sequences with the same filling
    are one range of numbers, so the work and the plan depend on the number of lengths
    and not on the number of pieces.
    """
    room: dict[int, list[tuple[int, int]]] = {}
    order: list[int] = []
    slots, new = [], 0

    def add(left: int, first: int, n: int) -> None:
        if left not in room or not room[left]:
            room[left] = []
            heappush(order, left)
        room[left].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, todo, passed = 0, counts[length], []
        while todo:
            while order and (order[0] < length or not room.get(order[0])):
                if room.get(left := heappop(order)):
                    passed.append(left)
            if order:
                left = order[0]
                first, n = room[left].pop()
                if not room[left]:
                    heappop(order)
                if n > todo:
                    add(left, first + todo, n - todo)
                    n = todo
            else:
                left, first, n = capacity, new, max(1, -(-todo // (capacity // length)))
                new += n
            slots.append((length, rank, rank + n, first, capacity - left))
            rank, todo = rank + n, todo - n
            if left > length:
                add(left - length, first, n)
        for left in passed:
            heappush(order, left)
    return slots


def pack(found: DataFrame, capacity: int = 1024, seed: int = 0) -> DataFrame:
    """Give each piece (doc_id, piece, length, ...) its sequence_id and the offset there.

    The driver plans over the number of pieces of each length, at most `capacity`
    numbers. Pieces then take the planned slots by their rank within their length, in
    the order of a hash, so a length that most pieces have is ranked by many tasks.
    Sequences are filled from 0 without gaps. Equal rows take different slots.
    """
    counts = {r["length"]: r["count"] for r in found.groupBy("length").count().collect()}
    slots = found.sparkSession.createDataFrame(best_fit_plan(counts, capacity), "_length long, _from long, _to long, _first long, offset long")
    ranked = running_sum(found.withColumn("_one", F.lit(1)).withColumn("_key", F.xxhash64(F.lit(seed), "doc_id", "piece")),
                         "length", "_key", "_one", "_rank")
    here = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    return (ranked.join(F.broadcast(slots), here)
            .withColumn("sequence_id", F.col("_first") + F.col("_rank") - F.col("_from"))
            .drop("_one", "_key", "_rank", "_length", "_from", "_to", "_first"))


def packed_documents(spark: SparkSession, path: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's place in sequences of 1,024 tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(saved(pieces(spark.read.parquet(f"{path}/documents.parquet"), tokenizer)))
