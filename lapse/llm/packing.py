"""Packing: documents' tokens into sequences of near-equal length without much padding.

A document longer than a sequence gives full sequences of its own and a rest.
The rests, cut into parts of at most ``PART`` tokens, are shared out over a number of windows by
Karmarkar-Karp differencing: partial partitions are merged two at a time, the
one's fullest windows with the other's emptiest.  If a window then exceeds a
sequence, the number of windows rises.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm.tables import read_table
from lapse.llm.text_arrays import slices, texts_of
from lapse.llm.tokenizer_files import tokenizer_file
from lapse.llm.word_ids import word_encoder

CAPACITY = 4096
SEPARATOR = 2
# With parts of this size about eight share a window, which differencing can level to within a few tokens.
PART = 768
# Parts that are shared out together, on average.
GROUP = 2000


def difference(lengths: np.ndarray, windows: int) -> np.ndarray:
    """Assign items to ``windows`` windows of near-equal sums by multiway differencing."""
    # A partial partition holds its windows' sums, largest first, less the smallest; windows
    # that hold nothing yet are left out.  Windows are nodes of trees whose leaves are items.
    parents = np.arange(2 * len(lengths))
    nodes = len(lengths)
    heap = [(-int(x), i, np.array([x]), np.array([i])) for i, x in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, age, sums, own = heapq.heappop(heap)
        _, _, other, its = heapq.heappop(heap)
        both = len(sums) + len(other) - windows
        if both > 0:
            # The fullest windows of each take none or the emptiest of the other.
            merged = sums[-both:] + other[-both:][::-1]
            made = np.arange(nodes, nodes + both)
            parents[own[-both:]], parents[its[-both:][::-1]] = made, made
            nodes += both
            sums = np.concatenate([sums[:-both], other[:-both], merged])
            own = np.concatenate([own[:-both], its[:-both], made])
        else:
            sums, own = np.concatenate([sums, other]), np.concatenate([own, its])
        order = np.argsort(-sums, kind="stable")
        sums, own = sums[order], own[order]
        if len(sums) == windows:
            sums = sums - sums[-1]
        heapq.heappush(heap, (-int(sums[0]), age, sums, own))
    roots = heap[0][3] if heap else np.zeros(0, int)
    window = np.full(len(parents), -1)
    window[roots] = np.arange(len(roots))
    for node in range(nodes - 1, -1, -1):
        if window[node] < 0:
            window[node] = window[parents[node]]
    return window[: len(lengths)]


def share_out(lengths: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """Assign items of at most ``capacity`` to as few windows as differencing can fill within it."""
    windows = max(1, -(-int(lengths.sum()) // capacity))
    while True:
        window = difference(lengths, windows)
        fullest = np.bincount(window, weights=lengths).max(initial=0)
        if fullest <= capacity:
            return window
        windows += 1


def cut(tokens: int, capacity: int = CAPACITY, part: int = PART) -> list[tuple[int, int]]:
    """Where a document of so many tokens is cut: (start, length) of full sequences, then of equal parts."""
    full, rest = divmod(tokens, capacity)
    parts = -(-rest // part)
    edges = [full * capacity + rest * k // parts for k in range(parts + 1)] if parts else []
    return [(k * capacity, capacity) for k in range(full)] + [(a, b - a) for a, b in zip(edges, edges[1:])]


def tokenized_pieces(texts: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every text: doc_id, start, length, ids_crc32, doc_tokens, and a key of their own.

    ``tokenizer`` is the path of a tokenizer file in JSON that drops white
    space.  Each text ends with the separator's id, so a null or empty text has
    one token.  ``ids_crc32`` is the CRC-32 of a piece's ids as little-endian
    unsigned 32-bit integers.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(content)
        key = TaskContext.get().partitionId() << 40
        for whole in batches:
            for batch in slices(whole):
                ids, many = encoder.encode(texts_of(batch.column("text")))
                ids = np.insert(ids, np.cumsum(many), SEPARATOR).astype("<u4")
                begins = np.cumsum(many + 1) - many - 1
                found = [
                    (i, a, n, zlib.crc32(ids[begin + a : begin + a + n]), total)
                    for i, (begin, total) in enumerate(zip(begins.tolist(), (many + 1).tolist()))
                    for a, n in cut(total, capacity)
                ]
                text, start, length, crc, total = np.array(found, np.int64).T
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id").take(pa.array(text)),
                        "start": pa.array(start),
                        "length": pa.array(length),
                        "ids_crc32": pa.array(crc),
                        "doc_tokens": pa.array(total),
                        "piece": pa.array(key + np.arange(len(found))),
                    }
                )
                key += len(found)

    kind = texts.schema["doc_id"].dataType.simpleString()
    columns = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, piece bigint"
    return texts.select("doc_id", "text").mapInArrow(pieces, f"doc_id {kind}, {columns}")


def pack(texts: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Place every token of every text in a sequence of at most ``capacity`` tokens.

    Returns a row for each piece: doc_id; start and length in its document;
    ids_crc32; doc_tokens, its document's tokens; sequence_id; and offset, where
    it begins in the sequence.  Null and empty texts have their separator
    packed.  Repeated rows and null ids are packed like others; other columns are
    not read.
    """
    pieces = tokenized_pieces(texts, tokenizer, capacity).checkpoint()
    whole = pieces.where(F.col("length") == capacity)
    whole = whole.withColumn("sequence_id", F.col("piece")).withColumn("offset", F.lit(0).cast("bigint")).drop("piece")
    parts = pieces.where(F.col("length") < capacity)
    groups = -(-parts.count() // GROUP) or 1

    def share(table: pa.Table) -> pa.Table:
        length, piece = table["length"].to_numpy(), table["piece"].to_numpy()
        window = share_out(length, capacity)
        order = np.lexsort([piece, window])
        length, piece, window = length[order], piece[order], window[order]
        firsts = np.flatnonzero(np.diff(window, prepend=-1))
        sizes = np.diff(np.append(firsts, len(window)))
        ends = np.cumsum(length)
        offset = ends - length - np.repeat((ends - length)[firsts], sizes)
        table = table.take(pa.array(order)).drop_columns(["piece", "part_group"])
        # A sequence is named after its first piece.
        return table.append_column("sequence_id", pa.array(np.repeat(piece[firsts], sizes))).append_column(
            "offset", pa.array(offset)
        )

    packed = (
        parts.withColumn("part_group", F.pmod(F.xxhash64("piece"), F.lit(groups)))
        .groupBy("part_group")
        .applyInArrow(share, whole.schema)
    )
    return whole.union(packed)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
