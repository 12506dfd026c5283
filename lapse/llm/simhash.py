"""SimHash near-duplicates: texts whose 64-bit fingerprints differ in few bits.

Pairs are found by the pigeonring principle.  Cut a fingerprint into four
segments in a ring.  If two fingerprints differ in at most three bits, then
from some segment on, every chain of 1, 2, 3 and 4 segments differs in at most
0, 1, 2 and 3 bits.  Fingerprints therefore meet where one segment is equal and
the next differs in one bit at most; the third must stay within its budget
before the whole fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm.components import connected_components
from lapse.llm.tables import read_table
from lapse.llm.text_arrays import Texts, find_words, slices, texts_of

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
SEGMENTS, SEGMENT_BITS = 4, 16
QUARTER_BITS = 4
# Up to so many fingerprints of one key are compared by one task.  Larger sets are first
# cut by finer keys, under which at most 2 ** (3 * 4) fingerprints can meet.
LARGEST_BUCKET = 1 << 14


def fingerprints(texts: Texts, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """One SimHash per text: each bit is set if most of the shingles' hashes have it set.

    Shingles are ``shingle_words`` words joined by spaces, A-Z in lower case; a
    text with fewer words is one shingle, and one without words gives 0.
    """
    texts = texts.lowered()
    words = find_words(texts)
    result = np.zeros(len(texts), np.uint64)
    if not len(words):
        return result
    # Leave one space after each word that another one follows.
    follows = np.append(words.text[1:] == words.text[:-1], False)
    keep = np.zeros(len(texts.data) + 1, np.int8)
    np.add.at(keep, words.starts, 1)
    np.subtract.at(keep, words.ends, 1)
    keep = np.cumsum(keep[:-1], dtype=np.int8).astype(bool)
    data = texts.data.copy()
    data[words.ends[follows]] = 0x20
    keep[words.ends[follows]] = True
    place = np.concatenate([[0], np.cumsum(keep)])
    joined = memoryview(data[keep].tobytes())

    many = np.bincount(words.text, minlength=len(texts))
    first = np.cumsum(many) - many
    shingles = np.where(many > 0, np.maximum(many - shingle_words + 1, 1), 0)
    text = np.repeat(np.arange(len(texts)), shingles)
    begin = np.arange(shingles.sum()) - np.repeat(np.cumsum(shingles) - shingles, shingles) + first[text]
    end = np.minimum(begin + shingle_words, (first + many)[text]) - 1
    digest, seed = xxhash.xxh64_digest, SEED
    spans = zip(place[words.starts[begin]].tolist(), place[words.ends[end]].tolist())
    hashes = np.frombuffer(b"".join([digest(joined[a:b], seed) for a, b in spans]), np.uint8).reshape(-1, 8)
    used = np.flatnonzero(shingles)
    votes = np.add.reduceat(np.unpackbits(hashes, axis=1), (np.cumsum(shingles) - shingles)[used], axis=0, dtype=np.int32)
    result[used] = np.packbits(2 * votes > shingles[used, None], axis=1).view(">u8").ravel()
    return result


def fingerprint_texts(texts: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and the fingerprint (as a signed 64-bit integer) of every text; a null text has no words."""

    def hash_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                found = fingerprints(texts_of(batch.column("text")), shingle_words)
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": batch.column("doc_id"), "fingerprint": pa.array(found.view(np.int64))}
                )

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text").mapInArrow(hash_all, f"doc_id {kind}, fingerprint bigint")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint that ``fingerprint_texts`` gives a text, as a column expression."""

    @F.arrow_udf("bigint")
    def hash_column(column: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_pydict({"text": column})
        found = [fingerprints(texts_of(part.column("text")), shingle_words).view(np.int64) for part in slices(batch)]
        return pa.array(np.concatenate(found) if found else [], pa.int64())

    return hash_column(text)


def _forest(values: np.ndarray, budget: np.uint64) -> list[tuple[int, int]]:
    """Edges that join all values linked within one bucket, one edge fewer than values in each group.

    ``budget`` masks the first three segments of the chain, which may differ in two bits.
    """
    edges = []
    left = values
    while len(left):
        ahead, left = [left[0]], left[1:]
        while ahead and len(left):
            at = ahead.pop()
            changed = left ^ at
            near = np.bitwise_count(changed & budget) < MAX_BITS if budget else np.ones(len(left), bool)
            near[near] = np.bitwise_count(changed[near]) <= MAX_BITS
            if near.any():
                found = left[near]
                edges += [(at, x) for x in found]
                ahead += list(found)
                left = left[~near]
    return edges


_ALL = (1 << 64) - 1


def _chain_mask(start: int) -> int:
    """The bits of three segments from ``start`` on, around the ring."""
    return sum(((1 << SEGMENT_BITS) - 1) << (SEGMENT_BITS * ((start + j) % SEGMENTS)) for j in range(3))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _link_buckets(buckets: DataFrame) -> DataFrame:
    """Edges (a, b) within each row of ``buckets`` (start, members); start -1 sets no chain budget."""
    budgets = {-1: np.uint64(0)} | {i: np.uint64(_chain_mask(i)) for i in range(SEGMENTS)}

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            values = members.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            cuts = np.concatenate([[0], np.cumsum(members.value_lengths().to_numpy(zero_copy_only=False))]).astype(int)
            starts = batch.column("start").to_numpy(zero_copy_only=False)
            pairs = np.flatnonzero(np.diff(cuts) == 2)
            a, b = values[cuts[pairs]], values[cuts[pairs] + 1]
            near = np.bitwise_count(a ^ b) <= MAX_BITS
            edges = [np.stack([a[near], b[near]], axis=1)]
            for i in np.flatnonzero(np.diff(cuts) > 2):
                if found := _forest(values[cuts[i] : cuts[i + 1]], budgets[int(starts[i])]):
                    edges.append(np.array(found, np.uint64))
            edges = np.concatenate(edges).view(np.int64)
            yield pa.RecordBatch.from_pydict({"a": pa.array(edges[:, 0]), "b": pa.array(edges[:, 1])})

    return buckets.select("start", "members").mapInArrow(link, "a bigint, b bigint").distinct()


def link_fingerprints(distinct: DataFrame, largest_bucket: int = LARGEST_BUCKET) -> DataFrame:
    """Edges (a, b) that connect all fingerprints differing in at most three bits.

    ``distinct`` holds each fingerprint once.  The edges are not all such pairs:
    within each bucket they form trees, which connect the same fingerprints.
    """
    keys = []
    for i in range(SEGMENTS):
        own = F.shiftrightunsigned("fingerprint", SEGMENT_BITS * i).bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1))
        after = F.shiftrightunsigned("fingerprint", SEGMENT_BITS * ((i + 1) % SEGMENTS))
        for q in range(SEGMENT_BITS // QUARTER_BITS):
            # One bit of difference leaves three quarters of the next segment equal.
            rest = ((1 << SEGMENT_BITS) - 1) ^ (((1 << QUARTER_BITS) - 1) << (QUARTER_BITS * q))
            name = (i * 4 + q) << 32
            keys.append(F.shiftleft(own, SEGMENT_BITS).bitwiseOR(after.bitwiseAND(F.lit(rest))).bitwiseOR(F.lit(name)))
    keyed = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    shared = keyed.groupBy("key").count().where("count > 1")
    keyed = keyed.join(shared, "key").checkpoint()
    small = (
        keyed.where(F.col("count") <= largest_bucket)
        .groupBy("key")
        .agg(F.collect_list("fingerprint").alias("members"))
        .withColumn("start", F.shiftright("key", 34).cast("int"))
    )
    large = keyed.where(F.col("count") > largest_bucket).select("fingerprint").distinct()
    nibble = (1 << QUARTER_BITS) - 1
    masks = [
        _signed(_ALL ^ sum(nibble << (QUARTER_BITS * k) for k in out))
        for out in combinations(range(64 // QUARTER_BITS), MAX_BITS)
    ]
    fine = (
        large.select("fingerprint", F.explode(F.array(*map(F.lit, masks))).alias("mask"))
        .groupBy("mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .withColumn("start", F.lit(-1))
    )
    return _link_buckets(small).union(_link_buckets(fine))


def _rooted(hashed: DataFrame) -> DataFrame:
    """Every fingerprint once, with its smallest doc_id (``first``) and the fingerprint that stands for its group (``root``)."""
    firsts = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = connected_components(link_fingerprints(firsts.select("fingerprint")))
    return firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )


def one_of_each_group(texts: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row of each group of near-duplicates, with all columns: that with the smallest doc_id.

    Groups rest on the texts alone, so unlike texts that share a doc_id all stay.
    A row with a null id stays only if no row of its group has an id; of several
    rows with the same id in a group, any one stays.
    """
    hashed = fingerprint_texts(texts, shingle_words).checkpoint()
    by_id = F.struct(F.col("first").isNull(), F.col("first").alias("id"), F.col("fingerprint").alias("print"))
    kept = _rooted(hashed).groupBy("root").agg(F.min(by_id).alias("kept")).select("kept.id", "kept.print").checkpoint()
    shared = hashed.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("id")).count().where("count > 1").checkpoint()
    # An id that only one row has tells which row to keep; the texts of all others are looked at again.
    sole = kept.join(shared, "id", "left_anti").select(F.col("id").alias("doc_id"))
    others = texts.join(shared.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").unionByName(texts.where("doc_id IS NULL"))
    others = others.select(F.struct("*").alias("row"), fingerprint(F.col("text"), shingle_words).alias("print"), F.col("doc_id").alias("id"))
    same = (others["print"] == kept["print"]) & others["id"].eqNullSafe(kept["id"])
    others = others.join(kept, same, "left_semi").dropDuplicates(["print", "id"]).select("row.*")
    return texts.join(sole, "doc_id", "left_semi").unionByName(others).select(texts.columns)


def near_duplicates(texts: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The near-duplicate group of every text: doc_id, fingerprint (16 hex digits), component_id.

    Texts are linked if their fingerprints differ in at most three bits, and
    component_id is the smallest doc_id reachable over links.  Equal
    fingerprints are merged before any comparison.  Null, empty and blank texts
    all have fingerprint 0 and so form a group.  Repeated rows are kept; a row
    with a null id belongs to its group but never names it.
    """
    hashed = fingerprint_texts(texts, shingle_words).checkpoint()
    rooted = _rooted(hashed)
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(names, "root").select("fingerprint", "component_id")
    return hashed.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
