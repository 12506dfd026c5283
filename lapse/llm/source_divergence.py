"""How the sources of a language differ in their words, in exact integer arithmetic.

Texts are factorized into chunks between white space.  Chunks are counted for
each document and summed for each source, each distinct chunk is cut into terms
once, and its terms are joined back to the counts.  Any two sources are then compared over all terms
that their language keeps, and each source's own words are those it uses more
than its language does.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapse.llm.tables import read_table
from lapse.llm.text_arrays import SpanHasher, Spans, Texts, find_words, mix, slices, texts_of
from lapse.llm.word_ids import ragged
from lapse.session import new_run_dir

# Letters A-Z and all characters beyond ASCII.
TERM = r"([^\x00-\x40\x5B-\x60\x7B-\x7F]+)"
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
# Counts that a task holds before it merges them and passes them on.
HELD = 1_000_000
# Size of the table that tells which chunks to look for in documents.
FILTER_BITS = 1 << 22
# Shares are counted in billionths.
UNIT = 1_000_000_000
# Terms that one task compares between all sources of a language, on average.
TERMS_PER_BLOCK = 1024

PAIR, OWN_TERM = "pair", "term"


def _distinct(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first place of each distinct combination of keys, which one each place has, and how often it occurs."""
    mixed = np.zeros(len(keys[0]), np.uint64)
    for key in keys:
        mixed = mix((mixed ^ key.astype(np.uint64)) * np.uint64(0xA24BAED4963EE407))
    _, first, which, many = np.unique(mixed, return_index=True, return_inverse=True, return_counts=True)
    return first, which, many


def _strings(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """These byte ranges as an Arrow column of strings."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    data = texts.data[ragged(starts, ends - starts)]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data))


def _document_chunks(batch: pa.RecordBatch) -> tuple[Texts, Spans, np.ndarray, np.ndarray]:
    """The texts of a batch, the distinct chunks of each one, their hashes, and how often each occurs in its text."""
    texts = texts_of(batch.column("text"))
    words = find_words(texts)
    hashes = SpanHasher(texts)(words.starts, words.ends)
    first, _, many = _distinct(hashes, words.text)
    return texts, Spans(words.starts[first], words.ends[first], words.text[first]), hashes[first], many


def count_chunks(texts: DataFrame) -> DataFrame:
    """Each language's chunks that hold terms: chunk, terms, lang, documents, and its occurrences in each source.

    Every distinct chunk is cut into terms once.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple, int] = {}
        held: list[tuple] = []
        for whole in batches:
            for batch in slices(whole):
                read, chunks, hashes, many = _document_chunks(batch)
                names = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
                group = np.array([groups.setdefault(name, len(groups)) for name in names])[chunks.text]
                first, which, documents = _distinct(hashes, group)
                n = np.bincount(which, weights=many, minlength=len(first))
                held.append((hashes[first], group[first], documents, n, _strings(read, chunks.starts[first], chunks.ends[first])))
                if sum(len(part[0]) for part in held) > HELD:
                    yield merged(groups, held)
                    groups, held = {}, []
        if held:
            yield merged(groups, held)

    def merged(groups: dict[tuple, int], held: list[tuple]) -> pa.RecordBatch:
        hashes, group, documents, n = (np.concatenate(part) for part in list(zip(*held))[:4])
        first, which, _ = _distinct(hashes, group)
        # Rows of one chunk side by side take less room on their way.
        order = np.argsort(hashes[first], kind="stable")
        langs, sources = (pa.array(names, pa.string()) for names in zip(*groups))
        place = pa.array(group[first[order]])
        columns = {
            "lang": langs.take(place),
            "source": sources.take(place),
            "chunk": pa.concat_arrays([part[4] for part in held]).take(pa.array(first[order])),
        }
        for name, values in (("documents", documents), ("n", n)):
            columns[name] = pa.array(np.bincount(which, weights=values, minlength=len(first))[order].astype(np.int64))
        return pa.RecordBatch.from_pydict(columns)

    counts = texts.select("text", "lang", "source").mapInArrow(
        count, "lang string, source string, chunk string, documents long, n long"
    )
    # Tasks have merged their counts, so one exchange brings all rows of a chunk together; the groups
    # below rest on it and hold a row for each source.
    lowered = F.translate("chunk", ascii_uppercase, ascii_lowercase)
    return (
        counts.repartition("chunk")
        .groupBy("lang", "source", "chunk")
        .agg(F.sum("documents").alias("documents"), F.sum("n").alias("n"))
        .groupBy("lang", "chunk")
        .agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("sources"))
        .groupBy("chunk")
        .agg(F.collect_list(F.struct("lang", "documents", "sources")).alias("langs"))
        .select("chunk", F.regexp_extract_all(lowered, F.lit(TERM)).alias("terms"), "langs")
        .where(F.size("terms") > 0)
        .select("chunk", "terms", F.inline("langs"))
    )


def _documents_with(texts: DataFrame, chunks: DataFrame) -> DataFrame:
    """The documents that hold each of ``chunks`` (lang, chunk, ...): its columns and doc, a number.

    A table of bits, of the same size for any number of chunks, tells which
    ones may be meant before any row leaves its task.
    """

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column("chunk"))
            hashes = SpanHasher(texts)(texts.offsets[:-1], texts.offsets[1:])
            yield pa.RecordBatch.from_pydict({"bit": pa.array(np.unique(hashes % np.uint64(FILTER_BITS)).astype(np.int64))})

    wanted = np.zeros(FILTER_BITS, bool)
    wanted[chunks.select("chunk").mapInArrow(bits, "bit long").distinct().toPandas()["bit"].to_numpy(np.int64)] = True
    packed = np.packbits(wanted)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(packed).astype(bool)
        for whole in batches:
            for batch in slices(whole):
                read, found, hashes, _ = _document_chunks(batch)
                near = np.flatnonzero(wanted[hashes % np.uint64(FILTER_BITS)])
                rows = pa.array(found.text[near])
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc": batch.column("doc").take(rows),
                        "lang": batch.column("lang").take(rows),
                        "chunk": _strings(read, found.starts[near], found.ends[near]),
                    }
                )

    # A row's number stays the same when its part of the table is read again.
    numbered = texts.select("text", "lang", F.monotonically_increasing_id().alias("doc"))
    return numbered.mapInArrow(find, "doc long, lang string, chunk string").join(chunks, ["lang", "chunk"])


def term_counts(texts: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Occurrences in each group of the terms that ``least_documents`` of a language's documents hold.

    Returns lang, source, term and n.  ``texts`` has text, lang and source
    without nulls; every row is a document.  If one of a term's chunks stands in
    enough documents, so does the term; if all its chunks together don't, neither
    does the term.  Only for terms between the two are documents told apart.
    """
    folder = new_run_dir(texts.sparkSession, "chunks")
    count_chunks(texts).write.parquet(folder)
    chunks = texts.sparkSession.read.parquet(folder)
    of_term = chunks.select("lang", "chunk", "documents", F.explode(F.array_distinct("terms")).alias("term"))
    bounds = of_term.groupBy("lang", "term").agg(F.max("documents").alias("least"), F.sum("documents").alias("most"))
    bounds = bounds.where(F.col("most") >= least_documents).checkpoint()
    unsure = of_term.where(F.col("documents") < least_documents)
    unsure = unsure.join(bounds.where(F.col("least") < least_documents), ["lang", "term"]).select("lang", "chunk", "term").checkpoint()
    told_apart = (
        _documents_with(texts, unsure)
        .select("lang", "term", "doc")
        .distinct()
        .groupBy("lang", "term")
        .count()
        .where(F.col("count") >= least_documents)
    )
    kept = bounds.where(F.col("least") >= least_documents).select("lang", "term").union(told_apart.select("lang", "term"))
    return (
        chunks.select("lang", F.explode("terms").alias("term"), "sources")
        .join(kept, ["lang", "term"])
        .select("lang", "term", F.inline("sources"))
        .groupBy("lang", "source", "term")
        .agg(F.sum("n").alias("n"))
    )


def _div(a: Column, b: Column) -> Column:
    """Whole-number division, exact for any size."""
    return F.call_function("div", a, b)


def _share(n: Column, total: Column, terms: Column) -> Column:
    """A term's share of all occurrences in billionths, plus one; each count is raised by two."""
    whole = lambda x: x.cast("decimal(20,0)")
    return 1 + _div(F.lit(UNIT).cast("decimal(10,0)") * (whole(n) + 2), whole(total) + 2 * whole(terms))


def _compare_sources(blocks: DataFrame) -> DataFrame:
    """The divergence of all sources of a language, summed over each block of terms.

    ``blocks`` has lang; sources, an array of (source, unseen), where unseen is the
    share of a term that the source lacks; and cells, an array of (term, source,
    p) for those it has.  A block without cells counts as 0.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                sources = batch.column("sources")[i].values
                names = sources.field("source")
                many = len(names)
                sums = np.zeros((many, many), np.int64)
                cells = batch.column("cells")[i]
                if cells.is_valid:
                    cells = cells.values
                    terms = cells.field("term").dictionary_encode()
                    shares = np.repeat(sources.field("unseen").to_numpy()[:, None], len(terms.dictionary), axis=1)
                    place = pc.index_in(cells.field("source"), names).to_numpy()
                    shares[place, terms.indices.to_numpy()] = cells.field("p").to_numpy()
                    for k, own in enumerate(shares):
                        sums[k] = ((own - shares) ** 2 // (own + shares)).sum(axis=1)
                one, other = np.nonzero(~np.eye(many, dtype=bool))
                yield pa.RecordBatch.from_pydict(
                    {
                        "lang": pa.array([batch.column("lang")[i].as_py()] * len(one), pa.string()),
                        "source": names.take(pa.array(one)),
                        "item": names.take(pa.array(other)),
                        "value": pa.array(sums[one, other]),
                    }
                )

    pairs = blocks.select("lang", "sources", "cells").mapInArrow(compare, "lang string, source string, item string, value long")
    return pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(texts: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language by their terms: lang, source, part, item, value, rank.

    ``texts`` has text, lang and source; nulls count as empty, every row is a
    document of its own, and other columns are not read.  Terms are runs of A-Z
    and characters beyond ASCII, with A-Z in lower case.  A language keeps those
    that ``least_documents`` of its documents hold.  With p and q as the shares
    of a term on both sides in billionths, it adds (p - q)^2 / (p + q), rounded down.

    Part ``pair`` has every other source of the language as item, the most
    different first; value is the sum over all kept terms, 0 without any.  Part
    ``term`` has the ``top_terms`` terms that the source uses more than its
    language does.  Ties go to the item first in UTF-8.  There is a row for each
    pair of sources, so sources should be few beside documents.
    """
    texts = texts.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = term_counts(texts, least_documents).checkpoint()
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    counts = counts.join(kept, ["lang", "term"])
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (
        texts.select("lang", "source")
        .distinct()
        .join(totals, ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .fillna(0, ["total", "terms", "lang_total"])
        .checkpoint()
    )
    cells = (
        counts.join(groups, ["lang", "source"])
        .withColumn("p", _share(F.col("n"), F.col("total"), F.col("terms")))
        .withColumn("q", _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")))
    )

    unseen = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    sources = groups.groupBy("lang").agg(F.collect_list(F.struct("source", unseen.alias("unseen"))).alias("sources"))
    block = F.pmod(F.xxhash64("term"), F.ceil(F.col("terms") / TERMS_PER_BLOCK))
    blocks = cells.groupBy("lang", block.alias("block")).agg(F.collect_list(F.struct("term", "source", "p")).alias("cells"))
    pairs = _compare_sources(sources.join(blocks, "lang", "left")).withColumn("part", F.lit(PAIR))

    p, q = F.col("p"), F.col("q")
    own = cells.where(p > q).select(
        "lang", "source", F.col("term").alias("item"), _div((p - q) * (p - q), p + q).alias("value"), F.lit(OWN_TERM).alias("part")
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    own = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("rank", F.row_number().over(order)).select(columns).union(own.select(columns))


def document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all documents' sources."""
    return audit_sources(read_table(spark, tables_dir, "documents"))
