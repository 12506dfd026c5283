"""Token counts by byte-level BPE, merging the symbols of many words at once.

The distinct pre-tokens of a batch lie in one flat array of symbols.  In each
round every pre-token finds its adjacent pair of lowest rank, and all of them
merge theirs together.  What survives when no pair has a rank left is counted.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from lapse.llm.tables import read_table
from lapse.llm.tokenizer_files import tokenizer_file
from lapse.llm.text_arrays import slices

# How byte-level BPE cuts a text before it merges: contractions, words, numbers, signs and spaces.
PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
LIMIT = 512
NO_RANK = np.iinfo(np.int64).max
# Distinct pre-tokens whose counts a task remembers at a time.
REMEMBERED = 400_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself, or one from 256 on, in order."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in shown else next(others)) for b in range(256)]


@dataclass
class MergeTable:
    """Ranked merges: ``pairs`` (sorted; left symbol times 2**32 plus right one), their ranks and results."""

    bytes: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray
    special: regex.Pattern | None

    @classmethod
    def parse(cls, content: str) -> MergeTable:
        """Read a tokenizer description in JSON with a byte-level BPE model."""
        described = json.loads(content)
        vocabulary = described["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in described["model"]["merges"]]
        pairs = np.array([(vocabulary[a] << 32) | vocabulary[b] for a, b in merges], np.int64)
        results = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        special = sorted((t["content"] for t in described["added_tokens"]), key=len, reverse=True)
        return cls(
            np.array([vocabulary[s] for s in byte_symbols()], np.int64),
            pairs[order],
            order.astype(np.int64),
            results[order],
            regex.compile("|".join(map(regex.escape, special))) if special else None,
        )

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place of each pair in the table, or -1."""
        keys = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, at, -1)

    def count(self, words: list[bytes]) -> np.ndarray:
        """How many tokens each word becomes."""
        sizes = np.array([len(w) for w in words], np.int64)
        counts = np.zeros(len(words), np.int64)
        symbols = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        while len(symbols):
            joined = word[:-1] == word[1:]
            found = np.where(joined, self._look_up(symbols[:-1], symbols[1:]), -1)
            ranks = np.append(np.where(found >= 0, self.ranks[found], NO_RANK), NO_RANK)
            firsts = np.flatnonzero(np.diff(word, prepend=-1))
            lengths = np.diff(np.append(firsts, len(word)))
            lowest = np.minimum.reduceat(ranks, firsts)
            done = lowest == NO_RANK
            counts[word[firsts[done]]] = lengths[done]
            chosen = np.flatnonzero((ranks == np.repeat(lowest, lengths)) & (ranks != NO_RANK))
            # In a run of overlapping pairs, as in "aaa", every other pair merges, from the left.
            run = np.flatnonzero(np.diff(chosen, prepend=-2) != 1)
            inside = np.arange(len(chosen)) - np.repeat(run, np.diff(np.append(run, len(chosen))))
            chosen = chosen[inside % 2 == 0]
            symbols[chosen] = self.results[found[chosen]]
            keep = np.repeat(~done, lengths)
            keep[chosen + 1] = False
            symbols, word = symbols[keep], word[keep]
        return counts


class TokenCounter:
    """Counts tokens of whole texts and remembers the counts of words seen."""

    def __init__(self, table: MergeTable):
        self.table, self.known = table, {}

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; special strings in it are one token each."""
        special, cut = self.table.special, PATTERN.findall
        cuts, extra = [], []
        for text in texts:
            parts = special.split(text) if special and "<" in text else [text]
            cuts.append([word for part in parts for word in cut(part)] if len(parts) > 1 else cut(text))
            extra.append(len(parts) - 1)
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = list(set().union(*cuts).difference(self.known)) if cuts else []
        self.known.update(zip(new, self.table.count([word.encode() for word in new]).tolist()))
        return [sum(map(self.known.__getitem__, words)) + more for words, more in zip(cuts, extra)]


@lru_cache(maxsize=2)
def _counter(content: str) -> TokenCounter:
    """One counter for all tasks that a Python worker runs with the same tokenizer."""
    return TokenCounter(MergeTable.parse(content))


def count_tokens(texts: DataFrame, tokenizer: str, limit: int = LIMIT) -> DataFrame:
    """Size of every text: doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    ``tokenizer`` is the path of a tokenizer file in JSON with byte-level BPE.  A
    null or empty text has 0 of each.  Repeated rows and null ids are kept as
    they are; other columns are not read.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(content)
        for whole in batches:
            for batch in slices(whole):
                column = pc.fill_null(batch.column("text"), "")
                tokens = np.array(counter.count(column.to_pylist()), np.int64)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id"),
                        "n_bytes": pc.binary_length(column).cast(pa.int64()),
                        "n_tokens": pa.array(tokens),
                        "over_limit": pa.array(tokens > limit),
                    }
                )

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean"
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document by the general byte-level vocabulary."""
    return count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
