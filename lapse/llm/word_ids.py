"""Token ids of whole texts, encoding each distinct word once.

This suits tokenizers that drop white space: a text's ids are then those of its
words in order.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

from lapse.llm.text_arrays import SpanHasher, Spans, Texts, find_words

# Distinct words whose ids a worker remembers at a time.
REMEMBERED = 500_000
# New words are encoded so many at a time, as one text with this mark after each word.
TOGETHER = 1000
MARK = "\0"


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of all ranges that begin at ``starts``, one after another."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


class WordEncoder:
    """Encodes words by a tokenizer and remembers their ids in flat arrays, sorted by the words' hashes."""

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task its core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        mark = self._ids([MARK])[0]
        self.mark = mark[0] if len(mark) == 1 else None
        self.hashes = np.zeros(0, np.uint64)
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)
        # Which words were met again in a later slice.
        self.again = np.zeros(0, bool)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        """Forget the words that were met once, or all if the others fill more than half the memory."""
        kept = np.flatnonzero(self.again)
        if len(kept) > REMEMBERED // 2:
            kept = kept[:0]
        self.ids = self.ids[ragged(self.starts[kept], self.lengths[kept])]
        self.hashes, self.lengths = self.hashes[kept], self.lengths[kept]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.again = np.zeros(len(kept), bool)

    def _encode_words(self, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these words in one array, and how many each word has."""
        mark = np.frombuffer(f" {MARK} ".encode(), np.uint8)
        sizes = ends - starts + len(mark)
        after = np.cumsum(sizes)
        marked = np.empty(after[-1], np.uint8)
        gaps = (after[:, None] - np.arange(len(mark), 0, -1)).ravel()
        inside = np.ones(len(marked), bool)
        inside[gaps] = False
        marked[gaps] = np.tile(mark, len(starts))
        marked[inside] = texts.data[ragged(starts, ends - starts)]
        ids = self._ids([marked.tobytes().decode("utf-8", "replace")])[0]
        marks = np.flatnonzero(ids == self.mark) if self.mark is not None else ids[:0]
        if len(marks) == len(starts):
            return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1
        # The mark has no id of its own, or stands in a word.
        raw = texts.data.tobytes()
        found = self._ids([raw[a:b].decode("utf-8", "replace") for a, b in zip(starts, ends)])
        return np.concatenate(found), np.array([len(ids) for ids in found], np.int64)

    def _learn(self, texts: Texts, words: Spans, hashes: np.ndarray, first: np.ndarray) -> None:
        cuts = [first[k : k + TOGETHER] for k in range(0, len(first), TOGETHER)]
        found, many = zip(*[self._encode_words(texts, words.starts[cut], words.ends[cut]) for cut in cuts])
        lengths = np.concatenate(many)
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate([self.ids, *found])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.starts = np.insert(self.starts, at, starts)
        self.lengths = np.insert(self.lengths, at, lengths)
        self.again = np.insert(self.again, at, False)

    def _unknown(self, hashes: np.ndarray) -> np.ndarray:
        """Which of these distinct words are new; the others are marked as met again."""
        if not len(self.hashes):
            return np.ones(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = self.hashes[at] == hashes
        self.again[at[known]] = True
        return ~known

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and how many each text has."""
        words = find_words(texts)
        distinct, first, which = np.unique(
            SpanHasher(texts)(words.starts, words.ends), return_index=True, return_inverse=True
        )
        new = self._unknown(distinct)
        if new.any():
            if len(self.hashes) + new.sum() > REMEMBERED:
                self._forget()
                new = self._unknown(distinct)
            self._learn(texts, words, distinct[new], first[new])
        at = np.searchsorted(self.hashes, distinct)[which]
        lengths = self.lengths[at]
        per_text = np.bincount(words.text, weights=lengths, minlength=len(texts)).astype(np.int64)
        return self.ids[ragged(self.starts[at], lengths)], per_text


@lru_cache(maxsize=2)
def word_encoder(content: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs with the same tokenizer."""
    return WordEncoder(content)
