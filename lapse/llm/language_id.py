"""Language identification: words first, character n-grams for unseen words.

A word that the model knows votes with its log frequency in each language.  A
word it does not know is scored by its longest character n-grams that the model
knows: first 4-grams, then 3-grams, 2-grams and single characters.  The
language with the largest sum over the text's words wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.samples import labelled_sample, remainder
from lapse.llm.tables import read_table
from lapse.llm.text_arrays import ASCII_NON_LETTER, SpanHasher, Spans, Texts, find_words, slices, texts_of

UNDETERMINED = "und"
ORDERS = (4, 3, 2, 1)
WORD = 0
# Texts learned from in each language.
TEXTS_PER_LANGUAGE = 4000
# A word or n-gram enters the model if it makes up at least this share of its
# kind, so the model holds at most 300,000 of each kind whatever it learns from.
LEAST_SHARE = 1 / 300_000


def letter_words(column: pa.Array) -> tuple[Texts, Spans, SpanHasher]:
    """Lower-cased texts, their runs of letters, and a hasher over them."""
    texts = texts_of(column, unicode_lower=True)
    return texts, find_words(texts, ASCII_NON_LETTER), SpanHasher(texts)


def _char_grams(texts: Texts, words: Spans, order: int, hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words' character n-grams, and the index of each one's word."""
    chars = np.append(np.flatnonzero((texts.data & 0xC0) != 0x80), len(texts.data))
    first, last = np.searchsorted(chars, words.starts), np.searchsorted(chars, words.ends)
    many = np.maximum(last - first - order + 1, 0)
    word = np.repeat(np.arange(len(words)), many)
    at = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + first[word]
    return hasher(chars[at], chars[at + order]), word


@dataclass
class LanguageModel:
    """Log frequencies per language; ``tables[kind]`` is (sorted hashes, scores by language)."""

    languages: list[str]
    tables: dict[int, tuple[np.ndarray, np.ndarray]]

    def _look_up(self, kind: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, scores = self.tables[kind]
        if not len(keys):
            return np.zeros((len(hashes), len(self.languages))), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        return scores[at], keys[at] == hashes

    def word_scores(self, texts: Texts, words: Spans, hasher: SpanHasher) -> np.ndarray:
        """One row per word: its score in each language."""
        scores, known = self._look_up(WORD, hasher(words.starts, words.ends))
        scores = np.where(known[:, None], scores, 0.0)
        rest = np.flatnonzero(~known)
        for order in ORDERS:
            if not len(rest):
                break
            left = Spans(words.starts[rest], words.ends[rest], words.text[rest])
            grams, word = _char_grams(texts, left, order, hasher)
            found, known = self._look_up(order, grams)
            word = word[known]
            seen = np.bincount(word, minlength=len(rest))
            for k in range(len(self.languages)):
                sums = np.bincount(word, weights=found[known, k], minlength=len(rest))
                scores[rest, k] = sums / np.maximum(seen, 1)
            rest = rest[seen == 0]
        return scores

    def text_scores(self, texts: Texts, words: Spans, hasher: SpanHasher) -> np.ndarray:
        """One row per text: the sum of its words' scores in each language."""
        scores = self.word_scores(texts, words, hasher)
        return np.stack(
            [np.bincount(words.text, weights=scores[:, k], minlength=len(texts)) for k in range(len(self.languages))],
            axis=1,
        )


def _has_letter(column: pa.Array, texts: Texts, words: Spans) -> np.ndarray:
    """Does each text hold a letter of any script."""
    ascii_letters = texts.sums((texts.data >= ord("a")) & (texts.data <= ord("z")))
    found = ascii_letters > 0
    for i in np.unique(words.text[~found[words.text]]):  # only signs beyond ASCII: look at each
        found[i] = any(c.isalpha() for c in column[int(i)].as_py())
    return found


def fit_language_model(texts: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``texts`` (doc_id, text, lang): up to ``per_language`` texts of each language.

    Rows without an id, a text or a language teach nothing.  Spark counts the
    words and n-grams; only those frequent enough to enter the model, a bounded
    number, come to the driver.
    """
    sample = labelled_sample(texts, texts, "lang", per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                languages = batch.column("label").dictionary_encode()
                names, code = languages.dictionary, languages.indices.to_numpy(zero_copy_only=False)
                read, words, hasher = letter_words(batch.column("text"))
                for language in range(len(names)):
                    mine = np.flatnonzero(code[words.text] == language)
                    hashes, first, many = np.unique(
                        hasher(words.starts[mine], words.ends[mine]), return_index=True, return_counts=True
                    )
                    distinct = mine[first]
                    spans = Spans(words.starts[distinct], words.ends[distinct], words.text[distinct])
                    found = [(WORD, hashes, many)]
                    for order in ORDERS:
                        grams, _ = _char_grams(read, spans, order, hasher)
                        found.append((order, *np.unique(grams, return_counts=True)))
                    for kind, keys, counts in found:
                        yield pa.RecordBatch.from_pydict(
                            {
                                "lang": pa.DictionaryArray.from_arrays(np.full(len(keys), language), names).cast(pa.string()),
                                "kind": pa.array(np.full(len(keys), kind, np.int32)),
                                "hash": pa.array(keys.view(np.int64)),
                                "n": pa.array(counts.astype(np.int64)),
                            }
                        )

    counts = (
        sample.mapInArrow(count, "lang string, kind int, hash bigint, n bigint")
        .groupBy("kind", "hash", "lang")
        .agg(F.sum("n").alias("n"))
        .checkpoint()
    )
    totals = counts.groupBy("kind", "lang").agg(F.sum("n").alias("total")).toPandas()
    languages = sorted(totals["lang"].unique())
    least = (totals.groupby("kind")["total"].sum() * LEAST_SHARE).to_dict()
    tables = {kind: (np.zeros(0, np.uint64), np.zeros((0, len(languages)))) for kind in (WORD, *ORDERS)}
    if not languages:
        return LanguageModel([], tables)
    sizes = F.create_map(*[F.lit(x) for pair in least.items() for x in pair])
    # Columns are named by number: two languages' names may differ in case alone.
    places = [str(k) for k in range(len(languages))]
    place = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")) - 1
    frequent = (
        counts.withColumn("place", place.cast("string"))
        .groupBy("kind", "hash")
        .pivot("place", places)
        .agg(F.sum("n"))
        .fillna(0)
        .where(sum(F.col(f"`{k}`") for k in places) >= F.greatest(sizes[F.col("kind")], F.lit(2)))
        .toPandas()
    )
    for kind, rows in frequent.groupby("kind"):
        keys = rows["hash"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        total = totals[totals["kind"] == kind].set_index("lang")["total"].reindex(languages).fillna(0).to_numpy()
        seen = rows[places].to_numpy(float)[order]
        tables[int(kind)] = keys[order], np.log((seen + 0.1) / (total + 0.1 * (len(rows) + 1)))
    return LanguageModel(languages, tables)


def identify_languages(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every text: doc_id, lang_pred, score.

    The score is the probability of the predicted language among those of the
    model.  A text that is null or has no letter, and any text if the model
    knows no language, gets ``und`` with score 0.  Of equally likely languages
    the first in the alphabet wins.  Repeated rows and null ids are kept as
    they are; other columns are not read.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for whole in batches:
            for batch in slices(whole):
                column = batch.column("text")
                read, words, hasher = letter_words(column)
                best, score = np.full(len(read), -1), np.zeros(len(read))
                if model.languages:
                    sums = model.text_scores(read, words, hasher)
                    sums -= sums.max(axis=1, keepdims=True)
                    known = _has_letter(column, read, words)
                    best[known] = sums.argmax(axis=1)[known]
                    score[known] = (1 / np.exp(sums).sum(axis=1))[known]
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": batch.column("doc_id"), "lang_pred": pa.array(names[best], pa.string()), "score": pa.array(score)}
                )

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the documents.

    Documents whose id has CRC-32 remainder 1 by 3 are held out of learning.
    """
    documents = read_table(spark, tables_dir, "documents")
    held_out = remainder("doc_id", 3) == 1
    model = fit_language_model(documents.where(~held_out))
    return identify_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
