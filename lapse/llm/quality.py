"""Quality rules: lines labelled as content or boilerplate by a linear-chain CRF.

Each line with a word is described by its characters, its words and its
repetitions.  Viterbi decoding finds the likeliest sequence of labels for a
text's lines, in which a label depends on the line and on the label before it.
A text is kept if enough of its words stand in content lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm.samples import labelled_sample
from lapse.llm.tables import read_table
from lapse.llm.text_arrays import SpanHasher, Spans, Texts, find_words, mix, repeats, slices, texts_of

SYMBOLS = b"#*$%&|<>"
LEAST_WORDS = 50
# Most of a text's words, in percent, that may stand in repeated three-word passages.
MOST_REPEATED = 50
# Labelled texts learned from: at most so many good and so many bad ones.
TEXTS_PER_LABEL = 3000
# Lines of one text that stand together in a training sequence, before lines of a text of the other kind.
RUN = 8
STEPS = 150
BOILERPLATE, CONTENT = 0, 1
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass
class Lines:
    """The lines with a word of many texts: features, words in each, and each one's text."""

    features: np.ndarray
    words: np.ndarray
    text: np.ndarray


def _is(values: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(values, np.uint8)] = True
    return table


_SYMBOL, _DIGIT, _UPPER = _is(SYMBOLS), _is(b"0123456789"), _is(bytes(range(65, 91)))
_OTHER_MARKS, _STOP = _is(b"!?=_~^@+{}[]\\/"), _is(b".,;:!?")


def _keyed(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Make equal hashes of different texts differ."""
    return mix(hashes ^ (text.astype(np.uint64) * np.uint64(0xA24BAED4963EE407)))


def _repeated_words(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Is each word part of a three-word window that occurs twice or more in its text."""
    found = np.zeros(len(hashes), bool)
    if len(hashes) < 3:
        return found
    windows = np.flatnonzero(text[:-2] == text[2:])
    a, b, c = (hashes[windows + j] for j in range(3))
    many, _ = repeats(_keyed(mix(mix(a) + b * np.uint64(3)) + c * np.uint64(5), text[windows]))
    for j in range(3):
        found[windows[many] + j] = True
    return found


def describe(texts: Texts) -> tuple[dict[str, np.ndarray], Lines]:
    """Per text the counts of ``COUNTS``, and the features of all its lines with a word."""
    words = find_words(texts)
    hasher = SpanHasher(texts)
    hashes = hasher(words.starts, words.ends)
    repeated = _repeated_words(hashes, words.text)
    data, n = texts.data, len(texts)

    newlines = np.flatnonzero(data == 10)
    begins = np.unique(np.concatenate([texts.offsets[:-1], newlines + 1]))
    ends = np.append(begins[1:], len(data))
    ends -= (ends > begins) & (data[np.maximum(ends - 1, 0)] == 10) if len(data) else 0
    line_of_word = np.searchsorted(begins, words.starts, side="right") - 1
    used, first, in_line = np.unique(line_of_word, return_index=True, return_counts=True)
    begins, ends = begins[used], ends[used]
    text = words.text[first]
    many, again = repeats(_keyed(hasher(begins, ends), text))

    lead = (data & 0xC0) != 0x80
    inside = np.zeros(len(data) + 1, np.int64)
    np.add.at(inside, words.starts, 1)
    np.subtract.at(inside, words.ends, 1)
    inside = np.cumsum(inside[:-1]) > 0
    per_text = lambda flags: np.bincount(words.text, weights=flags, minlength=n).astype(np.int64)
    counts = {
        "n_words": np.bincount(words.text, minlength=n),
        "word_chars": texts.sums(lead & inside),
        "n_symbols": texts.sums(_SYMBOL[data]),
        "n_dup_lines": np.bincount(text[again], minlength=n),
        "n_repeat_words": per_text(repeated),
    }

    def share(flags: np.ndarray) -> np.ndarray:
        """Flagged bytes of each line over the bytes of its line."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return (total[ends] - total[begins]) / np.maximum(ends - begins, 1)

    def of_words(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values.astype(float), first) / in_line if len(first) else np.zeros(0)

    twice = np.zeros(len(words), bool)
    twice[1:] = (hashes[1:] == hashes[:-1]) & (line_of_word[1:] == line_of_word[:-1])
    length = of_words(words.ends - words.starts)
    last = data[np.maximum(words.ends[np.append(first[1:], len(words)) - 1] - 1, 0)] if len(first) else np.zeros(0, np.uint8)
    features = np.stack(
        [
            np.ones(len(used)),
            np.minimum(share(_SYMBOL[data]) * 10, 2),
            np.minimum(share(_OTHER_MARKS[data]) * 10, 2),
            np.minimum(share(_DIGIT[data]) * 5, 2),
            share(_UPPER[data]) * 2,
            share(_UPPER[data]) > 0.4,
            many,
            of_words(repeated),
            of_words(twice) * 2,
            length < 3,
            length > 15,
            np.minimum(np.log(in_line) / 3, 2),
            in_line < 4,
            ~_STOP[last],
        ],
        axis=1,
    ).astype(float)
    return counts, Lines(features, in_line, text)


@dataclass
class LineModel:
    """A linear-chain CRF of two labels, and the least share of content to keep a text.

    ``weights`` scores content against boilerplate for a line's features;
    ``moves[a, b]`` scores label b after label a.
    """

    weights: np.ndarray
    moves: np.ndarray
    least_share: float = 0.5

    def label(self, lines: Lines) -> np.ndarray:
        """Viterbi decoding of all texts' lines at once; of equal paths, the one with more content."""
        score = lines.features @ self.weights
        steps = _steps(lines.text)
        best = np.zeros((len(score), 2))
        back = np.zeros((len(score), 2), np.int8)
        for t, (now, before) in enumerate(steps):
            own = np.stack([np.zeros(len(now)), score[now]], axis=1)
            if t:
                paths = best[before][:, :, None] + self.moves[None]
                back[now] = np.where(paths[:, 1] >= paths[:, 0], 1, 0)
                own += paths.max(axis=1)
            best[now] = own
        labels = np.where(best[:, 1] >= best[:, 0], CONTENT, BOILERPLATE).astype(np.int8)
        for now, before in reversed(steps[1:]):
            labels[before] = back[now, labels[now]]
        return labels

    def content_share(self, lines: Lines, texts: int) -> np.ndarray:
        """Per text, the share of its words in content lines; 0 without words."""
        content = np.bincount(lines.text, weights=lines.words * self.label(lines), minlength=texts)
        return content / np.maximum(np.bincount(lines.text, weights=lines.words, minlength=texts), 1)

    def judge(self, texts: Texts) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
        """Per text: its counts, whether it fails the fixed rules, whether to keep it, and its content share."""
        counts, lines = describe(texts)
        share = self.content_share(lines, len(texts))
        n = counts["n_words"]
        failed = (n < LEAST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED * n)
        return counts, failed, ~failed & (share >= self.least_share), share


def _steps(text: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each position t in a text: the t-th lines of all texts that have one, and the lines before them."""
    firsts = np.flatnonzero(np.diff(text, prepend=-1))
    lengths = np.diff(np.append(firsts, len(text)))
    order = np.argsort(-lengths, kind="stable")
    firsts, lengths = firsts[order], lengths[order]
    steps = []
    for t in range(int(lengths.max(initial=0))):
        now = firsts[: np.searchsorted(-lengths, -t, side="left")] + t
        steps.append((now, now - 1))
    return steps


def _log_sum(a: np.ndarray, axis: int) -> np.ndarray:
    top = a.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(a - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def mixed_sequences(lines: Lines, good: np.ndarray, run: int = RUN) -> tuple[Lines, np.ndarray]:
    """The lines of good and bad texts dealt in turns into common sequences, and each line's label.

    Each good text shares a sequence with a bad one, ``run`` lines of one before
    ``run`` of the other, so that both labels follow each other as on a page
    whose content stands between menus.  Texts without a partner stay alone.
    """
    partner = np.zeros(len(good), int)
    for side in (good, ~good):
        partner[side] = np.arange(side.sum())
    firsts = np.searchsorted(lines.text, lines.text)
    turn = (np.arange(len(lines.text)) - firsts) // run
    order = np.lexsort([good[lines.text], turn, partner[lines.text]])
    return Lines(lines.features[order], lines.words[order], partner[lines.text][order]), good[lines.text][order].astype(int)


def _train(lines: Lines, truth: np.ndarray) -> LineModel:
    """Maximise the likelihood of the lines' labels by gradient steps, with forward-backward sums."""
    steps = _steps(lines.text)
    parameters = np.zeros(lines.features.shape[1] + 4)
    mean, spread = np.zeros_like(parameters), np.zeros_like(parameters)
    pairs = np.zeros((2, 2))
    for now, before in steps[1:]:
        np.add.at(pairs, (truth[before], truth[now]), 1)
    for k in range(1, STEPS + 1):
        weights, moves = parameters[:-4], parameters[-4:].reshape(2, 2)
        own = np.stack([np.zeros(len(truth)), lines.features @ weights], axis=1)
        ahead, behind = own.copy(), np.zeros_like(own)
        for now, before in steps[1:]:
            ahead[now] += _log_sum(ahead[before][:, :, None] + moves, axis=1)
        expected = np.zeros((2, 2))
        for now, before in reversed(steps[1:]):
            later = moves + (own[now] + behind[now])[:, None, :]
            behind[before] = _log_sum(later, axis=2)
            joint = ahead[before][:, :, None] + later
            joint -= joint.max(axis=(1, 2), keepdims=True)
            joint = np.exp(joint)
            expected += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        total = ahead + behind
        content = 1 / (1 + np.exp(np.clip(total[:, 0] - total[:, 1], -500, 500)))
        slope = np.concatenate([lines.features.T @ (truth - content), (pairs - expected).ravel()]) / len(truth)
        slope -= 1e-4 * parameters
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        parameters = parameters + 0.1 * (mean / (1 - 0.9**k)) / (np.sqrt(spread / (1 - 0.99**k)) + 1e-8)
    return LineModel(parameters[:-4], parameters[-4:].reshape(2, 2))


def fit_line_model(texts: DataFrame, labels: DataFrame, per_label: int = TEXTS_PER_LABEL) -> LineModel:
    """Learn from up to ``per_label`` texts with quality 1 and as many with quality 0.

    ``labels`` has doc_id and quality.  The lines of a good text count as
    content, those of a bad one as boilerplate; what both kinds of texts hold
    thus pulls either way, and :func:`mixed_sequences` shows the model how labels change.  The share of content that a text needs is then set
    to make the fewest errors on the same texts, leaning towards keeping them.
    If one of the labels is missing, all lines count as content.
    """

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                _, lines = describe(texts_of(batch.column("text")))
                cuts = np.searchsorted(lines.text, np.arange(batch.num_rows + 1))
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id").cast(pa.string()),
                        "good": batch.column("label").cast(pa.int32()),
                        "features": pa.array([lines.features[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                        "words": pa.array([lines.words[a:b].astype(np.int64).tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                    }
                )

    sample = labelled_sample(texts, labels, "quality", per_label)
    rows = sample.mapInArrow(prepare, "doc_id string, good int, features binary, words binary").toPandas()
    rows = rows[rows["words"].str.len() > 0].sort_values("doc_id")
    good = (rows["good"] == 1).to_numpy()
    words = [np.frombuffer(w, np.int64) for w in rows["words"]]
    width = describe(Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64)))[1].features.shape[1]
    if good.all() or not good.any():
        return LineModel(np.eye(width)[0], np.zeros((2, 2)))
    lines = Lines(
        np.concatenate([np.frombuffer(f).reshape(-1, width) for f in rows["features"]]),
        np.concatenate(words),
        np.repeat(np.arange(len(words)), [len(w) for w in words]),
    )
    model = _train(*mixed_sequences(lines, good))
    shares = model.content_share(lines, len(words))
    grid = np.arange(0.05, 0.96, 0.05)
    lost = [5 * (shares[good] < x).mean() + (shares[~good] >= x).mean() for x in grid]
    best = np.flatnonzero(np.isclose(lost, min(lost)))
    model.least_share = float(grid[best[len(best) // 2]])
    return model


def judge_quality(texts: DataFrame, model: LineModel) -> DataFrame:
    """The counts of every text, whether it fails the fixed rules, and whether to keep it.

    Returns doc_id, the counts of ``COUNTS``, base_failed (fewer than 50 words,
    or more than half of them in repeated passages), kept (false if base_failed,
    else whether the share of content suffices) and content_share.  A null or
    empty text has no words and is not kept.  Repeated rows and null ids are
    kept as they are; other columns are not read.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                counts, failed, kept, share = model.judge(texts_of(batch.column("text")))
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id"),
                        **{name: pa.array(counts[name].astype(np.int64)) for name in COUNTS},
                        "base_failed": pa.array(failed),
                        "kept": pa.array(kept),
                        "content_share": pa.array(share),
                    }
                )

    kind = texts.schema["doc_id"].dataType.simpleString()
    columns = ", ".join(f"{name} bigint" for name in COUNTS)
    return texts.select("doc_id", "text").mapInArrow(
        judge, f"doc_id {kind}, {columns}, base_failed boolean, kept boolean, content_share double"
    )


def is_good(text: Column, model: LineModel) -> Column:
    """Whether ``judge_quality`` keeps a text, as a column expression."""

    @F.arrow_udf("boolean")
    def kept(column: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_pydict({"text": column})
        found = [model.judge(texts_of(part.column("text")))[2] for part in slices(batch)]
        return pa.array(np.concatenate(found) if found else [], pa.bool_())

    return kept(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, judged by a line model learned from the labels."""
    documents = read_table(spark, tables_dir, "documents")
    return judge_quality(documents, fit_line_model(documents, read_table(spark, tables_dir, "labels")))
