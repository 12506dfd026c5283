"""Operators on single texts, each against a plain version or the tokenizer's own library.

All texts are made up for these tests.
"""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from lapse.llm import packing, piece_codec, quality, simhash, token_counts, toxicity, word_ids
from lapse.llm.html_text import visible_text
from lapse.llm.text_arrays import texts_of
from lapse.llm.tokenizer_files import tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def odd_texts(n: int = 3000) -> list[str]:
    """Texts of random bits that tokenizers and word finders treat in special ways."""
    rng = random.Random(3)
    bits = [*"aaabBthe  \n\n\t'sdÉét漢Σσς🎉0123=-_|#<>", "́", "\x1c", "\x85", "　", "<|endoftext|>", "'ll", "ing the ", "    "]
    return ["", " ", "\n", "a" * 3000, *("".join(rng.choices(bits, k=rng.randint(0, 40))) for _ in range(n))]


@pytest.fixture(scope="module")
def texts() -> list[str]:
    return odd_texts()


def test_counts_of_words_lines_and_repeats(texts):
    texts = [*texts, "x y z\nx y z\nq\nx y z", "a a a a", "one two"]
    counts, _ = quality.describe(texts_of(pa.array(texts)))
    for i, text in enumerate(texts):
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        many = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if many[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        )
        assert tuple(int(counts[name][i]) for name in quality.COUNTS) == expected, repr(text)


def test_line_labels_are_the_best_path():
    rng = np.random.default_rng(0)
    sizes = [1, 5, 3, 8]
    lines = quality.Lines(rng.normal(size=(17, 1)), np.ones(17, int), np.repeat(np.arange(4), sizes))
    model = quality.LineModel(np.ones(1), rng.normal(size=(2, 2)))
    labels = model.label(lines)
    for text, size in enumerate(sizes):
        mine = np.flatnonzero(lines.text == text)

        def score(path):
            return sum(lines.features[i, 0] * b for i, b in zip(mine, path)) + sum(model.moves[a, b] for a, b in zip(path, path[1:]))

        paths = [[k >> j & 1 for j in range(size)] for k in range(2**size)]
        assert np.isclose(score(labels[mine].tolist()), max(map(score, paths)))


def test_fingerprints_follow_the_definition(texts):
    found = simhash.fingerprints(texts_of(pa.array(texts)))
    for text, value in zip(texts, found.tolist()):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        assert value == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_token_counts_equal_the_library(texts):
    path = tokenizer_file("byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        counter = token_counts.TokenCounter(token_counts.MergeTable.parse(file.read()))
    expected = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert counter.count(texts) == expected


def test_word_ids_equal_the_library(texts):
    path = tokenizer_file("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        ids, many = word_ids.WordEncoder(file.read()).encode(texts_of(pa.array(texts)))
    ends = np.cumsum(many)
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [ids[b - n : b].tolist() for b, n in zip(ends, many)] == expected


def test_words_met_again_are_encoded_once_when_memory_is_full(monkeypatch):
    monkeypatch.setattr(word_ids, "REMEMBERED", 300)
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = word_ids.WordEncoder(file.read())
    learned, learn = [], encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda *given: (learned.append(len(given[-1])), learn(*given)))
    common = [f"common{k}" for k in range(100)]
    for part in range(10):
        words = common + [f"rare{part}x{k}" for k in range(90)] + ["a\0b"] * (part == 5)
        ids, _ = encoder.encode(texts_of(pa.array([" ".join(words)])))
        assert ids.tolist() == encoder.tokenizer.encode(" ".join(words), add_special_tokens=False).ids
    assert sum(learned) == 100 + 10 * 90 + 1


def test_pieces_equal_the_library_and_decode_to_the_text(texts):
    path = tokenizer_file("piece_bpe_32k.model")
    model = piece_codec.PieceModel.load(path)
    encoded = [np.frombuffer(b, np.int32) for b in model.encode(texts)]
    assert [e.tolist() for e in encoded] == sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    assert model.decode(np.concatenate(encoded), np.array([len(e) for e in encoded])) == texts


def test_windows_hold_all_items_and_are_nearly_full():
    lengths = np.random.default_rng(2).integers(1, 768, 1500)
    window = packing.share_out(lengths, 4096)
    sums = np.bincount(window, weights=lengths)
    assert sums.max() <= 4096 and sums.min() > 0.98 * sums.max()
    assert lengths.sum() / (len(sums) * 4096) > 0.98
    assert packing.share_out(np.array([4096, 1, 4096]), 4096).max() == 2


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""),
        ("<p>one<p>two", "one\n\ntwo"),
        ("a<b>b</b> <i>c</i>\n d", "ab c d"),
        ("<ul><li>a<li>b<ol><li>x<li>y</ol></ul>z", "- a\n- b\n  1. x\n  2. y\n\nz"),
        ("<table><tr><th>Name<th>Age<tr><td>Barbara<td>41</table>", "Name     Age\nBarbara  41"),
        ("<head><title>t</title></head>x<script>'</p>'</script><p hidden>h</p><div style='display:none'>i<p>j</div>y", "xy"),
        ("<html><head><title>T</title><h1>Hi</h1><p>text", "Hi\n\ntext"),
        ("<head><meta charset=utf-8><noscript><img src=i>n</noscript>\n<style>s</style> text <b>on</b>", "text on"),
        (
            "<p>so <math><mi>x</mi> <mo>=</mo> <mfrac><mn>1</mn><mn>2</mn></mfrac><mspace/></math> holds",
            "so x=1 / 2 holds",
        ),
        ("<math><semantics><mi>y</mi><annotation>\\y</annotation></semantics></math>", "y"),
        ("<math><mtable><mtr><mtd><mn>1</mn></mtd><mtd><mn>0</mn></mtd></mtr><mtr><mtd><mn>2</mn></mtd></mtr></mtable></math>", "1 0\n2"),
        ("<div>a <svg viewBox='0 0 9 9'/> b <svg><title/><path d='M0 0'/></svg>c</div>", "a b c"),
        (
            "<svg><title>t</title><desc>d</desc><defs><text>e</text></defs><g>f<text x=1>One</text><text><![CDATA[A & B]]></text></g></svg>x",
            "One\nA & B\nx",
        ),
        ("<svg><text><tspan x=0 dy=9>up</tspan><tspan x=0 dy=9>down</tspan></text><text display='none'>n</text></svg>", "up\ndown"),
        ("<p><svg><switch><foreignObject><div>label</div></foreignObject><text>other</text></switch></svg>", "label"),
        ("<svg><defs><g><p>after", "after"),
        ("<pre><code><b><i><u><s>a\n  b</s></u></i></b></code></pre>c  d", "a\n  b\n\nc d"),
        (
            "<table><tr><td>some words that together are wider than a column<td>x<tr><td>a<td>y</table>",
            "some words that together are wider than   x\na column\na                                         y",
        ),
        (
            "<table><tr><th colspan=2>Both<th>C<tr><td rowspan=2>tall<td>1<td>2<tr><td>3<td>4</table>",
            "Both     C\ntall  1  2\n      3  4",
        ),
        (f"<table><tr><td>{'u' * 50}<td>x<tr><td>a<td>y</table>", f"{'u' * 50}\n{' ' * 42}x\na{' ' * 41}y"),
        ("<table><tr><td rowspan=0>all<td>1<tbody><tr><td>2<td>3</table>", "all  1\n2    3"),
        ("<pre>a\n  b</pre>&lt;&amp", "a\n  b\n\n<&"),
        ("</td></p>1 < 2 <a href='>'>k</a><p unfinished", "1 < 2 k"),
        ("<div>" * 2000 + "deep", "deep"),
    ],
)
def test_pages_show_their_visible_text(html, text):
    assert visible_text(html) == text


def test_pieces_of_a_document_are_cut_without_gaps():
    for total in (1, 767, 769, 4095, 4096, 4097, 10_000):
        pieces = packing.cut(total)
        assert [a for a, _ in pieces] == [0, *np.cumsum([n for _, n in pieces])[:-1]]
        assert sum(n for _, n in pieces) == total and all(0 < n <= 4096 for _, n in pieces)
    assert zlib.crc32(np.array([2], "<u4").tobytes()) == zlib.crc32(b"\x02\0\0\0")


def test_thresholds_have_the_fewest_errors():
    rng = np.random.default_rng(4)
    for _ in range(50):
        counts = np.zeros((2, 2 * toxicity.STEPS), np.int64)
        steps = rng.integers(380, 420, (2, 30)) + [[0], [rng.integers(0, 40)]]
        for label in (0, 1):
            np.add.at(counts[label], steps[label], 1)
        cut = toxicity._threshold(counts) / toxicity.STEP + toxicity.STEPS

        def errors(at: float) -> int:
            return int((steps[0] >= at).sum() + (steps[1] < at).sum())

        assert errors(cut) == min(errors(k) for k in range(2 * toxicity.STEPS + 1))
