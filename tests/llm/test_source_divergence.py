"""The audit of sources against a plain computation.  All texts are made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import product

from lapse.llm.source_divergence import audit_sources
from lapse.llm.tables import prepare


def plain_audit(rows: list[tuple], least: int) -> set[tuple]:
    rows = [tuple(x or "" for x in row[:3]) for row in rows]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    cut = lambda text: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(lower))
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = cut(text)
        documents[lang].update(set(terms))
        counts[lang, source].update(terms)
        counts[lang, None].update(terms)
    result = set()
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= least]
        shares = {
            source: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[x] for x in kept) + 2 * len(kept)) for t in kept}
            for (own, source), c in counts.items()
            if own == lang
        }
        f = lambda p, q: (p - q) ** 2 // (p + q)
        for source in set(shares) - {None}:
            mine, all_ = shares[source], shares[None]
            pairs = [(sum(f(mine[t], shares[o][t]) for t in kept), o) for o in set(shares) - {None, source}]
            terms = [(f(mine[t], all_[t]), t) for t in kept if counts[lang, source][t] and mine[t] > all_[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, 10)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                result |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(found[:most], 1)}
    return result


def test_audit_equals_a_plain_computation(spark):
    prepare(spark)
    rng = random.Random(6)
    words = ["The", "the,", "well-known", "straße", "ÉTÉ", "été", "a b", "x1y", "42", "ha-ha-HA", "日本語", "𝒳", *map(chr, range(97, 123))]
    rows = []
    for lang, source in product(["en", "de", None, ""], ["web", "books", "Zürich", None, "web 2"]):
        for _ in range(12):
            chosen = rng.choices(words, weights=[rng.random() ** 3 for _ in words], k=rng.randrange(40))
            rows.append((" \t\n".join(chosen), lang, source))
    # Terms that reach ten documents, or just fail to, only over several chunks.
    rows += [(f"{a}rare{b}", "en", "web") for a in "([" for b in ").,!?"] + [(f"{a}seldom, {a}seldom.", "en", "web") for a in "([<{-+*/="]
    rows += [(None, "en", "empty"), ("", "fr", "few"), ("often " * 30, "fr", "few too"), ("the " * 50_000, "en", "web"), rows[0], rows[0]]
    texts = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n int, term string").repartition(5)
    found = [tuple(r) for r in audit_sources(texts).collect()]
    want = plain_audit(rows, 10)
    assert len(found) == len(want) and set(found) == want
    assert {r[4] for r in found if r[0] == "fr"} == {0}


def test_audit_of_an_empty_table(spark):
    prepare(spark)
    none = spark.createDataFrame([], "text string, lang string, source string")
    assert audit_sources(none).count() == 0
