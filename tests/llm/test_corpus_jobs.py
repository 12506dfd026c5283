"""Operators on whole tables, with odd rows: nulls, repeats, empty and very long texts, extra columns.

All texts are made up for these tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from lapse.llm import html_text, language_id, neural_lm, packing, piece_codec, quality, simhash, token_counts, toxicity
from lapse.llm import vector_search
from lapse.llm.components import connected_components
from lapse.llm.tables import prepare
from lapse.llm.tokenizer_files import tokenizer_file

WORDS = {
    "aa": "the of and river stone morning walked under quiet house window light paper garden".split(),
    "bb": "der und nicht straße über grün wasser haus morgen fenster licht papier garten weg".split(),
}
INSULTS = ["gromble", "snarkwit", "fizzlump"]


def text(rng: random.Random, lang: str, words: int, insults: int = 0) -> str:
    chosen = rng.choices(WORDS[lang], k=words) + rng.choices(INSULTS, k=insults)
    rng.shuffle(chosen)
    return "\n".join(" ".join(chosen[k : k + 12]) + "." for k in range(0, len(chosen), 12))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """doc_id, text, lang, and made-up columns whose names operators might use themselves."""
    rng = random.Random(1)
    made = [(k, text(rng, "ab"[k % 2] * 2, 60 + k % 40, 2 * (k % 5 == 0)), "ab"[k % 2] * 2) for k in range(300)]
    odd = [(300, None, "aa"), (301, "", None), (302, "  \n", "aa"), (303, "1 2 3 !", None), (None, made[1][1], "bb")]
    long = [(304, text(rng, "aa", 60_000), "aa"), made[7], made[7], (305, made[8][1], "aa"), (306, made[8][1] + " weg", "aa")]
    return [(*r, "x", 1) for r in made + odd + long]


@pytest.fixture(scope="module")
def docs(spark, rows):
    prepare(spark)
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, word string, row int").repartition(4, "text")


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(k, 1, int(k % 5 == 0)) for k in range(300)] + [(None, 0, 1), (301, None, None)], "doc_id long, quality int, toxic int")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_languages_are_told_apart(docs, rows):
    model = language_id.fit_language_model(docs.where("doc_id < 200"))
    found = language_id.identify_languages(docs, model)
    assert found.count() == len(rows)
    found = by_id(found)
    assert all(found[r[0]].lang_pred == r[2] for r in rows[200:300])
    assert {found[k].lang_pred for k in (300, 301, 302, 303)} == {"und"}
    empty = language_id.fit_language_model(docs.where("false"))
    assert {r.lang_pred for r in language_id.identify_languages(docs, empty).collect()} == {"und"}


def test_unseen_texts_with_insults_are_found(docs, labels, rows):
    languages = language_id.fit_language_model(docs)
    model = toxicity.fit_toxicity_model(docs, labels.where("doc_id < 240"), languages)
    found = toxicity.score_toxicity(docs, model)
    assert found.count() == len(rows)
    found = by_id(found)
    right = [found[k].predicted == int(k % 5 == 0) for k in range(240, 300)]
    assert np.mean(right) > 0.95
    assert all(0 <= r.score <= 1 for r in found.values()) and found[304].predicted == 0
    one_label = toxicity.fit_toxicity_model(docs, labels.where("toxic = 0"), languages)
    assert toxicity.score_toxicity(docs, one_label).where("predicted = 1").count() == 0


def test_shouted_and_marked_texts_are_dropped(spark, docs, rows):
    marks = F.when(F.col("doc_id") % 3 == 0, F.regexp_replace("text", r"(\S+)", "$1&&&")).otherwise(F.col("text"))
    marked = docs.withColumn("text", marks)
    known = spark.createDataFrame([(k, int(k % 3 != 0)) for k in range(200)], "doc_id long, quality int")
    found = quality.judge_quality(marked, quality.fit_line_model(marked, known))
    assert found.count() == len(rows)
    found = by_id(found)
    assert all(found[k].kept == (k % 3 != 0) for k in range(200, 300) if not found[k].base_failed)
    assert not any(found[k].kept for k in (300, 301, 302))


def test_near_duplicates_equal_all_pairs(docs, rows):
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    values = {int(r.fingerprint, 16) for r in found}
    groups = {v: {v} for v in values}
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= 3 and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                groups.update(dict.fromkeys(groups[b], groups[a]))
    for r in found:
        mine = groups[int(r.fingerprint, 16)]
        assert r.component_id == min(x.doc_id for x in found if x.doc_id is not None and int(x.fingerprint, 16) in mine)


def test_links_of_crowded_keys_are_the_same(spark):
    prepare(spark)
    rng = random.Random(5)
    values = {v for c in (rng.getrandbits(63) for _ in range(20)) for v in [c, *(c ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for _ in range(9))]}
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    few = {tuple(r) for r in connected_components(simhash.link_fingerprints(df, largest_bucket=1)).collect()}
    assert few == {tuple(r) for r in connected_components(simhash.link_fingerprints(df)).collect()}
    assert len({root for _, root in few}) <= 20


def test_a_long_chain_is_one_component(spark):
    prepare(spark)
    edges = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in connected_components(edges).collect()} == {(k, 0) for k in range(201)}


def test_packing_places_every_token_once(docs, rows):
    found = packing.pack(docs, tokenizer_file("word_bpe_49k.json")).toPandas()
    # Every row has one piece that begins at 0 and names the tokens of its document.
    begun = found[found.start == 0]
    assert len(begun) == len(rows) and found.length.sum() == begun.doc_tokens.sum()
    found = found.sort_values(["sequence_id", "offset"])
    assert (found.groupby("sequence_id").length.cumsum() - found.length == found.offset).all()
    assert found.groupby("sequence_id").length.sum().max() <= 4096
    assert found[found.doc_id == 300].length.tolist() == [1]


def test_scores_rest_on_all_counts(docs, rows):
    known = docs.where("doc_id % 5 != 1")
    found = neural_lm.score_texts(docs, known, texts_first=100)
    assert found.count() == len(rows)
    tokens = lambda t: [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + ["\n"]
    counts = Counter(w for r in rows if r[0] is not None and r[0] % 5 != 1 for w in tokens(r[1]))
    total = sum(counts.values())
    scores = by_id(found)
    for r in rows:
        if r[0] is None:
            continue
        words, mine = tokens(r[1]), scores[r[0]]
        assert (mine.n_tokens, mine.n_known, mine.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert math.isclose(mine.base_score, base, rel_tol=1e-9) and mine.score < 0


def test_every_operator_takes_an_empty_table(docs):
    none = docs.where("false")
    for df in (
        simhash.near_duplicates(none),
        packing.pack(none, tokenizer_file("word_bpe_49k.json")),
        piece_codec.encode_and_decode(none, tokenizer_file("piece_bpe_32k.model")),
        neural_lm.score_texts(none, none),
        token_counts.count_tokens(none, tokenizer_file("byte_bpe_50k.json")),
        html_text.extract_text(none.select(F.col("doc_id").alias("page_id"), F.col("text").alias("html"))),
        quality.judge_quality(none, quality.LineModel(np.eye(14)[0], np.zeros((2, 2)))),
    ):
        assert df.count() == 0


def test_nearest_vectors_are_found_and_exact(spark):
    prepare(spark)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(900, 8)).round(3)
    vectors[100:160] = vectors[100]  # many equal vectors
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [math.nan] + [1.0] * 7), (903, [None] + [1.0] * 7), (904, [math.inf] * 8), rows[5]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vector_search.nearest(df, df.where("vec_id % 20 = 0"), 20, shard=300).toPandas()
    hits = 0
    for k in range(0, 900, 20):
        score = vectors @ vectors[k]
        score[k] = -np.inf
        best = np.lexsort([np.arange(900), -score])[:20]
        mine = found[found.query_id == k].sort_values("rank")
        assert mine["rank"].tolist() == list(range(1, 21)) and k not in set(mine.vec_id)
        assert np.allclose(mine.score, score[mine.vec_id])
        hits += len(set(best) & set(mine.vec_id))
    assert hits / 900 > 0.9
    few = vector_search.nearest(df.where("vec_id < 3"), df.where("vec_id = 0"), 20).collect()
    assert {r.vec_id for r in few} == {1, 2}
    assert vector_search.nearest(df.where("vec_id = 901"), df.where("vec_id = 901"), 20).count() == 0


def test_languages_may_have_any_names(docs):
    names = F.create_map(F.lit("aa"), F.lit("en"), F.lit("bb"), F.lit("EN"))
    named = docs.withColumn("lang", F.when(F.col("doc_id") == 6, "kind").otherwise(names[F.col("lang")]))
    found = by_id(language_id.identify_languages(docs, language_id.fit_language_model(named)))
    assert found[10].lang_pred == "en" and found[11].lang_pred == "EN"


def test_a_page_of_content_and_menus_gets_both_labels(spark):
    prepare(spark)
    rng = random.Random(3)
    menu = lambda: "\n".join(f"{rng.choice(['HOME', 'LOGIN', 'SHARE'])} | {rng.randrange(99)} >>" for _ in range(12))
    rows = [(k, text(rng, "aa", 150) if k % 2 else "\n".join(menu() for _ in range(3))) for k in range(200)]
    docs = spark.createDataFrame([*rows, (200, menu() + "\n" + text(rng, "aa", 150) + "\n" + menu())], "doc_id long, text string")
    known = spark.createDataFrame([(k, k % 2) for k in range(200)], "doc_id long, quality int")
    page = by_id(quality.judge_quality(docs, quality.fit_line_model(docs, known)))[200]
    # 150 of the page's words are content; each menu line has four.
    assert page.kept and math.isclose(page.content_share, 150 / page.n_words)
