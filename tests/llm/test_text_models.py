"""Language, toxicity, decontamination, licences and mixing on made-up texts."""

from __future__ import annotations

import random

import pytest

from cardlens.llm.decontamination import find_benchmark_items
from cardlens.llm.language import identify_languages, learn_languages, with_known_language
from cardlens.llm.license_scan import scan_licenses
from cardlens.llm.source_mix import mix_sources, pfair_period, whole_shares
from cardlens.llm.toxicity import CATEGORIES, score_toxicity, train_chain


def _prose(syllables, seed, words=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 3))) for _ in range(words))


def test_held_out_texts_get_their_language(spark, documents):
    kinds = {"aa": ["ba", "lo", "mi", "tu"], "bb": ["schr", "ein", "ung", "ß"], "cc": ["é", "eau", "oi", "lle"]}
    train = documents([(k, _prose(s, k), lang, "s") for lang, s in kinds.items() for k in range(20)])
    model = learn_languages(train)
    tests = [(100 + k, _prose(s, 900 + k, 8), lang, "s") for lang, s in kinds.items() for k in range(10)]
    odd = [(1, None, None, None), (2, "", "aa", "s"), (3, "12 !? 3", "aa", "s")]
    found = identify_languages(documents([(10 * i + k, t, lang, s) for k, (i, t, lang, s) in enumerate(tests + odd)]), model).collect()
    expected = sorted([lang for _, _, lang, _ in tests] + ["und"] * 3)
    assert sorted(r["lang_pred"] for r in found) == expected
    assert all(0 <= r["score"] <= 1 for r in found)
    assert {r["lang_pred"] for r in identify_languages(train, learn_languages(train.limit(0))).collect()} == {"und"}


def test_only_wanted_languages_stay(spark, documents):
    kinds = {"aa": ["ba", "lo", "mi", "tu"], "bb": ["schr", "ein", "ung", "ß"]}
    docs = documents([(100 * n + k, _prose(s, k), lang, "s") for n, (lang, s) in enumerate(kinds.items()) for k in range(10)] + [(900, "...", "aa", "s"), (901, None, None, None)])
    kept = with_known_language(spark, docs, "")
    assert kept.columns == docs.columns and kept.count() == 20
    assert {r["lang"] for r in with_known_language(spark, docs, "", languages=["bb"]).collect()} == {"bb"}


def test_chain_finds_unseen_toxic_texts(spark, documents):
    # "grobnik" and "smerdak" are invented insults.
    rows, labels = [], []
    for k in range(240):
        toxic = k % 4 == 0
        rows.append((k, _prose(["ba", "lo", "mi", "tu"], k) + (" Grobnik, smerdak!" if toxic else ""), "en", "s"))
        labels.append((k, k % 3 and 1, int(toxic)))
    docs = documents([*rows, (900, None, "en", "s"), (901, "", None, None)])
    known = spark.createDataFrame([*labels[:160], (900, None, 1)], "doc_id long, quality int, toxic int")
    model = train_chain(docs, known, CATEGORIES)
    found = {r["doc_id"]: r["toxic"] for r in score_toxicity(docs, model, ["doc_id"]).select("row.*", "probability.toxic").collect()}
    assert all((found[k] >= 0.5) == (k % 4 == 0) for k in range(160, 240))
    assert found[900] < 0.5 and found[901] < 0.5
    untrained = train_chain(docs, known.limit(0), CATEGORIES)
    assert score_toxicity(docs, untrained, ["doc_id"]).where("probability.toxic >= 0.5").count() == 0


def test_benchmark_items_are_found_with_other_values(spark, documents):
    item = "If the trader Marko sells 12 baskets for 7 coins each then how many coins does Marko take home today"
    swapped = item.replace("Marko", "Ilona").replace("12", "35").replace(" 7 ", " 4 ")
    mixed_up = item.replace("Marko sells", "Ilona sells").replace("12", "35")
    slip = "before noon all 12 loaves of the 12 bakers were sold on the market by the river and none came back at night"
    docs = documents(
        [(7, "So " + slip.replace("all 12", "all 13"), "en", "s"), (1, f"Some words before, {item}. And after.", "en", "s"), (2, f"Well, {swapped}", "en", "s"), (3, f"Well, {mixed_up}", "en", "s")]
        + [(4, "Nothing of the kind stands in this text at all", "en", "s"), (5, None, None, None), (6, "", "en", "s")]
    )
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, ""), (5, slip)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["changed_values"] for r in find_benchmark_items(docs, benchmark).collect()}
    assert found == {(1, 1): False, (2, 1): True, (7, 5): True}


def test_licences_and_their_places(documents):
    rows = [
        (1, "Code: licensed under the GNU General Public License, version 3. All RIGHTS reserved", "en", "s"),
        (2, "cc, by cc-by", "en", "s"),
        (3, None, None, None),
        (4, "", "en", "s"),
        (5, "released under the well known MIT license", "en", "s"),
        (2, "cc, by cc-by", "en", "s"),
    ]
    found = {r["doc_id"]: tuple(r)[1:-1] for r in scan_licenses(documents(rows)).collect()}
    assert found[1] == (13, 2, 5, 10, "gpl,reserved", "gpl,gpl-3.0,reserved")
    assert found[2] == (4, 2, 0, 2, "cc-by", "cc-by")
    assert found[3] == found[4] == (0, 0, None, None, "", "")
    assert scan_licenses(documents(rows)).count() == 6


@pytest.mark.parametrize("weights", [{"a": 5, "b": 3, "c": 2}, {"a": 1.0}, {"a": 0.9, "b": 0.07, "c": 0.03}])
def test_each_source_stays_within_a_block_of_its_target(weights):
    shares = whole_shares(weights)
    served = dict.fromkeys(shares, 0)
    for source, block, slot, release, deadline in pfair_period(shares):
        assert block == served[source] and release <= slot < deadline
        served[source] += 1
        assert all(abs(served[s] - (slot + 1) * shares[s] / sum(shares.values())) < 1 for s in shares)
    assert served == shares


def test_mix_keeps_every_document_once(documents):
    rows = [(k, "x" * (k % 70), "en", ["a", "a", "b", None][k % 4]) for k in range(400)] + [(500, None, None, "c"), (501, "y" * 9000, "en", "c")]
    docs = documents(rows).selectExpr("*", "'old' as mix_slot", "1 as source_")
    found = mix_sources(docs, block_chars=100).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(r[0] for r in rows)
    assert all(r["mix_release"] <= r["mix_slot"] < r["mix_deadline"] for r in found)
    slots = {}
    for r in found:
        assert slots.setdefault(r["mix_slot"], (r["source"] or "", r["mix_block"])) == (r["source"] or "", r["mix_block"])
    assert mix_sources(docs.limit(0)).count() == 0
