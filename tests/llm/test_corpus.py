"""Corpus operators against plain Python on small texts that the tests make up.

Texts, addresses and numbers are invented; some rows are deliberately odd: null, empty, blank,
repeated, one very long, and an extra column whose name an operator uses itself.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.llm import backoff, documents, imatch, languages, leaks, near_copies, packing, personal_data, repeated_bytes, repeated_words, toxicity

WORD = r"[^\x20\x09-\x0D]+"


def texts():
    draw = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)] + ["é", "a"]
    base = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 120))) for _ in range(30)]
    found = {i: t for i, t in enumerate(base)}
    found |= {40: None, 41: "", 42: " \n ", 43: base[3], 44: base[3] + " more", 45: base[5] + " " + base[6], 46: "a " * 90, 47: "ab" * 400, 48: "one two", 49: "One  two"}
    found[50] = " ".join(draw.choices(vocabulary, k=4000)) + base[7]
    for i in range(60, 66):  # near copies of one text
        words = base[max(range(30), key=lambda k: len(base[k]))].split()
        words[i - 50] = "changed"
        found[i] = " ".join(words)
    return found


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", "s1" if i % 3 else None) for i, t in texts().items()]
    return spark.createDataFrame(rows, "doc_id long, text string, part string, source string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_repeated_word_windows(docs):
    seen, expected = set(), {}
    for i, text in sorted(texts().items()):
        words = re.findall(WORD, text or "")
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        kept = " ".join(w for at, w in enumerate(words) if at not in gone)
        expected[i] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert {r[0]: tuple(r[1:]) for r in repeated_words.without_repeats(docs.drop("part")).collect()} == expected


def test_repeated_byte_windows(docs):
    seen, expected = set(), {}
    for i, text in sorted(texts().items()):
        data, gone = (text or "").encode(), set()
        for at in range(len(data) - 99):
            gone |= set(range(at, at + 100)) if data[at : at + 100] in seen else set()
            seen.add(data[at : at + 100])
        spans = sum(at - 1 not in gone for at in gone)
        expected[i] = (len(data), len(gone), spans, hashlib.sha256(bytes(b for at, b in enumerate(data) if at not in gone)).hexdigest())
    assert {r[0]: tuple(r[1:]) for r in repeated_bytes.without_repeats(docs).collect()} == expected


def test_near_copies(docs):
    sets = {}
    for i, text in texts().items():
        words = re.findall(WORD, (text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                    label[a] = label[b] = min(label[a], label[b])
    found = near_copies.linked(docs).toPandas()
    assert dict(zip(found.doc_id, found["size"])) == {i: len(s) for i, s in sets.items()}
    least = found.groupby("component").doc_id.min()
    assert {r.doc_id: int(least.get(r.component, r.doc_id)) for r in found.itertuples()} == label
    kept = near_copies.one_of_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, first in label.items() if i == first}


def test_further_links_join_whole_components(spark):
    known = spark.createDataFrame([(1, 1), (2, 1), (5, 5), (6, 5), (7, 7), (8, 7)], "class long, component long")
    after = near_copies.joined_by(spark.createDataFrame([(2, 6), (9, 10), (1, 2)], "a long, b long"), known)
    assert {r["class"]: r["component"] for r in after.collect()} == {1: 1, 2: 1, 5: 1, 6: 1, 7: 7, 8: 7, 9: 9, 10: 9}
    assert after.count() == 8


def test_personal_data(spark):
    text = "é a.b@c.de, 10.0.0.256, 10.0.0.25, 4111 1111 1111 1111, 4111 1111 1111 1112, +1 (555) 010-9999 +1 2"
    df = spark.createDataFrame([(1, text), (2, None), (3, ""), (1, text)], "doc_id long, text string")
    rows = personal_data.scan(df.select(documents.row_key().alias("key"), "text")).collect()
    values = {r.key.doc_id: [s.value for kind in personal_data.KINDS for s in r[kind]] for r in rows}
    assert values == {1: ["a.b@c.de", "10.0.0.25", "4111 1111 1111 1111", "+1 (555) 010-9999"], 2: [], 3: []}
    clean = {r.doc_id: r.text for r in personal_data.redacted(df).collect()}
    assert clean[1].startswith("é <email>, ") and "010-9999" not in clean[1] and clean[2] is None


def test_rare_candidates_are_not_crowded_out(spark):
    # Made-up candidates: 20,000 numbers, of which those with dashes are confirmed, and 42 addresses, all but two confirmed.
    rows = spark.range(20_042).selectExpr("id as key", "id >= 20000 as rare", "id % 2 as odd").selectExpr(
        "key", "if(rare, 'email', 'number') as maker", "0 as start", "9 as end", "cast(if(rare, key >= 20002, odd = 1) as double) as label",
        "if(rare, 0D, 9D) as digits", "if(rare, 0D, cast(odd as double)) as dashes",
        *(f"0D as {name}" for name in personal_data.FEATURES if name not in ("digits", "dashes")))
    assert {r.key for r in personal_data.chosen(rows, sample=300).collect()} == {20_000, 20_001}


def test_leaks_with_new_parameters_but_not_with_mixed_slots(spark, empty):
    question = "A train leaves Rome at 9 and covers 300 km in 3 hours while another train covers 300 km before noon"
    changed = question.replace("300", "450").replace("Rome", "Oslo")
    mixed = question.replace("300", "450", 1)
    df = spark.createDataFrame([(1, "Intro. " + question), (2, changed), (3, mixed), (4, None), (5, "nothing of this kind")], "doc_id long, text string")
    asked = spark.createDataFrame([(7, question), (8, None), (9, "too short")], "item_id long, text string")
    found = {r.doc_id: r.changed for r in leaks.leaks(df, asked).collect()}
    assert found[1] == 0 and found[2] > 0 and set(found) == {1, 2}
    assert leaks.leaks(empty, asked).count() == 0 and leaks.leaks(df, asked.limit(0)).count() == 0


def test_leaks_whose_values_become_equal_or_differ_once(spark):
    # Questions made up for the test.
    apples = "Tell me how many apples are left when a boy picks 3 apples from one tree and then 5 apples from the other tree"
    walk = "The path by the lake is 40 long and the path by the wood is also 40 long so how far does a walker get who takes first the one and then the other path"
    df = spark.createDataFrame([(1, apples.replace("3", "4").replace("5", "4")), (2, walk.replace("40", "70", 1))], "doc_id long, text string")
    asked = spark.createDataFrame([(1, apples), (2, walk)], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.changed) for r in leaks.leaks(df, asked).collect()} == {(1, 1, 2), (2, 2, 1)}


def test_leaks_with_longer_and_shorter_names(spark):
    # Questions made up for the test.
    train = "A train leaves Rome at 9 and covers 300 km in 3 hours"
    trip = "On the way from New York to Oslo the driver Ann Lee stops twice and then in San Juan del Sur once more"
    longer = trip.replace("New York", "Bern").replace("Oslo", "Los Angeles").replace("Ann Lee", "Bo")
    df = spark.createDataFrame([(1, train.replace("Rome", "New York")), (2, longer)], "doc_id long, text string")
    asked = spark.createDataFrame([(1, train), (2, trip)], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.changed) for r in leaks.leaks(df, asked).collect()} == {(1, 1, 1), (2, 2, 3)}


def test_leaks_of_short_numeric_and_unspaced_questions(spark):
    # Questions made up for the test.
    asked = {1: "What is 15 + 12?", 2: "12 + 15 + 17 + 19 - 21 * 3 = ?", 3: "小明有3个苹果，又买了5个苹果，现在一共有多少个苹果？", 4: "りんごは何個？", 5: "!?"}
    held = {i: f"Intro, {text} And more." for i, text in asked.items()}
    held |= {6: "前文。" + asked[3].replace("3", "14").replace("5", "9") + "后文", 7: "What is 15 + 13?", 8: "小明有书", 9: "这里。りんごは何個。あと"}
    df = spark.createDataFrame(list(held.items()), "doc_id long, text string").coalesce(1)
    found = leaks.leaks(df, spark.createDataFrame(list(asked.items()), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.changed) for r in found} == {(1, 1, 0), (2, 2, 0), (3, 3, 0), (4, 4, 0), (6, 3, 2), (9, 4, 0)}


def test_packing_keeps_every_word_and_no_conflict(docs):
    rows = packing.packed(docs, packing.word_count(), F.xxhash64("text"), room=128, group=20, per_source=3).toPandas()
    words = {i: len(re.findall(WORD, t or "")) for i, t in texts().items()}
    assert rows.groupby("doc_id").length.sum().to_dict() == words
    placed = rows[rows.sequence.notna()].sort_values(["sequence", "at"])
    for _, bin in placed.groupby("sequence"):
        assert (bin["at"].to_numpy() == np.concatenate([[0], bin.length.cumsum().to_numpy()[:-1]])).all() and bin.length.sum() <= 128
        assert not {3, 43} <= set(bin.doc_id)


def test_scores_follow_counts(docs, empty):
    rows = {r.doc_id: r for r in backoff.scores(docs).collect()}
    assert rows[40].score is None and rows[43].score > rows[2].score and rows[43].backed_off < 0.2
    assert backoff.scores(empty).count() == 0


def test_languages_of_mixed_text(spark):
    first, second = "the other thing with them", "über schöne große häuser"
    learned = spark.createDataFrame([(i, (first, second)[i % 2], ("en", "de")[i % 2]) for i in range(20)], "doc_id long, text string, lang string")
    model = languages.learn(learned)
    df = spark.createDataFrame([(1, f"{first} {first} {second}"), (2, second), (3, None), (4, "12 %")], "doc_id long, text string")
    signs = ["€ 12 — …", "👍 100 %", "“12”", "❤️ ½", "\u0301 1", ""]
    assert {r.lang_pred for r in languages.predict(spark.createDataFrame(list(enumerate(signs)), "doc_id long, text string"), model).collect()} == {"und"}
    found = {r.doc_id: (r.lang_pred, r.n_spans) for r in languages.predict(df, model).collect()}
    assert found == {1: ("en", 2), 2: ("de", 1), 3: ("und", 0), 4: ("und", 0)}


def test_toxicity_learns_without_negatives(spark):
    draw = random.Random(1)
    plain = [" ".join(draw.choices([f"word{i}" for i in range(50)], k=30)) for _ in range(400)]
    df = spark.createDataFrame([(i, t + (" vileword" if i % 8 == 0 else "")) for i, t in enumerate(plain)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.learn(df, labels)
    found = {r.doc_id: r.score >= toxicity.TOXIC_FROM for r in toxicity.score(df, model).collect()}
    assert found == {i: i % 8 == 0 and i < 900 for i in [*range(400), 900, 901]}


def test_fingerprints_of_equal_texts_are_equal(docs):
    keyed = docs.select(documents.row_key().alias("key"), "text")
    found = {r.key.doc_id: r.slots for r in imatch.fingerprints(keyed, imatch.lexicon(keyed, (0.01, 0.5))).collect()}
    assert found[3] == found[43] and found[40] == found[41] and set(found) == set(texts())
    alike = [len(set(found[x]) & set(found[y])) for x, y in ((3, 44), (3, 9))]
    assert alike[0] > alike[1]


def test_fingerprints_hold_every_term_of_their_subset(spark):
    rows = [(1, "a b c d"), (2, "d c  b a a"), (3, "a b c e"), (4, "x"), (5, "y")]
    df = spark.createDataFrame(rows, "key long, text string")
    terms = spark.createDataFrame([(w,) for w in "abcde"], "word string").select(F.xxhash64("word").alias("term"))
    found = {r.key: r.slots for r in imatch.fingerprints(df, terms, slots=1).collect()}
    assert found[1] == found[2] and len({*map(tuple, found.values())}) == 4 and all(len(x) == 1 for x in found.values())


def test_edited_texts_are_nearer_than_the_next_document(spark, tmp_path):
    draw = random.Random(2)
    made = {i * 3: " ".join(draw.choices([f"w{k}" for k in range(900)], k=60)) for i in range(60)} | {500: None, 501: "é", 502: "x y z " * 9000}
    spark.createDataFrame(list(made.items()), "doc_id long, text string").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in imatch.document_fingerprints(spark, str(tmp_path)).collect()}
    order = sorted(made)
    for i, after in zip(order, order[1:] + order[:1]):
        text, following = made[i] or "", made[after] or ""
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + following[:quarter]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        own, other, changed = (set(x.split()) for x in (found[i].fingerprint, found[after].fingerprint, found[i].edited_fingerprint))
        for near, side in ((found[i].near_edited, changed), (found[i].near_next, other)):
            assert near == pytest.approx(len(own & side) / len({x[:-6] for x in own | side}))
    assert len(found) == len(made) and sum(found[i].near_edited > found[i].near_next for i in order[:60]) == 60
