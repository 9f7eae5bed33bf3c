"""Collocations against plain Python. Texts are made up for the test; some rows are deliberately odd."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from panelspark.llm import collocations as c
from panelspark.llm import textblocks as tb

AT_LEAST, COVERED, TOP = 5, 80, 40


def rows():
    draw = random.Random(3)
    words = ["the", "of", "New", "york", "times", "é", "averyveryverylongword", *(f"w{i}" for i in range(30))]
    found = [(draw.choice(["en", "de", None]), " ".join(draw.choice(words) + draw.choice(["", "", "", ",", ".\n"]) for _ in range(draw.randint(1, 80)))) for _ in range(80)]
    found += [("en", "New  york\ttimes said"), ("en", "new york times")] * 6
    return found + [("en", None), ("en", ""), (None, " ; "), ("de", "w1 w2 w3 w4 " * 3000)]


def expected(rows):
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    counts, totals, found = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= AT_LEAST}
        covered = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= COVERED * f[p[i : i + k]]}
        scored = []
        for p in frequent.keys() - covered:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, rank, p.decode(), -a, l, r, totals[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:TOP], 1)]
    return sorted(found)


def test_equal_to_plain_python(spark):
    df = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows()], "lang string, text string, words int, phrase string").repartition(3)
    found = c.collocations(df, AT_LEAST, covered=COVERED, top=TOP)
    assert sorted(map(tuple, found.collect())) == expected(rows())
    assert c.collocations(df.limit(0)).count() == 0


def test_phrases_with_one_fingerprint_are_told_apart(monkeypatch):
    # Every phrase gets the same fingerprint, as if all of them collided.
    monkeypatch.setattr(c.Words, "fingerprints", lambda self, length: np.zeros(max(len(self.hashes) - length + 1, 0), np.uint64))
    batch = pa.record_batch([pa.array(["a b a b", "c b a"]), pa.array([1, 1])], ["text", "lang_key"])
    counts = Counter()
    for part in c.phrases_of(next(tb.blocks([batch])), np.full(1 << (c.BITS - 6), ~np.uint64(0)), 2):
        for row in part.to_pylist():
            counts[row["phrase"]] += row["n"]
    assert counts == {None: 7, "a": 3, "b": 3, "c": 1, "a b": 2, "b a": 2, "c b": 1}
