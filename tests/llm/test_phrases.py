"""Phrase mining compared with a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tallyframe.llm.phrases import collocations


def plain(rows, least, covered, most):
    out = []
    for lang in sorted({r[0] or "und" for r in rows}):
        f, n = Counter(), 0
        for own, text in rows:
            if (own or "und") != lang:
                continue
            low = "".join(c.lower() if c.isascii() else c for c in text or "")
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
                words = re.findall(r"[^\x20\x09]+", piece)
                n += len(words)
                for size in range(1, 5):
                    f.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
        found = []
        candidates = [p for p, a in f.items() if len(p) > 1 and a >= least]
        around = Counter()
        for p in candidates:
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    around[p[i : i + size]] = max(around[p[i : i + size]], f[p])
        for p in candidates:
            a = f[p]
            if 100 * around[p] >= covered * a:
                continue
            score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return out


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(3)
    words = ["The", "the", "of", "é", "ab", "x1", "Ab", "漢", "zz", " ", "-"]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "; "]
    texts = ["".join(rnd.choice(words) + rnd.choice(gaps) for _ in range(rnd.randrange(60))) for _ in range(120)]
    texts += ["the of ab the of", "no gap at end", *["new york city hall"] * 9, None, "", " ", ".,", "word " * 40_000]
    return [(rnd.choice(["en", "fr", None, "und"]), t) for t in texts]


@pytest.mark.parametrize(("least", "covered", "most"), [(5, 80, 2000), (2, 50, 7)])
def test_phrases_equal_a_plain_count(spark, rows, least, covered, most):
    df = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, phrase string")
    found = [tuple(r) for r in collocations(df, least, covered, most).orderBy("lang", "rank").collect()]
    assert found == plain(rows, least, covered, most)


def test_no_texts_give_no_phrases(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert collocations(empty).count() == 0
    assert collocations(spark.createDataFrame([(None, None)], "lang string, text string")).count() == 0
