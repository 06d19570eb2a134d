"""Corpus operators on small made-up rows: exact round trips, brute force, odd rows."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from tallyframe.llm import bpe, jaccard_join, language_model, neighbours, quality, token_rollup, training_order
from tallyframe.llm.decontamination import BenchmarkIndex, mark_leaks
from tallyframe.llm.jaccard_join import FEW_TEXTS, add_shingle_set, drop_near_duplicates, similar_groups
from tallyframe.llm.licences import TEMPLATES, find_licences
from tallyframe.llm.url_filter import Rule, judge_urls, link_edges
from tallyframe.llm.words import text_slices

DOCS = "doc_id long, text string, node string"


def words(rnd, n, size=3000):
    return [f"w{rnd.randrange(size)}" for _ in range(n)]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks()


@pytest.fixture(scope="module")
def odd_texts():
    rnd = random.Random(5)
    signs = [*"ab '\n\t .strevlmd19²é漢!?", "'s", "'re", " the", "aaaa", "    ", "　", "\U0001f600"]
    return [None, "", " ", "a" * 3000, *("".join(rnd.choices(signs, k=rnd.randrange(60))) for _ in range(400))]


def test_bpe_equals_tiktoken_and_decodes_to_the_text(spark, ranks, odd_texts):
    theirs = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    df = spark.createDataFrame([(i, t) for i, t in enumerate(odd_texts)], "id int, text string")
    for row in bpe.decode(bpe.encode(df, ranks), ranks).collect():
        assert row.token_ids == theirs.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")
    assert bpe.encode(df.limit(0), ranks).count() == 0


def test_every_code_point_is_split_as_by_tiktoken(ranks):
    theirs = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    text = "".join(f"a{chr(p)}1" for p in range(0x32000) if not 0xD800 <= p < 0xE000)
    points = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    starts = bpe.split_pieces(points, np.array([0])).tolist()
    pieces = [text[a:b] for a, b in zip(starts, [*starts[1:], len(text)])]
    assert [i for piece in pieces for i in theirs.encode_ordinary(piece)] == theirs.encode_ordinary(text)


def test_merges_of_lower_rank_come_first():
    # Made-up ranks where merging "ab" opens a merge of lower rank.
    ranks = {bytes([b]): b for b in range(256)} | {b"abc": 256, b"ab": 257, b"ca": 258}
    theirs = tiktoken.Encoding("low", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    pieces = [b"abcab", b"abab", b"cabc", b"caab", b"caab" * 40, b"abcca" * 40]
    ends = np.cumsum([len(p) for p in pieces])
    starts = ends - [len(p) for p in pieces]
    ids, counts = bpe.PieceEncoder(ranks).encode_pieces(np.frombuffer(b"".join(pieces), np.uint8), starts, ends)
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [theirs.encode_ordinary(p.decode()) for p in pieces]


def brute_components(texts, size, least):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets.append({tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set())
    label = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]):
                label = [label[b] if x == label[a] else x for x in label]
    return sets, label


@pytest.mark.parametrize("size, least", [(3, Fraction(9, 10)), (5, Fraction(4, 5))])
def test_similar_groups_equal_brute_force(spark, size, least):
    rnd = random.Random(size)
    shared = words(rnd, 30)
    texts = [None, "", "one", "one", "one two"]
    for length in (6, 9, 14, 25, 60, 200):
        base = words(rnd, length)
        for _ in range(25):
            copy = list(base)
            for _ in range(rnd.randrange(0, 2 + length // 25)):
                copy[rnd.randrange(length)] = f"w{rnd.randrange(3000)}"
            texts.append(" ".join(copy))
        texts += [" ".join(words(rnd, length) + shared) for _ in range(8)]
    df = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], DOCS)
    rows = sorted(similar_groups(df, size, least).collect())
    sets, label = brute_components(texts, size, least)
    assert [r.n_shingles for r in rows] == [len(s) for s in sets]
    ours = [r.component if r.component is not None else f"none{r.doc_id}" for r in rows]
    assert [ours.index(x) for x in ours] == [label.index(x) for x in label]

    kept = drop_near_duplicates(df.unionByName(df.limit(9)), size, least)
    assert kept.columns == df.columns
    found = Counter(r.doc_id for r in kept.collect())
    assert {i for i in found if sets[i]} == {i for i, x in enumerate(label) if sets[i] and label.index(x) == i}
    assert all(n == 1 for i, n in found.items() if sets[i])


def test_sets_are_looked_up_by_few_of_their_shingles(spark):
    df = spark.createDataFrame([(0, " ".join(f"w{i}" for i in range(504)), "extra"), (1, "one", ""), (2, None, "")], DOCS)
    rows = sorted(add_shingle_set(df.select("doc_id", "text"), 5, keys_for=Fraction(4, 5)).collect())
    assert [(r.n_shingles, len(r["keys"])) for r in rows] == [(500, 101), (1, 1), (0, 0)]


def test_large_groups_of_near_copies_stay_whole_and_apart(spark):
    rnd = random.Random(4)
    bases = [words(rnd, 60) for _ in range(2)]
    texts = [" ".join([*base[:k % 60], f"new{k}", *base[k % 60 + 1 :]]) for base in bases for k in range(FEW_TEXTS + 20)]
    texts += [" ".join(bases[0][:30] + words(rnd, 90)) for _ in range(5)]
    rows = sorted(similar_groups(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS), 3, Fraction(4, 5)).collect())
    _, label = brute_components(texts, 3, Fraction(4, 5))
    ours = [r.component for r in rows]
    assert [ours.index(x) for x in ours] == [label.index(x) for x in label]


@pytest.mark.parametrize("few, most", [(100, 20_000), (3, 20_000), (3, 10)])
def test_meetings_keep_similar_sets_and_few_others(monkeypatch, few, most):
    monkeypatch.setattr(jaccard_join, "FEW_TEXTS", few)
    monkeypatch.setattr(jaccard_join, "MOST_TEXTS", most)
    rng, least = np.random.default_rng(5), Fraction(9, 10)
    sets = [np.sort(np.append(rng.integers(100, 1 << 62, n - 1), 7)) for n in rng.integers(80, 120, 60)]
    sets += [np.sort(np.append(s[:-2], rng.integers(100, 1 << 62, 2))) for s in sets[:20]]
    sketches = [jaccard_join._sketch(s.astype(np.uint64)) for s in sets]
    keys = [s[: len(s) // 10 + 1] for s in sets]
    columns = [pa.array(range(len(sets))), pa.array([len(s) for s in sets]), pa.array(keys, pa.list_(pa.int64())), pa.array(sketches)]
    (rows,) = jaccard_join._key_rows(iter([pa.RecordBatch.from_arrays(columns, names=["node", "n", "keys", "sketch"])]))
    rows = rows.sort_by([("key", "ascending"), ("node", "ascending")])
    batches = (rows.slice(at, 9) for at in range(0, len(rows), 9))
    met = {(r["low"], r["high"]) for batch in jaccard_join._meetings(batches, least) for r in batch.to_pylist()}
    if most > len(sets):
        assert met == {(k, k + 60) for k in range(20)}  # though all of them share a shingle
    else:
        assert {(0, k) for k in range(1, len(sets))} <= met


def test_leaks_are_found_in_place_and_clean_texts_left(spark):
    rnd = random.Random(1)
    items = [words(rnd, n) for n in (12, 30, 30, 55)]
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(8, None), (9, "yes")], "item_id long, text string")
    edited = [*items[3][:20], "other", *items[3][21:]]
    texts = [
        " ".join(words(rnd, 40) + items[1] + words(rnd, 7)).upper(),
        " ".join(words(rnd, 10) + edited) + "!!",
        " ".join(items[0]),
        " ".join(words(rnd, 20) + items[2][:12]),
        " ".join(words(rnd, 300)), "yes", "", None,
    ]
    marked = mark_leaks(spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], DOCS), bench)
    leaks = {r.doc_id: [(x.item_id, x.first_word) for x in r.leaks] for r in marked.collect()}
    assert leaks == {0: [(1, 40)], 1: [(3, 10)], 2: [(0, 0)], 3: [], 4: [], 5: [], 6: [], 7: []}


def test_leaks_equal_a_comparison_of_all_stretches(spark):
    rnd = random.Random(8)
    items = [words(rnd, n, 40) for n in (5, 6, 9, 9, 15, 15, 15, 30, 30, 60)]
    texts = [[w for item in items for w in item]]
    for item in items * 3:
        edited = list(item)
        edited[rnd.choice((0, -1, len(item) // 2))] = "other"
        texts.append(words(rnd, rnd.randrange(20), 40) + edited[rnd.randrange(2) :] + words(rnd, rnd.randrange(20), 40))

    def shingles(w):
        return Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))

    want = {}
    for t, text in enumerate(texts):
        for i, item in enumerate(items):
            theirs, size = shingles(item), min(len(item), len(text))
            for start in range(len(text) - size + 1):
                own = shingles(text[start : start + size])
                similarity = (own & theirs).total() / (own | theirs).total()
                if similarity >= 0.8 and similarity > want.get((t, i), (0,))[0]:
                    want[t, i] = (similarity, start)
    # "_found" is also a column of the input.
    docs = spark.createDataFrame([(i, " ".join(t), "kept") for i, t in enumerate(texts)], "doc_id long, text string, _found string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    rows = mark_leaks(docs, bench).collect()
    assert {(r.doc_id, x.item_id): (x.similarity, x.first_word) for r in rows for x in r.leaks} == want
    assert {r._found for r in rows} == {"kept"}


def test_a_text_made_of_benchmark_items_is_searched_in_bounded_memory():
    rnd = random.Random(9)
    items = [" ".join(words(rnd, 40)) for _ in range(600)]
    index = BenchmarkIndex(pa.array(items), 0.8)
    (_, _, data, offsets), = text_slices(pa.array([" ".join(items)]))
    tracemalloc.start()
    found = index.find(data, offsets)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert {item: (similarity, start) for (_, item), (similarity, start, _) in found.items()} == {i: (1.0, 40 * i) for i in range(600)}
    assert most < 200e6


def test_leaks_with_distant_fingerprints_are_found(spark):
    item = words(random.Random(1), 24)
    edited = [*item[:-2], "other", "ending"]
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    marked = mark_leaks(spark.createDataFrame([(0, " ".join(edited), "n")], DOCS), bench)
    assert [[x.item_id for x in r.leaks] for r in marked.collect()] == [[1]]


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    x = np.concatenate([rng.normal(size=(8, 32))[rng.integers(8, size=600)] + 0.4 * rng.normal(size=(600, 32)), np.ones((50, 32))])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (950, [0.0] * 32), (1000, [float("nan")] * 32)]
    index = neighbours.encode_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = neighbours.nearest(index, index.where("vec_id % 50 = 0")).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for query in range(0, len(x), 50):
        near = np.round(unit @ unit[query], 12)
        near[query] = -9
        best = np.lexsort((np.arange(len(x)), -near))[:5].tolist()
        mine = [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == query]
        hits += len(set(best) & set(mine))
    assert len(got) == 5 * 13 and hits >= 0.95 * len(got)


def test_link_targets_are_resolved_against_their_page(spark):
    base = "https://a.site/one/two/page?x#y"
    cases = {
        "http://b.site/q": "http://b.site/q", "//b.site/q?z=1": "https://b.site/q?z=1", "/q": "https://a.site/q",
        "index.html": "https://a.site/one/two/index.html", "../q": "https://a.site/one/q", "./../../../q": "https://a.site/q",
        "?z=1&amp;w=2": "https://a.site/one/two/page?z=1&w=2", "mailto:x": None,
    }
    rows = [(base, f'<link rel="canonical" href="{to}">') for to in cases] + [(None, '<link rel="canonical" href="/q">'), ("x", None)]
    edges = link_edges(spark.createDataFrame(rows, "url string, html string")).collect()
    assert sorted(e.to_url for e in edges) == sorted(filter(None, cases.values()))
    edges = link_edges(spark.createDataFrame([("http://a.site", '<link rel="canonical" href="b">')], "url string, html string")).collect()
    assert [e.to_url for e in edges] == ["http://a.site/b"]


def test_url_columns_with_private_names_stay(spark):
    urls = spark.createDataFrame([("http://a.bad/x", 1, 2, 3), (None, 4, 5, 6)], "url string, _fit int, _page int, _says int")
    judged = judge_urls(urls, spark.createDataFrame([], "from_url string, to_url string"), [Rule("bad", "/", "block")]).collect()
    assert {(r._fit, r._page, r._says, r.verdict) for r in judged} == {(1, 2, 3, "block"), (4, 5, 6, "allow")}


def test_aliases_take_decisions_over_links(spark):
    pages = [
        (1, "http://a.bad/x", None),
        (2, "http://b.site/", '<link rel="canonical" href="http://a.bad/x?utm_source=f">'),
        (3, "https://c.site", '<meta http-equiv="refresh" content="0; url=http://b.site">'),
        (4, "http://d.site/ok/1", '<link rel=canonical href="http://e.site/">'),
        (5, "http://e.site/", '<link rel="canonical" href="http://a.bad/y">'),
        (6, "http://f.site/", ""), (7, None, None), (8, "no url", ""),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    rules = [Rule("bad", "/", "block"), Rule("d.site", "/ok/", "allow")]
    got = {r.page_id: (r.verdict, r.decided_by) for r in judge_urls(df, link_edges(df), rules).collect()}
    alias, default = "alias", ("allow", "default")
    assert got == {
        1: ("block", "rule"), 2: ("block", alias), 3: ("block", alias), 4: ("allow", "rule"),
        5: ("allow", alias), 6: default, 7: default, 8: default,
    }


def test_rollup_counts_each_batch_once(spark, tmp_path):
    kind = "doc_id long, source string, lang string, tokenizer string, n_tokens long, deleted boolean, seq long"
    path = str(tmp_path / "rollup")
    first = spark.createDataFrame([(1, "a", "en", "t", 5, False, 1), (2, "a", "en", "t", 7, False, 1), (3, "b", None, "t", None, None, 1)], kind)
    second = spark.createDataFrame([(1, "b", "en", "t", 9, False, 2), (1, "a", "en", "t", 1, False, 1), (2, "a", "en", "t", 0, True, 2), (8, "a", "en", "t", 0, True, 2)], kind)
    assert token_rollup.totals(spark, path).count() == 0
    assert token_rollup.apply_batch(first, path, 1) and token_rollup.apply_batch(second, path, 2)
    assert not token_rollup.apply_batch(second, path, 2)
    assert {tuple(r) for r in token_rollup.totals(spark, path).collect()} == {("b", "en", "t", 1, 9), ("b", None, "t", 1, 0)}


def test_shards_hold_every_token_once_in_permuted_order(spark, ranks, tmp_path):
    for size in (1, 2, 5, 1000):
        assert sorted(training_order.permuted(np.arange(size), size, 3)) == list(range(size))
    df = spark.createDataFrame([(i, "some words " * (i % 40) if i else None) for i in range(120)], "doc_id long, text string")
    path = str(tmp_path / "shards")
    manifest, layout = training_order.write_training_order(df, ranks, path, key=9, length=64, per_shard=10)
    read = {r.slot: r.token_ids for r in training_order.read_slots(spark, path, layout, 0, layout.sequences).collect()}
    used = {r.slot: r.n_tokens for r in manifest.collect()}
    assert sorted(read) == sorted(used) == list(range(layout.sequences))
    theirs = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = Counter(t for r in df.collect() for t in [*theirs.encode_ordinary(r.text or ""), 50256])
    assert Counter(t for slot, ids in read.items() for t in ids[: used[slot]]) == expected
    part = training_order.read_slots(spark, path, layout, 12, 14).collect()
    assert {r.slot: r.token_ids for r in part} == {s: read[s] for s in (12, 13, 14)}


def test_licences_by_line_and_by_paragraph(spark):
    wrapped = re.sub(r"((?:\S+ ){8})", r"\1\n", TEMPLATES["MIT/text"])
    texts = ["some text\nreleased under the mit license", "intro\n\n" + wrapped + "\n\nmore words here", "a licence of my own", "", None]
    found = find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.template, r.found_in) for r in found} == {(0, "MIT/line", "line"), (1, "MIT/text", "paragraph")}


def test_licences_inside_other_text_and_by_version(spark):
    mit = TEMPLATES["MIT/text"].replace("conditions: The", "conditions:\n\nThe").replace("Software. THE", "Software.\n\nTHE")
    assert mit.count("\n\n") == 2
    texts = {
        "some words before\n\n" + mit + "\n\nand more after " * 50: {("MIT", "text", 1)},
        "This file is released under the MIT License. See there.": {("MIT", "line", 1)},
        "Licensed under the MIT License.\nwords\nLicensed under the MIT License.": {("MIT", "line", 2)},
        "The GNU licence holds.": set(),
    }
    for name, template in TEMPLATES.items():
        texts[f"words before {template} words after"] = {(name.split("/")[0], "line", 1)}
    found = {k: set() for k in range(len(texts))}
    for r in find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        found[r.doc_id].add((r.licence, r.found_in, r.matches))
    assert list(found.values()) == list(texts.values())


def test_language_model_in_parts_equals_one_part(spark):
    rnd = random.Random(2)
    rows = [(i, " ".join(words(rnd, 80, 400))) for i in range(150)] + [(150, None), (150, ""), (None, "w1 w2")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    one, several = language_model.train(df), language_model.train(df, part_bytes=5_000)
    assert one.parts == 1 and several.parts > 1
    a, b = (sorted(map(tuple, language_model.score(df, m).fillna(-1).collect())) for m in (one, several))
    assert [x[:3] for x in a] == [x[:3] for x in b]
    assert np.allclose([x[3:] for x in a], [x[3:] for x in b], rtol=0.02)


def test_pairs_seen_once_raise_the_score(spark):
    seqs = [[None, *text.split(), None] for text in ("a b c d", "d b a")]
    pairs = Counter(pair for s in seqs for pair in zip(s, s[1:]))
    counts = Counter(token for s in seqs for token in s[1:])
    assert set(pairs.values()) == {1}
    mass, weight = counts.total() + len(counts) + 1, language_model.STRENGTH

    def expected(s):
        return sum(np.log10((pairs[a, b] + weight * (counts[b] + 1) / mass) / (counts[a] + weight)) for a, b in zip(s, s[1:]))

    df = spark.createDataFrame([(0, "a b c d"), (1, "d b a"), (2, "a c b e")], "doc_id long, text string")
    scored = language_model.score(df, language_model.train(df.where("doc_id < 2"))).orderBy("doc_id").collect()
    assert np.allclose([r.score for r in scored], [expected(s) for s in [*seqs, [None, *"acbe", None]]], rtol=1e-9)


def test_votes_recover_good_and_poor():
    belief = quality.fit_votes([((1, 1, 1), 800), ((1, 1, -1), 60), ((0, 0, 1), 90), ((0, 0, 0), 50), ((1, 0, 1), 10)])
    assert belief[1, 1, 1] > 0.9 and belief[0, 0, 0] < 0.1 and belief[0, 0, 1] < 0.1
    assert quality.fit_votes([]) == {}


def test_quality_agrees_with_stored_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.score(docs, quality.train(docs), into="score").join(labels, "doc_id").select("score", "quality").collect()
    right = sum((r.score >= 0.5) == (r.quality == 1) for r in scored)
    assert right >= 0.95 * len(scored)
    assert quality.train(docs.limit(0)) is None


def test_probabilities_never_exceed_one(spark):
    rows = [(0, "a b " * 9000), (1, "a b " * 40), (2, "b c"), (3, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    counts = Counter(t for _, text in rows for t in [*(text or "").split(), None])
    total, distinct = counts.total(), len(counts)
    for r in language_model.score(df, language_model.train(df)).collect():
        own = [*(rows[r.doc_id][1] or "").split(), None]
        assert r.score <= 0
        assert (r.n_tokens, r.n_known) == (len(own), len(own))
        assert np.isclose(r.base_score, sum(np.log10((counts[t] + 1) / (total + distinct + 1)) for t in own))
