"""Fingerprints and their groups against brute force, on texts made up for the tests."""

import random
import re

import pytest
import xxhash

from hushflow.llm import simhash
from hushflow.llm.components import least_reachable


def brute(rows, words=4, bits=4):
    prints = {}
    for doc, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(w[k:k + words]) for k in range(max(len(w) - words, 0) + 1)] if w else []
        h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    least = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if least[b] < least[a] and (prints[a] ^ prints[b]).bit_count() <= bits:
                    least[a], changed = least[b], True
    return {d: (f"{prints[d]:016x}", least[d]) for d in prints}


def corpus():
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeÉñÑ") for _ in range(rng.randint(1, 6))) for _ in range(300)]
    base = [[rng.choice(words) for _ in range(n)] for n in (300, 300, 700, 40, 5)]
    texts = []
    for b in base:
        for _ in range(30):
            w = list(b)
            for _ in range(rng.randint(0, 3)):
                w[rng.randrange(len(w))] = rng.choice(words)
            texts.append(rng.choice([" ", "\n"]).join(w))
    texts += [None, "", " \t", "one", "ONE", "one two three", "one two three four", "x " * 900]
    return list(zip(rng.sample(range(1, 9999), len(texts)), texts, strict=True))


@pytest.mark.parametrize("segments", [2, 3, 5])
def test_groups_match_brute_force(spark, segments):
    rows = corpus()
    docs = spark.createDataFrame([(d, t, "clash", "clash") for d, t in rows], "doc_id long, text string, print string, least string").repartition(4)
    got = simhash.near_duplicates(docs, segments=segments).collect()
    want = brute(rows)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == want
    assert len(got) == len(rows) and len({v[1] for v in want.values()}) < 0.7 * len(rows)


def test_large_buckets_and_odd_rows(spark, monkeypatch):
    kept = simhash.whole_groups
    monkeypatch.setattr(simhash, "whole_groups", lambda b, key, most: kept(b, key, 3))
    rng = random.Random(2)
    prints = sorted({sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for _ in range(400)})
    batch = simhash._filed(simhash.np.array(prints, "u8") & simhash.np.uint64(7), 0, simhash.np.array(prints, "u8"), simhash.np.arange(len(prints)))
    order = simhash.np.argsort(batch.column("bucket").to_numpy(), kind="stable")
    found = [(a, b) for part in simhash._meet([batch.take(simhash.pa.array(order))], 2, 50) for a, b in zip(*map(list, part.columns), strict=True)]
    links = spark.createDataFrame([(a.as_py(), b.as_py()) for a, b in found], "a long, b long")
    got = {r.a: r.b for r in least_reachable(links).collect()}
    least = list(range(len(prints)))
    for _ in prints:
        for a in range(len(prints)):
            least[a] = min([least[a], *(least[b] for b in range(len(prints)) if prints[a] & 7 == prints[b] & 7 and (prints[a] ^ prints[b]).bit_count() <= 2)])
        if _ > 8:
            break
    assert {k: got.get(k, k) for k in range(len(prints))} == dict(enumerate(least))

    docs = spark.createDataFrame([(None, "a b c d e"), (3, "a b c d e"), (3, "a b c d e"), (9, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(docs).collect()) == [(0, None), (3, None), (3, None), (9, 9)]
    assert simhash.near_duplicates(docs.limit(0)).collect() == []


def test_long_chains(spark):
    n = 3000
    ids = list(range(n))
    random.Random(1).shuffle(ids)
    links = spark.createDataFrame(list(zip(ids, ids[1:], strict=False)) + [(n + 5, n + 6)], "a long, b long")
    got = {r.a: r.b for r in least_reachable(links).collect()}
    assert got == {**{k: 0 for k in range(1, n)}, n + 6: n + 5}
