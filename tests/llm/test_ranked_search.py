"""Ranked search against scores of all documents, on texts made up for the tests."""

import random
import re
from collections import Counter
from math import floor, log

import pyarrow.dataset as ds
import pytest
from pyspark.sql import functions as F

from hushflow.llm import ranked_search


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, most):
    held = [(d, Counter(terms(t))) for d, t in docs]
    held = [(d, c) for d, c in held if c]
    N, L = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = {}
    for item, text in items:
        scored = []
        for d, c in held:
            m = 75 + 25 * sum(c.values()) * N // L
            score = sum(floor(1000 * log((2 * N + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            if score > 0:
                scored.append((-score, d))
        out |= {(item, k): (d, -s) for k, (s, d) in enumerate(sorted(scored)[:most], 1)}
    return out


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdeÉñ7") for _ in range(rng.randint(1, 5))) for _ in range(900)]
    text = lambda n: "".join(rng.choice(words[:rng.choice([9, 90, 900])]).title() + rng.choice([" ", ", ", "\n", "_"]) for _ in range(n))
    texts = [text(rng.choice([3, 30, 200])) for _ in range(700)] + [text(9000), None, "", "...", "same Text"] + ["same text"] * 60
    docs = list(zip(rng.sample(range(5000), len(texts)), texts, strict=True))
    items = [(k, text(rng.choice([1, 5, 40]))) for k in range(40)] + [(90, None), (91, "?"), (92, "neverseen"), (93, "same same text")]
    return docs, items


@pytest.mark.parametrize("block, terms_in_pass", [(16 << 20, 1_000_000), (5_000, 60)])
def test_best_documents(spark, monkeypatch, corpus, block, terms_in_pass):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block)
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", terms_in_pass)
    docs, items = corpus
    table = spark.createDataFrame([(d, t, "clash") for d, t in docs], "doc_id long, text string, terms string").repartition(3)
    batches = table.select(ranked_search.F.col("doc_id").alias("doc"), "text").toArrow().to_batches()
    assert sum(b.column("docs")[0].as_py() for b in ranked_search._count(batches)) == sum(bool(terms(t)) for _, t in docs)
    found = ranked_search.search(ranked_search.build_index(table), spark.createDataFrame(items, "item_id long, text string"), 7).collect()
    got = {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in found}
    assert len(got) == len(found) and got == brute(docs, items, 7)


def test_a_tree_gives_the_best_whatever_it_visits_first():
    np, rng = ranked_search.np, random.Random(2)
    points = sorted({(rng.randrange(300), rng.randrange(1000)) for _ in range(9000)})
    rows, columns = (np.array(x) for x in zip(*points, strict=True))
    impacts = np.array([rng.choice([1, 5, 900]) for _ in points])
    tree = ranked_search.Quadtree.unpack(ranked_search.Quadtree.build(rows, columns, impacts, 1000).pack())
    docs = np.array(rng.sample(range(9999), 1000))
    for wave in (1, 5, 64):
        asked, weights = np.array([3, 77, 78, 299]), np.array([5, 1, 7, 2])
        total = Counter()
        for (r, c), i in zip(points, impacts.tolist(), strict=True):
            if r in asked:
                total[int(docs[c])] += i * int(weights[asked.tolist().index(r)])
        ids, scores = tree.best(asked, weights, docs, 20, wave)
        assert list(zip((-scores).tolist(), ids.tolist(), strict=True)) == sorted((-s, d) for d, s in total.items())[:20]


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a"), (4, "c"), (4, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a"), (1, "c"), (1, "c")], "item_id long, text string")
    index = ranked_search.build_index(docs)
    got = [(r.item_id, r["rank"], r.doc_id) for r in ranked_search.search(index, items).collect()]
    assert sorted(got, key=str) == sorted([(None, 1, None), (None, 2, None)] + [(1, 1, 4), (1, 2, 4)] * 2, key=str)
    assert ranked_search.search(index, items.limit(0)).collect() == []
    assert ranked_search.search(ranked_search.build_index(docs.limit(0)), items).collect() == []


def test_row_groups_of_the_index_hold_few_blocks(spark):
    words = F.transform(F.sequence(F.lit(0), F.lit(999)), lambda k: F.sha2(F.concat_ws(" ", "id", k), 256))
    docs = spark.range(0, 700, 1, 1).select(F.col("id").alias("doc_id"), F.array_join(words, " ").alias("text"))
    files = ds.dataset([f.removeprefix("file:") for f in ranked_search.build_index(docs).inputFiles()]).get_fragments()
    groups = [g for f in files for g in f.row_groups]
    assert sum(g.num_rows for g in groups) > 8
    assert max(g.total_byte_size for g in groups) < 40 << 20
