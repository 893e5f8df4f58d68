"""Groups of equal texts against a dictionary of whole texts; the texts are made up."""

import hashlib
import random
from collections import defaultdict

from hushflow.llm.exact_copies import digits, equal_texts, exact_copies


def texts():
    rng = random.Random(3)
    text = lambda n: "".join(rng.choice("ab é\n") for _ in range(n))
    edges = [start + d for start, _ in list(digits(30_000)) for d in (-1, 0, 1) if start + d >= 0]
    out = []
    for n in [*edges, 5, 700, 90_000]:
        base = "x" * n if n in edges else text(n)  # lengths just around the digits' ends
        out += [base] * rng.randint(1, 4) + [base + "y", base[:-1] + "z"]
    return out + [None, "", "", " "] + ["copy " * 30] * 400


def test_equal_texts_are_grouped(spark):
    rows = list(enumerate(texts()))
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(d, t, 1, "clash", "clash") for d, t in rows],
                                 "doc_id long, text string, row int, first string, `group` string").repartition(7)
    groups = defaultdict(list)
    for d, t in rows:
        groups[t or ""].append(d)
    want = {d: (max(same), len(same), d == max(same), hashlib.sha256(t.encode()).hexdigest()) for t, same in groups.items() for d in same}
    got = exact_copies(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == want


def test_odd_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "b"), (2, "a"), (3, "c"), (3, "c"), (None, "d"), (None, "d")], "doc_id long, text string")
    got = sorted((r.text_sha256, r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in exact_copies(docs).collect())
    name = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert got == sorted([(name("a"), 0, 2, 2, False), (name("a"), 2, 2, 2, True), (name("b"), 0, 0, 1, True), (name("c"), 3, 3, 2, False),
                          (name("c"), 3, 3, 2, True), (name("d"), 0, 0, 2, False), (name("d"), 0, 0, 2, True)])
    assert exact_copies(docs.limit(0)).collect() == []


def test_places_of_equal_texts():
    found = texts()
    data = [(t or "").encode() for t in found]
    assert sorted(sorted(s) for s in equal_texts(data)) == sorted(
        [k for k, u in enumerate(data) if u == t] for t in set(data))
