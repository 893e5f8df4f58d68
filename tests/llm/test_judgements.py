"""Token counts, benchmark hits, licences, quality and mixing, on texts made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from hushflow.llm import decontaminate, license_scan, mixing, quality, quality_rules, token_counts

SCHEMA = "doc_id long, text string, words string, spans string, ratio string"


def table(spark, rows, parts=3):
    return spark.createDataFrame([(d, t, "clash", "clash", "clash") for d, t in rows], SCHEMA).repartition(parts)


def odd_texts(n=300):
    rng = random.Random(1)
    letters = ["a", "b", "É", "é", "ß", "Σ", "İ", "'s", "'re", " ", " ", "\n", "\t", "\x1c", "\x85", "!!", "10", "½", "漢", "🎉", "<|endoftext|>", "é", "\x00"]
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(n)]
    return list(enumerate([None, "", " ", "word " * 3000, *texts, texts[0], texts[0]]))


def test_token_counts_match_the_library(spark):
    from tokenizers import Tokenizer

    rows = odd_texts()
    vocabulary = token_counts.read_vocabulary(spark)
    got = token_counts.count_tokens(table(spark, rows), vocabulary).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = {(d, len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False).ids), n > 2048) for d, t in rows}
    assert {tuple(r) for r in got} == want and len(got) == len(rows)
    assert token_counts.count_tokens(table(spark, []), vocabulary).collect() == []


def test_contamination_matches_brute_force(spark):
    rng = random.Random(2)
    words = [rng.choice(["a", "Bé", "9"]) + rng.choice("cdñ漢") + str(k) for k in range(40)]
    item = lambda n: rng.choice([" ", "-", "\n"]).join(rng.choice(words) for _ in range(n))
    items = [(k, item(rng.choice([1, 5, 12, 13, 14, 40]))) for k in range(30)] + [(50, None), (51, "?!"), (None, item(20)), (3, item(15))]
    rows = list(enumerate([None, "", "..", *(" ".join(p for _ in range(4) for p in (item(rng.randint(1, 60)), rng.choice(items)[1] or "")) for _ in range(120))]))
    found = decontaminate.find_contamination(table(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()

    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for row, (_, text) in zip(sorted(found, key=lambda r: r.doc_id), rows, strict=True):
        w, hit, names = split(text), set(), set()
        for name, t in items:
            x = split(t)
            for part in [x[k:k + 13] for k in range(max(len(x) - 12, 1))] if x else []:
                for k in range(len(w) - len(part) + 1):
                    if w[k:k + len(part)] == part:
                        hit.update(range(k, k + len(part))), names.add(str(name))
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert tuple(row)[1:6] == (len(w), len(hit), len(names), digest, bool(hit) and 20 * len(hit) >= len(w))
        passages = " ".join((text or "").encode()[s.start:s.stop].decode() for s in row.spans)
        assert split(passages) == [w[k] for k in sorted(hit)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert len(list(decontaminate._parts(benchmark, 700))) > 2
    divided = decontaminate.find_contamination(table(spark, rows), benchmark, most_bytes=700).collect()
    assert sorted(divided, key=lambda r: r.doc_id) == sorted(found, key=lambda r: r.doc_id)
    nothing = decontaminate.find_contamination(table(spark, rows), benchmark.limit(0)).collect()
    assert len(nothing) == len(rows) and not any(r.n_hit or r.contaminated for r in nothing)


def test_licence_notices(spark):
    mit = next(t for t in license_scan.NOTICES["MIT"] if t.startswith("Permission")).translate({123: None, 125: None})
    changed = mit.replace("free of charge", "without any charge").replace("merge, ", "").upper()
    rows = [(1, f"Ünrelated words.\nReleased under the MIT License.\n{'filler ' * 50}"), (2, f"intro {changed} outro"), (3, "licensed under a tree"), (4, None), (5, ""),
            (6, "Licensed under CC BY-NC 4.0. Then: licensed under the Apache License, version 2.0"), (7, mit[:200])]
    got = {r.doc_id: r for r in license_scan.find_licenses(table(spark, rows)).collect()}
    assert {d: [n.license for n in r.notices] for d, r in got.items()} == {1: ["MIT"], 2: ["MIT"], 3: [], 4: [], 5: [], 6: ["CC-BY-NC-4.0", "Apache-2.0"], 7: []}
    n = got[1].notices[0]
    assert rows[0][1].encode()[n.start:n.stop].decode() == "Released under the MIT License" and n.coverage == 1
    n = got[2].notices[0]
    assert 0.8 <= n.coverage < 1 and rows[1][1].encode()[n.start:n.stop].decode().startswith("PERMISSION IS")


def test_licences_are_told_from_their_relatives(spark):
    full = {name: next(t for t in reversed(texts) if len(t) > 600).translate({123: None, 125: None}) for name, texts in license_scan.NOTICES.items()
            if name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "BSD-2-Clause", "BSD-3-Clause", "ISC", "CC0-1.0", "Apache-2.0", "Unlicense")}
    work = "This work is licensed under the GNU {}."
    short = {work.format("General Public License, version 2"): ["GPL-2.0"], work.format("Lesser General Public License, version 3"): ["LGPL-3.0"],
             work.format("Affero General Public License, version 3"): ["AGPL-3.0"], work.format("General Public License, version 3"): ["GPL-3.0"],
             work.format("General Public License, version 9"): [], "Licensed under CC BY-ND 4.0.": ["CC-BY-ND-4.0"], "SPDX-License-Identifier: EPL-2.0": ["EPL-2.0"]}
    free = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License{} as published by the Free Software Foundation{}."
    later = "; either version {}, or (at your option) any later version"
    short |= {free.format("General", "", later.format(2)): ["GPL-2.0"], free.format("General", " version 2", ""): ["GPL-2.0"],
              free.format("General", "", later.format(3)): ["GPL-3.0"], free.format("Lesser General", "", later.format("2.1")): ["LGPL-2.1"],
              free.format("Affero General", " version 3", ""): ["AGPL-3.0"]}
    want = [*short.items(), *((f"Some work.\n{text}\nIts code.", [name]) for name, text in full.items())]
    got = license_scan.find_licenses(table(spark, [(k, t) for k, (t, _) in enumerate(want)])).collect()
    assert {r.doc_id: [n.license for n in r.notices] for r in got} == {k: names for k, (_, names) in enumerate(want)}


def labelled(spark, n=600):
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(900)]
    text = lambda good: " ".join(rng.choice(words) + ("" if good else rng.choice(["%%%", "###"])) for _ in range(rng.randint(20, 90)))
    rows = [(k, text(k % 4 > 0)) for k in range(n)]
    labels = spark.createDataFrame([(k, int(k % 4 > 0), 0) for k in range(n)] + [(n + 7, None, None)], "doc_id long, quality int, toxic int")
    return rows, labels


def test_quality_on_held_out_documents(spark):
    rows, labels = labelled(spark)
    got = quality.score_quality(table(spark, [*rows, (9000, None), (9001, "")]), labels).collect()
    out = [r for r in got if r.held_out and r.doc_id < 9000]
    assert len(got) == len(rows) + 2 and len(out) > 100 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)
    assert sum(r.predicted == (r.doc_id % 4 > 0) for r in out) > 0.97 * len(out)
    assert {r.score for r in quality.score_quality(table(spark, rows[:5]), labels.limit(0)).collect()} == {0.0}


def test_quality_rules(spark):
    rows, labels = labelled(spark)
    rng = random.Random(4)
    extra = [None, "", "a b", "x " * 12, "one two three four five " * 2 + "six seven", "l1 w\nl1 w\n\n \n\nl1 w\nother", "é#$ ñ\x0b<|>\x85x \x1c",
             *(" ".join(rng.choice("abc") for _ in range(rng.randint(5, 60))) for _ in range(60))]
    rows += [(1000 + k, t) for k, t in enumerate(extra)]
    got = {r.doc_id: r for r in quality_rules.judge_quality(table(spark, rows), labels.where("quality = 1")).collect()}
    assert len(got) == len(rows)
    for doc, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        fives = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        again = {k + j for k in range(len(w) - 4) if fives[tuple(w[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\f\r")]
        failed = len(w) < 10 or 100 * len(again) > 20 * len(w)
        r = got[doc]
        assert tuple(r)[1:7] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again), failed), text
        assert r.kept == (not failed and r.ratio >= -0.12)
    judged = [r for d, r in got.items() if d < 600 and not r.base_failed]
    assert sum(r.kept == (r.doc_id % 4 > 0) for r in judged) > 0.97 * len(judged)
    assert quality_rules.judge_quality(table(spark, []), labels.where("quality = 1")).collect() == []


def test_quality_ratios_keep_words_apart_whose_hashes_begin_alike(spark):
    start = lambda c: F.shiftrightunsigned(F.xxhash64(c), 48)
    twin = spark.range(1 << 20).select(F.concat(F.lit("w"), "id").alias("w")).where(start("w") == start(F.lit("good"))).first().w
    rows = [(k, "good" if k % 2 else twin) for k in range(40)]
    trusted = spark.createDataFrame([(k,) for k in range(1, 40, 2)], "doc_id long")
    got = {r.doc_id: r.ratio for r in quality_rules.judge_quality(table(spark, rows), trusted).collect()}
    assert got[1] > 0 > got[0]


def test_quality_ratios_count_every_trusted_document(spark):
    rows = [(k, f"own{k}" if k < 10_050 else "other") for k in range(20_000)]
    trusted = spark.range(10_050).withColumnRenamed("id", "doc_id")
    assert {r.ratio > 0 for r in quality_rules.judge_quality(table(spark, rows), trusted).where("doc_id < 10050").collect()} == {True}


def test_mixing_meets_its_targets(spark):
    rng = random.Random(5)
    rows, domains = [], []
    for k in range(500):
        letters = ["abcdef", "uvwxyz"][k % 5 == 0]
        rows.append((k, " ".join("".join(rng.choice(letters) for _ in range(4)) for _ in range(rng.randint(5, 80)))))
        domains.append((k, "few" if k % 5 == 0 else "many"))
    known = spark.createDataFrame(domains[:200] + [(700, None)], "doc_id long, domain string")
    got = mixing.mix(table(spark, [*rows, (900, None)]), known, {"many": 0.5, "few": 0.5}).collect()
    assert len(got) == 501 and all(r.rate >= 0 and math.isclose(sum(r.domains.values()), 1) for r in got)
    totals = {d: sum(r.rate * r.n_tokens * r.domains[d] for r in got) for d in ("many", "few")}
    assert math.isclose(totals["many"], totals["few"], rel_tol=1e-3)
    assert {r.rate for r in mixing.mix(table(spark, rows[:9]), known.limit(0), {"many": 1.0}).collect()} == {1.0}
    assert mixing.mix(table(spark, []), known, {"many": 1.0}).collect() == []


def test_mixing_domains_that_overlap_much(spark):
    rows = [(100 + k, [0.5 + d, 0.5 - d]) for k in range(50) for d in (-0.02, 0.02)]
    known = spark.createDataFrame(rows, "tokens long, shares array<double>")
    pull, missed = mixing.fit_rates(known, {"a": 0.51, "b": 0.49})
    a, b = (sum(t * max(1 - s[0] * pull[0] - s[1] * pull[1], 0) * s[k] for t, s in rows) for k in (0, 1))
    assert missed <= 1e-4 and math.isclose(a / (a + b), 0.51, abs_tol=2e-4)
    # no document has more than 52% of one domain
    pull, missed = mixing.fit_rates(known, {"a": 0.9, "b": 0.1})
    assert missed > 0.1
