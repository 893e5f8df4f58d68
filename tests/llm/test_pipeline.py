"""The pipeline's stages on documents made up for the test."""

import random

import corpus_pipeline as pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(8)
    words = {lang: ["".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(500)]
             for lang, letters in {"en": "abcdefgh", "fr": "éèijklmn", "es": "ñópqrstu", "de": "üßvwxyzä"}.items()}
    text = lambda lang, n: " ".join(rng.choice(words[lang]) for _ in range(n))
    item = text("en", 30)
    rows = [(k, text(lang := rng.choice(list(words)), 120), lang, "src", 0) for k in range(240)]
    rows += [(300 + k, " ".join(f"{w}%%%" for w in text("en", 90).split()), "en", "src", 0) for k in range(60)]
    good = rows[3][1]
    rows += [(400, good, "en", "src", 0), (401, f"{text('en', 200)} {good[:300]} {text('en', 200)}", "en", "src", 0),
             (402, f"{text('en', 60)} {item} {text('en', 60)}", "en", "src", 0), (403, None, None, None, None), (None, text("de", 100), "de", "src", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = [(r[0], int(not 300 <= r[0] < 400), 0) for r in rows[:300]]
    for name, table in {"documents": docs, "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
                        "benchmark": spark.createDataFrame([(1, item), (2, None)], "item_id long, text string")}.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))

    docs, seen = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    clashing = ["_id", "id", "n_removed", "spans", "rate", "copies", "doc", "a.b"]
    docs = docs.select("*", *(pipeline.F.lit(7).alias(c) for c in clashing))
    for name, stage in pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).persist()
        assert len(docs.columns) == len(set(docs.columns)) == 5 + len(clashing)
        seen[name] = {r.doc_id: r for r in docs.collect()}
    first, near, cut, clean, mixed = seen.values()
    assert not any(300 <= (k or 0) < 400 for k in first) and {*range(240), 400, 401, 402, None} <= first.keys()
    assert 400 not in near and {*range(240), 401, 402, None} <= near.keys()
    assert good[:290] not in cut[401].text and cut[3].text == good and cut[401].n_chars == len(cut[401].text)
    assert 402 not in clean and {*range(240), 401, None} <= clean.keys()
    assert mixed.keys() == clean.keys() and all(r.copies >= 1 or r.rate < 1 for r in mixed.values())

    empty = spark.read.parquet(str(tmp_path / "documents.parquet")).limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).collect() == []
