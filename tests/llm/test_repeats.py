"""Repeated strings and passages against brute force, on texts made up for the tests."""

import hashlib
import random
import re

import pytest

from hushflow.llm import byte_repeats, repeats, word_repeats

SCHEMA = "doc_id long, text string, spans string, doc string, seed int"


def corpus():
    rng = random.Random(3)
    words = [rng.choice(["é", "b", "ß", ""]) + "".join(rng.choice("abcdeñ") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    passage = [" ".join(rng.choice(words) for _ in range(n)) for n in (15, 30, 60, 51, 50, 49, 120)]
    texts = []
    for _ in range(150):
        parts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 80))) for _ in range(3)]
        for p in rng.sample(passage, rng.randint(0, 3)):
            parts.insert(rng.randint(0, len(parts)), p)
        texts.append(rng.choice([" ", "\n", "\t "]).join(parts))
    texts += [texts[5]] * 6 + [texts[9][:400] + "x" + texts[9][401:]] * 2
    texts += [None, "", " ", "a" * 99, "a" * 100, "a" * 5000, "ab" * 400, "é" * 50, "é" * 51, "w " * 49, "w " * 50, "w " * 51, "w " * 300, "\x00" * 120]
    ids = rng.sample(range(-50, 10_000), len(texts))
    return list(zip(ids, texts, strict=True))


def brute_bytes(rows, n=100):
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        b = (text or "").encode()
        gone = bytearray(len(b))
        for i in range(len(b) - n + 1):
            if b[i:i + n] in seen:
                gone[i:i + n] = b"\1" * n
            seen.add(b[i:i + n])
        kept = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        out[doc] = (len(b), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    return out


def brute_words(rows, n=50):
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(w[i:i + n]) for i in range(len(w) - n + 1)]
        gone = {i + k for i, x in enumerate(windows) if x in seen for k in range(n)}
        seen.update(windows)
        out[doc] = (len(w), len(gone), hashlib.sha256(" ".join(x for i, x in enumerate(w) if i not in gone).encode()).hexdigest())
    return out


def table(spark, rows, parts=5):
    return spark.createDataFrame([(d, t, "clash", "clash", 1) for d, t in rows], SCHEMA).repartition(parts)


@pytest.fixture(params=[20_000, 3], ids=["usual", "crowded"])
def crowd(request, monkeypatch):
    """A low bound sends windows through the way for seeds that very many stretches share."""
    kept = repeats.Windows
    for module in (byte_repeats, word_repeats):
        monkeypatch.setattr(module, "Windows", lambda *a, **b: kept(*a, **b, crowd=request.param))


def test_byte_repeats(spark, crowd):
    rows = corpus()
    got = byte_repeats.measure_byte_repeats(table(spark, rows)).collect()
    want = brute_bytes(rows)
    assert len(got) == len(rows)
    assert {r[0]: tuple(r)[1:] for r in got} == want
    assert sum(x[1] for x in want.values()) > 10_000


def test_word_repeats(spark, crowd):
    rows = corpus()
    got = word_repeats.remove_word_repeats(table(spark, rows)).collect()
    want = brute_words(rows)
    assert {r[0]: tuple(r)[1:4] for r in got} == want
    assert sum(x[1] for x in want.values()) > 1_000


def test_cut_texts_keep_whole_characters(spark):
    text = "é" * 40 + "ñandú " * 30
    rows = [(1, text), (2, "x" + text + "ü"), (3, "ç" + text[1:])]
    found = byte_repeats.remove_byte_repeats(table(spark, rows))
    got = {r.doc_id: r.text for r in found.collect()}
    assert found.columns == ["doc_id", "text", "spans", "doc", "seed", "n_removed"] and {r.doc for r in found.collect()} == {"clash"}
    assert got[2].startswith("x") and got[2].endswith("ü") and len(got[2]) < 5
    assert got[3].startswith("ç")


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = "one document on two rows, " * 9
    for call, n in ((byte_repeats.measure_byte_repeats, 100), (word_repeats.remove_word_repeats, 50)):
        assert call(table(spark, [])).collect() == []
        rows = [(None, "w%d " * 90 % tuple(range(90))), (4, "w%d " * 90 % tuple(range(90))), (7, text + "x"), (7, text + "x")]
        got = sorted(call(table(spark, rows)).collect(), key=lambda r: (r[0] is not None, r[0]))
        assert [r[0] for r in got] == [None, 4, 7, 7]
        assert got[0].n_removed == 0 and got[1].n_removed > 0 and got[2] == got[3]
