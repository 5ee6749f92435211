"""Lexical search, secret scans and whitening on small made-up rows, against plain single-process versions."""

from __future__ import annotations

import random

import bruteforce as plain
import numpy as np
import pytest

from redscope.llm import blob_ledger, lexical_search, whitening

DOCS = "doc_id long, text string, score int, rank int, item_id string, length int"


def made_up_texts() -> list[tuple]:
    """Invented texts: copies, ties, nulls, blanks, upper case, non-ASCII words and one very long text."""
    draw = random.Random(11)
    words = [f"w{i}" for i in range(150)] + ["Été", "ÉTÉ", "漢字", "x-y", "A1", "a1", "...", "\x1f"]

    def text(n: int) -> str:
        return " ".join(draw.choice(words[: draw.choice([20, 158])]) for _ in range(n))

    texts = [None, "", " .,- ", "w1", "W1", "w1 w1 w1", text(30_000)] + [text(draw.randrange(1, 80)) for _ in range(250)]
    copy = text(40)
    texts += [copy] * 60
    rows = [(i * 7 % 1000, t, 1, 2, "clash", 3) for i, t in enumerate(texts)]
    return [*rows, rows[8], (None, copy, None, None, None, None)]


TEXTS = made_up_texts()
ITEMS = [(1, TEXTS[10][1]), (2, TEXTS[-1][1]), (3, "w1"), (3, "w1"), (4, None), (5, "unheard"), (None, "Été w3 w3 w3 été"), (6, " ".join(f"W{i}" for i in range(150)))]


@pytest.mark.parametrize("item_bytes, bucket", [(lexical_search.ITEM_BYTES, lexical_search.BUCKET_IMPACTS), (100, 300)])
def test_search_equals_scoring_every_pair(spark, monkeypatch, item_bytes, bucket):
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", item_bytes)
    monkeypatch.setattr(lexical_search, "BUCKET_IMPACTS", bucket)
    docs = spark.createDataFrame(TEXTS, DOCS).repartition(5)
    items = spark.createDataFrame(ITEMS, "item_id long, text string").repartition(2)
    found = [tuple(r) for r in lexical_search.search(docs, items, k=7).collect()]
    assert sorted(found, key=repr) == sorted(plain.best_documents([r[:2] for r in TEXTS], ITEMS, 7), key=repr)


def test_search_in_empty_tables(spark):
    docs, items = spark.createDataFrame(TEXTS, DOCS), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).count() == lexical_search.search(docs, items.limit(0)).count() == 0


def test_buckets_skip_documents_below_the_floor():
    draw = np.random.default_rng(2)
    impacts = draw.integers(1, 1000, 4000)
    bucket = lexical_search.Bucket(np.arange(1000), np.arange(0, 4001, 4), np.concatenate([draw.choice(50, 4, replace=False) for _ in range(1000)]), impacts, 50)
    terms, counts = np.arange(0, 50, 3), draw.integers(1, 4, 17)
    weights = np.zeros(50, np.int64)
    weights[terms] = counts
    scores = (weights[bucket.terms] * impacts).reshape(-1, 4).sum(axis=1)
    for floor in (1, 2000, int(scores.max()), int(scores.max()) + 1):
        rows, found = bucket.reaching(terms, counts, floor)
        assert rows.tolist() == np.flatnonzero(scores >= floor).tolist()
        assert found.tolist() == scores[rows].tolist()


# Credentials and keys below are made up for the test.
SECRET_TEXTS = [
    None, "", "password = hunter22 and Token: 'abcdef'", "secret=token: abcdefgh", "secret = abc token=1234567", "é漢 api_key:\"a/b+c=d\" ſecret=abcdefg",
    "AKIA" + "A" * 16, "AKIAAKIA" + "B" * 11, "AKIAB", "0123456789abcdef01234567 0123456789abcdef0123456", "x" + "ab" * 5000 + "y", "password" + " " * 3000 + "= longenough",
    "ghp_" + "a1B2" * 9, "-----BEGIN RSA PRIVATE KEY-----", "passwd=0123456789abcdef0123456789",
]


def test_secrets_are_found_in_new_contents_only(spark, scratch, monkeypatch):
    rows = [(i, t, "clash") for i, t in enumerate(SECRET_TEXTS)]
    first = [*rows, *[(100 + i, SECRET_TEXTS[2], "copy") for i in range(30)], (3, SECRET_TEXTS[6], "same path"), (None, SECRET_TEXTS[4], None), rows[5]]
    sent, scanned = [], blob_ledger._scanned
    monkeypatch.setattr(blob_ledger, "_scanned", lambda texts, rules: sent.append(texts.count()) or scanned(texts, rules))

    def check(given: list[tuple], rules=blob_ledger.RULES) -> None:
        found = blob_ledger.scan(spark.createDataFrame(given, "doc_id long, text string, blob string").repartition(3), scratch + "/ledger", rules)
        basic = [(r["path"], [tuple(s) for s in r["spans"] if s["kind"] in ("assign", "access", "hex")]) for r in found.collect()]
        assert sorted(basic, key=repr) == sorted([(p, plain.secrets(t)) for p, t, _ in given], key=repr)

    check(first)
    contents = len({t or "" for t in SECRET_TEXTS})
    assert sent[-1] <= contents + 1  # one path holds one content twice
    check([*first, (500, "another token=abcdefgh", None), (501, SECRET_TEXTS[2], None)])
    assert sent[-1] == 1
    check(first[:5])
    assert sent[-1] == 0
    check(first, blob_ledger.RULES[:3])
    assert sent[-1] >= contents
    check([])


@pytest.mark.parametrize("few", [0, 3])
def test_secrets_do_not_depend_on_how_new_contents_are_told_apart(spark, scratch, monkeypatch, few):
    monkeypatch.setattr(blob_ledger, "SMALL_ROWS", few)
    rows = [(i, t) for i, t in enumerate([*SECRET_TEXTS, SECRET_TEXTS[2], SECRET_TEXTS[9]])]
    found = blob_ledger.scan(spark.createDataFrame(rows, "doc_id long, text string"), scratch + "/ledger", blob_ledger.RULES[:3])
    assert sorted((r["path"], [tuple(s) for s in r["spans"]]) for r in found.collect()) == [(p, plain.secrets(t)) for p, t in rows]


def test_added_kinds_of_secrets(spark, scratch):
    found = blob_ledger.scan(spark.createDataFrame(list(enumerate(SECRET_TEXTS)), "doc_id long, text string"), scratch + "/ledger")
    kinds = {r["path"]: [s["kind"] for s in r["spans"]] for r in found.collect()}
    assert kinds[12] == ["github"] and kinds[13] == ["private_key"] and kinds[14] == ["assign", "hex"]


def test_whitening(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_VALUES", 60)
    draw = np.random.default_rng(4)
    vectors = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6)) + 3).astype(np.float32).tolist()
    bad = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0], [1e30] * 6]
    rows = [(i, v, 1) for i, v in enumerate([*vectors, *[vectors[0]] * 100, *bad])] + [(None, vectors[1], 2)]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int").repartition(4), components=3).collect()
    assert sorted(r["id"] for r in found if r["id"] is not None) == list(range(400)) and len(found) == 401
    x = np.floor(np.array(vectors, float) * 256)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = ((x - x.mean(axis=0)) @ directions / np.sqrt(values))[:, ::-1][:, :3]
    got = np.array([r["whitened"] for r in sorted((r for r in found if r["id"] is not None), key=lambda r: r["id"])])
    signs = np.sign((got[:300] * expected).sum(axis=0))
    assert np.allclose(got[:300], expected * signs, atol=1e-9) and np.allclose(got[300:], got[0], atol=1e-12)
    deviations = ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert all(r["n"] == 300 and r["identity_error"] < 1e-9 for r in found)
    assert all(r["deviation"] == deviations[r["id"]] for r in found if r["id"] is not None and r["id"] < 300)
    assert np.allclose(found[0]["explained"], values[::-1][:3] / values.sum())


def test_whitening_of_few_vectors(spark):
    schema = "vec_id string, embedding array<double>"
    assert whitening.whiten(spark.createDataFrame([("a", None)], schema)).count() == 0
    alike = whitening.whiten(spark.createDataFrame([("a", [1.0, 2.0]), ("b", [1.0, 2.0])], schema)).collect()
    assert [(r["n"], r["deviation"], r["whitened"], r["explained"]) for r in alike] == [(1, 0, [0.0, 0.0], [0.0, 0.0])] * 2


def test_deviations_beyond_64_bits_are_null():
    x = np.array([[2**40, 0], [3, 4]])
    assert whitening._deviations(x, 10, [30, 40]) == [None, 0]
