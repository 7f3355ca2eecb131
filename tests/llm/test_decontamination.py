import hashlib
import os
import re

from ballotlake.llm import jobs
from ballotlake.llm.decontamination import contamination, remove_contaminated, remove_contaminated_spans

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def split(text):
    return WORD.findall((text or "").translate(UPPER))


def by_hand(docs, items, size=13):
    windows = {}
    for item_id, text in items:
        w = split(text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + size]), set()).add(str(item_id))
    lengths, out = {len(k) for k in windows}, {}
    for doc_id, text in docs:
        w, hit, found = split(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        out[doc_id] = (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))
    return out


PASSAGE = "Alpha beta, gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho"
ITEMS = [(1, PASSAGE), (10, "Short item"), (2, "short ITEM"), (3, "..."), (4, None), (5, "ÉTÉ")]
DOCS = [
    (1, f"before {PASSAGE.upper()} after"), (2, "a short, item here"), (3, "x " * 60 + "short item"), (4, None), (5, ""), (6, "été"), (7, "ÉTÉ"),
    (8, "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"), (9, f"{PASSAGE} {PASSAGE}"), (10, "Short item short item"), (11, "y " * 100_000),
]


def test_small_documents(spark):
    docs, items = spark.createDataFrame(DOCS, "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in contamination(docs, items).collect()}
    expected = by_hand(DOCS, ITEMS)
    assert got == expected
    assert {r["doc_id"] for r in remove_contaminated(docs, items).collect()} == {k for k, v in expected.items() if not v[3]}
    texts = {r["doc_id"]: r["text"] for r in remove_contaminated_spans(docs, items).collect()}
    assert (texts[1], texts[2], texts[4], texts[9], texts[8]) == ("before after", "a here", None, "", DOCS[7][1])


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, PASSAGE, 1), (1, PASSAGE, 2), (1, PASSAGE, 3)], "doc_id long, text string, hit int")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert [r["hit"] for r in remove_contaminated(docs, items).collect()] == [1]
    assert [r["contaminated"] for r in contamination(docs, items.limit(0)).collect()] == [False, False]
    assert contamination(docs.limit(0), items).count() == 0


def test_spans_of_rows_that_share_an_id(spark):
    clean = " ".join(f"word{i}" for i in range(15))
    docs = spark.createDataFrame([(1, f"before {PASSAGE} after"), (1, clean), (None, PASSAGE), (None, None)], "doc_id long, text string")
    got = [r["text"] for r in remove_contaminated_spans(docs, spark.createDataFrame(ITEMS, "item_id long, text string")).collect()]
    assert sorted(got, key=str) == sorted(["before after", clean, "", None], key=str)


def test_job(spark, data_dir):
    for scale in ("sf0.001", "odd"):
        root = os.path.join(data_dir, scale)
        items = [tuple(r) for r in spark.read.parquet(f"{root}/benchmark.parquet").select("item_id", "text").collect()]
        docs = [tuple(r) for r in jobs.documents(spark, root).select("doc_id", "text").collect()]
        got = {r["doc_id"]: tuple(r)[1:] for r in jobs.benchmark_contamination(spark, root).collect()}
        expected = {k: (n, h, len(i), hashlib.sha256(",".join(i).encode()).hexdigest(), c) for k, (n, h, i, c) in by_hand(docs, items).items()}
        assert got == expected and any(v[4] for v in got.values())
