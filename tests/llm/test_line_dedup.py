import hashlib
import os
import random

from ballotlake.llm import jobs
from ballotlake.llm.line_dedup import LineIndex, build_line_index, drop_repeated_lines, repeated_lines

WHITE = " \t\n\v\f\r"
SCHEMA = "doc_id long, text string"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def by_hand(docs):
    holders = {}
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders.setdefault(key(line), set()).add(doc_id)
    out = {}
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 2 or min(holders[key(x)]) == doc_id]
        out[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def result(df):
    return {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in df.collect()}


def test_small_documents(spark):
    docs = [
        (5, "Shared line one\nown line of five"), (3, " shared LINE one \nshort\nshared line one"), (4, "short\nshared line one\t"),
        (7, None), (8, ""), (9, "ÉCOLE primaire\nécole primaire"), (10, "école primaire\r\n\n"), (11, "x" * 200_000 + "\nshared line one"),
        (12, "日本語日本語日本語"), (13, "日本語日本語日本語"), (14, "日本語日本語日本語日"), (15, "日本語日本語日本語日"),
    ]
    assert result(drop_repeated_lines(spark.createDataFrame(docs, SCHEMA))) == by_hand(docs)


def test_random_documents(spark):
    pick = random.Random(4)
    pool = [f"{w} line number {n}" for n in range(40) for w in ("A", "b", " c")] + ["", " ", "short"]
    docs = [(i, "\n".join(pick.choices(pool, k=pick.randint(0, 8)))) for i in range(300)]
    assert result(drop_repeated_lines(spark.createDataFrame(docs, SCHEMA).repartition(7))) == by_hand(docs)


def test_a_frequent_line_is_spread_over_copies(spark):
    docs = [(i, f"the same everywhere\nown line of document {i}") for i in range(50)]
    df = spark.createDataFrame(docs, SCHEMA).repartition(5)
    index = build_line_index(df, copy_rows=10)
    assert index.copies == {0: 5}
    assert sorted(r["doc_id"] for r in repeated_lines(df, index).collect()) == list(range(1, 50))


def test_thousands_of_busy_shards(spark):
    df = spark.createDataFrame([(i, "the same everywhere") for i in range(4)], SCHEMA)
    index = build_line_index(df)
    busy = LineIndex(index.table, index.shards, dict.fromkeys(range(3000), 2))
    assert sorted(r["doc_id"] for r in repeated_lines(df, busy).collect()) == [1, 2, 3]


def test_other_columns_missing_ids_and_empty_tables(spark):
    rows = [(None, "a line that repeats", 1, "x"), (1, "a line that repeats", 2, "y"), (2, "a line that repeats", 3, None), (2, "a line that repeats", 3, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_lines int, holder string")
    out = drop_repeated_lines(df)
    assert set(out.columns) == set(df.columns) | {"n_dropped"}
    assert sorted((r["doc_id"] or 0, r["text"], r["holder"]) for r in out.collect() if r["holder"]) == [(0, "a line that repeats", "x"), (1, "a line that repeats", "y")]
    assert [r["text"] for r in out.where("doc_id = 2").collect()] == ["", ""]
    assert drop_repeated_lines(df.limit(0)).count() == 0


def test_job(spark, data_dir):
    for scale in ("sf0.001", "odd"):
        root = os.path.join(data_dir, scale)
        docs = [tuple(r) for r in jobs.documents(spark, root).select("doc_id", "text").collect()]
        got = {r["doc_id"]: tuple(r)[1:] for r in jobs.line_dedup(spark, root).collect()}
        assert got == {k: (n, d, hashlib.sha256(t.encode()).hexdigest()) for k, (t, n, d) in by_hand(docs).items()}
