import random
import re
from collections import Counter

from pyspark.sql import functions as F

from ballotlake.llm import spelling
from ballotlake.llm.spelling import near_pairs, spelling_variants

COLUMNS = ["word", "form", "root", "n", "n_near", "form_n"]


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_hand(texts, ratio=10):
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    counts = Counter(w for t in lower for w in re.findall("[A-Za-zÀ-ÿ]+", t) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    form, near = {}, {}
    for w, n in counts.items():
        others = sorted((v for v in counts if one_apart(w, v)), key=lambda v: (-counts[v], v))
        near[w] = len(others)
        form[w] = others[0] if others and counts[others[0]] >= ratio * n else None
    out = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, counts[w], near[w], counts.get(form[w])))
    return out


def result(df):
    return {tuple(r[c] for c in COLUMNS) for r in df.collect()}


def word_list(pick, size, letters="abé"):
    return sorted({"".join(pick.choices(letters, k=pick.randint(7, 9))) for _ in range(size)})


def test_pairs_one_letter_apart():
    pick = random.Random(3)
    one, two = word_list(pick, 150), word_list(pick, 200)
    for a, b in ((one, two), (one, one), (two, one[:1]), (one, [])):
        found = [pair for length in range(7, 10) for pair in zip(*(x.tolist() for x in near_pairs(a, b, length)))]
        assert sorted(found) == [(i, j) for i, x in enumerate(a) for j, y in enumerate(b) if one_apart(x, y)]


def test_random_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 50)  # blocks of several parts
    pick = random.Random(5)
    words = word_list(pick, 700)
    texts = [" ".join(pick.choices(words, weights=[1 + 300 * (i % 37 == 0) for i in range(len(words))], k=60)) for _ in range(200)]
    df = spark.createDataFrame([(t,) for t in texts], "text string").repartition(5)
    assert result(spelling_variants(df)) == by_hand(texts)


def test_forms_lead_to_a_root(spark):
    texts = ["Lanterns " * 300, "lantern. " * 30, "Lantrn! lantren, lantren " * 2, "ÉCOLIERS écoliers écoliers ÉCOLIERS", "straße ×straßen ×straßen", None, "", "short short"]
    got = result(spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string")))
    assert got == by_hand(texts)
    assert ("lantern", "lanterns", "lanterns", 30, 1, 300) in got


def test_a_very_long_text_and_other_columns(spark):
    long = "wordlike " * 300_000 + "a" * 2_000_000 + " " + "wordlik " * 5
    df = spark.createDataFrame([(long, 1, "x", None)], "text string, n int, form string, word string")
    assert result(spelling_variants(df)) == {("wordlike", None, "wordlike", 300_000, 1, None), ("wordlik", "wordlike", "wordlike", 5, 1, 300_000)}


def test_no_words(spark):
    empty = spark.createDataFrame([], "text string")
    assert spelling_variants(empty).isEmpty()
    assert spelling_variants(spark.createDataFrame([(None,), ("",)], "text string").withColumn("word", F.lit(1))).isEmpty()
