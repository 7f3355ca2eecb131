"""Removal of benchmark texts from a corpus, in Spark expressions only.

The n-grams of the benchmark make a broadcast table, and a bitmap of their hashes.
The windows of each document are looked up in the bitmap while its words are at
hand; only the few that may occur leave the row, and are verified word by word
against the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotlake.llm.columns import unused

WINDOW = 13
#: Beyond so many distinct windows, a gigabyte or so, the table is joined by a shuffle.
BROADCAST_WINDOWS = 5_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORDS_AND_GAPS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+|[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of digits, ASCII letters in lower case, and any other characters beyond ASCII."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.filter(F.split(F.coalesce(lower, F.lit("")), _BETWEEN_WORDS), lambda w: w != "")


def _starts(words: Column, length: int) -> Column:
    """Where windows of so many words start."""
    return F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length)).otherwise(F.array().cast("array<int>"))


def _window(words: Column, start: Column, length: int) -> Column:
    return F.slice(words, start + 1, F.lit(length))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(words, items): each distinct window of the benchmark and the items that hold it.

    An item of fewer words, but not none, is one window."""
    items = benchmark.select("item_id", words(F.col("text")).alias("all")).where(F.size("all") > 0)
    last = F.greatest(F.size("all") - window, F.lit(0))
    return (
        items.select("item_id", "all", F.explode(F.sequence(F.lit(0), last)).alias("start"))
        .groupBy(F.slice("all", F.col("start") + 1, F.lit(window)).alias("words"))
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    )


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, min_share: float = 0.05) -> DataFrame:
    """Per document of ``docs`` (``doc_id``, ``text``) what it shares with ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``spans`` (start and length in words of each window found),
    ``n_hit`` (words inside any of them), ``items`` (those that hold them, sorted as strings) and
    ``contaminated``: words are hit, and at least ``min_share`` of all.

    Null and empty texts have no words; items without words are ignored.  Rows that
    share a ``doc_id``, or have none, are reported as one document with the most words
    and all spans of them.  An empty benchmark contaminates nothing."""
    table = benchmark_windows(benchmark, window).persist()
    # One row per window length, at most ``window``.
    sizes = {r["length"]: r["count"] for r in table.groupBy(F.size("words").alias("length")).count().collect()}
    n = sum(sizes.values())
    cells = min(2**20, max(16, 1 << (n // 4).bit_length()))
    cell, bit = F.pmod(F.shiftright(F.col("hash"), 6), F.lit(cells)).cast("int"), F.col("hash").bitwiseAND(F.lit(63)).cast("int")
    # The bitmap has a bounded number of cells.
    set_bits = table.select(F.xxhash64("words").alias("hash")).groupBy(cell.alias("cell")).agg(F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 as int))")).alias("bits"))
    bitmap = [0] * cells
    for r in set_bits.collect():
        bitmap[r["cell"]] = r["bits"]
    table.unpersist()
    bits = F.split(F.lit(",".join(map(str, bitmap))), ",").cast("array<bigint>")  # a constant, folded into the plan

    scanned = docs.select("doc_id", words(F.col("text")).alias("all"))

    def hashed(length: int) -> Column:
        return F.transform(_starts(F.col("all"), length), lambda i: F.xxhash64(_window(F.col("all"), i, length)))

    scanned = scanned.withColumns({f"hashes_{length}": hashed(length) for length in sizes})

    def found(length: int) -> Column:
        hashes = F.col(f"hashes_{length}")

        def listed(i: Column) -> Column:
            held = F.get(bits, F.pmod(F.shiftright(F.get(hashes, i), 6), F.lit(cells)).cast("int"))
            return F.getbit(held, F.get(hashes, i).bitwiseAND(F.lit(63)).cast("int")) == 1

        return F.transform(F.filter(_starts(F.col("all"), length), listed), lambda i: F.struct(i.alias("start"), _window(F.col("all"), i, length).alias("words")))

    empty = F.array().cast("array<struct<start:int,words:array<string>>>")
    candidates = F.concat(empty, *(found(length) for length in sizes))
    each = scanned.select("doc_id", F.size("all").alias("n_words"), F.explode_outer(candidates).alias("at"))
    table = benchmark_windows(benchmark, window).withColumnRenamed("words", "listed")
    verified = each.join(F.broadcast(table) if n <= BROADCAST_WINDOWS else table, F.col("at.words") == F.col("listed"), "left")
    span = F.when(F.col("listed").isNotNull(), F.struct(F.col("at.start").alias("start"), F.size("listed").alias("length")))
    report = verified.groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"), F.sort_array(F.collect_set(span)).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))

    def add(acc: Column, s: Column) -> Column:
        end = s["start"] + s["length"]
        return F.struct((acc["n"] + F.greatest(end - F.greatest(acc["end"], s["start"]), F.lit(0))).alias("n"), F.greatest(acc["end"], end).alias("end"))

    n_hit = F.aggregate("spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), add, lambda acc: acc["n"]).cast("long")
    report = report.withColumn("n_hit", n_hit)
    return report.select(
        "doc_id", "n_words", "spans", "n_hit", "items",
        ((F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(min_share).cast("decimal(10,6)") * F.col("n_words"))).alias("contaminated"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, min_share: float = 0.05) -> DataFrame:
    """``docs`` without the contaminated documents; rows without a ``doc_id`` stay."""
    hit = unused(docs, "hit")
    report = contamination(docs, benchmark, window, min_share).where("contaminated").select(F.col("doc_id").alias(hit))
    return docs.join(report, docs["doc_id"] == F.col(hit), "left_anti")


def remove_contaminated_spans(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the words of ``benchmark`` windows and what follows each up to the next word.

    Each text is judged on its own, so rows may share a ``doc_id`` or have none.  Null texts stay null."""
    hit, spans = unused(docs, "hit"), unused(docs, "spans")
    digest = F.sha2("text", 256)
    texts = docs.select(digest.alias("doc_id"), "text")
    report = contamination(texts, benchmark, window).where("n_hit > 0").select(F.col("doc_id").alias(hit), F.col("spans").alias(spans))
    parts = F.regexp_extract_all("text", F.lit(_WORDS_AND_GAPS), F.lit(0))
    gap_first = F.col("text").rlike("^" + _WORDS_AND_GAPS.split("|")[1]).cast("int")

    def stays(part: Column, i: Column) -> Column:
        word = F.floor((i - gap_first) / 2)
        return ~F.exists(spans, lambda s: (word >= s["start"]) & (word < s["start"] + s["length"]))

    text = F.when(F.col(spans).isNull(), F.col("text")).otherwise(F.array_join(F.filter(parts, stays), ""))
    return docs.join(report, digest == F.col(hit), "left").withColumn("text", text).drop(hit, spans)
