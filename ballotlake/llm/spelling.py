"""Spelling variants: words that differ by one letter, and the frequent word that a rare one stands for.

Words are compared through a bit-sliced index: for each position and letter, a bit per
word that has the letter there.  All words of a block are looked up at once, letter by letter.
One set of bits follows the words that agree so far, one those that differ in one letter,
and one, whose positions are shifted, those that hold one letter more.

One changed letter leaves the first or the second half of a word as it is, so only words
that share a half are compared."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlake.llm.blocks import blocks, dealt
from ballotlake.llm.slices import each_text
from ballotlake.session import materialize

LETTERS = "A-Za-zÀ-ÿ"
#: Words that are compared with each other in one block, at most; small groups are put together.
BLOCK_WORDS = 4096
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 300_000


def count_words(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(``word``, ``n``): runs of letters in the texts of ``docs``, A to Z in lower case, and how often they occur."""
    pieces, words = re.compile(rf"(?s).{{1,1000000}}[{LETTERS}]*"), re.compile(rf"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in each_text(batch["text"]):
                for piece in pieces.finditer(text or ""):
                    seen.update(words.findall(piece[0].encode().lower().decode()))
                if len(seen) > COUNTED_WORDS:
                    yield rows()
                    seen.clear()
        yield rows()

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _letters(words: list[str], width: int) -> np.ndarray:
    return np.array(words, dtype=f"<U{width}").view(np.uint32).reshape(len(words), width)


def _one_letter_apart(short: list[str], others: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) with ``short[i]`` one letter from ``others[j]``.

    The words of ``short`` have one length, those of ``others`` that or one letter more."""
    length = len(short[0])
    asked, index = _letters(short, length), _letters(others, length + 1)
    width = -(-len(others) // 64) * 8

    def sliced(flags: np.ndarray) -> np.ndarray:
        packed = np.zeros((*flags.shape[:-1], width), np.uint8)
        packed[..., : -(-len(others) // 8)] = np.packbits(flags, axis=-1)
        return packed.view(np.uint64)

    def having(position: int, letters: np.ndarray) -> np.ndarray:
        """Per asked word the bits of the others with its letter at the position."""
        known, each = np.unique(letters, return_inverse=True)
        return sliced(index[:, position] == known[:, None])[each]

    equal = sliced(np.ones((len(short), len(others)), bool))
    replaced, longer = np.zeros_like(equal), np.zeros_like(equal)
    for position in range(length):
        letters = asked[:, position]
        here = having(position, letters)
        longer = (longer | equal) & having(position + 1, letters)
        replaced = (replaced & here) | (equal & ~here)
        equal &= here
        if not (equal.any() or replaced.any() or longer.any()):
            return np.empty(0, np.int64), np.empty(0, np.int64)
    more = sliced(index[:, length] != 0)
    near = (replaced & ~more) | ((longer | equal) & more)
    row, cell = np.nonzero(near)
    bits = np.unpackbits(near[row, cell][:, None].view(np.uint8), axis=1)
    hit, bit = np.nonzero(bits)
    return row[hit], cell[hit] * 64 + bit


def near_pairs(one: list[str], two: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """All (i, j) with ``one[i]`` and ``two[j]`` one inserted, deleted or replaced letter apart, the shorter of them ``length`` letters long."""
    same, more = [[[i for i, w in enumerate(words) if len(w) == n] for words in (one, two)] for n in (length, length + 1)]
    found = [(np.empty(0, np.int64),) * 2]
    if same[0] and (others := same[1] + more[1]):
        i, j = _one_letter_apart([one[k] for k in same[0]], [two[k] for k in others])
        found.append((np.array(same[0])[i], np.array(others)[j]))
    if same[1] and more[0]:
        j, i = _one_letter_apart([two[k] for k in same[1]], [one[k] for k in more[0]])
        found.append((np.array(more[0])[i], np.array(same[1])[j]))
    return tuple(map(np.concatenate, zip(*found)))


def _nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word of a block with near words there: their number, and the one of the largest ``n``."""
    for block in blocks(batches):
        if block.num_rows < 2:
            continue
        words, part = block["word"].to_pylist(), block["part"].to_numpy()
        first, second, length = (block[c][0].as_py() for c in ("first", "second", "length"))
        left, right = np.flatnonzero(part == first), np.flatnonzero(part == second)
        i, j = near_pairs([words[k] for k in left], [words[k] for k in right], length)
        i, j = left[i], right[j]
        if first != second:
            i, j = np.concatenate([i, j]), np.concatenate([j, i])
        half = block["half"].combine_chunks().dictionary_encode()
        code, ends = half.indices.to_numpy(), np.array([h[0] == ">" for h in half.dictionary.to_pylist()])
        # Words with an equal first half meet by that one alone.
        meet = [x for x, (a, b) in enumerate(zip(i, j)) if code[a] == code[b] and not (ends[code[a]] and words[a][: length // 2] == words[b][: length // 2])]
        if not meet:
            continue
        i, j, n = i[meet], j[meet], block["n"].to_numpy()
        rank = np.argsort(sorted(range(len(words)), key=lambda k: (-n[k], words[k])))
        by_word = np.lexsort((rank[j], i))
        i, j = i[by_word], j[by_word]
        word, at, count = np.unique(i, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array([words[k] for k in word]), pa.array(count.astype(np.int64)), pa.array(-n[j[at]]), pa.array([words[k] for k in j[at]])],
            ["word", "n_near", "minus_n", "near"])


def near_words(words: DataFrame, min_length: int = 7) -> DataFrame:
    """Per word of ``words`` (``word``, ``n``) that has near ones: ``n_near``, and ``form`` with ``form_n``, the near word of largest ``n``.

    Of equally frequent near words the first in code-point order counts.  No word of ``words`` is
    shorter than ``min_length``, and none is there twice."""
    size = F.char_length("word")
    half = F.expr("length div 2")
    halves = F.array(F.concat(F.lit("<"), F.left("word", half)), F.concat(F.lit(">"), F.right("word", half)))
    rows = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("length")).where(F.col("length") >= min_length).select(
        "word", "n", "length", F.explode(halves).alias("half"))
    together = max(1, words.count() // BLOCK_WORDS)
    grouped = rows.withColumn("group", F.col("length") * together + F.pmod(F.xxhash64("half"), F.lit(together)))
    found = dealt(grouped, "word", BLOCK_WORDS).mapInArrow(_nearest, "word string, n_near long, minus_n long, near string")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("minus_n", "near")).alias("best"))
    return best.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.minus_n")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(``word``, ``root``): the last word that the steps from ``word`` to ``form`` lead to.  Each round doubles the steps taken."""
    steps = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = materialize(steps.join(onward, "root", "left"))
        steps = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next IS NOT NULL").isEmpty():
            return steps


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Per distinct word in the texts of ``docs`` the frequent spelling that it seems to be a slip of.

    Returns ``word``, its occurrences ``n``, the number ``n_near`` of words one letter apart, and
    ``form``: the most frequent of these, if it occurs at least ``ratio`` times as often, with
    ``form_n``; else both are null.  ``root`` is where the forms lead: the form's form, and so on, or the word itself.

    Words are runs of at least ``min_length`` Latin letters that occur ``min_count`` times or more; A to Z count in
    lower case, and accents make a difference.  Null and empty texts hold no words, repeated rows count again, and a table
    without words gives no rows.  Other columns of ``docs`` play no part."""
    words = materialize(count_words(docs, min_length, min_count))
    near = materialize(words.join(near_words(words, min_length), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        *(F.when(F.col("form_n") >= ratio * F.col("n"), F.col(c)).alias(c) for c in ("form", "form_n"))))
    roots = _roots(near.where("form IS NOT NULL"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
