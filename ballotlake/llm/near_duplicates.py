"""Texts that share most of their word shingles, found by prefixes of MinHash signatures.

Texts with equal shingles are one text.  Each text has a signature in every tree, and texts
that share a prefix of it are compared.  The prefix has the greatest length at which the
trees together find a pair at the threshold with the wanted probability.  Every pair that
shares a prefix is verified on the whole sets of shingles, once: in the first tree that has it.

Where a few texts share a prefix, each pair is a row.  Larger crowds are compared a part
with a part, and only the number of links and the class of each text leave the comparison."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotlake.llm.columns import unused
from ballotlake.llm.perfect_hash import mix
from ballotlake.llm.slices import slices
from ballotlake.session import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.998
TREES, DEPTH = 12, 8
#: How many texts that share a prefix are compared pair by pair; more are a crowd.
FEW = 8
#: Shingles of a part of a crowd, in bytes.
PART_BYTES = 1_000_000
#: Tasks that the texts of one crowd are dealt to its parts in.
CROWD_TASKS = 64
_FACTORS = np.random.default_rng(20).integers(1, 2**32, (TREES * DEPTH, 2), dtype=np.uint64).astype(np.uint32) | np.uint32(1)


def prefix_length(threshold: float = THRESHOLD, recall: float = RECALL) -> int:
    """The longest prefix, of at most ``DEPTH`` values, at which the trees reach the recall; at least one."""
    length = DEPTH
    while length > 1 and 1 - (1 - threshold**length) ** TREES < recall:
        length -= 1
    return length


def shingles(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of each text's runs of five words, in lower case; a shorter text is one shingle.

    Yields (hashes, offsets) for consecutive runs of texts."""
    for at, length in slices(texts):
        split = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(pc.fill_null(texts.slice(at, length), ""))))
        ends = split.offsets.to_numpy()
        ends = ends - ends[0]
        words = split.flatten().dictionary_encode()
        known = np.fromiter(map(xxhash.xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64, len(words.dictionary))
        hashes = np.append(known[words.indices.to_numpy(zero_copy_only=False)], np.zeros(SHINGLE_WORDS - 1, np.uint64))
        count = np.diff(ends)
        short = np.flatnonzero(count < SHINGLE_WORDS)
        inside = np.arange(ends[-1]) + SHINGLE_WORDS <= np.repeat(ends[1:], count)
        inside[ends[:-1][short]] = True
        rolled = np.zeros(ends[-1], np.uint64)
        for i in range(SHINGLE_WORDS):
            rolled = mix(rolled, i) + hashes[i : i + ends[-1]]
        for i in short:
            rolled[ends[i]] = xxhash.xxh3_64_intdigest(hashes[ends[i] : ends[i + 1]].tobytes())
        yield rolled[inside], np.concatenate([[0], np.cumsum(np.maximum(count - SHINGLE_WORDS + 1, 1))])


def _key(distinct: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(distinct.tobytes())


def _signed(prefix: int):
    """Per document a key of its set of shingles, and a hash of its prefix in each tree, of four bytes.

    Prefixes that differ but have one hash only add a pair to verify."""
    factors = _FACTORS.reshape(TREES, DEPTH, 2)[:, :prefix]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for hashes, offsets in shingles(batch["text"]):
                low = hashes.astype(np.uint32)
                prefixes = np.zeros((offsets.size - 1, TREES), np.uint64)
                for tree, values in enumerate(factors):
                    for i, (a, b) in enumerate(values):
                        prefixes[:, tree] = mix(prefixes[:, tree], i) + np.minimum.reduceat(low * a + b, offsets[:-1])
                prefixes = (mix(prefixes, prefix) >> np.uint64(32)).astype(np.uint32)
                keys = [_key(np.unique(hashes[a:b])) for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, len(keys)), pa.array(keys, pa.binary()), pa.array([p.tobytes() for p in prefixes], pa.binary())], ["doc_id", "key", "prefixes"])
                at += len(keys)

    return sign


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for hashes, offsets in shingles(batch["text"]):
            sets = [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(_key, sets), pa.binary()), pa.array([x.nbytes for x in sets], pa.int64()), pa.array([x.tobytes() for x in sets], pa.binary())], ["key", "bytes", "shingles"])


_SHARING = pa.schema([("key", pa.binary()), ("text_id", pa.int64()), ("other_key", pa.binary()), ("other_id", pa.int64()), ("crowd", pa.binary()), ("prefixes", pa.binary())])


def _sharing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of a few texts that share a prefix, or else each text with the ``crowd`` it is in.

    The rows are sorted by tree and prefix; ``prefixes`` has those of the trees up to this
    one.  Pairs that share a prefix in an earlier tree are left out here."""

    def pairs(texts: list[tuple[bytes, int, bytes]]) -> list[tuple]:
        return [(*a[:2], *b[:2], None, None) for a, b in combinations(texts, 2) if all(a[2][i : i + 4] != b[2][i : i + 4] for i in range(0, len(a[2]) - 4, 4))]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, _SHARING.types)], schema=_SHARING)

    before, held, crowded = None, [], False
    for batch in batches:
        rows = []
        for tree, prefixes, key, text in zip(*(batch[c].to_pylist() for c in ("tree", "prefixes", "key", "text_id"))):
            here = bytes([tree]) + prefixes[-4:]
            if here != before:
                rows += pairs(held)
                before, held, crowded = here, [], False
            held.append((key, text, prefixes))
            if crowded or len(held) > FEW:
                rows += [(k, i, None, None, here, p) for k, i, p in held]
                held, crowded = [], True
        yield batch_of(rows)
    yield batch_of(pairs(held))


def _maybe_in(ids: DataFrame) -> Column:
    """True for each ``doc_id`` in ``ids`` and few others: keeps most texts out of the shuffle of an exact join.

    A bitmap of hashed ids, of at most eight megabytes; with over ten million ids it lets more pass."""
    cells = 1 << min(20, max(0, (ids.count() // 8).bit_length()))

    def bits(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix(keys.view(np.uint64), 7)
        return (hashes >> np.uint64(6)) % np.uint64(cells), np.uint64(1) << (hashes & np.uint64(63))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, bit = bits(batch["doc_id"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(cell.view(np.int64)), pa.array(bit.view(np.int64))], ["cell", "bit"])

    held = ids.mapInArrow(parts, "cell long, bit long").groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(cells, np.uint64)
    bitmap[held["cell"].to_numpy()] = held["bits"].to_numpy().view(np.uint64)

    @F.arrow_udf("boolean")
    def maybe(keys: pa.Array) -> pa.Array:
        cell, bit = bits(keys.to_numpy(zero_copy_only=False))
        return pa.array((bitmap[cell] & bit) != 0)

    return maybe("doc_id")


def connected(links: DataFrame) -> DataFrame:
    """(member, class_id) for each member of ``links`` (``a``, ``b``): the smallest id it is connected to.

    Each round replaces links by links to smaller ids, until every member has one to the
    smallest of its class.  No round gathers a class in one place."""

    def least(pairs: DataFrame) -> DataFrame:
        return pairs.join(pairs.groupBy("u").agg(F.min("v").alias("m")), "u")

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    pairs = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = least(both).where("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct()
        small = least(large)
        pairs = materialize(small.select("u", F.col("m").alias("v")).unionByName(small.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v")).distinct())
        after = state(pairs)
        if after == before:
            break
        before = after
    members = pairs.select(F.col("u").alias("member"), F.col("v").alias("class_id"))
    return members.unionByName(members.select(F.col("class_id").alias("member"), "class_id").distinct())


def _compare(threshold: float):
    """Per text of two parts of a crowd, or of one: its links to the other part, or inside the one, and a text of its class."""

    def links(first: pa.Array, second: pa.Array, blocks: pa.Array) -> pa.Array:
        out = []
        for one, two, block in zip(first.to_pylist(), second.to_pylist(), blocks):
            part, keys, ids, prefixes, sets = block.values.flatten()
            part, keys = part.to_numpy(), keys.to_pylist()
            # Rows that share their id and text come once.
            order = sorted({k: i for i, k in enumerate(keys)}.values(), key=lambda i: part[i] != one)
            ids = ids.to_numpy()[order]
            earlier = np.array([np.frombuffer(prefixes[i].as_buffer(), np.uint32)[:-1] for i in order])
            sets = [np.frombuffer(sets[i].as_buffer(), np.uint64) for i in order]
            sizes = np.array([x.size for x in sets])
            known, codes = np.unique(np.concatenate(sets), return_inverse=True)
            codes = np.split(codes, np.cumsum(sizes)[:-1])
            inside, left = np.zeros(known.size, np.int64), int((part[order] == one).sum())
            count, label = np.zeros(len(order), np.int64), np.arange(len(order))
            for i in range(left):
                start = i + 1 if one == two else left
                open_ = start + np.flatnonzero(~(earlier[start:] == earlier[i]).any(axis=1))
                if not open_.size:
                    continue
                inside[codes[i]] = 1
                both = np.add.reduceat(inside[np.concatenate([codes[j] for j in open_])], np.cumsum(sizes[open_]) - sizes[open_])
                inside[codes[i]] = 0
                linked = open_[both / (sizes[open_] + sizes[i] - both) >= threshold]
                count[i] += linked.size
                count[linked] += 1
                if (label[linked] != label[i]).any():
                    label[np.isin(label, label[[i, *linked]])] = label[i]
            out.append([{"key": keys[order[i]], "text_id": ids[i], "other_id": ids[label[i]], "n": count[i]} for i in np.flatnonzero(count)])
        return pa.array(out, pa.list_(pa.struct([("key", pa.binary()), ("text_id", pa.int64()), ("other_id", pa.int64()), ("n", pa.int64())])))

    return F.arrow_udf(links, "array<struct<key:binary,text_id:long,other_id:long,n:long>>")


def _links_in_crowds(crowds: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """(``key``, ``text_id``, ``other_id``, ``n``): links of texts to others of their ``crowd``, counted, and a text of the same class.

    A crowd is dealt into parts of about a megabyte of shingles, and each part is compared
    with itself and each other one.  A text has a row for each comparison that finds links."""
    parts = crowds.join(sets.select("key", "bytes"), "key").groupBy("crowd").agg(F.ceil(F.sum("bytes") / PART_BYTES).alias("parts"))
    spread = parts.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(CROWD_TASKS - 1))))
    dealt = crowds.withColumn("salt", F.pmod(F.hash("key"), F.lit(CROWD_TASKS))).join(spread, ["crowd", "salt"]).drop("salt").withColumn("part", F.pmod(F.xxhash64("key"), "parts")).withColumn("with", F.explode(F.expr("sequence(0, parts - 1)")))
    blocks = dealt.join(sets, "key").groupBy("crowd", F.least("part", "with").alias("first"), F.greatest("part", "with").alias("second")).agg(
        F.collect_list(F.struct("part", "key", "text_id", "prefixes", "shingles")).alias("texts"))
    return blocks.select(F.explode(_compare(threshold)("first", "second", "texts")).alias("link")).select("link.*")


def similar_documents(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """Per document of ``docs`` (``doc_id``, ``text``) its class of similar texts.

    Returns ``doc_id``, ``class_id``: the smallest ``doc_id`` of the class, ``text_id``: the smallest one
    with the same shingles, and ``n_links``: the verified links of its text to different texts.  Two
    texts are linked if the Jaccard similarity of their five-word shingles is at least ``threshold``.
    A pair at the threshold is found with the probability ``recall``, a more similar one more surely.

    Null texts and texts without words are equal to each other.  Rows without a ``doc_id``
    are left out; rows that share one are each compared and return one row each.  An
    empty table gives an empty one."""
    known = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    signed = materialize(known.mapInArrow(_signed(prefix_length(threshold, recall)), "doc_id long, key binary, prefixes binary"))
    texts = signed.groupBy("key").agg(F.min("doc_id").alias("text_id"), F.min("prefixes").alias("prefixes"))
    branches = texts.select("key", "text_id", "prefixes", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")).withColumn(
        "prefixes", F.expr("substring(prefixes, 1, 4 * tree + 4)"))
    last = F.expr("substring(prefixes, 4 * tree + 1, 4)")
    found = materialize(
        branches.repartition("tree", last).sortWithinPartitions("tree", last)
        .mapInArrow(_sharing, "key binary, text_id long, other_key binary, other_id long, crowd binary, prefixes binary"))

    wanted = materialize(found.select(F.explode(F.array("text_id", "other_id")).alias("doc_id")).where("doc_id IS NOT NULL").distinct())
    sets = materialize(known.where(_maybe_in(wanted)).join(wanted, "doc_id", "left_semi").mapInArrow(_sets, "key binary, bytes long, shingles binary"))

    @F.arrow_udf("double")
    def jaccard(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = np.intersect1d(x, y, assume_unique=True).size
            out.append(both / (x.size + y.size - both))
        return pa.array(out, pa.float64())

    pairs = found.where("crowd IS NULL").drop("crowd", "prefixes").join(sets.select("key", F.col("shingles").alias("left")), "key").join(
        sets.select(F.col("key").alias("other_key"), F.col("shingles").alias("right")), "other_key")
    linked = pairs.where(jaccard("left", "right") >= threshold).select("key", "text_id", "other_key", "other_id").distinct()
    ends = F.array(F.struct("key", "text_id", "other_id"), F.struct(F.col("other_key").alias("key"), F.col("other_id").alias("text_id"), F.col("text_id").alias("other_id")))
    links = materialize(
        linked.select(F.explode(ends).alias("end")).select("end.*", F.lit(1).cast("long").alias("n"))
        .unionByName(_links_in_crowds(found.where("crowd IS NOT NULL").select("crowd", "key", "text_id", "prefixes"), sets, threshold)))
    classes = connected(links.select(F.col("text_id").alias("a"), F.col("other_id").alias("b")))
    counts = links.groupBy("key").agg(F.sum("n").alias("n_links"))
    classed = texts.select("key", "text_id").join(classes, F.col("text_id") == F.col("member"), "left").join(counts, "key", "left")
    return signed.select("doc_id", "key").join(classed, "key").select(
        "doc_id", F.coalesce("class_id", "text_id").alias("class_id"), "text_id", F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_per_class(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with the smallest ``doc_id`` of each class of similar texts only.

    Rows without a ``doc_id`` stay, as do all rows that share the one kept."""
    gone = unused(docs, "gone")
    later = similar_documents(docs, threshold).where("doc_id > class_id").select(F.col("doc_id").alias(gone))
    return docs.join(later, docs["doc_id"] == F.col(gone), "left_anti")
