"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns with checks find the base spans, which always count.  Loose patterns
propose further e-mail addresses, card and phone numbers: with other letters or
separators, shorter, or without a leading plus.  Those that pass a check are judged by
boosted trees by their format and context.  The trees learn from base spans rewritten in
the loose formats, and from proposals that fail the check.  An IP address has no other
format."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlake.llm.boosted_trees import BoostedTrees, feature_rows, fit_trees
from ballotlake.llm.columns import unused
from ballotlake.llm.slices import each_text
from ballotlake.session import materialize

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.98
#: Steps in which thresholds are set.
STEPS = 10_000
#: Examples that a task holds at once while it collects them.
EXAMPLES_AT_ONCE = 5_000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOOSE = {
    "email": re.compile(r"(?<!\S)[^\s@]{1,64}+@[^\s@]{1,255}"),
    "card": re.compile(r"(?<![0-9])[0-9](?:[ ./-]{0,2}[0-9]){11,18}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9+])[+(]?[0-9][0-9 ()./-]{6,18}[0-9](?![0-9])"),
}
#: Dates, spans of years, decimals and thousands, which look like phone numbers.
_NUMBER = re.compile(
    r"[0-9]{4}([-/. ])[0-9]{1,2}\1[0-9]{1,2}(?: [0-9]{1,2})?|[0-9]{1,2}([-/. ])[0-9]{1,2}\2[0-9]{4}|(?:19|20)[0-9]{2} ?[-/] ?(?:19|20)[0-9]{2}|[0-9]+\.[0-9]+|[0-9]{1,3}(?:\.[0-9]{3})+")

Span = tuple[int, int]


def _emails(text: str) -> list[Span]:
    """Each is found from its at sign, so that long words cost no more than short ones."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            found.append((start, domain.end()))
            done = domain.end()
        at = text.find("@", max(at + 1, done))
    return found


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def base_spans(text: str) -> dict[str, list[Span]]:
    """The spans of each kind that match its pattern and pass its check."""
    found: dict[str, list[Span]] = {"email": _emails(text), "ip": [], "card": [], "phone": []}
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p) <= 255 for p in (p.lstrip("0") or "0" for p in m[0].split("."))):
            found["ip"].append(m.span())
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found["card"].append(m.span())
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
                found["phone"].append(m.span())
    return found


def _features(text: str, start: int, end: int) -> list[float]:
    """Format of a proposed span, and the characters and word around it."""
    span, before, after = text[start:end], text[max(0, start - 12) : start], text[end : end + 1]
    digits = sum(c.isdigit() for c in span)
    groups = re.findall(r"[0-9]+", span)
    return [
        end - start, digits, digits / (end - start), sum(c.isalpha() for c in span), span.count("."), span.count(" "), span.count("-"), len(groups),
        max(map(len, groups), default=0), max((int(g) for g in groups if len(g) < 5), default=0), span.startswith("+"), "(" in span, len(set(span)),
        before[-1:].isspace() or not before, before[-1:].isalnum(), sum(c.isdigit() for c in before), "=" in before or ":" in before, after.isspace() or not after,
        after.isalnum(),
    ]


def _passes(kind: str, span: str) -> bool:
    """Whether a loosely matching span can be what its kind says."""
    groups = re.findall(r"[0-9]+", span)
    digits = "".join(groups)
    if kind == "email":
        return re.search(r"@[^@]*\w\.[^\W\d_]{2}", span) is not None
    if kind == "card":
        return 13 <= len(digits) <= 19 and digits[0] in "23456" and _luhn(digits)
    return 8 <= len(digits) <= 15 and len(groups) > 1 and not _NUMBER.fullmatch(span)


def _rewritten(kind: str, span: str) -> list[str]:
    """A base span in formats that only the loose patterns match, and an e-mail address also without a domain's dots."""
    groups = re.findall(r"[0-9]+", span)
    if kind == "email":
        name, _, domain = span.partition("@")
        return [f"{name[:-1]}é@{domain}", f"{name}@{domain.replace('.', '')}"]
    if kind == "card":
        digits = "".join(groups)
        short = [next(x for d in "0123456789" if _luhn(x := digits[:n] + d)) for n in (12, 13, 14)]
        return [*short, *(sep.join((x[:4], x[4:10], x[10:])) for x in short for sep in " -"), *(sep.join(re.findall("..?.?.?", digits)) for sep in "./")]
    if len(groups) < 3:
        return []
    area, *rest = groups[1:]
    return [f"({area}) {'-'.join(rest)}", *(sep.join((area, *rest)) for sep in "-. "), " ".join(groups), span[1:]]


def _proposals(text: str, base: dict[str, list[Span]]) -> Iterator[tuple[str, int, int]]:
    """Loosely matching spans that no base span of their kind overlaps."""
    for kind, pattern in _LOOSE.items():
        if kind == "email" and "@" not in text:
            continue
        known = iter(base[kind])
        held = next(known, None)
        for m in pattern.finditer(text):
            start, end = m.span()
            while held and held[1] <= start:
                held = next(known, None)
            if not (held and held[0] < end):
                yield kind, start, end


def _overlapping(others: list[Span]) -> Callable[[int, int], bool]:
    """Whether a span overlaps one of ``others``, found by bisection."""
    others = sorted(others)
    starts, reach = [a for a, _ in others], list(accumulate((b for _, b in others), max))

    def overlaps(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and reach[before - 1] > start

    return overlaps


@dataclass(frozen=True)
class PiiModel:
    """Trees and the least probability to add a span, per kind that has both labels in the texts."""

    trees: dict[str, BoostedTrees]
    thresholds: dict[str, float]

    def more_spans(self, text: str, base: dict[str, list[Span]]) -> dict[str, list[Span]]:
        """Proposed spans that pass their check and that the trees take for personal data.

        One that overlaps a span of another kind is left out."""
        found: dict[str, list[Span]] = {k: [] for k in KINDS}
        open_ = [(k, a, b) for k, a, b in _proposals(text, base) if k in self.trees and _passes(k, text[a:b])]
        for kind in (k for k in _LOOSE if any(k == x for x, _, _ in open_)):
            taken = _overlapping([s for k in KINDS for s in base[k] + found[k]])
            spans = [(a, b) for k, a, b in open_ if k == kind and not taken(a, b)]
            if spans:
                likely = self.trees[kind].predict(np.array([_features(text, a, b) for a, b in spans], dtype=float))
                found[kind] = [s for s, p in zip(spans, likely) if p >= self.thresholds[kind]]
        return found


def _examples(text: str) -> Iterator[tuple[str, list[float], bool]]:
    """(kind, features, whether it is personal data) of what the trees learn from a text."""
    base = base_spans(text)
    for kind in _LOOSE:
        for start, end in base[kind]:
            before, after = text[max(0, start - 12) : start], text[end : end + 1]
            for new in _rewritten(kind, text[start:end]):
                # The trees never judge a number that fails its check, and its format is that of those that pass.
                if kind == "email" or _passes(kind, new):
                    yield kind, _features(before + new + after, len(before), len(before + new)), _passes(kind, new)
    every = _overlapping([s for spans in base.values() for s in spans])
    for kind, start, end in _proposals(text, base):
        if not _passes(kind, text[start:end]) or every(start, end):
            yield kind, _features(text, start, end), False


def _learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The examples of each text, numbered, with the text's hash."""
    names = ["hash", "place", "group", "x", "y"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.float64()), pa.float64()]
    for batch in batches:
        rows = ((h, n, kind, [float(v) for v in x], float(y)) for h, text in zip(batch.column("hash").to_pylist(), each_text(batch.column("text")))
                for n, (kind, x, y) in enumerate(_examples(text)))
        while some := list(islice(rows, EXAMPLES_AT_ONCE)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), types)], names)


def _likely(trees: dict[str, BoostedTrees]):
    """How many examples and counterexamples of each kind get which probability, in steps."""

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, kinds = feature_rows(batch), batch.column("group").to_numpy(zero_copy_only=False)
                step = np.zeros(len(x), int)
                for kind in set(kinds):
                    step[kinds == kind] = np.floor(trees[kind].predict(x[kinds == kind]) * STEPS)
                yield pa.RecordBatch.from_arrays([batch.column("group"), pa.array(step), batch.column("y")], ["group", "step", "y"])

    return likely


def train_pii(docs: DataFrame) -> PiiModel:
    """Train on every text of ``docs``; copies of a text count once.

    The texts' base spans, rewritten in loose formats, are the examples; proposals that fail
    their check or overlap a base span of another kind are the counterexamples.  Half of the
    texts, by their hash, fit the trees.  On the other half, each kind's threshold is set so that at least
    98 % of what is above it are examples."""
    # A text without a digit or an at sign has no examples.
    texts = docs.where(F.col("text").rlike("[0-9@]")).select(F.xxhash64("text").alias("hash"), "text")
    examples = materialize(texts.mapInArrow(_learned, "hash long, place long, `group` string, x array<double>, y double").dropDuplicates(["hash", "place"]))
    fit = F.col("hash") % 2 == 0
    counts = examples.groupBy("group").agg(F.sum(F.when(fit, F.col("y"))), F.sum(F.when(fit, 1 - F.col("y"))), F.sum(F.when(~fit, F.col("y"))))
    known = [kind for kind, *n in counts.collect() if min(x or 0 for x in n) >= 5]
    if not known:
        return PiiModel({}, {})
    examples = examples.where(F.col("group").isin(known))
    trees = fit_trees(examples.where(fit).select("group", "x", "y"))
    judged = examples.where(~fit).select("group", "x", "y").mapInArrow(_likely(trees), "`group` string, step long, y double")
    thresholds, right, found = dict.fromkeys(known, 2.0), dict.fromkeys(known, 0.0), dict.fromkeys(known, 0)
    for kind, step, y, n in judged.groupBy("group", "step").agg(F.sum("y"), F.count("*")).orderBy(F.desc("step")).collect():
        right[kind] += y
        found[kind] += n
        if right[kind] >= PRECISION * found[kind]:
            thresholds[kind] = max(0.5, step / STEPS)
    return PiiModel(trees, thresholds)


def find_personal_data(docs: DataFrame, model: PiiModel) -> DataFrame:
    """``docs`` with ``base`` and ``spans``, in place of columns of those names.

    Both are arrays of (``kind``, ``start``, ``end``) in code points, the end exclusive, ordered by
    kind (e-mail, IP, card, phone) and start.  ``base`` has the strictly matching spans,
    ``spans`` also those that the model adds.  A null or empty text has none.  All rows
    and other columns stay."""
    kind = "array<struct<kind:string,start:int,end:int>>"

    @F.arrow_udf(f"struct<base:{kind},spans:{kind}>")
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for text in each_text(texts):
            base = base_spans(text or "")
            more = model.more_spans(text or "", base)
            listed = [[{"kind": k, "start": a, "end": b} for k in KINDS for a, b in sorted(spans[k])] for spans in (base, {k: base[k] + more[k] for k in KINDS})]
            rows.append({"base": listed[0], "spans": listed[1]})
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array(rows, pa.struct([("base", span), ("spans", span)]))

    spare = unused(docs, "found")
    found = docs.withColumn(spare, find("text"))
    return found.withColumns({c: F.col(f"{spare}.{c}") for c in ("base", "spans")}).drop(spare)


def redact(docs: DataFrame, model: PiiModel) -> DataFrame:
    """``docs`` with each span found replaced by its kind in brackets; overlapping spans are replaced as one, under the first one's kind."""

    @F.arrow_udf("string")
    def cover(texts: pa.Array) -> pa.Array:
        out = []
        for text in each_text(texts):
            parts, done, base = [], 0, base_spans(text or "")
            more = model.more_spans(text or "", base)
            for start, end, kind in sorted((a, b, k) for k in KINDS for a, b in base[k] + more[k]):
                if start >= done:
                    parts += [text[done:start], f"[{kind}]"]
                done = max(done, end)
            out.append(None if text is None else "".join(parts) + text[done:])
        return pa.array(out, pa.string())

    return docs.withColumn("text", cover("text"))
