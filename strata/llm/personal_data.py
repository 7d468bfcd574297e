"""Find personal data in texts: known forms first, then identifiers that stand in the same places.

1. Fixed forms find e-mail addresses, IP addresses, payment cards and phone numbers.
2. Those are the seeds. The words around a seed make its patterns: the two words before it,
   and the word on either side. Other words that look like identifiers get patterns too.
3. Patterns and instances form a graph. A pattern's confidence is the mean score of its
   distinct instances; one that is confident enough gives its score to its unknown instances.
   These support further patterns in the next round, until nothing new is found.
4. All places of the instances found are reported as ``identifier``.

An instance counts once in a pattern, however often it is repeated. Patterns with too few
instances can never be trusted and are left out early. A null or empty text has no data.
Places are in code points, and an end is exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import chunks
from strata.operators.iterate import materialize, release, run_rounds

KINDS = ("email", "ip", "card", "phone")
#: A pattern needs so many known instances, and so high a mean score over all of them.
LEAST_KNOWN, LEAST_CONFIDENCE = 5, 0.8
#: Rounds of scoring, at most. Each one follows patterns one step further from the seeds.
ROUNDS = 20
#: Characters of an identifier, and how far its neighbouring words are looked for.
IDENTIFIER_SIZES, REACH = range(5, 65), 60

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARKED = re.compile(r"[0-9@]\S*")
SPANS = "array<struct<kind: string, start: int, end: int>>"
SLOTS = "array<struct<start: int, end: int, instance: string, known: boolean, patterns: array<string>>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Start at each ``@`` and look to both sides, so that long words cost no more than short ones."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text[start - 1]):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _digits(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def _is_card(text: str) -> bool:
    digits = _digits(text)[::-1]
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])) % 10 == 0


def known_forms(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of everything with a known form, by kind and start."""
    found = [("email", a, b) for a, b in _emails(text)]
    for kind, form, right in (("ip", _IP, lambda t: all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in t.split("."))),
                              ("card", _CARD, _is_card), ("phone", _PHONE, lambda t: 9 <= len(_digits(t)) <= 15)):
        found += [(kind, *m.span()) for m in form.finditer(text) if right(m[0])]
    return found


def _marked_words(text: str) -> Iterator[tuple[int, int]]:
    """Words with a digit or an ``@``, without the punctuation around them."""
    for m in _MARKED.finditer(text):
        start, end = m.span()
        while start and not text[start - 1].isspace():
            start -= 1
        while start < end and not text[start].isalnum():
            start += 1
        while start < end and not text[end - 1].isalnum():
            end -= 1
        if end - start in IDENTIFIER_SIZES:
            yield start, end


def _patterns(text: str, start: int, end: int) -> list[str]:
    before = text[max(0, start - REACH):start].lower().split()[-2:]
    after = text[end:end + REACH].lower().split()[:1]
    return ([" ".join([*before, "_"])] if len(before) == 2 else []) + ([f"{before[-1]} _ {after[0]}"] if before and after else [])


def _slots(text: str, spans: list[tuple[str, int, int]]) -> list[dict]:
    """Seeds and other words like identifiers, with their patterns."""
    places = [(a, b, True) for _, a, b in spans]
    covered = sorted((a, b) for _, a, b in spans)
    at = last = 0
    for start, end in _marked_words(text):
        while at < len(covered) and covered[at][0] < end:
            last = max(last, covered[at][1])
            at += 1
        if last <= start:
            places.append((start, end, False))
    return [{"start": a, "end": b, "instance": text[a:b].lower(), "known": known, "patterns": _patterns(text, a, b)} for a, b, known in places]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        texts = [t or "" for t in chunk.column(1).to_pylist()]
        spans = [known_forms(t) for t in texts]
        rows = [{"spans": [{"kind": k, "start": a, "end": b} for k, a, b in s], "slots": _slots(t, s)} for t, s in zip(texts, spans, strict=True)]
        made = pa.array(rows, pa.struct([("spans", _SPAN_TYPE), ("slots", _SLOT_TYPE)]))
        yield pa.RecordBatch.from_arrays([chunk.column(0), chunk.column(2), *made.flatten()], ["doc_id", "text_key", "spans", "slots"])


_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
_SLOT_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("instance", pa.string()), ("known", pa.bool_()),
                                 ("patterns", pa.list_(pa.string()))]))


def unseen_identifiers(slots: DataFrame) -> DataFrame:
    """``(instance, score)`` of what trusted patterns find in ``slots(instance, known, patterns)``."""
    pairs = materialize(slots.select(F.explode("patterns").alias("pattern"), "instance", "known").groupBy("pattern", "instance")
                        .agg(F.max(F.col("known").cast("double")).alias("score")))
    usual = pairs.groupBy("pattern").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_KNOWN)
    seeds = pairs.where("score = 1").select("instance", F.lit(1.0).alias("seed")).distinct()
    graph = pairs.join(usual.select("pattern"), "pattern", "left_semi").join(seeds, "instance", "left").select(
        "pattern", "instance", F.coalesce("seed", F.lit(0.0)).alias("score"))

    def spread(graph: DataFrame, _round: int) -> DataFrame:
        trusted = graph.groupBy("pattern").agg(F.avg("score").alias("confidence"), F.count_if(F.col("score") > 0).alias("n_known")).where(
            (F.col("n_known") >= LEAST_KNOWN) & (F.col("confidence") >= LEAST_CONFIDENCE))
        found = graph.where("score = 0").join(trusted, "pattern").groupBy("instance").agg(F.max("confidence").alias("new"))
        return graph.join(found, "instance", "left").select("pattern", "instance", F.coalesce("new", "score").alias("score"))

    def n_open(graph: DataFrame) -> int:
        return graph.where("score = 0").count()

    graph, _ = run_rounds(graph, spread, ROUNDS, measure=lambda before, now: n_open(before) - n_open(now), stop=lambda found: found == 0)
    release(slots.sparkSession, pairs)
    return graph.where("score > 0 and score < 1").groupBy("instance").agg(F.max("score").alias("score"))


def personal_data(documents: DataFrame) -> DataFrame:
    """``(doc_id, spans, found)`` for ``documents(doc_id, text)``: data of known forms, and identifiers found by their context."""
    described = materialize(documents.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        _describe, f"doc_id bigint, text_key bigint, spans {SPANS}, slots {SLOTS}"))
    slots = described.select("doc_id", "text_key", F.inline("slots"))
    identifiers = unseen_identifiers(slots)
    span = F.struct(F.lit("identifier").alias("kind"), "start", "end")
    # Rows with the same id and text have the same places, so repeated rows need no key of their own.
    found = materialize(slots.where("not known").join(identifiers, "instance").groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
                        .agg(F.sort_array(F.collect_set(span)).alias("found")))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    return described.join(found, same, "left").select("doc_id", "spans", F.coalesce("found", F.array().cast(SPANS)).alias("found"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("bigint")
