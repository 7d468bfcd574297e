"""Text statistics, and learned decision lists that judge documents by them.

A decision list is an ordered list of rules such as ``dup_line_share >= 0.3 and
n_words <= 120``. Sequential covering learns it from labelled documents: grow a
conjunction literal by literal on one half of the sample, prune it on the other
half, keep it if it is precise enough there, set aside what it covers and start
again. Each step reads one table of counts per statistic and bin. The result is a
Spark conditional expression; nothing but SQL functions touches a text.

A null text has no words. Statistics of any text are defined, a share of nothing is 0.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.iterate import materialize

SYMBOLS = "#*$%&|<>"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and use it any number of times in one expression."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of three that occurs more than once.

    Windows are sorted by hash, so equal ones are neighbours; each repeated window
    then counts the words up to the next repeated one, three at most. Most texts
    repeat none and skip the sorting.
    """
    def positions(ordered: Column) -> Column:
        def twin(x: Column, k: Column) -> Column:
            return (F.get(ordered, k - 1).h == x.h) | (F.get(ordered, k + 1).h == x.h)
        return F.transform(F.filter(ordered, lambda x, k: F.coalesce(twin(x, k), F.lit(False))), lambda x: x.k)

    def covered(at: Column) -> Column:
        spans = F.transform(at, lambda k, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - k, F.lit(3))))
        return F.aggregate(spans, F.lit(0), lambda total, n: total + n)

    def repeated(hashes: Column) -> Column:
        windows = F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("k")))
        found = bind(F.sort_array(windows), lambda ordered: bind(F.sort_array(positions(ordered)), covered))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(found)

    starts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return bind(F.transform(starts, lambda word, k: F.xxhash64(word, F.get(words, k + 1), F.get(words, k + 2))), repeated)


def text_statistics(text: Column) -> Column:
    """A struct of counts over the whole text. Words are runs of anything but ASCII white space."""
    def counts(text: Column) -> Column:
        words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        of_words = bind(words, lambda words: F.struct(
            F.size(words).alias("n"), F.array_join(words, "").alias("solid"), _repeated_words(words).alias("again")))
        of_lines = bind(lines, lambda lines: F.struct(
            F.size(lines).alias("n"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("again")))
        return bind(F.struct(of_words.alias("words"), of_lines.alias("lines")), lambda x: F.struct(
            x.words.n.cast("bigint").alias("n_words"), F.length(x.words.solid).cast("bigint").alias("word_chars"),
            (F.length(x.words.solid) - F.length(F.translate(x.words.solid, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
            x.lines.n.cast("bigint").alias("n_lines"), x.lines.again.cast("bigint").alias("n_dup_lines"),
            x.words.again.cast("bigint").alias("n_repeat_words")))

    return bind(F.coalesce(text, F.lit("")), counts)


def features(statistics: Column) -> dict[str, Column]:
    """What rules may test: sizes and shares that mean the same for short and long texts."""
    def share(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))

    s = statistics
    return {"n_words": s.n_words.cast("double"), "mean_word_length": share(s.word_chars, s.n_words),
            "symbol_share": share(s.n_symbols, s.word_chars), "dup_line_share": share(s.n_dup_lines, s.n_lines),
            "repeat_share": share(s.n_repeat_words, s.n_words)}


def base_fails(s: Column, least_words: int = 50, most_repeated: float = 0.5) -> Column:
    """Whether the base rule rejects a text: it is short, or mostly repeats itself."""
    return (s.n_words < least_words) | (s.n_repeat_words > most_repeated * s.n_words)


@dataclass(frozen=True)
class Literal:
    feature: str
    at_least: bool
    threshold: float

    def holds(self, values: dict[str, Column]) -> Column:
        value = values[self.feature]
        return value >= self.threshold if self.at_least else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold:.4g}"


Rule = tuple[Literal, ...]


def rule_holds(rule: Rule, values: dict[str, Column]) -> Column:
    return reduce(lambda a, b: a & b, (literal.holds(values) for literal in rule))


def accepts(rules: Sequence[Rule], values: dict[str, Column]) -> Column:
    """The decision list as one ordered conditional: the first rule that holds rejects, the rest is accepted."""
    verdict = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        verdict = verdict.when(rule_holds(rule, values), F.lit(False))
    return verdict.otherwise(F.lit(True))


def labelled_sample(documents: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Features of at most ``most`` labelled documents, taken by hash of their id, that the base rule passes.

    ``bad`` is 1 where ``quality`` is 0. Null labels are left out; of several labels
    of a document the lowest counts. Every other document is held back for pruning.
    Only the labels are sent around, which ``most`` bounds; texts stay where they are read.
    """
    chosen = (labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = rows.select("doc_id", "quality", text_statistics(F.col("text")).alias("statistics"))
    growing = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)) == 0
    stored = materialize(rows.select((F.col("quality") == 0).cast("int").alias("bad"), growing.alias("growing"), "statistics"))
    return stored.where(~base_fails(F.col("statistics"))).select(
        "bad", "growing", *(value.alias(name) for name, value in features(F.col("statistics")).items()))


def _thresholds(sample: DataFrame, names: list[str], steps: int = 24) -> dict[str, list[float]]:
    """Candidate thresholds: halfway between the quantiles of each feature among good and among bad documents."""
    points = [k / steps for k in range(steps + 1)]
    row = sample.agg(*(F.percentile_approx(F.when(F.col("bad") == bad, F.col(n)), points).alias(f"{n}_{bad}")
                       for n in names for bad in (0, 1))).first()
    seen = {n: sorted({*(row[f"{n}_0"] or []), *(row[f"{n}_1"] or [])}) for n in names}
    return {n: [(a + b) / 2 for a, b in zip(v, v[1:], strict=False)] for n, v in seen.items()}


def _best_literal(rows: DataFrame, thresholds: dict[str, list[float]]) -> Literal | None:
    """The literal with the largest FOIL gain, from one table of counts per feature and bin."""
    def binned(name: str) -> Column:
        below = F.filter(F.lit(thresholds[name]), lambda t: t <= F.col(name))
        return F.struct(F.lit(name).alias("feature"), F.size(below).alias("bin"))

    names = [n for n in thresholds if thresholds[n]]
    if not names:
        return None
    bins = [binned(name) for name in names]
    counts = {(r.feature, r.bin): (r.bad, r.n - r.bad) for r in rows.select("bad", F.inline(F.array(*bins))).groupBy("feature", "bin")
              .agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect()}
    best, gain = None, 0.0
    for name in names:
        cells = [counts.get((name, k), (0, 0)) for k in range(len(thresholds[name]) + 1)]
        bad, good = (sum(c[k] for c in cells) for k in (0, 1))
        if not bad or not good:
            return None
        for k, threshold in enumerate(thresholds[name], 1):
            above = [sum(c[j] for c in cells[k:]) for j in (0, 1)]
            for at_least, (p, n) in ((True, above), (False, (bad - above[0], good - above[1]))):
                now = p * (math.log2(p / (p + n)) - math.log2(bad / (bad + good))) if p else 0.0
                if now > gain + 1e-9:
                    best, gain = Literal(name, at_least, threshold), now
    return best


def learn_rules(sample: DataFrame, precision: float = 0.96, least: int = 3, most_rules: int = 8, most_literals: int = 3) -> list[Rule]:
    """Learn rules that reject bad documents, most telling first.

    A rule must be right about ``precision`` of the held-back documents it covers, and
    cover at least ``least`` bad ones. Without labels, or with one kind only, there are no rules.
    """
    names = [c for c in sample.columns if c not in ("bad", "growing")]
    values = {n: F.col(n) for n in names}
    thresholds, rules, tried = _thresholds(sample, names), [], []
    while len(tried) < most_rules:
        left = sample.where(accepts(tried, values))
        rule: Rule = ()
        while len(rule) < most_literals:
            covered = left.where("growing")
            literal = _best_literal(covered.where(rule_holds(rule, values)) if rule else covered, thresholds)
            if literal is None:
                break
            rule += (literal,)
        if not rule:
            break
        held = left.where("not growing")
        kept = held.agg(*(F.struct(F.coalesce(F.sum(F.when(rule_holds(rule[:k], values), F.col("bad"))), F.lit(0)).alias("bad"),
                                   F.count(F.when(rule_holds(rule[:k], values), 1)).alias("n")) for k in range(1, len(rule) + 1))).first()
        worth = [(2 * c.bad / c.n - 1 if c.n else -1.0, c.bad, k) for k, c in enumerate(kept, 1)]
        # The shortest of the most precise prefixes: literals that don't help on held-back documents go.
        value, bad, length = max(worth, key=lambda w: (round(w[0], 3), w[1], -w[2]))
        tried.append(rule[:length])
        if bad >= least and (value + 1) / 2 >= precision:
            rules.append(rule[:length])
    return rules


def judged(documents: DataFrame, rules: Sequence[Rule]) -> Column:
    """A struct of ``statistics``, ``base_failed`` and ``kept`` for ``documents.text``.

    The learned rules judge what the base rule passes. The struct is one expression,
    so a filter on it reads each text once.
    """
    def verdict(s: Column) -> Column:
        failed = base_fails(s)
        return F.struct(s.alias("statistics"), failed.alias("base_failed"),
                        F.when(failed, F.lit(False)).otherwise(accepts(rules, features(s))).alias("kept"))

    return bind(text_statistics(documents["text"]), verdict)
