"""Quality rules: text statistics in Spark expressions, and a decision list learned from labelled rows.

The list is learned by sequential covering. A rule starts without conditions
and grows by the threshold that best separates poor texts from good ones among
the rows that no earlier rule covers. It is then cut back to the length that
does best on rows kept aside. Growing stops when a new rule would not be precise
enough. The result is an ordered Spark conditional expression that people can
read and that runs without Python.

All counting happens in Spark; the planner's process sees only one row per
feature and interval, whatever the size of the input.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import unused
from tessera.session import work_path
from tessera.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["word_length", "symbol_share", "dup_line_share", "repeat_share", "upper_share", "digit_share", "mark_share", "distinct_share", "line_words"]


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value worked out once, even where ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that the text has at least twice."""

    def covered(ordered: Column) -> Column:
        same = lambda x, k: x["window"] == F.get(ordered, k)["window"]
        hit = F.filter(F.transform(ordered, lambda x, k: F.when(same(x, k - 1) | same(x, k + 1), x["at"])), F.isnotnull)
        return F.size(F.array_distinct(F.flatten(F.transform(hit, lambda i: F.array(i, i + 1, i + 2)))))

    def windows(w: Column) -> Column:
        one = lambda i: F.struct(F.concat_ws(" ", F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("window"), i.alias("at"))
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3), one)

    return _let(words, lambda w: F.when(F.size(w) > 3, _let(F.sort_array(windows(w)), covered)).otherwise(0))


def text_statistics(text: Column) -> Column:
    """A struct of counts and shares of one text; all are 0 for a null or empty text."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    kept = lambda pattern: F.char_length(F.regexp_replace(text, pattern, ""))
    full_lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def measured(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            (F.char_length(text) - kept("[#*$%&|<>]+")).cast("long").alias("n_symbols"),
            _let(full_lines, lambda lines: F.struct(F.size(lines).alias("n"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("again"))).alias("lines"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.array_distinct(w)).alias("distinct"),
            kept("[^A-Z]+").alias("upper"),
            kept("[^0-9]+").alias("digits"),
            kept("[^!?.,;:]+").alias("marks"),
        )

    def shares(s: Column) -> Column:
        of = lambda part, whole: F.when(whole > 0, part / whole).otherwise(0.0)
        return F.struct(
            *(s[c].alias(c) for c in ("n_words", "word_chars", "n_symbols")),
            s["lines"]["again"].cast("long").alias("n_dup_lines"),
            s["n_repeat_words"].alias("n_repeat_words"),
            of(s["word_chars"], s["n_words"]).alias("word_length"),
            of(s["n_symbols"], s["word_chars"]).alias("symbol_share"),
            of(s["lines"]["again"], s["lines"]["n"]).alias("dup_line_share"),
            of(s["n_repeat_words"], s["n_words"]).alias("repeat_share"),
            of(s["upper"], s["word_chars"]).alias("upper_share"),
            of(s["digits"], s["word_chars"]).alias("digit_share"),
            of(s["marks"], s["word_chars"]).alias("mark_share"),
            of(s["distinct"], s["n_words"]).alias("distinct_share"),
            of(s["n_words"], s["lines"]["n"]).alias("line_words"),
        )

    return _let(_let(F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1)), measured), shares)


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    """Too short, or more than half of the words are in repeated windows."""
    return (n_words < 50) | (100 * n_repeat_words > 50 * n_words)


@dataclass(frozen=True)
class Condition:
    """``feature <= threshold``, or its opposite when ``above``."""

    feature: str
    above: bool
    threshold: float

    def on(self, values: Column) -> Column:
        value = values[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class DecisionList:
    """Rules in order, each a conjunction of conditions; a row that any of them covers is poor."""

    rules: tuple[tuple[Condition, ...], ...]

    def poor(self, values: Column) -> Column:
        """True for poor rows; ``values`` is a struct that has the features."""
        out = F.when(F.lit(False), F.lit(True))
        for rule in self.rules:
            out = out.when(_all(rule, values), F.lit(True))
        return out.otherwise(F.lit(False))


def _all(rule: tuple[Condition, ...], values: Column) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.on(values)
    return out


def learn_decision_list(
    labelled: DataFrame, features: list[str], max_conditions: int = 3, intervals: int = 50, min_precision: float = 0.95, min_covered: int = 5
) -> DecisionList:
    """Learn rules for the rows whose ``poor`` is true.

    ``labelled`` has ``poor`` (boolean), ``aside`` (boolean: rows used to prune
    and to judge rules, not to grow them) and a struct ``values`` of the
    features. Rows with a null ``poor`` are left out. Without poor rows, or when
    no rule is precise, the list is empty and covers nothing. Rules are added as long
    as a new one is precise and covers enough poor rows. Thresholds lie half
    way between values that occur, so that a rule keeps its distance from both
    sides.
    """
    value = F.col("values")
    rows = labelled.where("poor IS NOT NULL")
    points = [k / intervals for k in range(intervals + 1)]
    first = rows.where("poor").agg(*(F.percentile_approx(value[f], points, 10_000).alias(f) for f in features)).first()
    rest = rows.where("NOT poor").agg(*(F.percentile_approx(value[f], points, 10_000).alias(f) for f in features)).first()
    seen = {f: sorted({*(first[f] or []), *(rest[f] or [])}) for f in features}
    cuts = {f: [(a + b) / 2 for a, b in zip(seen[f], seen[f][1:])] for f in features}
    rules: list[tuple[Condition, ...]] = []
    while True:
        left = rows.where(~DecisionList(tuple(rules)).poor(value))
        rule: tuple[Condition, ...] = ()
        while len(rule) < max_conditions:
            found = _best_condition(left.where(~F.col("aside") & _all(rule, value)), features, cuts, min_covered)
            if found is None:
                break
            rule += (found,)
        rule = _pruned(left, rule, min_precision, min_covered)
        if not rule:
            break
        rules.append(rule)
    return DecisionList(tuple(rules))


def _best_condition(rows: DataFrame, features: list[str], cuts: dict[str, list[float]], min_covered: int) -> Condition | None:
    """The condition with the largest information gain on the poor rows that it keeps."""
    interval = lambda f: F.size(F.filter(F.array(*map(F.lit, cuts[f])), lambda c: c < F.col("values")[f])) if cuts[f] else F.lit(0)
    cells = rows.select("poor", F.posexplode(F.array(*map(interval, features))).alias("feature", "interval"))
    counts = cells.groupBy("feature", "interval").agg(F.count_if("poor").alias("poor"), F.count_if(~F.col("poor")).alias("good")).collect()
    best, chosen = 1e-6, None
    for k, feature in enumerate(features):
        own = {c["interval"]: (c["poor"], c["good"]) for c in counts if c["feature"] == k}
        poor, good = (sum(c[i] for c in own.values()) for i in (0, 1))
        if not poor or not good:
            continue
        p = g = 0
        for at, cut in enumerate(cuts[feature]):
            p, g = p + own.get(at, (0, 0))[0], g + own.get(at, (0, 0))[1]
            for above, a, b in ((False, p, g), (True, poor - p, good - g)):
                gain = a * _log_ratio(a, b, poor, good) if a >= min_covered else 0
                if gain > best:
                    best, chosen = gain, Condition(feature, above, float(cut))
    return chosen


def _log_ratio(a: int, b: int, poor: int, good: int) -> float:
    return log2(a / (a + b)) - log2(poor / (poor + good))


def _pruned(left: DataFrame, rule: tuple[Condition, ...], min_precision: float, min_covered: int) -> tuple[Condition, ...]:
    """The start of ``rule`` that does best on the rows kept aside; empty if it isn't precise there and on the others."""
    if not rule:
        return ()
    value, poor, aside = F.col("values"), F.col("poor"), F.col("aside")
    covers = [_all(rule[:n], value) for n in range(1, len(rule) + 1)]
    sums = [F.struct(*(F.count_if(c & side & label) for side in (aside, ~aside) for label in (poor, ~poor))) for c in covers]
    counts = left.agg(*sums).first()
    worth = lambda c: (c[0] - c[1]) / max(c[0] + c[1], 1)
    n = max(range(len(rule)), key=lambda k: (worth(counts[k]), -k))
    a, b, c, d = counts[n]
    return rule[: n + 1] if a + c >= min_covered and a >= min_precision * max(a + b, 1) and a + c >= min_precision * (a + b + c + d) else ()


def learn_quality_rules(docs: DataFrame, labels: DataFrame) -> DecisionList:
    """Rules from ``docs`` (``doc_id`` and a struct ``values`` of text statistics) and ``labels`` (``doc_id``, ``quality`` 0 or 1)."""
    labels = labels.select(F.col("doc_id"), (F.col("quality") == 0).alias("poor")).where("doc_id IS NOT NULL AND poor IS NOT NULL")
    rows = docs.where(~base_failed(F.col("values")["n_words"], F.col("values")["n_repeat_words"])).join(labels, "doc_id")
    path = work_path(docs.sparkSession, "labelled-statistics")
    rows.select("poor", "values", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0).alias("aside")).write.parquet(path)
    return learn_decision_list(docs.sparkSession.read.parquet(path), FEATURES)


def keep_good_texts(docs: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, that pass the base limits and the rules learned from ``labels``."""
    name = unused(docs, "_values")
    # As the output of a generator the statistics are worked out once, not for every condition on them.
    judged = docs.withColumn(name, text_statistics(F.col(text))).withColumn(name, F.explode(F.array(name)))
    rules, value = learn_quality_rules(judged.select("doc_id", F.col(name).alias("values")), labels), F.col(name)
    return judged.where(~base_failed(value["n_words"], value["n_repeat_words"]) & ~rules.poor(value)).drop(name)


def run_quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Text statistics of every document and whether it is kept, by base limits and by rules learned from the labels."""
    path = work_path(spark, "text-statistics")
    read_table(spark, base, "documents").select("doc_id", text_statistics(F.col("text")).alias("values")).write.parquet(path)
    docs = spark.read.parquet(path)
    rules = learn_quality_rules(docs, read_table(spark, base, "labels"))
    value = F.col("values")
    failed = base_failed(value["n_words"], value["n_repeat_words"])
    return docs.select("doc_id", *(value[c].alias(c) for c in COUNTS), failed.alias("base_failed"), (~failed & ~rules.poor(value)).alias("kept"))
