"""Secret scans with a ledger, so that no text is searched twice for the same thing.

Every version of every text is addressed by the SHA-256 of its content. The
ledger says which contents were searched under which rule versions, and what was
found. A scan looks up what is missing there, searches only that, adds it, and
joins the findings back to all paths that hold the content.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import unused
from tessera.operators.keyfilters import filter_of, split
from tessera.session import work_path
from tessera.sources.tables import read_table


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has ``least`` characters; each contains one of ``hints`` in some case."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    hints: tuple[str, ...] = ()

    @property
    def version(self) -> str:
        return f"{self.kind}@{hashlib.sha256(repr(self[1:4]).encode()).hexdigest()[:12]}"


#: Rules in the order in which kinds are listed when spans start together.
RULES = (
    Rule("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12, ("password", "passwd", "secret", "token", "apikey", "api_key")),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18, ("akia",)),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----", 0, 1, ("private key-----",)),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+", 0, 1, ("eyj",)),
    Rule("prefixed_token", r"(?:gh[opsru]_|github_pat_|xox[abprs]-|sk_live_)[A-Za-z0-9_-]{16,}", 0, 1, ("gho_", "ghp_", "ghs_", "ghr_", "ghu_", "github_pat_", "xox", "sk_live_")),
)

FOUND = "array<struct<start:int,rank:int,kind:string,end:int>>"


def find_spans(text: str, rules: list[tuple[int, Rule, re.Pattern]]) -> list[tuple[int, int, str, int]]:
    """``(start, rank of the rule, kind, end)`` of everything that the rules find, in order; code points, end exclusive."""
    low, out = text.lower(), []
    for rank, rule, pattern in rules:
        if not rule.hints or any(h in low for h in rule.hints):
            out += [(m.start(), rank, rule.kind, m.end()) for m in pattern.finditer(text) if len(m[rule.group]) >= rule.least]
    return sorted(out)


def scan_versions(versions: DataFrame, ledger: str, keys: list[str], text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Search all ``versions`` and return ``keys``, ``blob`` and ``found`` for each row.

    ``keys`` name the columns that identify a version, such as its path and its
    number. ``ledger`` is the path of a Parquet table with ``blob``, ``done`` (rule
    versions) and ``found``; it is created if missing and only ever appended to.
    A null text counts as empty. Rows that repeat the keys are all searched and
    returned. A scan that is lost half-way leaves the ledger as it was.
    """
    spark = versions.sparkSession
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    blob = F.sha2(content.cast("binary"), 256)
    addresses = _written(spark, versions.select(*keys, blob.alias("blob")), "addresses")
    wanted = F.array(*(F.lit(r.version) for r in rules))
    known = _ledger(spark, ledger).groupBy("blob").agg(F.flatten(F.collect_list("done")).alias("done"))
    holder = F.struct(*(F.col(k).alias(f"_k{n}") for n, k in enumerate(keys)))
    todo = addresses.groupBy("blob").agg(F.min(holder).alias("holder"), F.count("*").alias("n")).join(known, "blob", "left")
    met = ((F.col("n") > 1) | F.col("done").isNotNull()).alias("met")
    todo = todo.select(F.col("blob").alias("_blob"), "holder", met, F.array_except(wanted, F.coalesce("done", F.array().cast("array<string>"))).alias("todo"))
    todo = _written(spark, todo, "unsearched")
    # A content that one row alone has and no scan has met is searched where it lies; only the other texts are moved.
    texts = versions.select(*(F.col(k).alias(f"_v{n}") for n, k in enumerate(keys)), content.alias("text"), blob.alias("_address"))
    repeated = filter_of(todo.where("met"), F.xxhash64("_blob"))
    alone, others = split(texts, F.xxhash64("_address"), repeated)
    _, todo = split(todo.where(F.size("todo") > 0), F.xxhash64("_blob"), repeated)
    same = [F.col(f"_v{n}").eqNullSafe(F.col(f"holder._k{n}")) for n in range(len(keys))]
    others = others.join(todo, same).where("_address = _blob").select("_blob", "todo", "text")
    texts = alone.select(F.col("_address").alias("_blob"), wanted.alias("todo"), "text").union(others)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_version = {r.version: (rank, r, re.compile(r.pattern)) for rank, r in enumerate(rules)}
        for batch in batches:
            found = [[dict(zip(("start", "rank", "kind", "end"), s)) for s in find_spans(t, [by_version[v] for v in todo])] for t, todo in zip(batch["text"], batch["todo"])]
            yield pd.DataFrame({"blob": batch["_blob"], "done": batch["todo"], "found": found})

    texts.mapInPandas(search, f"blob string, done array<string>, found {FOUND}").write.mode("append").parquet(ledger)
    wanted_kinds = [r.kind for r in rules]
    current = _ledger(spark, ledger).where(F.size("found") > 0 if wanted_kinds else F.lit(False)).where(F.arrays_overlap("done", wanted))
    in_force = F.filter("found", lambda f: F.exists(F.col("done"), lambda d: F.array_contains(wanted, d) & d.startswith(F.concat(f["kind"], F.lit("@")))))
    spans = current.select("blob", F.explode(in_force).alias("f")).groupBy("blob").agg(F.sort_array(F.collect_set("f")).alias("found"))
    return addresses.join(spans, "blob", "left").select(*keys, "blob", F.coalesce("found", F.array().cast(FOUND)).alias("found"))


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    schema = f"blob string, done array<string>, found {FOUND}"
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    if target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def mask_spans(text: Column, found: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with every found span replaced; spans that overlap or touch become one mask."""
    begin = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(done: Column, f: Column) -> Column:
        between = F.substring(text, done["at"] + 1, F.greatest(f["start"] - done["at"], F.lit(0)))
        new = (f["start"] > done["at"]) | (done["out"] == "")
        return F.struct(F.concat(done["out"], F.when(new, F.concat(between, F.lit(mask))).otherwise("")).alias("out"), F.greatest(done["at"], f["end"]).alias("at"))

    return F.when(F.size(found) > 0, F.aggregate(found, begin, step, lambda d: F.concat(d["out"], F.substring(text, d["at"] + 1, F.char_length(text))))).otherwise(text)


def mask_secrets(docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """``docs``, all columns and rows, with secrets in ``text`` replaced and ``n_chars``, if there, counted anew.

    ``ledger`` is the table of an earlier scan to go on with; a new one by default.
    """
    found = scan_versions(docs, ledger or work_path(docs.sparkSession, "ledger"), ["doc_id"])
    key, blob, spans = (unused(docs, name) for name in ("_id", "_blob", "_found"))
    found = found.where(F.size("found") > 0).select(F.col("doc_id").alias(key), F.col("blob").alias(blob), F.col("found").alias(spans)).distinct()
    found = _written(docs.sparkSession, found, "findings")
    same = F.col("doc_id").eqNullSafe(F.col(key)) & (F.sha2(F.col("text").cast("binary"), 256) == F.col(blob))
    masked = F.when(F.col(spans).isNotNull(), mask_spans(F.col("text"), F.col(spans))).otherwise(F.col("text"))
    clean, rest = split(docs, F.xxhash64("doc_id"), filter_of(found, F.xxhash64(key)))
    out = clean.unionByName(rest.join(found, same, "left").withColumn("text", masked).drop(key, blob, spans))
    return out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def listed(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")


def run_secret_scan(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document, with a new ledger: how many of each base kind, and all spans."""
    docs = read_table(spark, base, "documents")
    found = scan_versions(docs, work_path(spark, "ledger"), ["doc_id"])
    kinds = [r.kind for r in RULES[:3]]
    count = lambda kind: F.size(F.filter("found", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    basic = F.filter("found", lambda f: f["kind"].isin(kinds))
    return found.select("doc_id", *map(count, kinds), F.sha2(listed(basic), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
