"""Finds secrets in texts: known formats, and strings that look random.

Three patterns find assignments such as ``password = ...``, cloud access keys
and long hexadecimal runs. Two Markov models over characters, one trained on
strings known to be secrets and one on ordinary identifiers, find the rest: a
long unbroken string is a secret when the first model explains it so much
better than the second that it outweighs how rare secrets are.

Positions count code points from 0, ends exclusive. NULL texts count as empty
and have no spans. Repeated rows are scanned alike.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.common import let, read_documents

#: Kinds in their reporting order: pattern, the group whose length counts, and that length at least.
KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    # A shorter bound than the run itself would report every hexadecimal letter of ordinary words.
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Unbroken strings that the character models judge.
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
#: Documents (about) whose strings train the character models.
SAMPLE_ROWS = 2000
#: Ordinary strings for each secret among the candidates.
ORDINARY_PER_SECRET = 10_000
#: Share of each model that is uniform, so that unseen pairs keep a probability.
UNIFORM = {True: 0.2, False: 0.02}
FIRST, SYMBOLS = 33, 94  # visible ASCII


def _found(text: Column, order: int, pattern: str, group: int, least: int) -> Column:
    """Spans (start, kind, end) of the pattern's matches whose group is long enough."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.split(text, pattern, -1)
    rows = F.arrays_zip(
        F.transform(matches, lambda x: F.char_length(x)).alias("n"),
        F.transform(values, lambda x: F.char_length(x)).alias("value"),
        F.slice(F.transform(gaps, lambda x: F.char_length(x)), F.lit(1), F.size(matches)).alias("gap"),
    )
    span = lambda start, end: F.struct(start.alias("start"), F.lit(order).alias("kind"), end.alias("end"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def step(a: Column, x: Column) -> Column:
        start = a["at"] + x["gap"]
        end = start + x["n"]
        added = F.when(x["value"] >= least, F.concat(a["spans"], F.array(span(start, end)))).otherwise(a["spans"])
        return F.struct(end.alias("at"), added.alias("spans"))

    spans = F.aggregate(rows, F.struct(F.lit(0).alias("at"), none.alias("spans")), step)["spans"]
    return F.when(text.rlike(pattern), spans).otherwise(none)


def _codes(s: Column) -> Column:
    return F.transform(F.array_remove(F.split(s, ""), ""), lambda c: F.ascii(c) - FIRST)


def _pairs(s: Column) -> Column:
    """Each pair of neighbouring characters as one number."""
    return let(
        _codes(s),
        lambda c: F.zip_with(F.slice(c, F.lit(1), F.size(c) - 1), F.slice(c, F.lit(2), F.size(c) - 1), lambda a, b: a * SYMBOLS + b),
    )


def labelled_strings(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Training strings (string, secret) from a bounded sample of documents.

    What the known formats match is a secret; other identifiers are not.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sample = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=1).select(text.alias("text"))
    secrets = [F.regexp_extract_all("text", F.lit(p), F.lit(g)) for p, g, _ in KINDS.values()]
    plain = "text"
    for pattern, _, _ in KINDS.values():
        plain = F.regexp_replace(plain, pattern, " ")
    strings = F.concat(
        F.transform(F.concat(*secrets), lambda s: F.struct(s.alias("string"), F.lit(True).alias("secret"))),
        F.transform(
            F.regexp_extract_all(plain, F.lit("[A-Za-z0-9+/_=-]{6,}"), F.lit(0)),
            lambda s: F.struct(s.alias("string"), F.lit(False).alias("secret")),
        ),
    )
    return sample.select(F.inline(strings)).filter((F.char_length("string") >= 6) & F.col("string").rlike(r"^[\x21-\x7E]+$"))


def log_ratios(samples: DataFrame) -> list[float]:
    """For each pair of characters, log P(pair | secret) - log P(pair | ordinary).

    Both are chances of the second character after the first. The driver gets
    at most one count for each label and pair of the 94 characters.
    """
    counts = samples.select("secret", F.explode(_pairs(F.col("string"))).alias("pair")).groupBy("secret", "pair").count()
    chance = {}
    seen = {(r["secret"], r["pair"]): r["count"] for r in counts.collect()}
    for label, uniform in UNIFORM.items():
        for a in range(SYMBOLS):
            row = [seen.get((label, a * SYMBOLS + b), 0) for b in range(SYMBOLS)]
            total = sum(row)
            for b, n in enumerate(row):
                known = n / total if total else 1 / SYMBOLS
                chance[label, a * SYMBOLS + b] = (1 - uniform) * known + uniform / SYMBOLS
    return [math.log(chance[True, p] / chance[False, p]) for p in range(SYMBOLS * SYMBOLS)]


def find_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """Adds ``base`` (spans of the known formats) and ``spans`` (those and random-looking strings)."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")
    text = F.coalesce(F.col("text"), F.lit(""))
    base = F.sort_array(F.concat(*[_found(text, i, *kind) for i, kind in enumerate(KINDS.values())]))
    maybe = _found(text, len(KINDS), CANDIDATE, 0, 16)
    scanned = docs.withColumns({"base": base, "_maybe": maybe})

    def random_looking(s: Column) -> Column:
        string = F.substring(text, s["start"] + 1, s["end"] - s["start"])
        ratio = F.aggregate(_pairs(string), F.lit(0.0), lambda a, p: a + F.get(table, p))
        return ratio > math.log(ORDINARY_PER_SECRET)

    apart = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    added = F.filter("_maybe", lambda s: apart(s) & random_looking(s))
    return scanned.withColumn("spans", F.sort_array(F.concat("base", added))).drop("_maybe")


def _told(spans: str) -> Column:
    names = F.array(*[F.lit(k) for k in [*KINDS, "random"]])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """The documents with each secret replaced by ``mark`` and ``n_chars``, if there, counted anew.

    A NULL text stays NULL.
    """
    found = find_secrets(docs.select(F.struct("*").alias("_doc"), F.col("text")), log_ratios(labelled_strings(docs)))
    piece = lambda start, end: F.substring(F.col("text"), start + 1, end - start)

    def step(a: Column, s: Column) -> Column:
        # Kinds may overlap; what an earlier span covers is not marked again.
        fresh = s["start"] >= a["at"]
        out = F.when(fresh, F.concat(a["out"], piece(a["at"], s["start"]), F.lit(mark))).otherwise(a["out"])
        return F.struct(F.greatest(a["at"], s["end"]).alias("at"), out.alias("out"))

    cut = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step)
    clean = let(cut, lambda a: F.concat(a["out"], piece(a["at"], F.char_length("text"))))
    rows = found.withColumn("_clean", F.when(F.size("spans") > 0, clean).otherwise(F.col("text")))
    new = {"text": F.col("_clean"), "n_chars": F.char_length("_clean").cast("long")}
    return rows.select(*[(new[c] if c in new else F.col("_doc").getField(c)).alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the secrets in all documents of a data folder."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    found = find_secrets(docs, log_ratios(labelled_strings(docs)))
    counts = [F.size(F.filter("base", lambda s: s["kind"] == i)).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_told("base"), 256).alias("base_sha256"), _told("spans").alias("spans"))
