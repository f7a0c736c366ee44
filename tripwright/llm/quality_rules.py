"""Quality rules as a short-circuit cascade.

Each rule rejects a document on counts taken from its whole text. The cascade
measures on a sample what each rule costs and how many documents it rejects,
then tries the rules in the order of rejections per second, so that most bad
documents never reach the expensive rules. The order changes the running time
only: a document is kept when no rule rejects it.

NULL and empty texts have no words and are rejected. Repeated rows are judged
alike, an empty table gives an empty result, and other columns pass through.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.common import let, read_documents, words

#: Documents (about) that the cascade measures its rules on.
SAMPLE_ROWS = 2000
#: Words in a window that counts as a repeated passage when the text holds it twice.
WINDOW = 8


def _word_hashes(w: Column) -> Column:
    return F.transform(w, lambda x: F.xxhash64(x))


def repeated_words(hashed: Column) -> Column:
    """How many words lie in a window of 8 words that the text holds twice or more.

    Takes the words' hashes. Hashes of neighbouring windows of 1, 2 and 4
    words are joined in turn into hashes of 8 words.
    """

    def doubled(h: Column, span: int) -> Column:
        later = F.slice(h, F.lit(span + 1), F.size(h) - span)
        return F.zip_with(F.slice(h, F.lit(1), F.size(h) - span), later, lambda x, y: F.xxhash64(x, y))

    last = F.size(hashed) - WINDOW
    hashes = let(let(doubled(hashed, 1), lambda h: doubled(h, 2)), lambda h: doubled(h, 4))

    def covered(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))

        def repeats(s: Column) -> Column:
            same = lambda i, j: F.coalesce(F.get(s, i)["hash"] == F.get(s, j)["hash"], F.lit(False))
            at = F.transform(
                F.sequence(F.lit(0), last),
                lambda i: F.when((i > 0) & same(i, F.greatest(i - 1, F.lit(0))) | same(i, i + 1), F.get(s, i)["at"]).otherwise(-1),
            )
            return F.sort_array(F.array_remove(at, -1))

        # Windows overlap, so each adds only the words beyond the one before it.
        start = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("at"))
        return F.aggregate(
            let(ordered, repeats),
            start,
            lambda a, x: F.struct((a["words"] + F.least(x - a["at"], F.lit(WINDOW))).alias("words"), x.alias("at")),
        )["words"]

    counted = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(last < 1, 0).otherwise(counted).cast("long")


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))


#: What the rules count, from a text, its words and their hashes.
SIGNALS: dict[str, Callable[[Column, Column, Column], Column]] = {
    "n_words": lambda t, w, h: F.size(w).cast("long"),
    "word_chars": lambda t, w, h: F.char_length(F.array_join(w, "")).cast("long"),
    "n_symbols": lambda t, w, h: F.regexp_count(t, F.lit("[#*$%&|<>]")).cast("long"),
    "n_lines": lambda t, w, h: F.size(_lines(t)).cast("long"),
    "n_dup_lines": lambda t, w, h: let(_lines(t), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    "n_repeat_words": lambda t, w, h: repeated_words(h),
    "n_capitals": lambda t, w, h: F.regexp_count(t, F.lit("[A-Z]")).cast("long"),
    "n_shouts": lambda t, w, h: F.regexp_count(t, F.lit("!")).cast("long"),
    "n_distinct_words": lambda t, w, h: F.size(F.array_distinct(h)).cast("long"),
}

#: Each rule says when it rejects, given a function from a signal's name to its column.
RULES: dict[str, Callable[[Callable[[str], Column]], Column]] = {
    "few_words": lambda s: s("n_words") < 20,
    "repeated_passages": lambda s: 100 * s("n_repeat_words") > 30 * s("n_words"),
    "symbols": lambda s: 10 * s("n_symbols") > s("n_words"),
    "repeated_lines": lambda s: (s("n_dup_lines") > 0) & (100 * s("n_dup_lines") > 35 * s("n_lines")),
    "capitals": lambda s: 100 * s("n_capitals") > 40 * s("word_chars"),
    "shouting": lambda s: 10 * s("n_shouts") > 3 * s("n_words"),
    "word_length": lambda s: (s("word_chars") < 2 * s("n_words")) | (s("word_chars") > 15 * s("n_words")),
    # The vocabulary of prose grows a little slower than its length; stuttering texts fall far below.
    "few_distinct_words": lambda s: s("n_distinct_words") < F.pow(s("n_words"), 0.7),
}


def rule_order(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The names of the rules, most rejections per second of work first."""
    total = docs.count()
    text = F.coalesce(F.col("text"), F.lit(""))
    sample = docs.sample(min(1.0, sample_rows / max(total, 1)), seed=1).select(text.alias("text"), words(text).alias("w"))
    sample = sample.withColumn("h", _word_hashes(F.col("w"))).cache()
    try:
        sample.count()
        signal = lambda name: SIGNALS[name](F.col("text"), F.col("w"), F.col("h"))
        worth = {}
        for name, rule in RULES.items():
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(rule(signal))).first()[0]
            worth[name] = rejected / (time.perf_counter() - began)
        return sorted(RULES, key=worth.get, reverse=True)
    finally:
        sample.unpersist()


def verdict(order: list[str], signal: Callable[[str], Column]) -> Column:
    """True when no rule rejects; rules after the first that does are not computed."""
    chain = F.when(RULES[order[0]](signal), False)
    for name in order[1:]:
        chain = chain.when(RULES[name](signal), False)
    return chain.otherwise(True)


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass every rule, with their columns unchanged."""
    text, order = F.coalesce(F.col("text"), F.lit("")), rule_order(docs)
    # In a filter, columns computed before would be computed again at each mention.
    judged = lambda w, h: verdict(order, lambda name: SIGNALS[name](text, w, h))
    return docs.filter(let(words(text), lambda w: let(_word_hashes(w), lambda h: judged(w, h))))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Every document's id, counts and verdict."""
    reported = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), words(text).alias("w"))
    rows = rows.withColumn("h", _word_hashes(F.col("w")))
    counted = rows.select("*", *[SIGNALS[name](F.col("text"), F.col("w"), F.col("h")).alias(name) for name in reported])
    signal = lambda name: F.col(name) if name in reported else SIGNALS[name](F.col("text"), F.col("w"), F.col("h"))
    base = RULES["few_words"](signal) | RULES["repeated_passages"](signal)
    return counted.select("doc_id", *reported, base.alias("base_failed"), verdict(rule_order(docs), signal).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judges all documents of a data folder by the quality rules."""
    return judge_documents(read_documents(spark, data_dir))
