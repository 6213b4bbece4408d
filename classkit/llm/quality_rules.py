"""Quality rules of documents as a ledger of measurements and failure bits.

Every rule is evaluated once per document and leaves one bit.  A policy is a set of rules with a
version, so a new policy, or the question what one rule costs, is answered from the bits without
reading a text again.  Everything is SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classkit.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MEASUREMENTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Rules by bit, from 0; each says when a document fails. New rules go to the end, so stored bits stay valid.
RULES: dict[str, Callable[[], Column]] = {
    "too_few_words": lambda: F.col("n_words") < 50,
    "repeated_words": lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
    "symbols": lambda: 4 * F.col("n_symbols") > F.col("n_words"),
    "repeated_lines": lambda: 10 * F.col("n_dup_lines") > F.col("n_words"),
    "long_words": lambda: F.col("word_chars") > 25 * F.col("n_words"),
}
POLICIES = {
    "base": ["too_few_words", "repeated_words"],
    "v1": ["too_few_words", "repeated_words", "symbols", "repeated_lines", "long_words"],
}
CURRENT = "v1"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _repeated_window_words(words: Column) -> Column:
    """Words that lie in a run of three words found at least twice."""

    def covered(runs: Column) -> Column:
        def again(run: Column, i: Column) -> Column:
            same = [F.get(runs, i + step)["h"] == run["h"] for step in (-1, 1)]
            return F.when(F.coalesce(same[0], F.lit(False)) | F.coalesce(same[1], F.lit(False)), run["at"])

        places = F.array_sort(F.filter(F.transform(runs, again), lambda at: at.isNotNull()))
        steps = _let(places, lambda at: F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3)))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def counted(hashes: Column) -> Column:
        runs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(runs, covered))

    return _let(F.transform(F.slice(words, 3, F.greatest(F.size(words), F.lit(1))), lambda third, i: F.xxhash64(
        F.get(words, i), F.get(words, i + 1), third)), counted)


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns of ``MEASUREMENTS``; input columns of these names are replaced, null counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACE_CHARS, "") != "")
    of_words = _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_window_words(w).alias("n_repeat_words")))
    found = F.struct(
        F.length(F.translate(text, SPACE_CHARS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        of_words.alias("w"))
    kept = [c for c in docs.columns if c not in MEASUREMENTS]
    row = docs.select(F.struct(*kept).alias("row"), found.alias("m"))
    return row.select("row.*", "m.w.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.w.n_repeat_words")


def ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the measurements and ``failed_rules``, in which bit i is set if rule i fails."""
    bits = [F.when(rule(), F.lit(1 << i)).otherwise(0).cast("long") for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured(docs, text_col).withColumn("failed_rules", failed)


def mask(rules: list[str]) -> int:
    """The bits of the named rules."""
    order = list(RULES)
    return sum(1 << order.index(r) for r in set(rules))


def passes(policy: str = CURRENT) -> Column:
    """Whether a document of the ledger is kept under a policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(mask(POLICIES[policy])).cast("long")) == 0


def ablation(rows: DataFrame, policy: str = CURRENT) -> DataFrame:
    """(policy, rule, failed, only_this): documents that fail each rule, and those kept if it alone were dropped.

    Documents are first counted per combination of bits, of which there are few, so the cost does not
    depend on the number of rules.  An empty ledger gives no rows.
    """
    within = F.col("failed_rules").bitwiseAND(F.lit(mask(POLICIES[policy])).cast("long"))
    counts = rows.groupBy(within.alias("bits")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).cast("long").alias("bit")) for r in POLICIES[policy])))
    per_rule = counts.select("bits", "n", rules.alias("r")).groupBy(F.col("r.rule").alias("rule"))
    return per_rule.agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
                        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only_this")).select(
                            F.lit(policy).alias("policy"), "rule", "failed", "only_this")


def judge_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Measurements and verdict of every document."""
    rows = ledger(read_table(spark, tables, "documents").select("doc_id", "text"))
    return rows.select("doc_id", *MEASUREMENTS, (~passes("base")).alias("base_failed"), passes().alias("kept"), "failed_rules")
