"""Quality rules as a ledger: measure once, decide as often as needed.

Every text is measured once, and every rule leaves one bit: 1 if the text
fails it.  A policy is a set of rules, so a verdict is a bitwise AND, and the
effect of leaving out a rule can be counted without reading a text again.
Everything here is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docket.llm.expressions import BLANKS, count_chars, let, words

#: Characters that are rare in prose and common in markup and junk.
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 8
#: Rule name -> when a measured text fails it.  The place gives the bit.
RULES: dict[str, str] = {
    "too_short": "n_words < 20",
    "repeats_itself": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "10 * n_dup_lines > 5 * n_lines",
    "capitals": "2 * n_capitals > word_chars",
    "long_words": "word_chars > 20 * n_words",
}
#: Policy version -> the rules it applies.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_short", "repeats_itself"),
    "v1": tuple(RULES),
}


def _repeat_words(word_list: Column) -> Column:
    """How many words lie in a run of WINDOW words that occurs twice or more."""

    def repeated(h: Column) -> Column:
        return let(F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))), lambda s: F.filter(
            s, lambda p, k: F.get(s, k - 1)["h"].eqNullSafe(p["h"]) | F.get(s, k + 1)["h"].eqNullSafe(p["h"])))

    def covered(found: Column) -> Column:
        none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(F.sort_array(F.transform(found, lambda p: p["i"])), none, lambda acc, i: F.struct(
            (acc["n"] + i + WINDOW - F.greatest(i, acc["end"])).alias("n"), (i + WINDOW).alias("end")), lambda acc: acc["n"])

    hashes = let(F.transform(word_list, lambda w: F.xxhash64(w)), lambda h: F.transform(
        F.slice(h, 1, F.greatest(F.size(h) - WINDOW + 1, F.lit(0))),
        lambda _, i: F.xxhash64(*[F.get(h, i + j) for j in range(WINDOW)])))
    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(repeated(h))))


def measure(text: Column) -> Column:
    """A struct of a text's measurements; a null text counts as empty."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.length(F.translate(x, BLANKS, "")) > 0)
    return let(words(whole), lambda w: let(lines, lambda x: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.length(F.translate(whole, BLANKS, "")).cast("bigint").alias("word_chars"),
        count_chars(whole, SYMBOLS).alias("n_symbols"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        _repeat_words(w).cast("bigint").alias("n_repeat_words"),
        F.size(x).cast("bigint").alias("n_lines"),
        count_chars(whole, CAPITALS).alias("n_capitals"),
    )))


def rule_mask(names: tuple[str, ...]) -> int:
    return sum(1 << i for i, name in enumerate(RULES) if name in names)


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id, its measurements and ``failed``, the failure bits.

    Null and empty texts have no words and fail ``too_short`` only.  Repeated
    rows each get a row.  Other columns are not read.
    """
    measured = docs.select(F.col(id_col).alias("doc_id"), measure(F.col(text_col)).alias("m")).select("doc_id", "m.*")
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed.cast("bigint"))


def breaks(policy: str) -> Column:
    """Whether a ledger row fails any rule of a policy."""
    return F.col("failed").bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) != 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and that fail nothing else.

    The second number is how many documents would come back without the rule.
    An empty ledger gives zeros.
    """
    mask = rule_mask(POLICIES[policy])
    one = ledger.agg(*[x for name in POLICIES[policy] for x in (
        F.count_if(F.col("failed").bitwiseAND(F.lit(rule_mask((name,)))) != 0).alias(f"{name}_any"),
        F.count_if(F.col("failed").bitwiseAND(F.lit(mask)) == rule_mask((name,))).alias(f"{name}_only"))])
    return one.select(F.explode(F.array(*[F.struct(
        F.lit(name).alias("rule"), F.col(f"{name}_any").alias("n_failed"), F.col(f"{name}_only").alias("n_failed_only"))
        for name in POLICIES[policy]])).alias("row")).select("row.*")


def rule_verdicts(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """Per document its measurements and whether the base rules and the policy pass it."""
    return rule_ledger(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        breaks("base").alias("base_failed"), (~breaks("base") & ~breaks(policy)).alias("kept"), "failed")
