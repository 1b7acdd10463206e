"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one failure bit per rule, so that a policy is only a set of bits: applying
another version, or asking what a policy would keep without one of its rules,
reads two numbers per document and never the texts again.

Everything here is built from DataFrame functions; a document is handled
within its own row, so no key can grow hot and nothing is shuffled.

Defined results: a null text has no words and fails ``few_words``; repeated
rows are judged each on its own; an empty table gives an empty ledger; an
existing column with the ledger's name is replaced, all others are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The characters that separate words.
SPACE = r"[\x20\x09-\x0D]+"
#: Characters that belong to markup, tables and junk rather than to prose.
SYMBOLS = "#*$%&|<>"

#: Rules in bit order: a name and the condition, on the measurements ``m``, under which a document fails.
#: New rules go to the end, so that stored ledgers keep their meaning.
RULES = (
    ("few_words", lambda m: m["n_words"] < 50),
    ("repeated_passages", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    ("symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    ("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    ("shouting", lambda m: 2 * m["n_upper"] > m["n_letters"]),
    ("few_letters", lambda m: 2 * m["n_letters"] < m["word_chars"]),
    ("word_length", lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 40 * m["n_words"])),
)

#: Versioned policies: the rules that a document must pass.
POLICIES = {
    "base": ("few_words", "repeated_passages"),
    "prose-1": ("few_words", "repeated_passages", "symbols", "repeated_lines", "shouting"),
    "prose-2": tuple(name for name, _ in RULES),
}


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    names = [name for name, _ in RULES]
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def _count(text: Column, pattern: str) -> Column:
    """Code points of ``text`` outside ``pattern``, which matches what is to be left out."""
    return F.length(F.regexp_replace(text, pattern, "")).cast("long")


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it.

    A named column wouldn't do: the optimizer may write its expression out at
    every use, inside a loop over the words too.
    """
    return F.transform(F.array(value), body)[0]


def _repeat_words(windows: Column) -> Column:
    """Words inside a 3-word window that occurs again in the text.

    ``windows`` holds (hash, position), sorted: equal windows are neighbours.
    """
    def repeated(x, k):
        before, after = F.get(windows, k - 1), F.get(windows, k + 1)
        return F.coalesce(x["h"] == before["h"], F.lit(False)) | F.coalesce(x["h"] == after["h"], F.lit(False))

    starts = F.array_sort(F.transform(F.filter(windows, repeated), lambda x: x["i"]))
    # Each window adds three words, less those that the next repeated window covers too.
    return _let(starts, lambda p: F.aggregate(
        F.transform(p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3)))),
        F.lit(0).cast("long"), lambda a, b: a + b))


def _measures(text: Column) -> Column:
    """The struct of a text's measurements."""
    def of_words(w: Column) -> Column:
        windows = F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.struct(
            F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")))
        return F.struct(F.size(w).cast("long").alias("n_words"),
                        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                        _let(F.sort_array(windows), _repeat_words).alias("n_repeat_words"))

    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).cast("long").alias("n_lines"),
                        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"))

    words = _let(F.array_remove(F.split(text, SPACE), ""), of_words)
    lines = _let(F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), of_lines)
    return _let(F.struct(words.alias("w"), lines.alias("l")), lambda m: F.struct(
        *[m["w"][c].alias(c) for c in ("n_words", "word_chars", "n_repeat_words")],
        *[m["l"][c].alias(c) for c in ("n_lines", "n_dup_lines")],
        _count(text, f"[^{SYMBOLS}]+").alias("n_symbols"),
        _count(text, r"\P{L}+").alias("n_letters"),
        _count(text, r"\P{Lu}+").alias("n_upper")))


def ledger(docs: DataFrame, text: str = "text", name: str = "ledger") -> DataFrame:
    """``docs`` with the struct column ``name``: all measurements, and ``failed`` with one bit a rule."""
    none = F.lit(0).cast("long")

    def judged(m: Column) -> Column:
        failed = none
        for bit, (_, fails) in enumerate(RULES):
            failed = failed.bitwiseOR(F.when(fails(m), F.lit(1 << bit).cast("long")).otherwise(none))
        return m.withField("failed", failed)

    return docs.withColumn(name, _let(_measures(F.coalesce(F.col(f"`{text}`"), F.lit(""))), judged))


def passes(policy: str, failed: str | Column = "ledger.failed") -> Column:
    """Whether a document passes every rule of ``policy``; ``failed`` holds its failure bits."""
    bits = F.col(failed) if isinstance(failed, str) else failed
    return bits.bitwiseAND(F.lit(mask(policy))) == 0


def ablation(ledgered: DataFrame, policy: str, failed: str = "ledger.failed") -> DataFrame:
    """For each rule of ``policy``: documents that fail it, and those that only it rejects.

    The second figure is what the policy would gain without the rule.
    """
    failed = F.col(failed).bitwiseAND(F.lit(mask(policy)))
    bits = {rule: 1 << k for k, (rule, _) in enumerate(RULES) if rule in POLICIES[policy]}
    counts = ledgered.groupBy(failed.alias("failed")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(b).cast("long").alias("bit"))
                                for r, b in bits.items()])).alias("r")
    return (counts.select("failed", "count", rules).groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only_this_rule")))
