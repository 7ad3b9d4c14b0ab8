"""Quality rules for text, evaluated as Spark expressions.

:func:`measures` adds the counts, :data:`RULES` is a table of thresholds over
them, and :func:`verdict` compiles the table into one projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8

# Frequent function words of the languages in the corpus.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "with", "be", "on", "was", "as", "by", "this",
    "de", "la", "le", "les", "des", "et", "en", "un", "une", "du", "que", "qui", "dans", "pour", "est", "par", "au",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "sich", "nicht", "ein", "eine", "dem", "auf", "als", "im",
    "el", "los", "las", "y", "una", "es", "se", "no", "con", "para", "del", "al", "lo", "su",
)


@dataclass(frozen=True)
class Rule:
    """Fails a text whose ``measure`` (a SQL expression over the counts) lies
    outside ``least`` to ``most``."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None

    def fails(self) -> Column:
        value = F.expr(self.measure)
        out = F.lit(False)
        if self.least is not None:
            out = out | F.coalesce(value < self.least, F.lit(False))
        if self.most is not None:
            out = out | F.coalesce(value > self.most, F.lit(False))
        return out


BASE_RULES = (
    Rule("too_short", "n_words", least=20),
    Rule("repeated_passages", "100 * n_repeat_words - 30 * n_words", most=0),
)
# Ratios are null, and so pass, where the text has no word or line.
RULES = (
    Rule("word_length", "word_chars / nullif(n_words, 0)", least=2, most=20),
    Rule("symbols", "n_symbols / nullif(n_words, 0)", most=0.1),
    Rule("stop_words", "n_stop_words / nullif(n_words, 0)", least=0.02),
    Rule("repeated_lines", "n_dup_lines / nullif(n_lines, 0)", most=0.3),
)


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``,
    ``n_dup_lines``, ``n_stop_words`` and ``n_repeat_words`` (all long).

    A null text counts as empty.  ``n_repeat_words`` are the words inside
    8-word windows that occur at least twice in the text.  Windows are compared
    by 64-bit hash; only texts in which a hash repeats are sorted to find the
    places.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    out = docs.withColumns({
        "_words": F.array_remove(F.split(whole, SPACE), ""),
        "_lines": F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        "n_symbols": F.regexp_count(whole, F.lit("[#*$%&|<>]")).cast("long"),
    }).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long"),
        "_windows": F.when(F.size("_words") >= WINDOW, F.transform(
            F.sequence(F.lit(1), F.size("_words") - (WINDOW - 1)),
            lambda i: F.xxhash64(F.slice("_words", i, WINDOW)))),
    }).drop("_words", "_lines")
    out = out.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda e, at: F.coalesce(F.get("_sorted", at)["h"] == e["h"], F.lit(False))
    out = out.withColumn("_starts", F.array_sort(F.transform(
        F.filter("_sorted", lambda e, k: same(e, k - 1) | same(e, k + 1)), lambda e: e["i"])))
    # A window adds the words up to the next repeated window's start.
    return out.withColumn("n_repeat_words", F.coalesce(F.aggregate(
        F.transform("_starts", lambda s, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get("_starts", k + 1) - s, F.lit(WINDOW)))),
        F.lit(0), lambda total, add: total + add), F.lit(0)).cast("long")).drop("_windows", "_sorted", "_starts")


def verdict(measured: DataFrame, base: tuple[Rule, ...] = BASE_RULES, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``measured`` with ``base_failed``, ``failed_rules`` (names) and ``kept``."""
    failed = F.array_compact(F.array(*[F.when(r.fails(), F.lit(r.name)) for r in (*base, *rules)]))
    base_failed = F.lit(False)
    for rule in base:
        base_failed = base_failed | rule.fails()
    return measured.withColumns({"failed_rules": failed, "base_failed": base_failed}).withColumn(
        "kept", F.size("failed_rules") == 0)
