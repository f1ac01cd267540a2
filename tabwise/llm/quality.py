"""Quality rules of texts as one projection of built-in functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: characters that count as symbols
SYMBOLS = "#*$%&|<>"

#: frequent function words of English, French, German and Spanish
STOP_WORDS = (
    "the", "be", "to", "of", "and", "that", "have", "with", "in", "is", "for", "was",
    "de", "la", "le", "et", "les", "des", "en", "un", "une", "que", "est", "dans",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "ist",
    "el", "los", "las", "del", "se", "por", "con", "para", "una", "su", "al", "y",
)


@dataclass(frozen=True)
class Rule:
    """A document passes when ``least <= ratio <= most``; a missing bound always holds."""

    name: str
    ratio: str
    least: float | None = None
    most: float | None = None


#: Ratios are SQL over the measured columns.  Texts that are long are not worse for it, so
#: length has no upper bound.
RULES = (
    Rule("enough_words", "n_words", least=50),
    Rule("few_repeated_phrases", "n_repeat_words / n_words", most=0.5),
    Rule("word_length", "word_chars / n_words", least=2.5, most=12),
    Rule("few_symbols", "n_symbols / n_words", most=0.25),
    Rule("few_exclamations", "n_exclamations / n_words", most=0.25),
    Rule("few_capitals", "n_capitals / word_chars", most=0.4),
    Rule("few_repeated_lines", "n_dup_lines / n_lines", most=0.5),
    Rule("stop_words", "n_stop_words", least=2),
)

BASE_RULES = ("enough_words", "few_repeated_phrases")


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _repeated(words: Column) -> Column:
    """Number of words inside three-word windows that occur more than once.

    Windows are compared by 64-bit hash.  Sorting them by hash brings equal windows together;
    their places in order then tell how many words they cover without counting any twice.
    """
    last = F.greatest(F.size(words) - 2, F.lit(0))
    windows = F.transform(
        F.slice(words, 1, last),
        lambda word, i: F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")),
    )

    def places(ordered: Column) -> Column:
        same = F.filter(
            ordered,
            lambda x, i: (x["h"] == F.get(ordered, i - 1)["h"]) | (x["h"] == F.get(ordered, i + 1)["h"]),
        )
        return F.sort_array(same["i"])

    def covered(starts: Column) -> Column:
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda done, i: F.struct(
                (done["n"] + i + 3 - F.greatest(i, done["end"])).alias("n"), (i + 3).alias("end")
            ),
            lambda done: done["n"],
        )

    return _bound(F.sort_array(windows), lambda ordered: covered(places(ordered)))


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, although ``use`` names it several times."""
    return F.get(F.transform(F.array(value), use), 0)


def measured(documents: DataFrame) -> DataFrame:
    """The counts that the rules compare, per document; NULL texts count as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    solid = _without(text, " \t\n\x0b\f\r")

    def counts(words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(solid).cast("long").alias("word_chars"),
            (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            F.coalesce(_repeated(words), F.lit(0)).cast("long").alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.length(text) - F.length(_without(text, "!"))).cast("long").alias("n_exclamations"),
            F.length(F.regexp_replace(solid, r"[^\p{Lu}]+", "")).cast("long").alias("n_capitals"),
            F.size(F.array_intersect(words, F.array(*map(F.lit, STOP_WORDS)))).cast("long").alias("n_stop_words"),
        )

    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: _without(line, " \t\n\x0b\f\r") != "")
    found = _bound(F.struct(words.alias("w"), lines.alias("l")), lambda x: counts(x["w"], x["l"]))
    return documents.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def judged(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measure every document and apply ``rules``; needs ``doc_id`` and ``text``.

    Returns the counts of :func:`measured`, ``base_failed`` (too few words or mostly repeated
    phrases), ``failed_rules`` (names of the broken rules) and ``kept``.  Empty and NULL texts
    fail.  A ratio over nothing is taken as 0.
    """

    def broken(rule: Rule) -> Column:
        ratio = F.coalesce(F.expr(f"try_divide({', '.join(rule.ratio.split(' / '))})") if " / " in rule.ratio else F.col(rule.ratio), F.lit(0))
        fails = F.lit(False)
        if rule.least is not None:
            fails |= ratio < rule.least
        if rule.most is not None:
            fails |= ratio > rule.most
        return F.when(fails, F.lit(rule.name))

    failed = F.array_compact(F.array(*map(broken, rules)))
    return measured(documents).withColumn("failed_rules", failed).select(
        "*",
        F.arrays_overlap("failed_rules", F.array(*map(F.lit, BASE_RULES))).alias("base_failed"),
        (F.size("failed_rules") == 0).alias("kept"),
    )
