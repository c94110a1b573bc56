"""Line-first cleaning of texts, in built-in column functions only.

Every line is judged by itself: navigation bars, symbol spam and shouting by
the share of their characters, leftovers of page furniture by known phrases,
and short lines by their missing end mark. Failing lines go; a document that
loses too much of its text with them goes as a whole, as do texts that are very
short or mostly repeat themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Character classes, as they stand between the brackets of a pattern.
BLANKS = r" \t-\r"
# Symbols that the count of a text's symbols includes.
SYMBOLS = "#*$%&|<>"
# Characters that separate menu entries, mark up text or fill it; prose has few.
NAVIGATION = SYMBOLS + r"{}\[\]\\^~=_«»·"
NAVIGATION_SHARE = 0.05
LOUD = "!?¡¿"
LOUD_SHARE = 0.1
# A line of fewer characters needs an end mark; a longer one is text either way.
SHORT_LINE = 30
END_MARK = r"""[.!?…:;。！？।؟۔][\s"'”’»)\]]*$"""
# Phrases of page furniture; they condemn a line only up to this length.
FURNITURE_LINE = 300
FURNITURE = (
    "all rights reserved", "licensed under", "terms of use", "terms of service", "privacy policy", "cookie policy",
    "accept cookies", "uses cookies", "use of cookies", "enable javascript", "skip to content", "subscribe now",
    "subscribe to our", "share this", "read more", "click here", "back to top", "powered by", "lorem ipsum",
)
# A phrase stands between blanks or marks; its first letter is looked for first.
_FURNITURE = r"(?<![\p{L}\p{N}])(?=[" + "".join(sorted({p[0] for p in FURNITURE})) + "])(" + "|".join(FURNITURE) + r")(?![\p{L}\p{N}])"
MAX_LOST = 0.5
MIN_WORDS = 50
MAX_REPEATED = 0.5


def _count(text: Column, characters: str) -> Column:
    """How many of these characters the text holds."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def _has_word(line: Column) -> Column:
    return line.rlike(f"[^{BLANKS}]")


def keeps_line(line: Column) -> Column:
    """Whether a line reads as text; lines without a word are neither good nor bad and stay."""
    furniture = (F.length(line) <= FURNITURE_LINE) & F.lower(line).rlike(_FURNITURE)
    torn = (F.length(line) < SHORT_LINE) & ~line.rlike(END_MARK)
    few = lambda characters, share: _count(line, characters) < share * F.length(line)
    return ~_has_word(line) | (few(NAVIGATION, NAVIGATION_SHARE) & few(LOUD, LOUD_SHARE) & ~furniture & ~torn)


def _after(column: str, step: int) -> Column:
    """An array column without its first ``step`` elements."""
    return F.slice(column, step + 1, F.greatest(F.size(column), F.lit(1)))


def clean_lines(docs: DataFrame, text: str = "text", max_lost: float = MAX_LOST) -> DataFrame:
    """All columns of ``docs`` and ``cleaning``, a struct with counts, verdicts and the cleaned text.

    A word is a run of characters that are not ASCII blanks. The struct holds
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier one), ``n_repeat_words`` (words in runs of three
    that the text holds more than once), ``base_failed`` (fewer than 50 words,
    or over half of them repeated), ``clean_text``, ``lost`` (the share of
    characters in removed lines) and ``kept``: not failed, and no more lost
    than ``max_lost``. A null text counts as empty, and an empty text is not
    kept. Repeated rows are judged alike; an existing column ``cleaning`` is
    replaced.

    Each row is worked on by itself, so no document waits for another. Arrays
    are walked beside shifted copies of themselves and sorted, never searched
    from within a loop, so time grows almost in proportion to the text.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    base = docs.drop("cleaning").withColumn("_text", whole)
    words = F.array_remove(F.split("_text", f"[{BLANKS}]+"), "")
    cut = base.withColumns({"_words": words, "_lines": F.split("_text", "\n")})
    # Runs of three words with their places, sorted so that equal ones are neighbours.
    places = F.sequence(F.lit(0), F.greatest(F.size("_words"), F.lit(1)) - 1)
    runs = F.arrays_zip(F.col("_words").alias("a"), _after("_words", 1).alias("b"), _after("_words", 2).alias("c"),
                        places.alias("i"))
    sorted_runs = cut.withColumns({
        "_runs": F.sort_array(runs), "_told": F.filter("_lines", _has_word), "_kept": F.filter("_lines", keeps_line)})
    pairs = F.arrays_zip(F.col("_runs").alias("x"), _after("_runs", 1).alias("y"))
    twice = F.filter(pairs, lambda p: (p.x.a == p.y.a) & (p.x.b == p.y.b) & (p.x.c == p.y.c))
    covered = F.flatten(F.transform(twice, lambda p: F.array(*[r.i + k for r in (p.x, p.y) for k in range(3)])))
    counted = sorted_runs.withColumns({
        "_n": F.size("_words").cast("long"), "_repeated": F.size(F.array_distinct(covered)).cast("long"),
        "_clean": F.array_join("_kept", "\n")})
    failed = (F.col("_n") < MIN_WORDS) | (F.col("_repeated") > MAX_REPEATED * F.col("_n"))
    chars = F.length(F.array_join("_words", "")).cast("long")
    judged = counted.withColumns({"_failed": failed, "_chars": chars})
    lost = 1 - F.length(F.regexp_replace("_clean", f"[{BLANKS}]+", "")) / F.greatest("_chars", F.lit(1))
    return judged.withColumn("_lost", F.when(F.col("_chars") > 0, lost).otherwise(0.0)).select(
        *[F.col(f"`{c}`") for c in docs.columns if c != "cleaning"],
        F.struct(
            F.col("_n").alias("n_words"), F.col("_chars").alias("word_chars"),
            _count(F.col("_text"), SYMBOLS).cast("long").alias("n_symbols"),
            (F.size("_told") - F.size(F.array_distinct("_told"))).cast("long").alias("n_dup_lines"),
            F.col("_repeated").alias("n_repeat_words"), F.col("_failed").alias("base_failed"),
            F.col("_clean").alias("clean_text"), F.col("_lost").alias("lost"),
            (~F.col("_failed") & (F.col("_lost") <= max_lost)).alias("kept")).alias("cleaning"))
