"""Line-first cleaning with built-in SQL functions.

Rules judge each line by itself: how it ends, whether it is navigation,
symbols, shouting or boilerplate, and whether it came before.  Lines that fail
are removed, and a document that loses too much of its text is rejected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.text import with_columns_once

WORD_GAPS = r"[\x20\x09-\x0D]+"
NOT_SYMBOLS = r"[^#*$%&|<>]+"

# Phrases of web page furniture, matched in any case.
BOILERPLATE = (
    "javascript", "cookie policy", "privacy policy", "terms of use", "terms of service",
    "all rights reserved", "lorem ipsum", "click here", "sign in", "subscribe now",
)
BOILERPLATE_WORDS = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(BOILERPLATE)})(?![\p{{L}}\p{{N}}])"
BOILERPLATE_PERCENT = 10  # of a line's characters; a sentence may mention a phrase in passing
#: Marks that fill menus, shouting and symbol soup; prose has fewer than one in ``MARK_SPACING`` characters.
NOT_MARKS = r"[^#*$%&|<>!»•]+"
MARK_SPACING = 25
SENTENCE_END = r"[.!?…:;\"'”’»)\]][\x20\x09-\x0D]*+$"
FOUR_WORDS = r"^[\x20\x09-\x0D]*+(?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]++){3}[^\x20\x09-\x0D]"


def word_windows(words: Column, width: int) -> Column:
    """A 64-bit hash of every run of ``width`` words, in order."""
    starts = F.when(F.size(words) >= width, F.sequence(F.lit(0), F.size(words) - width)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)]))


def repeated_words(windows: str, width: int) -> Column:
    """Words covered by windows found twice or more, from the hashes in column ``windows``.

    Most texts repeat nothing, which a count of the distinct hashes tells.
    In the others, sorting brings equal windows side by side.
    """
    return F.expr(
        f"""case when size(array_distinct({windows})) = size({windows}) then 0L else aggregate(
            sort_array(flatten(transform(
                array(sort_array(transform({windows}, (h, i) -> named_struct('h', h, 'i', i)))),
                s -> transform(
                    filter(s, (e, k) -> coalesce(e.h = get(s, k - 1).h, false) or coalesce(e.h = get(s, k + 1).h, false)),
                    e -> e.i)))),
            named_struct('n', 0L, 'last', -{width}),
            (a, i) -> named_struct('n', a.n + least({width}, i - a.last), 'last', i),
            a -> a.n) end"""
    )


def line_passes(line: Column) -> Column:
    """Whether a line is prose: few marks, little boilerplate, and either a sentence's end or four words."""
    marks = F.length(F.regexp_replace(line, NOT_MARKS, ""))
    lower = F.lower(line)
    # Few lines have a phrase at all, so only those are searched for whole words.
    found = reduce(Column.__or__, [F.contains(lower, F.lit(p)) for p in BOILERPLATE])
    rest = F.length(F.regexp_replace(lower, BOILERPLATE_WORDS, ""))
    boilerplate = found & (rest * 100 <= F.length(lower) * (100 - BOILERPLATE_PERCENT))
    return (marks * MARK_SPACING <= F.length(line) + MARK_SPACING) & ~boilerplate & (line.rlike(SENTENCE_END) | line.rlike(FOUR_WORDS))


def clean_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 10,
    most_repeated: int = 20,
    least_left: float = 0.5,
) -> DataFrame:
    """Clean documents line by line and judge what is left of them.

    Returns one row per input row: ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (fewer
    than ``min_words`` words, or over ``most_repeated`` percent of them in
    repeated 5-word windows), ``kept``, ``clean_text`` and ``clean_share``
    (characters left; documents below ``least_left`` are rejected).  A null
    text counts as empty and fails.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = with_columns_once(
        rows,
        {
            "words": F.filter(F.split(text, WORD_GAPS), lambda w: w != ""),
            "lines": F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
            "word_chars": F.length(F.regexp_replace(text, WORD_GAPS, "")).cast("bigint"),
            "n_symbols": F.length(F.regexp_replace(text, NOT_SYMBOLS, "")).cast("bigint"),
        },
    )
    rows = with_columns_once(
        rows.drop("text"),
        {
            "n_words": F.size("words").cast("bigint"),
            "windows": word_windows(F.col("words"), 5),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint"),
            # A repeated line stays once.
            "clean_text": F.array_join(F.filter(F.array_distinct("lines"), line_passes), "\n"),
        },
    )
    rows = with_columns_once(rows.drop("words", "lines"), {"n_repeat_words": repeated_words("windows", 5)})
    left = F.length(F.regexp_replace("clean_text", WORD_GAPS, "")) / F.greatest("word_chars", F.lit(1))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (
        with_columns_once(rows.drop("windows"), {"clean_share": left})
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("clean_share") >= least_left))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
            "clean_text", "clean_share",
        )
    )
