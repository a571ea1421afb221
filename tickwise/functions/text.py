"""Frame and record tokenizing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the feed tokenizer deletes from a frame before splitting it.
FRAME_PUNCTUATION = '[]"'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_frame(frame: Column | str) -> Column:
    """Delete every '[', ']' and '"'; everything else, white space included, stays."""
    return F.translate(_col(frame), FRAME_PUNCTUATION, "")


def split_tokens(text: Column | str) -> Column:
    """Split at every comma and drop the empty tokens at the end.

    This is the rule of Java's ``String.split(",")``: an empty text gives the
    single token '', a text of only commas gives no token, and a null text
    gives null.  ``\\z`` anchors at the very end, so a trailing newline is a
    token and is never mistaken for the end of the text.
    """
    t = _col(text)
    return (
        F.when(t.isNull(), F.lit(None).cast("array<string>"))
        .when(t == "", F.array(F.lit("")))
        .when(t.rlike(r"\A,+\z"), F.array().cast("array<string>"))
        .otherwise(F.split(F.regexp_replace(t, r",+\z", ""), ",", -1))
    )


def token(tokens: Column | str, index: int | Column) -> Column:
    """Token ``index`` (from 0), or null when the array is shorter."""
    idx = F.lit(index) if isinstance(index, int) else index
    return F.get(_col(tokens), idx)


def with_columns_once(df, columns: dict[str, Column]):
    """Add columns computed exactly once per row.

    The columns come out of a one-row generator, so the optimizer can neither
    inline them into later expressions nor push a filter that uses them
    below the point where they are computed; a later filter on a parse
    result therefore does not repeat the parse.  Columns of the same name
    are replaced.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    kept = [F.col(c) for c in df.columns if c not in columns]
    return df.select(*kept, F.inline(F.array(packed)))


def with_tokens(df, text: str, out: str = "tokens"):
    """Add ``out``: :func:`split_tokens` of column ``text``, computed once per row."""
    return with_columns_once(df, {out: split_tokens(text)})


def second_token(line: Column | str) -> Column:
    """Token 1 of :func:`split_tokens`, without splitting the whole text.

    The text between the first and second comma; null when there is no
    comma.  Where the full split would drop token 1 as a trailing empty
    token, this gives '' instead, which no number parse accepts either.
    """
    t = _col(line)
    return F.when(F.instr(t, ",") > 0, F.substring_index(F.substring_index(t, ",", 2), ",", -1))
