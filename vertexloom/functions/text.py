"""Column functions for positional, tab-separated text records.

Both input formats (article dumps and weighted graph files) are plain text
lines split on tabs with the trailing empty fields dropped, the way
``java.lang.String.split`` does it.  Everything here is a built-in Spark
expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-character escape for a newline inside a dump body, and the body that
# stands for "no body at all".
ESCAPED_NEWLINE = "\\n"
NULL_BODY = "\\N"

# A base-10 64-bit integer as the graph format writes it: ASCII digits with an
# optional sign.  Anything else (12.5, 1e3, trailing blanks, a Unicode minus)
# is not a number.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# The white space a blank or comment line may hold (Java's \s).
WHITE_SPACE = " \t\n\x0b\f\r"


def split_fields(line: Column) -> Column:
    """Split on tabs and drop trailing empty fields.

    An empty line is one empty field; a line of tabs only has no fields.
    Only plain trims and a single-character split are used (no regular
    expression), so the expression stays cheap wherever Catalyst inlines it.
    """
    trimmed = F.rtrim(line, F.lit("\t"))
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, "\t", -1))
    )


def is_blank(line: Column) -> Column:
    """Empty or white space only."""
    return F.trim(line, F.lit(WHITE_SPACE)) == F.lit("")


def is_comment(line: Column) -> Column:
    """Optional white space, then ``#``."""
    return F.startswith(F.ltrim(line, F.lit(WHITE_SPACE)), F.lit("#"))


def field(fields: Column, index: int) -> Column:
    """Zero-based field, null when the record is shorter."""
    return F.get(fields, index)


def decode_body(raw: Column) -> Column:
    """Decode a dump body: the null marker becomes null, escaped newlines real ones."""
    return F.when(raw == F.lit(NULL_BODY), F.lit(None).cast("string")).otherwise(
        F.replace(raw, F.lit(ESCAPED_NEWLINE), F.lit("\n"))
    )


def parse_int64(text: Column) -> Column:
    """Strictly parse a signed base-10 integer into bigint; null when it is not one
    or does not fit in 64 bits."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def format_report(key: Column, value: Column, missing: str | None = None) -> Column:
    """``key<TAB>value`` report line; ``missing`` is written for a null value."""
    text = value.cast("string")
    if missing is not None:
        text = F.coalesce(text, F.lit(missing))
    return F.concat_ws("\t", key.cast("string"), text)
