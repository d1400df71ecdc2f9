"""Parsing of the landed string fields into integers.

Each rule is written once as a Spark SQL expression over a column name, so the
same text serves DataFrame code (through ``F.expr``) and SQL views. All of it
is built-in functions that run inside whole-stage codegen. A value that does not
follow the rule becomes NULL; nothing raises, whatever ANSI mode says, because
every cast is guarded by a pattern or is a ``try_cast``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space removed around parsed fields, as a Spark SQL literal: tab to
# carriage return, space, next line, no-break space and the other separators.
WS_LITERAL = "'" + "".join(
    f"\\u{code:04X}"
    for code in [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
) + "'"

# Whole integer, optional minus sign.
INTEGER_PATTERN = "'^-?[0-9]+\\\\z'"
# Plain decimal below 10^12 in magnitude: sign, leading zeros, at most twelve
# significant integer digits, optional fraction.
EPOCH_PATTERN = "'^-?0*[0-9]{1,12}(\\\\.[0-9]+)?\\\\z'"
# A star rating is one digit.
STARS_PATTERN = "'^[0-9]\\\\z'"


def _name(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def strip_ws_sql(c: str) -> str:
    return f"btrim({_name(c)}, {WS_LITERAL})"


def item_id_sql(c: str) -> str:
    """Item id text to BIGINT: digits with an optional minus sign that fit a BIGINT."""
    s = strip_ws_sql(c)
    return f"CASE WHEN {s} RLIKE {INTEGER_PATTERN} THEN try_cast({s} AS BIGINT) END"


def epoch_s_sql(c: str) -> str:
    """Epoch-seconds text to whole seconds, rounded down.

    The pattern validates the text; the integer part is then read with plain
    string functions, and a negative value with a non-zero fraction moves down
    by one.
    """
    s = strip_ws_sql(c)
    negative = f"startswith({s}, '-')"
    body = f"(CASE WHEN {negative} THEN substr({s}, 2) ELSE {s} END)"
    digits = f"try_cast(substring_index({body}, '.', 1) AS BIGINT)"
    fraction = f"coalesce(translate(CASE WHEN contains({body}, '.') THEN substring_index({body}, '.', -1) END, '0', '') <> '', false)"
    return (
        f"CAST(CASE WHEN {s} RLIKE {EPOCH_PATTERN} THEN "
        f"CASE WHEN {negative} AND {fraction} THEN -{digits} - 1 WHEN {negative} THEN -{digits} ELSE {digits} END "
        f"END AS BIGINT)"
    )


def stars_sql(c: str) -> str:
    """Star text to INT: exactly one digit 0-9 after stripping white space."""
    s = strip_ws_sql(c)
    return f"CASE WHEN {s} RLIKE {STARS_PATTERN} THEN try_cast({s} AS INT) END"


def strip_ws(c: str) -> Column:
    """Remove leading and trailing white space."""
    return F.expr(strip_ws_sql(c))


def parse_item_id(c: str) -> Column:
    return F.expr(item_id_sql(c))


def parse_epoch_s(c: str) -> Column:
    return F.expr(epoch_s_sql(c))


def parse_stars(c: str) -> Column:
    return F.expr(stars_sql(c))
