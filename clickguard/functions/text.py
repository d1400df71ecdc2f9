"""Text rules for reviews: blank detection and the spam rules.

The spam rules test ``review_title + " " + review_text`` (NULL taken as empty)
and give reasons in a fixed order. Rules are data, so callers can pass their own.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: the separator categories plus the ASCII controls and
# NEL. The no-break space U+00A0 is in \p{Z}.
UNICODE_WS_CLASS = "[\\p{Z}\\t\\n\\x0B\\f\\r\\x{85}]"
NON_BLANK_PATTERN = "[^\\p{Z}\\t\\n\\x0B\\f\\r\\x{85}]"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def non_blank(c) -> Column:
    """True when the value holds a character that is not Unicode white space."""
    return F.coalesce(_col(c).rlike(NON_BLANK_PATTERN), F.lit(False))


def is_blank(c) -> Column:
    """True for NULL, empty or white-space-only values."""
    return ~non_blank(c)


@dataclass(frozen=True)
class SpamRules:
    """Spam rule parameters.

    link_markers and phrases are matched as substrings of the lower-cased
    text; symbol_pattern is a regular expression on the text; a text is
    shouting with at least shout_min_letters ASCII letters of which more than
    half are upper case.
    """

    link_markers: tuple = ("http://", "https://", "www.")
    phrases: tuple = ("buy now", "click here", "free money", "limited offer")
    symbol_pattern: str = "[!$%&*#]{3,}"
    shout_min_letters: int = 10


DEFAULT_RULES = SpamRules()
RULE_NAMES = ("link", "phrase", "symbols", "shouting")


def review_text(title="review_title", text="review_text") -> Column:
    """The tested text: title, one space, text, with NULL taken as empty."""
    return F.concat(F.coalesce(_col(title), F.lit("")), F.lit(" "), F.coalesce(_col(text), F.lit("")))


UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_ASCII = UPPER_ASCII.lower()


def count_chars(c: Column, chars: str) -> Column:
    """How many characters of ``c`` are among ``chars`` (a character map, no regex)."""
    return F.length(c) - F.length(F.translate(c, chars, ""))


def ascii_letter_counts(c: Column) -> tuple[Column, Column]:
    """(ASCII letters, upper-case ASCII letters) in ``c``."""
    return count_chars(c, UPPER_ASCII + LOWER_ASCII), count_chars(c, UPPER_ASCII)


def _contains_any(c: Column, needles) -> Column:
    out = F.lit(False)
    for n in needles:
        out = out | F.contains(c, F.lit(n))
    return out


def spam_rule_flags(rules: SpamRules = DEFAULT_RULES, title="review_title", text="review_text") -> dict:
    """One boolean column per rule name, in rule order."""
    t = review_text(title, text)
    low = F.lower(t)
    letters, upper = ascii_letter_counts(t)
    return {
        "link": _contains_any(low, rules.link_markers),
        "phrase": _contains_any(low, rules.phrases),
        "symbols": t.rlike(rules.symbol_pattern),
        "shouting": (letters >= F.lit(rules.shout_min_letters)) & (upper * 2 > letters),
    }


def spam_reasons(rules: SpamRules = DEFAULT_RULES, title="review_title", text="review_text") -> Column:
    """Array of matching rule names, in rule order; empty when none match."""
    flags = spam_rule_flags(rules, title, text)
    return F.array_compact(F.array(*[F.when(flag, F.lit(name)) for name, flag in flags.items()]))
