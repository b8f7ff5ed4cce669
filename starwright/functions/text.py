"""String expressions for names, text normalization and conditional labels."""

import re
import unicodedata
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps lowercase Latin letters with diacritics, such as U+00F8 or U+00FC, to the base letter in their Unicode name.
_ACCENTS = {
    letter: found[1].lower()
    for letter in map(chr, range(0xC0, 0x180))
    if (found := re.match(r"LATIN SMALL LETTER (.) WITH", unicodedata.name(letter)))
}


def customer_name() -> Column:
    """Concatenate a staged line's customer first and last name with a space; null if either is null."""
    return F.expr("concat(customer_fname, ' ', customer_lname)")


def normalize_text(text: str) -> Column:
    """Trim and lowercase the text, returning null if the result is empty."""
    return F.expr(f"nullif(lower(trim({text})), '')")


def normalize_words(text: str) -> Column:
    """Collapse repeated spaces and apply ``normalize_text``."""
    return normalize_text(f"regexp_replace({text}, ' +', ' ')")


def fix_mojibake(text: str) -> str:
    """Build SQL that repairs UTF-8 text wrongly decoded as Latin-1 and leaves other text unchanged."""
    as_utf8 = f"try_validate_utf8(string(encode({text}, 'ISO-8859-1')))"
    return f"coalesce(CASE WHEN {text} NOT RLIKE r'[^\\x00-\\xFF]' THEN {as_utf8} END, {text})"


def normalize_alphanumeric(text: str) -> Column:
    """Lowercase the text, strip accents and keep only letters and digits, returning null if none remain."""
    unaccented = f"translate(lower({text}), '{''.join(_ACCENTS)}', '{''.join(_ACCENTS.values())}')"
    return F.expr(
        rf"nullif(regexp_replace({unaccented}, r'[^\p{{L}}\p{{N}}]', ''), '')"
    )


def first_matching_label(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> Column:
    """Return the label of the first SQL condition that is true."""
    branches = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in conditions.items()
    )
    fallback = f"ELSE '{otherwise}'" if otherwise else ""
    return F.expr(f"CASE {branches} {fallback} END")


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions, in order, or null if there are none."""
    labels = F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in conditions.items())
    )
    return F.nullif(labels, F.lit(""))
