"""Unicode-aware string expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketmill.functions.columns import ColumnOrName, as_column, is_true

# All Unicode whitespace characters; the ideographic space U+3000 is the highest code point.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_DOTLESS_I = "\N{LATIN SMALL LETTER DOTLESS I}"
_KELVIN = "\N{KELVIN SIGN}"
_CHEROKEE_CAPITALS = "".join(map(chr, range(0x13A0, 0x13F6)))


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's `trim` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_empty(text: ColumnOrName) -> Column:
    """Return whether the text is null or empty."""
    return ~is_true(as_column(text) != "")


def casefold(text: ColumnOrName) -> Column:
    """Apply full Unicode case folding, equivalent to Python's `str.casefold`.

    A round trip through uppercase expands letters such as 'ß', which `lower` leaves unchanged. There are
    three special cases. To avoid gaining a dot, the dotless i is temporarily replaced with the Kelvin sign,
    which never occurs in lowercased text. Final sigma folds to regular sigma. Cherokee folds to uppercase.
    """
    lowercased = F.lower(text)
    uppercased = F.upper(F.replace(lowercased, F.lit(_DOTLESS_I), F.lit(_KELVIN)))
    expanded = F.lower(F.replace(uppercased, F.lit(_KELVIN), F.lit(_DOTLESS_I)))
    folded = F.translate(
        expanded, "ς" + _CHEROKEE_CAPITALS.lower(), "σ" + _CHEROKEE_CAPITALS
    )
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, lowercased).otherwise(folded)


def same_label(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compare two labels case-insensitively. Whitespace is significant, and nulls never match."""
    return is_true(
        (as_column(left) == as_column(right)) | (casefold(left) == casefold(right))
    )


def replace_matches(
    text: ColumnOrName, pattern: str, replacement: ColumnOrName
) -> Column:
    """Replace all regex matches in one pass, treating dollar signs and backslashes in `replacement` as literals."""
    escaped = F.replace(
        F.replace(replacement, F.lit("\\"), F.lit("\\\\")), F.lit("$"), F.lit("\\$")
    )
    return F.regexp_replace(text, F.lit(pattern), escaped)
