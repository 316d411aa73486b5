"""Text rules of the catalogue export, as Spark column expressions.

All of these run inside whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space ((?U) makes \s Unicode-aware in Java regex).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# A decimal number: optional sign, digits with optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# A leading 'GG' or 'AG' (case-sensitive), removed once from tag values.
_GG_AG = r"^(GG|AG)"
# Trailing digits (Unicode decimal digits).
_TRAILING_DIGITS = r"(?U)\d+$"

# Tag prefixes the recommenders one-hot encode.
RECOMMENDER_PREFIXES = ("Category", "SKU Type", "Tag")
# Tag prefixes the catalogue description encodes.
DESCRIPTION_PREFIXES = ("Category", "SKU Type", "Campaign", "Tag")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ustrip(col: Column | str) -> Column:
    """Remove Unicode white space at both ends."""
    return F.regexp_replace(_c(col), _EDGE_SPACE, "")


def parse_sku(col: Column | str) -> Column:
    """Exported SKU text -> bigint.

    Apostrophes are removed and surrounding white space trimmed; the rest must
    be a decimal number whose value is integral and fits 64 bits, else null.
    This is decided from the digits and the exponent of the text, so neither
    long fractions nor large SKUs are rounded.
    """
    text = ustrip(F.regexp_replace(_c(col), "'", ""))
    mantissa = F.regexp_extract(text, r"^[+-]?([0-9.]+)", 1)
    exponent = F.regexp_extract(text, r"[eE]([+-]?[0-9]+)$", 1)
    exponent = F.when(exponent == "", F.lit(0)).otherwise(exponent.try_cast("int"))
    fraction = F.split_part(mantissa, F.lit("."), F.lit(2))
    digits = F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), "^0+", "")
    leading = F.regexp_replace(digits, "0+$", "")
    # Zeros between the last other digit and the decimal point; negative if that digit is behind the point.
    zeros = exponent.cast("bigint") - F.length(fraction) + F.length(digits) - F.length(leading)
    number = F.concat(
        F.regexp_extract(text, "^-", 0), leading, F.repeat(F.lit("0"), F.when(zeros.between(0, 19), zeros).cast("int"))
    )
    return F.when(text.rlike(DECIMAL_NUMBER), F.when(leading == "", F.lit(0)).otherwise(number.try_cast("bigint")))


def parse_number(col: Column | str) -> Column:
    """Exported number text -> double, by the rule of :func:`parse_sku` but with fractions."""
    text = ustrip(F.regexp_replace(_c(col), "'", ""))
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def email_address(col: Column | str) -> Column:
    """Email without outer white space and in lower case; null if nothing is left."""
    return F.nullif(F.lower(ustrip(col)), F.lit(""))


def starts_with(col: Column | str, prefix: str) -> Column:
    """Null-safe, case-sensitive prefix test: null text gives false."""
    return F.coalesce(_c(col).startswith(prefix), F.lit(False))


def tag_items(tags: Column | str) -> Column:
    """Array of the comma-separated items of a tag string (empty items kept)."""
    return F.split(_c(tags), ",", -1)


def item_prefix(item: Column) -> Column:
    """Text before the first ':' of a tag item, stripped."""
    return ustrip(F.substring_index(item, ":", 1))


def item_value(item: Column) -> Column:
    """Text after the first ':' of a tag item, unstripped."""
    return F.substr(item, F.instr(item, ":") + 1)


def drop_gg_ag(value: Column) -> Column:
    return F.regexp_replace(value, _GG_AG, "")


def drop_trailing_digits(value: Column) -> Column:
    return F.regexp_replace(value, _TRAILING_DIGITS, "")


def value_recommender(raw: Column) -> Column:
    """Recommender rule: drop GG/AG before any strip, strip, lower, then drop
    trailing digits without a final strip ('GGsummer 2024' -> 'summer ')."""
    return drop_trailing_digits(F.lower(ustrip(drop_gg_ag(raw))))


def value_popularity(raw: Column) -> Column:
    """Popularity-script rule: drop GG/AG before stripping, strip, lower; digits stay."""
    return F.lower(ustrip(drop_gg_ag(raw)))


def _tag_value_cleanup(value: Column) -> Column:
    """For 'Tag' values: drop GG/AG, strip, drop trailing digits, strip."""
    return ustrip(drop_trailing_digits(ustrip(drop_gg_ag(value))))


def value_description(prefix: Column, raw: Column) -> Column:
    """Description rule: value stripped; only 'Tag' values lose GG/AG and
    trailing digits and are lower-cased; other prefixes keep their case."""
    value = ustrip(raw)
    return F.when(prefix == "Tag", F.lower(_tag_value_cleanup(value))).otherwise(value)


def value_vocabulary(prefix: Column, raw: Column) -> Column:
    """Vocabulary rule: as the description rule, but every prefix is lower-cased."""
    value = ustrip(raw)
    return F.lower(F.when(prefix == "Tag", _tag_value_cleanup(value)).otherwise(value))


def first_campaign(tags: Column | str, prefix: str = "Campaign") -> Column:
    """Value of the first item whose stripped prefix equals ``prefix``, stripped;
    null when there is none or the tags are null."""
    hits = F.filter(
        tag_items(tags),
        lambda it: (F.instr(it, ":") > 0) & (ustrip(F.substring_index(it, ":", 1)) == F.lit(prefix)),
    )
    first = F.get(hits, 0)
    return ustrip(item_value(first))
