"""Parse numbers, timestamps and identifiers from staged string columns.

All parsers are independent of the session's ANSI mode and time zone.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented Portuguese letters and their unaccented equivalents.
_ACCENTED_CHARS = "áàâãéêíóôõúüç"
_UNACCENTED_CHARS = "aaaaeeiooouuc"


def number(col_name: str) -> Column:
    """Parse a string as a finite double, or null if invalid. Decimal commas are not supported."""
    # The modulo preserves finite values and turns infinities into NaN, with only a single cast.
    finite_or_nan = F.col(col_name).try_cast("double") % sys.float_info.max
    return F.nanvl(finite_or_nan, F.lit(None))


def sample_time(col_name: str = "din_instante") -> Column:
    """Parse an ISO date or datetime string as ``timestamp_ntz``, or null if invalid."""
    text = F.col(col_name)
    # Without the length check, the cast would interpret a bare number as a year.
    return F.when(
        F.octet_length(text) >= len("YYYY-MM-DD"), text.try_cast("timestamp_ntz")
    )


def parse_sample_time_strict(col_name: str = "din_instante") -> Column:
    """Like :func:`sample_time`, but fail the job on invalid input. Nulls pass through."""
    text = F.col(col_name)
    parse_error = F.raise_error(F.format_string(f"unreadable {col_name}: '%s'", text))
    return F.coalesce(sample_time(col_name), F.when(text.isNotNull(), parse_error))


def is_non_empty(col_name: str) -> Column:
    """Check that a string is neither null nor empty, without trimming. Never returns null."""
    text = F.col(col_name)
    return text.isNotNull() & (text != "")


def parse_plant_code(col_name: str = "ceg") -> Column:
    """Return the regulator's plant code, with missing-value placeholders converted to null."""
    code = F.col(col_name)
    return F.when(~code.isin("", "-"), code)


def parse_company_id(col_name: str = "cnpj") -> Column:
    """Extract the digits of a tax ID, preserving leading zeros; null if there are no digits."""
    return F.nullif(F.regexp_replace(col_name, "[^0-9]+", ""), F.lit(""))


def normalize_name(col_name: str) -> Column:
    """Lowercase a name and strip accents and punctuation for matching; null if left empty."""
    unaccented = F.translate(F.lower(col_name), _ACCENTED_CHARS, _UNACCENTED_CHARS)
    return F.nullif(F.trim(F.regexp_replace(unaccented, "[^a-z0-9]+", " ")), F.lit(""))
