"""Parse and normalize the string fields of an invoice line. Unparseable values become null.

Every function takes the name of a string column or a SQL expression. None of them fails on bad input,
with or without ANSI mode.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schemas import PRICE_TYPE, UNKNOWN_CUSTOMER

ASCII_WHITE_SPACE = " \t\n\v\f\r"
# All characters with the Unicode property White_Space.
UNICODE_WHITE_SPACE = ASCII_WHITE_SPACE + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

_QUANTITY = r"\A\s*+[+-]?\d++(?:\.\d*+)?\s*+\z"
_MANTISSA = r"\A\s*+[+-]?(?:\d++\.?+\d*+|\.\d++)"
_PLAIN_PRICE = _MANTISSA + r"\s*+\z"
_EXPONENT_PRICE = _MANTISSA + r"[eE][+-]?\d++\s*+\z"
_DATE_OR_ANYTHING = r"(?s)\A(?:(\d\d?)/(\d\d?)/(?!0000)(\d{4})( \d\d?:\d\d)\z|.*)"
# An explicit character class needs one table lookup per character; `[^\w\s]` takes 50% longer.
_NOT_IN_DESCRIPTION = f"[^{string.ascii_letters}{string.digits}_{ASCII_WHITE_SPACE}]"


def read_quantity(text: str) -> Column:
    """Parse a quantity as a 32-bit integer, truncating any fraction (`4.6` becomes 4)."""
    integer_part = f"substring_index({text}, '.', 1)"
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{_QUANTITY}' THEN try_cast({integer_part} AS INT) END"
    )


def read_price(text: str) -> Column:
    """Parse a decimal with an optional exponent, rounding half up to four places."""
    # Rescaling a value such as 1e-999999999 would stall the task, and it rounds to zero anyway.
    is_near_zero = f"abs(try_cast({text} AS DOUBLE)) < 1e-{PRICE_TYPE.scale + 1}"
    price_sql = f"""CASE
        WHEN {text} RLIKE r'{_PLAIN_PRICE}' THEN {text}
        WHEN {text} RLIKE r'{_EXPONENT_PRICE}' THEN if({is_near_zero}, '0', {text})
    END"""
    return F.expr(f"try_cast({price_sql} AS {PRICE_TYPE.simpleString()})")


def read_invoice_date(text: str) -> Column:
    """A real date and time written exactly as month/day/year hour:minute, like `3/7/2025 9:05`.

    The text is rearranged year first and cast. Unlike a format pattern, that is independent of
    the session's time zone and parser policy.
    """
    year_first = f"regexp_replace({text}, r'{_DATE_OR_ANYTHING}', '$3-$1-$2$4')"
    return F.expr(f"try_cast({year_first} AS TIMESTAMP_NTZ)")


FIELD_PARSERS = {
    "quantity": read_quantity,
    "unit_price": read_price,
    "invoice_date": read_invoice_date,
}


def tidy_description(text: str) -> Column:
    """Keep only ASCII letters, digits, underscores and whitespace, then trim spaces and uppercase."""
    return F.expr(f"upper(trim(regexp_replace({text}, '{_NOT_IN_DESCRIPTION}', '')))")


def tidy_customer(text: str) -> Column:
    """Trim spaces from the customer ID, replacing null or empty IDs (guests) with `UNKNOWN_CUSTOMER`."""
    return F.expr(f"if(trim({text}) <> '', trim({text}), '{UNKNOWN_CUSTOMER}')")


def strip_white_space(text: str) -> Column:
    """Strip leading and trailing Unicode whitespace, including tabs, line breaks and non-breaking spaces."""
    return F.btrim(F.expr(text), F.lit(UNICODE_WHITE_SPACE))
