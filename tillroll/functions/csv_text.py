"""Split CSV text into records and fields.

A field that starts with a double quote extends to its closing quote and may contain commas, line
breaks and escaped (doubled) quotes. Quotes anywhere else are treated as literal characters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?)?+[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
_UNCLOSED_QUOTE = rf'\A(?:{_FIELD}[,\r\n])*+"{_QUOTED_TEXT}\z'
_QUOTED_AND_REST = rf'(?s)\A"({_QUOTED_TEXT})"?(.*)'


def first_record(text: Column) -> Column:
    """Return the first CSV record, or an empty string if there is none."""
    return F.regexp_extract(text, _RECORD, 0)


def has_unclosed_quote(text: Column) -> Column:
    """Check whether the CSV text ends inside a quoted field."""
    return text.rlike(_UNCLOSED_QUOTE)


def split_records(text: Column) -> Column:
    """Split CSV text into records in order, dropping line terminators and empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(record.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_AND_REST, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, _QUOTED_AND_REST, 2)
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)
