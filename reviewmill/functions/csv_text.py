"""Column expressions for parsing CSV text.

Records end with LF or CRLF outside quotes. A quoted field may contain commas, line breaks and doubled
quotes. Backslashes are literal characters, as are quotes inside an unquoted field.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

# A doubled quote matches as the end of one quoted segment and the start of the next. Possessive
# quantifiers keep matching linear and avoid stack growth, regardless of input length.
_QUOTED = r'(?:"[^"]*")*+'
_FIELD = rf"{_QUOTED}[^,\n]*(?<!\r(?=\n|\z))"
_RECORD = rf"(?!\A\x{{FEFF}}|\r?\n|\r?\z)(?>{_FIELD})(?:,{_FIELD})*+"
_UNCLOSED_QUOTE = rf'\A\x{{FEFF}}?+(?:{_QUOTED}(?!")[^,\n]*+[,\n])*+{_QUOTED}"'
_FIELD_AND_COMMA = r'("[^"]*(?:""[^"]*)*+(?=",)|[^,]*)"?,'


def split_records(text: Column) -> Column:
    """Split file contents into records, dropping the byte order mark, line endings and empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def first_record(text: Column) -> Column:
    """Return the first record as defined by ``split_records``, or an empty string if there is none."""
    return regexp_extract(text, _RECORD, 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields. Quoted fields keep their opening quote as a marker for ``unquote``."""
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(",")), lit(_FIELD_AND_COMMA), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Return the unescaped value of a field. Empty fields become null, whether quoted or not."""
    unescaped = replace(substr(field, lit(2)), lit('""'), lit('"'))
    return (
        when(field.isin("", '"'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def has_unclosed_quote(text: Column) -> Column:
    """Check whether a line or file has an unclosed quoted field. The text must start at a field boundary."""
    return text.contains('"') & text.rlike(_UNCLOSED_QUOTE)


def strip_trailing_cr(line: Column) -> Column:
    """Strip the trailing CR from a line that was split on LF."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
