"""JSON numbers in their own spelling.

Spark's JSON readers turn numbers into values and print those, so ``1.50``
becomes ``1.5``. Putting every number between quotes behind a marker before the
read keeps its text. The marker is a private-use character; where a text holds it
already, as itself or by its escape, it is doubled until the marks are taken off.
"""

from __future__ import annotations

from string import ascii_letters

from pyspark.sql import Column
from pyspark.sql import functions as F

_MARK = "\ue000"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# Each match takes up where the last one ended and passes over whole strings.
_NUMBER = rf'(?s)\G([^"0-9-]*+(?:{_STRING}[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)'

# A bracket that ends a value and has none behind it, one of JSON's three words, or a letter inside a number.
_STRICT_PART = r'[\]}](?!\s*[\[{"A-Za-z0-9-])|(?<![A-Za-z0-9.])(?:true|false|null)(?![A-Za-z])|(?<=[A-Za-z0-9.])[A-Za-z]'
# Listed letters are found faster than ranges.
_OTHER = rf'[^"\]}}{ascii_letters}]*+'
_STRICT_ARRAY = rf'(?s)^\s*+\[{_OTHER}(?:(?:{_STRING}|"|{_STRICT_PART}){_OTHER})*+\z'


def with_marked_numbers(text: Column) -> Column:
    """JSON text whose numbers are marked strings."""
    # Searching for a mark is cheap, and few texts hold one.
    held = text.contains(_MARK) | text.contains("\\ue000") | text.contains("\\uE000")
    text = F.when(held, F.regexp_replace(text, rf"{_MARK}|(?<!\\)(?:\\\\)*+\\u[eE]000", "$0$0")).otherwise(text)
    return F.regexp_replace(text, _NUMBER, f'$1"{_MARK}$2"')


def unmarked(text: Column) -> Column:
    """Text read from marked JSON, with numbers as they were written."""
    return F.regexp_replace(text, f'"{_MARK}(-?[0-9][^"]*)"|{_MARK}({_MARK})|{_MARK}', "$1$2")


def unmarked_value(text: Column) -> Column:
    """The same for a single name or value, most of which hold no mark or are a marked number."""
    number = text.startswith(_MARK) & ~F.substring(text, 2, 2**31 - 1).contains(_MARK)
    return F.when(~text.contains(_MARK), text).when(number, F.substring(text, 2, 2**31 - 1)).otherwise(unmarked(text))


def is_strict_array(text: Column) -> Column:
    """Whether JSON text that a lenient reader accepts as an array is one: nothing after it, no NaN or bare words."""
    return text.rlike(_STRICT_ARRAY) & text.rlike(r"\]\s*$")
