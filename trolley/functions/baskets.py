"""Basket text: parsing a line into items and writing items back as a line.

A basket line lists items separated by one or more spaces. An item holding a
space or a quote is written in double quotes, with an inner quote doubled.
Both directions are built-in string and higher-order array functions, so
they run inside generated code without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One token: a double-quoted run (doubled quotes inside) or a run of non-spaces.
# Possessive repeats keep the matcher's stack flat however long an item is.
TOKEN_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^ ]++'


def _unquote(token: Column) -> Column:
    quoted = token.startswith('"') & token.endswith('"') & (F.length(token) >= 2)
    inner = F.regexp_extract(token, r'(?s)^"(.*)"$', 1)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(token)


def basket_items(line: Column | str, trim: bool = False) -> Column:
    """Distinct items of a basket line in code-point order (empty line: empty array).

    ``trim`` also strips blanks around each item.
    """
    line = F.col(line) if isinstance(line, str) else line
    tokens = F.regexp_extract_all(F.coalesce(line, F.lit("")), F.lit(TOKEN_PATTERN), 0)
    items = F.transform(tokens, _unquote)
    if trim:
        items = F.transform(items, lambda x: F.btrim(x))
    return F.array_sort(F.array_distinct(items))


def basket_line(items: Column | str) -> Column:
    """Items in code-point order, each double-quoted with inner quotes doubled,
    separated by one space."""
    items = F.col(items) if isinstance(items, str) else items
    quoted = F.transform(F.array_sort(items),
                         lambda x: F.concat(F.lit('"'), F.replace(x, F.lit('"'), F.lit('""')),
                                            F.lit('"')))
    return F.array_join(quoted, " ")
