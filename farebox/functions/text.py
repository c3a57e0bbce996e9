"""Text expressions: literal replacement, name normalization and JSON field extraction."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Snake-casing: an underscore goes before the last capital of a capital run that
# is followed by a lower-case letter, and between a lower-case letter or digit
# and a following capital; the result is lower-cased.
_CAP_RUN = r"([A-Z]+)([A-Z][a-z])"
_LOWER_CAP = r"([a-z0-9])([A-Z])"


def replace_text(c: Column | str, old: str, new: str) -> Column:
    """Literal, case-sensitive replacement of every occurrence of ``old``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.replace(col, F.lit(old), F.lit(new))


def snake_case(name: str) -> str:
    """``Trip_Dropoff_DateTime`` -> ``trip_dropoff_date_time``; ``Start_Lat`` -> ``start_lat``."""
    s = re.sub(_CAP_RUN, r"\1_\2", name)
    s = re.sub(_LOWER_CAP, r"\1_\2", s)
    return s.lower()


def snake_case_col(c: Column | str) -> Column:
    """:func:`snake_case` as a ``Column`` expression over text values."""
    col = F.col(c) if isinstance(c, str) else c
    s = F.regexp_replace(col, _CAP_RUN, "$1_$2")
    s = F.regexp_replace(s, _LOWER_CAP, "$1_$2")
    return F.lower(s)


def extract_paths(c: Column | str, paths: Mapping[str, str], is_json_text: bool = True) -> list[Column]:
    """Pull named fields out of JSON text (``$.a.b`` paths) or a struct (``a.b`` paths)."""
    col = F.col(c) if isinstance(c, str) else c
    out = []
    for alias, path in paths.items():
        if is_json_text:
            out.append(F.get_json_object(col, path).alias(alias))
        else:
            expr = col
            for part in path.split("."):
                expr = expr.getField(part)
            out.append(expr.alias(alias))
    return out
