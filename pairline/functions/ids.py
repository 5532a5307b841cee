"""The canonical form of an id, to find ids that differ only in case or invisible characters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from an id before comparison: every Unicode white-space
# character (Java's \s with UNICODE_CHARACTER_CLASS, which includes the
# no-break spaces), the no-break spaces U+00A0, U+2007 and U+202F explicitly,
# and the zero-width characters U+200B, U+200C, U+200D and U+FEFF.
INVISIBLE = r"(?U)[\s\x{00A0}\x{2007}\x{202F}\x{200B}-\x{200D}\x{FEFF}]"


def canonical_id(col: Column | str) -> Column:
    """Remove white space, no-break and zero-width characters anywhere in the id, then upper-case it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.regexp_replace(c, INVISIBLE, ""))
