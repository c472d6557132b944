"""Domain name expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Last two labels: a label of letters, digits and hyphens, a dot, then a
# lower-case ASCII top label that must end the text exactly.
SLD_PATTERN = r"[A-Za-z0-9\-]+\.[a-z]+\z"


def second_level_domain(col) -> Column:
    """The last two labels of a domain name, NULL when the pattern does not match.

    The match is case-sensitive and unanchored at the start, so
    ``a.example.co.uk`` gives ``co.uk``; a trailing dot or newline gives NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_substr(c, F.lit(SLD_PATTERN))
