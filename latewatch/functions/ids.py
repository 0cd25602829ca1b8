"""Identifier cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space collapsed in route ids: space, tab, LF, CR, FF and VT.
ROUTE_SPACE_RUN = "[ \\t\\n\\r\\f\\x0B]+"


def normalize_route(route: Column | str) -> Column:
    """Collapse each ASCII white-space run to one space, trim spaces, upper-case.

    Other Unicode spaces (a no-break space, for one) are kept as they are.
    """
    r = F.col(route) if isinstance(route, str) else route
    return F.upper(F.trim(F.regexp_replace(r, ROUTE_SPACE_RUN, " ")))


def trim_stop(stop: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and case stay."""
    s = F.col(stop) if isinstance(stop, str) else stop
    return F.trim(s)
