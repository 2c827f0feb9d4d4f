"""Size rules for free-text size/spec/colour cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from resalegap.functions.text import WHITE_SPACE, first_capture, fold_key

# White space as a regular-expression class: the characters of str.isspace.
_SPACE = "[" + "".join(f"\\x{{{ord(ch):x}}}" for ch in WHITE_SPACE) + "]"
# Korean shoe size: 'KR', white space, then the digits ('KR 265.5' gives '265').
KR_SIZE = r"(?i)KR" + _SPACE + r"+([0-9]+)"
# Apparel size: case-sensitive 'SIZE', white space, then a run of A-Z and 0-9
# ('SIZE Free' gives 'F').
APPAREL_SIZE = r"SIZE" + _SPACE + r"+([A-Z0-9]+)"

# Categories whose variants carry apparel sizes, compared ignoring case.
APPAREL_CATEGORIES = ("Apparel", "Women's Apparel", "Kids' Apparel")
# The category whose apparel sizes are cleared.
UNDERWEAR = "Underwear"
# An apparel run that is a fragment of a spec such as 'SIZE A/M'.
CLEARED_RUN = "A"


def kr_size(spec: str | Column) -> Column:
    return first_capture(spec, KR_SIZE)


def apparel_run(spec: str | Column, category: str | Column,
                categories: tuple[str, ...] = APPAREL_CATEGORIES) -> Column:
    """The captured apparel run for apparel categories, before clearing."""
    keys = [c.lower() for c in categories]
    return F.when(fold_key(category).isin(keys), first_capture(spec, APPAREL_SIZE))


def apparel_cleared(run: str | Column, category: str | Column) -> Column:
    """Whether a captured run is cleared: it is 'A', or the product is underwear."""
    run = F.col(run) if isinstance(run, str) else run
    return run.isNotNull() & (
        (run == F.lit(CLEARED_RUN))
        | F.coalesce(fold_key(category) == F.lit(UNDERWEAR.lower()), F.lit(False))
    )
