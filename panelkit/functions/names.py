"""Column expressions for location names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkit.config import NAME_TRIM, NO_BREAK_SPACE


def normalise_name(name: Column) -> Column:
    """Trim space, tab and no-break space at both ends; inner no-break spaces become spaces.

    Case is kept, so the result is still the provider's spelling.
    """
    return F.translate(F.trim(name, F.lit(NAME_TRIM)), NO_BREAK_SPACE, " ")


def name_key(name: Column) -> Column:
    """Case-insensitive matching key of an already normalised name."""
    return F.lower(name)


def deprecated_key(name: Column) -> Column:
    """Key compared with the deprecated-name list: ends trimmed, lower-cased."""
    return F.lower(F.trim(name, F.lit(NAME_TRIM)))
