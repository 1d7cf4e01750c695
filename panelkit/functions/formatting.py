"""Fixed-decimal rendering of doubles for the published CSV.

The published CSV shows doubles with exactly three decimals, rounding the exact
binary value half to even (the result of C's ``%.3f``).  Spark's
``format_number`` does that for magnitudes below 2**43.  Above it a double has
at most nine binary fraction digits, so ``x * 512`` is an exact integer and
``x`` equals that integer times 0.001953125 (2**-9) exactly in decimal; the
decimal is then rounded half to even.  Beyond 2**63 / 512 every double is an
integer and ``format_number`` prints it exactly enough for the purpose.

One value slips through ``format_number``: the tie just below the first
printed digit (0.0005 for three decimals), whose binary value lies above the
tie but which Java rounds down.  Its correct text is computed once here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT_FROM = float(2 ** 43)
_EXACT_UNTIL = float(2 ** 63) / 512.0


def format_fixed(x: Column, decimals: int = 3) -> Column:
    """Render a double with ``decimals`` decimals; NULL stays NULL."""
    pattern = "0." + "0" * decimals if decimals > 0 else "0"
    small = F.call_function("format_number", x, F.lit(pattern))
    scaled = (x * F.lit(512.0)).cast("long").cast("decimal(19,0)")
    exact = F.bround(scaled * F.lit(0.001953125).cast("decimal(10,9)"), decimals)
    large = exact.cast(f"decimal(30,{decimals})").cast("string")
    big = F.abs(x)
    tie = float(f"5e-{decimals + 1}")
    tie_text = "%.*f" % (decimals, tie)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when((big >= F.lit(_EXACT_FROM)) & (big < F.lit(_EXACT_UNTIL)), large)
        .when(x == F.lit(tie), F.lit(tie_text))
        .when(x == F.lit(-tie), F.lit("-" + tie_text))
        .otherwise(small)
    )
