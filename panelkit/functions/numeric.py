"""Arithmetic of derived indicators.

Every ratio goes through ``try_divide`` so a zero denominator gives NULL under
ANSI mode instead of failing the job, and NULL inputs stay NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(x: Column) -> Column:
    """NaN and NULL both mean "missing"; keep only NULL."""
    return F.nanvl(x, F.lit(None).cast("double"))


def ratio(numerator: Column, denominator: Column, scale: float = 1.0) -> Column:
    """``numerator * scale / denominator``; NULL when either is NULL or the denominator is zero."""
    num = numerator if scale == 1.0 else numerator * F.lit(scale)
    return F.try_divide(num, denominator.cast("double"))


def per_capita(x: Column, population: Column, scale: float) -> Column:
    """Per person: 1e6 turns million tonnes into tonnes, 1e9 turns TWh into kWh."""
    return ratio(x, population, scale)


def per_gdp(x: Column, gdp: Column, scale: float = 1e9) -> Column:
    """Per international dollar: million tonnes to kg, TWh to kWh."""
    return ratio(x, gdp, scale)


def per_unit_energy(x: Column, energy: Column) -> Column:
    """Million tonnes over TWh, which is kilograms per kWh."""
    return ratio(x, energy)


def including_luc(co2: Column, luc: Column) -> Column:
    """Emissions plus land-use change; NULL when either is missing."""
    return co2 + luc


def trade_balance(consumption: Column, co2: Column) -> Column:
    """Consumption minus production emissions: positive for net importers."""
    return consumption - co2


def percent(part: Column, whole: Column) -> Column:
    """``100 * part / whole``; NULL on a NULL operand or a zero whole."""
    return ratio(part, whole, 100.0)
