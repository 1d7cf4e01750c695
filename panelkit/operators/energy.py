"""Primary energy from several providers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.config import ENERGY_PROVIDERS


def provider_values(energy: DataFrame, providers: list[str]) -> DataFrame:
    """Per ``(country, year)``, each listed provider's latest non-null value.

    "Latest" is the greatest ``record_id``.  One aggregation computes every
    provider's pick (``max_by`` skips rows whose ordering is NULL), so the
    providers are combined without a join.  Columns ``v0, v1, ...`` follow the
    order of ``providers``.
    """
    usable = energy.where(F.col("matched"))
    picks = []
    for i, p in enumerate(providers):
        mine = (F.col("provider") == p) & F.col("primary_energy_twh").isNotNull()
        picks.append(F.max_by(F.when(mine, F.col("primary_energy_twh")),
                              F.when(mine, F.col("record_id"))).alias(f"v{i}"))
    return usable.groupBy("country", "year").agg(*picks)


def combine_providers(energy: DataFrame, providers: list[str] | None = None) -> DataFrame:
    """One primary-energy series: the first provider with a value wins.

    Every key with a row from any provider is kept; ``provider`` names the one
    used, NULL when none has a value.  Values stay in TWh.
    """
    providers = providers or ENERGY_PROVIDERS
    values = provider_values(energy, providers)
    chosen = F.lit(None).cast("string")
    for i in reversed(range(len(providers))):
        chosen = F.when(F.col(f"v{i}").isNotNull(), F.lit(providers[i])).otherwise(chosen)
    return values.select(
        "country", "year",
        F.coalesce(*[F.col(f"v{i}") for i in range(len(providers))]).alias("primary_energy_consumption"),
        chosen.alias("provider"),
    )


def provider_disagreement(energy: DataFrame, threshold: float = 0.05,
                          providers: list[str] | None = None) -> DataFrame:
    """Keys where both providers report and their relative difference exceeds ``threshold``."""
    a, b = (providers or ENERGY_PROVIDERS)[:2]
    values = provider_values(energy, [a, b])
    rel = F.try_divide(F.abs(F.col("v0") - F.col("v1")),
                       F.greatest(F.abs(F.col("v0")), F.abs(F.col("v1"))))
    return (
        values.where(F.col("v0").isNotNull() & F.col("v1").isNotNull())
        .select("country", "year", F.col("v0").alias("value_a"), F.col("v1").alias("value_b"),
                rel.alias("relative_difference"))
        .where(F.col("relative_difference") > F.lit(threshold))
    )
