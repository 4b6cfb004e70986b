"""Distribution of per-disk power-on hours per window and vault (the third question).

Power-on hours are cumulative, so each disk is first reduced to one value
per window and vault: its largest reading (after a counter reset this is
not the latest one; a disk that moves counts in both vaults). The per-vault
summary is the exact min, max and disk count, the earliest event time, and
quartiles - approximate (bounded rank error) or exact mid-rank.

Missing hours are read as 0 by default (``missing="zero"``), or skipped
(``missing="skip"``) so that only disks with a real reading count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultlens.functions.windows import window_start
from vaultlens.operators import quantiles as Q
from vaultlens.operators.digest import centroids, digest_quantiles
from vaultlens.session import materialize

POWER_ON_VAULTS = (1090, 1120)

RESULT_COLUMNS = ["window_start", "vault_id", "first_ts", "n", "min_hours", "p25",
                  "p50", "p75", "max_hours"]


def hours_readings(events: DataFrame, vaults: tuple[int, int] | None = POWER_ON_VAULTS,
                   missing: str = "zero") -> DataFrame:
    """(ts, vault_id, serial_number, hours) under the missing-value rule."""
    if missing == "zero":
        hours = F.coalesce(F.col("power_on_hours"), F.lit(0.0))
        kept = events
    elif missing == "skip":
        hours = F.col("power_on_hours")
        kept = events.where(F.col("power_on_hours").isNotNull())
    else:
        raise ValueError(f"missing must be 'zero' or 'skip', not {missing!r}")
    if vaults is not None:
        kept = kept.where(F.col("vault_id").between(*vaults))
    return kept.select("ts", "vault_id", "serial_number", hours.alias("hours"))


def disk_hours(events: DataFrame, days: int, offset_days: int = 0,
               vaults: tuple[int, int] | None = POWER_ON_VAULTS,
               missing: str = "zero") -> DataFrame:
    """One row per (window, vault, serial): largest hours, first ts, readings."""
    readings = hours_readings(events, vaults, missing)
    return (readings.groupBy(window_start("ts", days, offset_days).alias("window_start"),
                             "vault_id", "serial_number")
            .agg(F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("readings"),
                 F.max("hours").alias("max_hours")))


def _extent(disks: DataFrame, keys: list[str]) -> DataFrame:
    return disks.groupBy(*keys).agg(
        F.min("first_ts").alias("first_ts"), F.count(F.lit(1)).alias("n"),
        F.min("max_hours").alias("min_hours"), F.max("max_hours").alias("max_hours"),
        *Q.approx_quartiles("max_hours"))


def summarise_disks(disks: DataFrame, keys: list[str], quantiles: str = "approx") -> DataFrame:
    """Per-group n, exact extent, first_ts and quartiles of the disk values."""
    if quantiles == "approx":
        return _extent(disks, keys)
    if quantiles != "midrank":
        raise ValueError(f"quantiles must be 'approx' or 'midrank', not {quantiles!r}")
    # The exact quantiles branch several times over the disk values; compute
    # them once (one row per disk and window, far fewer than the events).
    disks = materialize(disks.select(*keys, "first_ts", "max_hours"))
    extent = disks.groupBy(*keys).agg(
        F.min("first_ts").alias("first_ts"), F.count(F.lit(1)).alias("n"),
        F.min("max_hours").alias("min_hours"), F.max("max_hours").alias("max_hours"))
    exact = Q.midrank_quantiles(disks, keys, "max_hours")
    return extent.join(exact, keys)


def vault_power_on_hours(events: DataFrame, days: int, offset_days: int = 0,
                         vaults: tuple[int, int] | None = POWER_ON_VAULTS,
                         missing: str = "zero", quantiles: str = "approx") -> DataFrame:
    """Per window and vault: n disks, min, quartiles and max of their hours."""
    disks = disk_hours(events, days, offset_days, vaults, missing)
    return summarise_disks(disks, ["window_start", "vault_id"], quantiles).select(
        *RESULT_COLUMNS)


def vault_power_on_hours_horizons(events: DataFrame, horizons=(1, 3, 23),
                                  vaults: tuple[int, int] | None = POWER_ON_VAULTS,
                                  missing: str = "zero",
                                  quantiles: str = "approx") -> DataFrame:
    """All horizons from one scan, keyed by ``horizon_days``."""
    readings = hours_readings(events, vaults, missing)
    tagged = readings.select(
        "*", F.explode(F.array(*[F.struct(F.lit(h).alias("horizon_days"),
                                          window_start("ts", h).alias("ws"))
                                 for h in horizons])).alias("_w"))
    disks = (tagged.groupBy(F.col("_w.horizon_days").alias("horizon_days"),
                            F.col("_w.ws").alias("window_start"), "vault_id", "serial_number")
             .agg(F.min("ts").alias("first_ts"), F.max("hours").alias("max_hours")))
    keys = ["horizon_days", "window_start", "vault_id"]
    return summarise_disks(disks, keys, quantiles).select("horizon_days", *RESULT_COLUMNS)


def fleet_power_on_quantiles(events: DataFrame, horizons=(1, 3, 23),
                             vaults: tuple[int, int] | None = POWER_ON_VAULTS) -> DataFrame:
    """One distribution per horizon and window over all vaults in range.

    Each vault is summarised into a KLL sketch with its exact extent and
    count; the vault summaries are then merged per window. Only vault
    summaries cross the second shuffle, never the disk values.
    """
    readings = hours_readings(events, vaults, "zero")
    tagged = readings.select(
        "*", F.explode(F.array(*[F.struct(F.lit(h).alias("horizon_days"),
                                          window_start("ts", h).alias("ws"))
                                 for h in horizons])).alias("_w"))
    disks = (tagged.groupBy(F.col("_w.horizon_days").alias("horizon_days"),
                            F.col("_w.ws").alias("window_start"), "vault_id", "serial_number")
             .agg(F.max("hours").alias("max_hours")))
    per_vault = disks.groupBy("horizon_days", "window_start", "vault_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("max_hours").alias("min_hours"),
        F.max("max_hours").alias("max_hours"), Q.kll_sketch("max_hours").alias("sketch"))
    fleet = per_vault.groupBy("horizon_days", "window_start").agg(
        F.count(F.lit(1)).alias("vaults"), F.sum("n").alias("n"),
        F.min("min_hours").alias("min_hours"), F.max("max_hours").alias("max_hours"),
        F.kll_merge_agg_double("sketch").alias("sketch"))
    quartiles = Q.sketch_quantiles(F.col("sketch"))
    clamp = [F.least(F.greatest(q, F.col("min_hours")), F.col("max_hours")).alias(name)
             for q, name in zip(quartiles, Q.QUARTILE_NAMES)]
    return fleet.select(F.col("horizon_days").cast("int").alias("horizon_days"),
                        "window_start", "vaults", "n", "min_hours", *clamp, "max_hours")


def vault_power_on_digests(disks: DataFrame, keys: tuple[str, ...] = ("window_start", "vault_id")) -> DataFrame:
    """Power-on summaries whose quartiles come from a digest of each group's disks.

    ``disks`` comes from :func:`disk_hours`. The centroids could be stored and
    merged later; extent and count are exact.
    """
    extent = disks.groupBy(*keys).agg(F.min("first_ts").alias("first_ts"), F.count(F.lit(1)).alias("n"),
                                      F.min("max_hours").alias("min_hours"), F.max("max_hours").alias("max_hours"))
    quartiles = digest_quantiles(centroids(disks, list(keys), "max_hours"), list(keys))
    return extent.join(quartiles, list(keys)).select(*RESULT_COLUMNS)
