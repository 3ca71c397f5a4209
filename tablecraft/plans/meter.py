"""Smart-meter time-series analytics.

A raw line is ``d/M/yyyy;H:mm:ss;`` followed by seven measures: global active
power and reactive power (kW), voltage (V), intensity (A) and three
sub-meters in Wh (1 kitchen, 2 laundry, 3 water heater and air conditioner).
Lines without a readable date and time (headers, broken lines) are
quarantined; unreadable measures become NULL and the reading stays.  A
reading sent more than once counts once: per meter and minute the line that
arrived last (largest ``line_id``) wins.

Usage is the sum of per-minute active power in kW, i.e. kW-minutes; divide by
60 for kWh.  Every report groups by meter plus a time key, so a meter that
holds a large share of all readings is spread over many groups and is
partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions import (
    day_month_year_timestamp,
    emit_if,
    epoch_micros,
    split_fields,
    strict_double,
    whole_units_between,
)
from tablecraft.operators.relational import fold_sum, two_level_aggregate
from tablecraft.session import source_table_path
from tablecraft.sources.store import overwrite_table
from tablecraft.sources.tables import read_raw

MEASURES = [
    "global_active_power",
    "global_reactive_power",
    "voltage",
    "global_intensity",
    "sub_metering_1",
    "sub_metering_2",
    "sub_metering_3",
]
READING_COLUMNS = ["meter_id", "ts", *MEASURES]
POWER = "global_active_power"


def _stamped(lines: DataFrame) -> DataFrame:
    f = split_fields(F.col("line"), ";")
    return lines.select("line_id", "meter_id", "line", f.alias("_f")).withColumn(
        "ts", day_month_year_timestamp(F.get("_f", 0), F.get("_f", 1))
    )


def parse_meter(lines: DataFrame) -> DataFrame:
    """One typed reading per (meter_id, ts); the last-arrived line wins."""
    row = F.struct(
        F.col("ts"), *[strict_double(F.get("_f", i + 2)).alias(m) for i, m in enumerate(MEASURES)]
    )
    typed = _stamped(lines).select("meter_id", "line_id", emit_if(row, lambda r: r["ts"].isNotNull()))
    # line_id is unique, so every max_by picks its value from the same, last-arrived line;
    # numeric buffers keep the aggregation hash-based and partial before the shuffle
    return typed.groupBy("meter_id", "ts").agg(*[F.max_by(m, "line_id").alias(m) for m in MEASURES])


def meter_rejects(lines: DataFrame) -> DataFrame:
    """Meter lines without a readable date and time (headers, broken lines), with line_id and line."""
    return _stamped(lines).where(F.col("ts").isNull()).select("line_id", "line")


def _sum(col: str) -> F.Column:
    return F.sum(col).cast("double")


def yearly_usage(readings: DataFrame) -> DataFrame:
    """Active-power usage (kW-minutes) per meter and calendar year."""
    return readings.groupBy("meter_id", F.year("ts").alias("year")).agg(_sum(POWER).alias("usage"))


def annualised_usage(readings: DataFrame, min_months: int = 2) -> DataFrame:
    """Yearly usage scaled to twelve months: usage * 12 / months with power readings."""
    per_year = readings.groupBy("meter_id", F.year("ts").alias("year")).agg(
        F.count_distinct(F.when(F.col(POWER).isNotNull(), F.month("ts"))).cast("int").alias("months"),
        _sum(POWER).alias("usage"),
    )
    return per_year.where(F.col("months") >= min_months).withColumn(
        "annualised", F.col("usage") * F.lit(12) / F.col("months")
    )


def monthly_usage(readings: DataFrame) -> DataFrame:
    """Active-power usage per meter, year and month."""
    return readings.groupBy("meter_id", F.year("ts").alias("year"), F.month("ts").alias("month")).agg(
        _sum(POWER).alias("usage")
    )


def daily_usage(readings: DataFrame) -> DataFrame:
    """Active-power usage per meter and date."""
    return readings.groupBy("meter_id", F.to_date("ts").alias("day")).agg(_sum(POWER).alias("usage"))


def _on_day(readings: DataFrame, day=None) -> DataFrame:
    """Readings of date ``day``; by default the earliest date present (a scalar subquery)."""
    if day is None:
        target = readings.select(F.to_date(F.min("ts"))).scalar()
    else:
        target = F.lit(day).cast("date")
    start = target.cast("timestamp_ntz")
    # a range on ts rather than to_date(ts) keeps the predicate pushable
    return readings.where((F.col("ts") >= start) & (F.col("ts") < F.date_add(target, 1).cast("timestamp_ntz")))


def day_profile(readings: DataFrame, day=None) -> DataFrame:
    """Minute readings of active power on ``day`` (default: the earliest date present)."""
    return _on_day(readings, day).select("meter_id", F.date_format("ts", "HH:mm:ss").alias("time"), POWER)


def submeter_daily_usage(readings: DataFrame) -> DataFrame:
    """Kitchen, laundry and heater sub-meter energy (Wh) per meter and date."""
    return readings.groupBy("meter_id", F.to_date("ts").alias("day")).agg(
        _sum("sub_metering_1").alias("kitchen_wh"),
        _sum("sub_metering_2").alias("laundry_wh"),
        _sum("sub_metering_3").alias("heater_wh"),
    )


def submeter_day_profile(readings: DataFrame, day=None) -> DataFrame:
    """Minute readings of kitchen beside laundry on ``day`` (default: the earliest date)."""
    return _on_day(readings, day).select(
        "meter_id",
        F.date_format("ts", "HH:mm:ss").alias("time"),
        F.col("sub_metering_1").alias("kitchen_wh"),
        F.col("sub_metering_2").alias("laundry_wh"),
    )


def hourly_profile(readings: DataFrame) -> DataFrame:
    """Readings and mean active power by hour of day, weekdays against weekends."""
    return (
        readings.where(F.col(POWER).isNotNull())
        .groupBy(F.dayofweek("ts").isin(1, 7).alias("is_weekend"), F.hour("ts").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg(POWER).alias("mean_power"))
    )


def voltage_profile(readings: DataFrame) -> DataFrame:
    """Per meter and hour of day: readings with a voltage, and its mean, minimum and maximum."""
    return (
        readings.where(F.col("voltage").isNotNull())
        .groupBy("meter_id", F.hour("ts").cast("int").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("voltage").alias("mean_voltage"),
            F.min("voltage").alias("min_voltage"),
            F.max("voltage").alias("max_voltage"),
        )
    )


def channel_overlap(readings: DataFrame, a: str = "sub_metering_1", b: str = "sub_metering_2") -> DataFrame:
    """Per meter and day: paired readings, readings with both channels on, and their correlation.

    The correlation is covariance over the product of standard deviations with
    a division that yields NULL (not an error) when a channel is constant.
    """
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    pa = F.when(both, F.col(a))
    pb = F.when(both, F.col(b))
    grouped = readings.groupBy("meter_id", F.to_date("ts").alias("day")).agg(
        F.count_if(both).alias("n_pairs"),
        F.count_if(both & (F.col(a) > 0) & (F.col(b) > 0)).alias("both_on"),
        F.covar_samp(pa, pb).alias("_cov"),
        F.stddev_samp(pa).alias("_sa"),
        F.stddev_samp(pb).alias("_sb"),
    )
    corr = F.try_divide(F.col("_cov"), F.col("_sa") * F.col("_sb"))
    return grouped.select(
        "meter_id", "day", "n_pairs", "both_on", F.when(F.col("n_pairs") >= 2, corr).alias("corr")
    )


def week_start(day: F.Column) -> F.Column:
    """The Saturday on or before ``day``."""
    return F.date_sub(day, F.dayofweek(day) % 7)


def weekly_habits(readings: DataFrame, idle_max: float = 0.0) -> DataFrame:
    """Per meter and Saturday-to-Friday week: main laundry day and days without cooking."""
    daily = readings.groupBy("meter_id", F.to_date("ts").alias("day")).agg(
        _sum("sub_metering_2").alias("laundry"), _sum("sub_metering_1").alias("kitchen")
    )
    peak = F.max(F.when(F.col("laundry").isNotNull(), F.struct(F.col("laundry"), (-F.unix_date("day")).alias("neg"))))
    weekly = daily.groupBy("meter_id", week_start(F.col("day")).alias("week_start")).agg(
        peak.alias("_peak"),
        F.count_if(F.col("kitchen") <= F.lit(idle_max)).alias("idle_kitchen_days"),
        F.count(F.lit(1)).alias("days_with_readings"),
    )
    return weekly.select(
        "meter_id",
        "week_start",
        F.date_from_unix_date(-F.col("_peak.neg")).alias("peak_day"),
        F.col("_peak.laundry").alias("peak_laundry_wh"),
        "idle_kitchen_days",
        "days_with_readings",
    )


def missing_profile(readings: DataFrame) -> DataFrame:
    """Per meter and date: readings, readings with every measure missing, and their share."""
    all_null = F.lit(True)
    for m in MEASURES:
        all_null = all_null & F.col(m).isNull()
    return (
        readings.groupBy("meter_id", F.to_date("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(all_null).alias("n_missing"))
        .withColumn("missing_share", F.col("n_missing") / F.col("n"))
    )


def unmetered_energy(readings: DataFrame) -> DataFrame:
    """Watt-hours per reading not covered by the three sub-meters (negative kept)."""
    wh = F.col(POWER) * F.lit(1000) / F.lit(60) - F.col("sub_metering_1") - F.col("sub_metering_2") - F.col(
        "sub_metering_3"
    )
    return readings.select("meter_id", "ts", wh.alias("wh"))


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Consecutive readings of a meter more than one minute apart.

    Consecutive pairs are found inside each (meter, day), which holds at most
    one day of minute readings, plus one pair per day boundary taken from a
    per-day first/last table; no window ever spans a whole meter's readings.
    """
    r = readings.select("meter_id", "ts", F.to_date("ts").alias("day"))
    w = Window.partitionBy("meter_id", "day").orderBy("ts")
    within = r.select("meter_id", F.lag("ts").over(w).alias("gap_start"), F.col("ts").alias("gap_end"))
    daily = r.groupBy("meter_id", "day").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    wd = Window.partitionBy("meter_id").orderBy("day")
    across = daily.select("meter_id", F.lag("last").over(wd).alias("gap_start"), F.col("first").alias("gap_end"))
    pairs = within.unionByName(across).where(F.col("gap_start").isNotNull())
    span_us = epoch_micros(F.col("gap_end")) - epoch_micros(F.col("gap_start"))
    gaps = pairs.where(span_us > F.lit(60_000_000))
    return gaps.select(
        "meter_id",
        "gap_start",
        "gap_end",
        (whole_units_between(F.col("gap_start"), F.col("gap_end"), 60) - 1).alias("missing_minutes"),
    )


def filled_series(readings: DataFrame) -> DataFrame:
    """Every minute of each meter and day from its first to its last reading, gaps filled in.

    The latest reading of a minute counts.  A missing measure lies on the line
    between the day's nearest measured values before and after it, and stays
    NULL without either; ``n_filled`` counts a row's filled measures.  Windows
    hold a meter's day, at most 1,440 minutes, and the missing minutes are added
    after them.
    """
    minutes = readings.groupBy(
        "meter_id", F.to_date("ts").alias("day"), (F.hour("ts") * 60 + F.minute("ts")).alias("at")
    ).agg(*(F.max_by(m, "ts").alias(m) for m in MEASURES))
    day = Window.partitionBy("meter_id", "day")
    so_far = day.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    later = day.orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
    known = {m: F.when(F.col(m).isNotNull(), F.struct(F.col("at"), F.col(m).alias("value"))) for m in MEASURES}
    around = minutes.select(
        "*",
        F.lead("at").over(day.orderBy("at")).alias("next_at"),
        *(F.last(known[m], ignorenulls=True).over(so_far).alias(f"{m}_before") for m in MEASURES),
        *(F.last(known[m], ignorenulls=True).over(later).alias(f"{m}_after") for m in MEASURES),
    )
    until = F.coalesce(F.col("next_at") - 1, F.col("at"))
    series = around.withColumn("now", F.explode(F.sequence("at", until))).withColumn("has_reading", F.col("now") == F.col("at"))

    def value(m: str) -> F.Column:
        before, after = F.col(f"{m}_before"), F.col(f"{m}_after")
        share = (F.col("now") - before["at"]) / (after["at"] - before["at"])
        line = before["value"] + (after["value"] - before["value"]) * share
        return F.when(F.col("has_reading") & F.col(m).isNotNull(), F.col(m)).otherwise(line)

    def is_filled(m: str) -> F.Column:
        measured = F.col("has_reading") & F.col(m).isNotNull()
        return (~measured & F.col(f"{m}_before").isNotNull() & F.col(f"{m}_after").isNotNull()).cast("int")

    return series.select(
        "meter_id",
        (F.col("day").cast("timestamp_ntz") + F.make_dt_interval(mins=F.col("now"))).alias("minute"),
        "has_reading",
        sum((is_filled(m) for m in MEASURES), F.lit(0)).alias("n_filled"),
        *(value(m).alias(m) for m in MEASURES),
    )


def monthly_peak_sum(readings: DataFrame, zero: float = 0.0) -> DataFrame:
    """Two-level aggregate: per day greatest(zero, max power), then zero + sum per month."""
    days = readings.select("meter_id", F.to_date("ts").alias("day"), POWER).select(
        "meter_id", F.year("day").alias("year"), F.month("day").alias("month"), "day", POWER
    )
    out = two_level_aggregate(days, POWER, zero, "day", ["meter_id", "year", "month"], out="peak_sum")
    return out.select("meter_id", "year", "month", F.col("buckets").alias("days"), "peak_sum")


def bucketed_fold_total(readings: DataFrame, zero: float = 1.0) -> DataFrame:
    """Fold with a zero applied once per day bucket and once more overall, per meter."""
    return fold_sum(readings.withColumn("day", F.to_date("ts")), POWER, zero, "day", ["meter_id"])


def power_summary(readings: DataFrame) -> DataFrame:
    """Per meter: n, mean, sample stddev, min and max of non-NULL active power."""
    return readings.groupBy("meter_id").agg(
        F.count(POWER).alias("n"),
        F.avg(POWER).alias("mean"),
        F.stddev_samp(POWER).alias("stddev"),
        F.min(POWER).alias("min"),
        F.max(POWER).alias("max"),
    )


def meter_usage_report(readings: DataFrame, min_months: int = 2) -> DataFrame:
    """Yearly, annualised, monthly and daily usage per meter as (meter_id, grain, period, usage)."""
    cols = ["meter_id", "grain", "period", "usage"]
    year = yearly_usage(readings).select(
        "meter_id", F.lit("year").alias("grain"), F.format_string("%04d", "year").alias("period"), "usage"
    )
    ann = annualised_usage(readings, min_months).select(
        "meter_id", F.lit("annualised").alias("grain"), F.format_string("%04d", "year").alias("period"),
        F.col("annualised").alias("usage"),
    )
    month = monthly_usage(readings).select(
        "meter_id", F.lit("month").alias("grain"), F.format_string("%04d-%02d", "year", "month").alias("period"),
        "usage",
    )
    day = daily_usage(readings).select(
        "meter_id", F.lit("day").alias("grain"), F.date_format("day", "yyyy-MM-dd").alias("period"), "usage"
    )
    return year.select(*cols).unionByName(ann.select(*cols)).unionByName(month.select(*cols)).unionByName(
        day.select(*cols)
    )


# ---------------------------------------------------------------------------
# Job entry points
# ---------------------------------------------------------------------------


def load_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated readings parsed from the ``meter_lines`` table below ``base_dir``."""
    return parse_meter(read_raw(spark, base_dir, "meter_lines"))


def ingest_meter_readings_job(spark, base_dir):
    """Parse, deduplicate and store the readings; quarantine lines without a timestamp."""
    lines = read_raw(spark, base_dir, "meter_lines")
    overwrite_table(meter_rejects(lines), source_table_path(spark, base_dir, "quarantine", "meter_lines"))
    return overwrite_table(parse_meter(lines), source_table_path(spark, base_dir, "meter_readings")).select(*READING_COLUMNS)


def meter_usage_report_job(spark, base_dir):
    """Ingest readings, then yearly, annualised, monthly and daily usage as one table."""
    return meter_usage_report(ingest_meter_readings_job(spark, base_dir))


def yearly_usage_job(spark, base_dir):
    """Active-power usage per meter and year."""
    return yearly_usage(load_readings(spark, base_dir))


def annualised_usage_job(spark, base_dir):
    """Yearly usage scaled to twelve months for years with at least two months of readings."""
    return annualised_usage(load_readings(spark, base_dir), 2)


def monthly_usage_job(spark, base_dir):
    """Active-power usage per meter and month."""
    return monthly_usage(load_readings(spark, base_dir))


def daily_usage_job(spark, base_dir):
    """Active-power usage per meter and day."""
    return daily_usage(load_readings(spark, base_dir))


def day_profile_job(spark, base_dir):
    """Minute-by-minute active power of every meter on the earliest day."""
    return day_profile(load_readings(spark, base_dir))


def submeter_daily_usage_job(spark, base_dir):
    """Daily sub-meter energy per meter."""
    return submeter_daily_usage(load_readings(spark, base_dir))


def submeter_day_profile_job(spark, base_dir):
    """Kitchen and laundry minute readings on the earliest day."""
    return submeter_day_profile(load_readings(spark, base_dir))


def hourly_profile_job(spark, base_dir):
    """Mean active power by hour, weekdays against weekends."""
    return hourly_profile(load_readings(spark, base_dir))


def meter_voltage_profile_job(spark, base_dir):
    """Voltage readings, mean, minimum and maximum per meter and hour of day."""
    return voltage_profile(load_readings(spark, base_dir))


def channel_overlap_job(spark, base_dir):
    """Per meter and day: kitchen and laundry together, and their correlation."""
    return channel_overlap(load_readings(spark, base_dir))


def weekly_habits_job(spark, base_dir):
    """Per meter and Saturday-to-Friday week: main laundry day and days without cooking."""
    return weekly_habits(load_readings(spark, base_dir), 0.0)


def missing_profile_job(spark, base_dir):
    """Per meter and day: readings and readings without any measure."""
    return missing_profile(load_readings(spark, base_dir))


def unmetered_energy_job(spark, base_dir):
    """Watt-hours per reading not covered by the sub-meters."""
    return unmetered_energy(load_readings(spark, base_dir))


def reading_gaps_job(spark, base_dir):
    """Stretches where a meter's minute readings stop."""
    return reading_gaps(load_readings(spark, base_dir))


def filled_meter_series_job(spark, base_dir):
    """Each meter's readings minute by minute, gaps filled in from the readings around them."""
    return filled_series(load_readings(spark, base_dir))


def monthly_peak_sum_job(spark, base_dir):
    """Per meter and month: the sum of daily peak active power."""
    return monthly_peak_sum(load_readings(spark, base_dir), 0.0)


def bucketed_fold_total_job(spark, base_dir):
    """Per meter: fold of active power with a starting value of 1 per day and overall."""
    return bucketed_fold_total(load_readings(spark, base_dir), 1.0)


def meter_power_summary_job(spark, base_dir):
    """Count, mean, standard deviation, minimum and maximum of active power per meter."""
    return power_summary(load_readings(spark, base_dir))
