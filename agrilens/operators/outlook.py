"""What to act on: lost harvest, extreme weather in new records, and forms unlike the records learned from.

Quantiles and shares are exact. They come from running totals that are
summed in two steps, over bins of values and within each bin, so no task
sorts all values of a crop or feature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrilens.operators.messages import join_small
from agrilens.operators.recommend import training_rows, validate_inputs
from agrilens.schema import FEATURES
from agrilens.session import ensure_checkpoint_dir


def value_bin(value: Column) -> Column:
    """A bin number that never falls while the value rises; bins are about 0.2 % wide."""
    size = F.floor(F.log1p(F.abs(value)) * 500)
    return F.when(value < 0, -size - 1).otherwise(size)


def running_totals(counts: DataFrame, keys: list[str], value: str = "value", n: str = "n") -> DataFrame:
    """Add ``upto``, the sum of ``n`` over all values up to each row's, per group; (keys, value) are unique."""
    binned = counts.withColumn("bin", value_bin(F.col(value)))
    bins = binned.groupBy(*keys, "bin").agg(F.sum(n).alias("held"))
    before = F.sum("held").over(Window.partitionBy(*keys).orderBy("bin")) - F.col("held")
    inner = F.sum(n).over(Window.partitionBy(*keys, "bin").orderBy(value))
    joined = binned.withColumn("inner", inner).join(bins.select(*keys, "bin", before.alias("before")), [*keys, "bin"])
    return joined.withColumn("upto", F.col("before") + F.col("inner")).drop("bin", "before", "inner")


# Yield gaps ---------------------------------------------------------------------

def values_near_share(values: DataFrame, keys: list[str], tenths: int, width: int = 32) -> DataFrame:
    """Each group's values as (keys, value, n), one by one only where ``tenths`` tenths of them are reached.

    Elsewhere the values of ``width`` neighbouring bins stand together, under
    the smallest. Running totals reach the share at the same value as with
    all values apart, from far fewer rows. Keys must not be null.
    """
    binned = values.withColumn("wide", F.floor(value_bin(F.col("value")) / width))
    bins = binned.groupBy(*keys, "wide").agg(F.min("value").alias("value"), F.count("*").alias("n"))
    group = Window.partitionBy(*keys)
    upto, needed = F.sum("n").over(group.orderBy("wide")) * 10, F.sum("n").over(group) * tenths
    reached = F.col("wide").isNotNull() & (upto >= needed) & (upto - F.col("n") * 10 < needed)
    ensure_checkpoint_dir(values.sparkSession)
    bins = bins.withColumn("reached", reached).checkpoint()
    exact = join_small(binned, bins.where("reached").select(*keys, "wide"), [*keys, "wide"], "left_semi")
    exact = exact.groupBy(*keys, "value").agg(F.count("*").alias("n"))
    return bins.where(~F.col("reached")).select(*keys, "value", "n").unionByName(exact).checkpoint()


def yield_gap(df: DataFrame, good_tenths: int = 9) -> DataFrame:
    """What each district would gain, crop by crop, if its yields reached the good yield of that crop and year.

    The good yield is the smallest that ``good_tenths`` tenths of the crop's
    records of that year do not exceed.
    """
    rows = df.where(F.col("year").isNotNull() & F.col("crop").isNotNull())
    counts = values_near_share(rows.select("year", "crop", F.col("yield_kg_per_ha").alias("value")), ["year", "crop"], good_tenths)
    totals = counts.groupBy("year", "crop").agg(F.sum("n").alias("total"))
    good = (running_totals(counts, ["year", "crop"]).join(totals, ["year", "crop"])
            .where(F.col("upto") * 10 >= F.col("total") * good_tenths)
            .groupBy("year", "crop").agg(F.min("value").alias("good")))
    harvest = F.sum(F.col("yield_kg_per_ha") * F.col("area_ha"))
    lost = F.sum(F.greatest(F.col("good") - F.col("yield_kg_per_ha"), F.lit(0.0)) * F.col("area_ha"))
    sums = join_small(rows, good, ["year", "crop"], "inner").groupBy("state_name", "dist_name", "crop").agg(
        harvest.alias("harvest_kg"), lost.alias("lost_kg"))
    return sums.withColumn("lost_share", F.try_divide(F.col("lost_kg"), F.col("harvest_kg") + F.col("lost_kg")))


# Weather risks ------------------------------------------------------------------

WEATHER = ["rainfall_mm", "temperature_c"]


def _weather_values(df: DataFrame, *keys: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in WEATHER])
    return df.where(F.col("crop").isNotNull()).select(*keys, F.inline(pairs)).where(F.col("value").isNotNull())


def weather_risk_alerts(fresh: DataFrame, history: DataFrame, limit: float = 3.0) -> DataFrame:
    """Places and years whose new records hold rainfall or temperature far from what the crop usually has.

    Far is more than ``limit`` sample standard deviations from the mean of
    the history; where that knows one value only, any other is.
    """
    v = F.col("value")
    usual = _weather_values(history, "crop").groupBy("crop", "measure").agg(
        F.avg("value").alias("typical"), F.stddev_samp("value").alias("spread"), F.count("*").alias("known"),
        F.min("value").alias("least"), F.max("value").alias("most"))
    keys = ["year", "state_name", "dist_name", "crop"]
    extreme = F.when(F.col("least") == F.col("most"), v != F.col("least")).otherwise(
        F.abs(v - F.col("typical")) > limit * F.col("spread"))
    found = _weather_values(fresh, *keys).join(usual.where("known >= 2"), ["crop", "measure"]).where(extreme)
    return found.groupBy(*keys, "measure").agg(F.count("*").alias("records"), F.min("value").alias("lowest"),
                                               F.max("value").alias("highest"), F.min("typical").alias("typical"))


# Drift of the recommender's inputs ------------------------------------------------

def _feature_values(df: DataFrame, *keys: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES])
    counted = df.select(*keys, F.inline(pairs)).withColumn("value", F.col("value") + F.lit(0.0))
    return counted.groupBy(*keys, "feature", "value").agg(F.count("*").alias("n"))


def recommender_drift(requests: DataFrame, crop_data: DataFrame) -> DataFrame:
    """How far each month's valid forms lie from the records that the models learn from, feature by feature.

    ``distance`` is the largest gap between the two distribution functions
    (Kolmogorov-Smirnov). Between two values of the forms only the records'
    share rises, so it is enough to look at, and just below, each of them.
    """
    month = F.date_format(F.to_utc_timestamp("requested_at", F.current_timezone()), "yyyy-MM")
    valid = validate_inputs(requests).where("valid").join(requests.select("request_id", month.alias("month")), "request_id")
    forms = _feature_values(valid, "month")
    learned = _feature_values(training_rows(crop_data))
    both = learned.unionByName(forms.select("feature", "value", F.lit(0).cast("bigint").alias("n"))).groupBy(
        "feature", "value").agg(F.sum("n").alias("n"))
    known = running_totals(both, ["feature"]).select("feature", "value", F.col("upto").alias("t_upto"), F.col("n").alias("t_n"))
    bounds = learned.groupBy("feature").agg(F.sum("n").alias("t_total"), F.min("value").alias("least"), F.max("value").alias("most"))
    totals = forms.groupBy("feature", "month").agg(F.sum("n").alias("forms"))
    rows = (running_totals(forms, ["feature", "month"]).join(known, ["feature", "value"])
            .join(totals, ["feature", "month"]).join(bounds, "feature", "left"))

    def gap(own: Column, learned_: Column) -> Column:
        return F.abs(own / F.col("forms") - learned_ / F.col("t_total"))

    here = gap(F.col("upto"), F.col("t_upto"))
    below = gap(F.col("upto") - F.col("n"), F.col("t_upto") - F.col("t_n"))
    out = F.sum(F.when((F.col("value") < F.col("least")) | (F.col("value") > F.col("most")), F.col("n")).otherwise(0))
    return rows.groupBy("month", "feature").agg(
        F.first("forms").alias("forms"), F.max(F.greatest(here, below)).alias("distance"),
        F.when(F.first("t_total").isNotNull(), out / F.first("forms")).alias("outside"))
