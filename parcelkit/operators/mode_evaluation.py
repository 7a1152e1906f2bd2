"""How well a once-trained model predicts where each next delivery goes, month by month.

Every delivery to a recipient with an earlier one is a case. The model knows only the
recipient's earlier deliveries: how many went to lockers and to staffed points, in all
and with a weight that halves with age. Such sums are put together from the days before
and the same day's earlier deliveries, so an address with very many deliveries is dealt
out by day. Scores have four decimals; the exact area under the curve comes from counts
of these scores, of which a month has ten thousand at most.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelkit import DEFAULT_AS_OF
from parcelkit.functions.dates import ts, year_month
from parcelkit.operators.propensity import LOCKER, PICKUP, fit_and_score

HALF_LIVES = (30, 180)  # days
FEATURES = ["odds", *(f"odds_{days}" for days in HALF_LIVES)]
_DAY_US = 86_400_000_000


def mode_cases(deliveries: DataFrame, origin: str) -> DataFrame:
    """(delivered_at, locker, features) of each delivery whose recipient has a strictly earlier one.

    A feature is the logarithm of the odds of a locker among the earlier deliveries.
    ``origin`` is any time near the data; ages are counted from it. Identical rows count once.
    """
    at = F.timestamp_diff("MICROSECOND", ts(origin), F.col("delivered_at"))
    used = (deliveries.filter(F.col("delivery_mode").isin(LOCKER, PICKUP)).distinct()
            .select("recipient_id", "delivered_at", F.to_date("delivered_at").alias("day"), at.alias("at"), (F.col("delivery_mode") == LOCKER).cast("int").alias("locker")))
    weights = {"": F.lit(1.0), **{f"_{days}": F.pow(F.lit(2.0), F.col("at") / (days * _DAY_US)) for days in HALF_LIVES}}
    parts = {f"{kind}{name}": held * weight for name, weight in weights.items() for kind, held in (("lockers", F.col("locker")), ("points", 1 - F.col("locker")))}
    same_day = Window.partitionBy("recipient_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    days_before = Window.partitionBy("recipient_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    by_day = used.groupBy("recipient_id", "day").agg(*(F.sum(x).alias(name) for name, x in parts.items()))
    before = by_day.select("recipient_id", "day", *(F.sum(name).over(days_before).alias(f"before_{name}") for name in parts))
    within = used.select("recipient_id", "day", "delivered_at", "at", "locker", *(F.sum(x).over(same_day).alias(name) for name, x in parts.items()))
    sums = within.join(before, ["recipient_id", "day"]).fillna(0.0)

    def odds(name: str) -> Column:
        now = F.lit(1.0) if not name else 1 / weights[name]
        lockers, points = (now * (F.col(f"{kind}{name}") + F.col(f"before_{kind}{name}")) for kind in ("lockers", "points"))
        return F.log((lockers + 0.5) / (points + 0.5)).alias(f"odds{name}")

    earlier = reduce(add, (F.col(c) for c in ("lockers", "points", "before_lockers", "before_points")))
    return sums.filter(earlier > 0).select("delivered_at", "locker", *map(odds, weights))


def monthly_quality(scored: DataFrame) -> DataFrame:
    """Cases, share of lockers, accuracy and area under the curve per month, from (month, locker, score); null scores give nulls."""
    counts = scored.groupBy("month", "score").agg(F.sum("locker").alias("lockers"), F.sum(1 - F.col("locker")).alias("points"))
    lower = F.sum("points").over(Window.partitionBy("month").orderBy("score")) - F.col("points")
    right = F.when(F.col("score") >= 0.5, F.col("lockers")).when(F.col("score") < 0.5, F.col("points"))
    above = F.when(F.col("score").isNotNull(), F.col("lockers") * (lower + F.col("points") / 2))
    cases, pairs = F.sum(F.col("lockers") + F.col("points")), F.sum("lockers").cast("double") * F.sum("points")
    return (counts.select("month", "lockers", "points", right.alias("right"), above.alias("above")).groupBy("month")
            .agg(cases.alias("cases"), (F.sum("lockers") / cases).alias("apm_share"), (F.sum("right") / cases).alias("accuracy"), F.try_divide(F.sum("above"), pairs).alias("auc")))


def evaluate_mode_model(deliveries: DataFrame, trained_until: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Train on cases before ``trained_until`` and judge the unchanged model on each month of later cases, up to ``as_of``."""
    cases = mode_cases(deliveries.filter(F.col("delivered_at") <= ts(as_of)), trained_until)
    known, later = cases.filter(F.col("delivered_at") < ts(trained_until)), cases.filter(F.col("delivered_at") >= ts(trained_until))
    if known.isEmpty():
        scored = later.withColumn("p", F.lit(None).cast("double"))
    else:
        scored = fit_and_score(known, later, FEATURES, "locker", "p")
    return monthly_quality(scored.select(year_month(F.col("delivered_at")).alias("month"), "locker", F.round("p", 4).alias("score")))
