"""Models over trips, trained with Spark: least squares from distributed
moments, a logistic tip classifier and k-means zone profiles from Spark ML,
and a seasonal demand forecast from grouped history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions import file_month, file_year, minutes_between

# --- least squares ---------------------------------------------------------


def fare_training_rows(facts: DataFrame) -> DataFrame:
    """Standard-rate trips with plausible distance, duration and fare."""
    minutes = minutes_between("pickup_datetime", "dropoff_datetime")
    return (
        facts.where(
            (F.col("rate_code_id") == 1)
            & (F.col("trip_distance") > 0)
            & (F.col("trip_distance") <= 100)
            & F.col("pickup_datetime").isNotNull()
            & F.col("dropoff_datetime").isNotNull()
            & (F.col("fare_amount") > 0)
        )
        .withColumn("minutes", minutes)
        .where(F.col("minutes").between(1, 180))
    )


def least_squares_fare(facts: DataFrame) -> DataFrame:
    """Per fleet, fare = intercept + a * distance + b * minutes, fitted exactly.

    The normal equations need only counts, means and (co)variances, which
    Spark aggregates in one pass with mergeable partial states; the 2x2
    system is then solved in column expressions. The residual sum of squares
    follows from the same moments: n * (var(y) - a cov(x1, y) - b cov(x2, y))."""
    rows = fare_training_rows(facts)
    x1, x2, y = F.col("trip_distance"), F.col("minutes"), F.col("fare_amount")
    m = rows.groupBy("taxi_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(x1).alias("m1"),
        F.avg(x2).alias("m2"),
        F.avg(y).alias("my"),
        F.var_pop(x1).alias("v11"),
        F.var_pop(x2).alias("v22"),
        F.covar_pop(x1, x2).alias("v12"),
        F.covar_pop(x1, y).alias("v1y"),
        F.covar_pop(x2, y).alias("v2y"),
        F.var_pop(y).alias("vyy"),
    )
    det = F.col("v11") * F.col("v22") - F.col("v12") * F.col("v12")
    # A degenerate design (no spread in a predictor) has no unique fit: null.
    a = F.try_divide(F.col("v22") * F.col("v1y") - F.col("v12") * F.col("v2y"), det)
    b = F.try_divide(F.col("v11") * F.col("v2y") - F.col("v12") * F.col("v1y"), det)
    fitted = m.withColumn("coef_distance", a).withColumn("coef_minutes", b)
    mse = F.col("vyy") - F.col("coef_distance") * F.col("v1y") - F.col("coef_minutes") * F.col("v2y")
    return fitted.select(
        "taxi_type",
        "rows",
        (F.col("my") - F.col("coef_distance") * F.col("m1") - F.col("coef_minutes") * F.col("m2")).alias("intercept"),
        "coef_distance",
        "coef_minutes",
        F.sqrt(F.greatest(mse, F.lit(0.0))).alias("rmse"),
    )


# --- tip classifier --------------------------------------------------------

def tip_examples(facts: DataFrame) -> DataFrame:
    """Card-paid trips with every feature present, labelled 1 when tipped."""
    return (
        facts.where(
            (F.col("payment_type") == 1)
            & (F.col("fare_amount") > 0)
            & F.col("tip_amount").isNotNull()
            & F.col("pickup_datetime").isNotNull()
            & F.col("pickup_location_id").isNotNull()
            & F.col("dropoff_location_id").isNotNull()
            & F.col("trip_distance").isNotNull()
        )
        .select(
            "taxi_type",
            F.hour("pickup_datetime").alias("hour"),
            (F.weekday("pickup_datetime") + 1).alias("weekday"),
            "pickup_location_id",
            "dropoff_location_id",
            "trip_distance",
            "fare_amount",
            (F.col("tip_amount") > 0).cast("double").alias("label"),
        )
    )


def tip_classifier_report(facts: DataFrame, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Train one logistic model per fleet on a seeded split and score the
    held-out part: rows, tip rate, accuracy and area under the ROC curve."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import OneHotEncoder, VectorAssembler

    spark = facts.sparkSession
    examples = tip_examples(facts)
    results = []
    labels = [r[0] for r in examples.select("taxi_type").distinct().orderBy("taxi_type").collect()]
    for label in labels:
        data = examples.where(F.col("taxi_type") == label)
        train, test = data.randomSplit([1.0 - test_fraction, test_fraction], seed=seed)
        encoder = OneHotEncoder(
            inputCols=["hour", "weekday", "pickup_location_id", "dropoff_location_id"],
            outputCols=["hour_v", "weekday_v", "pu_v", "do_v"],
            handleInvalid="keep",
        )
        assembler = VectorAssembler(
            inputCols=["hour_v", "weekday_v", "pu_v", "do_v", "trip_distance", "fare_amount"],
            outputCol="features",
            handleInvalid="skip",
        )
        model = Pipeline(
            stages=[encoder, assembler, LogisticRegression(maxIter=50, regParam=0.01, featuresCol="features")]
        ).fit(train)
        scored = model.transform(test).persist()
        auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored)
        summary = scored.agg(
            F.count(F.lit(1)).alias("test_rows"),
            F.avg("label").alias("tip_rate"),
            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        ).first()
        results.append(
            (label, train.count(), summary["test_rows"], summary["tip_rate"], summary["accuracy"], float(auc))
        )
        scored.unpersist()
    return spark.createDataFrame(
        results,
        "taxi_type string, train_rows bigint, test_rows bigint, tip_rate double, accuracy double, auc double",
    )


TIP_FEATURES = ("hour", "weekday", "pickup_location_id", "dropoff_location_id", "trip_distance", "fare_amount")
#: Trips' worth of the overall share that goes into every leaf, so that no outcome is ruled out.
_PRIOR = 20


def card_trips(facts: DataFrame) -> DataFrame:
    """Card-paid trips with a pickup time, the features of the tip model and tip_given (null where no tip is known)."""
    tip = F.nanvl("tip_amount", F.lit(None).cast("double"))
    return facts.where((F.col("payment_type") == 1) & F.col("pickup_datetime").isNotNull()).withColumns(
        {"hour": F.hour("pickup_datetime"), "weekday": F.weekday("pickup_datetime"), "tip_given": tip > 0}
    )


def tip_probabilities(trips: DataFrame, since: str) -> tuple[DataFrame, float]:
    """Learn from card trips before a day whether a tip is given, and give every later one its probability.

    Returns the later trips with ``probability``, and the share of tips in the earlier ones. The
    model is a small tree over both fleets. A leaf's probability is its own share of
    tips, drawn a little towards the overall one. A missing feature counts as
    missing and otherwise as the mean. If the earlier trips don't show both outcomes, all get
    their smoothed share."""
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    begin = F.lit(since).cast("timestamp_ntz")
    given = {c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in TIP_FEATURES}
    before = (F.col("pickup_datetime") < begin) & F.col("tip_given").isNotNull()
    later = trips.where(F.col("pickup_datetime") >= begin)
    means = [F.coalesce(F.avg(value), F.lit(0.0)) for value in given.values()]
    n, tipped, *means = trips.where(before).agg(F.count(F.lit(1)), F.count_if("tip_given"), *means).first()
    if not 0 < tipped < n:
        return later.withColumn("probability", F.lit((tipped + 1) / (n + 2))), tipped / n if n else 0.5
    filled = [F.coalesce(value, F.lit(mean)).alias(f"{c}_filled") for (c, value), mean in zip(given.items(), means)]
    missing = [value.isNull().cast("double").alias(f"{c}_missing") for c, value in given.items()]
    names = [f"{c}_{end}" for end in ("filled", "missing") for c in given]
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    known = assembler.transform(trips.where(before).select(F.col("tip_given").cast("double").alias("label"), *filled, *missing))
    tree = DecisionTreeClassifier(impurity="entropy", maxDepth=4, minInstancesPerNode=max(20, n // 2000), minInfoGain=20 / n, seed=1)
    leaves = tree.fit(known.select("features", "label")).transform(assembler.transform(later.select("*", *filled, *missing)))
    counts = vector_to_array("rawPrediction")  # the leaf's trips without and with a tip
    return leaves.withColumn("probability", (counts[1] + _PRIOR * tipped / n) / (counts[0] + counts[1] + _PRIOR)), tipped / n


def log_losses(scored: DataFrame, share: float) -> DataFrame:
    """trips with a known outcome, their log loss under the model, and that of giving every trip ``share``."""

    def loss(p: Column) -> Column:
        held = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
        return F.avg(-F.log(F.when(F.col("tip_given"), held).otherwise(1 - held)))

    return scored.where("tip_given IS NOT NULL").agg(
        F.count(F.lit(1)).alias("trips"), loss(F.col("probability")).alias("log_loss"), loss(F.lit(share)).alias("constant_log_loss")
    )


# --- zone profiles ---------------------------------------------------------


def hourly_profiles(facts: DataFrame) -> DataFrame:
    """One row per pickup zone: trips and the share of its pickups in each hour."""
    counts = (
        facts.where(F.col("pickup_datetime").isNotNull() & F.col("pickup_location_id").isNotNull())
        .groupBy("pickup_location_id", F.hour("pickup_datetime").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    wide = counts.groupBy("pickup_location_id").pivot("hour", list(range(24))).agg(F.first("n"))
    hours = [str(h) for h in range(24)]
    total = sum((F.coalesce(F.col(f"`{h}`"), F.lit(0)) for h in hours), F.lit(0))
    return wide.select(
        "pickup_location_id",
        total.alias("trips"),
        *[(F.coalesce(F.col(f"`{h}`"), F.lit(0)) / total).alias(f"h{h}") for h in hours],
    )


def zone_profile_clusters(facts: DataFrame, k: int = 4, seed: int = 1) -> DataFrame:
    """Cluster zones by the shape of their hourly pickup profile with k-means."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    profiles = hourly_profiles(facts)
    share_columns = [f"h{h}" for h in range(24)]
    features = VectorAssembler(inputCols=share_columns, outputCol="features").transform(profiles)
    # KMeans caches its own training rows for the iterations and releases them after.
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    peak = F.array_position(
        F.array(*[F.col(c) for c in share_columns]), F.array_max(F.array(*[F.col(c) for c in share_columns]))
    ) - 1
    return model.transform(features).select(
        "pickup_location_id", "cluster", "trips", peak.cast("int").alias("peak_hour")
    )


def _nearest(zones: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Each zone with the number and distance of its nearest centre, the smaller number on a tie."""
    choices = []
    for number, centre in enumerate(centres, 1):
        squares = F.zip_with("shares", F.lit(centre), lambda a, b: (a - b) * (a - b))
        distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
        # rounded, so that noise in the last digits does not decide between equals
        choices.append(F.struct(F.round(distance, 12).alias("near"), F.lit(number).alias("cluster"), distance.alias("distance")))
    nearest = zones.withColumn("nearest", F.array_min(F.array(*choices)))
    return nearest.select("location_id", "trips", "shares", "nearest.cluster", "nearest.distance")


def busiest_zone_groups(facts: DataFrame, k: int = 5) -> DataFrame:
    """Group zones around the hourly profiles of the ``k`` busiest ones.

    Zones join their nearest centre and centres move to the mean of their zones
    until no zone changes its group, so the result needs no seed. Only the ``k``
    centres pass through the driver. Returns location_id, trips, cluster (from 1)
    and the distance to the cluster's centre."""
    shares = F.array(*[F.col(f"h{h}") for h in range(24)]).alias("shares")
    zones = hourly_profiles(facts).select(F.col("pickup_location_id").alias("location_id"), "trips", shares)
    zones = zones.checkpoint(eager=True)
    centres = [r.shares for r in zones.orderBy(F.desc("trips"), "location_id").limit(k).collect()]
    if not centres:
        return zones.select("location_id", "trips", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    means = F.array(*[F.avg(F.col("shares")[h]) for h in range(24)]).alias("mean")
    members = F.sum(F.xxhash64("location_id").cast("decimal(38,0)")).alias("members")
    before = None
    while True:
        grouped = _nearest(zones, centres)
        found = grouped.groupBy("cluster").agg(means, members).collect()
        now = {r.cluster: r.members for r in found}
        if now == before:
            return grouped.drop("shares")
        before = now
        for r in found:
            centres[r.cluster - 1] = r.mean


# --- demand forecast -------------------------------------------------------

HORIZON_DAYS = 7
#: Weeks after which a week of history counts half as much.
HALF_LIFE_WEEKS = 4
_WEEKLY = 0.5 ** (1 / HALF_LIFE_WEEKS)


def hourly_history(facts: DataFrame) -> DataFrame:
    """Trips per fleet, pickup zone and hour, with ``start`` and ``end`` of the months
    that the fleet's files cover.

    The counts are checkpointed, so that the trips are read once."""
    file = file_year("source_file") * 12 + file_month("source_file") - 1
    counts = (
        facts.where(F.col("pickup_datetime").isNotNull() & F.col("pickup_location_id").isNotNull())
        .groupBy("taxi_type", "pickup_location_id", F.window("pickup_datetime", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("trips"), F.min(file).alias("first"), F.max(file).alias("last"))
        .select("taxi_type", "pickup_location_id", F.col("w.start").alias("at"), "trips", "first", "last")
        .checkpoint(eager=True)
    )

    def month_start(month):
        year = F.floor(month / 12).cast("int")
        return F.make_timestamp_ntz(year, month % 12 + 1, F.lit(1), F.lit(0), F.lit(0), F.lit(0))

    covered = counts.groupBy("taxi_type").agg(
        month_start(F.min("first")).alias("start"), month_start(F.max("last") + 1).alias("end")
    )
    # One row per fleet: a bounded side, sent to every task.
    return counts.drop("first", "last").join(F.broadcast(covered), "taxi_type")


def _seasonal_means(history: DataFrame, origin: str) -> DataFrame:
    """Weighted mean of trips per fleet, zone, weekday and hour over all weeks before ``origin``."""
    weeks_ago = F.floor((F.timestamp_diff("HOUR", F.col("at"), F.col(origin)) - 1) / 168)
    weeks = F.ceil(F.timestamp_diff("HOUR", F.col("start"), F.col(origin)) / 168)
    all_weights = (1 - F.pow(F.lit(_WEEKLY), weeks)) / (1 - _WEEKLY)
    return (
        history.where(F.col("at") < F.col(origin))
        .groupBy("taxi_type", "pickup_location_id", origin, F.weekday("at").alias("weekday"), F.hour("at").alias("hour"))
        .agg(F.sum(F.col("trips") * F.pow(F.lit(_WEEKLY), weeks_ago) / all_weights).alias("expected_trips"))
    )


def demand_forecast(facts: DataFrame) -> DataFrame:
    """Expected trips per fleet, pickup zone and hour for the week after the data ends.

    The forecast for an hour is the weighted mean of the trips in the same weekday
    and hour over the whole history, in which recent weeks count most. Trips that
    arrived in a later file count like any other; pickups dated after the last
    file's month are no history."""
    means = _seasonal_means(hourly_history(facts), "end")
    days_ahead = F.pmod(F.col("weekday") - F.weekday("end"), F.lit(7))
    forecast_hour = F.timestamp_add("HOUR", days_ahead * 24 + F.col("hour"), F.col("end"))
    return means.select("taxi_type", "pickup_location_id", forecast_hour.alias("forecast_hour"), "expected_trips")


def forecast_backtest(facts: DataFrame) -> DataFrame:
    """Score the same forecast on the last week of data it did not see.

    The final week before the end is held out; the forecast made from all that
    lies before it is compared, per fleet, zone and hour slot, with the
    trips that happened (a slot missing on either side counts as zero).
    Returns per fleet the slots, actual and forecast trips, the mean absolute
    error and the weighted absolute percentage error."""
    history = hourly_history(facts).withColumn("cutoff", F.timestamp_add("DAY", F.lit(-HORIZON_DAYS), F.col("end")))
    forecast = _seasonal_means(history, "cutoff").drop("cutoff")
    actual = (
        history.where((F.col("at") >= F.col("cutoff")) & (F.col("at") < F.col("end")))
        .groupBy("taxi_type", "pickup_location_id", F.weekday("at").alias("weekday"), F.hour("at").alias("hour"))
        .agg(F.sum("trips").cast("double").alias("actual_trips"))
    )
    keys = ["taxi_type", "pickup_location_id", "weekday", "hour"]
    slots = forecast.join(actual, keys, "full").select(
        "taxi_type",
        F.coalesce("actual_trips", F.lit(0.0)).alias("a"),
        F.coalesce("expected_trips", F.lit(0.0)).alias("f"),
    )
    error = F.sum(F.abs(F.col("a") - F.col("f")))
    return slots.groupBy("taxi_type").agg(
        F.count(F.lit(1)).alias("slots"),
        F.sum("a").alias("actual_trips"),
        F.sum("f").alias("forecast_trips"),
        (error / F.count(F.lit(1))).alias("mae"),
        # Null when the held-out week has no trips at all.
        F.try_divide(error, F.sum("a")).alias("wape"),
    )
