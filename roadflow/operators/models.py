"""Learned models over trajectories, trained and applied with Spark MLlib.

Features are built with grouped aggregates and windows over pre-aggregated
rows; training and scoring are distributed MLlib stages, so no data is pulled
to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.operators.trajectories import on_real_link
from roadflow.operators.trips import ABORTED, UNFINISHED, trip_summary
from roadflow.schemas import STOPPED_MARKERS
from roadflow.session import ensure_rdd_checkpoint_dir

DAY = 86_400


def trip_features(traj: DataFrame, stopped=STOPPED_MARKERS) -> DataFrame:
    """One row per trip: origin, destination, departure time of day and the label.

    Departure is the trip's first row, whether it waits or drives then, so that it
    doesn't tell what became of the trip.  ``aborted`` is 1 for trips that gave up.
    Trips still under way have no outcome yet and are left out.
    """
    trips = trip_summary(traj, stopped).where(F.col("outcome") != UNFINISHED)
    depart = F.col("first_t")
    angle = (depart % DAY) / F.lit(DAY) * F.lit(6.283185307179586)
    return trips.select(
        "name",
        "orig",
        "dest",
        depart.alias("departure_t"),
        F.sin(angle).alias("depart_sin"),
        F.cos(angle).alias("depart_cos"),
        (F.col("outcome") == ABORTED).cast("int").alias("aborted"),
    )


def train_abort_classifier(trips: DataFrame):
    """Fit a logistic-regression pipeline on trip features; returns the model."""
    stages = [
        StringIndexer(inputCols=["orig", "dest"], outputCols=["_orig_i", "_dest_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["_orig_i", "_dest_i"], outputCols=["_orig_v", "_dest_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["_orig_v", "_dest_v", "depart_sin", "depart_cos"], outputCol="features"),
        LogisticRegression(labelCol="aborted", featuresCol="features", maxIter=50, regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(trips)


def trip_abort_predictions(traj: DataFrame, test_fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Held-out predictions of a classifier trained on the other trips.

    Columns ``name, orig, dest, departure_t, aborted, abort_probability,
    predicted``; every trip of the held-out part is scored.  Aborted trips are
    rare, so hardly any is likelier to abort than not.  ``predicted`` is 1 for the
    likeliest ones: the share of trips that aborted in training.
    """
    # The split and every pipeline stage read the trip features; compute them
    # once and cut the lineage on the shared checkpoint folder.
    ensure_rdd_checkpoint_dir(traj.sparkSession)
    trips = trip_features(traj).checkpoint()
    train, test = trips.randomSplit([1.0 - test_fraction, test_fraction], seed)
    model = train_abort_classifier(train)
    probability = vector_to_array("probability")[1]
    share = train.agg(F.avg("aborted")).first()[0]
    learned = model.transform(train).select(probability.alias("p"))
    bound = learned.approxQuantile("p", [1 - share], 0.001)[0]
    scored = model.transform(test)
    return scored.select(
        "name",
        "orig",
        "dest",
        "departure_t",
        "aborted",
        probability.alias("abort_probability"),
        (probability > bound).cast("int").alias("predicted"),
    )


def minute_speeds(traj: DataFrame, stopped=STOPPED_MARKERS) -> DataFrame:
    """Mean known speed per road link and simulation minute."""
    known = traj.where(on_real_link(F.col("link"), stopped) & F.col("v").isNotNull() & ~F.isnan("v"))
    return known.groupBy("link", F.floor(F.col("t") / 60).cast("bigint").alias("minute")).agg(
        F.avg("v").alias("speed")
    )


def lag_features(series: DataFrame, depth: int) -> DataFrame:
    """``link, minute, _lag1 .. _lag<depth>``: each link's speed ``k`` minutes earlier.

    Every minute's speed is sent forward to the ``depth`` minutes it serves as
    a lag for, then gathered per (link, minute).  This is one shuffle on
    (link, minute), so a busy link's minutes spread over all tasks instead of
    sitting in one window partition.
    """
    sent = series.select(
        "link", F.explode(F.sequence(F.lit(1), F.lit(depth))).alias("_k"), "minute", "speed"
    ).select("link", (F.col("minute") + F.col("_k")).alias("minute"), "_k", "speed")
    return sent.groupBy("link", "minute").agg(
        *[F.max(F.when(F.col("_k") == k, F.col("speed"))).alias(f"_lag{k}") for k in range(1, depth + 1)]
    )


def link_speed_forecast(
    traj: DataFrame, horizons: tuple[int, ...] = (1, 2, 3), lags: int = 3, holdout: float = 0.2
) -> DataFrame:
    """Forecast each link's mean speed ``h`` minutes ahead from its recent minutes.

    For every horizon ``h`` a regularised linear model predicts the change
    from the speed at ``m - h`` to the speed at ``m`` from the steps between
    the ``lags`` minutes ending at ``m - h`` (all observed, same link) and the
    gap between the speed at ``m - h`` and the link's mean over the training
    minutes.  Models are trained on the earlier minutes and
    scored on the last ``holdout`` share of the minute range; rows carry the
    actual speed and the persistence forecast (the speed at ``m - h``).  For the
    minutes after the last observed one, the actual speed is null.
    """
    series = minute_speeds(traj)
    depth = max(horizons) + lags - 1
    span = series.agg(F.min("minute").alias("lo"), F.max("minute").alias("hi"))
    cutoff = span.select((F.col("hi") - (F.col("hi") - F.col("lo")) * F.lit(holdout)).alias("c")).scalar()
    # Each link's mean over the training minutes only, so the model can pull
    # a noisy recent minute back towards the link's usual speed.
    usual = (
        series.where(F.col("minute") <= cutoff)
        .groupBy("link")
        .agg(F.avg("speed").alias("_usual"))
    )
    # Six model stages read these features; cut their lineage once, on the
    # shared checkpoint folder, instead of recomputing them per stage.
    ensure_rdd_checkpoint_dir(traj.sparkSession)
    frame = series.join(lag_features(series, depth), ["link", "minute"], "right").join(usual, "link").checkpoint()
    last = frame.where(F.col("speed").isNotNull()).agg(F.max("minute")).first()[0]
    outputs = []
    for h in horizons:
        lagged = [f"_lag{k}" for k in range(h, h + lags)]
        usable = frame
        for f in lagged:
            usable = usable.where(F.col(f).isNotNull())
        # Model the change from the last known minute: recent steps and the
        # gap to the usual speed.  Shrinkage keeps it near persistence unless
        # the training minutes show a consistent correction.
        diffs = [(F.col(a) - F.col(b)).alias(f"_step{i}") for i, (a, b) in enumerate(zip(lagged, lagged[1:]))]
        usable = usable.select(
            "*", *diffs, (F.col(lagged[0]) - F.col("_usual")).alias("_gap"),
            (F.col("speed") - F.col(lagged[0])).alias("_change"),
        )
        feats = [f"_step{i}" for i in range(len(lagged) - 1)] + ["_gap"]
        assembled = VectorAssembler(inputCols=feats, outputCol="features").transform(usable)
        train = assembled.where((F.col("minute") <= cutoff) & F.col("speed").isNotNull())
        test = assembled.where((F.col("minute") > cutoff) & (F.col("speed").isNotNull() | (F.col("minute") == last + h)))
        model = LinearRegression(
            featuresCol="features", labelCol="_change", loss="huber", regParam=0.1, maxIter=25
        ).fit(train)
        outputs.append(
            model.transform(test).select(
                "link",
                "minute",
                F.lit(h).alias("horizon"),
                F.col("speed").alias("actual_speed"),
                (F.col(lagged[0]) + F.col("prediction")).alias("forecast_speed"),
                F.col(lagged[0]).alias("persistence_speed"),
            )
        )
    out = outputs[0]
    for o in outputs[1:]:
        out = out.unionByName(o)
    return out
