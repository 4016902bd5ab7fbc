"""Travel times predicted at departure, from the route that the network offers.

A linear model learns how much longer trips take than the free-flow
route, how that changes over the day, and at which ends of a trip time is lost.  Everything it uses is known when a trip starts.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.operators.network import free_flow_route_times
from roadflow.session import ensure_rdd_checkpoint_dir

DAY = 86_400
#: How strongly the weights of origins and destinations with few trips are held back.
RESTRAINT = 50.0
FEATURES = ("route_seconds", "no_route", "sin", "cos", "route_sin", "route_cos", "sin2", "cos2")


def departures(traj: DataFrame) -> DataFrame:
    """One row per trip that wasn't aborted: ``name, orig, dest, departure`` and ``actual_seconds``, null while under way."""
    end = F.min(F.when(F.col("link") == "trip_end", F.col("t")))
    trips = traj.groupBy("name").agg(
        F.min_by(F.struct("orig", "dest"), F.struct("t", "orig", "dest")).alias("od"),
        F.min("t").alias("departure"),
        end.alias("arrival"),
        F.max((F.col("link") == "trip_aborted").cast("int")).alias("aborted"),
    )
    kept = trips.where("arrival is not null or coalesce(aborted, 0) = 0")
    return kept.select("name", "od.*", "departure", (F.col("arrival") - F.col("departure")).alias("actual_seconds"))


def with_route(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Adds the features; ``routes`` has ``from_node, to_node, seconds``."""
    found = trips.join(routes, (F.col("orig") == F.col("from_node")) & (F.col("dest") == F.col("to_node")), "left")
    route = F.when(F.col("orig") == F.col("dest"), 0.0).otherwise(F.col("seconds"))
    found = found.withColumn("no_route", route.isNull().cast("double")).withColumn("route_seconds", F.coalesce(route, F.lit(0.0)))
    angle = F.col("departure") % DAY * F.lit(2 * math.pi / DAY)
    found = found.withColumns({"sin": F.sin(angle), "cos": F.cos(angle), "sin2": F.sin(2 * angle), "cos2": F.cos(2 * angle)})
    return found.withColumns({f"route_{f}": F.col("route_seconds") * F.col(f) for f in ("sin", "cos")})


def trip_time_predictions(traj: DataFrame, road_links: DataFrame) -> DataFrame:
    """``name, actual_seconds, predicted_seconds`` of trips under way and of arrived trips that are held out.

    About a third of the arrived trips is held out, chosen by their names.  Without any
    arrived trip to learn from, a trip is predicted to take its free-flow time.
    """
    ensure_rdd_checkpoint_dir(traj.sparkSession)
    rows = with_route(departures(traj), free_flow_route_times(road_links))
    held_out = F.pmod(F.xxhash64("name"), F.lit(3)) == 0
    rows = rows.select("name", "orig", "dest", "actual_seconds", *FEATURES, (F.col("actual_seconds").isNotNull() & ~held_out).alias("learned")).checkpoint()
    learned, asked = rows.where("learned"), rows.where("not learned")
    if learned.isEmpty():
        scored = asked.withColumn("prediction", F.col("route_seconds"))
    else:
        ends = StringIndexer(inputCols=["orig", "dest"], outputCols=["orig_i", "dest_i"], handleInvalid="keep")
        marks = OneHotEncoder(inputCols=["orig_i", "dest_i"], outputCols=["orig_v", "dest_v"])
        features = VectorAssembler(inputCols=[*FEATURES, "orig_v", "dest_v"], outputCol="features")
        line = LinearRegression(labelCol="actual_seconds", regParam=RESTRAINT)
        scored = Pipeline(stages=[ends, marks, features, line]).fit(learned).transform(asked)
    return scored.select("name", "actual_seconds", F.greatest("prediction", F.lit(1.0)).alias("predicted_seconds"))
