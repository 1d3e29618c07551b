"""How important the places of a network are, judged by what leads to them.

A traveller picks one of the trips that leave a place, each as likely as the
next, or with a fixed chance starts anew anywhere, as after a place that nothing
leaves.  A place's importance is the share of time spent there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docket.session import written


def place_importance(trips: DataFrame, follow: float = 0.85, error: float = 1e-7) -> DataFrame:
    """``code`` and ``score`` of every place in ``trips``, one row per trip with
    ``origin`` and ``destination``, neither null.  The scores add up to 1.

    Each round follows the trips one step further and adds what arrives.  The
    added amounts soon shrink by nearly the same factor everywhere.  The smallest
    and largest factor then bound all later rounds, so the rest is added at once
    as soon as no score can be off by more than ``error`` of itself.
    A round joins one row per place with one per route and writes its result.
    """
    routes = trips.groupBy("origin", "destination").agg(F.count("*").alias("n"))
    routes = written(routes, "routes")
    leaving = routes.groupBy("origin").agg(F.sum("n").alias("all"))
    shares = written(routes.join(leaving, "origin").select(
        "origin", "destination", (follow * F.col("n") / F.col("all")).alias("share")), "route_shares")
    places = routes.select(F.col("origin").alias("code")).union(routes.select("destination")).distinct()
    # The sum of all that arrived, what the last round added, and the one before.
    state = written(places.select("code", *[F.lit(1.0).alias(c) for c in ("total", "added", "before")]), "importance")
    rest = None
    while rest is None:
        arriving = shares.join(state, F.col("origin") == F.col("code")).groupBy(F.col("destination").alias("code")).agg(
            F.sum(F.col("share") * F.col("added")).alias("new"))
        new = F.coalesce("new", F.lit(0.0))
        state = written(state.join(arriving, "code", "left").select(
            "code", (F.col("total") + new).alias("total"), new.alias("added"), F.col("added").alias("before")), "importance")
        factor = F.when(F.col("before") > 0, F.col("added") / F.col("before")).when(F.col("added") > 0, float("inf"))
        low, high, largest, left = state.agg(
            F.min(factor), F.max(factor), F.max(F.col("added") / F.col("total")), F.sum("added")).first()
        if not left or left * follow / (1 - follow) <= error:
            rest = 0.0
        elif high < 1 and (high / (1 - high) - low / (1 - low)) * largest <= error:
            rest = (high / (1 - high) + low / (1 - low)) / 2
    score = F.col("total") + rest * F.col("added")
    whole = state.agg(F.sum(score)).first()[0]
    return state.select("code", (score / F.lit(whole)).alias("score"))
