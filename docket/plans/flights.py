"""Jobs over flight delay records: read-back queries, summaries, a fit, route
reachability and a delay model.

Flight records may be delivered more than once (same ``id``, same values) and
airport codes may be sloppy (case, surrounding blanks).  Summaries count each
record once and compare codes trimmed and upper-cased; the read-back queries
compare codes exactly, as stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docket.operators.importance import place_importance
from docket.schema import FLIGHT_FIELDS
from docket.session import new_workspace, written
from docket.sources.tables import flight_delays

# The query a reader sends to the stored collection ``c``: five fields of the
# flights leaving SEA.
SOURCE_QUERY = (
    "SELECT c.date, c.delay, c.distance, c.origin, c.destination FROM c WHERE c.origin = 'SEA'"
)

# The read-back query run with Spark SQL over the scanned collection, bound
# to the view ``c``: the flights arriving at SFO.
READ_BACK_QUERY = (
    "SELECT c.date, c.delay, c.distance, c.origin, c.destination FROM c WHERE c.destination = 'SFO'"
)


def clean_code(col: Column) -> Column:
    """An airport code trimmed of white space and upper-cased; NULL when empty."""
    code = F.upper(F.regexp_replace(col, r"^\s+|\s+$", ""))
    return F.when(code != "", code)


def distinct_records(flights: DataFrame) -> DataFrame:
    """Each flight record once: re-deliveries share an ``id`` and are copies.

    A hash aggregate with map-side combining, so a record delivered very often
    is reduced before the shuffle."""
    return flights.select("id", *FLIGHT_FIELDS).distinct()


def cleaned_records(flights: DataFrame) -> DataFrame:
    """Distinct records with cleaned codes."""
    recs = distinct_records(flights)
    return recs.withColumn("origin", clean_code(F.col("origin"))).withColumn(
        "destination", clean_code(F.col("destination"))
    )


def filter_destination_sfo(spark: SparkSession, folder: str) -> DataFrame:
    """Flight records whose destination is exactly 'SFO', as stored."""
    return flight_delays(spark, folder).where(F.col("destination") == "SFO")


def project_flight_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The five flight fields the read-back queries use, every row as stored."""
    return flight_delays(spark, folder).select(*FLIGHT_FIELDS)


def source_query_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read only what the source query returns: the origin filter and the five
    columns reach the Parquet scan as pushed filter and read schema."""
    flight_delays(spark, folder).createOrReplaceTempView("c")
    return spark.sql(SOURCE_QUERY)


def sea_to_sfo_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Flights from SEA to SFO: the source query's result, bound to view ``c``,
    filtered on destination with Spark SQL."""
    source_query_scan(spark, folder).createOrReplaceTempView("c")
    return spark.sql(READ_BACK_QUERY)


def sea_to_sfo_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of rows the SEA-to-SFO read-back returns."""
    return sea_to_sfo_flights(spark, folder).agg(F.count(F.lit(1)).alias("n_rows"))


def sfo_arrivals_count(spark: SparkSession, folder: str) -> DataFrame:
    """Scan the whole collection (``SELECT * FROM c``), bind it to view ``c``
    and count the rows of the SFO read-back query."""
    flight_delays(spark, folder).createOrReplaceTempView("c")
    spark.sql("SELECT * FROM c").createOrReplaceTempView("c")
    return spark.sql(f"SELECT count(*) AS n_rows FROM ({READ_BACK_QUERY}) AS q")


def flight_delay_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Per (origin, destination): distinct flights, cancellations (NULL
    delay), mean and largest delay."""
    recs = cleaned_records(flight_delays(spark, folder)).where(
        F.col("origin").isNotNull() & F.col("destination").isNotNull()
    )
    return recs.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(F.col("delay").isNull()).alias("n_cancelled"),
        F.avg("delay").alias("avg_delay"),
        F.max("delay").alias("max_delay"),
    )


def daily_delay_summary_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Per (date, origin): distinct flights, cancellations and mean delay."""
    recs = cleaned_records(flight_delays(spark, folder)).where(F.col("origin").isNotNull())
    return recs.groupBy("date", "origin").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(F.col("delay").isNull()).alias("n_cancelled"),
        F.avg("delay").alias("avg_delay"),
    )


def approx_delay_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Per origin: flights used and approximate 50th, 90th and 99th delay
    percentiles, from mergeable sketches (rank error about 1/accuracy)."""
    recs = cleaned_records(flight_delays(spark, folder)).where(
        F.col("origin").isNotNull() & F.col("delay").isNotNull()
    )
    q = recs.groupBy("origin").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select(
        "origin",
        "n_flights",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def delay_distance_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin, the least-squares line delay = intercept + slope * distance,
    for origins with at least two distinct distances."""
    recs = cleaned_records(flight_delays(spark, folder)).where(
        F.col("origin").isNotNull() & F.col("delay").isNotNull() & F.col("distance").isNotNull()
    )
    y, x = F.col("delay").cast("double"), F.col("distance").cast("double")
    fit = recs.groupBy("origin").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_slope(y, x).alias("slope"),
        F.min("distance").alias("_lo"),
        F.max("distance").alias("_hi"),
    )
    return fit.where(F.col("_lo") < F.col("_hi")).select("origin", "n_flights", "intercept", "slope")


def route_reachability_from_sea(spark: SparkSession, folder: str, start: str = "SEA") -> DataFrame:
    """Airports reachable from ``start`` along flight routes, with the fewest
    flights needed (breadth-first search, one join per hop).

    The distinct edge list and the visited set are written to the checkpoint
    folder each hop, so lineage stays short and a lost executor only
    recomputes the current hop."""
    recs = flight_delays(spark, folder).select(
        clean_code(F.col("origin")).alias("src"), clean_code(F.col("destination")).alias("dst")
    )
    edges = recs.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()
    work = new_workspace(spark, "reachability")
    edges.write.parquet(f"{work}/edges")
    edges = spark.read.parquet(f"{work}/edges")
    visited = spark.createDataFrame([(start, 0)], "code string, hops int")
    frontier = visited
    hop = 0
    while True:
        hop += 1
        step = (
            frontier.join(edges, frontier["code"] == edges["src"])
            .select(F.col("dst").alias("code"))
            .distinct()
            .join(visited.select("code"), "code", "left_anti")
            .withColumn("hops", F.lit(hop))
        )
        step.write.parquet(f"{work}/hop-{hop}")
        frontier = spark.read.parquet(f"{work}/hop-{hop}")
        if frontier.isEmpty():
            break
        visited.unionByName(frontier).write.parquet(f"{work}/visited-{hop}")
        visited = spark.read.parquet(f"{work}/visited-{hop}")
    return visited


def earliest_arrivals_from_sea(spark: SparkSession, folder: str, start: str = "SEA") -> DataFrame:
    """Earliest date on which a traveller from ``start`` can be at each airport, taking at most
    one flight a day, and the fewest flights that get there by then.

    Round ``n`` adds the ``n``-th flight to journeys that reached an airport earlier than
    all shorter ones did.  Each round is written, so a lost executor costs no earlier one."""
    day = F.when(F.col("date").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.col("date").try_cast("date"))
    flown = flight_delays(spark, folder).where(F.col("delay").isNotNull()).select(
        clean_code(F.col("origin")).alias("src"), clean_code(F.col("destination")).alias("dst"), day.alias("day"))
    flights = written(flown.dropna().where(F.col("dst") != start).distinct(), "dated_flights")
    reached = spark.createDataFrame([(start, None, 0)], "code string, arrival_date date, n_flights int")
    newest, n = reached, 0
    while not newest.isEmpty():
        n += 1
        leaves_later = F.col("arrival_date").isNull() | (F.col("day") > F.col("arrival_date"))
        step = newest.join(flights, (newest["code"] == flights["src"]) & leaves_later).groupBy(F.col("dst").alias("code")).agg(
            F.min("day").alias("arrival_date")).withColumn("n_flights", F.lit(n))
        # Of equal dates the one with fewer flights comes first.
        best = reached.unionByName(step).groupBy("code").agg(F.min(F.struct("arrival_date", "n_flights")).alias("best"))
        reached = written(best.select("code", "best.*"), "arrivals")
        newest = reached.where(F.col("n_flights") == n)
    return reached.where(F.col("code") != start)


def delay_features(flights: DataFrame) -> DataFrame:
    """Distinct flight records with a known delay, as model inputs: cleaned
    origin and destination (``?`` when missing), distance, day of week and
    day of month (0 when missing)."""
    recs = cleaned_records(flights).where(F.col("delay").isNotNull())
    day = F.to_date("date")
    return recs.select(
        "id",
        F.coalesce("origin", F.lit("?")).alias("origin"),
        F.coalesce("destination", F.lit("?")).alias("destination"),
        "date",
        F.coalesce(F.col("distance").cast("double"), F.lit(0.0)).alias("distance"),
        F.coalesce(F.dayofweek(day), F.lit(0)).cast("double").alias("dow"),
        F.coalesce(F.dayofmonth(day), F.lit(0)).cast("double").alias("dom"),
        F.col("delay").cast("double").alias("delay"),
    )


#: Strengths of the delay model's shrinkage to choose from.
SHRINKAGES = (0.01, 1.0, 100.0)


def train_delay_model(train: DataFrame, reg: float | None = None):
    """Fit a ridge regression of delay on one-hot origin and destination,
    distance, day of week and day of month; returns the fitted pipeline.
    Without ``reg`` the shrinkage is the one of ``SHRINKAGES`` with the least
    error on a fifth of the records, kept out of that trial.  Training runs as
    distributed Spark ML jobs."""
    if reg is None:
        tried, kept = train.randomSplit([0.8, 0.2], seed=7)
        miss = F.sqrt(F.avg(F.pow(F.col("delay") - F.col("prediction"), 2)))
        errors = {r: train_delay_model(tried, r).transform(kept).agg(miss).first()[0] for r in SHRINKAGES}
        reg = min(errors, key=lambda r: (errors[r] is None, errors[r]))
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    stages = [
        StringIndexer(inputCols=["origin", "destination"], outputCols=["o_idx", "d_idx"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["o_idx", "d_idx"], outputCols=["o_vec", "d_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["o_vec", "d_vec", "distance", "dow", "dom"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="delay", regParam=reg, maxIter=100),
    ]
    return Pipeline(stages=stages).fit(train)


def delay_prediction_model(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Train a delay model on 80% of the distinct flight records (random
    split, fixed seed; cancelled flights left out) and return its
    predictions for the held-out 20%: one row per held-out record with
    ``delay`` and ``prediction``."""
    recs = delay_features(flight_delays(spark, folder))
    train, test = recs.randomSplit([0.8, 0.2], seed=seed)
    model = train_delay_model(train)
    return model.transform(test).select("id", "origin", "destination", "date", "distance", "delay", "prediction")


def airport_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Airports with their importance in the flight network: one counts for more when
    important airports send many of their flights there.  Cancelled flights count."""
    flights = cleaned_records(flight_delays(spark, folder)).select("origin", "destination")
    return place_importance(flights.dropna())
