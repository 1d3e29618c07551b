"""Jobs over stored plane documents and incoming plane reports: lookups,
profiles, key checks, record conformance and template copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docket.functions.json_values import millis_to_time
from docket.operators import keyed_writes as W
from docket.operators.collection import create_collection
from docket.schema import COLLECTION_ORDER, DECLARED_FIELDS, TIE_FIELDS, VALUE_FIELDS, declared_schema
from docket.session import new_database
from docket.sources.tables import plane_docs, plane_templates, plane_updates


def on_ground_planes(spark: SparkSession, folder: str) -> DataFrame:
    """Stored planes waiting on the ground (``secsToDep >= 0``)."""
    docs = plane_docs(spark, folder)
    return docs.where(F.col("secsToDep") >= 0).select("id", "secsToDep", "speed", "orig", "dest")


def positions_per_destination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents per destination and their share of all documents."""
    docs = plane_docs(spark, folder)
    total = docs.select(F.count(F.lit(1))).scalar()
    per_dest = docs.groupBy("dest").agg(F.count(F.lit(1)).alias("n_docs"))
    return per_dest.select("dest", "n_docs", (F.col("n_docs") / total).alias("share"))


def preview_documents(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` documents with the smallest ids in binary string order
    (a top-n per task, merged on the driver: never a full sort)."""
    return plane_docs(spark, folder).orderBy("id").limit(n)


def rekey(df: DataFrame, new_key: Column, key: str = "id") -> DataFrame:
    """Replace each document's key, keeping every other field and type."""
    return df.withColumn(key, new_key.cast("string"))


def rekey_documents(spark: SparkSession, folder: str, prefix: str = "fleet-") -> DataFrame:
    """Stored documents re-keyed as ``prefix`` followed by the old id."""
    docs = plane_docs(spark, folder)
    return rekey(docs, F.concat(F.lit(prefix), F.col("id"))).select(*COLLECTION_ORDER)


def latest_position_per_plane(spark: SparkSession, folder: str) -> DataFrame:
    """Current position of each plane from stored documents and incoming
    reports together: the report with the greatest ts; an incoming report
    beats the stored document on equal ts."""
    cols = ["id", "ts", "lat", "lon", "speed", "dest"] + [c for c in TIE_FIELDS if c not in ("lat", "lon", "speed", "dest")]
    stored = plane_docs(spark, folder).select(*cols, F.lit(0).alias("_src"))
    incoming = plane_updates(spark, folder).select(*cols, F.lit(1).alias("_src"))
    reports = stored.unionByName(incoming).where(F.col("id").isNotNull())
    order = F.struct(F.col("ts"), F.col("_src"), *[F.col(c) for c in TIE_FIELDS])
    payload = F.struct("ts", "lat", "lon", "speed", "dest", "_src")
    best = reports.groupBy("id").agg(F.max_by(payload, order).alias("b"))
    return best.select(
        "id",
        F.col("b.ts").alias("ts"),
        F.col("b.lat").alias("lat"),
        F.col("b.lon").alias("lon"),
        F.col("b.speed").alias("speed"),
        F.col("b.dest").alias("dest"),
        F.when(F.col("b._src") == 1, "incoming").otherwise("stored").alias("source"),
    )


def stale_update_report(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming reports older than the stored document of their key, which a
    plain upsert would roll back; one row per such incoming row."""
    stored = plane_docs(spark, folder).select("id", F.col("ts").alias("stored_ts"))
    reports = plane_updates(spark, folder).select("id", F.col("ts").alias("incoming_ts"))
    stale = reports.join(stored, "id").where(F.col("incoming_ts") < F.col("stored_ts"))
    return stale.select("id", "incoming_ts", "stored_ts", (F.col("stored_ts") - F.col("incoming_ts")).alias("lag_ms"))


def _differs(a: str, b: str) -> Column:
    return F.greatest(*[(~F.col(f"{a}{c}").eqNullSafe(F.col(f"{b}{c}"))).cast("int") for c in VALUE_FIELDS]) > 0


def stored_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per incoming key already stored: incoming reports, how many differ from
    the stored document, the newest incoming ts and the stored ts."""
    stored = plane_docs(spark, folder).select(*[F.col(c).alias(f"s_{c}") for c in COLLECTION_ORDER])
    incoming = plane_updates(spark, folder).select(*COLLECTION_ORDER)
    # Whole rows go through one shuffle, by key.  Combining equal rows first would take another.
    reports = incoming.select(*[F.col(c).alias(f"i_{c}") for c in COLLECTION_ORDER])
    j = reports.join(stored, reports["i_id"] == stored["s_id"])
    return j.groupBy(F.col("i_id").alias("id")).agg(
        F.count(F.lit(1)).alias("n_incoming"),
        F.count_if(_differs("i_", "s_")).alias("n_differing"),
        F.max("i_ts").alias("newest_incoming_ts"),
        F.first("s_ts").alias("stored_ts"),
    )


def conflicting_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys repeated in the incoming batch whose rows are not all identical."""
    incoming = plane_updates(spark, folder)
    cols = incoming.columns
    distinct = incoming.where(F.col("id").isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct.groupBy("id").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_distinct("ts").alias("n_ts"),
    )
    return per_key.where(F.col("n_distinct") > 1)


def normal_key(key: Column) -> Column:
    """Normal form of a key: space, tab, CR and LF trimmed at both ends,
    letters lower-cased, and leading zeros dropped from all-digit keys."""
    k = F.lower(F.regexp_replace(key, r"^[ \t\r\n]+|[ \t\r\n]+$", ""))
    stripped = F.regexp_replace(k, r"^0+", "")
    return F.when(k.rlike(r"^[0-9]+$"), F.when(stripped == "", "0").otherwise(stripped)).otherwise(k)


def lookalike_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct keys that share a normal form and probably name one plane."""
    keys = (
        plane_docs(spark, folder).select("id")
        .unionByName(plane_updates(spark, folder).select("id"))
        .where(F.col("id").isNotNull())
        .distinct()
    )
    groups = keys.groupBy(normal_key(F.col("id")).alias("normal")).agg(
        F.count(F.lit(1)).cast("int").alias("n_keys"), F.array_sort(F.collect_list("id")).alias("keys")
    )
    return groups.where(F.col("n_keys") >= 2)


def field_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How often each incoming field is NULL: one pass, one row per field."""
    incoming = plane_updates(spark, folder)
    cols = incoming.columns
    counts = incoming.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(cols)]
    )
    per_field = F.array(
        *[F.struct(F.lit(c).alias("field"), F.col(f"_null_{i}").alias("n_null")) for i, c in enumerate(cols)]
    )
    rows = counts.select(F.col("_rows").alias("n_rows"), F.explode(per_field).alias("f"))
    return rows.select(
        F.col("f.field").alias("field"),
        F.col("f.n_null").alias("n_null"),
        "n_rows",
        (F.col("f.n_null") / F.col("n_rows")).alias("null_share"),
    )


SECONDS_LIMIT = 100_000_000_000


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of an epoch number: values below 1e11 are seconds."""
    return F.when(ts < SECONDS_LIMIT, F.try_multiply(ts, F.lit(1000))).otherwise(ts)


def normalize_report_time(spark: SparkSession, folder: str) -> DataFrame:
    """Report times as epoch milliseconds and as UTC timestamps."""
    ms = epoch_millis(F.col("ts"))
    return plane_updates(spark, folder).select("id", "ts", ms.alias("ts_ms"), millis_to_time(ms).alias("report_time"))


# Physical bounds of plane report fields, inclusive; None is unbounded.
POSITION_BOUNDS = [
    ("lat", -90.0, 90.0),
    ("lon", -180.0, 180.0),
    ("bearing", -180.0, 180.0),
    ("speed", 0.0, None),
    ("dist", 0.0, None),
    ("secsToDep", -1.0, None),
]


def validate_position_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """One row per incoming report and failed range check."""
    incoming = plane_updates(spark, folder)
    checks = []
    for name, lo, hi in POSITION_BOUNDS:
        v = F.col(name).cast("double")
        bad = v < lo if hi is None else (v < lo) | (v > hi)
        checks.append(F.when(bad, F.struct(F.lit(name).alias("field"), v.alias("value"))))
    failed = incoming.select("id", F.explode(F.filter(F.array(*checks), lambda c: c.isNotNull())).alias("c"))
    return failed.select("id", F.col("c.field").alias("field"), F.col("c.value").alias("value"))


def conform(df: DataFrame, ts_unit: str = "ms") -> DataFrame:
    """Give plane documents the declared field types.

    Values that do not fit their declared type become NULL and are named, in
    declared order, in ``invalid_fields``; values already NULL are not
    invalid.  With ``ts_unit='s'`` the ts is turned into milliseconds."""
    if ts_unit not in ("ms", "s"):
        raise ValueError("ts_unit must be 'ms' or 's'")
    out, bad = {}, []
    for name, dtype in DECLARED_FIELDS:
        raw = F.col(name) if name in df.columns else F.lit(None)
        if name == "ts" and ts_unit == "s":
            raw = F.try_multiply(raw.cast("bigint"), F.lit(1000))
        value = raw.try_cast(dtype)
        out[name] = value
        bad.append(F.when(raw.isNotNull() & value.isNull(), F.lit(name)))
    invalid = F.filter(F.array(*bad), lambda x: x.isNotNull())
    return df.select(*[out[c].alias(c) for c in COLLECTION_ORDER], invalid.alias("invalid_fields"))


def conform_plane_records(spark: SparkSession, folder: str, ts_unit: str = "ms") -> DataFrame:
    """Incoming reports in the declared record types, misfits named."""
    return conform(plane_updates(spark, folder), ts_unit)


def expand_template(spark: SparkSession, templates: DataFrame, template_id: int, first: int, n: int) -> DataFrame:
    """``n`` copies of one template document under the keys ``first`` to
    ``first + n - 1`` (as decimal text).

    The copies are numbered by ``spark.range`` across tasks and joined to the
    one template row by its key, with that row broadcast."""
    template = templates.where(F.col("template_id") == template_id)
    copies = spark.range(first, first + n).select(
        F.col("id").cast("string").alias("_key"), F.lit(template_id).cast(templates.schema["template_id"].dataType).alias("template_id")
    )
    joined = copies.join(F.broadcast(template.drop("id")), "template_id")
    types = dict((f.name, f.dataType) for f in declared_schema().fields)
    return joined.select(
        F.col("_key").alias("id"), *[F.col(c).cast(types[c]).alias(c) for c in COLLECTION_ORDER if c != "id"]
    )


def template_expansion(spark: SparkSession, folder: str, template_id: int = 1, first: int = 1000001, n: int = 1000) -> DataFrame:
    """Copies of template 1 under the keys 1000001 to 1001000."""
    return expand_template(spark, plane_templates(spark, folder), template_id, first, n)


def template_insert_run(spark: SparkSession, folder: str, template_id: int = 1, first: int = 1000001, n: int = 1000) -> DataFrame:
    """Insert template copies into the stored collection, tolerating
    failures, and count the outcomes."""
    db, work = new_database(spark, "template_insert")
    coll = create_collection(spark, f"`{db}`.planes", f"{work}/planes", declared_schema(), plane_docs(spark, folder))
    copies = expand_template(spark, plane_templates(spark, folder), template_id, first, n)
    decided = W.tolerant_insert(coll, copies, W.earliest_report(), f"{work}/outcomes")
    return decided.groupBy("outcome").agg(F.count(F.lit(1)).alias("n_rows"))


def approx_top_destinations(spark: SparkSession, folder: str, support: float = 0.05, slack: float = 0.005) -> DataFrame:
    """Heavy destinations of the incoming batch, to spot hot keys before a load.

    Destinations are counted with one hash aggregate whose partial counts are
    combined on the map side, so even a destination holding a third of the
    rows costs one small record per task in the shuffle.  Every destination
    whose count exceeds ``support`` of the rows is listed, none below
    ``support - 2 * slack``; a NULL destination counts as no destination."""
    incoming = plane_updates(spark, folder)
    total = incoming.select(F.count(F.lit(1))).scalar()
    counts = incoming.where(F.col("dest").isNotNull()).groupBy("dest").agg(F.count(F.lit(1)).alias("n"))
    heavy = counts.where(F.col("n") > (support - slack) * total)
    return heavy.select("dest", F.col("n").cast("double").alias("approx_count"))
