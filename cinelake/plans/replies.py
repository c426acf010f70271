"""Monitoring of the movie-details service through its reply log, and of late
landings across all raw sources.

Log rows that share a ``request_id`` are copies of one attempt, so each
report first keeps one row per attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.functions.json import is_json_object
from cinelake.functions.paths import load_date_from_path
from cinelake.sources import raw_table
from cinelake.workspace import stored


def _attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per attempt (repeated log rows collapse), with ``readable`` instead
    of the body, so that no body is shuffled."""
    log = raw_table(spark, tables_dir, "lookup_replies").withColumn("readable", is_json_object("body")).drop("body")
    return log.dropDuplicates(["request_id"])


def _successful():
    return (F.col("status") == 200) & F.col("readable")


def reply_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per enrichment run and HTTP status: attempts, keys and unusable bodies."""
    attempts = _attempts(spark, tables_dir)
    bad = ~F.col("readable")
    return attempts.groupBy("run_date", "status").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("imdb_id").alias("keys"),
        F.count(F.when(bad, 1)).alias("bad_bodies"),
    )


def lookup_retry_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One outcome per (run, title key) from its attempts, retries included."""
    attempts = _attempts(spark, tables_dir)
    last = F.max(F.struct("attempt", "requested_at", "status"))["status"]
    return attempts.groupBy("run_date", "imdb_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        last.alias("final_status"),
        F.max(_successful()).alias("found"),
    ).withColumn("retried", F.col("attempts") > 1)


def lookup_miss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title keys never returned a document: runs asked in, last answer and
    whether the key is on the credit lines."""
    attempts = _attempts(spark, tables_dir)
    per_key = attempts.groupBy("imdb_id").agg(
        F.max(_successful()).alias("_any"),
        F.count_distinct("run_date").alias("runs"),
        F.max(F.struct("requested_at", "request_id", "status"))["status"].alias("last_status"),
    ).where(~F.col("_any"))
    credit_ids = raw_table(spark, tables_dir, "film_credits").select(F.col("id").alias("imdb_id")).distinct()
    marked = per_key.join(credit_ids.withColumn("in_credits", F.lit(True)), "imdb_id", "left")
    return marked.select("imdb_id", "runs", "last_status", F.coalesce("in_credits", F.lit(False)).alias("in_credits"))


def late_landing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and load date: items counted and items that landed late.

    Credit lines and raw JSON files are late when written on or after the day
    after their load date; a service attempt is late when logged more than an
    hour after it was sent.
    """

    def credit_lines(name: str) -> DataFrame:
        df = raw_table(spark, tables_dir, name)
        late = F.col("landed_at") >= F.date_add("load_date", 1).cast("timestamp_ntz")
        return df.groupBy("load_date").agg(
            F.count(F.lit(1)).alias("total"), F.count(F.when(late, 1)).alias("late")
        ).select(F.lit(name).alias("source"), "load_date", "total", "late")

    files = raw_table(spark, tables_dir, "envelope_files").select(
        load_date_from_path("file_path").alias("load_date"), "modified_at"
    )
    file_late = F.col("modified_at") >= F.date_add("load_date", 1).cast("timestamp_ntz")
    envelopes = files.where(F.col("load_date").isNotNull()).groupBy("load_date").agg(
        F.count(F.lit(1)).alias("total"), F.count(F.when(file_late, 1)).alias("late")
    ).select(F.lit("envelope_files").alias("source"), "load_date", "total", "late")

    attempts = _attempts(spark, tables_dir)
    reply_late = F.col("logged_at") > F.col("requested_at") + F.expr("INTERVAL 1 HOUR")
    replies = attempts.groupBy(F.col("run_date").alias("load_date")).agg(
        F.count(F.lit(1)).alias("total"), F.count(F.when(reply_late, 1)).alias("late")
    ).select(F.lit("lookup_replies").alias("source"), "load_date", "total", "late")

    return credit_lines("film_credits").unionByName(credit_lines("series_credits")).unionByName(envelopes).unionByName(replies)


def reply_latency_profile(spark: SparkSession, tables_dir: str, percents: tuple[int, ...] = (50, 90, 99)) -> DataFrame:
    """Seconds from sending to logging per run and status: the mean and exact
    percentiles, each the latency of a real attempt.

    Attempts are counted per second first.  That tells in which second each
    percentile lies, and only the attempts of those seconds are ranked, so a
    status that most attempts share is never sorted as a whole.
    """
    log = raw_table(spark, tables_dir, "lookup_replies")
    # An interval of local times does not depend on the session's time zone.
    waited = lambda part: F.extract(F.lit(part), F.col("logged_at") - F.col("requested_at"))
    minutes = (waited("DAY").cast("long") * 24 + waited("HOUR")) * 60 + waited("MINUTE")
    micros = minutes * 60_000_000 + (waited("SECOND") * 1_000_000).cast("long")
    attempts = log.groupBy("request_id").agg(F.min(F.struct("run_date", "status", micros.alias("micros"))).alias("a")).select("a.*")
    group = ["run_date", "status"]
    counted = stored(attempts.groupBy(*group, "micros").agg(F.count(F.lit(1)).alias("n")), "latencies")
    counted = counted.withColumn("second", F.floor(F.col("micros") / 1_000_000))
    totals = counted.groupBy(*group).agg(F.sum("n").alias("attempts"), (F.sum(F.col("micros") * F.col("n")) / F.sum("n") / 1e6).alias("avg_seconds"))

    seconds = counted.groupBy(*group, "second").agg(F.sum("n").alias("n")).join(totals, group)
    up_to = F.sum("n").over(Window.partitionBy(*group).orderBy("second"))
    percent = F.explode(F.array(*map(F.lit, percents))).alias("percent")
    places = seconds.withColumn("before", up_to - F.col("n")).select("*", percent)
    places = places.withColumn("place", F.expr("(attempts * percent + 99) div 100") - F.col("before")).where("place between 1 and n")

    near = counted.join(places.select(*group, "second", "percent", "place"), [*group, "second"])
    reached = F.sum("n").over(Window.partitionBy(*group, "percent").orderBy("micros")) >= F.col("place")
    found = near.withColumn("reached", reached).where("reached").groupBy(*group).agg(
        *[(F.min(F.when(F.col("percent") == p, F.col("micros"))) / 1e6).alias(f"p{p}_seconds") for p in percents]
    )
    return totals.join(found, group)
