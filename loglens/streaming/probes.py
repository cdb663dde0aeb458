"""Clients that probe a site: many different missing pages within a minute, found as log files arrive.

Late lines may start, extend or join attacks, so nothing is decided for good.  Each
batch stores its misses, and the clients it names are judged again from all of
theirs.  An attack never goes away, so a client's newest rows replace its earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.fields import SPACE, field, with_split
from loglens.functions.times import seconds_of, text_of
from loglens.sources.weblog import ACCESS_PATH, access_time, client_ip
from loglens.streaming.jobs import process_available, text_stream
from loglens.streaming.sinks import BATCH, folder_writer

ACCESS_STATUS = 8
MISS = "ip string, s long, page string"
ATTACK = "ip string, start_time string, end_time string, pages long"
# Misses are searched in slices of this many seconds, so that a busy client goes to many tasks.
SLICE = 3600


def missing_pages(lines: DataFrame) -> DataFrame:
    """``ip, s, page`` of each request for a missing page; ``s`` is its second, and repeated rows are left out."""
    f = F.col("f")
    missed = with_split(lines, SPACE, "f").where(field(f, ACCESS_STATUS) == "404")
    timed = missed.select(client_ip(f).alias("ip"), F.explode(F.array(seconds_of(access_time(f)))).alias("s"), field(f, ACCESS_PATH).alias("page"))
    return timed.where(F.col("s").isNotNull()).distinct()


def find_attacks(misses: DataFrame, pages: int = 3, seconds: int = 60) -> DataFrame:
    """``ip, start_time, end_time, pages`` of each attack in distinct ``misses (ip, s, page)``.

    A miss is an alarm if the last ``seconds`` seconds name ``pages`` different pages, and
    alarms at most ``seconds`` apart are one attack.
    """
    reach = seconds - 1
    slices = F.array_distinct(F.array(F.floor(F.col("s") / SLICE), F.floor((F.col("s") + reach) / SLICE)))
    near = Window.partitionBy("ip", "slice").orderBy("s")
    alarm = (F.floor(F.col("s") / SLICE) == F.col("slice")) & (F.size(F.collect_set("page").over(near.rangeBetween(-reach, 0))) >= pages)
    alarms = misses.withColumn("slice", F.explode(slices)).withColumn("alarm", F.when(alarm, F.col("s")))
    # All alarms that a miss can still reach are in one attack, so the first one tells which.
    hits = alarms.withColumn("alarm", F.min("alarm").over(near.rangeBetween(0, reach))).where("alarm IS NOT NULL").select("ip", "alarm", "page").distinct()
    order = Window.partitionBy("ip").orderBy("alarm")
    begins = F.coalesce(F.col("alarm") - F.lag("alarm").over(order) > seconds, F.lit(True)).cast("int")
    attacks = (hits.select("ip", "alarm").distinct().withColumn("begins", begins)
               .withColumn("attack", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0))).select("ip", "alarm", "attack"))
    per_page = hits.join(attacks, ["ip", "alarm"]).groupBy("ip", "attack", "page").agg(F.min("alarm").alias("first"), F.max("alarm").alias("last"))
    return (per_page.groupBy("ip", "attack").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.count(F.lit(1)).alias("pages"))
            .select("ip", text_of(F.col("first")).alias("start_time"), text_of(F.col("last")).alias("end_time"), "pages"))


def attack_writer(out_dir: str):
    """``foreachBatch`` function that stores a batch's misses and publishes all attacks of the clients it names."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder_writer(f"{out_dir}/misses")(missing_pages(batch), batch_id)
        stored = spark.read.schema(f"{MISS}, {BATCH} int").parquet(f"{out_dir}/misses").where(F.col(BATCH) <= batch_id)
        clients = stored.where(F.col(BATCH) == batch_id).select("ip").distinct()
        folder_writer(f"{out_dir}/attacks")(find_attacks(stored.join(clients, "ip", "left_semi").select("ip", "s", "page").distinct()), batch_id)
    return write


def current_attacks(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every client's attacks as last published."""
    published = spark.read.schema(f"{ATTACK}, {BATCH} int").parquet(f"{out_dir}/attacks")
    newest = published.groupBy("ip").agg(F.max(BATCH).alias(BATCH))
    return published.join(newest, ["ip", BATCH]).select("ip", "start_time", "end_time", "pages")


def run_probe_alerts(spark: SparkSession, folder: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read all log files that have arrived in ``folder`` and return the attacks known now."""
    process_available(spark, text_stream(spark, folder, max_files_per_trigger).writeStream.foreachBatch(attack_writer(out_dir)), checkpoint)
    return current_attacks(spark, out_dir)
