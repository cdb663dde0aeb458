"""Where requests come from and when: heavy networks, visitor summaries and unusual hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.fields import PIPE, SPACE, field, with_split
from loglens.functions.ipv4 import ipv4_to_long
from loglens.functions.times import compact_time_text, day_of
from loglens.plans.weblog import page_views_hourly
from loglens.session import run_dir
from loglens.sources.tables import read_table
from loglens.sources.weblog import HTTP_IP, HTTP_TIME, client_ip

HTTP_SITE = 2
ALL_SITES = ""
# Distinct visitors are estimated from 2**14 hashes: a standard error of 0.8%.
SKETCH_SIZE = 14


# Heavy networks --------------------------------------------------------------------

def _networks(counts: DataFrame, address: str, own_bits: int, shortest: int, longest: int) -> DataFrame:
    """``bits, low, n``: the networks of ``shortest`` to ``longest`` bits around prefixes of ``own_bits`` bits."""
    wide = counts.select(F.explode(F.sequence(F.lit(shortest), F.lit(longest))).alias("bits"), address, "n")
    return wide.selectExpr("bits", f"shiftleft(shiftright({address}, {own_bits} - bits), 32 - bits) AS low", "n")


def heavy_networks(addresses: DataFrame, percent: int = 1) -> DataFrame:
    """``network, requests, own_requests`` of the blocks that send at least ``percent`` % of all requests in ``addresses (ip_num)``.

    A block's own requests are those that lie in no smaller block already named.  Only the
    blocks of 65,536 addresses that are heavy themselves, 100 / ``percent`` at most, can hold
    smaller heavy ones, so only their addresses are looked at more closely.
    """
    spark, path = addresses.sparkSession, run_dir(addresses.sparkSession, "address-counts")
    addresses.where(F.col("ip_num").isNotNull()).groupBy("ip_num").agg(F.count(F.lit(1)).alias("n")).write.parquet(path)
    counts = spark.read.schema("ip_num long, n long").parquet(path).withColumn("block", F.shiftright("ip_num", 16))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    heavy = lambda n: n * F.lit(100) >= F.lit(total * percent)

    blocks = counts.groupBy("block").agg(F.sum("n").alias("n"))
    close = counts.join(F.broadcast(blocks.where(heavy(F.col("n"))).select("block")), "block")
    found = (_networks(blocks, "block", 16, 8, 16).unionAll(_networks(close, "ip_num", 32, 17, 32))
             .groupBy("bits", "low").agg(F.sum("n").alias("requests")).where(heavy(F.col("requests"))))
    # At most 100 / percent networks of each length are left.  They are judged from the smallest up, in one row.
    named = F.expr(f"""aggregate(
        array_sort(collect_list(struct(-bits AS level, low, requests, bits))),
        CAST(array() AS ARRAY<STRUCT<bits: INT, low: BIGINT, requests: BIGINT, own: BIGINT>>),
        (named, x) -> concat(named, filter(array(named_struct(
            'bits', x.bits, 'low', x.low, 'requests', x.requests,
            'own', x.requests - aggregate(filter(named, m -> shiftright(m.low, 32 - x.bits) = shiftright(x.low, 32 - x.bits)), 0L, (s, m) -> s + m.own))),
            y -> y.own * 100 >= {total * percent})))""")
    part = lambda shift: F.shiftright("x.low", shift).bitwiseAND(F.lit(255)).cast("string")
    text = F.concat(F.concat_ws(".", *[part(shift) for shift in (24, 16, 8, 0)]), F.lit("/"), F.col("x.bits").cast("string"))
    return found.agg(named.alias("named")).select(F.explode("named").alias("x")).select(text.alias("network"), "x.requests", F.col("x.own").alias("own_requests"))


def network_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network blocks that send a large share of all requests, to limit crawlers that use many addresses."""
    f = with_split(read_table(spark, tables_dir, "access_log"), SPACE, "f")
    return heavy_networks(f.select(ipv4_to_long(client_ip(F.col("f"))).alias("ip_num")))


# Visitor summaries -----------------------------------------------------------------

def write_visitor_sketches(requests: DataFrame, path: str) -> None:
    """Write one summary of the visitors for each site and day of ``requests (site, day, ip_num)``, and for all sites together."""
    own = requests.groupBy("site", "day").agg(F.theta_sketch_agg("ip_num", SKETCH_SIZE).alias("visitors"))
    own.write.partitionBy("day").parquet(f"{path}/sites")
    stored = requests.sparkSession.read.schema("site string, visitors binary, day string").parquet(f"{path}/sites")
    stored.groupBy("day").agg(F.theta_union_agg("visitors", SKETCH_SIZE).alias("visitors")).write.parquet(f"{path}/all")


def read_visitor_sketches(spark: SparkSession, path: str) -> DataFrame:
    """``site, day, visitors``: the stored summaries; the site is empty for all sites together."""
    sites = spark.read.schema("site string, visitors binary, day string").parquet(f"{path}/sites")
    return sites.select("site", "day", "visitors").unionAll(
        spark.read.schema("day string, visitors binary").parquet(f"{path}/all").select(F.lit(ALL_SITES).alias("site"), "day", "visitors"))


def visitors_between(sketches: DataFrame) -> DataFrame:
    """Visitors of each site on any day of each span of days, and on both its first and its last day, from summaries alone."""
    first = sketches.select("site", F.col("day").alias("first_day"), F.col("visitors").alias("first_visitors"))
    spans = first.join(sketches.withColumnRenamed("day", "last_day"), "site").where("first_day <= last_day")
    so_far = Window.partitionBy("site", "first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, 0)
    rounded = lambda sketch: F.round(F.theta_sketch_estimate(sketch)).cast("long")
    return spans.select("site", "first_day", "last_day", rounded(F.theta_union_agg("visitors", SKETCH_SIZE).over(so_far)).alias("visitors_estimate"),
                        rounded(F.theta_intersection("first_visitors", "visitors")).alias("common_estimate"))


def visitor_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visitors of any span of days for each site, answered without reading the log again."""
    f = F.col("f")
    parsed = with_split(read_table(spark, tables_dir, "http_log"), PIPE, "f").select(
        field(f, HTTP_SITE).alias("site"), day_of(compact_time_text(field(f, HTTP_TIME))).alias("day"), ipv4_to_long(field(f, HTTP_IP)).alias("ip_num"))
    path = run_dir(spark, "visitor-sketches")
    write_visitor_sketches(parsed.where("site != '' AND day IS NOT NULL AND ip_num IS NOT NULL"), path)
    return visitors_between(read_visitor_sketches(spark, path))


# Unusual hours ---------------------------------------------------------------------

def unusual_hours(hours: DataFrame, limit: float = 5) -> DataFrame:
    """``hour, views, expected, unusual`` for ``hours (hour, views)``, each set against the level of its day and the season of its clock hour.

    Medians keep single outages and floods from moving what is expected.  The
    table holds one row for each hour, however long the log is.
    """
    everything = Window.partitionBy(F.lit(0))
    median = lambda value, *keys: F.median(value).over(Window.partitionBy(*keys) if keys else everything)
    clock: Column = F.explode(F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.lpad(h.cast("string"), 2, "0")))
    known = hours.select(F.substring("hour", 1, 10).alias("day"), F.substring("hour", 12, 2).alias("clock"), "views",
                         F.min("hour").over(everything).alias("first"), F.max("hour").over(everything).alias("last"))
    every = known.select("day", "first", "last").distinct().withColumn("clock", clock).withColumn("hour", F.concat_ws(" ", "day", "clock")).where("hour BETWEEN first AND last")
    filled = every.join(known.select("day", "clock", "views"), ["day", "clock"], "left").select("hour", "day", "clock", F.coalesce("views", F.lit(0)).alias("views"))
    levels = filled.withColumn("level", median("views", "day"))
    expected = levels.withColumn("expected", F.col("level") + median(F.col("views") - F.col("level"), "clock"))
    off = expected.withColumn("off", F.abs(F.col("views") - F.col("expected")))
    return off.select("hour", "views", "expected", (F.col("off") > limit * median("off")).alias("unusual"))


def traffic_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours with far more or fewer log lines than the day and the time of day explain, to notice outages and floods."""
    return unusual_hours(page_views_hourly(spark, tables_dir))
