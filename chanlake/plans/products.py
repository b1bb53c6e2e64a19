"""Product analytics over the message fact and the product lexicon.

All reports start from the mention lines of :mod:`chanlake.operators.mentions`
and aggregate them by product, channel, day or week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanlake.functions.calendar import week_start
from chanlake.functions.prices import line_price, line_status
from chanlake.operators.mentions import mention_lines
from chanlake.operators.sequences import longest_runs, value_changes
from chanlake.plans.warehouse import Model, model
from chanlake.sources.tables import read_table


def _mentions(spark: SparkSession, data_dir: str, m: Model | None = None) -> DataFrame:
    m = m or model(spark, data_dir)
    return mention_lines(m.fact_named, read_table(spark, data_dir, "product_lexicon"))


def _priced(spark: SparkSession, data_dir: str, product: str | None = None) -> DataFrame:
    x = _mentions(spark, data_dir).withColumn("price", line_price(F.col("line")))
    x = x.where(F.col("price").isNotNull())
    return x.where(F.col("product") == product) if product is not None else x


def _price_stats():
    return [F.count(F.lit(1)).alias("n_prices"),
            F.min("price").cast("decimal(18,2)").alias("min_price"),
            F.avg(F.col("price").cast("double")).alias("avg_price"),
            F.max("price").cast("decimal(18,2)").alias("max_price")]


def product_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lexicon products each message line mentions."""
    return _mentions(spark, data_dir).select("channel_name", "message_id", "line_no", "product")


def _ranked(counts: DataFrame, part: list[str], k: int) -> DataFrame:
    w = Window.partitionBy(*part).orderBy(F.desc("n_messages"), F.col("product"))
    r = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return r.where(F.col("rank") <= k)


def top_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products mentioned in the most messages, ties by product name."""
    m = _mentions(spark, data_dir)
    counts = m.groupBy("product").agg(F.count_distinct("message_id").alias("n_messages"))
    top = counts.orderBy(F.desc("n_messages"), F.col("product")).limit(k)
    return _ranked(top, [], k).select("rank", "product", "n_messages")


def top_products_by_channel(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned products within each channel.

    The ranking window sees one row per (channel, product), at most the lexicon
    size per channel.
    """
    m = _mentions(spark, data_dir)
    counts = m.groupBy("channel_name", "product").agg(F.count_distinct("message_id").alias("n_messages"))
    return _ranked(counts, ["channel_name"], k).select("channel_name", "rank", "product", "n_messages")


def price_by_channel(spark: SparkSession, data_dir: str, product: str | None = None) -> DataFrame:
    """How each product's advertised price varies across channels."""
    return _priced(spark, data_dir, product).groupBy("product", "channel_name").agg(*_price_stats())


def weekly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly advertised price statistics per product across all channels."""
    p = _priced(spark, data_dir).withColumn("week_start", week_start(F.col("message_date")))
    return p.groupBy("product", "week_start").agg(*_price_stats())


def approx_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of each product's price; the rank error is below 1/accuracy."""
    p = _priced(spark, data_dir)
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    agg = p.groupBy("product").agg(F.count(F.lit(1)).alias("n_prices"), q.alias("q"))
    return agg.select("product", "n_prices",
                      *[F.col("q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(["p25", "p50", "p75"])])


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each time a channel's price for a product differs from its previous priced line."""
    p = _priced(spark, data_dir)
    ch = value_changes(p, ["product", "channel_name"], ["message_date", "message_id", "line_no"], "price",
                       "message_date")
    return ch.select("product", "channel_name", "message_id", "line_no", "message_date",
                     F.col("old_value").cast("decimal(18,2)").alias("old_price"),
                     F.col("price").cast("decimal(18,2)").alias("new_price"))


def _with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mentions(spark, data_dir).withColumn("status", line_status(F.col("line")))


def availability_by_channel(spark: SparkSession, data_dir: str, product: str | None = None) -> DataFrame:
    """Stock status counts per product and channel, with the latest status seen."""
    s = _with_status(spark, data_dir)
    if product is not None:
        s = s.where(F.col("product") == product)
    has = F.col("status").isNotNull()
    latest_key = F.when(has, F.struct("message_date", "message_id", "line_no"))
    return s.groupBy("product", "channel_name").agg(
        F.count_if(F.col("status") == "in_stock").alias("n_in_stock"),
        F.count_if(F.col("status") == "out_of_stock").alias("n_out_of_stock"),
        F.max_by(F.col("status"), latest_key).alias("latest_status"),
    )


def availability_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flip of a channel's stock status for a product between consecutive status lines."""
    s = _with_status(spark, data_dir).where(F.col("status").isNotNull())
    ch = value_changes(s, ["product", "channel_name"], ["message_date", "message_id", "line_no"], "status",
                       "message_date")
    return ch.select("product", "channel_name", "message_id", "line_no", "message_date",
                     F.col("old_value").alias("old_status"), F.col("status").alias("new_status"))


def stock_out_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and channel: the longest run of consecutive out-of-stock status lines.

    Status lines are ordered by message date, message id and line; a supply
    gap is a stretch where every status the channel posts for the product is
    out of stock.  Also gives the number of status lines and of out-of-stock ones.
    """
    s = _with_status(spark, data_dir).where(F.col("status").isNotNull())
    s = s.withColumn("out", F.col("status") == "out_of_stock")
    runs = longest_runs(s, ["product", "channel_name"], ["message_date", "message_id", "line_no"], "out",
                        "message_date")
    n = s.groupBy("product", "channel_name").agg(F.count(F.lit(1)).alias("n_status_lines"))
    return n.join(runs, ["product", "channel_name"], "inner").select(
        "product", "channel_name", "n_status_lines", F.col("n_flagged").alias("n_out_of_stock"),
        F.col("longest_run").alias("longest_out_of_stock_run"))


def product_price_dispersion_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and day: the spread of advertised prices across channels.

    Each channel counts once per product and day, at its lowest price that
    day; ``min_price`` and ``max_price`` are the lowest and highest of those
    channel prices, so a spread is between channels, never within one.
    ``cheapest_channel`` holds the lowest price (ties by channel name),
    ``runner_up_price`` is the lowest price of any other channel, and
    ``undercut`` is TRUE when the cheapest channel is strictly below every
    other channel (NULL when only one channel priced the product that day).
    The ranking window sees one row per channel, never the priced lines.
    """
    p = _priced(spark, data_dir).select("product", "channel_name", F.to_date("message_date").alias("day"),
                                        "price")
    per_channel = p.groupBy("product", "day", "channel_name").agg(
        F.min("price").alias("price"), F.count(F.lit(1)).alias("n_lines"))
    w = Window.partitionBy("product", "day").orderBy("price", "channel_name")
    ranked = per_channel.withColumn("_r", F.row_number().over(w))
    out = ranked.groupBy("product", "day").agg(
        F.count(F.lit(1)).alias("n_channels"),
        F.sum("n_lines").alias("n_prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.max(F.when(F.col("_r") == 1, F.col("channel_name"))).alias("cheapest_channel"),
        F.max(F.when(F.col("_r") == 2, F.col("price"))).alias("runner_up_price"))
    return out.select(
        "product", "day", "n_channels", F.col("n_prices").cast("bigint").alias("n_prices"),
        F.col("min_price").cast("decimal(18,2)").alias("min_price"),
        F.col("max_price").cast("decimal(18,2)").alias("max_price"),
        (F.col("max_price") - F.col("min_price")).cast("decimal(18,2)").alias("price_spread"),
        "cheapest_channel", F.col("runner_up_price").cast("decimal(18,2)").alias("runner_up_price"),
        (F.col("min_price") < F.col("runner_up_price")).alias("undercut"))


def product_channel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: channels and messages mentioning it, and the dates they span."""
    m = _mentions(spark, data_dir)
    return m.groupBy("product").agg(
        F.count_distinct("channel_name").alias("n_channels"),
        F.count_distinct("message_id").alias("n_messages"),
        F.min("message_date").alias("first_seen"),
        F.max("message_date").alias("last_seen"),
    )


def product_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each channel first advertised each product."""
    m = _mentions(spark, data_dir)
    first = F.min(F.struct("message_date", "message_id"))
    agg = m.groupBy("product", "channel_name").agg(first.alias("f"))
    return agg.select("product", "channel_name", F.col("f.message_date").alias("first_date"),
                      F.col("f.message_id").alias("first_message_id"))


def channel_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and week: the products it advertised for the first time.

    A product is new in the Monday-starting week of the channel's first
    message mentioning it.  ``new_products`` is sorted by name; it holds each
    product at most once per channel, so it never outgrows the lexicon.
    ``n_products_to_date`` is the channel's assortment size at the week's end.
    """
    first = product_first_seen(spark, data_dir).withColumn("week_start", week_start(F.col("first_date")))
    weekly = first.groupBy("channel_name", "week_start").agg(
        F.count(F.lit(1)).alias("n_new_products"),
        F.array_sort(F.collect_list("product")).alias("new_products"))
    w = (Window.partitionBy("channel_name").orderBy("week_start")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return weekly.select("channel_name", "week_start", "n_new_products", "new_products",
                         F.sum("n_new_products").over(w).cast("bigint").alias("n_products_to_date"))


def _calendar_days(m: Model) -> DataFrame:
    return m.dim_dates.select("full_date")


def product_daily_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per product per calendar day, zero-filled over the whole calendar.

    Each product's days are generated from the calendar bounds, which enter
    the plan as scalar subqueries, so the grid is built without a join.
    """
    m = model(spark, data_dir)
    men = _mentions(spark, data_dir, m)
    counts = (men.select("product", "message_id", F.to_date("message_date").alias("full_date"))
              .groupBy("product", "full_date").agg(F.count_distinct("message_id").alias("n_messages")))
    lo = m.staging.select(F.to_date(F.min("message_date"))).scalar()
    hi = m.staging.select(F.to_date(F.max("message_date"))).scalar()
    products = men.select("product").distinct()
    grid = products.select("product", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    out = grid.join(counts, ["product", "full_date"], "left")
    return out.select("product", "full_date", F.coalesce("n_messages", F.lit(0)).cast("bigint").alias("n_messages"))


def approx_daily_distinct_products(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Fact messages per calendar day and the approximate number of distinct products mentioned.

    The distinct count is a HyperLogLog++ sketch with relative error ``rsd``,
    merged across tasks without shuffling the products themselves.
    """
    m = model(spark, data_dir)
    men = _mentions(spark, data_dir, m)
    prods = (men.select(F.to_date("message_date").alias("day"), "product")
             .groupBy("day").agg(F.approx_count_distinct("product", rsd).alias("n_products")))
    msgs = m.fact_named.groupBy(F.to_date("message_date").alias("day")).agg(F.count(F.lit(1)).alias("n_messages"))
    days = m.dim_dates.select(F.col("full_date").alias("day"))
    out = days.join(msgs, "day", "left").join(prods, "day", "left")
    return out.select("day", F.coalesce("n_messages", F.lit(0)).cast("bigint").alias("n_messages"),
                      F.coalesce("n_products", F.lit(0)).cast("bigint").alias("n_products"))


def where_to_buy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current price list: per product the channels that still offer it, cheapest first.

    A channel's current price is that of its latest priced line.  Channels
    whose latest stock status is out of stock are left out; those that never
    gave a status stay.  Equal prices share a rank.
    """
    s = _with_status(spark, data_dir).withColumn("price", line_price(F.col("line")).cast("decimal(18,2)"))
    at = F.struct("message_date", "message_id", "line_no")
    offers = s.groupBy("product", "channel_name").agg(
        F.max_by(F.struct("price", "message_date"), F.when(F.col("price").isNotNull(), at)).alias("current"),
        F.max_by("status", F.when(F.col("status").isNotNull(), at)).alias("latest_status"))
    offers = offers.where(F.col("current").isNotNull() & ~F.col("latest_status").eqNullSafe("out_of_stock"))
    rank = F.rank().over(Window.partitionBy("product").orderBy("current.price")).cast("int")
    return offers.select("product", "channel_name", rank.alias("rank"), F.col("current.price").alias("price"),
                         F.col("current.message_date").alias("price_date"), "latest_status")


def medicine_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly price index over all products and channels: 100 in the first week, then chained.

    Each step is the geometric mean of the price changes of those
    (product, channel) series that have a price in both weeks, so a changed
    assortment does not move the index.  Weeks without such a series keep it.
    """
    week = F.col("week_start")
    p = _priced(spark, data_dir).where(F.col("price") > 0).withColumn("week_start", week_start(F.col("message_date")))
    series = p.groupBy("product", "channel_name", "week_start").agg(F.avg(F.col("price").cast("double")).alias("price"))
    before = Window.partitionBy("product", "channel_name").orderBy("week_start")
    change = F.when(F.lag("week_start").over(before) == F.date_sub(week, 7),
                    F.ln("price") - F.ln(F.lag("price").over(before)))
    weeks = series.withColumn("change", change).groupBy("week_start").agg(
        F.count("change").alias("n"), F.coalesce(F.avg("change"), F.lit(0.0)).alias("step"))
    # from here on there is one row per calendar week
    by_week = Window.orderBy("week_start")
    until = F.coalesce(F.date_sub(F.lead("week_start").over(by_week), 7), week)
    filled = weeks.withColumn("until", until).select(
        "n", "step", week.alias("priced_week"),
        F.explode(F.sequence(week, F.col("until"), F.expr("INTERVAL 7 DAY"))).alias("week_start"))
    priced = week == F.col("priced_week")
    total = F.sum(F.when(priced, F.col("step")).otherwise(0.0)).over(by_week)
    return filled.select("week_start", F.when(priced, F.col("n")).otherwise(0).cast("bigint").alias("n_series"),
                         (100 * F.exp(total)).alias("price_index"))
