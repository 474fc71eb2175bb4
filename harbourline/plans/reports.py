"""Market reports: indicators in true percentages, what amenities earn, and where the two listing feeds disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harbourline.functions.cleaning import clean_text, month_start, text_flag_to_bool
from harbourline.functions.measures import ratio
from harbourline.functions.steps import estimate_occupancy
from harbourline.operators.relational import best_per_group, payload_value as p
from harbourline.plans import gold, silver

COMPARED_FIELDS = ["host_id", "listing_neighbourhood", "room_type", "price", "has_availability", "availability_30"]


def monthly_market_report(typed: DataFrame) -> DataFrame:
    """Monthly indicators of the market, of each area, and of each room type within an area.

    Rates and changes are unrounded percentages; a missing or zero divisor gives
    NULL. Changes compare with the group's previous present month.
    """
    area, room_type = F.upper(clean_text(F.col("listing_neighbourhood"))), clean_text(F.col("room_type"))
    none = F.lit(None).cast("string")
    levels = [("market", none, none), ("area", area, none), ("room_type", area, room_type)]
    groups = F.explode(F.array(*[F.struct(F.lit(n).alias("level"), a.alias("area"), r.alias("room_type")) for n, a, r in levels]))
    rows = typed.select("host_id", "host_is_superhost", "price", "has_availability", "availability_30",
                        month_start(F.col("scraped_date")).alias("month"), groups.alias("group"))
    totals = gold.market_totals(rows.select("*", "group.*").drop("group"), ["level", "month", "area", "room_type"])
    totals = totals.withColumnRenamed("est_revenue_active_listings", "est_revenue")
    by_month = Window.partitionBy("level", "area", "room_type").orderBy("month")

    def change(name: str) -> F.Column:
        previous = F.lag(name).over(by_month)
        return ratio(F.col(name) - previous, previous) * 100

    return totals.select(
        "level", "month", "area", "room_type", "total_listings", "active_listings", "total_hosts", "superhost_count", "avg_price", "est_revenue",
        (ratio(F.col("active_listings"), F.col("total_listings")) * 100).alias("active_listing_rate"),
        (ratio(F.col("superhost_count"), F.col("total_hosts")) * 100).alias("superhost_rate"),
        ratio(F.col("est_revenue"), F.col("total_hosts")).alias("est_revenue_per_host"),
        change("active_listings").alias("pct_change_active"), change("est_revenue").alias("pct_change_revenue"),
    )


def amenity_revenue_premium(raw_listings: DataFrame, staged: DataFrame) -> DataFrame:
    """Mean revenue of active listings with and without each amenity, per room type.

    A listing has on a date all amenities that any of its lines names then. They
    stay one array per listing and date, and are only taken apart where the map
    side adds them up.
    """
    listed = silver.staged_listing_lines(raw_listings, extra=[F.from_json(p("amenities"), "array<string>").alias("listed")])
    named = F.array_distinct(F.transform("listed", lambda a: F.lower(F.trim(a))))
    lines = listed.filter("listing_id IS NOT NULL AND size(listed) > 0").select(
        "listing_id", "scraped_date", F.array_sort(F.filter(named, lambda a: a != "")).alias("named"))
    amenities = lines.groupBy("listing_id", "scraped_date").agg(F.array_distinct(F.flatten(F.collect_set("named"))).alias("amenities"))

    flagged = staged.withColumn("has_availability", text_flag_to_bool(F.col("has_availability")))
    earning = estimate_occupancy(flagged, "analysis").filter("is_active AND listing_id IS NOT NULL AND est_revenue IS NOT NULL")
    earning = earning.select("listing_id", "scraped_date", clean_text(F.col("room_type")).alias("room_type"), "est_revenue")
    sums = [F.count(F.lit(1)).alias("n"), F.sum("est_revenue").alias("revenue")]
    everything = earning.groupBy("room_type").agg(*sums).select(F.col("room_type").alias("of_type"), F.col("n").alias("all_n"), F.col("revenue").alias("all_revenue"))
    with_it = earning.join(amenities, ["listing_id", "scraped_date"]).select("room_type", "est_revenue", F.explode("amenities").alias("amenity"))
    premium = with_it.groupBy("room_type", "amenity").agg(*sums).join(everything, F.col("room_type").eqNullSafe(F.col("of_type")))
    rows_without = F.col("all_n") - F.col("n")
    means = premium.select(
        "room_type", "amenity", F.col("n").alias("rows_with"), rows_without.alias("rows_without"),
        ratio(F.col("revenue"), F.col("n")).alias("avg_revenue_with"),
        ratio(F.col("all_revenue") - F.col("revenue"), rows_without).alias("avg_revenue_without"),
    )
    gain = ratio(F.col("avg_revenue_with") - F.col("avg_revenue_without"), F.col("avg_revenue_without"))
    return means.withColumn("premium_pct", gain * 100)


def _last_of_month(raw_listings: DataFrame, header: str) -> DataFrame:
    """The latest row of each listing and month among the lines whose file has the header."""
    has_header = F.map_contains_key("payload", header) | F.map_contains_key("payload", silver.BYTE_ORDER_MARK + header)
    lines = silver.staged_listing_lines(raw_listings.filter(has_header), read=silver.any_spelling).filter("listing_id IS NOT NULL")
    others = [(c, "asc") for c in silver.STAGED_COLUMNS if c in lines.columns and c not in ("listing_id", "scraped_date")]
    order = [("scraped_date", "desc"), ("ingested_at", "desc"), *others]
    return best_per_group(lines.withColumn("month", month_start(F.col("scraped_date"))), ["listing_id", "month"], order)


def listing_feed_differences(raw_listings: DataFrame) -> DataFrame:
    """Per month and field, how many listings the upper-case extract and the lower-case export give different values.

    Text compares without case and outer spaces; NULL equals only NULL.
    """
    def values(header: str, side: str) -> DataFrame:
        rows = _last_of_month(raw_listings, header)
        kinds = dict(rows.dtypes)
        plain = [F.lower(F.trim(c)) if kinds[c] == "string" else F.col(c) for c in COMPARED_FIELDS]
        return rows.select("listing_id", "month", F.struct(*[v.alias(c) for c, v in zip(COMPARED_FIELDS, plain)]).alias(side))

    both = values("LISTING_ID", "extract").join(values("id", "export"), ["listing_id", "month"], "full")
    extract, export = F.col("extract"), F.col("export")
    in_both = extract.isNotNull() & export.isNotNull()
    counts = both.groupBy("month").agg(
        F.count_if(in_both).alias("in_both"), F.count_if(export.isNull()).alias("extract_only"), F.count_if(extract.isNull()).alias("export_only"),
        F.array(*[F.struct(F.lit(c).alias("field"), F.count_if(in_both & ~extract[c].eqNullSafe(export[c])).alias("differing"))
                  for c in COMPARED_FIELDS]).alias("fields"),
    )
    return counts.select("month", F.explode("fields").alias("f"), "in_both", "extract_only", "export_only").select(
        "month", "f.field", "in_both", "extract_only", "export_only", "f.differing")
