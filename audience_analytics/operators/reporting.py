"""Dashboard measures and views over the marts.

Measures take the place of a BI tool's formulas: each is an aggregation over a mart,
grouped by the columns a dashboard would filter on. Two of them are defined the way the
dashboards define them even though the result is not a population statistic: unique
viewers summed over titles and days count one person many times, and the completion rate
is a plain mean of rounded daily means.

All inputs here are marts, which are already aggregated; the only operations over the
whole of a mart are grouped aggregations, a global top-k (per-partition top-k, then a
merge of k rows per partition) and a share over a handful of category totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audience_analytics.functions.columns import month_of, round_half_up

def content_measures(content_kpis: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Total views, summed daily unique viewers, watch hours and unweighted completion rate."""
    by = ["category"] if by is None else by
    return content_kpis.groupBy(*by).agg(
        F.sum("views").alias("total_views"),
        F.sum("unique_viewers").alias("unique_viewers"),
        (F.sum("watch_minutes") / F.lit(60.0)).alias("watch_hours"),
        F.avg("completion_rate").alias("completion_rate"),
    )


def customer_measures(customer_profile: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Customers and active customers (at least one accepted view, whatever the status)."""
    by = ["region"] if by is None else by
    return customer_profile.groupBy(*by).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("view_events") > 0).alias("active_customers"),
    )


def search_measures(search_trends: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Searches, clicks and click-through rate as a ratio of sums (blank on a zero denominator)."""
    by = ["event_date"] if by is None else by
    clicks = F.sum("clicks")
    return search_trends.groupBy(*by).agg(
        F.sum("searches").alias("searches"),
        clicks.alias("search_clicks"),
        F.try_divide(clicks.cast("double"), F.sum("searches")).alias("search_ctr"),
    )


def segments(customer_profile: DataFrame, by: list[str]) -> DataFrame:
    """Customers, active customers and summed rounded watch minutes per segment."""
    return customer_profile.groupBy(*by).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("view_events") > 0).alias("active_customers"),
        F.sum("watch_minutes").alias("watch_minutes"),
    )


def category_watch_share(content_kpis: DataFrame) -> DataFrame:
    """Each category's watch minutes and share of the total (shares sum to 1)."""
    per_category = content_kpis.groupBy("category").agg(F.sum("watch_minutes").alias("watch_minutes"))
    total = content_kpis.agg(F.sum("watch_minutes")).scalar()
    return per_category.select("category", "watch_minutes", F.try_divide(F.col("watch_minutes"), total).alias("share"))


def ranked_top(df: DataFrame, k: int, order: list[Column], columns: list[str]) -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based ``rank``.

    ``orderBy().limit()`` runs as a top-k per partition and one merge of those, so only
    ``k`` rows per partition ever move; the rank window then sees ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *columns)


def top_titles_by_minutes(content_kpis: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` titles with the most watch minutes over all days; ties by ``content_id``."""
    totals = content_kpis.groupBy("content_id").agg(
        F.first("title").alias("title"),
        F.first("category").alias("category"),
        F.sum("watch_minutes").alias("watch_minutes"),
    )
    order = [F.col("watch_minutes").desc(), F.col("content_id").asc()]
    return ranked_top(totals, k, order, ["content_id", "title", "category", "watch_minutes"])


def top_queries(search_trends: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` normalised queries with the most searches; ties by query in code-point order."""
    totals = search_trends.groupBy("query").agg(
        F.sum("searches").alias("searches"),
        F.coalesce(F.sum("clicks"), F.lit(0)).alias("clicks"),
    )
    order = [F.col("searches").desc(), F.col("query").asc()]
    return ranked_top(totals, k, order, ["query", "searches", "clicks"])


def daily_watch_hours(content_kpis: DataFrame) -> DataFrame:
    return content_kpis.groupBy("event_date").agg(
        (F.sum("watch_minutes") / F.lit(60.0)).alias("watch_hours"),
        F.sum("views").alias("views"),
    )


def title_completion_scatter(content_kpis: DataFrame) -> DataFrame:
    """Per title: total views against the plain mean of its daily completion rates."""
    return content_kpis.groupBy("content_id").agg(
        F.first("title").alias("title"),
        F.first("category").alias("category"),
        F.sum("views").alias("views"),
        F.avg("completion_rate").alias("completion_rate"),
    )


def zero_result_queries(search_trends: DataFrame) -> DataFrame:
    """Per normalised query: searches, searches with no known result, and their share."""
    no_result = F.sum(F.when(F.col("result_category").isNull(), F.col("searches")).otherwise(F.lit(0)))
    return (
        search_trends.groupBy("query")
        .agg(F.sum("searches").alias("searches"), no_result.alias("no_result_searches"))
        .withColumn("share", F.try_divide(F.col("no_result_searches").cast("double"), F.col("searches")))
    )


def month_over_month(monthly: DataFrame, key: str) -> DataFrame:
    """Month-over-month change per key over a calendar spine, absent months counted as 0.

    ``monthly`` holds (month, key, value) with at most one row per (month, key). The spine
    runs over every calendar month from the earliest to the latest month present, found
    by one scalar subquery in the same plan (no rows, no spine). Each key's months are
    gathered into a map, bounded by the spine's length; the spine is generated per key and
    the previous month's value is a lookup in the same map, so no window and no join with
    a calendar table are needed.
    """
    bounds = monthly.agg(F.struct(F.min("month").alias("first"), F.max("month").alias("last"))).scalar()
    start = F.to_date(F.concat(bounds["first"], F.lit("-01")))
    end = F.to_date(F.concat(bounds["last"], F.lit("-01")))
    per_key = monthly.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("month", "value"))).alias("values"))
    spine = per_key.select(key, "values", F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    value = F.coalesce(F.element_at("values", month_of("month_start")), F.lit(0.0))
    previous_month = F.add_months("month_start", -1)
    previous = F.when(
        F.col("month_start") > start, F.coalesce(F.element_at("values", month_of(previous_month)), F.lit(0.0))
    )
    return (
        spine.select(
            month_of("month_start").alias("month"),
            key,
            value.cast("double").alias("value"),
            previous.cast("double").alias("previous"),
        )
        .withColumn("change", F.col("value") - F.col("previous"))
        .withColumn(
            "pct",
            F.when(F.col("previous") != F.lit(0.0), F.col("change") / F.col("previous")),
        )
    )


def monthly_values(df: DataFrame, month: Column, key: str, value: Column) -> DataFrame:
    return df.groupBy(month.alias("month"), F.col(key)).agg(value.alias("value"))


def monthly_query_shift(monthly_search_trends: DataFrame) -> DataFrame:
    """Month-over-month change of searches per normalised query."""
    values = monthly_values(monthly_search_trends, F.col("month"), "query", F.sum("searches").cast("double"))
    return month_over_month(values, "query")


def title_momentum(content_kpis: DataFrame) -> DataFrame:
    """Month-over-month change of watch minutes per title (month of the delivery day)."""
    values = monthly_values(content_kpis, month_of("event_date"), "content_id", F.sum("watch_minutes"))
    return month_over_month(values, "content_id")


def category_momentum(content_kpis: DataFrame) -> DataFrame:
    """Month-over-month change of watch minutes per category (month of the delivery day)."""
    values = monthly_values(content_kpis, month_of("event_date"), "category", F.sum("watch_minutes"))
    return month_over_month(values, "category")


def device_engagement(watch_accepted: DataFrame) -> DataFrame:
    """Per delivery day and device: views, distinct viewers, minutes and mean completion.

    A NULL device is its own group. Rounding as in the content KPIs.
    """
    return watch_accepted.groupBy("event_date", "device").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("customer_id").alias("viewers"),
        round_half_up(F.sum("watched_minutes"), 2).alias("watch_minutes"),
        round_half_up(F.avg("completion_ratio"), 4).alias("completion_rate"),
    )


def daily_new_viewers(watch_accepted: DataFrame) -> DataFrame:
    """Per delivery day: customers whose first accepted view was delivered that day.

    ``total_viewers`` is the running count of customers seen so far. The first day per
    customer is a grouped minimum; the running total is a window over one row per day.
    """
    first_days = watch_accepted.groupBy("customer_id").agg(F.min("event_date").alias("event_date"))
    per_day = first_days.groupBy("event_date").agg(F.count(F.lit(1)).alias("new_viewers"))
    running = Window.orderBy("event_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select("event_date", "new_viewers", F.sum("new_viewers").over(running).alias("total_viewers"))
