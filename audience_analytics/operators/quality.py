"""Data-quality operators: stage counts, gate checks, triage and audits.

Everything here is a small aggregation over the cleansed frames or the marts. Counts
that a check compares are computed independently of each other (duplicates come from the
raw rows, not from ``raw - deduplicated``), so a check can actually fail.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_analytics import schemas
from audience_analytics.functions.columns import month_of, normalize_query, utc_date
from audience_analytics.operators.dedup import duplicate_counts

STAGE_COLUMNS = ["event_date", "dataset", "raw", "deduplicated", "duplicates", "accepted", "quarantined"]
GATE_CHECKS = [
    "watch_reconciles",
    "search_reconciles",
    "watch_classification_reconciles",
    "search_classification_reconciles",
    "customer_snapshot_nonempty",
    "content_mart_nonempty",
    "search_mart_nonempty",
    "monthly_search_mart_nonempty",
]
MART_CHECKS = {
    "customer_snapshot_nonempty": "customer_profile",
    "content_mart_nonempty": "content_kpis",
    "search_mart_nonempty": "search_trends",
    "monthly_search_mart_nonempty": "monthly_search_trends",
}
REFERENCE_REASONS = {
    "unknown_customer": "customer_id",
    "unknown_content": "content_id",
    "clicked_result_not_found": "result_content_id",
}


def _outcome_counts(classified: DataFrame) -> DataFrame:
    return classified.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("deduplicated"),
        F.count_if(F.col("rejection_reason").isNull()).alias("accepted"),
        F.count_if(F.col("rejection_reason").isNotNull()).alias("quarantined"),
    )


def log_stage_counts(dataset: str, raw_log: DataFrame, id_col: str, classified: DataFrame) -> DataFrame:
    """Stage counts of one log: one row per delivery day with raw rows."""
    raw = duplicate_counts(raw_log, id_col)
    counts = raw.join(_outcome_counts(classified), "event_date", "left")
    return counts.select(
        "event_date",
        F.lit(dataset).alias("dataset"),
        F.col("raw").cast("bigint"),
        F.coalesce("deduplicated", F.lit(0)).cast("bigint").alias("deduplicated"),
        F.col("duplicates").cast("bigint"),
        F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"),
        F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined"),
    )


def stage_counts(
    watch_log: DataFrame, watch_classified: DataFrame, search_log: DataFrame, search_classified: DataFrame
) -> DataFrame:
    """Per delivery day and log: raw, deduplicated, duplicates, accepted, quarantined."""
    return log_stage_counts("watch", watch_log, "event_id", watch_classified).unionByName(
        log_stage_counts("search", search_log, "search_id", search_classified)
    )


def reconciliation_flags(stages: DataFrame) -> DataFrame:
    """Per stage row: whether raw = deduplicated + duplicates and deduplicated = accepted + quarantined."""
    return stages.select(
        "event_date",
        "dataset",
        (F.col("raw") == F.col("deduplicated") + F.col("duplicates")).alias("reconciles"),
        (F.col("deduplicated") == F.col("accepted") + F.col("quarantined")).alias("classification_reconciles"),
    )


def reconciliation_checks(stages: DataFrame) -> DataFrame:
    """(check, passed) for the four reconciliation checks over all days."""
    flags = reconciliation_flags(stages)
    per_log = flags.groupBy("dataset").agg(
        F.bool_and("reconciles").alias("reconciles"),
        F.bool_and("classification_reconciles").alias("classification_reconciles"),
    )
    rows = per_log.select(
        F.explode(
            F.array(
                F.struct(F.concat(F.col("dataset"), F.lit("_reconciles")).alias("check"), F.col("reconciles").alias("passed")),
                F.struct(
                    F.concat(F.col("dataset"), F.lit("_classification_reconciles")).alias("check"),
                    F.col("classification_reconciles").alias("passed"),
                ),
            )
        ).alias("c")
    ).select("c.check", "c.passed")
    # A log with no loaded day has nothing to contradict its checks.
    expected = [c for c in GATE_CHECKS if c not in MART_CHECKS]
    spark = stages.sparkSession
    defaults = spark.createDataFrame([(c,) for c in expected], "check string")
    return defaults.join(rows, "check", "left").select("check", F.coalesce("passed", F.lit(True)).alias("passed"))


def mart_row_counts(marts: dict[str, DataFrame]) -> DataFrame:
    """(mart, rows) for each mart, in one job."""
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("mart"), "rows") for name, df in marts.items()]
    return reduce(DataFrame.unionByName, counts)


def mart_checks(mart_rows: DataFrame) -> DataFrame:
    """(check, passed) for the four "mart is not empty" checks."""
    names = mart_rows.sparkSession.createDataFrame(list(MART_CHECKS.items()), "check string, mart string")
    return names.join(mart_rows, "mart", "left").select("check", (F.coalesce("rows", F.lit(0)) > 0).alias("passed"))


def quality_checks(stages: DataFrame, mart_rows: DataFrame) -> DataFrame:
    """The eight gate checks, one row each."""
    return reconciliation_checks(stages).unionByName(mart_checks(mart_rows))


def quarantine_triage(watch_quarantine: DataFrame, search_quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per (log, delivery day, reason)."""

    def per_reason(df: DataFrame, dataset: str) -> DataFrame:
        return df.groupBy("event_date", "rejection_reason").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(dataset).alias("dataset"), "event_date", "rejection_reason", "rows"
        )

    return per_reason(watch_quarantine, "watch").unionByName(per_reason(search_quarantine, "search"))


def _missing_fields(required: list[str]) -> Column:
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    return F.filter(names, lambda name: name.isNotNull())


def required_field_quarantine(watch_quarantine: DataFrame, search_quarantine: DataFrame) -> DataFrame:
    """Events quarantined for missing required fields, naming the fields in schema order."""
    reason = F.col("rejection_reason") == F.lit("missing_required_field")
    watch = watch_quarantine.where(reason).select(
        F.lit("watch").alias("dataset"),
        "event_date",
        F.col("event_id").alias("id"),
        _missing_fields(schemas.WATCH_REQUIRED).alias("missing"),
    )
    search = search_quarantine.where(reason).select(
        F.lit("search").alias("dataset"),
        "event_date",
        F.col("search_id").alias("id"),
        _missing_fields(schemas.SEARCH_REQUIRED).alias("missing"),
    )
    return watch.unionByName(search)


def redelivered_event_ids(watch_log: DataFrame, search_log: DataFrame) -> DataFrame:
    """IDs delivered on two or more days, which daily deduplication keeps once per day.

    Grouping first by (ID, day) collapses the copies of a day on the map side, so even an
    ID with a huge number of deliveries reaches the second aggregation as one row per day.
    """

    def per_log(df: DataFrame, id_col: str, dataset: str) -> DataFrame:
        days = df.where(F.col(id_col).isNotNull()).select(id_col, "event_date").distinct()
        return (
            days.groupBy(id_col)
            .agg(
                F.count(F.lit(1)).alias("days"),
                F.min("event_date").alias("first_day"),
                F.max("event_date").alias("last_day"),
            )
            .where(F.col("days") >= 2)
            .select(F.lit(dataset).alias("dataset"), F.col(id_col).alias("id"), "days", "first_day", "last_day")
        )

    return per_log(watch_log, "event_id", "watch").unionByName(per_log(search_log, "search_id", "search"))


def unknown_reference_keys(watch_quarantine: DataFrame, search_quarantine: DataFrame) -> DataFrame:
    """Unknown customer, title and result keys behind reference rejections, with their frequency."""

    def per_log(df: DataFrame, dataset: str, reasons: list[str]) -> DataFrame:
        key = F.col("rejection_reason")
        key_value = reduce(
            lambda acc, r: acc.when(key == F.lit(r), F.col(REFERENCE_REASONS[r])),
            reasons[1:],
            F.when(key == F.lit(reasons[0]), F.col(REFERENCE_REASONS[reasons[0]])),
        )
        return (
            df.where(key.isin(reasons))
            .groupBy("rejection_reason", key_value.alias("key"))
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.min("event_date").alias("first_day"),
                F.max("event_date").alias("last_day"),
            )
            .select(F.lit(dataset).alias("dataset"), "rejection_reason", "key", "rows", "first_day", "last_day")
        )

    return per_log(watch_quarantine, "watch", ["unknown_customer", "unknown_content"]).unionByName(
        per_log(search_quarantine, "search", ["unknown_customer", "clicked_result_not_found"])
    )


def late_arrival_profile(watch_accepted: DataFrame, search_accepted: DataFrame) -> DataFrame:
    """Accepted rows by delivery day and lag (delivery day minus the event's UTC day)."""

    def per_log(df: DataFrame, ts: str, dataset: str) -> DataFrame:
        day = utc_date(ts)
        return (
            df.groupBy("event_date", F.date_diff(F.col("event_date"), day).alias("lag_days"))
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(month_of(day) != month_of("event_date")).alias("other_month"),
            )
            .select(F.lit(dataset).alias("dataset"), "event_date", "lag_days", "rows", "other_month")
        )

    return per_log(watch_accepted, "event_ts", "watch").unionByName(per_log(search_accepted, "search_ts", "search"))


def query_spelling_variants(search_accepted: DataFrame) -> DataFrame:
    """Raw query spellings under each normalised query, with accepted searches per spelling."""
    return search_accepted.groupBy(normalize_query("query").alias("query"), F.col("query").alias("raw_query")).agg(
        F.count(F.lit(1)).alias("searches")
    )


def reconciliation_totals(
    content_kpis: DataFrame,
    customer_profile: DataFrame,
    search_trends: DataFrame,
    monthly_search_trends: DataFrame,
    watch_accepted: DataFrame,
    search_accepted: DataFrame,
) -> DataFrame:
    """(invariant, left_total, right_total, holds) for the cross-mart invariants.

    The totals of each frame come from one aggregate, attached as a scalar subquery to a
    one-row relation, so the result is one lazy plan and no join between the totals.
    """

    def totals(df: DataFrame, **exprs: Column) -> dict[str, Column]:
        """Several totals of one frame from a single scalar subquery returning a struct."""
        fields = [F.coalesce(e, F.lit(0)).cast("bigint").alias(n) for n, e in exprs.items()]
        row = df.agg(F.struct(*fields)).scalar()
        return {n: row[n] for n in exprs}

    watch = totals(watch_accepted, rows=F.count(F.lit(1)))
    search = totals(search_accepted, rows=F.count(F.lit(1)))
    kpis = totals(content_kpis, views=F.sum("views"))
    profile = totals(customer_profile, views=F.sum("view_events"), searches=F.sum("searches"))
    daily = totals(search_trends, searches=F.sum("searches"), clicks=F.sum("clicks"))
    monthly = totals(monthly_search_trends, searches=F.sum("searches"), clicks=F.sum("clicks"))
    pairs = [
        ("kpi_views", kpis["views"], watch["rows"]),
        ("profile_views", profile["views"], watch["rows"]),
        ("daily_vs_monthly_searches", daily["searches"], monthly["searches"]),
        ("trend_searches", daily["searches"], search["rows"]),
        ("profile_searches", profile["searches"], search["rows"]),
        ("daily_vs_monthly_clicks", daily["clicks"], monthly["clicks"]),
    ]
    one = watch_accepted.sparkSession.range(1)
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("invariant"), left.alias("left_total"), right.alias("right_total"))
            for name, left, right in pairs
        ]
    )
    return one.select(F.inline(rows)).withColumn("holds", F.col("left_total") == F.col("right_total"))


QUALITY_REPORT_SCHEMA = (
    "event_date date, profile string, generated_at timestamp, status string, "
    "watch struct<raw:bigint,deduplicated:bigint,accepted:bigint,quarantined:bigint>, "
    "search struct<raw:bigint,deduplicated:bigint,accepted:bigint,quarantined:bigint>, "
    "gold struct<customer_profile:bigint,content_kpis:bigint,search_trends:bigint,monthly_search_trends:bigint>, "
    "assertions map<string,boolean>"
)
_REPORT_COUNTS = ["raw", "deduplicated", "accepted", "quarantined"]


def _log_struct(dataset: str) -> Column:
    """That day's counts of one log (zeros when the log delivered nothing that day)."""
    mine = F.col("dataset") == F.lit(dataset)
    return F.struct(
        *[F.coalesce(F.max(F.when(mine, F.col(c))), F.lit(0)).cast("bigint").alias(c) for c in _REPORT_COUNTS]
    )


def _log_check(dataset: str, holds: Column) -> Column:
    """True unless one of the log's stage rows that day breaks the check."""
    return F.coalesce(F.bool_and(F.when(F.col("dataset") == F.lit(dataset), holds)), F.lit(True))


def quality_report(stages: DataFrame, gold_rows: dict[str, Column], profile: str) -> DataFrame:
    """One report row per delivery day of ``stages``.

    ``gold_rows`` maps each mart to a column holding its row count (a literal after a load,
    a scalar subquery for a report over a folder of tables). The assertions are the gate's
    checks evaluated on that day's stage counts together with the mart checks.
    """
    reconciles = F.col("raw") == F.col("deduplicated") + F.col("duplicates")
    classified = F.col("deduplicated") == F.col("accepted") + F.col("quarantined")
    per_day = stages.groupBy("event_date").agg(
        _log_struct("watch").alias("watch"),
        _log_struct("search").alias("search"),
        _log_check("watch", reconciles).alias("watch_reconciles"),
        _log_check("search", reconciles).alias("search_reconciles"),
        _log_check("watch", classified).alias("watch_classification_reconciles"),
        _log_check("search", classified).alias("search_classification_reconciles"),
    )
    mart_checks = {check: gold_rows[mart] > F.lit(0) for check, mart in MART_CHECKS.items()}
    checks = {c: F.col(c) for c in GATE_CHECKS if c not in MART_CHECKS} | mart_checks
    assertions = F.create_map(*[x for name in GATE_CHECKS for x in (F.lit(name), checks[name])])
    all_pass = reduce(lambda a, b: a & b, [checks[name] for name in GATE_CHECKS])
    gold = F.struct(*[gold_rows[m].cast("bigint").alias(m) for m in MART_CHECKS.values()])
    return per_day.select(
        "event_date",
        F.lit(profile).alias("profile"),
        F.current_timestamp().alias("generated_at"),
        F.when(all_pass, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
        "watch",
        "search",
        gold.alias("gold"),
        assertions.alias("assertions"),
    )
