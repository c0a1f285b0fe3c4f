"""Daily data quality alerts for incoming sales."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from balcao.functions.expressions import named, explode_rows, quoted, with_columns
from balcao.quality.checks import UNLISTED_PERCENT
from balcao.session import run_concurrently
from balcao.sources.exports import SALES_FEED
from balcao.storage.spec import TableSpec
from balcao.streaming.job import CatalogJob
from balcao.tables import silver
from balcao.tables.glossary import COUNT, FLAG, TEXT, columns

REJECTED_PERCENT = 5

ALERT_RULES = {
    "rejected_alert": f"100 * rejected_count >= {REJECTED_PERCENT} * record_count",
    "unlisted_alert": f"100 * unlisted_count >= {UNLISTED_PERCENT} * greatest(record_count - rejected_count, 1)",
}
_COUNT_COLUMNS = {
    "record_count": (COUNT, "Records that arrived on the day, resends included."),
    "rejected_count": (COUNT, "Records that break a fail rule."),
    "unlisted_count": (COUNT, "Usable records of a product that is not listed."),
}

DAILY_QUALITY = TableSpec(
    "live_feed_quality",
    "Counts of invalid and unlisted sales records per arrival date.",
    columns(
        "received_date",
        **_COUNT_COLUMNS,
        rejected_alert=(
            FLAG,
            f"Whether at least {REJECTED_PERCENT}% of the day's records are rejected.",
        ),
        unlisted_alert=(
            FLAG,
            f"Whether at least {UNLISTED_PERCENT}% of the day's usable records are unlisted.",
        ),
    ),
    key=("received_date",),
)
ALERTS = TableSpec(
    "live_feed_alerts",
    "One row per day and rule that is in alert.",
    columns(
        "received_date",
        rule_name=(TEXT, "The alert: rejected_alert or unlisted_alert."),
        **_COUNT_COLUMNS,
    ),
    key=("received_date", "rule_name"),
)


class QualityAlerts(CatalogJob):
    """Updates daily counts on each micro-batch. An alert clears if the day's rate falls back below its threshold."""

    name = "quality_alerts"
    sources = (SALES_FEED,)

    def writer(self, sales_df: DataFrame) -> DataStreamWriter:
        is_valid = f"({silver.SALES.fail_rules.all_met}) IS TRUE"
        count_exprs = named(
            record_count="count(*)",
            rejected_count=f"count_if(NOT {is_valid})",
            unlisted_count=f"count_if({is_valid} AND created_at IS NULL)",
        )
        enriched_df = self.with_catalog(silver.clean_sales(sales_df), "record_id")
        return self.on_update(
            enriched_df.groupBy(*named(received_date="date(received_at)")).agg(
                *count_exprs
            ),
            self._store,
        )

    def _store(self, counts_df: DataFrame) -> None:
        quality_df = with_columns(counts_df, **ALERT_RULES)
        dates_df = counts_df.select("received_date")
        alerts_df = quality_df.selectExpr(
            "*",
            explode_rows(
                {"rule_name": quoted(rule), "raised": rule} for rule in ALERT_RULES
            ),
        )
        run_concurrently(
            self.namespace.spark,
            lambda: self.namespace.table(DAILY_QUALITY).rewrite(dates_df, quality_df),
            lambda: self.namespace.table(ALERTS).rewrite(
                dates_df, alerts_df.filter("raised")
            ),
        )

    def result(self) -> DataFrame:
        return self.namespace.table(DAILY_QUALITY).state()
