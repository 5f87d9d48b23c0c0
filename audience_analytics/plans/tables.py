"""The cleansed view of one folder of service tables.

``ServiceTables`` reads the masters and both logs of a folder, and exposes the
deduplicated, classified, accepted and quarantined frames and the marts built on them.
Nothing is computed until an action runs;
every frame is a plan over the Parquet scans, so Catalyst prunes columns and pushes
filters for each query that uses it. The masters carry a guard (see
``unique_key_guard``) that fails any query over them when a master repeats a key.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from audience_analytics.operators import cleanse, marts
from audience_analytics.operators.dedup import search_dedup, watch_dedup
from audience_analytics.sources.masters import Masters, guarded_masters
from audience_analytics.sources.tables import EventLogs, read_event_logs


class ServiceTables:
    def __init__(
        self,
        masters: Masters,
        logs: EventLogs,
    ) -> None:
        self.masters = masters
        self.logs = logs

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> ServiceTables:
        """Tables of ``root``; a repeated master key makes every query over them fail."""
        return cls(guarded_masters(spark, root), read_event_logs(spark, root))

    @property
    def subscribers(self) -> DataFrame:
        return self.masters.subscribers

    @property
    def catalogue(self) -> DataFrame:
        return self.masters.catalogue

    # -- cleansing ---------------------------------------------------------------------

    @cached_property
    def watch_dedup(self) -> DataFrame:
        return watch_dedup(self.logs.watch)

    @cached_property
    def search_dedup(self) -> DataFrame:
        return search_dedup(self.logs.search)

    @cached_property
    def watch_classified(self) -> DataFrame:
        return cleanse.classify_watch_dedup(
            self.watch_dedup, self.masters
        )

    @cached_property
    def search_classified(self) -> DataFrame:
        return cleanse.classify_search_dedup(
            self.search_dedup, self.masters
        )

    @property
    def watch_accepted(self) -> DataFrame:
        return cleanse.watch_accepted(self.watch_classified)

    @property
    def watch_quarantine(self) -> DataFrame:
        return cleanse.watch_quarantine(self.watch_classified)

    @property
    def search_accepted(self) -> DataFrame:
        return cleanse.search_accepted(self.search_classified)

    @property
    def search_quarantine(self) -> DataFrame:
        return cleanse.search_quarantine(self.search_classified)

    # -- marts -------------------------------------------------------------------------

    @property
    def content_kpis(self) -> DataFrame:
        return marts.content_kpis(self.watch_accepted)

    @property
    def search_trends(self) -> DataFrame:
        return marts.search_trends(self.search_accepted)

    @property
    def monthly_search_trends(self) -> DataFrame:
        return marts.monthly_search_trends(self.search_accepted)

    @property
    def customer_profile(self) -> DataFrame:
        return marts.customer_profile(self.subscribers, self.watch_accepted, self.search_accepted)

    def marts(self) -> dict[str, DataFrame]:
        """The four gold marts by name."""
        return {
            "customer_profile": self.customer_profile,
            "content_kpis": self.content_kpis,
            "search_trends": self.search_trends,
            "monthly_search_trends": self.monthly_search_trends,
        }
