"""Sources: the service's tables, the checked masters and the delivered CSV feeds."""

from audience_analytics.sources.masters import Masters, check_masters, load_masters, master_data_violations
from audience_analytics.sources.tables import (
    EventLogs,
    read_catalogue,
    read_event_logs,
    read_feed_lines,
    read_search_log,
    read_subscribers,
    read_table,
    read_watch_log,
)

__all__ = [
    "EventLogs",
    "Masters",
    "check_masters",
    "load_masters",
    "master_data_violations",
    "read_catalogue",
    "read_event_logs",
    "read_feed_lines",
    "read_search_log",
    "read_subscribers",
    "read_table",
    "read_watch_log",
]
