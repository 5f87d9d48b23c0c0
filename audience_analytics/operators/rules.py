"""Validation rules of the two logs.

A rule is a named ``Column`` predicate over an enriched event. Rules are tried in order
and the first one that holds gives the row's ``rejection_reason``; a predicate that
evaluates to NULL does not fire, and a row that breaks no rule is accepted (reason NULL).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from audience_analytics.functions.columns import is_blank_query
from audience_analytics.operators.enrich import CONTENT_KNOWN, CUSTOMER_KNOWN

# Watched minutes may exceed the title's duration by this factor (exactly 1.25x passes).
WATCH_TOLERANCE = 1.25

# Fields whose absence quarantines an event once no earlier rule has fired.
WATCH_MISSING_CHECK = ["event_id", "session_id", "event_ts", "ingest_ts", "watched_minutes"]
SEARCH_MISSING_CHECK = ["search_id", "search_ts"]


@dataclass(frozen=True)
class Rule:
    reason: str
    broken: Column


def _any_null(columns: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def watch_rules(tolerance: float = WATCH_TOLERANCE) -> list[Rule]:
    """Watch rules in precedence order.

    NaN minutes exceed every duration (Spark orders NaN above all numbers); NULL minutes
    fire neither minute rule and end as a missing required field.
    """
    minutes = F.col("watched_minutes")
    return [
        Rule("unknown_customer", F.col(CUSTOMER_KNOWN).isNull()),
        Rule("unknown_content", F.col(CONTENT_KNOWN).isNull()),
        Rule("non_positive_watch_duration", minutes <= F.lit(0.0)),
        Rule("watch_duration_exceeds_tolerance", minutes > F.col("duration_minutes") * F.lit(tolerance)),
        Rule("missing_required_field", _any_null(WATCH_MISSING_CHECK)),
    ]


def search_rules() -> list[Rule]:
    """Search rules in precedence order.

    A NULL ``clicked`` passes, and so does an unclicked search with an unknown result.
    """
    return [
        Rule("unknown_customer", F.col(CUSTOMER_KNOWN).isNull()),
        Rule("empty_query", is_blank_query("query")),
        Rule("clicked_result_not_found", (F.col("clicked") == F.lit(True)) & F.col("result_category").isNull()),
        Rule("missing_required_field", _any_null(SEARCH_MISSING_CHECK)),
    ]


def first_broken(rules: list[Rule]) -> Column:
    """Reason of the first rule that holds, NULL when none does."""
    chain = F.when(rules[0].broken, F.lit(rules[0].reason))
    for rule in rules[1:]:
        chain = chain.when(rule.broken, F.lit(rule.reason))
    return chain
