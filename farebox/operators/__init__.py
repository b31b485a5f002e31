"""Relational building blocks the trip questions are composed of."""

from farebox.operators.aggregates import count_rows, max_by_group, rows_at_max, sum_by_group
from farebox.operators.filters import filter_date_between, filter_label, filter_threshold, filter_time_range
from farebox.operators.joins import join_route, join_zone, zone_labels
from farebox.operators.ordering import head, order_desc
from farebox.operators.project import project, with_period

__all__ = [
    "count_rows",
    "filter_date_between",
    "filter_label",
    "filter_threshold",
    "filter_time_range",
    "head",
    "join_route",
    "join_zone",
    "max_by_group",
    "order_desc",
    "project",
    "rows_at_max",
    "sum_by_group",
    "with_period",
    "zone_labels",
]
