"""SQL predicates and aggregates for impressions and clicks. A touch is an impression or a click."""

from adlog.feeds import CLICK, IMPRESSION

IS_IMPRESSION = f"event_type_id = {IMPRESSION}"
IS_CLICK = f"event_type_id = {CLICK}"
IS_TOUCH = f"event_type_id IN ({IMPRESSION}, {CLICK})"

IMPRESSIONS = f"count_if({IS_IMPRESSION}) AS impressions"
CLICKS = f"count_if({IS_CLICK}) AS clicks"
REVENUE = "CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,4)) AS revenue"
