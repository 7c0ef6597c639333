"""Sequential rate limiting of requests, where each decision depends on the previous one."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.functions.times import to_micros
from musterline.operators.ordered import with_preceding_value, split_above
from musterline.operators.requests import REQUEST_ORDER
from musterline.operators.rows import union_all
from musterline.sources.scratch import materialize_lookup, materialize

MAX_FOLDED_ROWS = 10_000


def throttle_requests(
    requests: DataFrame, group_cols: list[str], cooldown: timedelta
) -> DataFrame:
    """Add ``blocked_by``: the group's last allowed request, if less than ``cooldown`` earlier.

    Blocked requests do not extend the cooldown. Each normal-sized group is handled by one array
    aggregation. The few skewed groups that are too large to collect are processed together
    iteratively, allowing one request per group per iteration. This takes at most one iteration
    per ``cooldown`` interval that the log spans.
    """
    regular, skewed = split_above(requests, group_cols, MAX_FOLDED_ROWS)
    throttled = _throttle_with_aggregate(regular, group_cols, to_micros(cooldown))
    if skewed is None:
        return throttled
    return throttled.unionByName(
        _throttle_iteratively(materialize(skewed), group_cols, to_micros(cooldown))
    )


def _cooldown_elapsed(
    request: Column, last_allowed: Column, cooldown_micros: int
) -> Column:
    return (
        F.unix_micros(request.requested_at) - F.unix_micros(last_allowed.requested_at)
        >= cooldown_micros
    )


def _throttle_with_aggregate(
    requests: DataFrame, group_cols: list[str], cooldown_micros: int
) -> DataFrame:
    other_cols = [
        name for name in requests.columns if name not in (*group_cols, *REQUEST_ORDER)
    ]
    sorted_requests = F.col("in_order")

    def append_if_allowed(acc: Column, request: Column) -> Column:
        is_allowed = _cooldown_elapsed(request, F.element_at(acc, -1), cooldown_micros)
        return F.when(is_allowed, F.concat(acc, F.array(request))).otherwise(acc)

    last_allowed = F.element_at(
        F.filter("allowed", lambda allowed: allowed <= F.col("request")), -1
    )
    return (
        requests.groupBy(group_cols)
        .agg(
            F.sort_array(F.collect_list(F.struct(*REQUEST_ORDER, *other_cols))).alias(
                "in_order"
            )
        )
        .withColumn(
            "allowed",
            F.aggregate(
                sorted_requests, F.slice(sorted_requests, 1, 1), append_if_allowed
            ),
        )
        .withColumn("request", F.explode(sorted_requests))
        .withColumn(
            "blocked_by", F.nullif(last_allowed.request_id, F.col("request.request_id"))
        )
        .select(*group_cols, "request.*", "blocked_by")
    )


def _throttle_iteratively(
    requests: DataFrame, group_cols: list[str], cooldown_micros: int
) -> DataFrame:
    request = F.struct(*REQUEST_ORDER)
    is_eligible = _cooldown_elapsed(request, F.col("allowed"), cooldown_micros)
    allowed_dfs, eligible = [], requests
    while not allowed_dfs or not allowed_dfs[-1].isEmpty():
        allowed_dfs.append(
            materialize_lookup(
                eligible.groupBy(group_cols).agg(F.min(request).alias("allowed"))
            )
        )
        eligible = requests.join(allowed_dfs[-1], group_cols).filter(is_eligible)
    allowed_ids = union_all(allowed_dfs).select(
        *group_cols, "allowed.request_id", F.col("allowed.request_id").alias("own")
    )
    flagged = requests.join(
        materialize_lookup(allowed_ids), [*group_cols, "request_id"], "left"
    )
    return (
        with_preceding_value(flagged, group_cols, REQUEST_ORDER, "own", "earlier")
        .withColumn("blocked_by", F.when(F.isnull("own"), F.col("earlier")))
        .drop("own", "earlier")
    )
