"""Test that multi-hop routing delivers each record or resolves it in transit with a combiner."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm.parcels import (
    MESSAGE_SCHEMA,
    Combiner,
    Routes,
    group_by_receiver,
    route_messages,
    get_receiver_id,
    unpack_messages,
)


@pytest.mark.parametrize(
    "wanted, groups, hops",
    [
        (1, 1, 1),
        (10, 10, 1),
        (11, 10, 1),
        (20, 10, 1),
        (21, 25, 2),
        (200, 100, 2),
        (201, 216, 3),
    ],
)
def test_group_size_at_most_doubles_to_avoid_extra_hop(wanted, groups, hops):
    routes = Routes.between(wanted, fan_out=10)
    assert (routes.groups, routes.digits) == (groups, hops)


@pytest.mark.parametrize("combined, arriving", [(False, 27), (True, 3)])
def test_combiner_reduces_fan_in_to_hot_receiver(spark, combined, arriving):
    routes = Routes.between(27, fan_out=3)
    hot_receiver = 14
    dtypes = [np.dtype("i8"), np.dtype("i2")]

    def send(group: pa.Table) -> pa.Table:
        return routes.send(
            get_receiver_id(group),
            np.array([hot_receiver]),
            np.array([get_receiver_id(group)]),
        )

    def resolve_all_except_min(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_resolved = records > records.min()
        return is_resolved, records[is_resolved].astype(dtypes[1])

    def unpack_group(group: pa.Table) -> pa.Table:
        rows = [
            {
                "at": get_receiver_id(group),
                "settled": is_resolved,
                "sender": int(sender),
                "sent": int(payload),
            }
            for is_resolved, dtype in enumerate(dtypes)
            for sender, payload in zip(*unpack_messages(group, dtype), strict=True)
        ]
        return pa.Table.from_pylist(rows)

    messages_df = group_by_receiver(spark.range(27).toDF("receiver")).applyInArrow(
        send, MESSAGE_SCHEMA
    )
    groups = route_messages(
        messages_df,
        routes,
        Combiner(dtypes[0], resolve_all_except_min) if combined else None,
    )
    rows = groups.applyInArrow(
        unpack_group, "at long, settled long, sender long, sent long"
    ).collect()

    assert sorted((row.sender, row.sent) for row in rows) == [(n, n) for n in range(27)]
    assert [row.at for row in rows if not row.settled] == [hot_receiver] * arriving
    assert max(Counter(row.at for row in rows if row.settled).values(), default=0) <= 4
