"""Shuffle large numbers of small records as a few compressed rows.

Per-row overhead would be several times the size of a record, so each group batches its records into
one message per receiving group. With millions of groups, those messages would hold one record each.
Records are then routed through a multi-stage shuffle in which each stage resolves one digit of the
receiver id, which bounds every group's fan-out and fan-in.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from ledgerloom.llm.arrays import run_start_mask, find_runs
from ledgerloom.session import get_shuffle_partitions

MESSAGE_SCHEMA = "receiver long, record_bytes long, count long, packed binary"
_LABEL_DTYPE = np.dtype(np.uint32)


def group_by_receiver(df: DataFrame) -> GroupedData:
    """Repartition and group rows by ``receiver``."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), "receiver").groupBy(
        "receiver"
    )


def get_receiver_id(group: pa.Table) -> int:
    """Return the receiver id shared by a group's rows."""
    return group["receiver"][0].as_py()


@dataclass(frozen=True)
class Combiner:
    """Combines records of one dtype at intermediate stages to reduce the load on a hot receiver.

    ``settle`` returns a mask of the records that need no further routing, and a result for each of
    them. Results are delivered to the group that produced them, as if they had been sent there.
    """

    record: np.dtype
    settle: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Routes:
    """Multi-stage routing between groups whose ids have ``digits`` digits in radix ``base``."""

    base: int
    digits: int

    @classmethod
    def between(cls, num_groups: int, fan_out: int) -> "Routes":
        """Plan routes for about ``num_groups`` groups, with at most ``fan_out`` peers per shuffle.

        Uses as few as half the requested groups if that saves a shuffle stage.
        """
        fan_out = max(fan_out, 2)
        digits = next(
            digits for digits in count(1) if 2 * fan_out**digits >= num_groups
        )
        return cls(min(math.ceil(num_groups ** (1 / digits)), fan_out), digits)

    @property
    def groups(self) -> int:
        return self.base**self.digits

    def send(self, sender: int, receivers: np.ndarray, records: np.ndarray) -> pa.Table:
        """Pack records into messages for the first hop to their receivers. Runs inside a task."""
        return self.forward(0, sender, receivers, records)

    def forward(
        self, digit: int, group_id: int, labels: np.ndarray, records: np.ndarray
    ) -> pa.Table:
        """Pack records for the next hop, swapping one digit between the group id and each label.

        A record starts at its sender labelled with the receiver id, so it ends at its receiver
        labelled with the sender id.
        """
        stride = self.base**digit
        offsets = (
            labels // stride % self.base - group_id // stride % self.base
        ) * stride
        order = np.argsort(offsets, kind="stable")
        offsets, records = offsets[order], records.take(order)
        labels = (labels[order] - offsets).astype(_LABEL_DTYPE)

        (run_starts, counts), codec = find_runs(run_start_mask(offsets)), pa.Codec(
            "zstd"
        )
        payloads = [
            codec.compress(labels[run].tobytes() + records[run].tobytes(), asbytes=True)
            for run in map(slice, run_starts.tolist(), (run_starts + counts).tolist())
        ]
        columns = {
            "receiver": group_id + offsets[run_starts],
            "record_bytes": np.full(len(run_starts), records.itemsize),
            "count": counts,
            "packed": pa.array(payloads, pa.binary()),
        }
        return pa.table(columns)

    def relay(
        self, digit: int, messages: pa.Table, combiner: Combiner | None
    ) -> pa.Table:
        """Forward messages already routed on the digits before ``digit``. Runs inside a task."""
        group_id = get_receiver_id(messages)
        stride = self.base**digit
        outgoing = []
        for record_size in messages["record_bytes"].unique().to_pylist():
            labels, records = unpack_messages(messages, np.dtype(f"V{record_size}"))
            if combiner and record_size == combiner.record.itemsize:
                is_combined, results = combiner.settle(records.view(combiner.record))
                # Setting a label's remaining digits to this group's keeps the record in this group.
                local_labels = (
                    group_id // stride * stride + labels[is_combined] % stride
                )
                outgoing.append(self.forward(digit, group_id, local_labels, results))
                labels = labels[~is_combined]
                records = records[~is_combined]
            outgoing.append(self.forward(digit, group_id, labels, records))
        return pa.concat_tables(outgoing)


def route_messages(
    messages: DataFrame, routes: Routes, combiner: Combiner | None = None
) -> GroupedData:
    """Route messages to their receivers, preserving record order for each sender-receiver pair."""

    def make_relay(digit: int) -> Callable[[pa.Table], pa.Table]:
        return lambda group: routes.relay(digit, group, combiner)

    for digit in range(1, routes.digits):
        messages = group_by_receiver(messages).applyInArrow(
            make_relay(digit), MESSAGE_SCHEMA
        )
    return group_by_receiver(messages)


def unpack_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sender ids and delivered records of one dtype. Dtypes must differ in item size."""
    messages = messages.filter(messages["record_bytes"].to_numpy() == dtype.itemsize)
    labels, records, codec = [], [], pa.Codec("zstd")
    for num_records, payload in zip(
        *messages.select(["count", "packed"]).to_pydict().values(), strict=True
    ):
        data = codec.decompress(
            payload,
            num_records * (_LABEL_DTYPE.itemsize + dtype.itemsize),
            asbytes=True,
        )
        labels.append(data[: num_records * _LABEL_DTYPE.itemsize])
        records.append(data[num_records * _LABEL_DTYPE.itemsize :])
    senders = np.frombuffer(b"".join(labels), _LABEL_DTYPE).astype(np.int64)
    return senders, np.frombuffer(b"".join(records), dtype)
