"""Shuffle entries of a few bytes each as batched messages: rows that hold many entries for one address.

A Spark row is several times larger than such an entry. However, batching only pays off while a task has
many entries per address. With very many addresses, the shuffle therefore takes multiple hops: a message first
goes to a task that handles a range of addresses, which repacks it with messages from adjacent senders.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from whenabouts.llm.arrays import RaggedArray, run_offsets
from whenabouts.llm.frames import repartition_by_keys

# One array per field; ``to`` holds the destination address.
Entries = Mapping[str, np.ndarray]

FAN_OUT = 2**14


@dataclass(frozen=True)
class MessageRouter:
    """Route entries with the NumPy dtypes in ``fields`` to zero-based addresses. A task emits up to ``fan_out`` messages."""

    fields: Mapping[str, str]
    n_addresses: int
    fan_out: int = FAN_OUT

    @property
    def schema(self) -> str:
        return ", ".join(
            [
                "address bigint, senders bigint",
                *(f"`{name}` binary" for name in self.fields),
            ]
        )

    @property
    def legs(self) -> int:
        return max(1, math.ceil(math.log(self.n_addresses, self.fan_out)))

    def pack(self, entries: Entries, sender: int, hop: int = 1) -> pa.Table:
        radix = math.ceil(self.n_addresses ** (1 / self.legs))
        addresses = entries["to"].astype(np.int64) // radix ** (self.legs - hop)
        order = np.argsort(addresses, kind="stable")
        offsets = run_offsets(addresses[order])
        headers = {
            "address": addresses[order[offsets[:-1]]],
            "senders": np.full(len(offsets) - 1, sender // radix),
        }
        payload = {
            name: RaggedArray(entries[name].astype(dtype)[order], offsets)
            for name, dtype in self.fields.items()
        }
        return pa.table(
            headers | {name: values.to_binary() for name, values in payload.items()}
        )

    def unpack(self, messages: pa.Table) -> Entries:
        """Decode messages into entries. Order is preserved only among entries with the same sender and address."""
        return {
            name: RaggedArray.from_binary(messages[name], dtype).values
            for name, dtype in self.fields.items()
        }

    def forward(self, messages: DataFrame) -> DataFrame:
        """Shuffle and repack messages until each ``address`` is final. Each task gets about one sender's data volume."""
        for hop in range(2, self.legs + 1):
            grouped = repartition_by_keys(
                messages, self.n_addresses, "address", "senders"
            ).groupBy("address", "senders")
            messages = grouped.applyInArrow(self._repacker(hop), self.schema)
        return messages

    def deliver(self, messages: DataFrame) -> GroupedData:
        """Forward messages and group them by their final address."""
        return repartition_by_keys(
            self.forward(messages), self.n_addresses, "address"
        ).groupBy("address")

    def _repacker(self, hop: int) -> Callable[[pa.Table], pa.Table]:
        return lambda messages: self.pack(
            self.unpack(messages), messages["senders"][0].as_py(), hop
        )
