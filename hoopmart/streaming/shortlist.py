"""Incrementally maintain the top-k rows of a large, changing table without a full scan."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from hoopmart.functions.text import is_in
from hoopmart.storage.partitioning import KEYS
from hoopmart.storage.staging import Staging
from hoopmart.storage.store import Transaction, TableStore
from hoopmart.tables import Table


@dataclass(frozen=True)
class PartitionTopK:
    """Maintains the top-k rows per partition of a key-partitioned ``source``, a superset of the global top-k.

    ``pick`` selects them from rows labelled with their partition in the ``KEYS`` column. A changed partition is fully
    recomputed, so when a leader's total decreases, the next row moves up. ``rules`` identifies all other inputs to
    the selection; changing it triggers a recompute of all partitions.
    """

    store: TableStore
    source: Table
    pick: Callable[[DataFrame], DataFrame]
    rules: str

    @cached_property
    def table(self) -> Table:
        return Table(
            f"{self.source.name}_shortlist", {**self.source.columns, KEYS: "string"}
        )

    def update(self, txn: Transaction, staging: Staging) -> DataFrame:
        """Compute the top-k rows for the transaction's base snapshot, write them in ``txn`` and return them."""
        snapshot, changed_partitions = txn.before, None
        if not snapshot.has(self.source):
            return self.source.empty(snapshot.spark)
        last_refresh = snapshot.note(self.table.name)
        if last_refresh and last_refresh["rules"] == self.rules:
            changed_partitions = snapshot.changed_since(
                self.store.snapshot(last_refresh["version"]), self.source
            )
        top_k_df = self.pick(
            snapshot.partitioning(self.source).labelled(
                snapshot.read(self.source, changed_partitions)
            )
        )
        top_k_df = top_k_df.selectExpr(*self.table.columns).distinct()
        if changed_partitions is not None:
            top_k_df = top_k_df.unionByName(
                snapshot.read(self.table).filter(
                    f"NOT {is_in(KEYS, changed_partitions)}"
                )
            ).hint("rebalance")
        top_k_df = staging.stage(top_k_df)
        txn.replace(self.table, top_k_df)
        txn.note(
            self.table.name, {"version": snapshot.version.number, "rules": self.rules}
        )
        return top_k_df.drop(KEYS)
