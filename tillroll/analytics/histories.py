"""The taste model's work on whole purchase histories, for a model that can be broadcast.

Each customer's products are brought together once. The model then comes to the histories, so a pass
shuffles only each task's sums per product, and no candidate for a list is shuffled at all.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_list, expr, size, sort_array

from tillroll.runtime.scratch import pin
from tillroll.runtime.session import add_library_to_worker_path

# A task works on this many customers, purchases and products at a time. They change no result.
_CHUNK_CUSTOMERS = 2048
_CHUNK_PURCHASES = 100_000
_PRODUCT_BLOCK_SIZE = 128
_EPSILON = 1e-9

Batches = Iterator[pa.RecordBatch]


def as_matrix(rows: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """These columns of numbers, side by side."""
    return np.column_stack([rows[column].to_numpy() for column in columns])


def _iter_history_chunks(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """A few histories at a time, with the row and the product number of each of their purchases."""
    for batch in batches:
        owned = pc.list_value_length(batch["products"]).to_numpy()
        load = np.cumsum(
            np.maximum(owned / _CHUNK_PURCHASES, 1 / _CHUNK_CUSTOMERS)
        ).astype(int)
        _, starts, lengths = np.unique(load, return_index=True, return_counts=True)
        for start, length in zip(starts, lengths):
            piece = batch.slice(start, length)
            buyers = np.repeat(np.arange(length), owned[start : start + length])
            yield piece, buyers, piece["products"].flatten().to_numpy()


def _sum_by_key(values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each of the sorted ``keys`` once, and the sum of its rows of ``values``."""
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(values, starts)


def _shares(
    piece: pa.RecordBatch, buyers: np.ndarray, tastes: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """From each purchase's ``tastes``: each history's share in each group, and its likelihood."""
    fits = _sum_by_key(tastes, buyers)[1] * as_matrix(piece, ["weight"]) + sizes
    best = fits.max(axis=1, keepdims=True)
    odds = np.exp(fits - best)
    total = odds.sum(axis=1, keepdims=True)
    return odds / total, (best + np.log(total)).ravel()


def _blocks(chances: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Product numbers in blocks, likeliest first, with each group's best chance from there on."""
    order = np.argsort(-chances.max(axis=1))
    blocks = [
        np.sort(order[at : at + _PRODUCT_BLOCK_SIZE])
        for at in range(0, len(order), _PRODUCT_BLOCK_SIZE)
    ]
    tops = np.array([chances[block].max(axis=0) for block in blocks])
    return list(zip(blocks, np.maximum.accumulate(tops[::-1])[::-1]))


def _top_k_unpurchased(
    shares: np.ndarray,
    bought: tuple[np.ndarray, np.ndarray],
    chances: np.ndarray,
    blocks: list[tuple[np.ndarray, np.ndarray]],
    wanted: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, position and number of each customer's best unbought products; ties go by number.

    A customer is done when no later product can reach their list. A matrix product rounds unevenly,
    so it only picks the contenders, which are then scored one by one.
    """
    buyers, owned = bought
    leaders = np.zeros((len(shares), wanted))
    rows = places = products = np.empty(0, int)
    for block, ceiling in blocks:
        is_open = shares @ ceiling >= leaders[:, -1] * (1 - _EPSILON)
        waiting = np.flatnonzero(is_open)
        if not len(waiting):
            break
        rough = shares[waiting] @ chances[block].T
        own = is_open[buyers] & np.isin(owned, block)
        rough[
            np.searchsorted(waiting, buyers[own]), np.searchsorted(block, owned[own])
        ] = -1
        bars = np.partition(np.hstack([leaders[waiting], rough]), -wanted)[:, [-wanted]]
        row, column = np.nonzero(rough >= bars * (1 - _EPSILON))
        row, product = waiting[row], block[column]

        scores = np.append(
            leaders[rows, places], (shares[row] * chances[product]).sum(axis=1)
        )
        rows = np.append(rows, row)
        products = np.append(products, product)
        order = np.lexsort((products, -scores, rows))
        places = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        order = order[places < wanted]
        places = places[places < wanted]
        rows, products = rows[order], products[order]
        leaders[rows, places] = scores[order]
    return rows, places + 1, products


@dataclass(frozen=True)
class PurchaseHistories:
    """A row per customer, with its ``weight`` and its ``products`` as places in ``names``."""

    rows: DataFrame
    names: pa.Array

    @classmethod
    def gather(
        cls, bought: DataFrame, names: pa.Array, weight: str
    ) -> PurchaseHistories:
        """From distinct purchases. ``weight`` is SQL over the number of products ``owned``."""
        add_library_to_worker_path(bought.sparkSession)
        numbers = pa.table(
            {"product_name": names, "number": np.arange(len(names), dtype="int32")}
        )
        rows = (
            bought.join(
                broadcast(bought.sparkSession.createDataFrame(numbers)), "product_name"
            )
            .groupBy("customer_id")
            .agg(sort_array(collect_list("number")).alias("products"))
            .withColumn("owned", size("products"))
            .selectExpr("customer_id", "products", f"{weight} AS weight")
        )
        return cls(pin(rows), names)

    def credits(
        self, tastes: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Each product's purchases as credited to each group, and the log-likelihood of all."""
        shared = self.rows.sparkSession.sparkContext.broadcast(tastes)
        columns = [*(f"credit_{group}" for group in range(len(sizes))), "fit"]

        def add_up(batches: Batches) -> Batches:
            totals = np.zeros((len(shared.value), len(columns)))
            for piece, buyers, products in _iter_history_chunks(batches):
                shares, fits = _shares(piece, buyers, shared.value[products], sizes)
                weighted = shares * as_matrix(piece, ["weight"])
                per_purchase = np.column_stack([weighted, fits / np.bincount(buyers)])
                order = np.argsort(products)
                numbers, sums = _sum_by_key(
                    per_purchase[buyers[order]], products[order]
                )
                totals[numbers] += sums
            numbers = np.flatnonzero(totals.any(axis=1))
            yield pa.record_batch(
                [numbers, *totals[numbers].T.copy()], ["number", *columns]
            )

        schema = ", ".join(["number long", *(f"{column} double" for column in columns)])
        per_task = self.rows.select("products", "weight").mapInArrow(add_up, schema)
        summed = per_task.groupBy("number").agg(
            *(expr(f"sum({it}) AS {it}") for it in columns)
        )
        totals = as_matrix(summed.toArrow().sort_by("number"), columns)
        shared.destroy()
        return totals[:, :-1], totals[:, -1].sum()

    def memberships(
        self, tastes: np.ndarray, sizes: np.ndarray, columns: Sequence[str]
    ) -> DataFrame:
        """Each customer's share in each group, as these ``columns``."""
        shared = self.rows.sparkSession.sparkContext.broadcast(tastes)

        def assign(batches: Batches) -> Batches:
            for piece, buyers, products in _iter_history_chunks(batches):
                shares, _ = _shares(piece, buyers, shared.value[products], sizes)
                values = [piece["customer_id"], *shares.T.copy()]
                yield pa.record_batch(values, ["customer_id", *columns])

        schema = ", ".join(
            ["customer_id string", *(f"{column} double" for column in columns)]
        )
        return self.rows.mapInArrow(assign, schema)

    def best_products(
        self, members: DataFrame, tastes: pa.Table, wanted: int
    ) -> DataFrame:
        """Each customer's ``wanted`` best unbought products, with ties decided by name.

        After ``customer_id`` and ``product_name``, both tables have one column for each group.
        """
        tastes = tastes.sort_by("product_name")
        columns = members.columns[1:]
        catalogue = tastes["product_name"].combine_chunks()
        chances = np.exp(as_matrix(tastes, tastes.column_names[1:]))
        model = (
            catalogue,
            pc.index_in(self.names, catalogue).to_numpy(),
            chances,
            _blocks(chances),
        )
        shared = members.sparkSession.sparkContext.broadcast(model)

        def choose(batches: Batches) -> Batches:
            names, numbers, *scoring = shared.value
            for piece, buyers, products in _iter_history_chunks(batches):
                shares = as_matrix(piece, columns)
                bought = (buyers, numbers[products])
                rows, places, chosen = _top_k_unpurchased(
                    shares, bought, *scoring, wanted
                )
                lists = (
                    piece["customer_id"].take(rows),
                    places.astype("int32"),
                    names.take(chosen),
                )
                yield pa.record_batch(
                    [*lists], ["customer_id", "position", "product_name"]
                )

        customers = self.rows.join(members.hint("merge"), "customer_id")
        return customers.mapInArrow(
            choose, "customer_id string, position int, product_name string"
        )
