"""Minimum-cost assignment of any number of items to a few capacity-constrained bins.

Each group of items is hash-partitioned into shards of bounded size, and each shard is solved
exactly with its share of the capacity. Groups with multiple shards are then refined iteratively.
Each iteration puts the items that are cheapest to move between bins into one shard with all unused
capacity, and reshards the rest. An assignment can be improved only if those items alone can improve
it, so the first iteration in which they cannot yields the optimum.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantlake.functions.measures import present
from plantlake.operators.joins import lookup, union_by_name
from plantlake.session import materialize, ship_library, spread

SHARD_ITEMS = 2000

# Sentinel for a bin that an item cannot be assigned to. Real costs must be far below this.
_INFEASIBLE_COST = 1 << 56


def solve_min_cost_assignment(costs: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Return the bin assigned to each row of ``costs``, using successive shortest paths.

    Each item is added along the cheapest augmenting path that ends in a bin with spare capacity.
    """
    capacity, bin_indices = capacity.copy(), np.arange(len(capacity))
    assignments = np.full(len(costs), -1)
    move_costs = np.full((len(capacity), len(capacity)), _INFEASIBLE_COST)
    move_items = np.zeros_like(move_costs)
    for item, distances in enumerate(costs):
        predecessors = np.full(len(capacity), -1)
        while (
            is_shorter := (path_costs := distances[:, None] + move_costs).min(axis=0)
            < distances
        ).any():
            predecessors[is_shorter] = path_costs.argmin(axis=0)[is_shorter]
            distances = np.minimum(distances, path_costs.min(axis=0))
        path = [np.where(capacity > 0, distances, 2 * _INFEASIBLE_COST).argmin()]
        capacity[path[0]] -= 1
        while (source_bin := predecessors[path[-1]]) >= 0:
            assignments[move_items[source_bin, path[-1]]] = path[-1]
            path.append(source_bin)
        assignments[item] = path[-1]
        for bin_index in path:
            bin_items = np.flatnonzero(assignments == bin_index)
            cost_deltas = costs[bin_items] - costs[bin_items, bin_index, None]
            best_rows = cost_deltas.argmin(axis=0)
            move_costs[bin_index], move_items[bin_index] = (
                cost_deltas[best_rows, bin_indices],
                bin_items[best_rows],
            )
    return assignments


def _solve_shard(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("item").combine_chunks()
    costs = shard["prices"].chunk(0).flatten().fill_null(_INFEASIBLE_COST)
    costs = costs.to_numpy().reshape(len(shard), -1)
    item_indices = np.arange(len(shard))
    previous_bins = shard["place"].drop_null().to_numpy()
    capacity = shard["free"][0].values.to_numpy() + np.bincount(
        previous_bins, minlength=costs.shape[1]
    )
    new_bins = solve_min_cost_assignment(costs, capacity)
    improved = (
        len(previous_bins) == 0
        or (costs[item_indices, new_bins] - costs[item_indices, previous_bins]).sum()
        < 0
    )
    return (
        shard.drop_columns(["place", "free"])
        .append_column("place", pa.array(new_bins if improved else previous_bins))
        .append_column("improved", pa.array(np.full(len(shard), improved)))
    )


def _solve_shards(sharded_items: DataFrame) -> DataFrame:
    shards = sharded_items.select(
        "group", "item", "prices", "shards", "shard", "place", "free"
    )
    schema = shards.drop("free").withColumn("improved", F.lit(True)).schema
    grouped = spread(shards, "group", "shard").groupBy("group", "shard")
    return materialize(grouped.applyInArrow(_solve_shard, schema), "assignment")


def _reshard(
    assignments: DataFrame, capacities: DataFrame, shard_size: int, seed: int
) -> DataFrame:
    moves = assignments.select("*", F.posexplode("prices").alias("to", "price")).filter(
        present("price")
    )
    cost_delta = F.col("price") - F.col("prices")[F.col("place")]
    rank = F.row_number().over(
        Window.partitionBy("group", "place", "to").orderBy(cost_delta, "item")
    )
    top_k = max(1, shard_size // len(assignments.first()["prices"]) ** 2)
    move_candidates = moves.withColumn("rank", rank).filter(F.col("rank") <= top_k)
    move_candidates = move_candidates.select(
        "item", F.lit(True).alias("mover")
    ).distinct()

    used_capacity = assignments.groupBy("group", "place").count().groupBy("group")
    used_capacity = used_capacity.agg(
        F.map_from_entries(F.collect_list(F.struct("place", "count"))).alias("taken")
    )
    free_capacity_expr = "transform(room, (n, place) -> if(mover, n - coalesce(taken[bigint(place)], 0), 0))"
    shard_expr = f"if(mover, -1, pmod(xxhash64(item, {seed}), shards))"
    items = lookup(
        assignments.join(move_candidates, "item", "left"),
        capacities.join(used_capacity, "group"),
        "group",
    )
    return items.withColumns(
        {"shard": F.expr(shard_expr), "free": F.expr(free_capacity_expr)}
    )


def assign(
    items: DataFrame, capacities: DataFrame, shard_size: int = SHARD_ITEMS
) -> DataFrame:
    """Assign each ``item`` to a bin (``place``), minimizing the total cost of its ``group``.

    ``items.prices`` holds integer costs per bin, null where infeasible. ``capacities.room`` holds
    each group's capacity per bin, and one bin must be able to hold all of the group's items. Items
    whose group is missing from ``capacities`` are dropped.
    """
    ship_library(items.sparkSession)
    shard_counts = items.groupBy("group").agg(
        F.ceil(F.count("*") / shard_size).alias("shards")
    )
    shard_capacity_expr = "transform(room, n -> n div shards + int(shard < n % shards))"
    assignments = _solve_shards(
        lookup(items, shard_counts.join(capacities, "group"), "group", how="inner")
        .withColumn("shard", F.pmod(F.xxhash64("item"), "shards"))
        .withColumns(
            {"place": F.lit(None).cast("bigint"), "free": F.expr(shard_capacity_expr)}
        )
    )
    single_shard = assignments.filter("shards = 1")
    multi_shard = assignments.filter("shards > 1")
    for iteration in count(1):
        if multi_shard.filter("improved").isEmpty():
            return union_by_name(single_shard, multi_shard).select("item", "place")
        multi_shard = _solve_shards(
            _reshard(multi_shard, capacities, shard_size, iteration)
        )
