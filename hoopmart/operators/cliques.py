"""PageRank and neighbour counts for a graph defined by cliques: two nodes have one edge per shared clique.

Edges are never materialised. Every staged table has at most two rows per membership, regardless of clique size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopmart.functions.text import literal
from hoopmart.operators.frames import aggregate, join_skewed, union_all
from hoopmart.operators.graphs import iterate
from hoopmart.operators.ordered import number_rows
from hoopmart.storage.staging import Staging

# Maximum size of a clique that is packed into a block, and the approximate maximum number of memberships per block.
MAX_PACKED_SIZE = 64
MEMBERS_PER_BLOCK = 2_000


def distinct_cliques(memberships: DataFrame, staging: Staging) -> DataFrame:
    """Deduplicate cliques by member set, drop singletons, and stage the remaining (``clique``, ``node``) rows.

    Input rows must be distinct. Each output row also has its clique's ``size`` and ``weight``, the number of cliques
    with exactly the same members.
    """
    memberships = staging.stage(memberships)
    fingerprint = "struct(bit_xor(xxhash64(1, node)) AS high, bit_xor(xxhash64(2, node)) AS low) AS fingerprint"
    cliques = aggregate(
        memberships, ["clique"], fingerprint, "count(*) AS size"
    ).filter("size > 1")
    unique_cliques = aggregate(
        cliques, ["fingerprint", "size"], "min(clique) AS clique", "count(*) AS weight"
    )
    return staging.stage(memberships.join(unique_cliques.drop("fingerprint"), "clique"))


class CliqueGraph:
    """A graph built from distinct (``clique``, ``node``) rows. Results exclude isolated nodes.

    Small cliques that share their member of highest weighted degree tend to overlap, so they are packed into *blocks*
    of one row each. A node then exchanges one message per block rather than one per clique. Large cliques keep one row
    per member, so they can be distributed across any number of tasks.
    """

    def __init__(self, memberships: DataFrame, staging: Staging):
        self._staging = staging
        members = distinct_cliques(memberships, staging)
        nodes, stats = staging.stage_measured(
            aggregate(
                members,
                ["node"],
                "sum(weight * (size - 1)) AS strength",
                "max(struct(size, clique)) AS home",
            ),
            nodes="count(*)",
            largest="coalesce(max(home.size), 0)",
        )
        self._linked_nodes = stats["nodes"]
        self._nodes = staging.stage(
            number_rows(nodes, "number", ["home.clique", "node"], staging=staging)
        )
        members = members.join(
            self._nodes.selectExpr("node", "number", "strength", "home.clique AS home"),
            "node",
        )
        is_large = f"size > {MAX_PACKED_SIZE}"
        self._blocks = staging.stage(
            _blocks(members.filter(f"NOT {is_large}"), staging)
        )
        self._large = (
            staging.stage(members.filter(is_large))
            if stats["largest"] > MAX_PACKED_SIZE
            else None
        )

    def neighbour_counts(self) -> DataFrame:
        """Count the distinct ``neighbours`` of each ``node``.

        A node's cliques are unioned as bitmaps with 64 nodes per word. These are dense because nodes are numbered by
        ``home``, their largest clique. A large home clique is counted from its size alone, so the cost of one huge
        clique is linear in its member count.
        """
        bitmask_expr = "shiftleft(1L, int({0} % 64))".format
        small_clique_bits = (
            self._blocks.selectExpr(
                "explode(transform(cliques, one -> transform(one.seats, i -> numbers[i]))) AS own"
            )
            .selectExpr("own", "explode_outer(own) AS number")
            .selectExpr("number", "explode_outer(own) AS other")
            .selectExpr(
                "number", "other DIV 64 AS word", f"{bitmask_expr('other')} AS bits"
            )
        )
        has_large_home = f"home.size > {MAX_PACKED_SIZE}"
        counts = [
            self._nodes.selectExpr(
                "number", f"IF({has_large_home}, home.size, 0) - 1 AS neighbours"
            )
        ]
        if self._large is None:
            neighbour_bits = aggregate(
                small_clique_bits, ["number", "word"], "bit_or(bits) AS bits"
            )
        else:
            bitmaps = aggregate(
                self._large,
                ["clique", "number DIV 64 AS word"],
                f"bit_or({bitmask_expr('number')}) AS bits",
            )
            bitmaps = self._staging.stage(bitmaps)
            non_home_bits = (
                self._large.filter("clique <> home")
                .join(bitmaps, "clique")
                .select(*small_clique_bits.columns)
            )
            neighbour_bits = aggregate(
                small_clique_bits.union(non_home_bits),
                ["number", "word"],
                "bit_or(bits) AS bits",
            )
            home_cliques = self._nodes.filter(has_large_home).selectExpr(
                "number", "home.clique AS clique"
            )
            home_overlap = neighbour_bits.join(home_cliques, "number").join(
                bitmaps.withColumnRenamed("bits", "home_bits"), ["clique", "word"]
            )
            counts.append(
                home_overlap.selectExpr(
                    "number", "-bit_count(bits & home_bits) AS neighbours"
                )
            )
        counts.append(
            neighbour_bits.selectExpr("number", "bit_count(bits) AS neighbours")
        )
        return self._by_node(
            aggregate(union_all(counts), ["number"], "sum(neighbours) AS neighbours")
        )

    def page_rank(
        self, num_nodes: int, damping: float, iterations: int
    ) -> tuple[DataFrame, float]:
        """Return the weighted PageRank ``score`` of each connected ``node``, and the score of every isolated node.

        Each member sends one contribution to its clique and receives the clique total minus its own contribution.

        ``num_nodes`` includes isolated nodes. These all have the same score and redistribute it uniformly, so it can be
        computed from the node counts alone. It is also the base score that every connected node gets in addition to its
        neighbours' contributions.
        """
        base_scores = [1 / num_nodes]
        for _ in range(iterations):
            base_scores.append(
                (
                    1
                    - damping
                    + damping * (num_nodes - self._linked_nodes) * base_scores[-1]
                )
                / num_nodes
            )
        block_members = self._blocks.selectExpr("block", "explode(numbers) AS number")
        routing_table = self._staging.stage(
            block_members.join(self._nodes.select("number", "strength"), "number")
        )

        def update_scores(scores: DataFrame, iteration: int) -> DataFrame:
            contributions = self._passed_in_blocks(routing_table.join(scores, "number"))
            if self._large is not None:
                contributions = contributions.union(
                    self._passed_in_large_cliques(scores)
                )
            score_expr = f"{literal(base_scores[iteration + 1])} + {literal(damping)} * sum(received) AS score"
            return aggregate(contributions, ["number"], score_expr)

        initial_scores = self._nodes.selectExpr(
            "number", f"{literal(base_scores[0])} AS score"
        )
        scores = iterate(
            initial_scores,
            update_scores,
            iterations,
            stage_every=4 if self._large is None else 1,
            staging=self._staging,
        )
        return self._by_node(scores), base_scores[-1]

    def _passed_in_blocks(self, block_scores: DataFrame) -> DataFrame:
        # Repartition first: map-side aggregation does not shrink collected lists, it only increases the shuffle size.
        contributions = block_scores.selectExpr(
            "block", "number", "score / strength AS share"
        ).repartition("block")
        block_contributions = aggregate(
            contributions,
            ["block"],
            "sort_array(collect_list(struct(number, share))).share AS shares",
        )
        totals_expr = "transform(cliques, one -> aggregate(one.seats, 0D, (paid, seat) -> paid + shares[seat])) AS pools"
        return (
            self._blocks.join(block_contributions, "block")
            .selectExpr("*", totals_expr)
            .selectExpr("*", "posexplode_outer(cliques) AS (index, clique)")
            .selectExpr("*", "explode_outer(clique.seats) AS seat")
            .selectExpr(
                "numbers[seat] AS number",
                "clique.weight * (pools[index] - shares[seat]) AS received",
            )
        )

    def _passed_in_large_cliques(self, scores: DataFrame) -> DataFrame:
        contributions = join_skewed(self._large, scores, "number").selectExpr(
            "*", "score / strength AS share"
        )
        clique_totals = aggregate(contributions, ["clique"], "sum(share) AS pool")
        return join_skewed(contributions, clique_totals, "clique").selectExpr(
            "number", "weight * (pool - share) AS received"
        )

    def _by_node(self, indexed_df: DataFrame) -> DataFrame:
        return (
            self._nodes.select("node", "number")
            .join(indexed_df, "number")
            .drop("number")
        )


def _blocks(members: DataFrame, staging: Staging) -> DataFrame:
    """Build one row per ``block`` with its sorted node ``numbers`` and ``cliques``, whose ``seats`` index into them."""
    clique_aggs = (
        "max_by(number, struct(strength, number)) AS anchor",
        "sort_array(collect_list(number)) AS members",
    )
    cliques = staging.stage(
        aggregate(members.repartition("clique"), ["clique", "weight"], *clique_aggs)
    )
    block_counts = aggregate(
        cliques, ["anchor"], f"ceil(sum(size(members)) / {MEMBERS_PER_BLOCK}) AS parts"
    )
    # Hash collisions are harmless: the affected cliques just share a block.
    block_expr = "hash(anchor, pmod(xxhash64(clique), parts)) AS block"
    assignments = join_skewed(cliques, block_counts, "anchor").selectExpr(
        block_expr, "struct(weight, members) AS clique"
    )
    indices_expr = "transform(one.members, number -> int(array_position(numbers, number)) - 1) AS seats"
    return (
        aggregate(assignments, ["block"], "collect_list(clique) AS cliques")
        .selectExpr(
            "*", "sort_array(array_distinct(flatten(cliques.members))) AS numbers"
        )
        .selectExpr(
            "block",
            "numbers",
            f"transform(cliques, one -> struct(one.weight AS weight, {indices_expr})) AS cliques",
        )
    )
