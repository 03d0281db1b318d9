"""Matrix factorization, whose cost scales with the number of ratings rather than rater pairs.

Alternating least squares (ALS; Zhou et al., AAIM 2008) solves a small linear system per id. Ratings
stay partitioned into blocks of ids, and each pass sends each factor vector of the opposite side
once to every block that needs it. For a hot key too large for a block, such as a popular movie or a
shared account, the terms are aggregated across all tasks, whereas MLlib keeps all ratings of an id
in one block.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelward.functions.columns import typed_array_sql
from reelward.functions.numbers import SEED
from reelward.functions.vectors import dot
from reelward.operators.collaborative import TARGET_KEYS
from reelward.operators.collaborative.baselines import Biases
from reelward.operators.collaborative.kernels import arrays, shipping
from reelward.operators.collaborative.knn import on_scale
from reelward.operators.joins import cogroup, hot_keys, task_count
from reelward.sources.workspace import ScratchSpace

_BLOCK_RATINGS = 4_000_000
_STEP_VALUES = 200_000
_READS_SCHEMA = pa.schema(
    {"entity": pa.int64(), "other": pa.int64(), "rating": pa.float64()}
)
_FACTORS_SCHEMA = pa.schema({"other": pa.int64(), "factors": pa.list_(pa.float64())})


class FactorModel:
    """Baseline biases plus latent factors, fitted to the baseline residuals with ALS."""

    def __init__(
        self,
        ratings: DataFrame,
        rank: int = 8,
        penalty: float = 0.15,
        n_passes: int = 8,
    ) -> None:
        self._biases = Biases.fit(ratings, n_passes=3)
        init_exprs = (f"xxhash64(context, {SEED + i}) / {2.0**63}" for i in range(rank))
        fixed_factors = self._biases.contexts.selectExpr(
            "context", f"{typed_array_sql(init_exprs, 'double')} factors"
        )
        self._factors = {}
        with ScratchSpace(ratings.sparkSession) as scratch:
            with_baseline = self._biases.with_baseline(ratings)
            residuals = scratch.hold(
                with_baseline.selectExpr(*TARGET_KEYS, "rating - baseline AS rating")
            )
            solvers = [
                _AlsSide(residuals, *sides, scratch)
                for sides in (TARGET_KEYS, TARGET_KEYS[::-1])
            ]
            for iteration in range(1, n_passes + 1):
                store = scratch.result if iteration == n_passes else scratch.hold
                for side, solver in zip(TARGET_KEYS, solvers, strict=True):
                    fitted = store(solver.solve(fixed_factors, rank, penalty))
                    scratch.release(fixed_factors)
                    self._factors[side] = fixed_factors = fitted
            for solver in solvers:
                solver.blocks.unpersist()

    def predict(self, targets: DataFrame) -> DataFrame:
        """Add ``is_cold`` (either id unseen in training) and ``estimate`` (mean rating if cold)."""
        joined = self._biases.with_baseline(targets)
        for side, factors in self._factors.items():
            joined = joined.join(factors.toDF(side, f"{side}_factors"), side, "left")
        is_cold = F.expr("entity_factors IS NULL OR context_factors IS NULL")
        warm_estimate = on_scale(
            F.col("baseline") + dot("entity_factors", "context_factors")
        )
        estimate = F.when(is_cold, self._biases.mean).otherwise(warm_estimate)
        return joined.select(
            *targets.columns, is_cold.alias("is_cold"), estimate.alias("estimate")
        )


class _AlsSide:
    """Ratings partitioned into ``blocks`` for fitting one side, with hot ids kept separately."""

    def __init__(
        self, ratings: DataFrame, side: str, other: str, scratch: ScratchSpace
    ) -> None:
        df = ratings.selectExpr(f"{side} AS entity", f"{other} AS other", "rating")
        n_rows = df.count()
        hot_ids = hot_keys(df, "entity", n_rows)
        self._of_hot = (
            scratch.hold(df.filter(F.col("entity").isin(*hot_ids))) if hot_ids else None
        )
        self._n_blocks = task_count(df, n_rows, _BLOCK_RATINGS)
        block_id = F.pmod(F.hash("entity"), F.lit(self._n_blocks))
        block_ratings = df.filter(~F.col("entity").isin(*hot_ids)).withColumn(
            "block", block_id
        )
        reader_blocks = F.collect_set("block").alias("blocks")
        self._readers = scratch.hold(block_ratings.groupBy("other").agg(reader_blocks))
        payloads = block_ratings.mapInArrow(
            shipping.send_reads, shipping.PAYLOAD_SCHEMA
        )
        self.blocks = payloads.repartitionById(self._n_blocks, "block").persist()
        self.blocks.count()

    def solve(self, fixed_factors: DataFrame, rank: int, penalty: float) -> DataFrame:
        """Fit each id's ``factors`` with the other side fixed, using an L2 penalty per rating."""
        fixed_factors = fixed_factors.toDF(*_FACTORS_SCHEMA.names)
        kernel = partial(_solve_batch, penalty=penalty)

        def solve_block(reads: pa.Table, lists: pa.Table) -> pa.Table:
            batches = reads.to_batches() + lists.to_batches()
            solved = shipping.run_block(
                batches, kernel, _READS_SCHEMA, _FACTORS_SCHEMA, _STEP_VALUES
            )
            return pa.Table.from_batches(solved, _FACTORS_SCHEMA)

        payloads = (
            fixed_factors.join(self._readers, "other")
            .mapInArrow(shipping.send_lists, shipping.PAYLOAD_SCHEMA)
            .repartitionById(self._n_blocks, "block")
        )
        schema = "other long, factors array<double>"
        fitted = cogroup(self.blocks, payloads, ["block"], solve_block, schema)
        if self._of_hot is None:
            return fitted
        return fitted.union(
            _solve_by_aggregation(
                self._of_hot.join(fixed_factors, "other"), rank, penalty
            )
        )


def _solve_batch(reads: pa.Table, lists: pa.Table, penalty: float) -> pa.Table:
    """Fit the factors of a batch of ids. ``reads`` must hold all their ratings, sorted by id."""
    ids, starts, counts = np.unique(
        reads["entity"], return_index=True, return_counts=True
    )
    vectors = arrays.flatten_field(lists, "factors").reshape(len(lists), -1)
    factors = vectors[pc.index_in(reads["other"], lists["other"]).to_numpy()].T.copy()
    pairs = [(factors[i], factors[j]) for i, j in zip(*np.tril_indices(len(factors)))]
    pairs += [(factor, reads["rating"].to_numpy()) for factor in factors]
    terms = np.array([np.add.reduceat(x * y, starts) / counts for x, y in pairs])
    return pa.table(
        [ids, _solve_normal_equations(terms.T, len(factors), penalty)],
        schema=_FACTORS_SCHEMA,
    )


def _solve_by_aggregation(rows: DataFrame, rank: int, penalty: float) -> DataFrame:
    term_exprs = [
        f"avg(factors[{i}] * factors[{j}])" for i, j in zip(*np.tril_indices(rank))
    ]
    term_exprs += [f"avg(factors[{i}] * rating)" for i in range(rank)]

    @F.arrow_udf("array<double>")
    def solve_equations(equations: pa.Array) -> pa.Array:
        return _solve_normal_equations(
            equations.flatten().to_numpy().reshape(len(equations), -1), rank, penalty
        )

    equations = rows.groupBy("entity").agg(
        F.expr(f"{typed_array_sql(term_exprs, 'double')} AS equations")
    )
    return equations.select("entity", solve_equations("equations").alias("factors"))


def _solve_normal_equations(terms: np.ndarray, rank: int, penalty: float) -> pa.Array:
    """Solve one system per row of ``terms``, packed as lower triangle then right-hand side."""
    lower = np.tril_indices(rank)
    matrices = np.empty((len(terms), rank, rank))
    matrices[:, lower[0], lower[1]] = matrices[:, lower[1], lower[0]] = terms[:, :-rank]
    factors = np.linalg.solve(matrices + penalty * np.eye(rank), terms[:, -rank:, None])
    return pa.FixedSizeListArray.from_arrays(factors.ravel(), rank).cast(
        pa.list_(pa.float64())
    )
