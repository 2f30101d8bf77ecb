"""Estimate each temperature probe's offset by comparing probes in the same container.

A cell is a (container, time slot) pair, and an observation is one probe's mean temperature in it.
The model is ``observation = cell level + probe offset``, fitted by least squares with an L2 penalty
on the offsets. Eliminating the levels leaves ``(I + L) offsets = b``, where ``L`` is the Laplacian
of the graph of shared cells. This is solved with a matrix-free conjugate gradient method: each
matrix-vector product is two joins, and the driver collects only three scalars per iteration.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborspark.analytics.temperatures import (
    PLAUSIBLE_RANGE_CELSIUS,
    container_temperatures,
)
from harborspark.functions.time import floor_timestamp
from harborspark.scaling.hot_keys import SaltedFrame, salted_join
from harborspark.sources.scratch import ScratchSpace, materialize

MAX_ITERATIONS = 1000


def probe_offsets(
    readings: DataFrame,
    slot_duration: timedelta = timedelta(minutes=10),
    tolerance_celsius: float = 0.009,
) -> DataFrame:
    """Return ``observations`` and ``offset_celsius`` per probe. A positive offset reads too warm.

    Every offset is within ``tolerance_celsius`` of the exact solution: the rows of the inverse of
    ``I + L`` are non-negative and sum to 1, so no error exceeds the largest residual.
    """
    with ScratchSpace(readings.sparkSession) as scratch:
        observations = _get_shared_cell_observations(readings, slot_duration, scratch)
        solution = _solve_conjugate_gradient(observations, tolerance_celsius, scratch)
        return materialize(
            solution.select("sensor_id", "observations", "offset_celsius")
        )


def _get_shared_cell_observations(
    readings: DataFrame, slot_duration: timedelta, scratch: ScratchSpace
) -> DataFrame:
    """Return observations in cells with multiple probes, with ``deviation`` from the cell mean."""
    cell = F.struct(
        "container_id", floor_timestamp("event_timestamp", slot_duration).alias("slot")
    ).alias("cell")
    probe_means = scratch.keep(
        container_temperatures(readings)
        .where(F.col("temperature").between(*PLAUSIBLE_RANGE_CELSIUS))
        .groupBy(cell, "sensor_id")
        .agg(F.avg("temperature").alias("mean"))
    )
    cell_stats = probe_means.groupBy("cell").agg(
        F.count("*").alias("probes"), F.avg("mean").alias("level")
    )
    observations = salted_join(probe_means, cell_stats.where("probes > 1"), ["cell"])
    return scratch.keep(observations.withColumn("deviation", F.expr("mean - level")))


def _solve_conjugate_gradient(
    observations: DataFrame, tolerance: float, scratch: ScratchSpace
) -> DataFrame:
    """Solve for the offsets with the Jacobi-preconditioned conjugate gradient method.

    Uses the Chronopoulos and Gear (1989) variant, which computes both inner products from the same
    table, so each iteration needs only one write.
    """
    edges = observations.select("cell", "sensor_id")
    edges_by_probe = SaltedFrame(edges, ["sensor_id"])
    edges_by_cell = SaltedFrame(edges, ["cell"])

    def with_matrix_vector_product(state: DataFrame) -> DataFrame:
        """Add the preconditioned residual ``scaled``, and ``product = (I + L) scaled``."""
        state = state.withColumn("scaled", F.expr("residual / diagonal"))
        edge_residuals = edges_by_probe.join(state.select("sensor_id", "scaled"))
        cell_means = edge_residuals.groupBy("cell").agg(F.avg("scaled").alias("level"))
        probe_sums = (
            edges_by_cell.join(cell_means)
            .groupBy("sensor_id")
            .agg(F.sum("level").alias("pull"))
        )
        product = F.expr("(1 + observations) * scaled - pull")
        return (
            state.join(probe_sums, "sensor_id")
            .withColumn("product", product)
            .drop("pull")
        )

    state = observations.groupBy("sensor_id").agg(
        F.count("*").alias("observations"),
        F.expr("1 + sum(1 - 1 / probes)").alias("diagonal"),
        F.sum("deviation").alias("residual"),
        *(
            F.lit(0.0).alias(name)
            for name in ("offset_celsius", "direction", "direction_product")
        ),
    )
    prev_gamma = prev_alpha = float("inf")
    for _ in range(MAX_ITERATIONS):
        state = scratch.keep(with_matrix_vector_product(state))
        max_residual, gamma, delta = state.selectExpr(
            "max(abs(residual))", "sum(residual * scaled)", "sum(product * scaled)"
        ).first()
        if max_residual is None or max_residual <= tolerance:
            return state
        beta = gamma / prev_gamma
        alpha = gamma / (delta - beta * gamma / prev_alpha)
        direction = F.col("scaled") + beta * F.col("direction")
        direction_product = F.col("product") + beta * F.col("direction_product")
        state = state.withColumns(
            {
                "direction": direction,
                "direction_product": direction_product,
                "offset_celsius": F.col("offset_celsius") + alpha * direction,
                "residual": F.col("residual") - alpha * direction_product,
            }
        )
        prev_gamma, prev_alpha = gamma, alpha
    raise ArithmeticError(f"the offsets did not settle in {MAX_ITERATIONS} iterations")
