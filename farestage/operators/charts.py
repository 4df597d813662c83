"""Estimate the position of each stage along its route from ticketed ride distances."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, min_by, percentile, reverse, when

from farestage import fields
from farestage.functions import parsing
from farestage.functions.arithmetic import is_finite


def fit_stage_positions(tickets: DataFrame, route_stages: DataFrame) -> DataFrame:
    """Return each stage's ``fitted_km`` and the ``filed_km`` of its first entry on the route.

    The distance between two stages is their median ride distance. Positions are a least-squares fit
    to those distances, weighted by ticket count. Each ``piece`` is a connected component of the
    ride graph and starts at 0. Tickets are aggregated to one row per stage pair before fitting.
    """
    kms = col(fields.KMS)
    direction = col(fields.DIRECTION)
    codes = array(*(parsing.integer(col(name)) for name in fields.STAGE_CODES))
    endpoints = when(direction == "UP", codes).when(direction == "DOWN", reverse(codes))
    first, second = col("ends")[0], col("ends")[1]
    pairs = (
        tickets.filter(is_finite(kms) & (kms > 0) & col(fields.ROUTE_CODE).isNotNull())
        .groupBy(
            col(fields.ROUTE_CODE).alias("route_ucode"), endpoints.alias("ends"), kms
        )
        .count()
        .filter((first > 0) & (second > 0) & (first != second))
        .groupBy("route_ucode", first.alias("first"), second.alias("second"))
        .agg(
            percentile(kms, 0.5, col("count")).alias("kms"),
            F.sum("count").alias("tickets"),
        )
    )
    fitted_positions = pairs.groupBy("route_ucode").applyInArrow(
        _fit_route, "route_ucode string, stage_code int, piece int, fitted_km double"
    )
    filed_positions = route_stages.groupBy(
        "route_ucode", parsing.integer(col("stage_ucode")).alias("stage_code")
    ).agg(min_by("km_from_start", "stage_seq").alias("filed_km"))
    return fitted_positions.join(filed_positions, ["route_ucode", "stage_code"], "left")


def _fit_route(pairs: pa.Table) -> pa.Table:
    endpoints = np.array([pairs["first"].to_numpy(), pairs["second"].to_numpy()])
    codes = np.unique(endpoints)
    first, second = np.searchsorted(codes, endpoints)
    weights = pairs["tickets"].to_numpy()
    kms = pairs["kms"].to_numpy()

    component = np.arange(len(codes))
    while (component[first] != component[second]).any():
        np.minimum.at(component, first, component[second])
        np.minimum.at(component, second, component[first])

    # The normal equations fix each component only up to an offset, so anchor its first stage at 0.
    normal_matrix = np.diag(1.0 * (component == np.arange(len(codes))))
    rhs = np.zeros(len(codes))
    for stage, neighbour, sign in ((first, second, -1), (second, first, 1)):
        np.add.at(normal_matrix, (stage, stage), weights)
        np.add.at(normal_matrix, (stage, neighbour), -weights)
        np.add.at(rhs, stage, sign * weights * kms)
    positions = np.linalg.solve(normal_matrix, rhs)
    min_positions = np.full(len(codes), np.inf)
    np.minimum.at(min_positions, component, positions)
    return pa.table(
        {
            "route_ucode": pa.repeat(pairs["route_ucode"][0], len(codes)),
            "stage_code": codes,
            "piece": codes[component],
            "fitted_km": positions - min_positions[component],
        }
    )
