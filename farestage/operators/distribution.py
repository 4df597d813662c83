"""Trip distribution models: Furness balancing and the gravity model."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, covar_pop, lit, log

from farestage import fields
from farestage.functions import ticket
from farestage.functions.arithmetic import is_finite
from farestage.operators.flows import PAIR_KEYS
from farestage.scratch import LoopScratch, materialize

BALANCING_ITERATIONS = 20

_EXPONENT_COLUMNS = ("origin_power", "destination_power", "distance_power")

# Below this variance, a log variable (or a unit-norm linear combination of several) is constant
# up to rounding error.
_MIN_VARIANCE = 1e-12


def balance_to_totals(
    seed_matrix: DataFrame, pairs: DataFrame, sweeps: int = BALANCING_ITERATIONS
) -> DataFrame:
    """Rescale seed counts to the origin and destination totals of ``pairs`` (Furness method).

    Each iteration scales every origin to its total, then every destination. A balanced count is the
    seed count times an origin factor and a destination factor, so only the factors are updated.
    Pairs with no seed count, or with no current traffic at one of their endpoints, are dropped.
    """
    if sweeps < 1:
        raise ValueError("sweeps must be at least 1")
    pairs = materialize(pairs.filter(col("ticket_count") > 0))
    cells = seed_matrix.groupBy(PAIR_KEYS).agg(
        F.sum("passenger_count").alias("stored_count")
    )
    cells = materialize(_with_totals(cells.filter(col("stored_count") > 0), pairs))

    def fit_factors(key: str, scaled: DataFrame) -> DataFrame:
        scaled_total = F.sum(col("stored_count") * col("factor"))
        factor = (F.max(f"{key}_total") / scaled_total).alias("factor")
        # Materialize the factors, or Spark estimates them as the larger side and broadcasts cells.
        return materialize(scaled.groupBy(key).agg(factor))

    scaled, scratch = cells.withColumn("factor", lit(1.0)), LoopScratch(
        cells.sparkSession
    )
    for _ in range(sweeps):
        with scratch.step():
            origins = fit_factors("from_stage", scaled)
            scaled = cells.join(
                fit_factors("to_stage", cells.join(origins, "from_stage")), "to_stage"
            )
    balanced = col("stored_count") * (col("factor") * col("origin_factor"))
    return scaled.join(
        origins.toDF("from_stage", "origin_factor"), "from_stage"
    ).select(*PAIR_KEYS, "stored_count", balanced.alias("balanced_count"))


def fit_gravity_model(tickets: DataFrame) -> DataFrame:
    """Fit a log-log regression of pair counts on origin total, destination total and distance.

    Spark aggregates the pairs to means and covariances, leaving three equations for the driver.
    All columns except ``n_pairs`` are null if there is no unique solution.
    """
    kms = col(fields.KMS)
    pairs = materialize(
        tickets.dropna(subset=fields.TICKET_NO)
        .filter(
            (col(fields.ORIGIN) != col(fields.DESTINATION)) & is_finite(kms) & (kms > 0)
        )
        .groupBy(ticket.origin(), ticket.destination())
        .agg(count("*").alias("ticket_count"), avg(kms).alias("kms"))
    )
    logs = [
        log(name)
        for name in ("from_stage_total", "to_stage_total", "kms", "ticket_count")
    ]
    covariances = array([array([covar_pop(a, b) for b in logs]) for a in logs])
    moments = _with_totals(pairs, pairs).agg(
        count("*"), array(*map(avg, logs)), covariances
    )
    n_pairs, means, covariances = moments.first()
    model = (
        _solve_least_squares(np.array(means), np.array(covariances)) if n_pairs else {}
    )
    return tickets.sparkSession.range(1, numPartitions=1).select(
        lit(n_pairs).cast("long").alias("n_pairs"),
        *(
            lit(model.get(name)).cast("double").alias(name)
            for name in ("intercept", *_EXPONENT_COLUMNS, "r_squared")
        ),
    )


def _with_totals(df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join each row to its origin and destination ticket totals from ``pairs``."""
    for key in PAIR_KEYS:
        df = df.join(
            pairs.groupBy(key).agg(F.sum("ticket_count").alias(f"{key}_total")), key
        )
    return df


def _solve_least_squares(
    means: np.ndarray, covariances: np.ndarray
) -> dict[str, float | None]:
    """Regress the last variable on the others; return ``{}`` if there is no unique solution."""
    cov_xx = covariances[:-1, :-1]
    cov_xy = covariances[:-1, -1]
    var_y = covariances[-1, -1]
    if (
        not np.isfinite(covariances).all()
        or np.linalg.eigvalsh(cov_xx).min() < _MIN_VARIANCE
    ):
        return {}
    exponents = np.linalg.solve(cov_xx, cov_xy)
    return {
        "intercept": float(means[-1] - means[:-1] @ exponents),
        **dict(zip(_EXPONENT_COLUMNS, exponents.tolist())),
        "r_squared": (
            float(cov_xy @ exponents / var_y) if var_y > _MIN_VARIANCE else None
        ),
    }
