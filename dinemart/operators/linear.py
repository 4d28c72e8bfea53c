"""Solver for large sparse linear systems whose matrix-vector products are computed with joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinemart.operators.joins import union_all
from dinemart.session import materialise, release_materialised

STEPS_PER_CYCLE = 6


def solve_fixed_point(
    nodes: DataFrame, matvec: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Solve ``value = constant + matvec(value)`` and return the ``value`` of each ``node``.

    ``nodes`` has ``node``, ``constant`` and ``tolerance``, the maximum absolute residual at that node.
    ``matvec`` takes and returns a DataFrame of ``node`` and ``value``; it must be linear and converge
    to zero under repeated application. Nodes missing from its output are treated as 0.

    Plain fixed-point iteration sums repeated applications of ``matvec`` to the residual. Each cycle
    instead computes a few of these terms and adds the linear combination that minimises the residual
    (restarted GMRES), which saves most passes over the data. Only their inner products are collected.
    If a cycle fails to halve the residual, the solver falls back to plain iteration, which cannot stall.
    """
    state = nodes.select(
        "node",
        "tolerance",
        F.lit(0.0).alias("value"),
        F.col("constant").alias("residual"),
    )
    state = basis = materialise(state)
    use_gmres, prev_norm = True, np.inf
    while True:
        unconverged_count, norm = state.agg(
            F.count_if(F.abs("residual") > F.col("tolerance")),
            F.sqrt(F.sum(F.col("residual") ** 2)),
        ).first()
        if not unconverged_count:
            return state.select("node", "value")
        if not np.isfinite(norm):
            raise ArithmeticError("the iteration diverges")
        use_gmres = use_gmres and norm < prev_norm / 2
        prev_norm = norm

        prev_basis, (basis, terms) = basis, _with_krylov_basis(state, matvec)
        release_materialised(prev_basis)
        deltas = [term - next_term for term, next_term in pairwise(terms)]
        coefficients = (
            _least_squares(basis, deltas, terms[0])
            if use_gmres
            else [1.0] * len(deltas)
        )
        state = basis.select(
            "node",
            "tolerance",
            (F.col("value") + _linear_combination(coefficients, terms[:-1])).alias(
                "value"
            ),
            (terms[0] - _linear_combination(coefficients, deltas)).alias("residual"),
        )


def _with_krylov_basis(
    state: DataFrame, matvec: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, list[Column]]:
    """Add a column per repeated application of ``matvec`` to the residual; return the state and basis columns."""
    term, terms = state.select("node", F.col("residual").alias("value")), {}
    for step in range(STEPS_PER_CYCLE):
        term = terms[f"term_{step}"] = materialise(matvec(term))
    frames = [
        state,
        *(term.withColumnRenamed("value", name) for name, term in terms.items()),
    ]
    basis_cols = ["residual", *terms]
    sums = (
        F.coalesce(F.sum(name), F.lit(0.0)).alias(name)
        for name in ("tolerance", "value", *basis_cols)
    )
    basis = materialise(union_all(frames).groupBy("node").agg(*sums))
    release_materialised(*terms.values())
    return basis, [F.col(name) for name in basis_cols]


def _least_squares(
    df: DataFrame, columns: Sequence[Column], target: Column
) -> list[float]:
    """Return the least-squares coefficients for fitting ``columns`` to ``target``."""
    inner_products = df.agg(
        *(F.sum(a * b) for a in columns for b in (*columns, target))
    ).first()
    normal_equations = np.array(inner_products, dtype=float).reshape(len(columns), -1)
    return np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-14
    )[0].tolist()


def _linear_combination(
    coefficients: Sequence[float], columns: Sequence[Column]
) -> Column:
    return sum(
        (
            coefficient * column
            for coefficient, column in zip(coefficients, columns, strict=True)
        ),
        F.lit(0.0),
    )
