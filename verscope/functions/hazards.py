"""Proportional-hazards regression for groups of any size.

Rows are sorted by group and duration once and stay in their partitions. Who is still at risk at a
duration are the rows from there on, so each Newton round needs the partitions' totals, and then the
running sums inside each partition on top of the totals behind it. Only such sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verscope.session import settled

ROUNDS = 50
PRECISE = 1e-10

Rows = tuple[np.ndarray, np.ndarray, np.ndarray]


def moments(x: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Each row's hazard, and its products with the factors and with their pairs."""
    hazard = np.exp(x @ coefficients)[:, None]
    return np.hstack([hazard, hazard * x, hazard * (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)])


def slopes(rows: Rows, coefficients: np.ndarray, behind: np.ndarray) -> np.ndarray:
    """Likelihood, gradient and information of a partition's events; `behind` are the moments of later partitions."""
    time, event, x = rows
    at_risk = np.cumsum(moments(x, coefficients)[::-1], axis=0)[::-1] + behind
    k = x.shape[1]
    risk = at_risk[np.searchsorted(time, time[event])]
    mean, pairs = risk[:, 1 : k + 1] / risk[:, :1], risk[:, k + 1 :] / risk[:, :1]
    likelihood = (x[event] @ coefficients - np.log(risk[:, 0])).sum()
    return np.concatenate([[likelihood], (x[event] - mean).sum(axis=0), pairs.sum(axis=0) - (mean.T @ mean).ravel()])


def per_partition(rows: DataFrame, compute: Callable[[int, str, Rows], np.ndarray]) -> list[tuple[int, str, np.ndarray]]:
    """(partition, group, compute's numbers) for each group in each partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if sum(map(len, held)):
            group, time, event, *factors = (column.to_numpy() for column in pa.Table.from_batches(held).columns)
            x, part = np.stack(factors, axis=1), TaskContext.get().partitionId()
            names, first = np.unique(group.astype(str), return_index=True)
            cuts = np.append(np.sort(first), len(group))
            for start, end in zip(cuts, cuts[1:]):
                numbers = compute(part, group[start], (time[start:end], event[start:end], x[start:end]))
                yield pa.RecordBatch.from_pylist([{"part": part, "name": group[start], "numbers": numbers.tolist()}])

    found = rows.mapInArrow(run, "part long, name string, numbers array<double>").collect()
    return [(row.part, row.name, np.array(row.numbers)) for row in found]


def proportional_hazards(df: DataFrame, group: str, duration: str, observed: str, factors: list[str]) -> DataFrame:
    """How much each factor raises the rate of events, per group: n, events, coefficient and std_error.

    Ties share one risk set (Breslow). The likelihood is lowered by half the coefficients' squares,
    so they are finite in any group: 0 with an error of 1 where nothing happened.
    """
    columns = [F.col(duration).alias("t"), F.col(observed).alias("event"), *(F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(factors))]
    rows = settled(df.select(F.col(group).alias("name"), *columns).repartitionByRange("name", "t").sortWithinPartitions("name", "t"))
    sizes = {row.name: (row.n, row.events) for row in rows.groupBy("name").agg(F.count("*").alias("n"), F.count_if("event").alias("events")).collect()}
    k = len(factors)
    best = {name: (-np.inf, np.zeros(k), np.eye(k)) for name in sizes}  # penalised likelihood, coefficients, information
    tried = {name: np.zeros(k) for name in sizes}
    steps = {name: np.zeros(k) for name in sizes}
    for _ in range(ROUNDS if sizes else 0):
        totals = per_partition(rows, lambda part, name, own: moments(own[2], tried[name]).sum(axis=0))
        behind = {(part, name): sum((m for p, n, m in totals if n == name and p > part), np.zeros(1 + k + k * k)) for part, name, _ in totals}
        sums = {name: np.zeros(1 + k + k * k) for name in tried}
        for _, name, numbers in per_partition(rows, lambda part, name, own: slopes(own, tried[name], behind[part, name])):
            sums[name] += numbers
        for name, numbers in sums.items():
            b = tried[name]
            value = numbers[0] - b @ b / 2
            if value >= best[name][0] - PRECISE * (1 + abs(value)):
                information = numbers[k + 1 :].reshape(k, k) + np.eye(k)
                best[name] = value, b, information
                steps[name] = np.linalg.solve(information, numbers[1 : k + 1] - b)
            else:  # too far: try half the step
                steps[name] = steps[name] / 2
            tried[name] = best[name][1] + steps[name]
        if max(np.abs(step).max() for step in steps.values()) < PRECISE:
            break
    found = [
        (name, factor, *sizes[name], float(b), float(error)) for name, (_, coefficients, information) in best.items()
        for factor, b, error in zip(factors, coefficients, np.sqrt(np.diag(np.linalg.inv(information))))
    ]
    return df.sparkSession.createDataFrame(found, f"{group} string, factor string, n bigint, events bigint, coefficient double, std_error double")
