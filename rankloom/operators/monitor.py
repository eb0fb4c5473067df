"""Combine metrics into a single model selection score and detect when it improves."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from rankloom.functions import sql
from rankloom.storage import materialize

Metrics = Mapping[str, float | None]


@dataclass(frozen=True)
class MetricMonitor:
    """A weighted sum of metrics, to be maximised or minimised. A missing metric counts as 0."""

    weights: Mapping[str, float]
    mode: str = "max"
    min_delta: float = 1e-6

    def __post_init__(self) -> None:
        if self.mode not in ("max", "min"):
            raise ValueError(f"unknown monitor_mode {self.mode!r}; use 'max' or 'min'")

    @classmethod
    def from_config(cls, config: Mapping[str, Any]) -> MetricMonitor:
        monitor = config.get("monitor", "AUC")
        weights = {monitor: 1} if isinstance(monitor, str) else monitor
        return cls(weights, config.get("monitor_mode", "max"))

    def value(self, metrics: Metrics) -> float:
        return float(
            sum((metrics.get(name) or 0) * w for name, w in self.weights.items())
        )

    def improves(self, value: float, best: float | None) -> bool:
        if best is None:
            return True
        delta = value - best if self.mode == "max" else best - value
        return delta >= self.min_delta and delta > 0

    def judge(self, results: DataFrame, order_col: str) -> DataFrame:
        """Add `monitor`, `improved` and `is_best` to `results`, which has one row per finished run.

        Each run is compared with the most recent earlier run that improved. This is inherently
        sequential, so it runs on the driver using one value per run.
        """
        terms = [
            f"coalesce({sql.quote(name)}, 0D) * {sql.literal(float(weight))}"
            for name, weight in self.weights.items()
        ]
        runs = materialize(results.selectExpr("*", f"{' + '.join(terms)} AS monitor"))
        improved_runs, best = [], None
        for run, value in sorted(runs.select(order_col, "monitor").collect()):
            if self.improves(value, best):
                improved_runs.append(run)
                best = value
        return runs.selectExpr(
            "*",
            f"{sql.is_in(sql.quote(order_col), improved_runs)} AS improved",
            f"{sql.is_in(sql.quote(order_col), improved_runs[-1:])} AS is_best",
        )
