"""Scaling numeric features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bround, lit, when

from tallyloom.functions.values import finite
from tallyloom.operators.profiling import describe

# A recentred feature's standard deviation is its original mean divided by this ratio.
MEAN_TO_SPREAD_RATIO = 4.1


@dataclass(frozen=True)
class Scaler:
    """A scaler fitted to one column. Its expressions work on any DataFrame and return null for non-finite values."""

    column: str
    mean: float | None
    deviation: float | None
    minimum: float | None
    maximum: float | None

    def by_deviation(self) -> Column:
        """Divide by the sample standard deviation without centring; 0 for a constant feature."""
        return self._value / self.deviation if self.deviation else self._constant(0.0)

    def into_range(
        self, low: float, high: float, decimals: int | None = None
    ) -> Column:
        """Min-max scale to ``[low, high]``, optionally rounding half to even at ``decimals`` places."""
        if self.minimum == self.maximum:
            return self._constant(float(low))
        scaled = (self._value - self.minimum) / (self.maximum - self.minimum) * (
            high - low
        ) + low
        return scaled if decimals is None else bround(scaled, decimals)

    def recentred(self, target_mean: float) -> Column:
        """Rescale to ``target_mean`` with a standard deviation proportional to the original mean; null if constant."""
        if not self.deviation:
            return lit(None).cast("double")
        return (self._value - self.mean) / self.deviation * (
            self.mean / MEAN_TO_SPREAD_RATIO
        ) + target_mean

    @property
    def _value(self) -> Column:
        return finite(self.column).cast("double")

    def _constant(self, value: float) -> Column:
        return when(self._value.isNotNull(), value)


def fit_scalers(df: DataFrame, columns: Sequence[str]) -> dict[str, Scaler]:
    """Fit a scaler for each column in one pass, ignoring non-finite values."""
    stats_df = describe(df, columns).select(
        "column_name", "mean_value", "stddev_value", "min_value", "max_value"
    )
    return {row.column_name: Scaler(*row) for row in stats_df.collect()}
