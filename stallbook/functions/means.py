"""Division-free comparisons against a mean, so thresholds such as a 30% drop are evaluated exactly."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from stallbook.functions.money import ratio


def mean_parts(measure: str, window: WindowSpec) -> Column:
    """Return the sum and count of non-null values over a window, as a struct for `Mean.of`."""
    return F.struct(
        F.sum(measure).over(window).alias("total"),
        F.count(measure).over(window).alias("count"),
    )


@dataclass(frozen=True, eq=False)
class Mean:
    """A mean represented by its exact sum and count."""

    total: Column
    count: Column

    @classmethod
    def of(cls, column: str) -> Self:
        """Build a `Mean` from a struct column produced by `mean_parts`."""
        return cls(F.col(column)["total"], F.col(column)["count"])

    @property
    def value(self) -> Column:
        """The mean as a double, or null if there are no values."""
        return ratio(self.total, self.count)

    def scaled_shortfall(self, measure: Column) -> Column:
        """Return (mean - measure) * count, which avoids division and stays exact."""
        return self.total - measure * self.count

    def shortfall(self, measure: Column) -> Column:
        """Return mean - measure as a double."""
        return ratio(self.scaled_shortfall(measure), self.count)

    def drop(self, measure: Column) -> Column:
        """Return (mean - measure) / mean, or null if the mean is null or 0."""
        return ratio(self.scaled_shortfall(measure), self.total)

    def rise(self, measure: Column) -> Column:
        """Return (measure - mean) / mean, or null if the mean is null or 0."""
        return ratio(-self.scaled_shortfall(measure), self.total)

    def drop_reaches(self, measure: Column, threshold_pct: int) -> Column:
        """Check whether `drop` is defined and at least `threshold_pct` percent. Never null."""
        return self._reaches(self.scaled_shortfall(measure), threshold_pct)

    def rise_reaches(self, measure: Column, threshold_pct: int) -> Column:
        """Check whether `rise` is defined and at least `threshold_pct` percent. Never null."""
        return self._reaches(-self.scaled_shortfall(measure), threshold_pct)

    def is_undercut(self, measure: Column, threshold_pct: int) -> Column:
        """Check whether the measure is strictly below `threshold_pct` percent of the mean. Never null."""
        return F.coalesce(
            measure * self.count * 100 < self.total * threshold_pct, F.lit(False)
        )

    def equals(self, other: Self) -> Column:
        """Compare two means using null-safe equality."""
        return (self.total * other.count).eqNullSafe(other.total * self.count)

    def _reaches(self, difference: Column, threshold_pct: int) -> Column:
        margin = difference * 100 - self.total * threshold_pct
        meets_threshold = F.when(self.total > 0, margin >= 0).when(
            self.total < 0, margin <= 0
        )
        return F.coalesce(meets_threshold, F.lit(False))
