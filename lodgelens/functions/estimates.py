"""Estimate stays and spending from reviews, since booking data isn't published."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class StayModel:
    """Assumptions behind the estimates: the fraction of stays reviewed and the length of a stay."""

    review_rate: float = 0.7
    nights_per_stay: float = 3

    def nights_per_year(self) -> Column:
        """Estimate a listing's annual booked nights from ``reviews_per_month``."""
        return F.col("reviews_per_month") * 12 / self.review_rate * self.nights_per_stay

    def spend_per_year(self) -> Column:
        """Estimate annual guest spend on a listing from ``reviews_per_month`` and ``price``."""
        return self.nights_per_year() * F.col("price")

    def spend(self, nightly_price_sum: Column) -> Column:
        """Estimate spend for a set of reviews from the sum of their listings' nightly prices."""
        return nightly_price_sum * self.nights_per_stay / self.review_rate


DEFAULT_STAY_MODEL = StayModel()


def amount_desc(amount_col: str) -> Column:
    """Sort amounts descending, rounding off floating-point error caused by summation order."""
    return F.round(amount_col, 6).desc_nulls_last()
