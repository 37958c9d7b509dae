"""Order warehouse, seller KPIs and revenue monitoring for a multi-seller marketplace, built on Apache Spark."""

from stallbook.days import ALL_DAYS, DateRange
from stallbook.session import build_session
from stallbook.sources.warehouse import Warehouse

__all__ = ["ALL_DAYS", "DateRange", "Warehouse", "build_session"]
