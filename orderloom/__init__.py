"""Spark jobs that audit, clean, load and report on a shop's customers and orders."""

from orderloom.sources.tables import Source
from orderloom.sources.warehouse import Warehouse

__all__ = ["Source", "Warehouse"]
