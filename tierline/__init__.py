"""Tierline builds validated sales metrics from raw customer and order tables on Apache Spark."""

from tierline.session import build_session
from tierline.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
