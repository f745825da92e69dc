"""Late-payment risk analytics for invoices, on Apache Spark."""

from payrisk.session import build_session
from payrisk.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
