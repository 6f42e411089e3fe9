"""Reports, integrity checks, bulk updates and streaming for flight bookings on Apache Spark."""

from skyledger.session import build_session
from skyledger.sources.database import Database

__all__ = ["Database", "build_session"]
