"""Brute-force reference implementations of each query, written in plain Python independently of the library."""

from tests.brute_force import loads, reports, steps
from tests.brute_force.tables import EXPECTED, Tables

__all__ = ["EXPECTED", "Tables", "loads", "reports", "steps"]
