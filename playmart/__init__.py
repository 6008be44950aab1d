"""A music streaming data warehouse on Spark that loads JSON feeds into a star schema for analytics."""

from playmart.plans.etl import reset_warehouse, run_etl
from playmart.session import get_session
from playmart.warehouse import Warehouse

__all__ = ["Warehouse", "get_session", "reset_warehouse", "run_etl"]
