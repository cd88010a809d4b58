"""Market data ingestion, trading features and opportunity scoring on Apache Spark."""

from spreadscout.operators.features import FeatureSet
from spreadscout.plans.runs import Run
from spreadscout.session import build_session
from spreadscout.settings import Fees, Settings
from spreadscout.sources.landing import Landing
from spreadscout.sources.warehouse import Warehouse

__all__ = [
    "FeatureSet",
    "Fees",
    "Landing",
    "Run",
    "Settings",
    "Warehouse",
    "build_session",
]
