"""Validate daily extracts and maintain a change log between them using Spark."""

from snapledger.contract import Contract
from snapledger.field_types import Rules
from snapledger.plans.backfill import backfill
from snapledger.plans.load import NEWEST_RUN, LoadJob, LoadRun
from snapledger.session import start_session

__all__ = [
    "NEWEST_RUN",
    "Contract",
    "LoadJob",
    "LoadRun",
    "Rules",
    "backfill",
    "start_session",
]
