"""Clickstream sessionization, a day-partitioned session table and reports, built on PySpark."""

from sessionflow.operators.sessionize import sessionize
from sessionflow.operators.timing import timed, timed_log
from sessionflow.rule import SessionRule
from sessionflow.runtime import session_builder
from sessionflow.sources.event_csv import read_event_csv
from sessionflow.table.load import load_csv, load_events
from sessionflow.table.session_table import SessionTable

__all__ = [
    "SessionRule",
    "SessionTable",
    "load_csv",
    "load_events",
    "read_event_csv",
    "session_builder",
    "sessionize",
    "timed",
    "timed_log",
]
