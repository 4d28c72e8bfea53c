"""Derived tables stored alongside the seven core tables. Resets and erasures must cover these too."""

from __future__ import annotations

from dinemart.plans.maintenance.rollback import WITHDRAWN_VISITS
from dinemart.schemas import PLACE_LISTS, USER_PROFILES
from dinemart.streaming.aggregates import (
    CUISINE_TOTALS,
    CUISINE_WINDOWS,
    CURRENT_TOP_PLACES,
    VISIT_GAPS,
)
from dinemart.streaming.alerts import ALERTS, FIRST_DESCRIPTIONS
from dinemart.streaming.documents import ledger_of
from dinemart.streaming.intake import INTAKE_LOG

SIDE_TABLES = (
    INTAKE_LOG,
    *map(ledger_of, (USER_PROFILES, *PLACE_LISTS)),
    CUISINE_TOTALS,
    CURRENT_TOP_PLACES,
    CUISINE_WINDOWS,
    VISIT_GAPS,
    ALERTS,
    FIRST_DESCRIPTIONS,
    WITHDRAWN_VISITS,
)
