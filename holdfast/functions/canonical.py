"""Normalization of raw event types and plan codes to canonical names."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, translate, when

TRIAL_START = "trial_start"
UPGRADE_PRO = "upgrade_pro"
CANCEL = "cancel"

DASHBOARD_VIEW = "dashboard_view"
SMS_SENT = "sms_sent"
SMS_FAILED = "sms_failed"
INTEGRATION_ERROR = "integration_error"

ACTIVITY_TYPES = (DASHBOARD_VIEW, SMS_SENT, SMS_FAILED, INTEGRATION_ERROR)
SMS_TYPES = (SMS_SENT, SMS_FAILED)
FAILURE_TYPES = (INTEGRATION_ERROR, SMS_FAILED)

# Maps each canonical name to a regex searched for in the raw value. The first match wins.
SUBSCRIPTION_TYPE_RULES = {
    CANCEL: "cancel",
    TRIAL_START: "trial",
    UPGRADE_PRO: "upgrade|subscription.start",
}
PLAN_TIER_RULES = {"pro": "pro", "free": "free"}
APP_TYPE_RULES = {
    DASHBOARD_VIEW: "dashboard",
    SMS_FAILED: "sms.failed|smsfail",
    SMS_SENT: "sms.sent|smssent",
    INTEGRATION_ERROR: "integration",
}

# Maps each billing event to the subscription state it transitions a merchant to.
PLAN_STATES = {TRIAL_START: "trial", UPGRADE_PRO: "pro", CANCEL: "cancelled"}


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def first_matching_rule(text: Column, rules: Mapping[str, str]) -> Column:
    """Return the name of the first rule matching ``text`` (ASCII case-insensitive), or null.

    Values that are already canonical are returned as is, so most rows skip regex matching.
    """
    matched = when(text.isin(*rules), text)
    for name, pattern in rules.items():
        matched = matched.when(text.rlike(f"(?is){pattern}"), name)
    return matched


def canonical_subscription_type(raw_type: Column) -> Column:
    """Normalize a billing event type. Values that match no rule are only lowercased."""
    return coalesce(
        first_matching_rule(raw_type, SUBSCRIPTION_TYPE_RULES), ascii_lower(raw_type)
    )


def canonical_app_type(raw_type: Column) -> Column:
    """Normalize an app event type. Values that match no rule are only lowercased."""
    return coalesce(
        first_matching_rule(raw_type, APP_TYPE_RULES), ascii_lower(raw_type)
    )


def plan_tier(plan_code: Column) -> Column:
    """Map a plan code to ``pro`` or ``free``, or to null for any other plan."""
    return first_matching_rule(plan_code, PLAN_TIER_RULES)


def plan_state(event_type: Column) -> Column:
    """Map a canonical billing event to its resulting state, or null if it causes no transition."""
    return coalesce(
        *(when(event_type == name, state) for name, state in PLAN_STATES.items())
    )
