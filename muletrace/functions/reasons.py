"""Human-readable alert reasons for investigators, and the rules that trigger them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    format_string,
    lit,
    rint,
    when,
)

# Thresholds for the reason rules.
MAX_SMALL_NETWORK_SIZE = 50
STRUCTURING_SHARE_THRESHOLD = 0.2
FAN_COUNTERPARTY_THRESHOLD = 10
MAX_PASS_THROUGH_IMBALANCE = 0.1
TRANSFERS_PER_HOUR_THRESHOLD = 5
CROSS_CURRENCY_SHARE_THRESHOLD = 0.3

# Message templates, in the order they appear on an alert.
REASON_TEMPLATES = {
    "small_cycle": "member of a %s-account cycle-bearing network",
    "core": "embedded in the graph core (dense strongly-connected region)",
    "structuring": "%s%% of outgoing payments just under reporting threshold",
    "fan_out": "fan-out to %s counterparties",
    "fan_in": "fan-in from %s counterparties",
    "pass_through": "near-perfect pass-through (outflow ~= inflow)",
    "velocity": "high outbound velocity (%s tx/hr)",
    "cross_currency": "frequent cross-currency movement",
}
FALLBACK_REASON_TEXT = "elevated composite risk across multiple weak signals"

# "small_cycle" and "core" are mutually exclusive.
MAX_REASONS = len(REASON_TEMPLATES) - 1


class Reason(NamedTuple):
    """The trigger condition for a reason and the values for its message template."""

    applies: Column
    figures: tuple[Column, ...] = ()


def in_small_network() -> Column:
    """Return whether the account is on a cycle in a component small enough to investigate as one case."""
    return col("scc_size").between(2, MAX_SMALL_NETWORK_SIZE)


def is_structuring() -> Column:
    """Return whether a significant share of the account's payments is just under the reporting threshold."""
    return col("sub_thr_rate_out") > STRUCTURING_SHARE_THRESHOLD


def is_pass_through() -> Column:
    """Return whether the account's outflow roughly equals its inflow."""
    return (col("flow_imbalance") < MAX_PASS_THROUGH_IMBALANCE) & (
        col("usd_in") + col("usd_out") > 0
    )


def build_reason_rules() -> dict[str, Reason]:
    """Build the reason rules, keyed by name, from the behaviour features, vertex degrees and ``scc_size``."""
    # rint and format_number round half to even, whereas format_string would round half up.
    sub_threshold_pct = rint(col("sub_thr_rate_out") * 100).cast("long")
    hourly_rate = call_function("format_number", col("out_per_hr"), lit("0.0"))
    return {
        "small_cycle": Reason(in_small_network(), (col("scc_size"),)),
        "core": Reason(col("scc_size") > MAX_SMALL_NETWORK_SIZE),
        "structuring": Reason(is_structuring(), (sub_threshold_pct,)),
        "fan_out": Reason(
            col("out_degree") >= FAN_COUNTERPARTY_THRESHOLD, (col("out_degree"),)
        ),
        "fan_in": Reason(
            col("in_degree") >= FAN_COUNTERPARTY_THRESHOLD, (col("in_degree"),)
        ),
        "pass_through": Reason(is_pass_through()),
        "velocity": Reason(
            col("out_per_hr") > TRANSFERS_PER_HOUR_THRESHOLD, (hourly_rate,)
        ),
        "cross_currency": Reason(
            col("cross_ccy_rate") > CROSS_CURRENCY_SHARE_THRESHOLD
        ),
    }


def count_reasons() -> Column:
    """Count the reasons that apply to an account."""
    return sum(
        (reason.applies.cast("int") for reason in build_reason_rules().values()), lit(0)
    )


def explanation() -> Column:
    """Concatenate the applicable reasons into one message, or return the fallback text if none apply."""
    clauses = [
        when(reason.applies, format_string(REASON_TEMPLATES[name], *reason.figures))
        for name, reason in build_reason_rules().items()
    ]
    return when(count_reasons() > 0, concat_ws("; ", *clauses)).otherwise(
        FALLBACK_REASON_TEXT
    )
