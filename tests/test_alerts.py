from muletrace.functions.reasons import explanation
from muletrace.operators.alerts import (
    evidence_summary,
    sar_candidates,
    suspicious_networks,
)
from tests.support import table, to_sorted_tuples

BASELINE_FEATURES = {
    "scc_id": 0,
    "scc_size": 1,
    "in_degree": 0,
    "out_degree": 0,
    "label": 0,
    "sub_thr_rate_out": 0.0,
    "flow_imbalance": 0.0,
    "usd_in": 0.0,
    "usd_out": 0.0,
    "out_usd": 0.0,
    "out_per_hr": 0.0,
    "cross_ccy_rate": 0.0,
    "risk_score": 0.0,
}
SILVER_SCHEMA = "tx_id bigint, from_account string, to_account string"


def accounts(spark, **overrides_by_account):
    columns = ", ".join(
        f"{name} {'bigint' if isinstance(value, int) else 'double'}"
        for name, value in BASELINE_FEATURES.items()
    )
    return table(
        spark,
        f"account_id string, {columns}",
        *(
            (name, *(BASELINE_FEATURES | overrides).values())
            for name, overrides in overrides_by_account.items()
        ),
    )


def get_explanations(spark, **overrides_by_account):
    return dict(
        accounts(spark, **overrides_by_account)
        .select("account_id", explanation())
        .collect()
    )


def test_reasons_are_ordered_and_respect_thresholds(spark):
    not_triggered = dict(
        sub_thr_rate_out=0.2,
        out_degree=9,
        in_degree=9,
        flow_imbalance=0.1,
        usd_in=1,
        out_per_hr=5,
        cross_ccy_rate=0.3,
    )
    triggered = dict(
        scc_size=50,
        sub_thr_rate_out=0.625,
        out_degree=1200,
        in_degree=10,
        usd_in=1,
        out_per_hr=5.25,
        cross_ccy_rate=0.31,
    )
    assert get_explanations(
        spark, a=not_triggered, b=triggered, c={"scc_size": 51}
    ) == {
        "a": "elevated composite risk across multiple weak signals",
        "b": "member of a 50-account cycle-bearing network; 62% of outgoing payments just under reporting threshold; "
        "fan-out to 1200 counterparties; fan-in from 10 counterparties; near-perfect pass-through (outflow ~= inflow); "
        "high outbound velocity (5.2 tx/hr); frequent cross-currency movement",
        "c": "embedded in the graph core (dense strongly-connected region)",
    }


def test_number_formatting_matches_python(spark):
    features = {
        f"a{n}": {
            "sub_thr_rate_out": n / 400,
            "out_per_hr": n / 20 + 1000 * (n % 3) + 1,
        }
        for n in range(81, 401)
    }
    for account, text in get_explanations(spark, **features).items():
        assert text.startswith(f"{features[account]['sub_thr_rate_out']:.0%} of")
        assert f"({features[account]['out_per_hr']:.1f} tx/hr)" in text


def test_evidence_is_attributed_to_sender_first_and_sorted_numerically(spark):
    silver = table(
        spark,
        SILVER_SCHEMA,
        *((tx_id, "a", "b") for tx_id in range(8, 14)),
        (20, None, "c"),
        (21, "c", "c"),
        (22, "x", "y"),
    )
    summary = evidence_summary(silver, accounts(spark, a={}, b={}, c={}))
    assert to_sorted_tuples(summary) == [
        ("a", 6, "8,9,10,11,12"),
        ("b", 0, ""),
        ("c", 2, "20,21"),
    ]


def test_sar_queue_breaks_ties_by_account_and_reports_only_small_networks(spark):
    scored_df = accounts(
        spark,
        d={"risk_score": 0.5},
        c={
            "risk_score": 0.9,
            "scc_id": 7,
            "scc_size": 50,
            "usd_in": 2,
            "usd_out": 3,
            "out_usd": 3,
            "label": 1,
        },
        b={"risk_score": 0.5, "scc_id": 8, "scc_size": 51},
        a={"risk_score": 0.1, "scc_id": 7, "scc_size": 50, "out_usd": 4},
    )
    queue = sar_candidates(
        scored_df, scored_df, table(spark, SILVER_SCHEMA, (1, "d", "b")), k=2
    )

    assert to_sorted_tuples(queue.drop("explanation")) == [
        ("SAR-00001", "c", 7, 0.9, 5, "", "new", 1),
        ("SAR-00002", "b", -1, 0.5, 0, "1", "new", 0),
    ]
    assert to_sorted_tuples(suspicious_networks(scored_df, scored_df)) == [
        (7, "a", 2, 7, 0.5, 0.9, 1, "CYCLE-BEARING")
    ]
