import random
from datetime import timedelta
from itertools import permutations

from muletrace.graph.typologies import (
    SchemeRules,
    describe_schemes,
    find_schemes,
    find_relayed_transfers,
)
from muletrace.operators.cleaning import clean_and_number
from muletrace.queries.evaluation import typology_detection, typology_detection_scores
from muletrace.session import clone_session
from tests.shuffles import measure_shuffle_bytes
from tests.support import NOON, assert_same_rows, feed, keyed, make_transfer, table


def make_transfer_chain(accounts, usd, interval_hours=1):
    """Build transfers between consecutive accounts, `interval_hours` apart, reducing the amount by 2% per hop."""
    hops = enumerate(zip(accounts, accounts[1:]))
    return [
        make_transfer(
            *account_pair, usd * 0.98**hop, NOON + timedelta(hours=interval_hours * hop)
        )
        for hop, account_pair in hops
    ]


def test_detects_and_classifies_each_injected_typology(spark, fx_rates):
    injected_schemes = {
        "CYCLE": make_transfer_chain([f"c{n % 30}" for n in range(31)], 9000),
        "DOUBLE CYCLE": make_transfer_chain(["d", "d1", "d2", "d"], 9000)
        + make_transfer_chain(["d", "d3", "d4", "d"], 4000),
        "SCATTER-GATHER": [
            hop
            for n in range(1, 4)
            for hop in make_transfer_chain(["s", f"s{n}", "g"], 2000 * n)
        ],
        "GATHER-SCATTER": [
            hop
            for n in range(1, 4)
            for hop in make_transfer_chain([f"in{n}", "m", f"out{n}"], 2000 * n)
        ],
        "RANDOM": make_transfer_chain(["w1", "w2", "w3", "w4"], 3000),
        "STACK": make_transfer_chain(["k1", "k2", "k3"], 9000),
        "BIPARTITE": [
            make_transfer(f"left{left}", f"right{right}", 9000.0)
            for left in range(2)
            for right in range(3)
        ],
        "FAN-OUT": [
            *(make_transfer("o", f"o{n}", 9000.0) for n in range(4)),
            make_transfer("o", "o9", None),
        ],
        "FAN-IN": [make_transfer(f"i{n}", "i", 9000.0) for n in range(4)],
    }
    routine_transfers = [
        make_transfer("shop", f"supplier{n}", 9000.0, NOON + timedelta(hours=6 * n))
        for n in range(12)
    ]
    small_transfers = [make_transfer("parent", f"child{n}", 50.0) for n in range(4)]
    edge_cases = [
        make_transfer("o", "o", 9000.0),
        make_transfer("o", None, 9000.0),
        make_transfer("o", "o8", 9000.0, None),
    ]
    transfers = feed(
        spark,
        *routine_transfers,
        *small_transfers,
        *edge_cases,
        *(transfer for scheme in injected_schemes.values() for transfer in scheme),
    )
    confirmed_transfer = (4, "FAN-OUT", "1_o", "1_o1", NOON)
    ground_truth = table(
        spark,
        "attempt_id bigint, typology string, src string, dst string, ts timestamp_ntz",
        confirmed_transfer,
        confirmed_transfer,
    )

    schemes = describe_schemes(
        find_schemes(clean_and_number(transfers, fx_rates)), ground_truth
    )

    expected = [
        (typology, len(scheme), *((4, 1) if typology == "FAN-OUT" else (None, 0)))
        for typology, scheme in injected_schemes.items()
    ]
    actual = schemes.select(
        "typology", "n_transfers", "attempt_id", "confirmed_transfers", "notable"
    )
    expected_benign = [
        ("FAN-OUT", len(routine_transfers), None, 0, True),
        ("FAN-OUT", len(small_transfers), None, 0, False),
    ]
    notable_typologies = ("CYCLE", "STACK", "BIPARTITE", "FAN-OUT", "FAN-IN")
    assert_same_rows(
        actual,
        [*((*row, row[0] in notable_typologies) for row in expected), *expected_benign],
    )


def test_detects_low_value_slow_and_long_running_schemes(spark, fx_rates):
    def make_fan_out(sender, count, interval_hours, usd=9000.0):
        return [
            make_transfer(
                sender,
                f"{sender}-{interval_hours}-{n}",
                usd,
                NOON + timedelta(hours=interval_hours * n),
            )
            for n in range(count)
        ]

    def make_cycle(prefix, usd, interval_hours=1):
        return make_transfer_chain(
            [f"{prefix}{n % 6}" for n in range(7)], usd, interval_hours
        )

    cycles = [
        *make_cycle("cheap", 900),
        *make_cycle("dipping", 1050),
        *make_cycle("slow", 9000, 25),
    ]
    fan_outs = [
        *make_fan_out("long", 24, 2),
        *make_fan_out("amid", 12, 0),
        *make_fan_out("amid", 6, 8, 40.0),
        *make_fan_out("endless", 30, 8),
    ]
    schemes = find_schemes(clean_and_number(feed(spark, *cycles, *fan_outs), fx_rates))
    ground_truth = table(
        spark,
        "attempt_id bigint, typology string, src string, dst string, ts timestamp_ntz",
    )

    assert_same_rows(
        describe_schemes(schemes, ground_truth).select(
            "first_account", "typology", "n_transfers", "duration_minutes"
        ),
        [
            ("1_cheap0", "CYCLE", 6, 5 * 60),
            ("1_dipping0", "CYCLE", 6, 5 * 60),
            ("1_slow0", "CYCLE", 6, 125 * 60),
            ("1_long", "FAN-OUT", 24, 46 * 60),
            ("1_amid", "FAN-OUT", 18, 40 * 60),
            *(
                ("1_endless", "FAN-OUT", size, (size - 1) * 8 * 60)
                for size in (18, 18, 12)
            ),
        ],
    )


def test_separate_long_fan_outs_from_same_account_are_not_merged(spark, fx_rates):
    start_times = {day: NOON + timedelta(days=day) for day in (0, 5)}
    fan_outs = [
        make_transfer(
            "shop", f"{day}-{n}", 50.0, start_times[day] + timedelta(hours=8 * n)
        )
        for day in start_times
        for n in range(7)
    ]
    schemes = find_schemes(clean_and_number(feed(spark, *fan_outs), fx_rates))
    assert [row["count"] for row in schemes.groupBy("scheme_id").count().collect()] == [
        7,
        7,
    ]


def test_relayed_transfers_match_brute_force(spark):
    rng = random.Random(0)
    rules = SchemeRules(max_hold=10)
    rows = [
        (
            n,
            *rng.sample("ABC", 2),
            float(rng.randrange(90, 125)),
            rng.randrange(-150, 150),
        )
        for n in range(400)
    ]
    transfers = table(
        spark,
        "tx_id long, from_account string, to_account string, amount_usd double, at long",
        *rows,
    )
    expected = {
        tx_id
        for (receipt_id, _, receiver, received_usd, received_at), (
            payment_id,
            sender,
            _,
            paid_usd,
            paid_at,
        ) in permutations(rows, 2)
        if receiver == sender
        and 0 < paid_at - received_at <= 10
        and received_usd * 0.95 <= paid_usd <= received_usd
        for tx_id in (receipt_id, payment_id)
    }
    assert 100 < len(expected) < 350
    assert keyed(find_relayed_transfers(transfers, rules), "tx_id").keys() == expected


def test_unmatched_transfers_are_not_shuffled_once_per_bucket(spark):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    num_transfers = 20_000
    account_exprs = (
        "hex(xxhash64(id)) AS from_account",
        "hex(xxhash64(if(id = 0, 1, -id))) AS to_account",
    )
    transfers = session.range(num_transfers).selectExpr(
        "id AS tx_id", *account_exprs, "1000 - sqrt(id) AS amount_usd", "id AS at"
    )
    relayed_by_id, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: keyed(find_relayed_transfers(transfers, SchemeRules()), "tx_id")
    )
    assert relayed_by_id.keys() == {0, 1}
    assert shuffle_bytes < 300 * num_transfers


def test_relay_matching_has_bounded_shuffle_bytes_per_transfer(spark):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    num_transfers = 20_000
    account_exprs = (
        "hex(xxhash64(id)) AS from_account",
        "hex(xxhash64(if(id = 0, 1, -id))) AS to_account",
    )
    transfers = session.range(num_transfers).selectExpr(
        "id AS tx_id", *account_exprs, "1000 - sqrt(id) AS amount_usd", "id AS at"
    )
    relayed_count, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: find_relayed_transfers(transfers, SchemeRules()).count()
    )
    assert relayed_count == 2
    assert shuffle_bytes < 170 * num_transfers


def test_detects_most_confirmed_attempts_in_sample(spark, sample_dir):
    scores = typology_detection_scores(spark, sample_dir).collect()
    total_attempts = sum(row.attempts for row in scores)
    assert sum(row.attempts_found for row in scores) > 0.9 * total_attempts
    assert sum(row.attempts_named for row in scores) > 0.6 * total_attempts


def test_top_notable_schemes_meet_minimum_precision_per_typology(
    spark, large_sample_dir
):
    precision_thresholds = {
        "FAN-IN": 0.25,
        "FAN-OUT": 0.35,
        "GATHER-SCATTER": 0.5,
        "STACK": 0.6,
        "RANDOM": 0.6,
    }
    precision_thresholds |= dict.fromkeys(
        ["BIPARTITE", "CYCLE", "DOUBLE CYCLE", "SCATTER-GATHER"], 0.9
    )
    schemes = typology_detection(spark, large_sample_dir).collect()
    schemes.sort(
        key=lambda scheme: (scheme.notable * scheme.n_transfers, scheme.total_usd),
        reverse=True,
    )
    for typology, min_precision in precision_thresholds.items():
        confirmed = [
            scheme.confirmed_transfers > 0
            for scheme in schemes
            if scheme.typology == typology
        ][:20]
        assert sum(confirmed) >= min_precision * len(confirmed) > 0
