"""Small input tables that cover edge cases. All data, including the malformed lines, is synthetic.

The data is skewed: one account appears in about a third of all transfers. Timestamps cluster at whole-day intervals,
plus or minus a microsecond, and some fall in the DST gap of the test session's time zone.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import HEADER, RATES, Transfer, make_transfer, write_inputs

_START = datetime(2022, 9, 1)
_DST_GAP_TS = datetime(2022, 10, 2, 2, 30)
_EDGE_CASE_ACCOUNTS = [
    ("01", "7"),
    ("1", "7"),
    ("1_2", "3"),
    ("1", "2_3"),
    ("", ""),
    ("9", "80001E100"),
    ("9", " a"),
    ("9", "\uff21"),
    ("9", "\U0001d400"),
]


def _generate_transfers(rng: random.Random) -> list[Transfer]:
    accounts = _EDGE_CASE_ACCOUNTS + [
        (str(number % 4), f"N{number}") for number in range(260)
    ]

    def maybe_null(value):
        return None if rng.random() < 0.02 else value

    def sample_account() -> tuple[str, str]:
        return (
            ("0", "HUB")
            if rng.random() < 1 / 6
            else accounts[int(len(accounts) * rng.random() ** 3)]
        )

    rows = []
    for _ in range(1300):
        day, minute = rng.randrange(10), rng.choice([0, 0, 15, 59, 60, 720, 1439])
        ts = _START + timedelta(
            days=day, minutes=minute, microseconds=rng.choice([0, 0, 1, -1])
        )
        ingest_date = ts.date() + timedelta(days=rng.choice([0, 0, 0, 0, 1, 2, 3, -1]))
        if rng.random() < 0.02:
            ts = rng.choice(
                [
                    datetime(1969, 12, 31, 23, 30),
                    datetime(2031, 1, 1),
                    datetime(2022, 12, 31),
                ]
            )
        sender = sample_account()
        receiver = sender if rng.random() < 0.08 else sample_account()
        amount = rng.choice(
            [
                8000.0,
                8100.0,
                9000.0,
                9999.99,
                10000.0,
                7999.99,
                0.0,
                -0.0,
                -100.0,
                150.0,
                rng.uniform(1, 9000),
            ]
        )
        currency = rng.choice(["US Dollar"] * 16 + ["Euro", "Yen", "us dollar", ""])
        fields = (
            ts,
            *sender,
            *receiver,
            amount,
            rng.choice([currency] * 4 + [*RATES]),
            amount,
            currency,
        )
        label = int(rng.random() < 0.02)
        rows.append(
            Transfer(
                *map(
                    maybe_null,
                    (*fields, rng.choice(["Wire", "wire", "Cash", ""]), label),
                ),
                ingest_date,
            )
        )

    rows += [
        row._replace(ingest_date=row.ingest_date + timedelta(days=rng.randrange(9)))
        for row in rng.sample(rows, 150)
    ]
    rows += [row._replace(is_laundering=1) for row in rng.sample(rows, 5)]
    rows += [
        make_transfer("Z", "Y", zero, ingest_date=date(2022, 9, day))
        for zero, day in ((0.0, 1), (-0.0, 2), (-0.0, 12))
    ]
    for size in (2, 3, 7):
        rows += [
            make_transfer(f"R{size}.{hop}", f"R{size}.{(hop + 1) % size}", 500.0 + hop)
            for hop in range(size)
        ]
    rows += [
        make_transfer("R2.0", "R3.0", None),
        make_transfer("LOOP", "LOOP"),
        make_transfer("ALONE", None),
        make_transfer("OWES", "MINUS", -1.0),
    ]
    for intermediary in "PQRS":
        rows += [
            make_transfer("SCATTER", intermediary, 900.0),
            make_transfer(intermediary, "GATHER", 880.0),
            make_transfer(intermediary, "SCATTER", 1.0),
        ]
    for minute in range(0, 80, 10):
        rows += [
            make_transfer(*pair, 9000.0, _DST_GAP_TS + timedelta(minutes=minute - 40))
            for pair in ("UV", "VU")
        ]
    rng.shuffle(rows)
    return rows


def _to_csv_line(row: Transfer) -> str:
    fields = [row.ts and row.ts.strftime("%Y/%m/%d %H:%M"), *row[1:11]]
    return ",".join("" if field is None else str(field) for field in fields)


def _generate_feed_lines(rng: random.Random, transfers: list[Transfer]) -> list[tuple]:
    valid_line = _to_csv_line(Transfer())
    edge_case_lines = [
        *(
            "",
            " ",
            HEADER,
            "Timestamp",
            "," * 10,
            "," * 11,
            valid_line + ",",
            valid_line[:30],
            valid_line + " ",
            valid_line + "\u2028",
        ),
        *(
            valid_line.replace("2022/09/01 12:00", timestamp)
            for timestamp in (
                "2022/02/30 12:00",
                "2022/09/01 24:00",
                "2022/9/1 12:00",
                "2022/10/02 02:30",
                "1582/10/10 00:00",
            )
        ),
        *(
            valid_line.replace("10.0", amount, 1)
            for amount in ("NaN", "1e3", "1.", ".5", "+1", "-007.50", "\u0661")
        ),
        *(valid_line[:-1] + label for label in ("2", "01", "yes", "")),
        valid_line.replace("Wire", '"Wire"'),
        valid_line.replace("Wire", '"a,b"'),
    ]
    files = {
        delivery_id: [
            HEADER,
            *map(_to_csv_line, rng.sample(transfers, 120)),
            *edge_case_lines,
        ]
        for delivery_id in (1, 2, 4, 6, 7, 99)
    }
    files[5] = [HEADER]
    return [
        (delivery_id, 3 * i - 5, line)
        for delivery_id, lines in files.items()
        for i, line in enumerate(lines)
    ]


def _generate_pattern_lines(
    rng: random.Random, transfers: list[Transfer]
) -> list[tuple]:
    begin_marker = "BEGIN LAUNDERING ATTEMPT"
    end_marker = "END LAUNDERING ATTEMPT"
    suffixes = [
        " - CYCLE",
        " - CYCLE : a, b, c, d, e",
        " - DOUBLE CYCLE",
        " -  FAN-IN: x",
        " - cycle",
        " - STACK 2",
        " - :",
        "S",
        "",
    ]
    lines = [_to_csv_line(transfers[0]), end_marker]
    for _ in range(30):
        lines.append(
            rng.choice(["", "\u00a0", "\t"])
            + begin_marker
            + rng.choice(suffixes)
            + rng.choice(["", "\u2003"])
        )
        body = [_to_csv_line(row) for row in rng.choices(transfers, k=rng.randrange(5))]
        malformed_lines = rng.sample(
            ["", " \t", "a,b,c,d", ",,,,", " x,7,GHOST,7,GHOST2 "], rng.randrange(3)
        )
        lines += body + body[:1] + malformed_lines
        lines += [end_marker, "stray,1,2,3,4", end_marker][: rng.randrange(4)]
    lines += [begin_marker + " - FAN-OUT", _to_csv_line(transfers[1])]
    numbered_lines = [(i * 2**40 - 7, line) for i, line in enumerate(lines)]
    rng.shuffle(numbered_lines)
    return numbered_lines


def write_edge_case_inputs(folder: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    transfers = _generate_transfers(rng)
    midnight = datetime(2022, 9, 2)
    deliveries = [
        (1, "a.csv", midnight),
        (2, "a.csv", midnight - timedelta(microseconds=1)),
        (3, "b c/\u00fc=%.csv", midnight + timedelta(hours=1)),
        (4, "b c/\u00fc=%.csv", midnight),
        (5, "A.csv", midnight),
        (6, "A.csv", midnight),
        (7, "", _DST_GAP_TS),
    ]
    timestamps = [
        *(
            None,
            "",
            " ",
            "pending",
            "2022-09-10T00:00:00",
            "2022-09-10 00:00:00Z",
            " 2022-09-10T00:00:00Z",
        ),
        *(
            "2022-09-09T00:00:00Z",
            "2022-09-08T23:59:59.999999Z",
            "2022-09-09T05:30:00+05:30",
            "2022-09-08T20:00:00-04:00",
        ),
        *(
            "2022-02-30T00:00:00Z",
            "2022-09-10T24:00:00Z",
            "2022-09-10T00:00:00.1234567Z",
            "2022-09-10T00:00:00+05:60",
        ),
        *(
            "2022-09-10T00:00:00Z\n",
            "2022-10-02T02:30:00.5+00:00",
            "2022-09-10T00:00:00-23:59",
        ),
    ]
    write_inputs(
        folder,
        transfers=transfers,
        pattern_lines=_generate_pattern_lines(rng, transfers),
        feed_deliveries=deliveries,
        feed_lines=_generate_feed_lines(rng, transfers),
        bronze_objects=[
            (f"key {i}", 99_999_999 + i % 3, timestamp)
            for i, timestamp in enumerate(timestamps)
        ],
    )
