"""Small raw tables covering edge cases. All malformed text is synthetic test data."""

import random
from datetime import UTC, date, datetime, time, timedelta

from tests.rows import (
    INFINITY,
    NAN,
    bar,
    make_correction,
    line,
    make_response,
    run,
    stored_file,
    weekdays,
    write_raw,
)

DAYS = weekdays(date(2023, 11, 27), 100)
APRIL = datetime(2024, 4, 1, tzinfo=UTC)
HEADER = "portfolio_name,as_of_date,ticker,quantity"
VALID_BAR = {
    "date": "2024-01-10T00:00:00.000Z",
    "open": 1,
    "adjClose": 10.5,
    "volume": 7,
}
EDGE_CASE_BARS = [
    VALID_BAR,
    VALID_BAR
    | {"adjClose": "9.25", "volume": -12.7, "ticker": "OTHER", "more": {"adjClose": 1}},
    {"date": "2024-02-30", "adjClose": "halted", "volume": "12.7", "open": True},
    {"date": "2024-01", "adjClose": 3},
    {"date": 1704844800000, "adjClose": 3},
    {"date": "01/11/2024", "adjClose": None},
    {},
]
MALFORMED_BODIES = [
    "",
    "[",
    '[{"date":"2024',
    "[{},2]",
    "[null]",
    "[{}] tail",
    "[{'a':1}]",
    "null",
]


def write_edge_case_tables(folder):
    write_raw(
        folder,
        price_bars=_make_price_bars(),
        price_corrections=_make_corrections(),
        raw_holdings=_make_raw_holdings(),
        security_profiles=_make_profiles(),
        market_calendar=_make_calendar(),
        ingest_runs=_make_ingest_runs(),
        feed_responses=_make_responses(),
        bar_files=_make_bar_files(),
        payload_files=_make_payload_files(),
        holding_files=_make_holding_files(),
    )


def _make_price_bars():
    rng = random.Random(7)
    days_by_ticker = {
        "SPY": DAYS[:8] + DAYS[9:],
        "AAA": DAYS,
        "BBB": DAYS[:20] + DAYS[24:],
        "CCC": DAYS[::2],
        "DDD": DAYS,
        "ÉTÉ": DAYS,
        "ALL": DAYS,
        "LATE": DAYS[30:],
        "GONE": DAYS[:70],
        "FLAT": DAYS,
    }
    rows = []
    for ticker, days in days_by_ticker.items():
        price = 50.0
        for day in days:
            price = price if ticker == "FLAT" else round(price * rng.gauss(1, 0.02), 4)
            delay = timedelta(days=rng.choice([0, 0, 3]))
            landed_at = datetime.combine(day, time(23, 30), UTC) + delay
            bar_fields = {
                "open_price": rng.choice([price] * 8 + [None, NAN]),
                "high_price": rng.choice([price + 1] * 20 + [price - 2, NAN]),
                "low_price": rng.choice([price - 1] * 20 + [None, NAN]),
                "close_price": rng.choice([price] * 30 + [2 * price, None]),
                "volume": rng.choice([0, 100, 250, -1, None]),
                "adj_volume": (
                    0 if ticker == "FLAT" else rng.choice([0, 100, 250, -1, None])
                ),
                "div_cash": rng.choice([0.0, None, -1.0, 3.0]),
                "split_factor": rng.choice([1.0, None, 0.0, NAN]),
            }
            rows.append(bar(ticker, day, price, landed_at=landed_at, **bar_fields))
    tied_bar = rows[150] | {"bar_id": 10**9, "volume": 12345}
    bad_dates = [
        None,
        "2024-02-30",
        "01/10/2024",
        "2024-1-10",
        "2024-01-1 ",
        "2024-01-10x",
        "",
    ]
    return [
        *rows,
        *rows[:40],
        tied_bar,
        *(bar("AAA", text, 1.0) for text in bad_dates),
        bar(None, DAYS[3], 1.0),
        bar("AAA", DAYS[3], None),
        bar("AAA", f" {DAYS[4]} ", 1.0),
        bar("AAA", f"{DAYS[5]}T20:00:00-05:00", 900.0),
        bar("DDD", DAYS[10], NAN),
        bar("DDD", DAYS[10], NAN),
        bar("DDD", DAYS[11], INFINITY),
        bar("CCC", DAYS[1], 0.0),
        bar("CCC", DAYS[3], -4.0),
        bar("aaa", DAYS[6], 5.0),
        bar("AAA ", DAYS[6], 5.0),
        bar("", DAYS[6], 5.0),
        bar("A.TICKER.OF.OVER.TWENTY.BYTES", DAYS[6], 5.0),
        bar("NEVER", date(2024, 1, 13), -1.0),
    ]


def _make_corrections():
    duplicate = make_correction("AAA", DAYS[1], 2.0)
    return [
        duplicate,
        duplicate,
        make_correction("AAA", DAYS[1], 3.0, hours=-5),
        make_correction("BBB", DAYS[2], None),
        make_correction("BBB", DAYS[21], 44.0),
        make_correction("NEVER", date(2024, 1, 13), None),
        make_correction("NEW", date(2023, 12, 2), 8.0),
        make_correction(None, DAYS[2], 1.0),
        make_correction("AAA", "soon", 1.0),
    ]


def _make_raw_holdings():
    snapshots = [
        ("Core", "2023-01-01", "SPY AAA BBB DDD ÉTÉ FLAT ALL"),
        ("Core", "2024-01-06", "SPY AAA BBB"),
        ("Core", "2024-01-07", "SPY AAA LATE"),
        ("Core", "2024-02-29", "SPY AAA BBB DDD"),
        ("core", DAYS[0], "SPY AAA BBB DDD"),
        ("Kin", DAYS[2], "AAA BBB DDD ÉTÉ"),
        ("Far kin", DAYS[8], "BBB DDD été GONE"),
        ("Index", DAYS[0], "SPY"),
        ("Index too", DAYS[0], "SPY"),
        ("Still", DAYS[0], "FLAT"),
        ("Early", DAYS[0], "LATE CCC"),
        ("Ｗide", DAYS[1], "AAA UNPRICED NEVER"),
        ("😀 Last day", DAYS[-1], "AAA BBB"),
        ("Future", "2030-01-01", "AAA"),
        ("   ", DAYS[5], "AAA GONE"),
    ]
    rng = random.Random(11)
    rows = [
        line(name, day, ticker, rng.randint(1, 90))
        for name, day, tickers in snapshots
        for ticker in tickers.split()
    ]
    quantities = [
        None,
        "",
        "0",
        "-3",
        "1,250",
        "5d",
        "0x10",
        "many",
        " 1.2E+03 ",
        ".5",
        "+7.",
    ]
    return [
        *rows,
        *rows[:5],
        *(
            line(" Kin ", f"{DAYS[2]} 16:00:00", " aaa ", quantity)
            for quantity in quantities
        ),
        line("Kin", DAYS[2], "BBB", 0.5, APRIL),
        line("A late upload", DAYS[50], "AAA", 2, APRIL),
        line("Kin", DAYS[2], "CCC", "NaN"),
        line("Kin", DAYS[60], "CCC", "Infinity"),
        line('Quoted "name", with\nbreak\t', DAYS[6], " ", 1),
        line("", DAYS[6], "", 1),
        line(None, DAYS[2], "AAA", 1),
        line("Kin", None, "AAA", 1),
        line("Kin", "2024-02-30", "AAA", 1),
        line("Kin", DAYS[2], None, 1),
    ]


def _make_profiles():
    versions = [
        ("SPY", "Funds", "Index", 1),
        ("AAA", "Mining", "Gold", 1),
        (" aaa ", "Mining ", "Gold", 2),
        ("AAA", "Finance", "Banks", 3),
        ("AAA", "Fuels", "Oil", 4),
        ("AAA", "Mining", "Gold", 4),
        ("BBB", "Mining", "Copper", 1),
        ("DDD", "Mining", "Gold", 1),
        ("CCC", "Finance", "Banks", 1),
        ("CCC", " ", None, 2),
        ("LATE", "Fuels", "Oil", 1),
        ("UNPRICED", "Fuels", "Oil", 1),
        (None, "Fuels", "Oil", 1),
    ]
    return [
        {
            "profile_id": profile_id,
            "ticker": ticker,
            "issuer_name": f"Issuer {profile_id}",
            "sector": sector,
            "industry": industry,
            "valid_from": date(2023, month, 1),
        }
        for profile_id, (ticker, sector, industry, month) in enumerate(versions)
    ]


def _make_calendar():
    days = (date(2023, 11, 1) + timedelta(offset) for offset in range(200))
    overrides = {date(2023, 12, 25), date(2024, 2, 3)}
    return [
        {"calendar_date": d, "is_open": (d.weekday() < 5) != (d in overrides)}
        for d in days
    ]


def _make_ingest_runs():
    return [
        run(1, "backfill", " spy,\taaa ,, AAA\n,bbb", "2024-01-10", "2024-03-05"),
        run(2, "daily", None, "2024-01-12", "2024-01-14"),
        run(3, "daily", "AAA,aaa", "2024-01-12", "2024-01-13"),
        run(4, "backfill", "AAA,SPYX", "2024-01-10", "2024-03-05"),
        run(5, "daily", " , ", "2024-01-12", "2024-01-12"),
        run(6, "daily", "SPY", "2024-01-13", "2024-01-12"),
        run(7, "backfill", "SPY", " 2024-01-10", "2024-02-30"),
        run(8, "Daily", "", "2024-01-12", "2024-01-12"),
        run(9, "backfill", None, "2024-01-12", "2024-01-12"),
    ]


def _make_responses():
    span = ("2024-01-10", "2024-03-05")
    friday = ["2024-01-12"] * 2
    saturday = ["2024-01-13"] * 2
    duplicate = make_response(1, "AAA", *span, EDGE_CASE_BARS, hours=2)
    return [
        duplicate,
        duplicate,
        make_response(1, "AAA", *span, [VALID_BAR | {"adjClose": 99}], hours=1),
        make_response(1, "AAA", *span, "slow down " * 80, status=429),
        make_response(1, "AAA", *span, "[]", status=503, hours=2),
        make_response(1, "SPY", *span, " [ ]\n"),
        *(
            make_response(1, "BBB", *span, body)
            for body in [*MALFORMED_BODIES, None, {"detail": "no"}]
        ),
        make_response(1, "BBB", *span, None, status=None, hours=3),
        make_response(2, "SPY", *friday, '[{"cut', hours=0.51),
        make_response(2, "SPY", *saturday, None),
        make_response(3, "AAA", *friday, ""),
        make_response(3, "AAA", *saturday, "gone", status=404),
        make_response(4, "AAA", *span, [VALID_BAR], hours=9),
        make_response(8, "SPY", *friday, [VALID_BAR], hours=9),
    ]


def _make_bar_files():
    bodies = [
        *EDGE_CASE_BARS,
        *MALFORMED_BODIES,
        '{"a":1} {"a":2}',
        '{"ticker":5,"extra":1,"extra":[2]}',
    ]
    paths = (f"bars/trade_date=2024-01-1{i % 3}/{i}.json" for i in range(len(bodies)))
    return [
        *map(stored_file, paths, bodies),
        stored_file("bars/trade_date=not a date/é.json", '{"ticker":"é"}', hours=1),
        stored_file("bars/staging/AAA.json", VALID_BAR),
    ]


def _make_payload_files():
    def make_partition_files(day, ticker, payload, meta):
        dates = dict.fromkeys(
            ["partition_date", "requested_startDate", "requested_endDate"], day
        )
        if isinstance(meta, dict):
            meta = (
                dates | {"ticker": ticker, "ingested_at_utc": f"{day}T22:00:00Z"} | meta
            )
        bodies = {"payload": payload, "request_meta": meta}
        path = f"eod/date={day}/ticker={ticker}"
        return [
            stored_file(f"{path}/{n}.json", b)
            for n, b in bodies.items()
            if b is not None
        ]

    return [
        *make_partition_files("2024-01-10", "AAA", EDGE_CASE_BARS, {}),
        *make_partition_files("2024-01-10", "NEW", [VALID_BAR], None),
        *make_partition_files(
            "2024-01-11", "NEW", [VALID_BAR | {"adjClose": 2}], '{"cut'
        ),
        *make_partition_files("2024-01-11", "AAA", None, {}),
        *make_partition_files("2024-01-12", "AAA", "[]", {}),
        *make_partition_files("2024-01-13", "AAA", "[]", {"requested_endDate": None}),
        *make_partition_files("2024-01-14", "AAA", "", {}),
        stored_file("eod/date=2024-01-15/ticker=AAA/notes.json", [VALID_BAR]),
    ]


def _make_holding_files():
    lines = [
        "",
        '"A, B",2024-01-01, aaa ,""',
        "A,,B",
        "A,2024-01-01,B,1,more",
        " ",
        "x,y,z,",
    ]
    windows_csv = "\r\n".join(["\N{BYTE ORDER MARK}", HEADER, *lines])
    return [
        stored_file("portfolio/as_of_date=2024-01-31/a.csv", windows_csv),
        stored_file("portfolio/inbox/b.csv", "\n".join([HEADER, *lines, *lines, ""])),
        stored_file("portfolio/inbox/empty.csv", ""),
        stored_file("portfolio/inbox/header.csv", HEADER),
    ]
