"""Small tables with every kind of odd row. Everything in them, the corrupted text too, is made up for the tests."""

import datetime
import math
import random
from pathlib import Path

from tests.support.builders import (
    HEADER,
    csv_text,
    day,
    morning,
    make_export_row,
    make_upload,
    write_exports,
    write_uploads,
)

LAST_DAY = datetime.date(2026, 12, 31)

BAD_DATES = [
    None,
    "",
    "2026-02-30",
    "0000-01-01",
    "Total",
    "03/07/2026",
    "20260307",
    "2026",
    "2026-03",
    " 2026-03-07",
]
BAD_DATES += [
    "2026-03-07 ",
    "2026-03-07\n",
    "2026-03-07 00:00:00",
    "2026-03-07T",
    "+2026-03-07",
    "02026-03-07",
]
MONEY_TEXTS = [
    "--",
    "N/A",
    "NaN",
    "",
    "$12.40",
    "12,40",
    "1,240.00",
    "1.240E+03",
    " 7.5 ",
    "-3",
    "+.5",
    "5.",
    "1e999",
]
MONEY_TEXTS += ["-1e999", "inf", "1d", "0x1p3", "\t4", "4\n", "-0.0", ".", "1e", None]
EDGE_CASE_NAMES = [
    None,
    "",
    "a|b",
    'Rugs, 27" mats ',
    " Cafe\u0301",
    "Café",
    "文房具 🎉",
    "x" * 1500,
    "two\r\nlines",
    "back\\",
]
EDGE_CASE_TYPES = [
    None,
    "search",
    "SEARCH ",
    "PerformanceMax",
    "Performance_Max",
    "Performance Max",
    "DEMAND_GEN",
    "(none)",
]


def _generate_campaign_rows(
    rng: random.Random,
    campaign_id: int,
    n_days: int,
    days_since_end: int = 0,
    **overrides,
) -> list[dict]:
    """Generate campaign rows with a trend, weekly seasonality, gaps, spikes, split rows and late-arriving revenue."""
    base_revenue = rng.uniform(50, 900)
    slope = rng.uniform(-0.02, 0.03) * min(1, 30 / n_days)
    weekday_multipliers = [rng.uniform(0.4, 1.8) for _ in range(7)]
    rows = []
    for t in range(n_days):
        date = day(t - n_days + 1 - days_since_end, LAST_DAY)
        if n_days > 10 and (rng.random() < 0.05 or 40 <= t % 150 < 52):
            continue
        revenue = (
            base_revenue
            * (1 + slope * t)
            * weekday_multipliers[date.weekday()]
            * rng.choice([9] + [rng.uniform(0.6, 1.4)] * 60)
        )
        measures = {
            "spend": round(base_revenue / 4 * rng.uniform(0.5, 1.5), 2),
            "revenue": round(revenue, 2),
        }
        measures |= {
            "clicks": rng.randrange(40),
            "daily_budget": rng.choice([0.0, 100.0, 100.0, 250.0]),
        }
        row = (
            make_export_row(
                date, campaign_id=campaign_id, campaign_name=f"Campaign {campaign_id}"
            )
            | measures
            | overrides
        )
        rows += [row] * rng.choice([1] * 20 + [2, 3])
        if rng.random() < 0.06:
            late_arrival = {
                "spend": 0.0,
                "received_at": morning(day(rng.randrange(2, 80), date)),
            }
            rows.append(
                row
                | late_arrival
                | {
                    "row_id": -len(rows) - 10_000 * campaign_id,
                    "campaign_type": "VIDEO",
                }
            )
    return rows


def _generate_platform_rows(rng: random.Random, first_id: int) -> list[dict]:
    campaign_types = ["SEARCH", "shopping", "DISPLAY", "PERFORMANCE_MAX"]
    spans = [
        (1, 0),
        (2, 3),
        (4, 200),
        (5, 0),
        (9, 26),
        (35, 0),
        (70, 100),
        (230, 0),
        (520, 0),
    ]
    rows = []
    for id_offset, (n_days, days_since_end) in enumerate(spans):
        rows += _generate_campaign_rows(
            rng,
            first_id + id_offset,
            n_days,
            days_since_end,
            campaign_type=campaign_types[id_offset % len(campaign_types)],
        )
    rows += _generate_campaign_rows(
        rng, first_id + 20, 12, spend=0.0
    ) + _generate_campaign_rows(rng, first_id + 21, 45, revenue=0.0)
    rows += [
        make_export_row(text, revenue=-5.0 * (index % 3 - 1))
        for index, text in enumerate(BAD_DATES)
    ]
    rows.append(make_export_row("2026-3-7", received_at=morning(LAST_DAY)))
    rows.append(make_export_row(LAST_DAY, received_at=morning(day(-2, LAST_DAY))))
    rows += [
        make_export_row(day(-index, LAST_DAY), campaign_id=None) for index in range(3)
    ]
    rows += [
        make_export_row(LAST_DAY, campaign_id=500 + index, campaign_name=name)
        for index, name in enumerate(EDGE_CASE_NAMES)
    ]
    rows += [
        make_export_row(day(-n, LAST_DAY), campaign_id=600, campaign_type=label)
        for n, label in enumerate(EDGE_CASE_TYPES)
    ]
    for index, name in enumerate(["Old", "Old", "New", "Old", f"Chain {first_id}"]):
        rows.append(
            make_export_row(
                day(3 * index - 60, LAST_DAY),
                campaign_id=first_id + 30,
                campaign_name=name,
            )
        )
    for measure in (
        "spend",
        "revenue",
        "clicks",
        "impressions",
        "conversions",
        "daily_budget",
    ):
        rows += [
            make_export_row(day(-9, LAST_DAY), campaign_id=700, **{measure: value})
            for value in (None, -4)
        ]
    return rows


def generate_exports() -> dict[str, list[dict]]:
    rng = random.Random(7)
    non_finite_rows = [
        make_export_row(day(-5, LAST_DAY), revenue=value)
        for value in (math.nan, math.inf, -math.inf)
    ]
    hot_key_rows = [
        make_export_row(day(-(n % 20), LAST_DAY), campaign_id=900, revenue=float(n % 7))
        for n in range(1500)
    ]
    redelivered_rows = [
        make_export_row(LAST_DAY, campaign_id=2**62 + 1, row_id=5)
    ] * 2 + [make_export_row(LAST_DAY, campaign_id=2**62 + 2)]
    string_amount_rows = [
        make_export_row(day(-n, LAST_DAY), spend=text, revenue=text, daily_budget=text)
        for n, text in enumerate(MONEY_TEXTS)
    ]
    # This is the channel's only Social fact until a late-arriving row with a smaller row_id changes its campaign type.
    type_change_rows = [
        make_export_row(
            day(-100, LAST_DAY), campaign_id=950, campaign_type="SOCIAL", row_id=2
        ),
        make_export_row(
            day(-100, LAST_DAY),
            campaign_id=950,
            row_id=1,
            received_at=morning(LAST_DAY),
        ),
    ]
    return {
        "google": _generate_platform_rows(rng, 100)
        + non_finite_rows
        + hot_key_rows
        + type_change_rows,
        "bing": _generate_platform_rows(rng, 105) + string_amount_rows,
        "meta": _generate_platform_rows(rng, 300) + non_finite_rows + redelivered_rows,
    }


def _generate_report_csv(
    rng: random.Random, n_days: int, header: str, spend_scale: int = 1
) -> str:
    lines = [header]
    for offset in range(n_days):
        for campaign_id, campaign_type, budget in ((11, "Odd", 50), (12, "video", 0)):
            spend = rng.randrange(2000, 9000)
            name = f'"Tea, 27"" pots|{campaign_id}"'
            measures = f"{spend * spend_scale / 100},{spend * rng.randrange(2, 6) / 100},{spend // 90},{spend},{spend % 7}"
            lines.append(
                f"{day(offset)},{campaign_id},{name},{campaign_type},{measures},{budget}"
            )
    return "\n".join(lines)


def _csv_with_column(column_name: str, values: list) -> str:
    lines = [f"{day(n)},{value},{n + 1},{n + 2},3,4" for n, value in enumerate(values)]
    return "\n".join(
        [f"date,{column_name},Cost,Conv. value,Clicks,Impressions", *lines]
    )


def edge_case_csv_texts() -> list[str | None]:
    valid_csv = csv_text()
    quoted_csv = "\r\n".join(
        ",".join(f'"{field}"' for field in line.split(","))
        for line in valid_csv.splitlines()
    )
    indexed_csv = "\n".join(
        f"{index or ''},{line}" for index, line in enumerate(valid_csv.splitlines())
    )
    quoting_edge_cases = ('"open', '27" wide', '"a"b', '""""')
    ambiguous_header = "Day,Bid,Name,Type,TotalSpend,All conversions,Clicks,Impressions,Conversions (all),Spend share"
    return [
        *(
            None,
            "",
            "\n\r\n",
            "\ufeff",
            HEADER,
            ",Unnamed: 1\n1,2",
            valid_csv.replace(",", ";"),
            '"open,header\n1,2',
        ),
        *(
            "\ufeff" + quoted_csv,
            "\n\n" + valid_csv.replace("\n", "\n\n"),
            indexed_csv,
            "Unnamed: 0" + indexed_csv,
        ),
        *(
            csv_text(extra=[line])
            for line in (
                "Total,,,,60,300",
                "2024-01-09,7,Cut",
                "1,2,3,4,5,6,7,8,9,10,11",
                " ",
            )
        ),
        *(
            csv_text(extra=[f"2024-01-09,7,{name},SEARCH,1,1,1,1,1,1"])
            for name in quoting_edge_cases
        ),
        csv_text(
            range(12),
            extra=[
                "Total,,,,60,300",
                '2024-1-3,7,Second name,VIDEO,-1,1e2,NA,"null",#N/A,20.0',
            ],
        ),
        csv_text(extra=["2024-01-09,NaN,None,n/a,--,1,1,1,1,1"]),
        csv_text(extra=['2024-01-09,<NA>,"",, 2.5 ,1e999,1,1,1,1']),
        csv_text(range(4)),
        csv_text(header=HEADER.replace("impressions", "views")),
        csv_text(header=ambiguous_header),
        csv_text(
            header="Day,Number,Label,Kind,Cost,Value,Clicks,Impressions,Cost,Cost"
        ),
        _csv_with_column(
            "Account ID",
            ["50", "50.00", "5e1", "+050", "0", "-0.0", "0e5", ".5", "5E-1", "-50"],
        ),
        _csv_with_column(
            "id",
            [
                "770400000867035919",
                "770400000867035918",
                "1" * 50,
                "1" * 49 + "2",
                "1e400",
                "1e401",
            ],
        ),
        *(_csv_with_column("id", list(range(count))) for count in (199, 200)),
        *(
            _csv_with_column("type", [f"t{n}" for n in range(count)])
            for count in (15, 16)
        ),
        *(_csv_with_column("budget", list(range(count))) for count in (20, 21)),
        *(
            _csv_with_column("spend", [0, -1, 1, 49_999, high, 10**7])
            for high in (50_001, 50_002)
        ),
        _csv_with_column("spend", [""] * 6),
    ]


def generate_uploads() -> list[dict]:
    rng = random.Random(11)
    file_names = [
        "google.csv",
        "BingReport.Csv",
        "FB_Ads.CSV",
        "ms_ads_q3WEEK-end.csv",
        "google_meta.csv",
        "plumbing.csv",
    ]
    files = [
        (text, file_names[n % len(file_names)], 100 + n)
        for n, text in enumerate(edge_case_csv_texts())
    ]
    unrouted_names = (
        "notes.txt",
        "google.csv.bak",
        "x9_shop.v2.csv",
        ".csv",
        "..a_b",
        "été.",
        "ßa_ß.csv",
    )
    files += [(csv_text(), name, 2) for name in unrouted_names]
    files += [(csv_text(), name, 3) for name in file_names[:3]]
    files += [
        (_generate_report_csv(rng, 70, HEADER, 10**6), "google.csv", 4),
        ('broken"', "other.csv", 4),
    ]
    files += [
        (_generate_report_csv(rng, 40, HEADER.upper()), "meta.csv", 4),
        (None, "instagram.txt", 4),
    ]
    files += [(_generate_report_csv(rng, 30, HEADER), "meta.csv", 5)]
    files += [(_generate_report_csv(rng, 9, HEADER.title()), "ms_ads_fb.csv", 5)]
    files += [
        (_csv_with_column("id", [1] * 6), name, 7)
        for name in ("bing.csv", "ms_ads_fb.csv")
    ]
    rows = [make_upload(index, *file) for index, file in enumerate(files)]
    versions = [
        csv_text(),
        csv_text(range(2, 9), revenue=51),
        csv_text([0, 1, 2, 4, 6, 9]),
        csv_text(range(30, 36)),
    ]
    versions += [
        None,
        csv_text(range(3)),
        csv_text(header=HEADER.replace("spend", "Cost")),
        csv_text(revenue=50.0005),
    ]
    for index in range(60):
        uploaded_at = morning(
            day(-rng.randrange(14, 19), LAST_DAY)
        ) + datetime.timedelta(minutes=40 * rng.randrange(4))
        file_id = rng.randrange(1, 4) * 2**20 + 1000 + index
        text, name = rng.choice(versions), rng.choice(
            ["google.csv", "Copy of google.csv"]
        )
        rows.append(make_upload(file_id, text, name, 6, uploaded_at))
    return rows


def write_tables(data_dir: Path) -> str:
    write_uploads(data_dir, generate_uploads())
    return write_exports(data_dir, **generate_exports())
