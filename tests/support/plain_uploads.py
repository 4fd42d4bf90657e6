"""Pure-Python reference implementation of the upload jobs, processing each file cell by cell."""

import datetime
import math
import os
import re
import statistics
from decimal import Decimal
from functools import cache, cached_property
from itertools import groupby

import pyarrow.parquet as pq

from adhorizon.schema import MEASURES
from adhorizon.sources.uploads import archive_path

NULL_TOKENS = {
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NaN",
    "nan",
    "null",
    "NULL",
    "None",
}
REQUIRED_ROLES = ("date", "spend", "revenue", "clicks", "impressions")
KNOWN_TYPES = {"SEARCH", "SHOPPING", "DISPLAY", "VIDEO", "PERFORMANCE_MAX", "SOCIAL"}


def split_line(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (character == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += character
            state = "plain" if state in ("start", "plain") else "quoted"
    return None if state == "quoted" else fields


def as_day(text: str | None) -> datetime.date | None:
    try:
        return datetime.date(
            *map(
                int,
                re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text).groups(),
            )
        )
    except (TypeError, AttributeError, ValueError):
        return None


def is_number(text: str) -> bool:
    return bool(
        re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip(" ")
        )
    )


def as_amount(text: str | None) -> float:
    value = float(text) if text and is_number(text) else 0.0
    return value if 0 < value < math.inf else 0.0


class Upload:
    def __init__(self, file_id, advertiser_id, file_name, uploaded_at, csv_text):
        self.id = file_id
        self.advertiser = advertiser_id
        self.name = file_name
        self.text = csv_text
        self.order = (uploaded_at, file_id)
        self.is_csv = file_name.lower().endswith(".csv")
        lines = [
            split_line(line)
            for line in re.split("\r?\n", (csv_text or "").removeprefix("\ufeff"))
            if line
        ]
        self.readable = (
            self.is_csv
            and bool(lines)
            and None not in lines
            and max(map(len, lines)) == len(lines[0])
        )
        header, *self.records = lines if self.readable else [[]]
        named_indices = [
            index
            for index, name in enumerate(header)
            if name and not name.startswith("Unnamed:")
        ]
        self.headers = [header[index] for index in named_indices]
        padded_records = [
            [
                None if cell in NULL_TOKENS else cell
                for cell in record + [""] * len(header)
            ]
            for record in self.records
        ]
        self.columns = [
            [record[index] for record in padded_records] for index in named_indices
        ]

    def mentions(self, keywords: str) -> bool:
        return any(keyword in self.name.lower() for keyword in keywords.split())

    @cached_property
    def source(self) -> str | None:
        source_keywords = (
            "google",
            "bing ms_ads msads microsoft",
            "meta facebook fb_ads instagram",
        )
        return next(
            (
                keywords.split()[0]
                for keywords in source_keywords
                if self.is_csv and self.mentions(keywords)
            ),
            None,
        )

    @cached_property
    def channel(self) -> str:
        for keywords in (
            "google",
            "bing microsoft msads",
            "meta facebook instagram fb",
        ):
            if self.mentions(keywords):
                return f"{keywords.split()[0].title()} Ads"
        stem = os.path.splitext(self.name)[0].replace("_", " ")
        return "".join(
            "".join(run).capitalize() for _, run in groupby(stem, str.isalpha)
        )

    @cached_property
    def fallback_type(self) -> str:
        if self.mentions("meta facebook instagram fb"):
            return "Social"
        return "Search" if self.mentions("bing microsoft msads google") else "Other"

    @cached_property
    def profile(self) -> list[dict]:
        profiles = []
        for position, (name, cells) in enumerate(
            zip(self.headers, self.columns, strict=True)
        ):
            values = [cell for cell in cells if cell is not None]
            is_numeric = bool(cells) and all(map(is_number, values))
            n_distinct = len(set(map(Decimal, values) if is_numeric else values))
            profiles.append(
                {
                    "file_id": self.id,
                    "position": position,
                    "column_name": name,
                    "kind": "numeric" if is_numeric else "text",
                    "n_values": len(values),
                    "n_distinct": n_distinct,
                    "is_date": not is_numeric
                    and n_distinct >= 5
                    and all(map(as_day, values[:10])),
                }
            )
        return profiles

    @cached_property
    def roles(self) -> dict[str, int | None]:
        def find_columns(
            pattern: str,
            kind: str = "numeric",
            max_distinct: float = math.inf,
            sort_direction: int = 0,
        ) -> list[int]:
            columns = [
                c
                for c in self.profile
                if re.search(pattern, c["column_name"].lower()) and c["kind"] == kind
            ]
            columns.sort(key=lambda column: sort_direction * column["n_distinct"])
            return [
                column["position"]
                for column in columns
                if column["n_distinct"] <= max_distinct
            ]

        def rank_by_cardinality(*patterns: str) -> list[int]:
            return [
                position
                for pattern in patterns
                for position in find_columns(pattern, sort_direction=-1)
            ]

        candidates = {
            "date": [
                column["position"] for column in self.profile if column["is_date"]
            ],
            "campaign_id": find_columns("id", max_distinct=199),
            "campaign_name": find_columns("name", "text"),
            "campaign_type": find_columns("type", "text", max_distinct=15),
            "spend": rank_by_cardinality("^spend$", "spend", "cost"),
            "revenue": rank_by_cardinality(
                "^revenue$", "revenue", "value", "conversion"
            ),
            "clicks": find_columns("click"),
            "impressions": find_columns("impression"),
            "conversions": find_columns("^conversions?$")
            + find_columns("conversion", sort_direction=1),
            "daily_budget": find_columns("budget", max_distinct=20),
        }
        return {
            role: next(iter(positions), None) for role, positions in candidates.items()
        }

    def header_of(self, role: str) -> str | None:
        return None if self.roles[role] is None else self.headers[self.roles[role]]

    def cells_of(self, role: str) -> list[str | None]:
        return (
            [None] * len(self.records)
            if self.roles[role] is None
            else self.columns[self.roles[role]]
        )

    @cached_property
    def missing_roles(self) -> list[str]:
        return [role for role in REQUIRED_ROLES if self.roles[role] is None]

    @cached_property
    def spend_unit(self) -> dict:
        positive_amounts = [
            amount for amount in map(as_amount, self.cells_of("spend")) if amount
        ]
        median = statistics.median(positive_amounts) if positive_amounts else None
        is_micros = (median or 0) > 50_000
        total = math.fsum(positive_amounts) / (1e6 if is_micros else 1)
        return {
            "n_positive": len(positive_amounts),
            "median_positive": median,
            "is_micros": is_micros,
            "total_spend": total,
        }

    @cached_property
    def facts(self) -> dict[tuple, dict]:
        """Aggregate the file's records into facts keyed by date and campaign ID."""
        facts = {}
        cells_by_role = {role: self.cells_of(role) for role in self.roles}
        if self.roles["campaign_id"] is None:
            cells_by_role["campaign_id"] = [
                str(index) for index in range(len(self.records))
            ]
        if self.roles["campaign_type"] is None:
            cells_by_role["campaign_type"] = [self.fallback_type] * len(self.records)
        if self.roles["conversions"] is None:
            cells_by_role["conversions"] = cells_by_role["revenue"]
        for values in (
            () if self.missing_roles else zip(*cells_by_role.values(), strict=True)
        ):
            record = dict(zip(cells_by_role, values, strict=True))
            key = (as_day(record["date"]), record["campaign_id"] or "Unknown")
            if key[0] is None:
                continue
            campaign_type = (record["campaign_type"] or "").upper()
            initial_fact = {
                "file_id": self.id,
                "date": key[0],
                "campaign_id": key[1],
                "channel": self.channel,
                **dict.fromkeys(MEASURES, 0.0),
                "campaign_name": (record["campaign_name"] or "Unknown").replace(
                    "|", "-"
                ),
                "campaign_type": (
                    campaign_type.replace("_", " ").title()
                    if campaign_type in KNOWN_TYPES
                    else "Other"
                ),
                "n_records": 0,
            }
            fact = facts.setdefault(key, initial_fact)
            fact["n_records"] += 1
            for measure in MEASURES:
                in_micros = measure == "spend" and self.spend_unit["is_micros"]
                fact[measure] += as_amount(record[measure]) / (1e6 if in_micros else 1)
        return facts


class Archive:
    def __init__(self, rows: list[dict]):
        self.files = sorted(
            (Upload(**row) for row in rows), key=lambda file: file.order
        )
        self.feeds: dict[tuple, list[Upload]] = {}
        for file in self.files:
            if file.source:
                self.feeds.setdefault((file.advertiser, file.source), []).append(file)
        self.chosen = {feed: files[-1] for feed, files in self.feeds.items()}

    @cached_property
    def issues(self) -> list[dict]:
        issues = []
        for file in self.chosen.values():
            file_issues = [("missing_role", role) for role in file.missing_roles]
            advertiser_files = [
                self.chosen.get((file.advertiser, source))
                for source in ("google", "bing", "meta")
            ]
            readable_files = [
                other for other in advertiser_files if other and other.readable
            ]
            same_schema_files = [
                other
                for other in readable_files
                if sorted(other.headers) == sorted(file.headers)
            ]
            if not file.readable:
                file_issues = [("unreadable", file.name)]
            elif same_schema_files[0] is not file:
                file_issues.append(("duplicate_schema", same_schema_files[0].source))
            file_metadata = {
                "advertiser_id": file.advertiser,
                "file_id": file.id,
                "source": file.source,
            }
            issues += [
                file_metadata | {"issue": issue, "detail": detail}
                for issue, detail in file_issues
            ]
        return issues

    @cached_property
    def rejected(self) -> set:
        return {issue["advertiser_id"] for issue in self.issues}

    @cached_property
    def folder_facts(self) -> list[dict]:
        return [
            {"advertiser_id": file.advertiser}
            | {name: value for name, value in fact.items() if name != "n_records"}
            for file in self.chosen.values()
            if file.advertiser not in self.rejected
            for fact in file.facts.values()
        ]


@cache
def archive_in(data_dir: str) -> Archive:
    return Archive(pq.read_table(archive_path(data_dir)).to_pylist())
