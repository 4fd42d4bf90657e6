"""Column role detection: map an export's columns to the date, id, name, type and measure roles."""

import json
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from adhorizon.functions.binding import built_once
from adhorizon.schema import REQUIRED_ROLES

# Date detection for text columns: minimum cardinality, and how many leading values must be valid dates.
MIN_DISTINCT_DATES = 5
DATE_SAMPLE_SIZE = 10
# Spend is assumed to be in micros if its median positive value exceeds this threshold.
MICROS_MEDIAN = 50_000

LEFTMOST, FEWEST_VALUES, MOST_VALUES = 0, 1, -1


@dataclass(frozen=True)
class MatchRule:
    """A rule for matching a column to a role.

    ``kind`` is ``numeric``, ``text``, ``date``, or ``None`` for any type. The lowercased header must
    contain ``word`` and, if ``exactly`` is set, equal one of its values. ``prefer`` ranks multiple
    matching columns, and remaining ties resolve to the leftmost.
    """

    kind: str | None = None
    word: str = ""
    exactly: tuple[str, ...] | None = None
    max_distinct: int | None = None
    prefer: int = LEFTMOST


Rules = dict[str, tuple[MatchRule, ...]]

# Rules for each role in order of precedence. The first rule that matches any column is used.
ROLE_RULES: Rules = {
    "date": (MatchRule("date"),),
    "campaign_id": (MatchRule("numeric", "id", max_distinct=199),),
    "campaign_name": (MatchRule("text", "name"),),
    "campaign_type": (MatchRule("text", "type", max_distinct=15),),
    "spend": (
        MatchRule("numeric", exactly=("spend",), prefer=MOST_VALUES),
        MatchRule("numeric", "spend", prefer=MOST_VALUES),
        MatchRule("numeric", "cost", prefer=MOST_VALUES),
    ),
    "revenue": (
        MatchRule("numeric", exactly=("revenue",), prefer=MOST_VALUES),
        MatchRule("numeric", "revenue", prefer=MOST_VALUES),
        MatchRule("numeric", "value", prefer=MOST_VALUES),
        MatchRule("numeric", "conversion", prefer=MOST_VALUES),
    ),
    "clicks": (MatchRule("numeric", "click"),),
    "impressions": (MatchRule("numeric", "impression"),),
    "conversions": (
        MatchRule("numeric", exactly=("conversions", "conversion")),
        MatchRule("numeric", "conversion", prefer=FEWEST_VALUES),
    ),
    "daily_budget": (MatchRule("numeric", "budget", max_distinct=20),),
}

_MATCH_RULE_SCHEMA = "struct<kind string, word string, exactly array<string>, max_distinct bigint, prefer int>"


def with_header_overrides(rules: Rules = ROLE_RULES, **headers: str) -> Rules:
    """Return rules that map each given header, if present, to its role regardless of the column's values."""
    return rules | {
        role: (MatchRule(exactly=(header.lower(),)), *rules[role])
        for role, header in headers.items()
    }


def without_cardinality_limits(*roles: str, rules: Rules = ROLE_RULES) -> Rules:
    """Return rules with no cardinality limit for ``roles``, as needed for ids in large accounts."""
    return rules | {
        role: tuple(replace(rule, max_distinct=None) for rule in rules[role])
        for role in roles
    }


# A whole portfolio has far more campaigns and budgets than an advertiser's upload.
PORTFOLIO_RULES = without_cardinality_limits("campaign_id", "daily_budget")


def _matches_rule(column: Column, rule: Column) -> Column:
    """Check a column profile against a rule. Unset conditions evaluate to null and count as satisfied."""
    header = F.lower(column["column_name"])
    conditions = (
        F.when(rule["kind"] == "date", column["is_date"]).otherwise(
            rule["kind"] == column["kind"]
        )
        & (column["n_distinct"] <= rule["max_distinct"])
        & header.contains(rule["word"])
        & F.array_contains(rule["exactly"], header)
    )
    return F.coalesce(conditions, F.lit(True))


@built_once
def _match_role_positions(profile: str, rules_json: str) -> Column:
    def find_candidates(rule: Column, precedence: Column) -> Column:
        return F.transform(
            F.filter(profile, lambda column: _matches_rule(column, rule)),
            lambda column: F.struct(
                precedence.alias("precedence"),
                (rule["prefer"] * column["n_distinct"]).alias("preference"),
                column["position"].alias("position"),
            ),
        )

    rules_by_role = F.from_json(
        F.lit(rules_json), f"map<string, array<{_MATCH_RULE_SCHEMA}>>"
    )
    return F.transform_values(
        rules_by_role,
        lambda _, rules: F.array_min(F.flatten(F.transform(rules, find_candidates)))[
            "position"
        ],
    )


def detect_roles(profile: str, rules: Rules = ROLE_RULES) -> Column:
    """Map each role to its column position, or null if unmatched. ``profile`` names an array of column profiles."""
    return _match_role_positions(profile, json.dumps(rules, default=asdict))


def missing_roles(roles: Column) -> Column:
    """Return the required roles that have no matching column."""
    return F.filter(F.lit(list(REQUIRED_ROLES)), lambda role: roles[role].isNull())
