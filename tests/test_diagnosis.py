"""Tests for loader notices, rejection diagnostics and stitched upload history."""

import pytest

from adhorizon.plans import folders, uploads
from adhorizon.sources.store import Store
from tests.support.builders import HEADER, csv_text, day, make_upload, write_uploads
from tests.support.compare import (
    assert_rows_match,
    index_by_key,
    select_fields,
    records,
)
from tests.support.plain_uploads import archive_in, as_day, is_number

GUESSES_BY_ROLE = {
    "campaign_id": ("row_number_ids", "id", "numeric"),
    "campaign_name": ("unknown_names", "name", "text"),
    "campaign_type": ("default_type", "type", "text"),
    "conversions": ("revenue_as_conversions", "conversion", "numeric"),
    "daily_budget": ("zero_budget", "budget", "numeric"),
}
ROLE_KEYWORDS = {
    "spend": "spend cost",
    "revenue": "revenue value conversion",
    "clicks": "click",
    "impressions": "impression",
}
SUSPECT_FIELDS = (
    "suspect_column",
    "n_bad_cells",
    "first_bad_record",
    "first_bad_value",
)


@pytest.fixture
def archive(data_dir):
    return archive_in(data_dir)


def expected_guesses(file):
    for role, (notice, keyword, kind) in GUESSES_BY_ROLE.items():
        if file.roles[role] is None:
            column = next(
                (
                    column
                    for column in file.profile
                    if keyword in column["column_name"].lower()
                ),
                None,
            )
            reason = (
                "no_column"
                if not column
                else "wrong_kind" if column["kind"] != kind else "too_many_values"
            )
            yield notice, column and column["column_name"], reason
    if file.spend_unit["is_micros"]:
        yield "spend_in_micros", file.header_of("spend"), "large_median"


def expected_suspect_fields(file, role):
    columns = list(zip(file.headers, file.columns, strict=True))
    date_columns = [
        column for column in columns if role == "date" and any(map(as_day, column[1]))
    ]
    keyword_matches = [
        column
        for column in columns
        if any(
            keyword in column[0].lower()
            for keyword in ROLE_KEYWORDS.get(role, role).split()
        )
    ]
    for header, cells in date_columns + keyword_matches:
        is_valid = as_day if role == "date" else is_number
        invalid_cells = [
            (record_number, cell)
            for record_number, cell in enumerate(cells, 1)
            if cell is not None and not is_valid(cell)
        ]
        return (
            header,
            len(invalid_cells),
            *(invalid_cells[0] if invalid_cells else (None, None)),
        )
    return (None,) * 4


def test_loader_notices_report_every_assumption(spark, data_dir, archive):
    expected = [
        {
            "advertiser_id": file.advertiser,
            "file_id": file.id,
            "notice": notice,
            "column_name": name,
            "reason": reason,
        }
        | {
            "assumed_type": file.fallback_type if notice == "default_type" else None,
            "n_records": len(file.records),
        }
        for file in archive.files
        if not file.missing_roles
        for notice, name, reason in expected_guesses(file)
    ]
    rows = records(uploads.loader_notices(spark, data_dir))
    file_names = {file.id: file.name for file in archive.files}
    for row in rows:
        message = row.pop("message")
        assert (
            file_names[row["file_id"]] in message
            and (row["column_name"] or "") in message
        )
    assert_rows_match(rows, expected)


def test_rejection_diagnosis_reports_first_invalid_cell(spark, data_dir, archive):
    files_by_id = {file.id: file for file in archive.files}
    expected = []
    for issue in archive.issues:
        file = files_by_id[issue["file_id"]]
        mapping = sorted(
            f"{role}={file.header_of(role)}"
            for role in file.roles
            if file.header_of(role)
        )
        schema_fields = {"available_columns": file.headers, "detected_mapping": mapping}
        suspect_values = (
            expected_suspect_fields(file, issue["detail"])
            if issue["issue"] == "missing_role"
            else (None,) * 4
        )
        expected.append(
            issue
            | (schema_fields if file.readable else dict.fromkeys(schema_fields))
            | dict(zip(SUSPECT_FIELDS, suspect_values))
        )
    rows = records(folders.rejection_diagnosis(spark, data_dir))
    assert all(files_by_id[row["file_id"]].name in row.pop("message") for row in rows)
    assert_rows_match(rows, expected)


def test_rejection_notice_includes_actionable_details(spark, tmp_path):
    files = [
        make_upload(1, csv_text(extra=["2024-02-01,7,a,SEARCH,--,1,1,1,1,20"])),
        make_upload(2, csv_text(extra=["," * 10]), "bing.csv"),
        make_upload(3, csv_text(range(3), HEADER.upper()), "meta.csv"),
    ]
    rows = index_by_key(
        folders.rejection_diagnosis(
            spark, write_uploads(tmp_path, files), str(tmp_path / "out")
        ),
        "detail",
    )
    assert list(select_fields(rows["spend"], *SUSPECT_FIELDS).values()) == [
        "spend",
        1,
        7,
        "--",
    ]
    assert list(select_fields(rows["date"], *SUSPECT_FIELDS).values()) == [
        "DAY",
        0,
        None,
        None,
    ]
    (notice,) = Store(spark, str(tmp_path / "out")).read(folders.NOTICES).collect()
    expected_substrings = (
        "'--' in record 7",
        "more fields than the header",
        "clicks=CLICKS",
        HEADER.replace(",", ", "),
    )
    assert all(substring in notice.message for substring in expected_substrings)


def test_stitch_upload_history_uses_latest_file_covering_each_date(
    spark, data_dir, archive
):
    expected = []
    for (advertiser, source), feed in archive.feeds.items():
        for index, file in enumerate(feed):
            newer_date_ranges = [
                (min(newer_file.facts)[0], max(newer_file.facts)[0])
                for newer_file in feed[index + 1 :]
                if newer_file.facts
            ]
            for key, fact in file.facts.items():
                if not any(
                    start <= fact["date"] <= end for start, end in newer_date_ranges
                ):
                    n_uploads = sum(key in upload.facts for upload in feed)
                    expected.append(
                        {
                            "advertiser_id": advertiser,
                            "source": source,
                            "n_uploads": n_uploads,
                        }
                        | fact
                    )
    history_df = uploads.stitch_upload_history(spark, data_dir)
    assert_rows_match(
        history_df, [select_fields(row, *history_df.columns) for row in expected]
    )


def test_newer_upload_drops_dates_missing_within_its_range(spark, tmp_path):
    files = [
        make_upload(1, csv_text(range(10))),
        make_upload(2, csv_text([3, 4, 6, 7, 8], revenue=900)),
        make_upload(3, None),
    ]
    rows = uploads.stitch_upload_history(
        spark, write_uploads(tmp_path, files)
    ).collect()
    older_rows = [(day(n), 50 + n, 1) for n in (0, 1, 2, 9)]
    newer_rows = [(day(n), 900 + n, 2) for n in (3, 4, 6, 7, 8)]
    assert sorted((row.date, row.revenue, row.n_uploads) for row in rows) == sorted(
        older_rows + newer_rows
    )
