"""Landing hand-written CSV exports: headers, quoting, line breaks and empty fields."""

from __future__ import annotations

import pytest

from storeloom.sources.exports import (
    CUSTOMER_EXPORT_COLUMNS,
    column_to_header,
    header_to_column,
    land_export,
    read_export,
)
from storeloom.sources.tables import Warehouse


def test_header_mapping():
    assert header_to_column("Lineitem sku") == "lineitem_sku"
    assert header_to_column("Body (HTML)") == "body_html"
    assert header_to_column(" Created at ") == "created_at"
    assert all(header_to_column(column_to_header(c)) == c for c in CUSTOMER_EXPORT_COLUMNS)


def _write(folder, name, header, rows):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(header + "\n" + "\n".join(rows) + "\n", encoding="utf-8")


def test_customer_export_round_trip(spark, scratch):
    header = ",".join(column_to_header(c) for c in CUSTOMER_EXPORT_COLUMNS)
    blanks = "," * (len(CUSTOMER_EXPORT_COLUMNS) - 5)
    # Invented customers: a quoted comma, doubled quotes, a two-line note, padded and empty values.
    rows_a = [
        f'11,"Ann, Jr.",Lee, ANN@Example.com ,yes{blanks}',
        f'12,"Bo ""B"" Ray","",bo@example.com,{blanks}',
    ]
    rows_b = [f'13,Cy,"Multi\nline",,no{blanks}']
    _write(scratch / "export", "part-1.csv", header, rows_a)
    _write(scratch / "export", "part-2.csv", header, rows_b)
    landed = land_export(spark, str(scratch / "export"), "customer_export", str(scratch / "raw"))
    got = {r.customer_id: r for r in landed.collect()}
    assert landed.columns == list(CUSTOMER_EXPORT_COLUMNS)
    assert got["11"].first_name == "Ann, Jr." and got["11"].email == " ANN@Example.com "
    assert got["12"].first_name == 'Bo "B" Ray' and got["12"].last_name is None
    assert got["13"].last_name == "Multi\nline" and got["13"].email is None
    assert got["13"].accepts_email_marketing == "no"
    assert len(got) == 3


def test_a_stopped_landing_leaves_the_previous_table(spark, scratch):
    header, blanks = ",".join(column_to_header(c) for c in CUSTOMER_EXPORT_COLUMNS), "," * (len(CUSTOMER_EXPORT_COLUMNS) - 1)
    raw = str(scratch / "raw")
    _write(scratch / "first", "part.csv", header, [f"11{blanks}"])
    land_export(spark, str(scratch / "first"), "customer_export", raw)
    _write(scratch / "broken", "part-1.csv", header, [f"12{blanks}"])
    _write(scratch / "broken", "part-2.csv", header, ["13,too few fields"])
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE|malformed"):
        land_export(spark, str(scratch / "broken"), "customer_export", raw)
    tables = Warehouse(spark, raw)
    assert [r.customer_id for r in tables.current("customer_export").collect()] == ["11"]
    _write(scratch / "next", "part.csv", header, [f"14{blanks}"])
    land_export(spark, str(scratch / "next"), "customer_export", raw)
    assert [r.customer_id for r in tables.current("customer_export").collect()] == ["14"]
    assert tables.names() == ["customer_export"] and len(tables.superseded("customer_export")) == 2


def test_wrong_headers_are_rejected(spark, scratch):
    _write(scratch / "bad", "part.csv", "Customer Id,Nickname", ["1,x"])
    with pytest.raises(ValueError):
        read_export(spark, str(scratch / "bad"), "customer_export")
