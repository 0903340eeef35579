"""The export-file readers on hand-built lines.

The lines are made up for these tests and carry the export's oddities: a
byte-order mark before the header, CRLF and bare LF endings, a blank line,
a repeated header, a quoted name holding a ``;``, rows of 8 and 10 fields,
empty fields and a non-numeric user id.
"""

from __future__ import annotations

import os

from tripforge.sources import export_csv

HEADER = "PERIODO;ID_USUARIO;FECHA_HORA_RETIRO;ORIGEN_ESTACION;NOMBRE_ORIGEN;DESTINO_ESTACION;NOMBRE_DESTINO;TIEMPO_USO;FECHA_CREACION"

LINES = {
    "a.csv": [
        "﻿" + HEADER + "\r",
        "202401;12;3/1/2024 7:05;5;PLAZA;7;PARQUE;0H 8MIN 34SEG;01/02/2024\r",
        '202401;13;03/01/2024 08:00;5;"CALLE 1; NORTE";8;RIO;0H 10MIN 0SEG;01/02/2024\r',
        "\r",
        HEADER + "\r",
        "202401;ABC;03/01/2024 09:00;5;PLAZA;7;PARQUE;;01/02/2024\r",
        "202401;14;03/01/2024 10:00;5;PLAZA;7;PARQUE;0H 1MIN 0SEG\r",
        "202401;15;03/01/2024 11:00;5;PLAZA;7;PARQUE;0H 1MIN 0SEG;01/02/2024;EXTRA\r",
        "202401;16;03/01/2024 12:00;5;;7;PARQUE;0H 2MIN 0SEG;31/02/2025",
    ],
    "b.csv": [
        HEADER,
        "202402;20;1/2/2024 6:00;9;ESTE;10;OESTE;1H 0MIN 0SEG;01/03/2024",
    ],
}


def _lines_df(spark):
    rows = [(f, i + 1, text) for f, lines in LINES.items() for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def _split(text: str) -> list:
    """Plain splitting: ``;`` outside double quotes separates fields."""
    fields, cur, quoted = [], "", False
    for ch in text:
        if ch == '"':
            quoted = not quoted
            cur += ch
        elif ch == ";" and not quoted:
            fields.append(cur)
            cur = ""
        else:
            cur += ch
    fields.append(cur)
    out = []
    for f in fields:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            out.append(f[1:-1])
        else:
            out.append(f if f != "" else None)
    return out


def _expected_rows():
    want = {}
    for f, lines in LINES.items():
        for i, text in enumerate(lines[1:], start=2):
            fields = _split(text.removesuffix("\r").removeprefix("﻿"))
            padded = (fields + [None] * 9)[:9]
            want[(f, i)] = (*padded, len(fields), len(fields) != 9)
    return want


def test_parse_export_lines(spark):
    got = export_csv.parse_export_lines(_lines_df(spark))
    cols = [*export_csv.EXPORT_COLUMNS, "n_fields", "malformed"]
    assert {(r.file_name, r.line_no): tuple(r[c] for c in cols) for r in got.collect()} == _expected_rows()


def test_file_report(spark):
    got = {r.file_name: r.asDict() for r in export_csv.export_file_report(_lines_df(spark)).collect()}
    assert got["a.csv"] == {
        "file_name": "a.csv", "lines": 9, "data_rows": 8, "malformed": 3, "blank": 1, "repeated_headers": 1, "has_bom": True,
    }
    assert got["b.csv"] == {
        "file_name": "b.csv", "lines": 2, "data_rows": 1, "malformed": 0, "blank": 0, "repeated_headers": 0, "has_bom": False,
    }


def test_csv_reader_round_trip(spark, tmp_path):
    """Files written from the lines and read back with Spark's CSV reader
    give the same well-formed rows as the table-of-lines parser."""
    folder = tmp_path / "export"
    folder.mkdir()
    for name, lines in LINES.items():
        # The byte-order mark is left out of the written files; it only
        # ever precedes the header, which both readers skip.
        content = "\n".join(line.removeprefix("﻿") for line in lines) + "\n"
        (folder / name).write_text(content, encoding="utf-8")
    read = export_csv.read_trips_csv(spark, str(folder))
    got = sorted(
        tuple(r[c] for c in export_csv.EXPORT_COLUMNS)
        for r in read.where("_corrupt_record IS NULL").collect()
    )
    parsed = export_csv.parse_export_lines(_lines_df(spark)).where("NOT malformed")
    # A repeated header is a nine-field data row for both readers.
    want = sorted(tuple(r[c] for c in export_csv.EXPORT_COLUMNS) for r in parsed.collect())
    assert got == want
    assert {os.path.basename(r.file_name) for r in read.select("file_name").collect()} == set(LINES)
