"""Export files load whole or not at all.  The lines are made up for the test."""

from __future__ import annotations

from tripforge.plans import load_jobs

HEADER = "PERIODO;ID_USUARIO;FECHA;ORIGEN;NOMBRE;DESTINO;NOMBRE;TIEMPO;FECHA_CREACION"
GOOD = "202401;7;01/01/2024 10:00;1;A;2;B;0H 1MIN 0SEG;01/02/2024"


def test_one_bad_row_leaves_nothing_behind(spark, tmp_path):
    files = {
        "good": [HEADER, GOOD, GOOD, GOOD.replace(";7;", ";;").replace("01/02/2024", "")],
        "header only": [HEADER],
        "fields": [HEADER, GOOD, "202401;8", GOOD.replace(";7;", ";x;")],
        "user": [HEADER, GOOD.replace(";7;", ";ABC;").replace("01/02/2024", "31/02/2025"), GOOD],
        "date": [HEADER, GOOD, GOOD.replace("01/02/2024", "31/02/2025")],
    }
    rows = [(name, n, line + "\r") for name, held in files.items() for n, line in enumerate(held, 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    table = f"{tmp_path}/import"
    for times in (1, 2):
        got = {r["file_name"]: tuple(r)[1:] for r in load_jobs.load_files_strict(lines, table).collect()}
        assert got == {
            "good": (True, 3, 0, None, None),
            "header only": (True, 0, 0, None, None),
            "fields": (False, 0, 2, 3, "fields"),
            "user": (False, 0, 1, 2, "user_id"),
            "date": (False, 0, 1, 3, "created_at"),
        }
        assert spark.read.parquet(table).count() == 3 * times
