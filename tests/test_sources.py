"""Test reading raw text and files. The malformed payloads, lines and files used here are synthetic."""

import gzip
import math
from datetime import date, datetime

import pytest

from sillon import schemas
from sillon.errors import MissingDataError
from sillon.execution import create_local_dataframe
from sillon.plans.ingest.collection import infer_csv_types, raw_collection
from sillon.plans.inputs import FarmData
from sillon.sources import files
from sillon.sources.csv_files import read_csv, write_csv
from sillon.sources.cycle_lines import parse_cycle_lines
from sillon.sources.ledger import CommitLog
from sillon.sources.stored import read_stored, store
from tests.helpers import collect_by_key, create_df, collect_sorted

DAYS = ["2024-06-01", "2024-06-02"]
VALID_LINE = "P-1,Maïs,2023,S,2023-05-01,2023-08-15,3.5,120,400,4.5"


def parse_and_collect_lines(spark, *lines):
    rows = [{"ligne_id": line_id, "ligne": line} for line_id, line in enumerate(lines)]
    return collect_by_key(
        parse_cycle_lines(create_df(spark, schemas.CYCLE_LINES, *rows)), "ligne"
    )


def test_parser_assigns_rejection_reasons(spark):
    expected_reasons = {
        VALID_LINE: None,
        "P-1,,2023,S,,,,,,": None,
        VALID_LINE + ",": "field_count",
        VALID_LINE.replace("3.5", "3,5"): "field_count",
        VALID_LINE.replace("4.5", '"4.5'): "field_count",
        "P-1," + '""' * 20_000: "field_count",
        VALID_LINE.replace("3.5", '"3,5"'): "bad_value",
        VALID_LINE.replace("2023-05-01", "01/05/2023"): "bad_value",
        ",Maïs,deux mille,S,,,,,,": "bad_value",
        VALID_LINE.replace("P-1", '" "'): "missing_key",
    }
    rows = parse_and_collect_lines(
        spark,
        *expected_reasons,
        "",
        "  ",
        None,
        "parcelle_id,culture",
        ' "parcelle_id" ,culture',
    )
    assert {line: row.motif for line, row in rows.items()} == expected_reasons
    assert all(
        row[name] is None
        for row in rows.values()
        if row.motif
        for name in schemas.DECLARATION.names
    )


def test_parser_strips_quotes_and_whitespace(spark):
    (row,) = parse_and_collect_lines(
        spark, ' P-1 , " Haricot, ""nain"" " ,"2023",S,2023-05-01,"",3.5, 120 ,,4.5'
    ).values()
    assert row[-11:-1] == (
        "P-1",
        'Haricot, "nain"',
        2023,
        "S",
        date(2023, 5, 1),
        None,
        3.5,
        120,
        None,
        4.5,
    )


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " a ",
        "a,b",
        '"',
        'a\\"b',
        "a\nb",
        "a\r\nb",
        "#x",
        "\\N",
        "null",
        "Mai\u0308s",
        "x" * 9000,
    ]
    timestamp = datetime(2024, 3, 31, 2, 30, 0, 123456)
    rows = [
        (text, i, 1 / (i + 3), date(9999, 12, 31), timestamp)
        for i, text in enumerate(texts)
    ]
    original_df = create_local_dataframe(
        spark, rows, "t string, n int, x double, d date, at timestamp_ntz"
    )
    write_csv(original_df, str(tmp_path / "copy"))
    assert collect_sorted(
        read_csv(spark, str(tmp_path / "copy"), original_df.schema)
    ) == collect_sorted(original_df)


def test_infer_csv_types(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        'a,b,c,d,e\n1,1,2024-01-01,"x,y",\n99999999999999999999,2.5,,7,\n'
    )
    inferred_types = collect_sorted(
        infer_csv_types(spark, str(tmp_path), ["t"]), "rang", "genre", "nb_valeurs"
    )
    assert inferred_types == [
        (1, "integer", 2),
        (2, "float", 2),
        (3, "date", 1),
        (4, "text", 2),
        (5, "text", 0),
    ]


def test_site_and_row_ids_are_optional_for_single_farm(spark, tmp_path):
    contents = {
        "meteo": "date,"
        + ",".join(schemas.WEATHER_MEASURES)
        + "\n2023-05-01,30,20,25,10,1,4,9,8\n",
        "parcelles": (
            "parcelle_id,superficie_ha,culture,type_sol,ph_sol,azote_N_ppm,phosphore_P_ppm,potassium_K_ppm,"
            "matiere_organique_pct,capacite_retention_eau,annee_derniere_analyse\n"
            "P-1,2,Maïs,Sableux,7,25,40,180,4.5,0.3,2022\n"
        ),
        "production": ",".join(schemas.DECLARATION.names)
        + f",note\r\n{VALID_LINE},fine\r\n",
        "marche": "semaine,culture,prix_fcfa_kg,demande_index\n2023-01-01,Maïs,120.0,1.05\n",
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.csv").write_text(content, encoding="utf-8")
    columns = (
        "cycle_id",
        "site_id",
        "meteo_bilan_hydrique",
        "indice_fertilite_sol",
        "revenu_brut_fcfa_ha",
    )
    assert collect_sorted(FarmData(spark, str(tmp_path)).enriched(), *columns) == [
        (1, 1, 6, 0.85, 420_000)
    ]


def test_errors_name_missing_inputs_and_columns(spark, tmp_path):
    (tmp_path / "marche.csv").write_text("semaine,culture\n")
    with pytest.raises(MissingDataError, match="meteo.parquet"):
        FarmData(spark, str(tmp_path)).readings()
    with pytest.raises(ValueError, match="prix_fcfa_kg"):
        FarmData(spark, str(tmp_path)).quotes()


def test_read_stored_requires_success_marker(spark, tmp_path):
    store(spark.range(3), str(tmp_path / "result"))
    (tmp_path / "result" / "_SUCCESS").unlink()
    with pytest.raises(MissingDataError):
        read_stored(spark, str(tmp_path / "result"))


def test_writes_refuse_to_overwrite_inputs_or_unrelated_files(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep me")
    for write, path in ((store, tmp_path), (write_csv, notes_path)):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(path))
    with pytest.raises(ValueError, match="own inputs"):
        raw_collection(spark, str(tmp_path), f"file:{tmp_path}/")
    assert notes_path.read_text() == "keep me"


def test_commit_log_preserves_order_ignores_drafts_and_never_overwrites(
    spark, tmp_path
):
    commit_log = CommitLog(spark, str(tmp_path))
    assert commit_log.last() == {}
    for step in range(11):
        commit_log.append(step=step, note="é")
    (tmp_path / "000000011.json.0.draft").write_text("{cut")
    assert [entry["step"] for entry in commit_log.entries()] == list(range(11))
    assert commit_log.last() == {"step": 10, "note": "é"}
    with pytest.raises(FileExistsError):
        files.create_text_file(spark, f"{tmp_path}/000000000.json", "{}")
