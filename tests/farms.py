"""Edge-case test data for a small farm network. All of it, including the malformed strings, is synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from sillon import schemas

SCHEMAS = {
    "sites": schemas.SITES,
    "meteo": schemas.READINGS,
    "meteo_reponses": schemas.RESPONSES,
    "parcelles": schemas.PLOTS,
    "production": schemas.CYCLES,
    "production_lignes": schemas.CYCLE_LINES,
    "marche": schemas.QUOTES,
    "scenarios": schemas.SCENARIOS,
    "alertes": schemas.ALERTS,
}
TYPICAL_YIELDS = {"Maïs": 3, "Manioc": 12, "Tomate": 24, "Fonio": 1}
EDGE_CASE_CROPS = ["maïs", "Maïs ", "Mai\u0308s", "", 'Haricot, "nain"', "x" * 60]
LONG_RAINS = "Grande Saison Pluies"
SHORT_RAINS = "Petite Saison Pluies"
JANUARY_ARRIVAL_TIME = datetime(2025, 1, 10, 6)

Tables = dict[str, list[dict]]


def write_tables(folder: Path, tables: Tables) -> str:
    """Write all nine tables as Parquet and return the directory path. Tables not given are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _inject_invalid_values(
    rng: random.Random, values: dict, probability: float = 0.03
) -> dict:
    """Return a copy with values randomly replaced by null or, for floats, by null, NaN or infinity."""
    corrupted = dict(values)
    for name, value in values.items():
        if rng.random() < probability:
            corrupted[name] = (
                rng.choice([None, math.nan, math.inf])
                if isinstance(value, float)
                else None
            )
    return corrupted


def _generate_measures(rng: random.Random, **ranges: tuple[float, float]) -> dict:
    return {name: round(rng.uniform(*bounds), 2) for name, bounds in ranges.items()}


def _generate_arrival_time(rng: random.Random, day: date) -> datetime:
    return (
        JANUARY_ARRIVAL_TIME
        if rng.random() < 0.02
        else datetime(day.year, day.month, day.day) + timedelta(hours=30)
    )


def _generate_readings(rng: random.Random) -> list[dict]:
    rows = [
        {"site_id": 4, "jour": None, "temp_max": 30.0, "recu_le": JANUARY_ARRIVAL_TIME}
    ]
    for site_id in (1, 1, 1, 2, 3):
        for offset in range(100, 680 if site_id == 3 else 735):
            day = date(2023, 1, 1) + timedelta(days=offset)
            measures = _generate_measures(
                rng,
                temp_max=(28, 37 if site_id == 2 else 35.5),
                temp_min=(14.8, 24),
                temp_moy=(22, 30),
                precipitation_mm=(-0.3, 6 if site_id == 2 else 8),
                heures_pluie=(0, 9),
                evapotranspiration=(3, 5),
                vent_max_kmh=(3, 30),
                ensoleillement_h=(4, 11),
            )
            if rng.random() < 0.02:
                measures |= rng.choice(
                    [{"temp_max": 99.9}, {"temp_min": -99.9}, {"vent_max_kmh": 9999.0}]
                )
            if site_id == 3:
                measures["evapotranspiration"] = None
            arrival_time = (
                datetime(2024, 11, 20)
                if site_id == 3
                else _generate_arrival_time(rng, day)
            )
            rows.append(
                {"site_id": site_id, "recu_le": arrival_time}
                | _inject_invalid_values(rng, {"jour": day} | measures)
            )
    rng.shuffle(rows)
    return rows


def _generate_plots(rng: random.Random) -> list[dict]:
    plots = []
    for index in range(40):
        attributes = _generate_measures(
            rng,
            superficie_ha=(1, 9),
            ph_sol=(5, 8),
            azote_n_ppm=(10, 70),
            phosphore_p_ppm=(10, 50),
            potassium_k_ppm=(80, 220),
            matiere_organique_pct=(1, 5),
            capacite_retention_eau=(0.2, 0.5),
        )
        attributes |= {
            "culture": rng.choice(list(TYPICAL_YIELDS)),
            "type_sol": "Sableux",
            "annee_derniere_analyse": 2022,
        }
        plots.append(
            {
                "parcelle_id": f"P-{index * 400:08d}",
                "site_id": [1, 1, 1, 2, 2, 3, 5][index % 7],
            }
        )
        plots[-1] |= _inject_invalid_values(rng, attributes)
    return plots


def _generate_cycles(rng: random.Random, plots: list[dict]) -> list[dict]:
    rows = []
    for plot in [
        *plots,
        plots[0],
        {"parcelle_id": "P-not-registered", "site_id": 2, "culture": "Maïs"},
    ]:
        for year, month in ((2023, 5), (2023, 9), (2024, 5), (2024, 9)):
            sowing_date = date(year, month, rng.randint(1, 9))
            harvest_date = sowing_date + timedelta(days=rng.randint(80, 110))
            typical_yield = TYPICAL_YIELDS.get(plot["culture"], 2)
            cycle = {
                "parcelle_id": plot["parcelle_id"],
                "culture": (
                    rng.choice(EDGE_CASE_CROPS)
                    if rng.random() < 0.08
                    else plot["culture"]
                ),
                "annee": year,
                "saison": LONG_RAINS if month == 5 else SHORT_RAINS,
                "date_semis": sowing_date,
                "date_recolte": harvest_date,
            }
            cycle |= _generate_measures(
                rng,
                rendement_t_ha=(0.8 * typical_yield, 1.2 * typical_yield),
                engrais_kg_ha=(80, 200),
                eau_irrigation_m3_ha=(200, 600),
                pesticide_l_ha=(2, 8),
            )
            rows.append(
                {
                    "site_id": plot["site_id"],
                    "recu_le": _generate_arrival_time(rng, harvest_date),
                }
                | _inject_invalid_values(rng, cycle, 0.02)
            )
    edge_cases = [
        {"date_recolte": date(2020, 1, 1)},
        {"date_semis": date(2023, 6, 1), "date_recolte": date(2023, 6, 1)},
        {"date_recolte": date(9999, 12, 31)},
        {"engrais_kg_ha": 0.0},
        {"engrais_kg_ha": 0.001},
        {"rendement_t_ha": 0.0},
        {"rendement_t_ha": 480.0},
    ]
    for row, edge_case in zip(rows[1::5], edge_cases):
        row |= edge_case
    return rows


def _generate_quotes(rng: random.Random) -> list[dict]:
    rows = []
    long_series = [(1, "Maïs", 150), (2, "Maïs", 150), (1, "Tomate", 150)]
    short_series = [(1, "Manioc", 60), (2, "maïs", 1), (2, "x" * 60, 2)]
    for market_id, crop, num_weeks in long_series + short_series:
        for week in range(num_weeks):
            sunday = date(2024, 12, 29) - timedelta(weeks=week)
            price = float(
                round(200 * (1 + 0.2 * math.sin(week / 8.3)) * rng.uniform(0.95, 1.05))
            )
            quote = {
                "semaine": sunday,
                "culture": crop,
                "prix_fcfa_kg": price,
                "demande_index": 1.005,
            }
            rows.append(
                {"marche_id": market_id, "recu_le": _generate_arrival_time(rng, sunday)}
                | _inject_invalid_values(rng, quote, 0.01)
            )
    return [*rows, dict(rows[0]), rows[1] | {"prix_fcfa_kg": 0.0}]


def _generate_cycle_lines() -> list[dict]:
    lines = [
        "parcelle_id,culture,annee,saison,date_semis,date_recolte,rendement,engrais,eau,pesticide",
        f"P-00000000,Maïs,2023,{LONG_RAINS},2023-05-01,2023-08-15,3.5,120,400,4.5",
        f'"P-00000000","Haricot, ""nain""", 2023 ,{LONG_RAINS},2023-05-01,,,120,400,4.5',
        f"P-77,Tomate,2022,{SHORT_RAINS},2022-09-01,2022-11-30,20,120,400,4.5",
        f'P-78,Tomate,2024,{SHORT_RAINS},2024-09-01,2024-11-30,"2,5",120,400,4.5',
        f"P-79,Tomate,2024,{SHORT_RAINS},2024-09-31,2024-11-30,2.5,120,400,4.5",
        f",Tomate,2024,{SHORT_RAINS},2024-09-01,2024-11-30,2.5,120,400,4.5",
        "P-80,Tomate,2024",
        "  ",
        None,
    ]
    return [
        {
            "site_id": 1,
            "fichier": "cycles.csv",
            "ligne": line,
            "recu_le": JANUARY_ARRIVAL_TIME,
        }
        for line in lines
    ]


def _generate_scenarios(rng: random.Random) -> list[dict]:
    requests = [{"culture": crop} for crop in (*TYPICAL_YIELDS, "Riz", None)]
    for _ in range(30):
        measures = _generate_measures(
            rng, ph_sol=(3.5, 9.5), bilan_hydrique=(-400, 400), engrais_kg_ha=(-10, 200)
        )
        requests.append(
            _inject_invalid_values(
                rng, measures | {"culture": rng.choice(list(TYPICAL_YIELDS))}, 0.1
            )
        )
    return [
        request
        | {"site_id": 1, "recu_le": JANUARY_ARRIVAL_TIME + timedelta(hours=index)}
        for index, request in enumerate(requests)
    ]


def _generate_alerts(rng: random.Random) -> list[dict]:
    alert = {
        "parcelle_id": "P-1",
        "type_alerte": "DEFICIT_HYDRIQUE",
        "message": 'two\n"lines"',
    }
    return [
        _inject_invalid_values(
            rng,
            alert
            | {
                "date_alerte": datetime(2022, 9, 1 + index % 4),
                "resolue": index % 3 == 0,
            },
            0.15,
        )
        for index in range(20)
    ]
