"""Schemas for the raw inputs and the intermediate tables shared between jobs.

Column names are in French to match the farms' source files and the language of the report users.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the named ``columns``."""
    extra_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType(
        [field for schema in base_schemas for field in schema] + extra_fields
    )


def double_fields(*names: str) -> dict[str, DataType]:
    """Return keyword arguments for :func:`build_schema` that declare double columns."""
    return dict.fromkeys(names, DOUBLE)


WEATHER_MEASURES = (
    "temp_max",
    "temp_min",
    "temp_moy",
    "precipitation_mm",
    "heures_pluie",
    "evapotranspiration",
    "vent_max_kmh",
    "ensoleillement_h",
)
SOIL_TEST_COLUMNS = (
    "ph_sol",
    "azote_n_ppm",
    "phosphore_p_ppm",
    "potassium_k_ppm",
    "matiere_organique_pct",
)
CYCLE_KEY = ("parcelle_id", "annee", "saison")
CYCLE_MEASURES = (
    "rendement_t_ha",
    "engrais_kg_ha",
    "eau_irrigation_m3_ha",
    "pesticide_l_ha",
)

SITES = build_schema(site_id=BIGINT, nom=STRING, latitude=DOUBLE, longitude=DOUBLE)

WEATHER_DAYS = build_schema(
    site_id=BIGINT, jour=DATE, **double_fields(*WEATHER_MEASURES)
)

READINGS = build_schema(build_schema(releve_id=BIGINT), WEATHER_DAYS, recu_le=TIMESTAMP)

RESPONSES = build_schema(
    reponse_id=BIGINT, site_id=BIGINT, statut_http=INT, corps=STRING, recu_le=TIMESTAMP
)

PLOT_SOIL = build_schema(
    type_sol=STRING,
    **double_fields(*SOIL_TEST_COLUMNS),
    capacite_retention_eau=DOUBLE,
    annee_derniere_analyse=INT,
)

PLOTS = build_schema(
    build_schema(
        parcelle_id=STRING, site_id=BIGINT, superficie_ha=DOUBLE, culture=STRING
    ),
    PLOT_SOIL,
)

DECLARATION = build_schema(
    parcelle_id=STRING,
    culture=STRING,
    annee=INT,
    saison=STRING,
    date_semis=DATE,
    date_recolte=DATE,
    **double_fields(*CYCLE_MEASURES),
)

_CYCLE = build_schema(build_schema(cycle_id=BIGINT, site_id=BIGINT), DECLARATION)

CYCLES = build_schema(_CYCLE, recu_le=TIMESTAMP)

CYCLE_LINES = build_schema(
    ligne_id=BIGINT, site_id=BIGINT, fichier=STRING, ligne=STRING, recu_le=TIMESTAMP
)

QUOTES = build_schema(
    cotation_id=BIGINT,
    marche_id=BIGINT,
    semaine=DATE,
    culture=STRING,
    prix_fcfa_kg=DOUBLE,
    demande_index=DOUBLE,
    recu_le=TIMESTAMP,
)

SCENARIOS = build_schema(
    scenario_id=BIGINT,
    site_id=BIGINT,
    culture=STRING,
    **double_fields(
        *SOIL_TEST_COLUMNS, "temp_moy_cycle", "pluie_totale_mm", "bilan_hydrique"
    ),
    jours_stress=INT,
    ensoleillement_h=DOUBLE,
    duree_cycle_jours=INT,
    **double_fields("engrais_kg_ha", "eau_irrigation_m3_ha"),
    recu_le=TIMESTAMP,
)

ALERTS = build_schema(
    alerte_id=BIGINT,
    parcelle_id=STRING,
    type_alerte=STRING,
    severite=STRING,
    message=STRING,
    valeur=DOUBLE,
    seuil=DOUBLE,
    date_alerte=TIMESTAMP,
    resolue=BOOLEAN,
)

DAY_FEATURES = build_schema(
    stress_thermique=INT, bilan_hydrique=DOUBLE, mois=INT, semaine=INT, saison=STRING
)

CLEAN_WEATHER = build_schema(WEATHER_DAYS, DAY_FEATURES)

INGESTED_WEATHER = build_schema(
    build_schema(reponse_id=BIGINT, rang=INT), CLEAN_WEATHER
)

WEEKLY_WEATHER = build_schema(
    site_id=BIGINT,
    semaine_debut=DATE,
    **double_fields("temp_moy", "temp_max", "temp_min", "pluie_totale"),
    jours_stress=BIGINT,
    bilan_hydrique=DOUBLE,
)

CYCLE_WEATHER = build_schema(
    meteo_temp_moy_cycle=DOUBLE,
    meteo_temp_max_max=DOUBLE,
    meteo_jours_stress=INT,
    meteo_pluie_totale_mm=DOUBLE,
    meteo_pluie_moy_mm=DOUBLE,
    meteo_bilan_hydrique=DOUBLE,
    meteo_etp_totale=DOUBLE,
    meteo_ensoleillement_moy_h=DOUBLE,
)

ENRICHED_CYCLES = build_schema(
    _CYCLE,
    build_schema(production_totale_t=DOUBLE, superficie_ha=DOUBLE),
    PLOT_SOIL,
    CYCLE_WEATHER,
    prix_moy_fcfa_kg=DOUBLE,
    indice_fertilite_sol=DOUBLE,
    score_risque_climatique=DOUBLE,
    efficience_eau=DOUBLE,
    efficience_engrais=DOUBLE,
    revenu_brut_fcfa_ha=DOUBLE,
    cout_intrants_fcfa_ha=DOUBLE,
    marge_nette_fcfa_ha=DOUBLE,
    alerte_deficit_hydrique=INT,
    alerte_stress_thermique=INT,
)
