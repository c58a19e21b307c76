"""Column roles and fixed vocabularies of the poverty registry star.

Everything the operators need to know about names lives here, so a data set
with other column names only has to change this module.
"""

from __future__ import annotations

# The fifteen binary deprivation indicators, in catalogue order.
INDICATORS: tuple[str, ...] = tuple(f"I{j}" for j in range(1, 16))

# Indicators of the education and housing dimensions.
EDUCATION_INDICATORS: tuple[str, ...] = ("I1", "I2", "I3", "I4")
HOUSING_INDICATORS: tuple[str, ...] = ("I11", "I12", "I13", "I14", "I15")

RECORD_KEY = "persona_fact_sk"
LOAD_TS = "fecha_carga"
SURVEY_TS = "fecha_encuesta"
SCORE = "ipm_score"
POOR_FLAG = "es_pobre_ipm"
STORED_SEGMENT = "cluster_kmeans"

# Fact foreign keys and the dimension each one points to.
FACT_KEYS: dict[str, str] = {
    "municipio_sk": "dim_municipio",
    "persona_sk": "dim_persona",
    "clasificacion_sk": "dim_clasificacion",
    "zona_sk": "dim_zona",
    "tiempo_sk": "dim_tiempo",
}

# Age bands as (label, lowest age, highest age); ages outside 0..120 get no band.
AGE_BANDS: tuple[tuple[str, int, int], ...] = (
    ("0-5", 0, 5),
    ("6-12", 6, 12),
    ("13-17", 13, 17),
    ("18-28", 18, 28),
    ("29-59", 29, 59),
    ("60+", 60, 120),
)
MAX_VALID_AGE = 120

# Name used for places that have not been coded yet.
PLACEHOLDER_MUNICIPALITY = "Pendiente DIVIPOLA"

# Official group labels (with an en dash) and zone types.
GROUP_A = "A – Pobreza extrema"
GROUP_B = "B – Pobreza moderada"
URBAN = "Urbano"
RURAL = "Rural"

# Poverty labels written by derive_person_columns.
POOR_LABEL = "Pobre"
NOT_POOR_LABEL = "No pobre"

# Change-feed types.
CHANGE_UPDATE = "ACTUALIZACION"
CHANGE_INSERT = "INGRESO"
CHANGE_DELETE = "RETIRO"

# Description that the code book uses for "not reported".
NOT_REPORTED = "No informa"

# Row bound under which a dimension is shipped to every task instead of shuffled.
BROADCAST_ROW_LIMIT = 200_000
