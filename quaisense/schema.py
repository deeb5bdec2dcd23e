"""Column names, types and fixed labels of the readings data model.

Internally every reading column has an ASCII snake_case name.  The French
headers that sensor gateways write into CSV files are translated at the CSV
boundary only (see :mod:`quaisense.sources.csv_io` and
:mod:`quaisense.sources.feed`).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve measured fields of a reading, in file order, with their types.
READING_FIELDS: list[tuple[str, T.DataType]] = [
    ("reading_date", T.DateType()),
    ("time_text", T.StringType()),
    ("co2_ppm", T.DoubleType()),
    ("pm_ugm3", T.DoubleType()),
    ("noise_db", T.DoubleType()),
    ("humidity_pct", T.DoubleType()),
    ("station", T.StringType()),
    ("line", T.StringType()),
    ("weather", T.StringType()),
    ("weekday", T.StringType()),
    ("iso_week", T.IntegerType()),
    ("crowding", T.StringType()),
]
READING_COLUMNS: list[str] = [name for name, _ in READING_FIELDS]

# CSV headers of the twelve fields, in the same order (the micro sign is U+00B5).
FRENCH_HEADERS: list[str] = [
    "Date",
    "Horaire",
    "CO2 (ppm)",
    "Particules fines (µg/m3)",
    "Bruit (dB)",
    "Humidite (%)",
    "Station",
    "Ligne de transport",
    "Meteo",
    "Jour de la semaine",
    "Semaine",
    "Affluence",
]
HEADER_TO_COLUMN: dict[str, str] = dict(zip(FRENCH_HEADERS, READING_COLUMNS))

# Landing table: the twelve fields plus the sensor network's id and the arrival time.
LANDING_COLUMNS: list[str] = ["reading_id", *READING_COLUMNS, "ingested_at"]
LANDING_SCHEMA = T.StructType(
    [T.StructField("reading_id", T.LongType())]
    + [T.StructField(n, t) for n, t in READING_FIELDS]
    + [T.StructField("ingested_at", T.TimestampNTZType())]
)
READINGS_SCHEMA = T.StructType([T.StructField(n, t) for n, t in READING_FIELDS])

MEASURE_COLUMNS: list[str] = ["co2_ppm", "pm_ugm3", "noise_db", "humidity_pct"]
CATEGORY_COLUMNS: list[str] = ["station", "line", "weather", "weekday", "crowding"]

# Pollution index divisors (CO2 ppm, fine particles ug/m3, noise dB) and alert threshold.
CO2_SCALE = 500.0
PM_SCALE = 80.0
NOISE_SCALE = 90.0
ALERT_THRESHOLD = 2.0
ALERT_LABEL = "ALERTE POLLUTION"
OK_LABEL = "OK"

# Crowding labels by hour band: rush hours, daytime, and the rest of the day.
RUSH_HOURS = (7, 8, 17, 18)
CROWDING_HIGH = "Elevee"
CROWDING_MEDIUM = "Moyenne"
CROWDING_LOW = "Faible"

# Labels the synthetic generator draws from.
WEATHER_LABELS = ["Ensoleille", "Nuageux", "Pluvieux", "Neigeux", "Brumeux", "Orageux"]
WEEKDAY_LABELS = ["Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi", "Dimanche"]

# Names of the three CO2 regressors.
MODEL_NAMES = ["LinearRegression", "DecisionTree", "RandomForest"]
