"""Column names and types shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Weather API parameter codes in the order the hourly landing table stores them.
RAW_CODES = ["T2M", "RH2M", "T2MWET", "PRECTOTCORR", "WS10M", "WD10M",
             "T2MDEW", "V10M", "PS", "QV2M", "U10M"]

# Parameter codes in the order a download request lists them; precipitation
# is requested as PRECTOT and may come back under either code.
REQUEST_CODES = ["T2M", "RH2M", "T2MWET", "PRECTOT", "WS10M", "WD10M",
                 "T2MDEW", "V10M", "PS", "QV2M", "U10M"]

# API code -> stored (French) measure name.
STORED_NAMES = {
    "T2M": "temperature_air",
    "PS": "pression",
    "WS10M": "intensite_vent",
    "QV2M": "humidite_specifique",
    "T2MDEW": "temperature_point_rosee",
    "U10M": "composante_est_ouest_vent",
    "V10M": "vitesse_vent",
    "RH2M": "humidite_relative",
    "WD10M": "direction_vent",
    "T2MWET": "temperature_humide",
    "PRECTOTCORR": "precipitations_corrigees",
}

# Stored measures in the column order of the hourly table.
MEASURES = ["temperature_air", "pression", "intensite_vent", "humidite_specifique",
            "temperature_point_rosee", "composante_est_ouest_vent", "vitesse_vent",
            "humidite_relative", "direction_vent", "temperature_humide",
            "precipitations_corrigees"]

# The 15 columns loaded into the hourly table (the serial id comes first when stored).
LOAD_COLUMNS = ["ville", "pays", *MEASURES, "date", "heure"]
STORED_COLUMNS = ["id", *LOAD_COLUMNS]

# Measures of the daily series in its own column order.
DAILY_MEASURES = ["direction_vent", "temperature_humide", "pression", "humidite_specifique",
                  "temperature_point_rosee", "vitesse_vent", "intensite_vent", "temperature_air",
                  "humidite_relative", "composante_est_ouest_vent", "precipitations_corrigees"]

RAW_HOURLY_SCHEMA = T.StructType(
    [T.StructField("date", T.StringType()), T.StructField("ville", T.StringType()),
     T.StructField("pays", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in RAW_CODES]
    + [T.StructField("ingested_at", T.TimestampType())])

STORED_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("ville", T.StringType()),
     T.StructField("pays", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in MEASURES]
    + [T.StructField("date", T.DateType()), T.StructField("heure", T.StringType())])

DAILY_SCHEMA = T.StructType(
    [T.StructField("date", T.DateType()), T.StructField("pays", T.StringType()),
     T.StructField("ville", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in DAILY_MEASURES])

# Lower bound below which a reading is an API fill value (-999).
FILL_GUARD = -30.0
