"""The on-time flight record: schema, natural key and column roles.

Everything specific to the flight data lives here; the operators only take
column names.  The 27 columns follow the layout of the yearly source files.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 27 columns of the source files, in file order, with their Spark types.
FLIGHT_FIELDS: list[tuple[str, T.DataType]] = [
    ("FL_DATE", T.TimestampType()),
    ("OP_CARRIER", T.StringType()),
    ("OP_CARRIER_FL_NUM", T.IntegerType()),
    ("ORIGIN", T.StringType()),
    ("DEST", T.StringType()),
    ("CRS_DEP_TIME", T.IntegerType()),
    ("DEP_TIME", T.FloatType()),
    ("DEP_DELAY", T.FloatType()),
    ("TAXI_OUT", T.FloatType()),
    ("WHEELS_OFF", T.FloatType()),
    ("WHEELS_ON", T.FloatType()),
    ("TAXI_IN", T.FloatType()),
    ("CRS_ARR_TIME", T.IntegerType()),
    ("ARR_TIME", T.FloatType()),
    ("ARR_DELAY", T.FloatType()),
    ("CANCELLED", T.FloatType()),
    ("CANCELLATION_CODE", T.StringType()),
    ("DIVERTED", T.FloatType()),
    ("CRS_ELAPSED_TIME", T.FloatType()),
    ("ACTUAL_ELAPSED_TIME", T.FloatType()),
    ("AIR_TIME", T.FloatType()),
    ("DISTANCE", T.FloatType()),
    ("CARRIER_DELAY", T.FloatType()),
    ("WEATHER_DELAY", T.FloatType()),
    ("NAS_DELAY", T.FloatType()),
    ("SECURITY_DELAY", T.FloatType()),
    ("LATE_AIRCRAFT_DELAY", T.StringType()),
]

FLIGHT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FLIGHT_FIELDS])
FLIGHT_COLUMNS: list[str] = [n for n, _ in FLIGHT_FIELDS]

# A flight is identified by date, carrier, flight number, route and scheduled
# departure; the key is not unique in a delivery.
NATURAL_KEY: list[str] = ["FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "CRS_DEP_TIME"]

LABEL = "ARR_DELAY"

# Clock times written as hhmm, whose differences are not minutes.
CLOCK_COLUMNS = ["DEP_TIME", "WHEELS_OFF", "WHEELS_ON", "ARR_TIME", "CRS_ARR_TIME"]

# Delay-cause breakdown, present together on flights that arrived late.
CAUSE_COLUMNS = ["CARRIER_DELAY", "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY"]

# Columns only known after take-off; they would leak the label into a model.
LEAKAGE_COLUMNS = ["WHEELS_ON", "TAXI_IN", "ARR_TIME", "ACTUAL_ELAPSED_TIME", "AIR_TIME"] + CAUSE_COLUMNS

# Model inputs: categorical codes and numeric minutes known at take-off.
CATEGORICAL_FEATURES = ["OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST"]
NUMERIC_FEATURES = ["TAXI_OUT", "DEP_DELAY", "CRS_ELAPSED_TIME", "DISTANCE"]

# Bin widths of the feature-against-delay histograms.
DENSITY_WIDTHS = {"TAXI_OUT": 5.0, "DEP_DELAY": 10.0, "CRS_ELAPSED_TIME": 10.0, "DISTANCE": 100.0}
LABEL_WIDTH = 10.0

# Seeds of the repeated exploration samples.
EXPLORATION_SEEDS = [42, 123, 567, 789, 999, 111]

# Expected totals of the full ten-year delivery (rules V01, V02, V13 to V16).
EXPECTED_COUNTS = {
    "V01": 61556964,
    "V02": 973209,
    "V13": 22280599,
    "V14": 22563856,
    "V15": 28817028,
    "V16": 11390740,
}
EXPECTED_ANOMALIES = 1

# Model settings of the delay model and its tuning grid (elastic net share, penalty).
MODEL_MAX_ITER = 5
MODEL_REG = 0.02
MODEL_ELASTIC_NET = 0.2
TUNING_GRID = [(0.2, 0.02), (0.2, 0.03), (0.3, 0.02), (0.3, 0.03)]
TRAIN_FRACTION = 0.8
TOY_FRACTION = 0.1
SAMPLE_FRACTION = 0.05
FOLDS = 5
SEED = 42
