"""Schemas of the transaction tables and the column groups used by jobs."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Cardholder, card, merchant and acquiring bank.
ID_FIELDS = ("chid", "cano", "mchno", "acqic")
# Entry mode, merchant category, country, city, card status, payment method and currency.
CODE_FIELDS = ("etymd", "mcc", "stocn", "scity", "stscd", "hcefg", "csmcu")
# Online, 3-D Secure, instalments and reward points.
FLAG_FIELDS = ("ecfg", "flg_3dsmk", "insfg", "bnsfg")
# Amount billed, amount paid and amount in the purchase currency.
AMOUNT_FIELDS = ("conam", "flam1", "csmam")
# Quantitative fields, as opposed to categorical codes.
MEASURE_FIELDS = ("locdt", "loctm", "conam", "iterm", "flam1", "csmam")

TRANSACTION_SCHEMA = StructType(
    [
        StructField("txkey", StringType()),
        StructField("locdt", IntegerType()),
        StructField("loctm", IntegerType()),
        *(StructField(name, StringType()) for name in ID_FIELDS),
        *(
            StructField(name, IntegerType())
            for name in (*CODE_FIELDS, *FLAG_FIELDS, "iterm")
        ),
        *(StructField(name, DoubleType()) for name in AMOUNT_FIELDS),
        StructField("label", IntegerType()),
    ]
)

FIELDS = tuple(TRANSACTION_SCHEMA.names)
INPUT_FIELDS = tuple(name for name in FIELDS if name != "label")
NUMERIC_FIELDS = tuple(
    name for name in INPUT_FIELDS if TRANSACTION_SCHEMA[name].dataType != StringType()
)

TABLE_SCHEMAS = {
    "txn_labelled": StructType(
        [StructField("row_ord", LongType()), *TRANSACTION_SCHEMA]
    ),
    "txn_unlabelled": StructType(
        [
            StructField("row_ord", LongType()),
            *(TRANSACTION_SCHEMA[name] for name in INPUT_FIELDS),
        ]
    ),
    "txn_feed": StructType(
        [
            StructField("delivery_id", LongType()),
            StructField("received_at", TimestampType()),
            *TRANSACTION_SCHEMA,
        ]
    ),
    "txn_csv_lines": StructType(
        [
            StructField("line_id", LongType()),
            StructField("file_name", StringType()),
            StructField("line_text", StringType()),
        ]
    ),
    "field_dictionary": StructType(
        [
            StructField("column_name", StringType()),
            StructField("data_format", StringType()),
        ]
    ),
}

EXPORT_TABLES = ("txn_labelled", "txn_unlabelled")
LABELLED_SPLIT = "train"
UNLABELLED_SPLIT = "public"
SPLITS = (LABELLED_SPLIT, UNLABELLED_SPLIT)

# Unique key and ordering columns for the union of the exports.
ROW_KEY = ("split", "row_ord")
POSITION_COLUMN = "input_pos"
TIME_ORDER = ("locdt", "loctm", POSITION_COLUMN)

DOMESTIC_COUNTRY = 0
DOMESTIC_CURRENCY = 70
# Sentinel code for missing values and the "other" category.
OTHER_CODE = -1
