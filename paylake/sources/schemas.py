"""Declared schemas of the raw card-payment exports.

Every source column is text: the exports declare all fields as text, and type
inference would damage values such as PINs and postal codes with leading
zeros.  Only the two change logs carry typed keys and times.
"""

from __future__ import annotations

from pyspark.sql import types as T

TRANSACTION_COLUMNS = [
    "id", "card_id", "business_id", "timestamp", "amount", "declined", "product_ids",
    "user_id", "lat", "longitude", "discount_amount", "tax_amount", "shipping_amount",
    "channel", "campaign_id", "device_type", "is_international", "decline_reason",
    "distance_km",
]
COMPANY_COLUMNS = [
    "company_id", "company_name", "phone", "email", "country", "website",
    "merchant_category", "merchant_price_position",
]
CARD_COLUMNS = [
    "id", "user_id", "iban", "pan", "pin", "cvv", "track1", "track2", "expiring_date",
    "card_type", "card_renewal_flag",
]
USER_COLUMNS = [
    "id", "name", "surname", "phone", "email", "birth_date", "country", "city",
    "postal_code", "address", "signup_date", "user_segment", "income_band",
]
PRODUCT_COLUMNS = [
    "id", "product_name", "price", "colour", "weight", "warehouse_id", "category",
    "brand", "cost", "launch_date",
]


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "transactions": text_schema(TRANSACTION_COLUMNS),
    "companies": text_schema(COMPANY_COLUMNS),
    "credit_cards": text_schema(CARD_COLUMNS),
    "european_users": text_schema(USER_COLUMNS),
    "american_users": text_schema(USER_COLUMNS),
    "products": text_schema(PRODUCT_COLUMNS),
    "transaction_updates": T.StructType(
        [T.StructField("change_id", T.LongType(), True),
         T.StructField("op", T.StringType(), True),
         T.StructField("received_at", T.TimestampNTZType(), True)]
        + list(text_schema(TRANSACTION_COLUMNS).fields)),
    "card_changes": T.StructType([
        T.StructField("change_id", T.LongType(), True),
        T.StructField("card_id", T.StringType(), True),
        T.StructField("iban", T.StringType(), True),
        T.StructField("pin", T.StringType(), True),
        T.StructField("changed_at", T.TimestampNTZType(), True),
    ]),
}

#: Field separator of each CSV export (transactions use ';', the rest ',').
CSV_SEPARATORS = {
    "transactions": ";",
    "companies": ",",
    "credit_cards": ",",
    "european_users": ",",
    "american_users": ",",
    "products": ",",
}
