"""Declared schemas of the raw inputs.  Raw data is never schema-inferred."""

from __future__ import annotations

from pyspark.sql import types as T

PARAM_VALUE = T.StructType(
    [
        T.StructField("string_value", T.StringType()),
        T.StructField("int_value", T.LongType()),
        T.StructField("float_value", T.DoubleType()),
        T.StructField("double_value", T.DoubleType()),
    ]
)

ITEM = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("item_category", T.StringType()),
        T.StructField("price_in_usd", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("item_revenue_in_usd", T.DoubleType()),
    ]
)

# One row per logged shop event, as the analytics export nests it.
WEB_EVENTS = T.StructType(
    [
        T.StructField("event_date", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField(
            "event_params",
            T.ArrayType(
                T.StructType(
                    [T.StructField("key", T.StringType()), T.StructField("value", PARAM_VALUE)]
                )
            ),
        ),
        T.StructField("user_id", T.StringType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField(
            "device",
            T.StructType(
                [
                    T.StructField("category", T.StringType()),
                    T.StructField("operating_system", T.StringType()),
                ]
            ),
        ),
        T.StructField("geo", T.StructType([T.StructField("country", T.StringType())])),
        T.StructField(
            "traffic_source",
            T.StructType(
                [
                    T.StructField("name", T.StringType()),
                    T.StructField("medium", T.StringType()),
                    T.StructField("source", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "ecommerce",
            T.StructType(
                [
                    T.StructField("transaction_id", T.StringType()),
                    T.StructField("purchase_revenue_in_usd", T.DoubleType()),
                    T.StructField("total_item_quantity", T.LongType()),
                ]
            ),
        ),
        T.StructField("items", T.ArrayType(ITEM)),
    ]
)

# One row per line of a headerless tab-separated file of one split.
TEXT_LINES = T.StructType(
    [
        T.StructField("split", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Field names of the two tab-separated file kinds of the news data set.
NEWS_FIELDS = (
    "news_id",
    "category",
    "subcategory",
    "title",
    "abstract",
    "url",
    "title_entities",
    "abstract_entities",
)
BEHAVIOR_FIELDS = ("impression_id", "user_id", "time", "history", "impressions")

ARTICLE_VECTORS = T.StructType(
    [
        T.StructField("news_id", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("model", T.StringType()),
        T.StructField("embedded_at", T.TimestampType()),
    ]
)

ASSISTANT_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("query_vector", T.ArrayType(T.FloatType())),
    ]
)

CRM_CONTACTS = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("account_key", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("lead_source", T.StringType()),
        T.StructField("acquisition_channel", T.StringType()),
        T.StructField("first_seen_date", T.DateType()),
        T.StructField("last_seen_date", T.DateType()),
        T.StructField("last_purchase_date", T.DateType()),
        T.StructField("sessions", T.LongType()),
        T.StructField("transactions", T.LongType()),
        T.StructField("lifetime_revenue_usd", T.DecimalType(16, 2)),
        T.StructField("recency_score", T.LongType()),
        T.StructField("frequency_score", T.LongType()),
        T.StructField("monetary_score", T.LongType()),
        T.StructField("rfm_segment", T.StringType()),
        T.StructField("revenue_trend", T.StringType()),
        T.StructField("next_best_category", T.StringType()),
        T.StructField("next_best_category_probability_pct", T.DecimalType(5, 2)),
        T.StructField("is_churned", T.BooleanType()),
        T.StructField("is_lapsed_purchaser", T.BooleanType()),
        T.StructField("last_modified", T.TimestampType()),
    ]
)

CRM_MEMBERS = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("campaign_key", T.StringType()),
        T.StructField("contact_key", T.StringType()),
        T.StructField("lead_key", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

CRM_LOAD_RESULTS = T.StructType(
    [
        T.StructField("result_id", T.LongType()),
        T.StructField("load_id", T.LongType()),
        T.StructField("object", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("external_key", T.StringType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("error_code", T.StringType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
    ]
)
