"""Explicit schemas for the input tables and main outputs. Schema inference is never used."""

TABLE_SCHEMAS = {
    "customer_feed": "line_id bigint, received_at timestamp_ntz, line string",
    "sale_feed": (
        "line_id bigint, gateway_id bigint, sold_at timestamp_ntz, received_at timestamp_ntz,"
        " line string"
    ),
    "country_feed": "line_id bigint, line string",
    "store_feed": "line_id bigint, line string",
    "discount_feed": "line_id bigint, line string",
    "pos_transactions": (
        "message_id bigint, received_at timestamp_ntz, magnet_holder_name string,"
        " tx_time_stamp string, store_id string, terminal_id string, amount decimal(18,2)"
    ),
    "match_reviews": (
        "review_id bigint, sale_line_id bigint, customer_line_id bigint,"
        " reviewed_at timestamp_ntz, same_person boolean"
    ),
    "ticks": "run_id bigint, seq_no bigint, event_time timestamp_ntz, received_at timestamp_ntz",
    "tally_feed": "line_id bigint, event_time timestamp_ntz, line string",
}

WINDOW_COUNTS_SCHEMA = (
    "window_start timestamp_ntz, window_end timestamp_ntz, value bigint"
)

REPORT_SCHEMA = """
    region string, match_key string,
    customer struct<unique_identity string, first_name string, last_name string,
                    country_code string, city string, line_address string, phone_no string,
                    country_name string>,
    sales array<struct<last_customer_name string, normalized_phone_number string, store_id string,
                       product_code string, tx_id string, quantity int, price decimal(38,18),
                       discount decimal(38,18), currency_code string>>,
    max_discounts_per_store_name map<string, double>"""
