"""Source table schemas. Timestamps are timezone-naive and interpreted as UTC."""

SOURCE_SCHEMAS = {
    "behavior_log": """
        event_id bigint, user_id string, item_id string, behavior_type int, event_ms bigint,
        request_id string, scene string, source string, created_at timestamp_ntz""",
    "track_messages": """
        message_id bigint, received_at timestamp_ntz, client_ip string, user_agent string, body string""",
    "import_lines": """
        line_id bigint, file_name string, file_kind string, line_no bigint, line_text string""",
    "shop_items": """
        item_id string, title string, item_category string, item_geohash string, brand string,
        style_tags string, price_bucket string, price decimal(10,2), image_url string, status int,
        created_at timestamp_ntz, updated_at timestamp_ntz""",
    "item_tags": """
        tag_id bigint, item_id string, tag_type string, tag_value string, weight double,
        updated_at timestamp_ntz""",
    "accounts": """
        user_id string, username string, nickname string, avatar_url string, phone string, email string,
        gender int, age_level string, default_geohash string, status int, role_codes array<string>,
        created_at timestamp_ntz""",
    "account_edits": """
        edit_id bigint, user_id string, edited_at timestamp_ntz, nickname string, avatar_url string,
        phone string, email string, gender int, age_level string, default_geohash string,
        role_codes array<string>""",
    "login_log": """
        login_id bigint, user_id string, username string, client_ip string, user_agent string,
        success int, fail_reason string, created_at timestamp_ntz""",
    "feed_requests": """
        request_id string, user_id string, scene string, trigger_type string, requested_at timestamp_ntz,
        recall_size int, exclude_item_ids array<string>,
        recall_options struct<enable_vector: boolean, enable_lbs: boolean, enable_tag: boolean,
                              max_km: double, tag_dimensions: array<string>>,
        page_cursor int, page_size int""",
    "serving_lists": """
        list_kind string, list_key string, list_subkey string, item_id string, score double,
        times_served int, expires_ms bigint""",
    "tower_vectors": """
        owner_id string, owner_kind string, embedding array<float>, model_version string""",
    "model_weights": """
        weight_id bigint, model_version string, tensor string, row_no int, row_values array<float>""",
    "item_lookups": "lookup_id bigint, requested_at timestamp_ntz, item_ids string",
}

# Field names of the raw CSV files, in column order.
CSV_FIELDS = {
    "behavior": (
        "user_id",
        "item_id",
        "behavior_type",
        "user_geohash",
        "item_category",
        "time",
    ),
    "item": ("item_id", "item_geohash", "item_category"),
}
