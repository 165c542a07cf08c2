"""Schemas for the input tables and stored products."""

from swathbook.functions.boxes import BOX_TYPE

DAY_KEYS = ("platform", "sensing_day")
YEAR_KEYS = ("platform", "sensing_year")
FILE_KEYS = ("dataset", "file_month")

# Maps catalogue CSV headers to column names.
CSV_COLUMNS = {
    "Id": "id",
    "Name": "name",
    "ContentLength": "content_length",
    "IngestionDate": "ingestion_date",
    "ContentDate:Start": "content_start",
    "ContentDate:End": "content_end",
    "ModificationDate": "modification_date",
    "Checksum:Algorithm": "checksum_algorithm",
    "Checksum:Value": "checksum_value",
    "S3Path": "s3_path",
    "Bbox": "bbox_wkt",
}

# Columns common to all products, in storage order. Attribute columns follow, then the footprint columns.
PRODUCT_COLUMNS = {
    "id": "string",
    "name": "string",
    "odata_found": "boolean",
    "content_start": "timestamp",
    "content_end": "timestamp",
    "content_type": "string",
    "content_length": "bigint",
    "ingestion_date": "timestamp",
    "origin_date": "timestamp",
    "publication_date": "timestamp",
    "modification_date": "timestamp",
    "eviction_date": "timestamp",
    "online": "boolean",
    "s3_path": "string",
    "checksum_md5": "string",
    "checksum_blake3": "string",
    "quicklook_url": "string",
    "checksum_json": "string",
    "attributes_json": "string",
    "assets_json": "string",
    "locations_json": "string",
}
FOOTPRINT_COLUMNS = {"geometry": "binary", "bbox": BOX_TYPE}

# Columns identifying a stored product's partition, generation and source catalogue file.
ORIGIN_COLUMNS = {
    "platform": "string",
    "sensing_day": "string",
    "generation": "string",
    "source_key": "string",
}

# Maps the record attributes used for publishing to their column name and type in the day store.
STANDARD_ATTRIBUTES = {
    "productType": ("product_type", "string"),
    "platformShortName": ("platform_short_name", "string"),
    "platformSerialIdentifier": ("platform_serial_identifier", "string"),
    "instrumentShortName": ("instrument_short_name", "string"),
    "timeliness": ("timeliness", "string"),
    "processingMode": ("processing_mode", "string"),
    "operationalMode": ("operational_mode", "string"),
    "orbitDirection": ("orbit_direction", "string"),
    "polarisationChannels": ("polarisation_channels", "string"),
    "swathIdentifier": ("swath_identifier", "string"),
    "tileId": ("tile_id", "string"),
    "productGroupId": ("product_group_id", "string"),
    "datastripId": ("datastrip_id", "string"),
    "origin": ("origin", "string"),
    "processingCenter": ("processing_center", "string"),
    "processorName": ("processor_name", "string"),
    "processorVersion": ("processor_version", "string"),
    "orbitNumber": ("orbit_number", "bigint"),
    "relativeOrbitNumber": ("relative_orbit_number", "bigint"),
    "cycleNumber": ("cycle_number", "bigint"),
    "datatakeID": ("datatake_id", "bigint"),
    "instrumentConfigurationID": ("instrument_configuration_id", "bigint"),
    "cloudCover": ("cloud_cover", "double"),
    "startTimeFromAscendingNode": ("start_time_from_ascending_node", "double"),
    "processingDate": ("processing_date", "timestamp"),
}


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


STORED_PRODUCTS_SCHEMA = to_ddl(
    ORIGIN_COLUMNS
    | PRODUCT_COLUMNS
    | dict(STANDARD_ATTRIBUTES.values())
    | FOOTPRINT_COLUMNS
)

TABLE_SCHEMAS = {
    "landed_csv": """
        piece_id bigint, file_key string, listed_md5 string, listed_bytes bigint, landed_at timestamp,
        csv_text string""",
    "product_pages": """
        page_id bigint, lookup_kind string, platform string, sensing_day string, fetched_at timestamp,
        json_text string""",
    "catalogue_rows": "line_id bigint, file_key string, "
    + to_ddl(dict.fromkeys(CSV_COLUMNS.values(), "string")),
    "day_products": STORED_PRODUCTS_SCHEMA,
    "id_snapshot": "name string, modification_date string, sensing_day string, platform string",
    "published_items": f"""
        id string, dataset string, file_month string, collection string, geometry binary, bbox {BOX_TYPE},
        datetime timestamp, end_datetime timestamp, published timestamp, updated timestamp, platform string,
        instruments array<string>, sat_orbit_state string, sat_absolute_orbit bigint, sat_relative_orbit bigint,
        product_type string, product_timeliness string, processing_version string, sar_instrument_mode string,
        sar_polarizations array<string>, grid_code string, eo_cloud_cover double,
        assets struct<product: struct<href: string, file_size: bigint>>, odata_found boolean""",
    "searches": """
        search_id bigint, kind string, dataset string, time_from timestamp, time_to timestamp, xmin double,
        ymin double, xmax double, ymax double, max_cloud double, lon double, lat double, file_month string,
        item_id string""",
    "registry_tags": "tag string, mission string",
    "bucket_objects": "object_key string, listing string, size_bytes bigint, etag string, last_modified timestamp",
    "platforms": """
        platform string, mission string, stac_name string, designator string, launch_day string,
        exclude_regex string""",
    "bucket_rules": "rule_no bigint, like_pattern string, bucket_name string",
    "upstream_collections": """
        collection string, title string, description string, license string, keywords array<string>""",
}
