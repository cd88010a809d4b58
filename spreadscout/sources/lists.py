"""Parsing of supplied CSV files: item lists and catalog updates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadscout.schemas import DOUBLE, LONG
from spreadscout.sources import layouts
from spreadscout.sources.documents import strict_cast

# from_csv parses a single record, so files are first split on line breaks outside quoted fields.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,\r\n]*+'
_CSV_RECORD_PATTERN = (
    rf"(?![\r\n\uFEFF]|\z){_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+"
)

# Leading columns of each file type. All are strings, so a malformed value can't affect the others.
_ID_SCHEMA = "type_id string"
_TURNOVER_SCHEMA = "type_id string, volume_isk string, typeName string"
_ACTIVE_SCHEMA = "type_id string, file_size string"
_CATALOG_SCHEMA = "typeID string, groupID string, typeName string"


def parse_csv_records(files: DataFrame, layout: layouts.Layout) -> DataFrame:
    """Parse the files matching `layout` into one row per data record. Invalid ids become null."""
    lines = files.filter(layout.matches()).select(
        "file_path",
        "modified_at",
        layouts.path_subfolder().alias("kind"),
        F.posexplode(F.regexp_extract_all("body", F.lit(_CSV_RECORD_PATTERN), 0)).alias(
            "position", "text"
        ),
    )
    lines_with_id = lines.withColumn(
        "id_text", F.trim(_extract_field(_ID_SCHEMA, "type_id"))
    )
    is_header = (F.col("position") == 0) & F.col("id_text").isin("type_id", "typeID")
    type_id = F.regexp_extract("id_text", r"\A[0-9]{1,18}\z", 0).try_cast("long")
    return (
        lines_with_id.filter(~is_header.eqNullSafe(True) & (F.trim("text") != ""))
        .withColumn("type_id", type_id)
        .drop("id_text")
    )


def get_invalid_records(records: DataFrame) -> DataFrame:
    """Return the records without a valid id, in the quarantine table's schema."""
    return records.filter(F.col("type_id").isNull()).select(
        "file_path", "modified_at", "position", "text", F.lit("id").alias("reason")
    )


def to_list_entries(records: DataFrame) -> DataFrame:
    """Normalize turnover, active and id-only list records to a common schema."""
    is_turnover = F.col("kind") == "turnover"
    is_active = F.col("kind") == "active"
    volume_isk = strict_cast(_extract_field(_TURNOVER_SCHEMA, "volume_isk"), DOUBLE)
    return records.filter(F.col("type_id").isNotNull()).select(
        "file_path",
        "kind",
        "type_id",
        F.when(is_turnover, volume_isk).alias("volume_isk"),
        F.when(is_turnover, _extract_field(_TURNOVER_SCHEMA, "typeName")).alias(
            "type_name"
        ),
        F.when(
            is_active, strict_cast(_extract_field(_ACTIVE_SCHEMA, "file_size"), LONG)
        ).alias("file_size"),
    )


def get_latest_catalog_updates(records: DataFrame) -> DataFrame:
    """Return each item's latest name, ordered by modification time, path and record position."""
    return (
        records.withColumn("type_name", _extract_field(_CATALOG_SCHEMA, "typeName"))
        .dropna(subset=["type_id", "type_name"])
        .groupBy("type_id")
        .agg(
            F.max_by(
                "type_name", F.struct("modified_at", "file_path", "position")
            ).alias("type_name")
        )
    )


def _extract_field(schema: str, field_name: str) -> Column:
    """Extract and unquote a field of the CSV record in `text`, or null if empty or missing."""
    return F.nullif(F.from_csv("text", schema, {"escape": '"'})[field_name], F.lit(""))
