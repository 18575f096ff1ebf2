"""Parse JSON lines exported by another tool into a manifest, with a validation result for every line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spark_filesets.functions import keys
from spark_filesets.functions.strict_json import get_digits, parse_object, text
from spark_filesets.functions.tasks import map_rows
from spark_filesets.sources.snapshots import Location, save_table
from spark_filesets.workspace import checkpoint

_PARSED_SCHEMA = (
    "is_object boolean, key string, size string, mtime_ms string, sha256 string"
)
_MALFORMED_ROW = (False, None, None, None, None)


def _parse_manifest_fields(line: str | None) -> tuple:
    """Extract the manifest fields from a line, keeping only values of the expected JSON type."""
    record = parse_object(line or "")
    if record is None:
        return _MALFORMED_ROW
    digest = None if record.get("sha256") is None else text(record["sha256"]) or ""
    return (
        True,
        text(record.get("key")),
        get_digits(record.get("size")),
        get_digits(record.get("mtime_ms")),
        digest,
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate and deduplicate ``line_id, raw_line`` rows, returning a ``verdict`` for each.

    Manifest columns are populated only for ``kept`` lines. The other values are ``malformed`` (not exactly
    one JSON object), ``bad_key``, ``bad_value`` (a size or timestamp that is not a plain non-negative integer,
    or a digest that is not 64 hex digits) and ``repeat`` (another valid line for the key has a later
    timestamp, or the same timestamp and a higher ``line_id``).
    """
    lines = lines.select("line_id", "raw_line")
    parsed = map_rows(
        lines, _parse_manifest_fields, ["raw_line"], _PARSED_SCHEMA, drop=["raw_line"]
    )
    validated = checkpoint(
        parsed.withColumn("valid_key", keys.is_valid())
        .withColumns(
            {name: expr(f"try_cast({name} AS bigint)") for name in ("size", "mtime_ms")}
        )
        .selectExpr(
            "line_id",
            """CASE WHEN NOT is_object THEN 'malformed'
                    WHEN NOT valid_key THEN 'bad_key'
                    WHEN size IS NULL OR mtime_ms IS NULL THEN 'bad_value'
                    WHEN length(sha256) <> 64 OR sha256 RLIKE '[^0-9a-fA-F]' THEN 'bad_value' END AS fault""",
            "key",
            "size",
            "mtime_ms",
            "lower(sha256) AS sha256",
        )
    )
    latest_lines = (
        validated.where("fault IS NULL")
        .groupBy("key")
        .agg(expr("max(struct(mtime_ms, line_id)).line_id AS line_id"))
        .selectExpr("line_id", "true AS kept")
    )
    return validated.join(latest_lines, "line_id", "left").selectExpr(
        "line_id",
        "if(kept, 'kept', coalesce(fault, 'repeat')) AS verdict",
        *(
            f"if(kept, {name}, NULL) AS {name}"
            for name in ("key", "size", "mtime_ms", "sha256")
        ),
    )


def import_lines(
    lines: DataFrame, manifest_path: Location, quarantine_path: Location
) -> DataFrame:
    """Save accepted lines as a manifest and rejected lines, with their raw text, as a quarantine table.

    Both tables are replaced, so the import is safe to rerun. Returns the validation results.
    """
    results = checkpoint(validate_lines(lines))
    save_table(
        results.where("verdict = 'kept'").drop("line_id", "verdict"), manifest_path
    )
    rejected = results.where("verdict <> 'kept'").select("line_id", "verdict")
    save_table(
        rejected.join(lines.select("line_id", "raw_line"), "line_id"), quarantine_path
    )
    return results
