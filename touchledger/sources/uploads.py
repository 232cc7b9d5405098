"""Parse and load uploaded JSON Lines and CSV files.

Files are read as text and parsed against the declared schemas, so malformed lines are quarantined
verbatim instead of failing the load or becoming nulls. Parsed rows include `file_name` and
`rejected_line`, which is null for valid rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from touchledger import __version__
from touchledger.functions.dates import try_parse_compact_date
from touchledger.relational import union_by_name
from touchledger.sources import schemas
from touchledger.sources.scratch import materialize, scratch_scope
from touchledger.sources.tables import Table, Warehouse, compute_fingerprint

SPEND_HEADER = ",".join(schemas.AD_SPEND_TYPES)

# Accepted numeric formats. A cast alone would also accept "1f", "0x1p3" and "NaN".
NUMBER_PATTERNS = {
    "BIGINT": r"\A *[+-]?\d+ *\z",
    "DOUBLE": r"\A *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *\z",
}

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "unreadable",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_EVENT_AMOUNT_EXPRS = (
    "array(record.ecommerce.purchase_revenue)",
    "record.event_params.value.double_value",
    "record.items.price",
)

# A flat subset of event fields, enough to verify that every nesting level was parsed.
EVENT_OVERVIEW_COLUMNS = (
    "event_date",
    "event_timestamp",
    "event_name",
    "user_pseudo_id",
    "device.web_info.browser",
    "geo.country",
    "traffic_source.medium",
    "ecommerce.purchase_revenue",
    "bigint(array_size(event_params)) AS param_count",
    "bigint(array_size(items)) AS item_count",
)


class LoadResult(NamedTuple):
    """The valid rows and rejected lines of an upload."""

    loaded: DataFrame
    rejected: DataFrame

    def listing(self, columns: Iterable[str]) -> DataFrame:
        """Return each line's `status`, with the SQL `columns` if loaded or raw text if rejected."""
        return union_by_name(
            self.loaded.selectExpr("'loaded' AS status", *columns),
            self.rejected.selectExpr("'rejected' AS status", "rejected_line"),
        )


def read_lines(
    reader: DataFrameReader | DataStreamReader, source_dir: str
) -> DataFrame:
    """Recursively read each non-blank `line` under `source_dir`, along with its `file_name`.

    A large file may be uploaded in parts, in a directory named `file_name=<original name>`.
    """
    multipart_name = F.regexp_extract(
        "_metadata.file_path", r"/file_name=([^/]+)/[^/]+$", 1
    )
    file_name = F.coalesce(F.nullif(multipart_name, F.lit("")), "_metadata.file_name")
    lines = reader.option("recursiveFileLookup", "true").text(source_dir)
    return lines.select(
        file_name.alias("file_name"), F.col("value").alias("line")
    ).where("trim(line) != ''")


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Parse JSON events. Each line must be a single object matching the schema, with finite
    amounts, an event name, a timestamp and a valid date.
    """

    def parse_wrapped_json(prefix: str, suffix: str, content_type: str) -> Column:
        text = F.concat(
            F.lit('{"content":' + prefix), "line", F.lit(suffix + ',"closed":true}')
        )
        return F.from_json(
            text,
            f"content {content_type}, closed BOOLEAN, unreadable STRING",
            _STRICT_JSON_OPTIONS,
        )

    # The parser stops after one value, so parse each line as both an array element and an object
    # field to detect trailing content. It may continue or close one wrapper, but never both.
    parsed_df = lines.withColumns(
        {
            "as_entry": parse_wrapped_json(
                "[", "]", f"ARRAY<STRUCT<{schemas.WEB_EVENTS}>>"
            ),
            "as_field": parse_wrapped_json("", "", "STRUCT<event_name: STRING>"),
        }
    ).withColumn("record", F.get("as_entry.content", 0))
    is_valid = F.expr(
        """as_entry.unreadable IS NULL AND as_entry.closed AND size(as_entry.content) = 1
           AND as_field.unreadable IS NULL AND as_field.closed
           AND record.event_name IS NOT NULL AND record.event_timestamp IS NOT NULL"""
    )
    non_finite_values = F.lit([float("inf"), float("-inf"), float("nan")])
    for amounts_expr in _EVENT_AMOUNT_EXPRS:
        is_valid &= ~F.arrays_overlap(
            F.expr(amounts_expr), non_finite_values
        ).eqNullSafe(True)
    return _flag_rejected_lines(parsed_df, is_valid)


def parse_spend_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV spend rows, skipping headers. Require all fields and valid numbers and dates."""
    string_schema = ", ".join(
        f"{name} STRING" for name in (*schemas.AD_SPEND_TYPES, "unreadable")
    )
    fields = F.from_csv(
        "line",
        string_schema,
        {"escape": '"', "columnNameOfCorruptRecord": "unreadable"},
    )
    typed_columns = []
    is_valid = F.isnull("fields.unreadable")
    for name, data_type in schemas.AD_SPEND_TYPES.items():
        text = F.col(f"fields.{name}")
        typed_columns.append(text.try_cast(data_type).alias(name))
        if data_type in NUMBER_PATTERNS:
            is_finite = F.abs(F.col(f"record.{name}").cast("double")) < float("inf")
            is_valid &= text.isNull() | (
                text.rlike(NUMBER_PATTERNS[data_type]) & is_finite
            )
    parsed_df = (
        lines.where(F.col("line") != SPEND_HEADER)
        .withColumn("fields", fields)
        .withColumn("record", F.struct(*typed_columns))
    )
    return _flag_rejected_lines(parsed_df, is_valid)


def _flag_rejected_lines(parsed_df: DataFrame, is_valid: Column) -> DataFrame:
    is_accepted = (
        is_valid & F.expr(try_parse_compact_date("record.event_date")).isNotNull()
    )
    rejected_line = (
        F.when(is_accepted, None).otherwise(F.col("line")).alias("rejected_line")
    )
    return parsed_df.select("record.*", "file_name", rejected_line)


def split_rejected_lines(parsed_df: DataFrame) -> LoadResult:
    """Split valid rows from rejected lines, materializing the input to avoid parsing it twice."""
    parsed_df = materialize(parsed_df, "parsed")
    return LoadResult(
        parsed_df.where("rejected_line IS NULL").drop("rejected_line"),
        parsed_df.where("rejected_line IS NOT NULL").select(
            "file_name", "rejected_line"
        ),
    )


def load_event_files(
    source_dir: str, warehouse: Warehouse, resume: bool = False
) -> LoadResult:
    """Overwrite `raw_web_events` and `rejected_event_lines` from the files in `source_dir`.

    With `resume`, skip the load if both tables were already fully loaded from the same files.
    """
    tables = map(warehouse.table, ("raw_web_events", "rejected_event_lines"))
    return _load_files(source_dir, parse_event_lines, *tables, resume)


def load_spend_files(
    source_dir: str, warehouse: Warehouse, resume: bool = False
) -> LoadResult:
    """Overwrite `raw_ad_spend` and `rejected_spend_lines`. See `load_event_files` for `resume`."""
    tables = map(warehouse.table, ("raw_ad_spend", "rejected_spend_lines"))
    return _load_files(source_dir, parse_spend_lines, *tables, resume)


def _load_files(
    source_dir: str,
    parse: Callable[[DataFrame], DataFrame],
    table: Table,
    quarantine: Table,
    resume: bool,
) -> LoadResult:
    origin = repr((__version__, compute_fingerprint(table.spark, source_dir)))
    if resume and table.is_built_from(origin) and quarantine.is_built_from(origin):
        return LoadResult(table.read(), quarantine.read())
    with scratch_scope(table.spark):
        loaded_df, rejected_df = split_rejected_lines(
            parse(read_lines(table.spark.read, source_dir))
        )
        loaded_df = table.replace(loaded_df, origin=origin)
        return LoadResult(loaded_df, quarantine.replace(rejected_df, origin=origin))
