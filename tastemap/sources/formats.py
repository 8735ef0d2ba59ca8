"""The four raw input formats: ratings and requests as CSV, user and business profiles as JSON Lines.

Each format parses every line into typed columns and assigns an ``outcome`` (``header``, ``blank``, ``rejected``
or ``accepted``), plus a ``reason`` if rejected. Parsing never drops a line, and malformed lines never fail a job.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    nullif,
    size,
    split,
    trim,
    when,
)

from tastemap.functions import parsing
from tastemap.names import ITEM, USER
from tastemap.operators.ordering import latest_per_key

HEADER = "header"
BLANK = "blank"
REJECTED = "rejected"
ACCEPTED = "accepted"

_CSV_PARSERS = {
    "string": lambda text: nullif(text, lit("")),
    "double": lambda text: parsing.parse_plain_decimal(trim(text)),
}
_JSON_PARSERS = {
    "string": parsing.json_string,
    "double": parsing.json_double,
    "int": parsing.json_int,
}


@dataclass(frozen=True)
class CsvFormat:
    """CSV with fields mapped to the schema by position. Quotes are literal characters; extra fields are ignored.

    If ``header`` is set, the first line and any later duplicates of it are treated as headers.
    """

    schema: Mapping[str, str]
    header: bool = True

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse and classify numbered lines. A line is accepted if every schema field parses."""
        fields = split("raw_line", ",", len(self.schema) + 1)
        typed_lines = lines.withColumns(
            {
                name: _CSV_PARSERS[dtype](get(fields, position))
                for position, (name, dtype) in enumerate(self.schema.items())
            }
        )
        reason = coalesce(
            when(size(fields) < len(self.schema), "too_few_fields"),
            *[when(col(name).isNull(), f"bad_{name}") for name in self.schema],
        )
        return _classify_lines(
            typed_lines,
            self.schema,
            reason,
            _is_header(lines) if self.header else lit(False),
        )

    def records(self, parsed: DataFrame) -> DataFrame:
        """Return one row per accepted line, including duplicates."""
        return parsed.filter(col("outcome") == ACCEPTED).select("line_no", *self.schema)


@dataclass(frozen=True)
class JsonFormat:
    """JSON Lines with one object per line, identified by a non-empty string in the ``key`` field.

    Only top-level keys are read, and values of the wrong type become null. ``renamed`` maps column names to
    JSON keys where they differ.
    """

    key: str
    schema: Mapping[str, str]
    renamed: Mapping[str, str] = field(default_factory=dict)

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse and classify numbered lines."""
        json_keys = {name: self.renamed.get(name, name) for name in self.schema}
        documents = parsing.parse_json_documents(
            col("raw_line"), list(json_keys.values())
        )
        record = col("_record")
        typed_lines = (
            lines.withColumn("_documents", documents)
            .withColumn(
                "_record",
                parsing.extract_single_object(col("_documents"), col("raw_line")),
            )
            .withColumns(
                {
                    name: _JSON_PARSERS[dtype](record[json_keys[name]])
                    for name, dtype in self.schema.items()
                }
            )
        )
        is_missing_id = coalesce(self.key, lit("")) == ""
        reason = when(record.isNull(), "not_a_json_object").when(
            is_missing_id, f"bad_{self.key}"
        )
        return _classify_lines(typed_lines, self.schema, reason, lit(False))

    def records(self, parsed: DataFrame) -> DataFrame:
        """Deduplicate by id, keeping the last accepted line without merging fields from earlier ones."""
        accepted = parsed.filter(col("outcome") == ACCEPTED).select(
            "line_no", *self.schema
        )
        return latest_per_key(accepted, [self.key])


FileFormat = CsvFormat | JsonFormat

RATINGS = CsvFormat({USER: "string", ITEM: "string", "stars": "double"})
REQUESTS = CsvFormat({USER: "string", ITEM: "string"})
USER_PROFILES = JsonFormat(
    USER,
    {
        USER: "string",
        "review_count": "double",
        "member_since": "string",
        "average_stars": "double",
    },
)
ITEM_PROFILES = JsonFormat(
    ITEM,
    {ITEM: "string", "stars": "double", "review_count": "double", "is_open": "int"},
)


def drop_header_rows(lines: DataFrame) -> DataFrame:
    """Drop the first line and any duplicates of it, such as the repeated headers in concatenated files."""
    return lines.filter(~_is_header(lines))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return ``line_no``, ``raw_line`` and ``reason`` for each rejected line."""
    return parsed.filter(col("outcome") == REJECTED).select(
        "line_no", "raw_line", "reason"
    )


def _is_header(lines: DataFrame) -> Column:
    first_row = lines.orderBy("line_no").first()
    return col("raw_line") == first_row["raw_line"] if first_row else lit(False)


def _classify_lines(
    typed_lines: DataFrame, schema: Mapping[str, str], reason: Column, is_header: Column
) -> DataFrame:
    """Add the ``outcome`` column, populating ``reason`` and ``raw_line`` only for rejected lines."""
    outcome = (
        when(is_header, HEADER)
        .when(trim("raw_line") == "", BLANK)
        .when(reason.isNotNull(), REJECTED)
        .otherwise(ACCEPTED)
    )
    is_rejected = col("outcome") == REJECTED
    return typed_lines.withColumn("outcome", outcome).select(
        "line_no",
        *schema,
        "outcome",
        when(is_rejected, reason).alias("reason"),
        when(is_rejected, col("raw_line")).alias("raw_line"),
    )
