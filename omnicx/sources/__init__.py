"""Sources and sinks: schema-checked reads, table writes, delimited text."""

from omnicx.sources.loader import SourceSchemaError, Sources, conform, read_source, scan_table
from omnicx.sources.schemas import FEATURE_SOURCES, SOURCE_SCHEMAS

__all__ = ["FEATURE_SOURCES", "SOURCE_SCHEMAS", "SourceSchemaError", "Sources", "conform",
           "read_source", "scan_table"]
