"""fieldcensus: a Spark-native field inventory and personal-data classifier for data lakes."""

from fieldcensus.functions.classify import (
    keyword_pair_match,
    parent_keyword_match,
    personal_data_flag,
)
from fieldcensus.functions.keywords import KeywordRules, keyword_rows
from fieldcensus.functions.paths import attribute_name, source_element
from fieldcensus.functions.types import type_label
from fieldcensus.operators.catalog import schema_catalog, table_records, witness_records
from fieldcensus.operators.discovery import (
    array_map_key_discovery,
    first_non_null,
    map_key_count_approx,
    map_key_discovery,
)
from fieldcensus.operators.window import bounded_scan, scan_window
from fieldcensus.plans.inventory import (
    INVENTORY_COLUMNS,
    LineageTags,
    inventory_dataframe,
    tag_and_classify,
)
from fieldcensus.plans.job import JobRun, inventory_source, run_inventory_job
from fieldcensus.plans.maintenance import refresh_sources, union_inventories
from fieldcensus.plans.summaries import personal_field_counts, personal_field_report
from fieldcensus.sources.manifest import JobConfig, load_job, load_sources, manifest_problems
from fieldcensus.sources.readers import InvalidFileType, SourceEntry, read_source
from fieldcensus.sources.report import REPORT_COLUMNS, read_report, report_columns, write_report

__all__ = [
    "INVENTORY_COLUMNS",
    "REPORT_COLUMNS",
    "InvalidFileType",
    "JobConfig",
    "JobRun",
    "KeywordRules",
    "LineageTags",
    "SourceEntry",
    "array_map_key_discovery",
    "attribute_name",
    "bounded_scan",
    "first_non_null",
    "inventory_dataframe",
    "inventory_source",
    "keyword_pair_match",
    "keyword_rows",
    "load_job",
    "load_sources",
    "manifest_problems",
    "map_key_count_approx",
    "map_key_discovery",
    "parent_keyword_match",
    "personal_data_flag",
    "personal_field_counts",
    "personal_field_report",
    "read_report",
    "read_source",
    "refresh_sources",
    "report_columns",
    "run_inventory_job",
    "scan_window",
    "schema_catalog",
    "source_element",
    "table_records",
    "tag_and_classify",
    "type_label",
    "union_inventories",
    "witness_records",
    "write_report",
]
