"""Schemas for the small report tables that record each job's data quality results and changes."""

from __future__ import annotations

from feedhouse import schemas
from feedhouse.schemas import Table

_CLEAN_DISH = schemas.CLEANED_TABLES[schemas.PRIMARY_DISHES]

MALFORMED_DISHES = Table("malformed_dishes", f"{_CLEAN_DISH.ddl}, status string")
CLEANING = Table(
    "cleaning_report",
    "table_name string, original_rows bigint, null_rows bigint, repeated_keys bigint, duplicate_rows bigint, "
    "final_rows bigint",
)
NULLS = Table(
    "null_report",
    "table_name string, column_name string, null_count bigint, table_rows bigint",
)
REPLACEMENTS = Table(
    "replacement_report",
    "child_table string, rank int, secondary_id string, primary_id string, ids_replaced bigint, rows_affected bigint",
)
LEFTOVERS = Table(
    "leftover_report",
    "child_table string, secondary_ids bigint, leftover_ids bigint, examples string",
)
REPAIRED_IDS = Table("repaired_id_report", "column_name string, repaired_ids bigint")
ORPHAN_DISHES = Table(
    "orphan_dish_report",
    "rows_before bigint, rows_removed bigint, rows_remaining bigint",
)
VALIDATION = Table(
    "validation_report",
    "users bigint, null_names bigint, empty_names bigint, review_users bigint, missing_users bigint, "
    "unused_users bigint, passed boolean",
)
VALIDATION_EXAMPLES = Table(
    "validation_examples",
    "check_name string, rank int, user_id string, violations bigint",
)
BROKEN_REFERENCES = Table(
    "broken_references",
    "child_table string, child_id string, parent_table string, parent_id string, cause string",
)
CHANGES = Table(
    "change_report",
    "table_name string, inserted bigint, updated bigint, deleted bigint",
)
TURNOVER = Table(
    "turnover_report",
    "table_name string, keys_before bigint, keys_after bigint, added bigint, dropped bigint",
)
