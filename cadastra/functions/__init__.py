"""Pure ``Column`` expressions used across the registry jobs.

Every function takes and returns ``pyspark.sql.Column`` objects built from
Spark built-ins, so they stay inside whole-stage code generation.
"""

from cadastra.functions.text import (
    fold, fold_query, scrub_nul, slugify, root_of_key, thousands, text_or_empty,
)
from cadastra.functions.registry import (
    establishment_id, formatted_id, legacy_formatted_id, head_office_label,
    status_label, size_label, parse_capital, parse_yyyymmdd, street_line,
    phone_display, has_text, legacy_address, tax_flag, tolerant_tax_flag,
)
