"""Individual load and query steps, runnable in isolation to trace a result to its source rows."""

from filmlake.steps.cleaning import (
    coerce_float,
    coerce_int,
    coerce_string,
    coerce_year,
    dedup_keep_first,
    distinct_rows,
    drop_null_keys,
    drop_null_rows,
    semi_join_valid_ids,
    typed_projection,
    year_range_filter,
)
from filmlake.steps.documents import (
    array_dedup,
    array_size,
    collect_distinct,
    collect_records,
    computed_projection,
    count_distinct,
    field_exists_filter,
    genre_mood_series,
    genre_summary,
    in_list_filter,
    nested_flag_filter,
    nested_projection,
    nonempty_array_filter,
    rating_trend_series,
    sort_by_key,
    sorted_limit,
    studio_tier_series,
    unnest_array,
)
from filmlake.steps.linking import (
    anti_join_unmatched,
    build_structs,
    full_outer_merge,
    left_join_children,
    left_join_match_key,
    normalize_titles,
    source_flags,
    union_documents,
)
from filmlake.steps.storage import (
    csv_export,
    document_scan,
    document_sink,
    normalize_headers,
    sql_query,
    table_bulk_insert,
    table_counts,
    table_reload,
    table_replace,
)
from filmlake.steps.tables import (
    global_aggregate,
    grouped_avg,
    grouped_count,
    having_filter,
    join_derived_table,
    join_parent_child,
    join_three_sources,
    sample_stddev,
    semi_join_subquery,
    threshold_label,
    union_all,
    union_distinct,
)

__all__ = [
    "anti_join_unmatched",
    "array_dedup",
    "array_size",
    "build_structs",
    "coerce_float",
    "coerce_int",
    "coerce_string",
    "coerce_year",
    "collect_distinct",
    "collect_records",
    "computed_projection",
    "count_distinct",
    "csv_export",
    "dedup_keep_first",
    "distinct_rows",
    "document_scan",
    "document_sink",
    "drop_null_keys",
    "drop_null_rows",
    "field_exists_filter",
    "full_outer_merge",
    "genre_mood_series",
    "genre_summary",
    "global_aggregate",
    "grouped_avg",
    "grouped_count",
    "having_filter",
    "in_list_filter",
    "join_derived_table",
    "join_parent_child",
    "join_three_sources",
    "left_join_children",
    "left_join_match_key",
    "nested_flag_filter",
    "nested_projection",
    "nonempty_array_filter",
    "normalize_headers",
    "normalize_titles",
    "rating_trend_series",
    "sample_stddev",
    "semi_join_subquery",
    "semi_join_valid_ids",
    "sort_by_key",
    "sorted_limit",
    "source_flags",
    "sql_query",
    "studio_tier_series",
    "table_bulk_insert",
    "table_counts",
    "table_reload",
    "table_replace",
    "threshold_label",
    "typed_projection",
    "union_all",
    "union_distinct",
    "union_documents",
    "unnest_array",
    "year_range_filter",
]
