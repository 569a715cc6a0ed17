"""Map, validate and standardize any number of uploaded files in a single query plan.

Each file has its own header, so its column mapping is stored in columns on the file's blocks (see
``sources.uploads``). This avoids joining individual records to the mapping.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    explode_outer,
    expr,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    map_from_entries,
    posexplode,
    reduce,
    regexp_replace,
    struct,
    transform,
    when,
)

from txnlens.fields import (
    ANALYSIS_REQUIRED_FIELDS,
    DISPENSABLE_FIELDS,
    FIELD_COLUMNS,
    FIELDS,
    NUMERIC_FIELDS,
    REQUIRED_FIELDS,
    STANDARD_COLUMNS,
    TYPED_FIELDS,
)
from txnlens.functions.columns import prevent_inlining
from txnlens.functions.dates import is_unambiguous_day_first, is_unambiguous_month_first
from txnlens.functions.numbers import extract_number, finite_or_null
from txnlens.operators.dates import read_dates
from txnlens.operators.mapping import (
    NAME_SEPARATORS,
    NO_ALIASES,
    Aliases,
    build_name_rules,
)
from txnlens.operators.scale import join_lookup
from txnlens.sources.uploads import (
    RECORDS_PER_BLOCK,
    cell_at,
    column_at,
    get_file_metadata,
    inferred_type,
    read_blocks,
    explode_records,
    type_inference_stats,
)

# 1-based positions of the header columns that match a rule.
_MATCHING_COLUMNS_SQL = """
    if(rule.kind = 'fuzzy',
       array_compact(transform(_keys, (key, index) -> if(
           key <> '' AND (contains(key, rule.key) OR contains(rule.key, key)), index + 1, NULL))),
       array(int(array_position(_keys, rule.key))))"""

# Rules are applied in order. If a rule's field is still unmapped, it is assigned the leftmost
# matching column that is not already in use.
_COLUMN_ASSIGNMENTS_SQL = f"""
    aggregate(
        filter(_rules, rule -> rule.kind = 'fuzzy' OR array_contains(_keys, rule.key)),
        cast(array() AS array<struct<field: string, column_no: int, kind: string>>),
        (claims, rule) -> if(
            array_contains(claims.field, rule.field),
            claims,
            claims || transform(
                slice(array_except({_MATCHING_COLUMNS_SQL}, claims.column_no), 1, 1),
                n -> named_struct('field', rule.field, 'column_no', n, 'kind', rule.kind))))"""


def _source_column_sql(field: str) -> str:
    """Return a SQL expression for the source column name mapped to ``field``."""
    return f"sources[{FIELDS.index(field)}]"


def _all_mapped_sql(*fields: str) -> str:
    return (
        "("
        + " AND ".join(f"{_source_column_sql(field)} IS NOT NULL" for field in fields)
        + ")"
    )


def suggest_mappings(blocks: DataFrame, aliases: Aliases = NO_ALIASES) -> DataFrame:
    """Infer ``sources`` and ``match_kinds`` from the header, with one entry per standard field."""
    rules = from_json(
        lit(json.dumps([rule._asdict() for rule in build_name_rules(aliases)])),
        "array<struct<field string, key string, kind string>>",
    )
    keys = transform(
        "header", lambda name: regexp_replace(lower(name), NAME_SEPARATORS, "")
    )
    field_assignments_sql = "transform(_fields, field -> get(filter(_claims, claim -> claim.field = field), 0))"
    return (
        blocks.withColumns(
            {"_fields": expr(f"array{FIELDS}"), "_rules": rules, "_keys": keys}
        )
        .withColumn("_claims", prevent_inlining(expr(_COLUMN_ASSIGNMENTS_SQL)))
        .withColumn("_claims", expr(field_assignments_sql))
        .withColumns(
            {
                "sources": expr(
                    "transform(_claims, claim -> header[claim.column_no - 1])"
                ),
                "match_kinds": expr(
                    "transform(_claims, claim -> coalesce(claim.kind, 'none'))"
                ),
            }
        )
        .drop("_fields", "_rules", "_keys", "_claims")
    )


def map_uploads(
    uploads: DataFrame,
    choices: DataFrame | None = None,
    aliases: Aliases = NO_ALIASES,
    with_records: bool = True,
) -> DataFrame:
    """Parse uploads into blocks, map their headers, and validate the mappings.

    User ``choices`` override the suggested ``sources``. A choice that is null or not in the header
    unmaps its field. Choices are joined before parsing, while each file is still one compact row.
    Adds ``source_indexes`` (0-based, using the first occurrence of a duplicate name),
    ``money_source`` and ``problem``.
    """
    if choices is None:
        return _validate_mappings(
            suggest_mappings(read_blocks(uploads, with_records), aliases)
        )
    entry = struct("standard_field", "source_column")
    overrides = (
        choices.filter(col("standard_field").isin(*FIELDS))
        .groupBy("file_id")
        .agg(map_from_entries(collect_set(entry)).alias("_chosen"))
    )
    blocks = read_blocks(
        join_lookup(uploads, overrides, ["file_id"], sparse=True), with_records
    )
    merged_sql = f"""zip_with(array{FIELDS}, sources, (field, suggestion) -> CASE
        WHEN NOT coalesce(map_contains_key(_chosen, field), false) THEN suggestion
        WHEN array_contains(header, _chosen[field]) THEN _chosen[field] END)"""
    overridden = suggest_mappings(blocks, aliases).withColumn(
        "sources", prevent_inlining(expr(merged_sql))
    )
    return _validate_mappings(overridden.drop("_chosen"))


def _validate_mappings(suggested: DataFrame) -> DataFrame:
    money_source = f"""CASE WHEN {_all_mapped_sql("TotalPrice")} THEN 'mapped'
                            WHEN {_all_mapped_sql("Quantity", "UnitPrice")} THEN 'derived' END"""
    validation_error = f"""CASE
        WHEN load_status <> 'ok' THEN load_status
        WHEN size(array_distinct(header)) < size(header) THEN 'repeated_header'
        WHEN NOT {_all_mapped_sql(*REQUIRED_FIELDS)} THEN 'missing_required'
        WHEN size(array_distinct(array_compact(sources))) < size(array_compact(sources))
            THEN 'column_reused'
        WHEN {money_source} IS NULL THEN 'no_amount' END"""
    source_indexes = "transform(sources, name -> int(array_position(header, name)) - 1)"
    return suggested.drop("match_kinds").withColumns(
        {
            "source_indexes": expr(source_indexes),
            "money_source": expr(money_source),
            "problem": expr(validation_error),
        }
    )


def _explode_fields(files: DataFrame) -> DataFrame:
    """Explode to one row per loaded file and field.

    Adds ``_slot``, ``standard_field`` and ``source_column``.
    """
    exploded_sources = posexplode("sources").alias("_slot", "source_column")
    fields = files.filter("load_status = 'ok'").select("*", exploded_sources)
    return fields.withColumn("standard_field", expr(f"array{FIELDS}[_slot]"))


def _mapped_values(confirmed: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Explode to one row per block and field, with the field's non-null values in ``_values``."""

    def build_field_struct(field: Column) -> Column:
        field_index = array_position(expr(f"array{FIELDS}"), field).cast("int") - 1
        source_index = col("source_indexes")[field_index]
        return struct(
            field.alias("standard_field"),
            col("sources")[field_index].alias("source_column"),
            source_index.alias("_index"),
            array_compact(column_at(source_index)).alias("_values"),
        )

    columns = inline(transform(lit(list(fields)), build_field_struct))
    return confirmed.filter("load_status = 'ok'").select("*", columns)


def suggestion_report(suggested: DataFrame) -> DataFrame:
    """Report the suggested column per loaded file and field, and whether it needs manual mapping."""
    recognition = (
        when(isnotnull("source_column"), "ok")
        .when(col("standard_field").isin(*DISPENSABLE_FIELDS), "missing_optional")
        .otherwise("to_map")
    )
    return _explode_fields(get_file_metadata(suggested)).select(
        "file_id",
        "standard_field",
        "source_column",
        expr("match_kinds[_slot]").alias("match_kind"),
        recognition.alias("recognition"),
    )


def confirmation_report(confirmed: DataFrame) -> DataFrame:
    """Report the final source column and any validation error per loaded file and field."""
    return _explode_fields(get_file_metadata(confirmed)).select(
        "file_id",
        "standard_field",
        "source_column",
        "money_source",
        "problem",
        isnull("problem").alias("is_valid"),
    )


def mapping_summary(confirmed: DataFrame) -> DataFrame:
    """Report the row count, key columns and amount source of each valid file."""
    amount_formula = f"{_source_column_sql('Quantity')} || ' × ' || {_source_column_sql('UnitPrice')}"
    return (
        get_file_metadata(confirmed)
        .filter("problem IS NULL")
        .selectExpr(
            "file_id",
            "row_count",
            f"{_source_column_sql('CustomerID')} AS customer_column",
            f"{_source_column_sql('InvoiceNo')} AS invoice_column",
            f"{_source_column_sql('InvoiceDate')} AS date_column",
            f"coalesce({_source_column_sql('TotalPrice')}, {amount_formula}) AS amount_from",
        )
    )


def mapping_profile(confirmed: DataFrame) -> DataFrame:
    """Profile each mapped field with a sample and a usable value count to expose wrong mappings."""
    field = col("standard_field")
    is_date = field == "InvoiceDate"
    numeric_values = F.filter("_values", lambda cell: extract_number(cell).isNotNull())
    field_values = _mapped_values(confirmed, FIELDS).filter("source_column IS NOT NULL")
    # Explode dates into separate rows for parsing; other fields stay at one row per block.
    exploded = field_values.withColumns(
        {
            "_sample": get("_values", 0),
            "_filled": array_size("_values"),
            "_numbers": when(field.isin(*NUMERIC_FIELDS), array_size(numeric_values)),
        }
    ).withColumn("_text", explode_outer(when(is_date, col("_values"))))
    # Day/month order affects the parsed value, but not whether a string parses as a date.
    parsed = read_dates(exploded, col("_text"), "_date")
    non_null_count = when(is_date, count("_text")).otherwise(F.sum("_filled"))
    usable_count = when(is_date, count("_date")).otherwise(
        F.sum(coalesce("_numbers", "_filled"))
    )
    return parsed.groupBy("file_id", "standard_field", "source_column").agg(
        expr("min_by(_sample, if(_filled > 0, first_row_no, NULL)) AS first_sample"),
        F.max("row_count").alias("row_count"),
        (F.max("row_count") - non_null_count).alias("null_count"),
        usable_count.alias("usable_count"),
    )


def analysis_readiness(confirmed: DataFrame) -> DataFrame:
    """Report missing fields and the first field needing conversion, per loaded file and analysis."""

    def build_requirement_sql(requirement: str) -> str:
        if requirement == "TotalPrice":
            return "(money_source IS NOT NULL)"
        return "(" + " OR ".join(map(_all_mapped_sql, requirement.split("|"))) + ")"

    def build_readiness_sql(analysis: str, requirements: tuple[str, ...]) -> str:
        missing_sql = ", ".join(
            f"if({build_requirement_sql(req)}, NULL, '{req}')" for req in requirements
        )
        typed_fields = tuple(field for field in TYPED_FIELDS if field in requirements)
        return f"""struct('{analysis}' AS analysis, concat_ws(',', {missing_sql}) AS missing_fields,
                          get(array_intersect(array{typed_fields}, _mistyped), 0) AS convert_first)"""

    type_check_sql = """source_column IS NULL OR if(standard_field = 'InvoiceDate', _type = 'timestamp',
                                          _type IN ('integer', 'decimal', 'empty'))"""
    readiness_sql = ", ".join(
        build_readiness_sql(analysis, reqs)
        for analysis, reqs in ANALYSIS_REQUIRED_FIELDS.items()
    )
    file_cols = ("file_id", "sources", "money_source")
    return (
        _mapped_values(confirmed, TYPED_FIELDS)
        .withColumns(type_inference_stats(col("_values"), col("_index")))
        .groupBy(*file_cols, "standard_field", "source_column")
        .agg(inferred_type().alias("_type"))
        .groupBy(*file_cols)
        .agg(
            expr(
                f"collect_list(if({type_check_sql}, NULL, standard_field)) AS _mistyped"
            )
        )
        .selectExpr("file_id", f"inline(array({readiness_sql}))")
        .withColumn("is_ready", expr("missing_fields = '' AND convert_first IS NULL"))
    )


def _with_day_order(valid_blocks: DataFrame) -> DataFrame:
    """Add ``_day_first``, inferred per file by majority vote of its unambiguous dates.

    Only multi-block files need their votes aggregated across blocks.
    """

    def add_vote(acc: Column, text: Column) -> Column:
        return (
            acc
            + is_unambiguous_day_first(text).cast("int")
            - is_unambiguous_month_first(text).cast("int")
        )

    date_strings = array_compact(
        column_at(col("source_indexes")[FIELDS.index("InvoiceDate")])
    )
    votes = reduce(date_strings, lit(0), add_vote)
    is_multi_block = col("row_count") > RECORDS_PER_BLOCK
    file_flags = (
        valid_blocks.filter(is_multi_block)
        .groupBy("file_id")
        .agg((F.sum(votes) > 0).alias("_day_first"))
    )
    joined = join_lookup(
        valid_blocks, file_flags.filter("_day_first"), ["file_id"], sparse=True
    )
    day_first = when(is_multi_block, col("_day_first")).otherwise(votes > 0)
    return joined.withColumn("_day_first", day_first)


def standardize_uploads(
    confirmed: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Convert valid files to the standard line schema, retaining the file-level ``keep_cols``.

    Each file is treated as one export with its own day/month order. Unmapped values go in
    ``other_columns``. The blocks are scanned twice, so materialize them first.
    """
    mapped_columns = {
        column: cell_at("record", col("source_indexes")[field_index])
        for field_index, column in enumerate(STANDARD_COLUMNS)
    }
    unmapped_entries = transform(
        "_unmapped",
        lambda index: struct(col("header")[index], cell_at("record", index)),
    )
    numeric_columns = {
        FIELD_COLUMNS[f]: extract_number(col(FIELD_COLUMNS[f])) for f in NUMERIC_FIELDS
    }
    total_price = when(col("money_source") == "mapped", col("total_price")).otherwise(
        finite_or_null(col("quantity") * col("unit_price"))
    )
    valid_blocks = _with_day_order(confirmed.filter("problem IS NULL")).withColumn(
        "_unmapped", expr("array_except(sequence(0, size(header) - 1), source_indexes)")
    )
    lines = (
        explode_records(valid_blocks)
        .withColumns(
            {**mapped_columns, "other_columns": map_from_entries(unmapped_entries)}
        )
        .withColumns(numeric_columns)
        .withColumn("total_price", total_price)
    )
    parsed = read_dates(lines, col("invoice_date"), "invoice_date", col("_day_first"))
    return parsed.select(
        "file_id", "row_no", *keep_cols, *STANDARD_COLUMNS, "other_columns"
    )
