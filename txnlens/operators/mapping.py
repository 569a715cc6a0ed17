"""Map source columns to the standard schema and validate the result for analysis."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from types import MappingProxyType
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from txnlens.errors import EmptyInputError, MappingError, NotReadyError
from txnlens.fields import (
    ANALYSIS_REQUIRED_FIELDS,
    FIELD_COLUMNS,
    FIELDS,
    REQUIRED_FIELDS,
    TYPED_FIELDS,
)
from txnlens.functions.columns import column_types, is_numeric, is_temporal, named
from txnlens.functions.numbers import finite_or_null
from txnlens.functions.text import WHITE_SPACE
from txnlens.operators.cleaning import column_as_number

FieldMapping = Mapping[str, str | None]
# Alternative headers for each field in priority order, loaded from a user-supplied table or file.
Aliases = Mapping[str, Sequence[str]]
NO_ALIASES: Aliases = MappingProxyType({})

# Header separators vary across exports, e.g. "Order ID", "order_id" or "order-id".
NAME_SEPARATORS = f"[{WHITE_SPACE}_-]"


class NameRule(NamedTuple):
    """A rule matching a column to a field by ``exact`` name, ``alias`` or ``fuzzy`` substring."""

    field: str
    key: str
    kind: str


def normalize_column_name(name: str) -> str:
    return re.sub(NAME_SEPARATORS, "", name.lower())


def build_name_rules(aliases: Aliases = NO_ALIASES) -> list[NameRule]:
    """Build the column matching rules in priority order."""
    rules = []
    for field in FIELDS:
        rules.append(NameRule(field, normalize_column_name(field), "exact"))
        rules += [
            NameRule(field, normalize_column_name(alias), "alias")
            for alias in aliases.get(field, ())
        ]
    rules += [
        NameRule(field, normalize_column_name(field), "fuzzy") for field in FIELDS
    ]
    return [rule for rule in rules if rule.key]


def suggest_mapping(
    columns: Sequence[str], aliases: Aliases = NO_ALIASES
) -> dict[str, str]:
    """Infer the most likely source column for each field from column names alone.

    ``operators.upload_mapping`` applies the same rules to a table of headers.
    """
    normalized_names = [normalize_column_name(column) for column in columns]
    index_by_field: dict[str, int] = {}
    for field, key, kind in build_name_rules(aliases):
        if kind == "fuzzy":
            matches = [
                i
                for i, name in enumerate(normalized_names)
                if name and (key in name or name in key)
            ]
        else:
            matches = [normalized_names.index(key)] if key in normalized_names else []
        if unassigned := [
            index for index in matches if index not in index_by_field.values()
        ]:
            index_by_field.setdefault(field, unassigned[0])
    return {
        field: columns[index_by_field[field]]
        for field in FIELDS
        if field in index_by_field
    }


def resolve_mapping(columns: Sequence[str], mapping: FieldMapping) -> dict[str, str]:
    """Return the mapping entries whose source column exists.

    Raises ``MappingError`` for unknown fields, duplicate column names or reused source columns.
    """
    if unknown := [field for field in mapping if field not in FIELDS]:
        raise MappingError(
            f"{unknown} aren't standard fields; choose from {list(FIELDS)}"
        )
    if duplicates := _find_duplicates(name.lower() for name in columns):
        raise MappingError(
            f"the table has several columns named {duplicates}; rename them first"
        )
    resolved = {
        field: mapping[field] for field in FIELDS if mapping.get(field) in columns
    }
    if reused := _find_duplicates(resolved.values()):
        raise MappingError(
            f"a column can serve one field only, but {reused} serve several"
        )
    return resolved


def validate_mapping(columns: Sequence[str], mapping: FieldMapping) -> None:
    """Check that the mapping resolves and covers customer, invoice, date and an amount."""
    resolved = resolve_mapping(columns, mapping)
    if missing := [field for field in REQUIRED_FIELDS if field not in resolved]:
        raise MappingError(
            f"map the required fields {missing} to columns among {list(columns)}"
        )
    if (
        "TotalPrice" not in resolved
        and not {"Quantity", "UnitPrice"} <= resolved.keys()
    ):
        raise MappingError(
            "map TotalPrice, or both Quantity and UnitPrice to derive it from"
        )


def _find_duplicates(names: Iterable[str]) -> list[str]:
    return [name for name, count in Counter(names).items() if count > 1]


def to_standard_schema(df: DataFrame, mapping: FieldMapping | None = None) -> DataFrame:
    """Rename mapped columns to their standard names and append the other columns unchanged.

    All fields are selected from the input in a single projection, so columns can swap names and a
    mapping overrides an existing column with the field's name. An unmapped line total is derived
    as quantity times unit price. ``mapping`` defaults to the result of ``suggest_mapping``.
    """
    if mapping is None:
        mapping = suggest_mapping(df.columns)
    resolved = resolve_mapping(df.columns, mapping)
    types = column_types(df)

    def get_source_column(source: str) -> Column:
        return (
            named(source).cast("timestamp_ntz")
            if is_temporal(types[source])
            else named(source)
        )

    field_exprs = {
        field: get_source_column(source) for field, source in resolved.items()
    }
    if "TotalPrice" not in resolved and {"Quantity", "UnitPrice"} <= resolved.keys():
        quantity, price = (
            column_as_number(df, resolved[field]) for field in ("Quantity", "UnitPrice")
        )
        field_exprs["TotalPrice"] = finite_or_null(quantity * price)
    reserved_names = {
        name.lower() for field in field_exprs for name in (field, FIELD_COLUMNS[field])
    }
    passthrough_cols = [
        n
        for n in df.columns
        if n not in resolved.values() and n.lower() not in reserved_names
    ]
    return df.select(
        *(column.alias(FIELD_COLUMNS[field]) for field, column in field_exprs.items()),
        *map(named, passthrough_cols),
    )


def missing_fields(columns: Sequence[str], analysis: str) -> list[str]:
    """Return the fields required by ``analysis`` that the standardized ``columns`` lack."""
    return [
        requirement
        for requirement in ANALYSIS_REQUIRED_FIELDS[analysis]
        if not any(FIELD_COLUMNS[field] in columns for field in requirement.split("|"))
    ]


def require_analysis_ready(lines: DataFrame, analysis: str) -> DataFrame:
    """Return ``lines`` if its schema supports the analysis, or raise with a suggested fix."""
    if missing := missing_fields(lines.columns, analysis):
        raise NotReadyError(
            f"the {analysis} analysis needs {missing}; add them to the mapping"
        )
    types = column_types(lines)
    for field in TYPED_FIELDS:
        if field not in ANALYSIS_REQUIRED_FIELDS[analysis]:
            continue
        data_type = types[FIELD_COLUMNS[field]]
        is_date = field == "InvoiceDate"
        if not (is_temporal if is_date else is_numeric)(data_type):
            step_name = "convert_date" if is_date else "coerce_numeric"
            raise NotReadyError(
                f"{field} is {data_type.simpleString()}; add a {step_name} step for it"
            )
    return lines


def require_non_empty(df: DataFrame, description: str) -> DataFrame:
    """Return ``df``, or raise ``EmptyInputError`` if it has no rows."""
    # Unlike ``isEmpty``, which starts a task for every split, this stops at the first row.
    if not df.select(lit(1)).take(1):
        raise EmptyInputError(f"{description} has no rows")
    return df
