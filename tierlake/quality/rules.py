"""Metadata-driven quality checks, defined as rows in a rules table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from tierlake.frames import create_local_df
from tierlake.operators.profile import stack_aggregates
from tierlake.quality.checks import Check, max_length, no_nulls, unique, in_range

# Limit the number of distinct rules evaluated per scan to keep the generated code small.
RULES_PER_PASS = 200

_DEFINITION = ["table_name", "column_name", "rule_name", "low", "high"]
_DEFINITION_TYPES = ["string", "string", "string", "double", "double"]


def apply_rules(rules_df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Evaluate the rules and return ``outcome``, ``violations`` and, on failure, ``message`` per ``rule_id``.

    Supported rules are ``not_null``, ``unique``, ``range`` (numeric columns) and ``max_length`` (string
    columns). A null or NaN bound means unbounded. Unsupported rules are marked ``skipped`` and do not
    stop the others. Rules on the same table share a scan, and duplicate rules are evaluated once.
    """
    bound_columns = {"low": "min_value", "high": "max_value"}
    normalized_df = rules_df.withColumns(
        {
            target: F.when(~F.isnan(source), F.col(source))
            for target, source in bound_columns.items()
        }
    )
    definitions = normalized_df.select(*_DEFINITION).distinct().toLocalIterator()
    schema = ", ".join(map(" ".join, zip(_DEFINITION, _DEFINITION_TYPES)))
    empty_df = create_local_df(
        rules_df.sparkSession, [], f"definition struct<{schema}>, violations bigint"
    )
    results_df = reduce(
        DataFrame.union, _run_rule_batches(definitions, tables), empty_df
    )

    violations = F.col("violations")
    outcome = (
        F.when(violations == 0, "passed")
        .when(violations > 0, "failed")
        .otherwise("skipped")
    )
    return normalized_df.join(
        results_df, F.struct(*_DEFINITION) == F.col("definition"), "left"
    ).select(
        "rule_id",
        outcome.alias("outcome"),
        violations,
        F.when(violations > 0, F.col("error_message")).alias("message"),
    )


def _run_rule_batches(
    definitions: Iterator[Row], tables: Mapping[str, DataFrame]
) -> Iterator[DataFrame]:
    while batch := list(islice(definitions, RULES_PER_PASS)):
        aggregates_by_table = defaultdict(list)
        for rule in batch:
            if rule.table_name in tables and (
                check := _rule_to_check(rule, tables[rule.table_name].schema)
            ):
                definition = F.struct(
                    *(
                        F.lit(value).cast(data_type)
                        for value, data_type in zip(rule, _DEFINITION_TYPES)
                    )
                )
                aggregates_by_table[rule.table_name].append(
                    F.struct(definition, check.observed)
                )
        yield from (
            stack_aggregates(tables[name], aggregates)
            for name, aggregates in aggregates_by_table.items()
        )


def _rule_to_check(rule: Row, schema: StructType) -> Check | None:
    if rule.column_name not in schema.fieldNames():
        return None
    match rule.rule_name, schema[rule.column_name].dataType:
        case "not_null", _:
            return no_nulls(rule.column_name)
        case "unique", _:
            return unique(rule.column_name)
        case "range", NumericType():
            return in_range(rule.column_name, rule.low, rule.high)
        case "max_length", StringType():
            return max_length(rule.column_name, rule.high)
    return None
