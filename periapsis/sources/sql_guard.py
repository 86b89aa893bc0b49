"""Detect from the query plan whether an SQL statement could scan all date partitions, without executing it."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Statements that Spark executes during analysis, or whose nested statements are planned only at runtime.
_OPAQUE_COMMANDS = (
    "UnresolvedExecuteImmediate",
    "ExecuteImmediate",
    "CompoundBody",
    "Call",
)
# Commands that may contain a query but never execute it.
_PLAN_ONLY_COMMANDS = ("Explain", "Describe", "CreateView", "AlterView")
# Commands that read no rows unless they contain a query.
_CATALOG_ONLY_COMMANDS = (
    "Show",
    "Create",
    "Alter",
    "Drop",
    "Truncate",
    "Repair",
    "Refresh",
    "Set",
    "Reset",
    "Noop",
)


def may_scan_all(
    spark: SparkSession, statement: str, table: str, date_column: str
) -> bool:
    """Return True if `statement` reads `table` without a filter on `date_column`, or if it can't be inspected."""
    session_state = spark._jsparkSession.sessionState()
    jvm = spark._jvm
    skip_mode = jvm.org.apache.spark.sql.execution.CommandExecutionMode.SKIP()
    command_class = jvm.Class.forName(
        "org.apache.spark.sql.catalyst.plans.logical.Command"
    )

    def plan_may_scan_all(plan: JavaObject) -> bool:
        query_execution = session_state.executePlan(plan, skip_mode)
        plan = query_execution.analyzed()
        if not command_class.isInstance(plan):
            return _has_unfiltered_scan(
                query_execution.optimizedPlan(), table.lower(), date_column
            )
        if plan.nodeName().startswith(_PLAN_ONLY_COMMANDS):
            return False
        child_plans = _seq_to_list(plan.children()) + _seq_to_list(plan.innerChildren())
        return (
            any(map(plan_may_scan_all, child_plans))
            if child_plans
            else not plan.nodeName().startswith(_CATALOG_ONLY_COMMANDS)
        )

    parsed_plan = session_state.sqlParser().parsePlan(statement)
    return parsed_plan.nodeName().startswith(_OPAQUE_COMMANDS) or plan_may_scan_all(
        parsed_plan
    )


def _has_unfiltered_scan(
    plan: JavaObject, table: str, date_column: str, is_filtered: bool = False
) -> bool:
    """Check for a scan of `table` with no date filter. In an optimized plan, a pruning filter is the scan's parent."""
    if plan.nodeName() == "LogicalRelation" and plan.catalogTable().isDefined():
        return (
            not is_filtered
            and plan.catalogTable()
            .get()
            .identifier()
            .quotedString()
            .lower()
            .endswith(table)
        )
    filters_by_date = plan.nodeName() == "Filter" and _is_date_filter(
        plan.condition(), date_column
    )
    subplans = [(child, filters_by_date) for child in _seq_to_list(plan.children())]
    subplans += [(subquery, False) for subquery in _seq_to_list(plan.subqueries())]
    return any(
        _has_unfiltered_scan(node, table, date_column, has_date_filter)
        for node, has_date_filter in subplans
    )


def _is_date_filter(condition: JavaObject, date_column: str) -> bool:
    if combine := {"And": any, "Or": all}.get(condition.nodeName()):
        return combine(
            _is_date_filter(operand, date_column)
            for operand in _seq_to_list(condition.children())
        )
    referenced_columns = {
        column.name().lower() for column in _seq_to_list(condition.references().toSeq())
    }
    # Spark infers IS NOT NULL filters on join keys, and those don't prune any dates.
    return referenced_columns == {date_column} and condition.nodeName() != "IsNotNull"


def _seq_to_list(sequence: JavaObject) -> list[JavaObject]:
    return [sequence.apply(index) for index in range(sequence.size())]
