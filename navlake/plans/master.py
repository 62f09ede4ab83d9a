"""Jobs that maintain company and scheme master data and the scheme-to-benchmark mapping."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import count

from navlake.errors import EmptyInputError, UnknownBenchmarkError
from navlake.operators import mapping, master
from navlake.operators.merge import upsert
from navlake.operators.ordering import preview_rows
from navlake.plans.steps import append_audit
from navlake.session import checkpoint_with_metrics, run_concurrently
from navlake.sources.store import Store
from navlake.sources.text import LineSource, as_lines
from navlake.tables import BENCHMARKS, COMPANIES, MAPPING, SCHEMES, Table


@dataclass(frozen=True)
class TableSummary:
    """A table's row count and its first few rows."""

    rows: int
    preview: list[Row]


@dataclass(frozen=True)
class MasterReport:
    """Summaries of the two tables written by a master data reload."""

    companies: TableSummary
    schemes: TableSummary


@dataclass(frozen=True)
class MappingReport:
    """Counts of mapped and skipped scheme rows, upserted mappings, and rows in the final mapping table."""

    schemes_mapped: int
    schemes_skipped: int
    mappings_applied: int
    final_rows: int


def load_master(store: Store, feed: LineSource) -> MasterReport:
    """Rebuild the company and scheme tables from one daily feed. Raises ``EmptyInputError`` if it has no schemes."""

    def rebuild_table(table: Table, df: DataFrame) -> TableSummary:
        row_count = store.replace(table, df.withColumn("created_at", store.now()))
        return TableSummary(
            row_count, preview_rows(store.read(table), 5, [table.id_column]).collect()
        )

    lines = as_lines(store.spark, feed)
    entries, (scheme_line_count,) = checkpoint_with_metrics(
        master.parse_master_entries(lines), count("scheme_code")
    )
    if not scheme_line_count:
        raise EmptyInputError("The feed has no scheme line under a company heading.")
    companies = master.extract_companies(entries)
    schemes = master.resolve_company_ids(master.extract_schemes(entries), companies)
    with store.publish():
        rebuilds = [
            lambda: rebuild_table(COMPANIES, companies),
            lambda: rebuild_table(SCHEMES, schemes),
        ]
        return MasterReport(*run_concurrently(store.spark, rebuilds))


def map_schemes(
    store: Store, audit: bool = True, rules: mapping.Rules = mapping.KEYWORD_RULES
) -> MappingReport:
    """Map schemes to benchmarks using keyword rules and upsert the results. Existing mappings are never deleted."""
    benchmarks = store.read(BENCHMARKS)
    if benchmarks.isEmpty():
        raise UnknownBenchmarkError(
            f"{BENCHMARKS.name} is empty; load the benchmarks first."
        )
    resolved = mapping.resolve_benchmark_ids(
        mapping.classify_benchmark(store.read(SCHEMES), rules), benchmarks
    )
    resolved, (total_count, mapped_count) = checkpoint_with_metrics(
        resolved.select("scheme_id", "scheme_code", "benchmark_id"),
        count("*"),
        count("benchmark_id"),
    )
    proposed, (applied_count,) = checkpoint_with_metrics(
        mapping.propose_mappings(resolved), count("*")
    )
    with store.publish():
        final_rows = store.replace(
            MAPPING,
            upsert(store.read(MAPPING), proposed, ["scheme_code"], ["benchmark_id"]),
        )
        if audit:
            append_audit(store, MAPPING.name, "keyword rules", applied_count)
    return MappingReport(
        mapped_count, total_count - mapped_count, applied_count, final_rows
    )
