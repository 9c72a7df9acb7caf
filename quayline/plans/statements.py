"""Render small query results as text using sentence templates."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from string import Formatter

from pyspark.sql import DataFrame

from quayline.sources.reports import Record, collect_records

StarTables = Mapping[str, DataFrame]


class QueryTemplate:
    """A query returning one row or a short ranking, plus sentence templates that use its columns as placeholders."""

    def __init__(self, query: Callable[[StarTables], DataFrame], *templates: str):
        self._query, self._sentences = query, templates

    def phrase(self, tables: StarTables) -> list[str]:
        """Render each template for each row, skipping those with null values. Only referenced columns are computed."""
        referenced_columns = sorted(
            {
                name
                for template in self._sentences
                for name in _placeholder_names(template)
            }
        )
        rows = collect_records(self._query(tables).select(*referenced_columns))
        return list(
            filter(
                None,
                (
                    render_sentence(template, row)
                    for row in rows
                    for template in self._sentences
                ),
            )
        )


def render_sentence(template: str, row: Record) -> str | None:
    """Format ``template`` with the row's values, or return None if any referenced value is missing or null."""
    return (
        template.format(**row)
        if all(row.get(name) is not None for name in _placeholder_names(template))
        else None
    )


def _placeholder_names(template: str) -> list[str]:
    return [name for _, name, _, _ in Formatter().parse(template) if name]
