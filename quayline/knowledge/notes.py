"""Persistent storage for notes on incidents, investigations, actions and recommendations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.functions.text import first_line, or_empty, drop_null_strings
from quayline.knowledge.memory import search_notes
from quayline.operators.ranking import number_rows
from quayline.sources import files
from quayline.sources.literals import literal_frame
from quayline.sources.schemas import DDL
from quayline.sources.stored import StoredTable
from quayline.sources.workspace import materialize_counted

_NOTE_SCHEMA = "note_id string, kind string, written_at timestamp_ntz, title string, note_text string, tags array<string>"


def filter_notes(documents: DataFrame) -> DataFrame:
    """Return only notes, excluding policy documents."""
    return documents.where("kind != 'policy'")


class NoteStore:
    """Append-only note store. Each batch is a single commit, so an interrupted batch can safely be retried."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path)

    def add(self, documents: DataFrame) -> int:
        """Append documents with a new ``doc_name``, using the first line as the title, and return the number added."""
        body = or_empty("body")
        notes = documents.select(
            F.col("doc_name").alias("note_id"),
            "kind",
            "written_at",
            first_line(body).alias("title"),
            F.substr(body, F.length(first_line(body)) + 2).alias("note_text"),
            drop_null_strings("tags").alias("tags"),
        )
        new_notes, count = materialize_counted(
            notes.dropDuplicates(["note_id"]).join(self.read(), "note_id", "left_anti")
        )
        if count:
            self.table.append(new_notes)
        return count

    def enter(
        self, kind: str, title: str, text: str = "", tags: Sequence[str] = ()
    ) -> str:
        """Store a manually entered note with the current UTC timestamp and return its generated ID."""
        note_id = f"{kind}-{files.unique_name()}"
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        document = {
            "doc_name": note_id,
            "kind": kind,
            "written_at": now,
            "body": f"{title}\n{text}",
            "tags": list(tags),
        }
        self.add(literal_frame(self.table.spark, [document], DDL["knowledge_docs"]))
        return note_id

    def read(self) -> DataFrame:
        return self.table.read_or_empty(_NOTE_SCHEMA)

    def newest_first(self) -> DataFrame:
        """Return all notes with a ``position`` ranked by ``written_at`` descending, nulls last."""
        return number_rows(
            self.read(), [F.desc_nulls_last("written_at"), "note_id"], name="position"
        )

    def search(self, questions: DataFrame) -> DataFrame:
        """Run ``search_notes`` over the stored notes."""
        body = F.concat_ws("\n", "title", "note_text")
        return search_notes(
            questions,
            self.read().withColumns({"doc_name": F.col("note_id"), "body": body}),
        )
