"""Schemas for the change request feed and the student, course and enrollment entities."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from martsmith.sources.table import Table


@dataclass(frozen=True, eq=False)
class Entity:
    """An entity definition with its field types and write constraints.

    On insert, ``initial`` values override the request, while ``defaults`` apply only to fields the
    request omits. ``fixed`` fields can't be patched, and ``required`` fields can't be null.
    """

    name: str
    fields: Mapping[str, str]
    required: tuple[str, ...]
    initial: Mapping[str, Any] = field(default_factory=dict)
    defaults: Mapping[str, Any] = field(default_factory=dict)
    fixed: tuple[str, ...] = ()

    @cached_property
    def table(self) -> Table:
        """The entity's table. ``last_seq`` is the sequence number of a record's last accepted request."""
        return Table(
            f"{self.name}s",
            {"record_id": "bigint", **self.fields, "last_seq": "bigint"},
            key=("record_id",),
        )


STUDENT = Entity(
    "student",
    {"student_name": "string", "email": "string", "is_active": "boolean"},
    required=("student_name", "email"),
    initial={"is_active": True},
)
COURSE = Entity(
    "course",
    {"title": "string", "description": "string", "instructor": "string"},
    required=("title", "instructor"),
)
ENROLLMENT = Entity(
    "enrollment",
    {"student_id": "bigint", "course_id": "bigint", "status": "string"},
    required=("student_id", "course_id"),
    defaults={"status": "enrolled"},
    fixed=("student_id", "course_id"),
)

ENTITIES = (STUDENT, COURSE, ENROLLMENT)
FIELDS = {
    name: data_type for entity in ENTITIES for name, data_type in entity.fields.items()
}
REQUEST_COLUMNS = {
    "seq": "bigint",
    "entity": "string",
    "op": "string",
    "record_id": "bigint",
}

# ``seq`` orders the requests; rows with the same value are duplicates. ``set_fields`` lists the fields that were sent.
CHANGES = Table(
    "school_changes",
    {
        **REQUEST_COLUMNS,
        "set_fields": "array<string>",
        **FIELDS,
        "grades": "array<string>",
        "received_at": "timestamp_ntz",
    },
    key=("seq",),
)
