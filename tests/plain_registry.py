"""Naive reference implementation of the registry that applies changes sequentially to dictionaries."""

import random
import re
from datetime import datetime, timedelta

from martsmith.plans.school.schema import FIELDS

ENTITY_FIELDS = {
    "student": ("student_name", "email", "is_active"),
    "course": ("title", "description", "instructor"),
    "enrollment": ("student_id", "course_id", "status"),
}
REQUIRED_FIELDS = (
    "student_name",
    "email",
    "title",
    "instructor",
    "student_id",
    "course_id",
)


def _normalize_email(email):
    match = re.fullmatch(r"([^@\s]+)@([^@.\s]+(?:\.[^@.\s]+)+)", email)
    return match and f"{match[1]}@{match[2].lower()}"


def _merge_change(record, change):
    fields = ENTITY_FIELDS[change["entity"]]
    if change["op"] == "patch":
        return record | {
            name: change[name]
            for name in fields
            if name in change["set_fields"] and not name.endswith("_id")
        }
    insert_values = (
        change
        | {"is_active": True}
        | ({} if "status" in change["set_fields"] else {"status": "enrolled"})
    )
    return {name: insert_values[name] for name in fields}


def _find_violated_constraint(records, key, record):
    entity, record_id = key
    if record is None:
        is_referenced = entity != "enrollment" and any(
            other.get(f"{entity}_id") == record_id for other in records.values()
        )
        return "still_referenced" if is_referenced else None
    if entity == "student":
        if record["email"] is None:
            return "bad_email"
        if any(
            other.get("email") == record["email"] and other_key != key
            for other_key, other in records.items()
        ):
            return "duplicate_email"
    if entity == "enrollment" and any(
        (parent, record[f"{parent}_id"]) not in records
        for parent in ("student", "course")
    ):
        return "unknown_reference"
    return None


def _apply_change(records, change, constraints):
    key = change["entity"], change["record_id"]
    if (change["op"] == "insert") == (key in records):
        return "duplicate_id" if key in records else "not_found"
    record = (
        None if change["op"] == "delete" else _merge_change(records.get(key), change)
    )
    if record and any(record.get(name, "") is None for name in REQUIRED_FIELDS):
        return "missing_field"
    if constraints:
        if record and "email" in record:
            record["email"] = _normalize_email(record["email"])
        if violation := _find_violated_constraint(records, key, record):
            return violation
    if record is None:
        del records[key]
    else:
        records[key] = record | {"last_seq": change["seq"]}
    return "applied"


def replay_changes(changes, constraints=False):
    """Apply deduplicated changes in sequence order and return their outcomes and the final records."""
    records, outcomes = {}, []
    for seq, change in sorted({change["seq"]: change for change in changes}.items()):
        entity = change["entity"]
        op = change["op"]
        record_id = change["record_id"]
        if (
            entity in ENTITY_FIELDS
            and op in ("insert", "patch", "delete")
            and record_id is not None
        ):
            outcomes.append(
                (
                    seq,
                    entity,
                    op,
                    record_id,
                    _apply_change(records, change, constraints),
                )
            )
    return outcomes, [
        (*key, *map(record.get, [*FIELDS, "last_seq"]))
        for key, record in records.items()
    ]


def generate_change_feed(size, ids, seed):
    """Generate a synthetic change feed with frequent conflicts, duplicates and out-of-order arrivals."""
    rng = random.Random(seed)

    def choose_or_none(*values):
        return None if rng.random() < 0.06 else rng.choice(values)

    feed = [
        {
            "seq": 7 * i * i,
            "entity": rng.choice(
                ["student", "student", "course", "enrollment", "enrollment", "teacher"]
            ),
            "op": rng.choice(
                [
                    "insert",
                    "insert",
                    "insert",
                    "patch",
                    "patch",
                    "delete",
                    "delete",
                    "add_grades",
                ]
            ),
            "record_id": choose_or_none(*range(ids)),
            "set_fields": rng.sample(sorted(FIELDS), rng.randrange(6)),
            **{
                name: choose_or_none("", f"text {i}")
                for name in (
                    "student_name",
                    "title",
                    "description",
                    "instructor",
                    "status",
                )
            },
            "email": choose_or_none(
                "no address",
                *(
                    f"s{number}@{host}.example"
                    for number in range(ids)
                    for host in ("x", "X")
                ),
            ),
            "is_active": choose_or_none(True, False),
            "student_id": choose_or_none(*range(ids)),
            "course_id": choose_or_none(*range(ids)),
            "received_at": datetime(2025, 1, 1) + timedelta(hours=rng.randrange(8000)),
        }
        for i in range(size)
    ]
    return feed + rng.sample(feed, size // 10)
