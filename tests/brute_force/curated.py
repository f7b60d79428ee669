"""Reference implementations of the jobs that read the curated sessions, segments and queue catalog."""

from collections import Counter, namedtuple
from hashlib import sha256

from tests.brute_force.basics import first_true, group_by_key, least, nulls_last

Session = namedtuple("Session", "conversation recorded start client operation loaded")
Queue = namedtuple("Queue", "start use_case name bucket prefix organization")


def digest(*parts, delimiter="#"):
    return sha256(delimiter.join(part or "" for part in parts).encode()).hexdigest()


def use_case(name):
    return (name or "").strip() or "CASO_USO_UNKNOWN"


def load_sessions(tables):
    return [Session(*row) for row in tables.rows("call_sessions")]


def get_recorded_sessions(tables):
    sessions = (
        session
        for session in load_sessions(tables)
        if session.recorded and session.conversation is not None
    )
    return [
        session._replace(conversation=session.conversation.lower())
        for session in sessions
    ]


def group_sessions_by_day(tables):
    return group_by_key(
        (session.start.date(), session)
        for session in get_recorded_sessions(tables)
        if session.start
    )


def first_queues(tables):
    catalog = group_by_key(
        (queue.lower(), (use_case_name, name, *rest))
        for queue, name, state, use_case_name, *rest in tables.rows("queue_catalog")
        if state == "1" and queue is not None
    )
    queues_by_conversation = group_by_key(
        (conversation.lower(), Queue(start, *catalog_entry))
        for conversation, queue, start in tables.rows("call_segments")
        if None not in (conversation, queue)
        for catalog_entry in catalog[queue.lower()]
    )
    earliest = {
        conversation: min(queues, key=lambda queue: nulls_last(*queue))
        for conversation, queues in queues_by_conversation.items()
    }
    return {
        conversation: queue._replace(
            organization=queue.organization
            and queue.organization.lower().replace("_0", "-")
        )
        for conversation, queue in earliest.items()
    }


def first_queue_per_conversation(tables):
    return [
        (key, queue.start, queue.name, queue.use_case, *queue[3:])
        for key, queue in first_queues(tables).items()
    ]


def _deduplicate_assignments(conversations, queues):
    rows = []
    for conversation in conversations & queues.keys():
        queue = queues[conversation]
        values = (
            queue.organization,
            conversation,
            use_case(queue.use_case),
            queue.bucket,
            queue.prefix,
        )
        rows.append(tuple((value or "").strip() for value in values))
    use_cases = group_by_key((row[:2], row[2]) for row in rows)
    return [row for row in rows if all(row[:2]) and row[2] == min(use_cases[row[:2]])]


def _find_destination_conflicts(assignments):
    for group, destinations in group_by_key(
        ((row[0], row[2]), row[3:]) for row in assignments
    ).items():
        if len(set(destinations)) > 1:
            yield from (
                (*group, *destination, count)
                for destination, count in Counter(destinations).items()
            )


def assign_use_cases(conversations, queues):
    """Return a run's (organization, id, use case, bucket, prefix) rows, or None if their destinations conflict."""
    assignments = _deduplicate_assignments(conversations, queues)
    return None if any(_find_destination_conflicts(assignments)) else set(assignments)


def recordings_day_conflicts(tables):
    queues = first_queues(tables)
    for day, sessions in group_sessions_by_day(tables).items():
        assignments = _deduplicate_assignments(
            {session.conversation for session in sessions}, queues
        )
        yield from (
            (day, *conflict) for conflict in _find_destination_conflicts(assignments)
        )


def recordings_by_date_payloads(tables):
    queues = first_queues(tables)
    for day, sessions in group_sessions_by_day(tables).items():
        for row in (
            assign_use_cases({session.conversation for session in sessions}, queues)
            or ()
        ):
            yield day, *row, tables.served(row[0])


def recordings_filtered_export(tables):
    matching_ids = {
        session.conversation
        for session in get_recorded_sessions(tables)
        if (str(session.start)[:10], session.client, session.operation)
        == ("2026-02-17", "ALB", "ATN")
    }
    for conversation, queue in first_queues(tables).items():
        if conversation in matching_ids and queue.organization == "org-1":
            yield conversation, queue.name, queue.bucket, queue.prefix, "ALB", queue.use_case, "org-1"


def recorded_without_queue(tables):
    states_by_queue = group_by_key(
        (row[0].lower(), row[2])
        for row in tables.rows("queue_catalog")
        if row[0] is not None
    )
    segment_queues = group_by_key(
        (row[0].lower(), row[1])
        for row in tables.rows("call_segments")
        if row[0] is not None
    )
    for conversation, starts in group_by_key(
        (session.conversation, session.start)
        for session in get_recorded_sessions(tables)
    ).items():
        queues = {
            queue.lower() for queue in segment_queues[conversation] if queue is not None
        }
        catalog_states = [state for queue in queues for state in states_by_queue[queue]]
        if "1" not in catalog_states:
            reason = first_true(
                no_segments=not segment_queues[conversation],
                no_queue=not queues,
                not_in_catalog=not catalog_states,
                recording_off=True,
            )
            yield conversation, least(starts), len(queues), reason


def recordings_volume_rollup(tables):
    queues, rollup_rows = first_queues(tables), set()
    for session in get_recorded_sessions(tables):
        queue = queues.get(session.conversation)
        if session.start and queue and (queue.organization or "").strip():
            group = (
                queue.organization.strip(),
                use_case(queue.use_case),
                session.start.date(),
            )
            for depth, level in enumerate(("total", "organization", "use_case", "day")):
                rollup_rows.add(
                    (
                        (level, *group[:depth], *[None] * (3 - depth)),
                        session.conversation,
                    )
                )
    return [
        (*group, len(conversations))
        for group, conversations in group_by_key(rollup_rows).items()
    ]


def sessions_best_row(tables):
    for key, rows in group_by_key(
        ((session.conversation, session.client), session)
        for session in load_sessions(tables)
    ).items():
        rows.sort(key=lambda row: nulls_last(row.start, row.operation))
        best = max(rows, key=lambda row: nulls_last(row.loaded, row.recorded))
        yield *key, best.recorded, best.start, best.operation, best.loaded, len(rows)


def session_audit_columns(tables):
    for conversation, _, _, client, operation, _ in load_sessions(tables):
        base_hash = digest(client, operation)
        hashes = (
            base_hash,
            digest(base_hash, "2026-03-10"),
            digest(conversation, client, operation),
        )
        yield conversation, "run-1", "2026-03-10", *hashes, (
            client if operation is None else operation
        )


def late_session_loads(tables):
    for day, sessions in group_sessions_by_day(tables).items():
        load_dates = group_by_key(
            (session.conversation, session.loaded.date())
            for session in sessions
            if session.loaded
        )
        counts = Counter(map(min, load_dates.values()))
        for load_date, count in counts.items():
            yield day, load_date, (load_date - day).days, count, sum(
                counts[date] for date in counts if date <= load_date
            ) / len(load_dates)


def count_distinct_conversations(tables):
    ids_by_group = group_by_key(
        ((session.client, period), session.conversation)
        for session in get_recorded_sessions(tables)
        if session.start and session.client is not None
        for period in (f"{session.start:%Y-%m-%d}", f"{session.start:%Y-%m}", "all")
    )
    return {group: (len(ids), len(set(ids))) for group, ids in ids_by_group.items()}
