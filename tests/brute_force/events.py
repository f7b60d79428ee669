"""Reference implementations of the jobs that read event files and batched deliveries."""

import json
import re
from collections import Counter, namedtuple
from datetime import UTC, datetime, timedelta

from tests.brute_force.basics import (
    UNREADABLE,
    get_nested,
    as_list,
    first_true,
    group_by_key,
    truncate_to_hour,
    id_at,
    least,
    filter_dicts,
    parse_json,
    refuse,
    string,
)
from tests.brute_force.downloads import iter_daily_entries, extract_ids, sessions
from tests.brute_force.runs import EVENT_FLOW, inline_items

Notice = namedtuple("Notice", "organization landed_at pair problem time")
Entry = namedtuple("Entry", "key landed_at organization stated pairs")
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MILLISECOND = timedelta(milliseconds=1)


def load_notifications(tables):
    notifications = {}
    for key, landed_at, text in tables.rows("event_files"):
        body = get_nested(parse_json(text), "detail", "eventBody")
        pair = id_at(body, "conversationId"), id_at(body, "communicationId") or id_at(
            body, "sessionId"
        )
        error = first_true(
            unreadable=parse_json(text) is UNREADABLE,
            no_conversation=not pair[0],
            no_communication=not pair[1],
        )
        path_match = re.fullmatch(r"events/org_id=([^/]+)/[^/]+\.json", key)
        millis = get_nested(body, "eventTime")
        event_time = (
            EPOCH + millis * MILLISECOND
            if type(millis) is int and 0 <= millis <= 4102444800000
            else None
        )
        notifications[key] = Notice(
            path_match and f"org-{path_match[1]}", landed_at, pair, error, event_time
        )
    return notifications


def _get_notifications_with_organization(tables):
    return [
        notification
        for notification in load_notifications(tables).values()
        if notification.organization
    ]


def build_event_key(organization, event_id):
    return f"events/org_id={organization.split('-')[-1]}/{event_id}.json"


def _iter_requested_events(tables):
    notifications = load_notifications(tables)
    for run, tag, organization, event_id, second_id in inline_items(tables):
        if tag == EVENT_FLOW and second_id is None:
            yield run, organization, event_id, notifications.get(
                build_event_key(organization, event_id),
                Notice(*[None] * 3, "no_file", None),
            )


def event_lookup_payloads(tables):
    for run, organization, event_id, notification in _iter_requested_events(tables):
        if not notification.problem:
            yield run.id, organization, event_id, *notification.pair, tables.served(
                organization
            )


def skipped_events(tables):
    return [
        (run.id, *event, build_event_key(*event), notification.problem)
        for run, *event, notification in _iter_requested_events(tables)
        if notification.problem
    ]


def event_lookup_summary(tables):
    for group, notifications in group_by_key(
        ((run.id, organization), n)
        for run, organization, _, n in _iter_requested_events(tables)
    ).items():
        pairs = [n.pair for n in notifications if not n.problem]
        yield *group, len(notifications), len(pairs), sum(
            n.problem == "no_file" for n in notifications
        ), len(set(pairs))


def stream_event_lookup(tables):
    for (*event, notification), request_times in group_by_key(
        (tuple(rest), run.received_at) for run, *rest in _iter_requested_events(tables)
    ).items():
        if not notification.problem:
            yield *event, *notification.pair, min(request_times), max(
                min(request_times), notification.landed_at
            ), notification.landed_at > min(request_times)


def stream_event_pairs(tables):
    return {
        (n.organization, *n.pair)
        for n in _get_notifications_with_organization(tables)
        if not n.problem
    }


def stream_event_hourly_counts(tables):
    for group, notifications in group_by_key(
        ((n.organization, truncate_to_hour(n.time or n.landed_at)), n)
        for n in _get_notifications_with_organization(tables)
    ).items():
        late_events = [
            n
            for n in notifications
            if n.time and n.landed_at - n.time > timedelta(minutes=60)
        ]
        yield *group, len(notifications), sum(
            bool(n.problem) for n in notifications
        ), len(late_events)


def get_sorted_delays(tables):
    delays_by_group = group_by_key(
        (group, (notification.landed_at - notification.time) // MILLISECOND)
        for notification in _get_notifications_with_organization(tables)
        if notification.time
        for group in (notification.organization, "all")
    )
    return {group: sorted(delays) for group, delays in delays_by_group.items()}


def parse_delivery_records(body):
    """Parse a delivery file into a list of records, or return None if it is malformed."""
    if body is None:
        return None
    values = []
    remaining = body.removeprefix("\ufeff")
    while remaining := remaining.lstrip():
        try:
            value, length = json.JSONDecoder(parse_constant=refuse).raw_decode(
                remaining
            )
        except ValueError:
            return None
        values = [*values, value]
        remaining = remaining[length:]
    return values[0] if len(values) == 1 and isinstance(values[0], list) else values


def get_delivery_status(body):
    records = parse_delivery_records(body)
    return first_true(
        malformed=records is None, bad_record=filter_dicts(records) != records, ok=True
    )


def iter_delivered_entries(tables):
    for key, landed_at, body in tables.rows("event_batches"):
        for record in (
            parse_delivery_records(body) if get_delivery_status(body) == "ok" else ()
        ):
            for entry in filter_dicts(record.get("organizations")):
                raw_org_id = string(entry.get("organization_id"))
                organization = tables.api("aliases").get(
                    raw_org_id,
                    raw_org_id if (raw_org_id or "").startswith("org-") else None,
                )
                pairs = {
                    (id_at(item, "conversationId"), id_at(item, "communicationId"))
                    for item in filter_dicts(entry.get("ids"))
                }
                yield Entry(
                    key,
                    landed_at,
                    organization,
                    str(raw_org_id),
                    set(filter(all, pairs)),
                )


def batch_pairs(tables):
    return {
        (e.key, e.landed_at, e.organization, *pair)
        for e in iter_delivered_entries(tables)
        if e.organization
        for pair in e.pairs
    }


def event_batch_records(tables):
    for key, _, body in tables.rows("event_batches"):
        for record_number, record in enumerate(parse_delivery_records(body) or (), 1):
            entries = as_list(get_nested(record, "organizations"))
            id_count = sum(len(as_list(get_nested(entry, "ids"))) for entry in entries)
            yield key, record_number, isinstance(record, dict), string(
                get_nested(record, "tag")
            ), len(entries), id_count


def event_batch_payloads(tables):
    payloads = group_by_key(
        ((key, organization), (communication_id, conversation_id))
        for key, _, organization, conversation_id, communication_id in batch_pairs(
            tables
        )
    )
    for (key, organization), pairs in payloads.items():
        for position, (communication_id, conversation_id) in enumerate(
            sorted(pairs), 1
        ):
            yield key, organization, conversation_id, communication_id, position, tables.served(
                organization
            )


def event_batch_summary(tables):
    orgs_by_file = group_by_key((pair[0], pair[2]) for pair in batch_pairs(tables))
    unknown_orgs = group_by_key(
        (entry.key, entry.stated)
        for entry in iter_delivered_entries(tables)
        if not entry.organization
    )
    for key, _, body in tables.rows("event_batches"):
        if (status := get_delivery_status(body)) == "ok":
            yield key, status, len(parse_delivery_records(body)), len(
                orgs_by_file[key]
            ), len(set(orgs_by_file[key])), sorted(set(unknown_orgs[key]))
        else:
            yield key, status, None, None, None, None


def unknown_organizations(tables):
    for raw_org_id, entries in group_by_key(
        (entry.stated, entry)
        for entry in iter_delivered_entries(tables)
        if not entry.organization
    ).items():
        landing_times = [entry.landed_at for entry in entries]
        dropped_pairs = {pair for entry in entries for pair in entry.pairs}
        yield raw_org_id, len(entries), len({entry.key for entry in entries}), len(
            dropped_pairs
        ), min(landing_times), max(landing_times)


def stream_batch_pairs(tables):
    deliveries = group_by_key((pair[2:], pair[1]) for pair in batch_pairs(tables))
    return [
        (*pair, len(landing_times), min(landing_times), max(landing_times))
        for pair, landing_times in deliveries.items()
    ]


def event_channel_reconciliation(tables):
    file_times = group_by_key(
        ((n.organization, *n.pair), n.landed_at)
        for n in _get_notifications_with_organization(tables)
        if not n.problem
    )
    batch_times = group_by_key((pair[2:], pair[1]) for pair in batch_pairs(tables))
    for organization, pairs in group_by_key(
        (pair[0], pair) for pair in file_times.keys() | batch_times.keys()
    ).items():
        matched = [pair for pair in pairs if file_times[pair] and batch_times[pair]]
        file_pair_count = sum(bool(file_times[pair]) for pair in pairs)
        batch_first_count = sum(
            min(batch_times[pair]) < min(file_times[pair]) for pair in matched
        )
        yield organization, len(matched), file_pair_count - len(matched), len(
            pairs
        ) - file_pair_count, batch_first_count, (
            len(matched) / file_pair_count if file_pair_count else None
        )


def realtime_download_reconciliation(tables):
    event_counts = Counter(
        (n.organization, *map(str.lower, n.pair))
        for n in _get_notifications_with_organization(tables)
        if not n.problem
    )
    downloads = group_by_key(
        (
            (file.organization, *map(str.lower, pair)),
            (file.day, pair in extract_ids(entry, "transcript_session")),
        )
        for file, entry in iter_daily_entries(tables)
        for _, session in sessions(entry)
        if all(pair := (id_at(entry, "conversationId"), id_at(session, "sessionId")))
    )
    for pair in event_counts.keys() | downloads.keys():
        eligible = any(flag for _, flag in downloads[pair])
        if eligible or event_counts[pair]:
            status = first_true(
                download_only=not event_counts[pair],
                both=eligible,
                event_not_eligible=downloads[pair],
                event_only=True,
            )
            yield *pair, status, event_counts[pair], least(
                day for day, _ in downloads[pair]
            )
