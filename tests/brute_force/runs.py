"""Reference implementations of the run event jobs."""

from collections import namedtuple

from tests.brute_force.basics import (
    as_date,
    get_nested,
    parse_partition_date,
    first_true,
    group_by_key,
    id_at,
    parse_json,
)
from tests.brute_force.downloads import UNIT_KINDS

Run = namedtuple("Run", "id received_at event status tags source date file run_date")
EVENT_FLOW = "transcript_events"


def _parse_tags(tables, event):
    tag_source = (
        event
        if (get_nested(event, "tag"), get_nested(event, "tags")) != (None, None)
        else get_nested(event, "detail")
    )
    match get_nested(tag_source, "tag"), get_nested(tag_source, "tags"):
        case str(tag), None if tag:
            return [tag]
        case None, "all":
            return tables.all_tags
        case None, list(tags) if tags and all(map(id_at, tags)):
            return sorted(set(tags), key=tags.index)
    return None


def parse_runs(tables, *extra_tables):
    events_by_id = {
        row[0]: row
        for table in (*extra_tables, "run_events")
        for row in tables.rows(table)
    }
    for run_id, received_at, body in sorted(
        events_by_id.values(), key=lambda row: (row[1], row[0])
    ):
        event = parse_json(body)
        tags = _parse_tags(tables, event)
        source = get_nested(event, "ids_source")
        event_date = as_date(get_nested(event, "date"))
        file_key = id_at(event, "ids_location", "key") or id_at(
            event, "detail", "object", "key"
        )
        has_inline_ids = get_nested(event, "organizations") is not None
        status = first_true(
            unreadable=not isinstance(event, dict),
            bad_tags=tags is None,
            bad_flow=not set(tags or ()) <= tables.runnable,
            unknown_source=source
            not in (
                None,
                "contracts",
                "conversations_details",
                "management_unit_list",
                "requests",
            ),
            bad_date=not event_date
            and (
                source == "conversations_details"
                or source not in (None, "contracts")
                and not file_key
            ),
            no_ids=source is None and not has_inline_ids and not file_key,
            accepted=True,
        )
        run_date = event_date or parse_partition_date(file_key) or received_at.date()
        yield Run(
            run_id,
            received_at,
            event,
            status,
            tags,
            source or ("inline" if has_inline_ids else "file"),
            event_date,
            file_key,
            run_date,
        )


def accepted_runs(tables, source):
    return [
        run
        for run in parse_runs(tables)
        if (run.status, run.source) == ("accepted", source)
    ]


def run_event_routing(tables):
    for run in parse_runs(tables):
        yield run.id, run.status, *(
            (",".join(run.tags), run.source, run.run_date)
            if run.status == "accepted"
            else [None] * 3
        )


def select_reader(run, kind):
    source = get_nested(run.event, "ids_source")
    from_units = source == "management_unit_list" and kind in UNIT_KINDS
    from_requests = source == "requests"
    is_csv = run.file and run.file.lower().endswith(".csv")
    return first_true(
        inline=source is None and get_nested(run.event, "organizations") is not None,
        id_list=source is None and run.file,
        contracts=source == "contracts",
        download=source == "conversations_details" and run.date,
        unit_file=from_units and run.file,
        unit_day=from_units and run.date,
        csv=from_requests
        and is_csv
        and kind in ("conversation", "recording", "transcript_session"),
        batch=from_requests and run.file and not is_csv and kind == "transcript_event",
        lookup=from_requests
        and run.file
        and not is_csv
        and kind in ("conversation", "survey", "recording", "transcript_session"),
        curated=from_requests and run.date and not run.file and kind == "recording",
        rejected=True,
    )


def run_source_selection(tables):
    for run in parse_runs(tables):
        if run.status not in ("unreadable", "bad_tags", "bad_flow"):
            readers = {
                kind: select_reader(run, kind) for kind in map(tables.kind, run.tags)
            }
            yield from (
                (run.id, kind, reader, "rejected" in readers.values())
                for kind, reader in readers.items()
            )


def _parse_item(element):
    id_fields = ("conversationId", "communicationId"), (
        "managementUnitId",
        "businessUnitId",
    )
    id_pairs = [
        (id_at(element, first_field), id_at(element, second_field))
        for first_field, second_field in id_fields
    ]
    return (element, None) if id_at(element) else next(filter(all, id_pairs), None)


def parse_organization_items(entries):
    """Return the distinct (organization, first ID, second ID) tuples in an organization list, or None if invalid."""
    if not isinstance(entries, list) or not all(
        id_at(entry, "organization_id") and isinstance(get_nested(entry, "ids"), list)
        for entry in entries
    ):
        return None
    return {
        (entry["organization_id"], *item)
        for entry in entries
        for item in map(_parse_item, entry["ids"])
        if item
    }


def parse_file_items(body):
    document = parse_json(body)
    return parse_organization_items(
        document
        if isinstance(document, list)
        else get_nested(document, "organizations")
    )


def inline_items(tables):
    """Yield (run, tag, organization, first ID, second ID) in the order the runs were received."""
    for run in accepted_runs(tables, "inline"):
        yield from (
            (run, tag, *item)
            for item in parse_organization_items(run.event["organizations"]) or ()
            for tag in run.tags
        )


def inline_ids_payloads(tables):
    for run, tag, *item in inline_items(tables):
        if tag != EVENT_FLOW:
            yield run.id, tag, *item, as_date(
                get_nested(run.event, "date")
            ) or run.received_at.date(), tables.served(item[0])


def id_list_payloads(tables):
    bodies_by_key = {key: body for key, _, body in tables.rows("request_files")}
    for run in accepted_runs(tables, "file"):
        for organization, items in group_by_key(
            (item[0], item)
            for item in parse_file_items(bodies_by_key.get(run.file)) or ()
        ).items():
            for tag in set(run.tags) - {EVENT_FLOW}:
                yield run.id, tag, organization, run.file, len(items), tables.served(
                    organization
                )


def payload_store_upsert(tables):
    writes = group_by_key(
        ((tag, organization), (run.id, run.received_at))
        for run, tag, organization, *_ in inline_items(tables)
        if tag != EVENT_FLOW and tables.served(organization)
    )
    for (tag, organization), runs in writes.items():
        yield tag, organization, f"{tag}/{organization}.json", *runs[-1], runs.count(
            runs[-1]
        ), len(set(runs))
