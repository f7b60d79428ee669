"""Reference implementations of the jobs that read the daily downloads and request files."""

import re
from collections import Counter, namedtuple
from itertools import groupby, product

from tests.brute_force.basics import (
    UNREADABLE,
    as_date,
    as_time,
    get_nested,
    canonical,
    parse_partition_date,
    render_template,
    first_true,
    max_non_null,
    group_by_key,
    id_at,
    least,
    filter_dicts,
    parse_json,
    string,
)

File = namedtuple("File", "key landed_at organization day document entries")
ROOTS = {
    "conversation_files": "conversations_details",
    "unit_files": "management_unit_list",
}
SOURCES = {"conversations": "conversation_files", "units": "unit_files"}
FLOWS = ("conversations", "surveys", "transcripts", "recordings")
UNIT_FLOWS = ("forecasts", "planning_groups")
UNIT_KINDS = ("management_unit", "management_unit_schedule", "business_unit")


def load_files(tables, table):
    for key, landed_at, body in tables.rows(table):
        path_match = re.match(
            rf"{ROOTS[table]}/org_id=([^/]+)/year=\d{{4}}/month=\d\d/day=\d\d/", key
        )
        day = (
            parse_partition_date(key)
            if path_match and key.lower().endswith(".json")
            else None
        )
        document = parse_json(body)
        entries = (
            get_nested(document, "endpoint")
            if isinstance(get_nested(document, "endpoint"), list)
            else None
        )
        yield File(
            key, landed_at, day and f"org-{path_match[1]}", day, document, entries
        )


def day_files(tables, table="conversation_files"):
    return [file for file in load_files(tables, table) if file.day]


def iter_daily_entries(tables, table="conversation_files"):
    """Return (file, entry) pairs ordered by partition date, landing time and file key."""
    files = sorted(
        day_files(tables, table), key=lambda file: (file.day, file.landed_at, file.key)
    )
    return [(file, entry) for file in files for entry in filter_dicts(file.entries)]


def sessions(conversation):
    return [
        (participant, session)
        for participant in filter_dicts(conversation.get("participants"))
        for session in filter_dicts(participant.get("sessions"))
    ]


def extract_ids(entry, kind):
    """Return the entry's distinct ids of the given kind as (first id, second id or None) tuples."""
    conversation = id_at(entry, "conversationId")
    unit = id_at(entry, "id")
    business_unit = id_at(entry, "businessUnit", "id")
    recorded_sessions = [
        session for _, session in sessions(entry) if session.get("recording") is True
    ]
    candidates = {
        "conversation": [[conversation]],
        "survey": [
            [id_at(s, "surveyId")]
            for s in filter_dicts(entry.get("surveys"))
            if s.get("surveyStatus") == "Finished"
        ],
        "recording": [[conversation] for _ in recorded_sessions],
        "transcript_session": [
            [conversation, id_at(s, "sessionId")]
            for s in recorded_sessions
            if s.get("mediaType") == "voice"
        ],
        "management_unit": [[unit]],
        "management_unit_schedule": [[unit, business_unit]],
        "business_unit": [[business_unit]],
    }
    return {(*parts, None)[:2] for parts in candidates[kind] if all(parts)}


def daily(tables, kind):
    """Return the sorted, distinct ids of the given kind for each (day, organization) partition."""
    entries = iter_daily_entries(
        tables, "unit_files" if kind in UNIT_KINDS else "conversation_files"
    )
    ids_by_partition = group_by_key(
        ((file.day, file.organization), item)
        for file, entry in entries
        for item in extract_ids(entry, kind)
    )
    return {
        partition: sorted(set(items)) for partition, items in ids_by_partition.items()
    }


def _enumerate_daily_ids(tables, kind):
    for (day, organization), items in daily(tables, kind).items():
        for position, item in enumerate(items, 1):
            yield day, organization, *filter(None, item), position, tables.served(
                organization
            )


def surveys_daily_payloads(tables):
    return _enumerate_daily_ids(tables, "survey")


def transcripts_daily_payloads(tables):
    return _enumerate_daily_ids(tables, "transcript_session")


def adherence_daily_payloads(tables):
    return _enumerate_daily_ids(tables, "management_unit")


def schedules_daily_payloads(tables):
    return _enumerate_daily_ids(tables, "management_unit_schedule")


def recordings_daily_payloads(tables):
    return [
        (*row, served) for *row, _, served in _enumerate_daily_ids(tables, "recording")
    ]


def business_units_daily_payloads(tables):
    for (day, organization, unit, _, served), tag in product(
        _enumerate_daily_ids(tables, "business_unit"), UNIT_FLOWS
    ):
        yield day, tag, organization, unit, tables.base_path(tag), served


def _format_unserved_error(organization):
    return "no servers entry for " + organization.replace("-", "_")


def failed_organizations_report(tables):
    failed_rows = [
        (day, organization, kind, *item)
        for kind in set(map(tables.kind, tables.all_tags))
        for (day, organization), items in daily(tables, kind).items()
        for item in items
        if not tables.served(organization)
    ]
    counts = Counter(row[:2] for row in failed_rows)
    return [
        (*row, _format_unserved_error(row[1]), counts[row[:2]]) for row in failed_rows
    ]


def all_flows_daily_payloads(tables):
    failures_by_day = group_by_key(
        row[:2] for row in failed_organizations_report(tables)
    )
    for tag in tables.all_tags:
        for (day, organization), items in daily(tables, tables.kind(tag)).items():
            if tables.served(organization):
                counts = (
                    len(items),
                    len(set(failures_by_day[day])),
                    len(failures_by_day[day]),
                )
                yield day, tag, organization, f"{tag}/{organization}.json", tables.stage_names(
                    tag
                ), *counts


def conversations_one_day_payloads(tables):
    for (day, organization), items in daily(tables, "conversation").items():
        if str(day) == "2026-03-02":
            location = (
                f"conversations/{organization}.json"
                if tables.served(organization)
                else None
            )
            yield organization, [conversation_id for conversation_id, _ in items], len(
                items
            ), bool(location), location


def _build_stage_templates(tables, tag, server):
    for stage, _, endpoint in tables.stages(tag):
        optional_fields = {
            "payload": endpoint.get("body_templante", endpoint.get("body_template")),
            "params": endpoint.get("params_template"),
        }
        template = {
            name: endpoint.get(name)
            for name in ("url", "method", "type", "path", "result_data")
        }
        template.update(
            {
                name: value
                for name, value in optional_fields.items()
                if value is not None
            }
        )
        template.update(
            base_path=tables.base_path(tag), server_path=server["relative_path"]
        )
        yield stage, dict(
            template, base_url=tables.base_url(server), headers=tables.headers
        )


def payload_documents(tables):
    ids = {
        partition: [
            {"managementUnitId": unit, "businessUnitId": business_unit}
            for unit, business_unit in items
        ]
        for partition, items in sorted(
            daily(tables, "management_unit_schedule").items()
        )
    }
    for (day, organization), items in ids.items():
        if tables.served(organization):
            failures = [
                {
                    "organization_id": other_org,
                    "ids": ids[other_day, other_org],
                    "error": _format_unserved_error(other_org),
                }
                for other_day, other_org in ids
                if other_day == day and not tables.served(other_org)
            ]
            document = dict(
                _build_stage_templates(
                    tables, "schedules", tables.server(organization)
                ),
                failed_organizations=failures,
            )
            document.update(
                tag="schedules", date=str(day), organization_id=organization, ids=items
            )
            yield day, organization, f"schedules/{organization}.json", len(
                items
            ), canonical(document)


def failed_organizations_rerun(tables):
    ids = daily(tables, "conversation")
    written_days = {day for day, organization in ids if tables.served(organization)}
    for (day, organization), items in ids.items():
        outcome = first_true(
            first_pass=tables.served(organization),
            lost=day not in written_days,
            second_pass=organization == "org-4",
            waiting=True,
        )
        yield day, organization, len(items), outcome


def parse_folder_organization(key):
    return next(
        (
            f"org-{name[7:]}"
            for name in key.split("/")[:-1]
            if name.startswith("org_id=") and name[7:]
        ),
        None,
    )


def unit_file_payloads(tables):
    for file in load_files(tables, "unit_files"):
        organization = parse_folder_organization(file.key)
        units = sorted(
            {
                unit_id
                for entry in filter_dicts(file.entries)
                for unit_id, _ in extract_ids(entry, "business_unit")
            }
        )
        rejection_reason = first_true(
            no_organization=not organization, unusable=file.entries is None
        )
        status = rejection_reason or first_true(
            no_ids=not units, unserved=not tables.served(organization), written=True
        )
        yield file.key, organization, parse_partition_date(
            file.key
        ) or file.landed_at.date(), status, (None if rejection_reason else units)


def stream_unit_payloads(tables):
    landing_times = {key: landed_at for key, landed_at, _ in tables.rows("unit_files")}
    latest_payloads = {}
    for key, organization, day, status, units in sorted(
        unit_file_payloads(tables), key=lambda row: (landing_times[row[0]], row[0])
    ):
        if (
            status == "written"
            and re.match("management_unit_list/org_id=[^/]+/", key)
            and key.endswith(".json")
        ):
            latest_payloads[organization] = key, day, units
    return [
        (tag, organization, *latest_payloads[organization])
        for tag, organization in product(UNIT_FLOWS, latest_payloads)
    ]


def request_url_rendering(tables):
    for tag in FLOWS:
        ids = {
            (partition[1], *item)
            for partition, items in daily(tables, tables.kind(tag)).items()
            for item in items
        }
        for (organization, first_id, second_id), (stage, _, endpoint) in product(
            ids, tables.stages(tag)
        ):
            if tables.served(organization):
                path_params = {
                    "surveyId" if tag == "surveys" else "conversationId": first_id
                } | ({"communicationId": second_id} if second_id else {})
                url = tables.base_url(tables.server(organization)) + render_template(
                    endpoint["url"], **path_params
                )
                is_resolved = all(
                    name in path_params
                    for name in re.findall(r"\{(\w+)\}", endpoint["url"])
                )
                yield tag, organization, first_id, second_id, stage, endpoint[
                    "method"
                ], url, is_resolved


def _build_daily_summary(tables, table, kinds):
    ids = [daily(tables, kind) for kind in kinds]
    files = day_files(tables, table)
    for partition, usable_flags in group_by_key(
        ((file.day, file.organization), file.entries is not None) for file in files
    ).items():
        yield *partition, usable_flags.count(True), usable_flags.count(False), *(
            len(kind_ids.get(partition, [])) for kind_ids in ids
        )


def download_run_summary(tables):
    return _build_daily_summary(
        tables,
        "conversation_files",
        ("conversation", "survey", "recording", "transcript_session"),
    )


def unit_run_summary(tables):
    return _build_daily_summary(tables, "unit_files", UNIT_KINDS)


def landing_file_triage(tables):
    for source, table in SOURCES.items():
        for file in load_files(tables, table):
            status = first_true(
                not_json=not file.key.lower().endswith(".json"),
                outside_layout=not file.day,
                unreadable=file.document is UNREADABLE,
                no_endpoint_list=file.entries is None,
                usable=True,
            )
            counts = (
                (len(file.entries), len(filter_dicts(file.entries)))
                if status == "usable"
                else (None, None)
            )
            yield source, file.key, status, file.organization, file.day, *counts


def landing_gaps(tables):
    for source, table in SOURCES.items():
        partitions = group_by_key(
            ((file.organization, file.day), file) for file in day_files(tables, table)
        )
        days = sorted({day for _, day in partitions})
        for organization in {organization for organization, _ in partitions}:
            last_usable_day = None
            for day in days:
                files = partitions[organization, day]
                usable_count = sum(file.entries is not None for file in files)
                status = first_true(
                    missing=not files,
                    unusable=not usable_count,
                    partial=usable_count < len(files),
                    complete=True,
                )
                last_landed_at = max_non_null(file.landed_at for file in files)
                yield source, organization, day, usable_count, len(
                    files
                ) - usable_count, last_landed_at, status, last_usable_day
                last_usable_day = day if usable_count else last_usable_day


def download_sessions_flatten(tables):
    latest_sessions = {}
    for file, entry in iter_daily_entries(tables):
        for participant, session in sessions(entry):
            segments = filter_dicts(session.get("segments"))
            latest_sessions[
                file.organization,
                id_at(entry, "conversationId"),
                id_at(session, "sessionId"),
            ] = (
                file.day,
                string(participant.get("purpose")),
                string(session.get("mediaType")),
                session.get("recording") is True,
                as_time(entry.get("conversationStart")),
                len(segments),
                least(as_time(segment.get("segmentStart")) for segment in segments),
                max_non_null(
                    as_time(segment.get("segmentEnd")) for segment in segments
                ),
            )
    return [key + details for key, details in latest_sessions.items() if all(key)]


def new_survey_ids(tables):
    history_by_survey = group_by_key(
        (
            (file.organization, id_at(survey, "surveyId")),
            (file.day, survey.get("surveyStatus")),
        )
        for file, entry in iter_daily_entries(tables)
        for survey in filter_dicts(entry.get("surveys"))
    )
    for key, history in history_by_survey.items():
        finished_days = {day for day, status in history if status == "Finished"}
        if finished_days and all(key):
            yield *key, min(finished_days), history[0][0], len(finished_days) - 1


def unit_membership_history(tables):
    history_by_unit = group_by_key(
        (
            (file.organization, id_at(entry, "id")),
            (file.day, id_at(entry, "businessUnit", "id")),
        )
        for file, entry in iter_daily_entries(tables, "unit_files")
        if id_at(entry, "id")
    )
    for unit, history in history_by_unit.items():
        by_day = dict(history)
        periods = [
            (business_unit, list(days))
            for business_unit, days in groupby(by_day, by_day.get)
        ]
        for (business_unit, days), valid_to in zip(
            periods, [days[0] for _, days in periods[1:]] + [None], strict=True
        ):
            yield *unit, days[0], business_unit, days[-1], valid_to, len(days)


def parse_request_file(body):
    """Parse a request file into a set of (organization, day, conversation) keys, or return None if it is invalid."""
    document = parse_json(body)
    entries = [
        (
            id_at(entry, "organization_id"),
            as_date(get_nested(entry, "date")),
            get_nested(entry, "ids"),
        )
        for entry in (document if isinstance(document, list) else [document])
    ]
    if not all(
        organization and day and isinstance(ids, list)
        for organization, day, ids in entries
    ):
        return None
    return {
        (organization, day, raw_id)
        for organization, day, ids in entries
        for raw_id in ids
        if id_at(raw_id)
    }


def _load_requests(tables):
    files = [
        (key, parse_request_file(body))
        for key, _, body in tables.rows("request_files")
        if key.startswith("requests/")
    ]
    return [
        (key, lookup_key)
        for key, lookup_keys in files
        for lookup_key in lookup_keys or ()
    ]


def index_downloaded_conversations(tables):
    keyed_entries = (
        ((file.organization, file.day, id_at(entry, "conversationId")), entry)
        for file, entry in iter_daily_entries(tables)
    )
    return dict(
        group_by_key(
            (lookup_key, entry)
            for lookup_key, entry in keyed_entries
            if all(lookup_key)
        )
    )


def requested_conversations_payloads(tables):
    conversations = index_downloaded_conversations(tables)
    return {
        (file_key, tag, lookup_key[0], *item, tables.served(lookup_key[0]))
        for file_key, lookup_key in _load_requests(tables)
        for entry, tag in product(conversations.get(lookup_key, []), FLOWS)
        for item in extract_ids(entry, tables.kind(tag))
    }


def requested_conversations_missing(tables):
    conversations = index_downloaded_conversations(tables)
    keys_by_lowercase_id = group_by_key(
        (lookup_key[2].lower(), lookup_key) for lookup_key in conversations
    )
    for file_key, lookup_key in _load_requests(tables):
        if lookup_key not in conversations:
            candidates = [
                (
                    (
                        2
                        if candidate_id != lookup_key[2]
                        else 1 if organization != lookup_key[0] else 0
                    ),
                    day,
                    organization,
                )
                for organization, day, candidate_id in keys_by_lowercase_id[
                    lookup_key[2].lower()
                ]
            ]
            rank, *partition = min(candidates, default=(3, None, None))
            yield file_key, *lookup_key, (
                "other_day",
                "other_organization",
                "other_case",
                "absent",
            )[rank], *partition
