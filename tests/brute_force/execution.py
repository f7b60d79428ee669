"""Reference implementation that executes each run event independently."""

import re
from collections import Counter, namedtuple
from functools import cache, partial

from tests.brute_force import curated, downloads, events, exports, runs, transcripts
from tests.brute_force.basics import (
    as_date,
    get_nested,
    group_by_key,
    filter_dicts,
    parse_json,
    string,
)
from tests.brute_force.configuration import load_contracts

_FILTERS = {
    "cliente_prefijo": r"[\w-]+",
    "operacion_prefijo": r"[\w-]+",
    "organization_id": r"org-\d+",
}
# Each item in ``ids`` is (organization, first id, second id), optionally followed by the use case and destination.
Found = namedtuple(
    "Found",
    "ids files_read files_skipped contracts_failed records rows_skipped rows_displaced",
    defaults=[None] * 6,
)


def _id_list_result(items):
    return "bad_content" if items is None else Found(items)


class SourceReaders:
    """Readers that take a run and an id kind and return either a ``Found`` result or a failure reason."""

    def __init__(self, tables):
        self.daily = cache(partial(downloads.daily, tables))
        self.request_files = {
            key: body for key, _, body in tables.rows("request_files")
        }
        self.batch_files = {key: body for key, _, body in tables.rows("event_batches")}
        self.batch_pairs = group_by_key(
            (pair[0], pair[2:]) for pair in events.batch_pairs(tables)
        )
        self.unit_files = {
            file.key: file for file in downloads.load_files(tables, "unit_files")
        }
        self.conversation_files = group_by_key(
            (file.day, file) for file in downloads.day_files(tables)
        )
        self.exports = exports.exports(tables)
        self.conversations = downloads.index_downloaded_conversations(tables)
        self.contract_count = len(load_contracts(tables))
        self.contracts = list(transcripts.contract_records(tables))
        self.sessions = curated.group_sessions_by_day(tables)
        self.queues = curated.first_queues(tables)
        self.notices = events.load_notifications(tables)
        self.files = {
            **dict.fromkeys(("id_list", "lookup"), self.request_files),
            **{
                "unit_file": self.unit_files,
                "csv": self.exports,
                "batch": self.batch_files,
            },
        }

    def inline(self, run, kind):
        return _id_list_result(
            runs.parse_organization_items(run.event["organizations"])
        )

    def id_list(self, run, kind):
        return _id_list_result(runs.parse_file_items(self.request_files[run.file]))

    def contracts_process(self, run, kind):
        landed = [
            (c, [r for r in records if r.landed_at <= run.received_at])
            for _, c, records in self.contracts
        ]
        successful = [
            (c, records)
            for c, records in landed
            if all(r.status != "unsound" for r in records)
        ]
        files = [(c["organization"], r) for c, records in successful for r in records]
        ids = {
            (organization, r.values["conversacion_id"], None)
            for organization, r in files
            if r.values["conversacion_id"]
        }
        status_counts = Counter(r.status for _, r in files)
        return Found(
            ids,
            status_counts["loaded"],
            status_counts["unreadable"],
            self.contract_count - len(successful),
        )

    def _of_day(self, run, kind, files):
        ids = [
            (partition[1], *item)
            for partition, items in self.daily(kind).items()
            if partition[0] == run.date
            for item in items
        ]
        unusable = Counter(
            file.entries is None for file in files if file.day == run.date
        )
        return Found(ids, unusable[False], unusable[True])

    def unit_day(self, run, kind):
        return self._of_day(run, kind, self.unit_files.values())

    def download(self, run, kind):
        source_kind = (
            kind
            if kind in ("survey", "recording", "transcript_session")
            else "conversation"
        )
        return self._of_day(run, source_kind, self.conversation_files[run.date])

    def unit_file(self, run, kind):
        file = self.unit_files[run.file]
        organization = downloads.parse_folder_organization(run.file)
        if not organization or file.entries is None:
            return "bad_content" if organization else "no_organization"
        return Found(
            {
                (organization, *item)
                for entry in filter_dicts(file.entries)
                for item in downloads.extract_ids(entry, kind)
            }
        )

    def csv(self, run, kind):
        lines = self.exports[run.file]
        paired = kind == "transcript_session"
        if any(None in exports.required_values(line, paired) for line in lines):
            return "missing_column"
        if any(exports.find_destination_conflicts(lines, paired)):
            return "conflict"
        complete_lines = exports.filter_complete_lines(lines, paired)
        line_pairs = list(exports.pair_with_first_occurrence(lines, paired))
        ids = {
            (*exports.required_values(first, paired), None)[:3] + first[-3:]
            for _, first in line_pairs
        }
        ids = ids or {
            (*exports.required_values(line, paired), None)[:3]
            for line in complete_lines
        }
        displaced_count = sum(
            line.use_case != first.use_case for line, first in line_pairs
        )
        return Found(
            ids,
            records=len(lines),
            rows_skipped=len(lines) - len(complete_lines),
            rows_displaced=displaced_count,
        )

    def batch(self, run, kind):
        if events.get_delivery_status(self.batch_files[run.file]) != "ok":
            return "bad_content"
        return Found(
            self.batch_pairs[run.file],
            records=len(events.parse_delivery_records(self.batch_files[run.file])),
        )

    def lookup(self, run, kind):
        lookup_keys = downloads.parse_request_file(self.request_files[run.file])
        document = parse_json(self.request_files[run.file])
        if lookup_keys is None:
            return "bad_content"
        ids = {
            (lookup_key[0], *item)
            for lookup_key in lookup_keys
            for entry in self.conversations.get(lookup_key, [])
            for item in downloads.extract_ids(entry, kind)
        }
        entries = document if isinstance(document, list) else [document]
        unusable = Counter(
            file.entries is None
            for entry in entries
            for file in self.conversation_files[as_date(entry["date"])]
            if file.organization == entry["organization_id"]
        )
        return Found(ids, unusable[False], unusable[True], records=len(entries))

    def curated(self, run, kind):
        filters = {
            name: get_nested(run.event, name)
            for name in _FILTERS
            if get_nested(run.event, name) is not None
        }
        if not all(
            re.fullmatch(_FILTERS[name], string(value) or "", re.ASCII)
            for name, value in filters.items()
        ):
            return "bad_filter"
        records = {
            (session.conversation, session.client): queue
            for session in self.sessions[run.date]
            if (queue := self.queues.get(session.conversation))
            and filters.items()
            <= set(
                zip(
                    _FILTERS,
                    (session.client, session.operation, queue.organization),
                    strict=True,
                )
            )
        }
        assignments = curated.assign_use_cases(
            {conversation for conversation, _ in records}, self.queues
        )
        if assignments is None:
            return "conflict"
        assigned_use_cases = {row[:2]: row[2] for row in assignments}
        rows = [
            (((queue.organization or "").strip(), key[0].strip()), queue)
            for key, queue in records.items()
        ]
        skipped_count = sum(not all(key) for key, _ in rows)
        displaced_count = sum(
            assigned_use_cases[key] != curated.use_case(queue.use_case)
            for key, queue in rows
            if all(key)
        )
        return Found(
            [(*row[:2], None, *row[2:]) for row in assignments],
            None,
            None,
            None,
            len(rows),
            skipped_count,
            displaced_count,
        )

    def rejected(self, run, kind):
        return "rejected_kind"

    def read(self, run, kind):
        reader = runs.select_reader(run, kind)
        if reader in self.files and run.file not in self.files[reader]:
            return "no_file"
        result = getattr(
            self, "contracts_process" if reader == "contracts" else reader
        )(run, kind)
        if isinstance(result, str) or kind != "transcript_event" or reader == "batch":
            return result
        notifications = [
            (item[0], self.notices.get(events.build_event_key(*item[:2])))
            for item in result.ids
            if item[2] is None
        ]
        pairs = [
            (organization, *n.pair)
            for organization, n in notifications
            if n and not n.problem
        ]
        return result._replace(
            ids=pairs,
            files_read=len(pairs),
            files_skipped=len(notifications) - len(pairs),
        )


@cache
def _read_run_sources(tables, *further_tables):
    readers = SourceReaders(tables)
    accepted_runs = (
        run
        for run in runs.parse_runs(tables, *further_tables)
        if run.status == "accepted"
    )
    return [
        (
            run,
            {kind: readers.read(run, kind) for kind in set(map(tables.kind, run.tags))},
        )
        for run in accepted_runs
    ]


def _successful_runs(tables, *further_tables):
    outcomes = _read_run_sources(tables, *further_tables)
    return [
        (run, results)
        for run, results in outcomes
        if all(isinstance(result, Found) for result in results.values())
    ]


def run_source_failures(tables):
    for run, results in _read_run_sources(tables, "backfill_events"):
        reasons = {
            kind: result for kind, result in results.items() if isinstance(result, str)
        }
        yield from (
            (run.id, kind, runs.select_reader(run, kind), reason)
            for kind, reason in reasons.items()
        )


def run_execution_summary(tables):
    for run, results in _successful_runs(tables, "backfill_events"):
        for kind, (ids, *counts) in results.items():
            unserved_count = sum(not tables.served(item[0]) for item in ids)
            yield run.id, kind, runs.select_reader(run, kind), len(
                ids
            ), unserved_count, *counts


def run_event_execution(tables):
    get_stage_names = cache(tables.stage_names)
    for run, results in _successful_runs(tables):
        failed_counts = Counter(
            item[0]
            for result in results.values()
            for item in result.ids
            if not tables.served(item[0])
        )
        failures = [
            (name, count, f"no servers entry for {name.replace('-', '_')}")
            for name, count in failed_counts.items()
        ]
        failed_kinds = sorted(
            kind
            for kind, result in results.items()
            if any(item[0] in failed_counts for item in result.ids)
        )
        for tag in run.tags:
            failure_summary = (
                len(failed_counts),
                failed_counts.total(),
                sorted(failures),
                failed_kinds if set(failed_kinds) - {tables.kind(tag)} else None,
            )
            ids = results[tables.kind(tag)].ids
            payloads = group_by_key(
                ((item[0], *item[3:], None, None, None)[:4], item) for item in ids
            )
            for (organization, use_case, *destination), items in payloads.items():
                if tables.served(organization):
                    folder = f"{tag}/{use_case.replace('/', '-')}" if use_case else tag
                    payload = (
                        f"{folder}/{organization}.json",
                        get_stage_names(tag),
                        len(items),
                    )
                    yield run.id, run.run_date, tag, organization, use_case, *destination, *payload, *failure_summary
