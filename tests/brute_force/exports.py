"""Reference implementations of the CSV export jobs."""

import csv
import io
from collections import namedtuple

from tests.brute_force.basics import first_true, group_by_key
from tests.brute_force.curated import first_queues, use_case

Line = namedtuple(
    "Line",
    "no conversation communication organization client queue use_case bucket prefix",
)
_EXPORT_COLUMNS = (
    "communicationId",
    "Organizacion",
    "cliente_prefijo",
    "cola_nombre",
    "caso_uso_nombre",
    "bucket_nombre",
    "prefix_nombre",
)


def parse_export_lines(body):
    header, *rows = list(
        csv.reader(io.StringIO((body or "").removeprefix("\ufeff"), newline=""))
    ) or [[]]
    columns = (
        "conversationId" if "conversationId" in header else "conversacion_id",
        *_EXPORT_COLUMNS,
    )
    padded_rows = (
        dict(zip(header, row + [""] * len(header), strict=False)) for row in rows if row
    )
    return [
        Line(line_number, *map(values.get, columns))
        for line_number, values in enumerate(padded_rows, 1)
    ]


def exports(tables, prefix=""):
    files = tables.rows("csv_exports")
    return {
        key: parse_export_lines(body)
        for key, _, body in files
        if key.lower().endswith(".csv") and key.startswith(prefix)
    }


def required_values(line, paired):
    return (line.organization, line.conversation, line.communication)[
        : 3 if paired else 2
    ]


def filter_complete_lines(lines, paired=False):
    trimmed = (
        Line(line.no, *(value and value.strip() for value in line[1:]))
        for line in lines
    )
    return [line for line in trimmed if all(required_values(line, paired))]


def pair_with_first_occurrence(lines, paired=False):
    """Yield (line, first line with the same ID) for each complete line of an export with a use case column."""
    first_by_id = {}
    for line in filter_complete_lines(lines, paired):
        if line.use_case is not None:
            line = line._replace(
                use_case=use_case(line.use_case),
                bucket=line.bucket or "",
                prefix=line.prefix or "",
            )
            yield line, first_by_id.setdefault(required_values(line, paired), line)


def find_destination_conflicts(lines, paired=False):
    retained_lines = [
        line
        for line, first in pair_with_first_occurrence(lines, paired)
        if line.use_case == first.use_case
    ]
    for group_key, group_lines in group_by_key(
        ((line.organization, line.use_case), line) for line in retained_lines
    ).items():
        destinations = group_by_key(
            ((line.bucket, line.prefix), line.no) for line in group_lines
        )
        if len(destinations) > 1:
            yield from (
                (*group_key, *destination, len(line_numbers), line_numbers[0])
                for destination, line_numbers in destinations.items()
            )


def csv_export_rows(tables):
    return [(key, *line) for key, lines in exports(tables).items() for line in lines]


def csv_run_summary(tables):
    for key, lines in exports(tables).items():
        paired = key.startswith("exports/transcripts/")
        status = first_true(
            empty=not lines,
            missing_column=lines and None in required_values(lines[0], paired),
            ok=True,
        )
        ids = [
            required_values(line, paired)
            for line in filter_complete_lines(lines, paired)
        ]
        counts = (
            len(lines) - len(ids),
            len(set(ids)),
            len({id_parts[0] for id_parts in ids}),
        )
        yield key, status, len(lines), *(counts if status == "ok" else [None] * 3)


def csv_transcripts_payloads(tables):
    for key, lines in exports(tables, "exports/transcripts/").items():
        pairs_by_org = group_by_key(
            (line.organization, (line.communication, line.conversation))
            for line in filter_complete_lines(lines, True)
        )
        for organization in pairs_by_org:
            for position, (communication_id, conversation_id) in enumerate(
                sorted(set(pairs_by_org[organization])), 1
            ):
                yield key, organization, conversation_id, communication_id, position, tables.served(
                    organization
                )


def csv_recordings_payloads(tables):
    for key, lines in exports(tables, "exports/recordings/").items():
        ids_by_org = group_by_key(
            (line.organization, line.conversation)
            for line in filter_complete_lines(lines)
            if line.use_case is None
        )
        for organization, conversation_ids in ids_by_org.items():
            location = (
                f"recordings/{organization}.json"
                if tables.served(organization)
                else None
            )
            yield key, organization, sorted(set(conversation_ids)), len(
                set(conversation_ids)
            ), bool(location), location


def csv_use_case_payloads(tables):
    for key, lines in exports(tables).items():
        for line in (
            ()
            if any(find_destination_conflicts(lines))
            else {first for _, first in pair_with_first_occurrence(lines)}
        ):
            location = (
                f"recordings/{line.use_case.replace('/', '-')}/{line.organization}.json"
            )
            yield key, line.organization, line.conversation, *line[-3:], (
                location if tables.served(line.organization) else None
            )


def use_case_conflicts(tables):
    return [
        (key, *conflict)
        for key, lines in exports(tables).items()
        for conflict in find_destination_conflicts(lines)
    ]


def use_case_displaced_rows(tables):
    for key, lines in exports(tables).items():
        for line, first in pair_with_first_occurrence(lines):
            if line.use_case != first.use_case:
                yield key, line.no, line.organization, line.conversation, line.use_case, first.use_case, first.no


def export_use_case_audit(tables):
    queues = first_queues(tables)
    for key, lines in exports(tables).items():
        for line in {first for _, first in pair_with_first_occurrence(lines)}:
            queue = queues.get(line.conversation.lower())
            queue_use_case = queue and use_case(queue.use_case)
            status = first_true(
                no_queue=not queue, same=queue_use_case == line.use_case, different=True
            )
            yield key, line.organization, line.conversation, line.use_case, queue_use_case, status
