"""In-memory tables and helpers shared by the reference implementations."""

import json
import re
from collections import defaultdict
from datetime import UTC, date, datetime
from functools import cache, cached_property

import pyarrow.parquet as pq

UNREADABLE = object()


def refuse(name):
    raise ValueError(name)


def parse_json(body):
    try:
        return json.loads((body or "").removeprefix("\ufeff"), parse_constant=refuse)
    except ValueError:
        return UNREADABLE


def get_nested(value, *path):
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    return value


def string(value):
    return value if isinstance(value, str) else None


def id_at(value, *path):
    return string(get_nested(value, *path)) or None


def as_list(value):
    return value if isinstance(value, list) else []


def filter_dicts(value):
    return [element for element in as_list(value) if isinstance(element, dict)]


def parse_date_match(match):
    try:
        return date(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def as_date(value):
    return parse_date_match(
        re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)", string(value) or "", re.ASCII)
    )


def parse_partition_date(key):
    return parse_date_match(
        re.search(r"/year=(\d{4})/month=(\d\d?)/day=(\d\d?)/", f"/{key}", re.ASCII)
    )


def as_time(value):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?",
        string(value) or "",
        re.ASCII,
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(value)
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def truncate_to_hour(timestamp):
    return timestamp.replace(minute=0, second=0, microsecond=0)


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def first_true(**conditions):
    return next((name for name, condition in conditions.items() if condition), None)


def nulls_last(*values):
    return [(value is None, value) for value in values]


def least(values):
    return min((value for value in values if value is not None), default=None)


def max_non_null(values):
    return max((value for value in values if value is not None), default=None)


def render_template(template, **values):
    try:
        return re.sub(r"\{(\w+)\}", lambda match: values[match[1]], template)
    except KeyError:
        return template


def canonical(value):
    return None if value is None else json.dumps(value, sort_keys=True)


class Tables:
    def __init__(self, folder):
        self.folder = folder
        self.rows = cache(self._read)

    def _read(self, name):
        return [
            tuple(row.values())
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    @cached_property
    def config(self):
        return {key: parse_json(body) for key, _, body in self.rows("config_files")}

    def api(self, name):
        return self.config[f"api/{name}.json"]

    def server(self, organization):
        return self.api("servers").get(organization.replace("-", "_"))

    def served(self, organization):
        return self.server(organization) is not None

    @property
    def flows(self):
        return self.api("flows")["flows"]

    def kind(self, tag):
        return self.flows[tag].get("id_kind", "conversation")

    def base_path(self, tag):
        return self.api("output")[
            self.api("flows")["domains"][self.flows[tag]["domain"]][
                "output_base_path_key"
            ]
        ]

    @property
    def all_tags(self):
        kinds = ("conversation", "survey", "transcript_session")
        return sorted(
            tag
            for tag, flow in self.flows.items()
            if flow["enabled"] and flow.get("id_kind") in kinds
        )

    def definitions(self, groups=("direct", "status")):
        group_files = [self.api("core")[group] for group in groups]
        keys = {key for files in group_files for key in as_list(files) or [files]}
        return group_by_key(pair for key in keys for pair in self.config[key].items())

    def stages(self, tag):
        """Return the flow's (stage, endpoint name, endpoint) tuples in stage order."""
        rules = self.api("stages")
        stage_endpoints = [
            (
                rules["by_name"].get(name) or rules["by_type"].get(endpoint["type"]),
                name,
                endpoint,
            )
            for name, (endpoint, *_) in self.definitions().items()
            if endpoint.get("tag") == tag
        ]
        return sorted(
            stage_endpoints, key=lambda entry: [None, *rules["order"]].index(entry[0])
        )

    def flow_status(self, tag):
        names = [stage for stage, _, _ in self.stages(tag)]
        return first_true(
            disabled=not self.flows[tag]["enabled"],
            no_endpoints=not names,
            unknown_stage=None in names,
            duplicate_stage=len(set(names)) < len(names),
            ok=True,
        )

    @cached_property
    def runnable(self):
        return {tag for tag in self.flows if self.flow_status(tag) == "ok"}

    def stage_names(self, tag):
        return ",".join(stage for stage, _, _ in self.stages(tag))

    def base_url(self, server):
        return render_template(
            self.api("connection")["base_url"], region_id=server["region_id"]
        )

    @property
    def headers(self):
        templates = self.api("connection")["header_template"]
        return {
            name: render_template(template, access_token="TOKEN")
            for name, template in templates.items()
        }
