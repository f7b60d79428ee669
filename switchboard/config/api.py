"""API configuration: flows, their requests and the supported organizations."""

from __future__ import annotations

import copy
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

from switchboard.config.files import require_type, member, names, parse_json_object
from switchboard.errors import ConfigError, ParameterError
from switchboard.functions.keys import server_key
from switchboard.functions.literals import is_in, lookup
from switchboard.functions.templates import render

ALL_TAGS = "all"
DEFAULT_ID_KIND = "conversation"
# tags='all' selects the enabled flows that explicitly declare one of these id kinds.
ID_KINDS_FOR_ALL_TAGS = ("conversation", "survey", "transcript_session")
# Endpoint file groups that provide the stages for a run.
CATALOG_GROUPS = ("direct", "status")
# The worker that calls the API replaces this with its credential. Payloads never contain a real token.
ACCESS_TOKEN_PLACEHOLDER = "TOKEN"
# Config files with fixed names, loaded in one batch. They reference the endpoint files.
_MAIN_FILES = [
    f"api/{name}.json"
    for name in (
        "aliases",
        "connection",
        "core",
        "flows",
        "output",
        "servers",
        "stages",
    )
]


@dataclass(frozen=True)
class Flow:
    """A sequence of requests, keyed by stage name, that runs for every id of a given kind."""

    tag: str
    id_kind: str
    in_all: bool
    base_path: str
    status: str
    stages: Mapping[str, dict]


class ApiConfig:
    """Configuration from the ``api/`` files, validated lazily so a job depends only on the files it uses.

    ``read_files`` takes file keys and returns the contents of those that exist. No other files are read.
    """

    def __init__(
        self, read_files: Callable[[Collection[str]], Mapping[str, str | None]]
    ):
        self._read = read_files
        self._asked: set[str] = set()
        self._files: dict[str, str | None] = {}

    def _fetch(self, keys: Iterable[str]) -> None:
        if new_keys := {*keys, *_MAIN_FILES} - self._asked:
            self._files |= self._read(sorted(new_keys))
            self._asked |= new_keys

    def document(self, key: str, value_type: type | None = None) -> dict:
        """Parse a file as a JSON object, optionally checking that every value is of ``value_type``."""
        self._fetch([key])
        if key not in self._files:
            raise ConfigError(f"{key} is absent")
        document = parse_json_object(self._files[key], key)
        if value_type:
            for name, value in document.items():
                require_type(value, value_type, f"{name} in {key}")
        return document

    def require(self, *property_names: str) -> None:
        """Validate the given properties eagerly so the job fails fast on invalid config."""
        for name in property_names:
            getattr(self, name)

    @cached_property
    def servers(self) -> dict[str, dict]:
        return {
            key: {
                name: member(server, name, str)
                for name in ("region_id", "relative_path")
            }
            for key, server in self.document("api/servers.json", dict).items()
        }

    @cached_property
    def connection(self) -> tuple[str, dict[str, str]]:
        """The base URL template and the header templates."""
        connection = self.document("api/connection.json")
        headers = member(connection, "header_template", dict)
        return member(connection, "base_url", str), {
            name: member(headers, name, str) for name in headers
        }

    def with_servers(self, extra_servers: Mapping[str, dict]) -> ApiConfig:
        new_config = copy.copy(self)
        new_config.servers = {**self.servers, **extra_servers}
        return new_config

    def endpoint_files(self, groups: Iterable[str] | None = None) -> list[str]:
        """Return the distinct endpoint file keys in the given groups (all groups by default)."""
        core = self.document("api/core.json")
        keys = set()
        for group in core if groups is None else groups:
            if core.get(group) is None:
                raise ConfigError(f"api/core.json has no group {group!r}")
            keys.update(names(core[group], f"group {group}"))
        self._fetch(keys)
        for key in keys:
            self.document(key, dict)
        return sorted(keys)

    @cached_property
    def endpoints(self) -> dict[str, dict]:
        """The endpoint catalog. Duplicate names must have identical definitions."""
        entries = [
            pair
            for key in self.endpoint_files(CATALOG_GROUPS)
            for pair in self.document(key).items()
        ]
        catalog = dict(entries)
        conflicts = sorted(
            {name for name, definition in entries if definition != catalog[name]}
        )
        if conflicts:
            raise ConfigError(f"endpoints with conflicting definitions: {conflicts}")
        return catalog

    @cached_property
    def flows(self) -> dict[str, Flow]:
        document = self.document("api/flows.json")
        paths = self.document("api/output.json")
        base_paths = {
            name: member(
                paths,
                member(require_type(domain, dict, name), "output_base_path_key", str),
                str,
            )
            for name, domain in member(document, "domains", dict).items()
        }
        definitions = member(document, "flows", dict)
        return {
            tag: self._flow(tag, member(definitions, tag, dict), base_paths)
            for tag in definitions
        }

    def _flow(self, tag: str, definition: dict, base_paths: Mapping[str, str]) -> Flow:
        enabled = member(definition, "enabled", bool)
        domain = member(definition, "domain", str)
        if domain not in base_paths:
            raise ConfigError(f"flow {tag!r} names the unknown domain {domain!r}")
        rules = self.document("api/stages.json")
        stage_order = names(rules.get("order"), "order")
        by_name = member(rules, "by_name", dict, {})
        by_type = member(rules, "by_type", dict, {})
        stage_endpoints = [
            (by_name.get(name) or by_type.get(endpoint.get("type")), endpoint)
            for name, endpoint in self.endpoints.items()
            if endpoint.get("tag") == tag
        ]
        by_stage = dict(stage_endpoints)
        failures = {
            "disabled": not enabled,
            "no_endpoints": not stage_endpoints,
            "unknown_stage": not by_stage.keys() <= set(stage_order),
            "duplicate_stage": len(by_stage) < len(stage_endpoints),
        }
        return Flow(
            tag=tag,
            id_kind=member(definition, "id_kind", str, DEFAULT_ID_KIND),
            in_all=enabled and definition.get("id_kind") in ID_KINDS_FOR_ALL_TAGS,
            base_path=base_paths[domain],
            status=next(
                (reason for reason, failed in failures.items() if failed), "ok"
            ),
            stages={
                stage: by_stage[stage] for stage in stage_order if stage in by_stage
            },
        )

    @property
    def runnable(self) -> list[Flow]:
        return [flow for flow in self.flows.values() if flow.status == "ok"]

    @property
    def all_tags(self) -> list[str]:
        return sorted(tag for tag, flow in self.flows.items() if flow.in_all)

    def select(
        self, tags: str | Iterable[str], id_kind: str | None = None
    ) -> list[Flow]:
        """Validate and return the flows for one tag, multiple tags or 'all'. Jobs call this before reading ids.

        Pass ``id_kind`` if the job can supply only one kind of id.
        """
        if isinstance(tags, str):
            tags = self.all_tags if tags == ALL_TAGS else [tags]
        statuses = {
            tag: self.flows[tag].status if tag in self.flows else "undeclared"
            for tag in tags
        }
        unrunnable = {tag: status for tag, status in statuses.items() if status != "ok"}
        if unrunnable:
            raise ParameterError(f"flows that cannot run: {unrunnable}")
        if not statuses:
            raise ParameterError("no flow is selected")
        if id_kind and (
            mismatched_tags := [
                tag for tag in statuses if self.flows[tag].id_kind != id_kind
            ]
        ):
            raise ParameterError(
                f"flows that take no ids of the kind {id_kind}: {mismatched_tags}"
            )
        return [self.flows[tag] for tag in statuses]

    def request_templates(
        self, flow: Flow, server: Mapping[str, str]
    ) -> dict[str, dict]:
        """Build each stage's request template for a server, leaving per-id placeholders unresolved."""
        base_url, headers = self.connection
        common_fields = {
            "base_url": render(base_url, region_id=server["region_id"]),
            "headers": {
                name: render(text, access_token=ACCESS_TOKEN_PLACEHOLDER)
                for name, text in headers.items()
            },
            "base_path": flow.base_path,
            "server_path": server["relative_path"],
        }
        return {
            stage: {**_build_request(endpoint), **common_fields}
            for stage, endpoint in flow.stages.items()
        }

    def is_served(self, organization_id: Column | str = "organization_id") -> Column:
        return is_in(server_key(organization_id), self.servers)

    def local_organization(self, organization_id: Column) -> Column:
        """Map a platform organization id to its local alias. Local ids pass through; unknown ids become null."""
        alias = lookup(self.document("api/aliases.json", str), organization_id)
        return coalesce(
            alias, when(organization_id.startswith("org-"), organization_id)
        )


def _build_request(endpoint: Mapping) -> dict:
    request = {
        name: endpoint.get(name)
        for name in ("url", "method", "type", "path", "result_data")
    }
    # Map optional endpoint fields to request fields. If both body spellings are set, the last takes precedence.
    optional = {
        "params_template": "params",
        "body_template": "payload",
        "body_templante": "payload",
    }
    return request | {
        target: endpoint[name]
        for name, target in optional.items()
        if endpoint.get(name) is not None
    }
